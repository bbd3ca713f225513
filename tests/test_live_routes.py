"""Live route serving with a counted, made-up service and a shared cache."""

from __future__ import annotations

import functools
import os
import uuid
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from skein.plans.live_routes import serve_routes
from skein.sinks.kv import FileKeyValueStore
from skein.sources.rest import fill_template

REPLIES = {"a,b:c": (200, '{"routes": [{"summary": {"lengthInMeters": 70}}]}'), "a,b:c ": (200, '{"routes": []}'), "busy": (503, "later")}


def service(folder):
    """Answers from ``REPLIES`` and leaves one file for each request."""
    replies = dict(REPLIES)

    def answer(url, timeout):
        key = unquote_plus(url.rsplit("/", 1)[1])
        with open(os.path.join(folder, f"{key}-{uuid.uuid4().hex}"), "w"):
            pass
        return (*replies[key], None) if key in replies else (None, None, "refused")

    return answer


def test_only_missing_keys_are_fetched_and_good_ones_stored(spark, scratch_dir):
    asked = os.path.join(scratch_dir, "asked")
    os.makedirs(asked)
    client = functools.partial(FileKeyValueStore, os.path.join(scratch_dir, "cache"))
    client().set_many([("held", b" 12\n"), ("a,b:c", b"n/a")])
    keys = spark.createDataFrame([("held",), ("a,b:c",), ("a,b:c",), ("a,b:c ",), ("busy",), ("down",), (None,)], "route_key string")
    url = fill_template(F.lit("https://routes.example.com/{k}"), "k", F.col("route_key"))

    first = serve_routes(keys, client, url, service(asked))
    want = [("a,b:c", 70, "fetch", "ok"), ("a,b:c ", None, "fetch", "shape_error"), ("busy", None, "fetch", "http_error"),
            ("down", None, "fetch", "transport_error"), ("held", 12, "cache", "ok")]
    assert sorted(tuple(r) for r in first.collect()) == want
    assert first.count() == 5  # reading the result again fetches nothing
    assert sorted(f.rsplit("-", 1)[0] for f in os.listdir(asked)) == ["a,b:c", "a,b:c ", "busy", "down"]
    assert client().get_many(["a,b:c", "busy", "held"]) == [("a,b:c", True, b"70"), ("busy", False, None), ("held", True, b" 12\n")]

    second = {r.route_key: tuple(r)[1:] for r in serve_routes(keys, client, url, service(asked)).collect()}
    assert second["a,b:c"] == (70, "cache", "ok") and second["busy"] == (None, "fetch", "http_error")
    assert len(os.listdir(asked)) == 7


def test_no_keys(spark, scratch_dir):
    keys = spark.createDataFrame([], "route_key string")
    assert serve_routes(keys, functools.partial(FileKeyValueStore, scratch_dir), F.col("route_key")).collect() == []
