"""The directory job from feed URLs, and snapshots made of fragments."""

from __future__ import annotations

import functools
import json
import os

import pytest

from skein.operators.snapshot import snapshot_encode
from skein.plans import directory
from skein.sinks.kv import FileKeyValueStore


def test_fragments_make_one_snapshot(spark):
    rows = [(["north", "", None, 'so"uth'][i % 7 % 4], i * 7 % 101, f"é/{i}" if i % 5 else None, i / 3) for i in range(500)]
    df = spark.createDataFrame(rows, 'region string, id long, `na"me` string, x double').repartition(9)
    got = {r.chunk: r for r in snapshot_encode(df, "region", ["id"], ["id", 'na"me', "x"], fragment_rows=7).collect()}
    assert set(got) == {"north", "", None, 'so"uth'}
    for chunk, r in got.items():
        mine = sorted(((i, n, x) for c, i, n, x in rows if c == chunk), key=lambda v: (v[0], v[1] is not None, v[1] or "", v[2]))
        want = {c: {str(k): v[j] for k, v in enumerate(mine)} for j, c in enumerate(["id", 'na"me', "x"])}
        assert r.rows == len(mine) and json.loads(r.snapshot) == want
    assert snapshot_encode(df.where("false"), "region", ["id"], ["id"]).collect() == []


def test_a_failed_feed_leaves_the_store_as_it_was(spark, scratch_dir):
    # Feeds made up for the test.
    def feed(name, text):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text if isinstance(text, str) else json.dumps(text))
        return "file://" + os.path.join(scratch_dir, name)

    home = {"location": {"lat": 1, "lng": 2.5}, "region": "north"}
    accounts = feed("a", [{"id": "07", "email": "made-up@example.com", "address": home}, {"id": "8"}, 5])
    patients = feed("p", [{"id": 1, "user_id": 7, "ward": "w", "guardian_phone_number": "none"}, {"id": 2, "user_id": None}, {"id": 3, "user_id": 8}])
    councillors = feed("c", [{"id": 4, "user_id": 7}])
    client = functools.partial(FileKeyValueStore, os.path.join(scratch_dir, "store"))

    def published():
        return [sorted(tuple(r) for r in directory.published_directory(spark, *t).collect()) for t in (
            (directory.PATIENT_KEY, client, directory.PATIENT_SCHEMA), (directory.COUNCILLOR_KEY, client, directory.COUNCILLOR_SCHEMA))]

    assert published() == [[], []]
    directory.directory_from_feeds(spark, accounts, patients, councillors, client)
    want = [[("07", 1.0, 2.5, "north", 1, 7, "w"), ("8", None, None, None, 3, 8, None)], [("07", 1.0, 2.5, "north", 4, 7)]]
    assert published() == want
    for bad in (feed("b", "[{}"), feed("o", '{"id":1}'), feed("t", "[{}],[{}]"), "file://" + os.path.join(scratch_dir, "missing")):
        with pytest.raises(directory.FeedError):
            directory.directory_from_feeds(spark, accounts, bad, councillors, client)
    assert published() == want
    stored = b"".join(open(os.path.join(d, f), "rb").read() for d, _, files in os.walk(os.path.join(scratch_dir, "store")) for f in files)
    assert b"example.com" not in stored and b"none" not in stored
    directory.directory_from_feeds(spark, accounts, feed("e", "[]"), councillors, client)
    assert published() == [[], want[1]]
