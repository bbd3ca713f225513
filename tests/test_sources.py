"""Sources: REST scans and polls over file URLs, JSON and CSV readers."""

from __future__ import annotations

import io
import json
import os

from pyspark.sql import functions as F
from skein.sources.rest import array_elements, array_pieces, http_get, multi_feed_scan, poll_urls


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return "file://" + path


def test_http_get_reports_failures_as_values(scratch_dir):
    url = _write(os.path.join(scratch_dir, "a.json"), "[1]")
    assert http_get(url, 2) == (200, "[1]", None)
    status, body, error = http_get("file://" + os.path.join(scratch_dir, "missing.json"), 2)
    assert status is None and body is None and "Error" in error


def test_multi_feed_scan(spark, scratch_dir):
    # Feeds made up for the test: two arrays, one broken body, one missing file.
    feeds = {
        "account": _write(os.path.join(scratch_dir, "account.json"), json.dumps([{"id": "1"}, {"id": "2"}])),
        "patient": _write(os.path.join(scratch_dir, "patient.json"), json.dumps([{"id": 5, "user_id": 1}])),
        "councillor": _write(os.path.join(scratch_dir, "councillor.json"), "[{\"id\": 1"),
        "appointment": "file://" + os.path.join(scratch_dir, "missing.json"),
    }
    rows = multi_feed_scan(spark, feeds, timeout=2).collect()
    good = sorted((r.feed, json.dumps(json.loads(r.record), sort_keys=True)) for r in rows if not r.failed)
    assert good == [("account", '{"id": "1"}'), ("account", '{"id": "2"}'), ("patient", '{"id": 5, "user_id": 1}')]
    assert sorted(r.feed for r in rows if r.failed) == ["appointment", "councillor"]


def test_poll_stream_polls_each_url_once_per_tick(spark, scratch_dir):
    a = _write(os.path.join(scratch_dir, "rates-a.json"), '{"rates": {"USD": 1}}')
    b = "file://" + os.path.join(scratch_dir, "gone.json")
    stream = poll_urls(spark, [a, b], interval_seconds=3600, timeout=2)
    q = stream.writeStream.format("memory").queryName("polls").trigger(processingTime="1 second").start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    rows = spark.sql("SELECT * FROM polls").collect()
    assert sorted((r.url, r.status) for r in rows) == sorted([(a, 200), (b, None)])
    assert len({r.tick for r in rows}) == 1


def test_fetch_rows_with_injected_transport(spark):
    from skein.sources.rest import fetch_rows, fill_template

    def route_service(url: str, timeout: float):
        # A made-up routing service that answers from the URL alone.
        if "busy" in url:
            return 503, "upstream busy", None
        if "down" in url:
            return None, None, "ConnectionError: refused"
        return 200, '{"routes": [{"summary": {"lengthInMeters": %d}}]}' % len(url), None

    keys = spark.createDataFrame([("1.5,2:3,4",), ("busy",), ("down",), (None,)], "route_key string")
    url = fill_template(F.lit("https://routing.example.com/route/{route_key}/json"), "route_key", F.col("route_key"))
    rows = {r.route_key: r for r in fetch_rows(keys, url, partitions=2, transport=route_service).collect()}
    ok = rows["1.5,2:3,4"]
    assert ok._url == "https://routing.example.com/route/1.5%2C2%3A3%2C4/json" and ok.status == 200
    assert json.loads(ok.body)["routes"][0]["summary"]["lengthInMeters"] == len(ok._url)
    assert (rows["busy"].status, rows["busy"].body) == (503, "upstream busy")
    assert rows["down"].status is None and rows["down"].error.startswith("ConnectionError")
    assert rows[None].status is None and rows[None].error == "no url"


def test_retries_wait_longer_each_time_and_spare_the_host(spark, scratch_dir):
    from skein.sources.rest import fetch_with_retry

    # A made-up service: URLs say how their attempts end. Requests leave notes of when they ran.
    def flaky():
        asked = {}

        def answer(url, timeout):
            import time
            import uuid

            began = time.time()
            n = asked[url] = asked.get(url, 0) + 1
            time.sleep(0.01)
            with open(os.path.join(scratch_dir, uuid.uuid4().hex), "w") as f:
                f.write(f"{began} {time.time()}")
            status = url.rsplit("/", 1)[1].split("-")[1:][min(n, len(url.rsplit("/", 1)[1].split("-")) - 1) - 1]
            return (None, None, "refused") if status == "none" else (int(status), f"reply {n}", None)

        return answer

    ends = {"200": (1, 0, 200), "500-429-200": (3, 3, 200), "none": (4, 7, None), "404": (1, 0, 404), "503-none-500-200": (4, 7, 200), "599-301": (2, 1, 301)}
    urls = [(f"https://one.example.com/{i}-{end}",) for i in range(12) for end in ends] + [(None,)]
    df = spark.createDataFrame(urls, "u string").repartition(8)
    got = fetch_with_retry(df, F.col("u"), flaky(), sleep=lambda seconds: None).collect()
    assert len(got) == len(urls)
    for r in got:
        want = (0, 0, None) if r.u is None else ends[r.u.rsplit("/", 1)[1].split("-", 1)[1]]
        assert (r.attempts, r.waited_s, r.status) == want, r
        assert r.body == (None if r.status is None else f"reply {r.attempts}")
    times = [tuple(map(float, open(os.path.join(scratch_dir, f)).read().split())) for f in os.listdir(scratch_dir)]
    assert max(sum(a <= t < b for a, b in times) for t, _ in times) <= 4


def test_array_elements_carry_no_copy_of_the_reply(spark, scratch_dir):
    path = os.path.join(scratch_dir, "replies")
    replies = [("u", 200, '[{"a": 1}, 2, null]', None), ("empty", 200, "[]", None), ("down", None, None, "timed out"), ("object", 200, "{}", None),
               ("refused", 500, "[1]", None)]
    spark.createDataFrame(replies, "url string, status int, body string, error string").write.parquet(path)
    rows = array_elements(spark.read.parquet(path))
    explode = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate" in line]
    assert len(explode) == 1 and not any(c in explode[0].split(")", 1)[1] for c in ("body", "_text", "_elements"))
    assert sorted((tuple(r) for r in rows.collect()), key=str) == sorted(
        [("u", False, '{"a":1}'), ("u", False, "2"), ("u", False, None), ("down", True, "timed out"), ("object", True, "{}"), ("refused", True, "[1]")], key=str)


def test_long_arrays_come_in_pieces():
    values = [1234567, "a,]\\\"[", {"b": [1, {"c": "}"}], "d": None}, [], "x" * 50, -1.5e3, True, None] * 5
    for text in (json.dumps(values), json.dumps(values, indent=2), json.dumps(values, separators=(",", ":"))):
        for most in (1, 2, 7, 64, 10_000):
            pieces = list(array_pieces(io.StringIO(text).read, most))
            assert [v for piece in pieces for v in json.loads(piece)] == values
            assert most > 64 or len(pieces) > 3
    assert [json.loads(piece) for piece in array_pieces(io.StringIO(" [ ] ").read, 2)] == [[]]


def test_pieces_of_broken_arrays_are_broken():
    for text in ("", "{}", "[1, 2", "[1, 2,]", "[1,, 2]", "[1] 2", "[1 2]", "[,1]", "[1, 2]]", '["a", "b]', "1, 2]", "[1, x, 3]"):
        for most in (1, 3, 100):
            faults = 0
            for piece in array_pieces(io.StringIO(text).read, most):
                try:
                    faults += not isinstance(json.loads(piece), list)
                except ValueError:
                    faults += 1
            assert faults, (text, most)
