"""Streaming jobs: final tables, and stop/restart over arriving files."""

from __future__ import annotations

import os

from oracle import assert_matches_sql, duck, normalize
from pyspark.sql import functions as F

from skein.plans import intake, routes, routes_sql
from skein.streaming import ingest, ingest_sql
from skein.streaming import routes as stream_routes


def test_account_stream_matches_sql(spark, tables):
    assert_matches_sql(ingest.account_landing_stream(spark, tables), tables, ingest_sql.ACCOUNT_LANDING_STREAM_SQL)


def test_rates_stream_matches_sql(spark, tables):
    assert_matches_sql(ingest.rates_poll_stream(spark, tables), tables, ingest_sql.RATES_POLL_STREAM_SQL)


def test_enrich_stream_matches_sql(spark, tables):
    assert_matches_sql(stream_routes.route_enrich_stream(spark, tables), tables, routes_sql.ROUTE_ENRICH_STREAM_SQL)


def test_cache_watch_matches_sql(spark, tables):
    assert_matches_sql(stream_routes.cache_watch_stream(spark, tables), tables, routes_sql.CACHE_WATCH_SQL)


def test_upload_stream_equals_batch(spark, tables):
    streamed = ingest.upload_intake_stream(spark, tables)
    batch = intake.blob_ingest(spark, tables)
    assert normalize(streamed.collect()) == normalize(batch.collect())


def _split(spark, tables, name, col, landing):
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    mid = df.approxQuantile(col, [0.5], 0.0)[0]
    first = os.path.join(landing, "part-1.parquet")
    second = os.path.join(landing, "part-2.parquet")
    df.where(F.col(col) <= mid).coalesce(1).write.parquet(os.path.join(landing, "_stage1"))
    df.where(F.col(col) > mid).coalesce(1).write.parquet(os.path.join(landing, "_stage2"))
    return [(os.path.join(landing, "_stage1"), first), (os.path.join(landing, "_stage2"), second)]


def _arrive(staged, target_dir):
    src_dir, dst = staged
    part = [f for f in os.listdir(src_dir) if f.endswith(".parquet")][0]
    os.makedirs(target_dir, exist_ok=True)
    os.replace(os.path.join(src_dir, part), os.path.join(target_dir, os.path.basename(dst)))


def test_account_stream_restart_adds_no_duplicates(spark, tables, scratch_dir):
    staged = _split(spark, tables, "account_feed", "landing_id", os.path.join(scratch_dir, "stage"))
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _arrive(staged[0], landing)
    first = ingest.land_accounts(landing, out, spark).count()
    again = ingest.land_accounts(landing, out, spark).count()
    assert first == again
    _arrive(staged[1], landing)
    final = ingest.land_accounts(landing, out, spark)
    _, want = duck(tables, ingest_sql.ACCOUNT_LANDING_STREAM_SQL)
    assert normalize(final.collect()) == normalize(want)


def test_enrich_stream_restart_serves_later_requests_from_cache(spark, tables, scratch_dir):
    staged = _split(spark, tables, "route_requests", "request_id", os.path.join(scratch_dir, "stage"))
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    writes = spark.read.parquet(os.path.join(tables, "cache_writes.parquet"))
    _arrive(staged[0], landing)
    stream_routes.enrich_stream(landing, writes, out, spark).count()
    _arrive(staged[1], landing)
    final = stream_routes.enrich_stream(landing, writes, out, spark)
    _, want = duck(tables, routes_sql.ROUTE_ENRICH_STREAM_SQL)
    assert normalize(final.collect()) == normalize(want)


def test_enrich_stream_finds_first_replies_once_and_keeps_no_bodies(spark, scratch_dir, monkeypatch):
    kept = []

    def watched(classified, hits, order, **given):
        kept.append((classified.columns, given["first_ok"].is_cached))
        return routes.serve_requests(classified, hits, order, **given)

    monkeypatch.setattr(stream_routes, "serve_requests", watched)
    # Made-up replies, with repeated requests and keys that are null.
    reply = '{"routes": [{"summary": {"lengthInMeters": %d}}]}'
    rows = [(1, "a", 500, None), (2, "a", 200, reply % 70), (3, "a", 200, reply % 80), (3, "a", 200, reply % 80),
            (4, "b", 200, reply % 90), (5, None, 200, reply % 10), (6, None, 200, reply % 20), (7, "c", None, None), (7, "c", None, None)]
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    spark.createDataFrame(rows, "request_id long, route_key string, status int, body string").write.parquet(landing)
    writes = spark.createDataFrame([("b", b"5", 1, None)], "key string, value binary, version long, written_at timestamp")
    served = stream_routes.enrich_stream(landing, writes, out, spark).collect()
    assert {(r.request_id, r.route_key, r.distance_m, r.source, r.outcome == "ok") for r in served} == {
        (1, "a", None, "fetch", False), (2, "a", 70, "fetch", True), (3, "a", 70, "cache", True), (4, "b", 5, "cache", True),
        (5, None, 10, "fetch", True), (6, None, 20, "fetch", True), (7, "c", None, "fetch", False)}
    assert len(served) == 7
    assert kept == [(["request_id", "route_key", "outcome", "length_m"], True)]


def test_watch_stream_restart_keeps_one_row_per_minute(spark, tables, scratch_dir):
    writes = spark.read.parquet(os.path.join(tables, "cache_writes.parquet"))
    secs = F.unix_seconds(F.col("written_at"))
    mid = writes.select(secs.alias("s")).approxQuantile("s", [0.5], 0.0)[0]
    stage = os.path.join(scratch_dir, "stage")
    writes.where(secs <= F.lit(mid)).coalesce(1).write.parquet(os.path.join(stage, "a"))
    writes.where(secs > F.lit(mid)).coalesce(1).write.parquet(os.path.join(stage, "b"))
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    key = stream_routes.busiest_route_key(spark, tables)
    _arrive((os.path.join(stage, "a"), os.path.join(landing, "part-1.parquet")), landing)
    stream_routes.watch_stream(landing, key, out, spark).count()
    _arrive((os.path.join(stage, "b"), os.path.join(landing, "part-2.parquet")), landing)
    final = stream_routes.watch_stream(landing, key, out, spark)
    _, want = duck(tables, routes_sql.CACHE_WATCH_SQL)
    assert normalize(final.collect()) == normalize(want)


def test_upload_stream_restart_stores_each_object_once(spark, tables, scratch_dir):
    staged = _split(spark, tables, "uploads", "upload_id", os.path.join(scratch_dir, "stage"))
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    store = os.path.join(out, "store")
    _arrive(staged[0], landing)
    ingest.intake_uploads(landing, out, store, spark).count()
    _arrive(staged[1], landing)
    final = ingest.intake_uploads(landing, out, store, spark)
    batch = intake.blob_ingest(spark, tables)
    assert normalize(final.collect()) == normalize(batch.collect())
    stored = sum(len(fs) for _, _, fs in os.walk(store))
    assert stored == batch.where("accepted").count()


def test_watch_of_absent_key_gives_no_rows(spark, tables, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    got = stream_routes.watch_stream(os.path.join(tables, "cache_writes.parquet"), "no-such-route-key", out, spark)
    assert got.count() == 0


def test_live_rate_polling_appends_rows_and_rejects(spark, scratch_dir):
    import json as _json

    from skein.streaming.common import read_batches

    # Replies made up for the test: one rate document and one missing URL.
    good = os.path.join(scratch_dir, "USD.json")
    with open(good, "w") as f:
        f.write(_json.dumps({"result": "success", "base_code": "USD", "time_last_update_unix": 1,
                             "rates": {"USD": 1, "EUR": 0.9}}))
    urls = ["file://" + good, "file://" + os.path.join(scratch_dir, "gone.json")]
    out = os.path.join(scratch_dir, "out")
    q = ingest.poll_rate_endpoint(spark, urls, out, interval_seconds=3600, timeout=2, trigger_seconds=1)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    rows = read_batches(spark, f"{out}/rates", ingest.RATE_ROWS).collect()
    assert sorted((r.base_code, r.currency, r.rate) for r in rows) == [("USD", "EUR", 0.9), ("USD", "USD", 1.0)]
    rejects = read_batches(spark, f"{out}/rejects", ingest.RATE_REJECTS).collect()
    assert [r.outcome for r in rejects] == ["transport_error"]
