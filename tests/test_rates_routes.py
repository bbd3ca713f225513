"""Rate and route jobs against DuckDB statements, plus edge rows."""

from __future__ import annotations

import json

import pytest
from oracle import assert_matches_sql, duck, normalize
from pyspark.sql import functions as F

from skein.functions.bytes import decode_long, utf8_text
from skein.plans import rates, rates_sql, routes, routes_sql

RATE_CASES = [
    ("rate_fetch_errors", rates.rate_fetch_errors, rates_sql.RATE_FETCH_ERRORS_SQL),
    ("rate_rows", rates.rate_rows, rates_sql.RATE_ROWS_SQL),
    ("rates_latest", rates.rates_latest, rates_sql.RATES_LATEST_SQL),
    ("rates_history_merge", rates.rates_history_merge, rates_sql.RATES_HISTORY_MERGE_SQL),
    ("rate_value_quarantine", rates.rate_value_quarantine, rates_sql.RATE_VALUE_QUARANTINE_SQL),
    ("rates_to_parquet", rates.rates_to_parquet, rates_sql.RATES_TO_PARQUET_SQL),
]

ROUTE_CASES = [
    ("route_length_extract", routes.route_length_extract, routes_sql.ROUTE_LENGTH_EXTRACT_SQL),
    ("route_request_dedup", routes.route_request_dedup, routes_sql.ROUTE_REQUEST_DEDUP_SQL),
    ("route_fetch_errors", routes.route_fetch_errors, routes_sql.ROUTE_FETCH_ERRORS_SQL),
    ("route_top_keys", routes.route_top_keys, routes_sql.ROUTE_TOP_KEYS_SQL),
    ("cache_upsert", routes.cache_upsert, routes_sql.CACHE_UPSERT_SQL),
    ("cache_value_decode", routes.cache_value_decode, routes_sql.CACHE_VALUE_DECODE_SQL),
    ("route_cache_hits", routes.route_cache_hits, routes_sql.ROUTE_CACHE_HITS_SQL),
    ("route_cache_misses", routes.route_cache_misses, routes_sql.ROUTE_CACHE_MISSES_SQL),
    ("route_distance_enrich", routes.route_distance_enrich, routes_sql.ROUTE_DISTANCE_ENRICH_SQL),
    ("cache_refresh_passes", routes.cache_refresh_passes, routes_sql.CACHE_REFRESH_PASSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", RATE_CASES + ROUTE_CASES, ids=[c[0] for c in RATE_CASES + ROUTE_CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


def test_rate_map_extract_agrees_with_rows(spark, tables):
    maps = rates.rate_map_extract(spark, tables)
    exploded = maps.select("doc_id", "base_code", F.explode("rates").alias("currency", "rate"))
    assert normalize(exploded.collect()) == normalize(rates.rate_rows(spark, tables).collect())


def test_rate_doc_scan_envelope(spark):
    body = json.dumps({"result": "success", "provider": "p", "time_last_update_unix": 1700000000,
                       "time_last_update_utc": "Wed, 15 Nov 2023 00:00:00 +0000",
                       "time_eol_unix": "soon", "base_code": "USD",
                       "rates": {"USD": 1, "AAA": 0.125, "BBB": None, "CCC": "n/a", "DDD": -2}})
    # Fetches made up for the test: failures, an error document, a truncated body.
    docs = spark.createDataFrame(
        [(1, None, "u", 200, body, None), (2, None, "u", 200, '{"result": "error"}', None),
         (3, None, "u", 200, '{"rates": {}}', None), (4, None, "u", None, None, "timeout"),
         (5, None, "u", 503, "busy", None), (6, None, "u", 200, '{"rates": {"A": 1', None)],
        "doc_id bigint, fetched_at timestamp, url string, status int, body string, error string")
    c = rates.classify_rate_fetches(docs)
    outcomes = {r.doc_id: (r.outcome, r.error) for r in c.collect()}
    assert outcomes == {1: ("ok", None), 2: ("shape_error", '{"result": "error"}'), 3: ("ok", None),
                        4: ("transport_error", "timeout"), 5: ("http_error", "busy"),
                        6: ("shape_error", '{"rates": {"A": 1')}
    got = {r.currency: r.rate for r in rates.rate_rows_of(c).collect()}
    assert got == {"USD": 1.0, "AAA": 0.125, "BBB": None, "CCC": None, "DDD": -2.0}


def test_parquet_compact_caps_rows(spark, tables):
    files = [r.file_rows for r in rates.parquet_compact_rates(spark, tables).collect()]
    n = rates.rate_rows(spark, tables).count()
    assert sum(files) == n and max(files) <= 100_000
    assert len(files) == n // 100_000 + (1 if n % 100_000 else 0)


def test_object_store_publish_keeps_last(spark, tables):
    files = [r.file_rows for r in rates.object_store_publish(spark, tables).collect()]
    assert sum(files) == rates.rates_to_parquet(spark, tables).count()


def test_distinct_approx_within_five_percent(spark, tables):
    got = {r.day: r.approx_routes for r in routes.route_distinct_approx(spark, tables).collect()}
    _, rows = duck(tables, "SELECT CAST(requested_at AS DATE), count(DISTINCT route_key) "
                           "FROM route_requests GROUP BY 1")
    assert set(got) == {d for d, _ in rows}
    for d, exact in rows:
        assert abs(got[d] - exact) <= 0.05 * exact


def test_quantiles_within_one_percent(spark, tables):
    got = {r.route_key: r for r in routes.route_length_quantiles_approx(spark, tables).collect()}
    sql = ("WITH ok AS (" + routes_sql.CLASSIFIED_REQUESTS_SQL + " ), c AS (SELECT route_key, length_m, "
           "cume_dist() OVER (PARTITION BY route_key ORDER BY length_m) AS cd FROM ok WHERE outcome='ok') "
           "SELECT route_key, count(*), min(length_m) FILTER (WHERE cd >= 0.5), "
           "min(length_m) FILTER (WHERE cd >= 0.95) FROM c GROUP BY route_key")
    _, rows = duck(tables, sql)
    assert set(got) == {k for k, *_ in rows}
    for k, n, med, p95 in rows:
        assert got[k].replies == n
        assert abs(got[k].median_m - med) <= 0.01 * abs(med)
        assert abs(got[k].p95_m - p95) <= 0.01 * abs(p95)


def test_heavy_hitters_band(spark, tables):
    got = {r.route_key: r.approx_share for r in routes.route_heavy_hitters_approx(spark, tables).collect()}
    _, rows = duck(tables, routes_sql.REQUESTS_PER_KEY_SQL)
    total = sum(n for _, n in rows)
    for k, n in rows:
        share = n / total
        if share >= 0.015:
            assert k in got
        if share < 0.005:
            assert k not in got
        if k in got:
            assert abs(got[k] - share) <= 0.1 * share


def test_decode_edge_bytes(spark):
    df = spark.createDataFrame([(b"52306",), (b" 8588\n",), (b"\xff\xfe",), (None,), (b"",), (b"n/a",),
                                (b"13872.0",), (b"-5",), (b"99999999999999999999",)], "v binary")
    got = [(r.t, r.n) for r in df.select(utf8_text(F.col("v")).alias("t"), decode_long(F.col("v")).alias("n")).collect()]
    assert got == [("52306", 52306), (" 8588\n", 8588), (None, None), (None, None), ("", None), ("n/a", None),
                   ("13872.0", None), ("-5", -5), ("99999999999999999999", None)]


def test_enrich_fetches_until_first_success(spark):
    # Requests and cache writes made up for the test.
    reqs = spark.createDataFrame(
        [(1, 1, "k", 503, "busy", None), (2, 2, "k", 200, '{"routes": []}', None),
         (3, 3, "k", 200, '{"routes": [{"summary": {"lengthInMeters": 10}}, {"summary": {"lengthInMeters": 1}}]}', None),
         (3, 3, "k", 200, '{"routes": [{"summary": {"lengthInMeters": 10}}, {"summary": {"lengthInMeters": 1}}]}', None),
         (4, 4, "k", None, None, "timeout"), (5, 5, "h", None, None, "timeout"),
         (6, 6, "k ", 200, '{"routes": [{"summary": {"lengthInMeters": 7}}]}', None)],
        "request_id bigint, requested_at bigint, route_key string, status int, body string, error string",
    ).withColumn("requested_at", F.timestamp_seconds("requested_at"))
    writes = spark.createDataFrame([("h", b"52306", 1, 0), ("h", b"n/a", 0, 0)],
                                   "key string, value binary, version bigint, written_at bigint",
                                   ).withColumn("written_at", F.timestamp_seconds("written_at"))
    served, fills = routes.enrich_requests(reqs, writes, ["requested_at", "request_id"])
    got = sorted(tuple(r) for r in served.collect())
    assert got == [(1, "k", None, "fetch", "http_error"), (2, "k", None, "fetch", "shape_error"),
                   (3, "k", 10, "fetch", "ok"), (4, "k", 10, "cache", "ok"), (5, "h", 52306, "cache", "ok"),
                   (6, "k ", 7, "fetch", "ok")]
    assert sorted(tuple(r) for r in fills.collect()) == [("k", 10), ("k ", 7)]


def test_rate_doc_scan_matches_sql(spark, tables):
    assert_matches_sql(rates.rate_doc_scan(spark, tables), tables, rates_sql.RATE_DOC_SCAN_SQL)


def test_published_codes_come_back_as_written(spark, scratch_dir):
    # Codes made up for the test.
    schema = "base_code string, currency string, rate double"
    path = f"{scratch_dir}/rates"
    rates.publish_rates(spark.createDataFrame([("007", "AAA", 1.0), ("", "AAA", 2.0), ("7", "AAA", 3.0)], schema), path)
    table = rates.publish_rates(spark.createDataFrame([("007", "BBB", 4.0)], schema), path)
    assert sorted(tuple(r) for r in table.collect()) == [("", "AAA", 2.0), ("007", "BBB", 4.0), ("7", "AAA", 3.0)]
    assert dict(table.dtypes)["base_code"] == "string"
