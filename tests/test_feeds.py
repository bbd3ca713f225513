"""Feed landing, schedule parsing, CSV export, file jobs and fetch health."""

from __future__ import annotations

import json

from oracle import assert_matches_sql, duck, normalize
from pyspark.sql import functions as F

from skein.plans import care, feeds, feeds_sql, files, files_sql, health, health_sql


def test_appointments_match_sql(spark, tables):
    assert_matches_sql(feeds.appointment_parse(spark, tables), tables, feeds_sql.APPOINTMENT_PARSE_SQL)


def test_availability_matches_sql(spark, tables):
    got = feeds.availability_parse(spark, tables)
    assert_matches_sql(got.drop("slots"), tables, feeds_sql.AVAILABILITY_HEADER_SQL)
    _, bodies = duck(tables, "SELECT landing_id, body FROM schedule_feed WHERE feed = 'availability' "
                             "AND json_type(try_cast(body AS JSON)) = 'OBJECT'")
    want = {}
    for lid, body in bodies:
        slots = json.loads(body).get("slots")
        want[lid] = None if not isinstance(slots, list) else [
            (s.get("from") if isinstance(s.get("from"), str) else None,
             s.get("to") if isinstance(s.get("to"), str) else None) if isinstance(s, dict) else None
            for s in slots]
    rows = {r.landing_id: None if r.slots is None else [None if s is None else (s["from"], s["to"]) for s in r.slots]
            for r in got.collect()}
    assert rows == want


def test_feed_landing_keeps_every_row(spark, tables):
    got = feeds.feed_landing(spark, tables)
    counts = {r.feed: r["count"] for r in got.groupBy("feed").count().collect()}
    _, rows = duck(tables, "SELECT 'account', count(*) FROM account_feed UNION ALL "
                           "SELECT 'patient', count(*) FROM patient_feed UNION ALL "
                           "SELECT 'councillor', count(*) FROM councillor_feed UNION ALL "
                           "SELECT feed, count(*) FROM schedule_feed GROUP BY feed")
    assert counts == dict(rows)
    assert got.where(F.col("url").isNull()).count() == 0
    pat = got.where("feed = 'patient'").select("record").collect()
    _, prow = duck(tables, "SELECT id, user_id, created, updated, guardian_phone_number, ward FROM patient_feed")
    keys = ["id", "user_id", "created", "updated", "guardian_phone_number", "ward"]
    assert normalize([tuple(json.loads(r.record)[k] for k in keys) for r in pat]) == normalize(prow)


def test_csv_export_round_trip(spark, tables):
    got = feeds.account_csv_export(spark, tables)
    parsed = care.account_parse(spark, tables)
    p = parsed.agg(F.max("poll_id")).first()[0]
    want = parsed.where((F.col("poll_id") == p) & (
        F.col("corrupt_record").isNull() | F.col("id").isNotNull() | F.col("address").isNotNull()))
    def norm_row(r):
        d = r.asDict()
        a = d["address"]
        if isinstance(a, str):
            a = json.loads(a)
        elif a is not None:
            a = json.loads(json.dumps(a.asDict(recursive=True)))
        d["address"] = json.dumps(a, sort_keys=True) if a is not None else None
        return tuple(None if v == "" else v for k, v in d.items() if k not in ("landing_id", "poll_id", "fetched_at", "corrupt_record"))
    assert sorted(map(norm_row, got.collect()), key=repr) == sorted(map(norm_row, want.collect()), key=repr)


def test_parquet_overwrite_keeps_only_second(spark, tables):
    assert_matches_sql(files.parquet_overwrite_requests(spark, tables), tables,
                       files_sql.PARQUET_OVERWRITE_SQL)


def test_fetch_outcome_summary(spark, tables):
    assert_matches_sql(health.fetch_outcome_summary(spark, tables), tables, health_sql.FETCH_OUTCOME_SUMMARY_SQL)


def test_rest_fetch_rows_never_fails_the_job(spark, small_tables):
    got = feeds.rest_fetch_rows(spark, small_tables, timeout=2.0).collect()
    _, n = duck(small_tables, "SELECT count(DISTINCT route_key) FROM route_requests")
    assert len(got) == n[0][0]
    assert all((r.status is not None) or (r.error is not None) for r in got)
    assert all(r.url.startswith("https://") and "{" not in r.url for r in got)
