"""Appointment jobs, jobs over rate publications, and state across runs."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest
from oracle import assert_matches_sql, duck
from pyspark.sql import functions as F

from skein.plans import (accounts, feeds, health, health_sql, publications, publications_sql, routes, routes_sql, schedule,
                         schedule_sql)
from skein.plans.routes import distinct_outcomes, load_requests
from skein.sinks.versions import current_table
from skein.streaming.routes import watch_stream

CASES = [
    ("appointment_locations", schedule.appointment_locations, schedule_sql.APPOINTMENT_LOCATIONS_SQL),
    ("councillor_load", schedule.councillor_load, schedule_sql.COUNCILLOR_LOAD_SQL),
    ("appointment_double_bookings", schedule.appointment_double_bookings, schedule_sql.APPOINTMENT_DOUBLE_BOOKINGS_SQL),
    ("rate_cross_rates", publications.rate_cross_rates, publications_sql.RATE_CROSS_RATES_SQL),
    ("rate_movements", publications.rate_movements, publications_sql.RATE_MOVEMENTS_SQL),
    ("cache_revalidate", routes.cache_revalidate, routes_sql.CACHE_REVALIDATE_SQL),
    ("rate_publication_gaps", publications.rate_publication_gaps, publications_sql.RATE_PUBLICATION_GAPS_SQL),
    ("cache_hit_ratio_daily", health.cache_hit_ratio_daily, health_sql.CACHE_HIT_RATIO_DAILY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_tables, name, job, sql):
    assert_matches_sql(job(spark, small_tables), small_tables, sql)


def test_revalidation_matches_sql_on_odd_rows(spark, odd_tables):
    assert_matches_sql(routes.cache_revalidate(spark, odd_tables), odd_tables, routes_sql.CACHE_REVALIDATE_SQL)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_month_averages_match_sql(spark, request, folder):
    # Means of a month often lie halfway between two roundings, so they are compared as numbers.
    tables = request.getfixturevalue(folder)
    cols, want = duck(tables, publications_sql.RATE_MONTH_AVERAGES_SQL)
    got = publications.rate_month_averages(spark, tables)
    assert got.columns == cols
    got, want = sorted(map(tuple, got.collect()), key=repr), sorted(want, key=repr)
    assert [r[:4] + r[5:] for r in got] == [r[:4] + r[5:] for r in want] and want
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], rel=1e-12)


def test_month_averages_over_gaps(spark):
    # Rates made up for the test: EUR on 30 January, then nothing until 2 March; GBP from 2 March on.
    at = lambda d: int(dt.datetime.fromisoformat(d).replace(tzinfo=dt.timezone.utc).timestamp())
    rates = spark.createDataFrame([("X", at("2026-01-30T00:00:00"), "EUR", 2.0), ("X", at("2026-01-30T23:59:59"), "EUR", 4.0),
                                   ("X", at("2026-03-02T00:00:00"), "EUR", 7.0), ("X", at("2026-03-02T00:00:00"), "GBP", 1.0),
                                   ("X", at("2026-03-04T12:00:00"), "GBP", 4.0), ("X", 2 ** 60, "GBP", 9.0)],
                                  "base_code string, time_last_update_unix long, currency string, rate double")
    got = sorted((r.currency, r.month.isoformat(), r.days, r.average_rate, r.closing_rate) for r in publications.month_averages(rates).collect())
    assert got == [("EUR", "2026-01-01", 2, 4.0, 4.0), ("EUR", "2026-03-01", 4, 6.25, 7.0), ("GBP", "2026-03-01", 3, 2.0, 4.0)]
    assert publications.month_averages(rates.where("rate < 0")).count() == 0


def test_renewed_cache_needs_no_second_run(spark, small_tables, scratch_dir):
    root = f"{scratch_dir}/cache"
    replaced = {r.route_key: r.length_m for r in routes.cache_revalidate(spark, small_tables, root).collect()}
    stored = {r.key: r.value for r in current_table(spark, root).collect()}
    assert replaced and all(bytes(stored[k]) == str(m).encode() for k, m in replaced.items())
    assert routes.cache_revalidate(spark, small_tables, root).count() == 0


def test_overlaps_match_brute_force(spark):
    # Appointments made up for the test, from a minute to many days long.
    draw = random.Random(3)
    rows = [(i, draw.randrange(3), draw.randrange(0, 40_000) * 30, draw.choice([None, 0, 1, 2, 30, 64, 65, 5000])) for i in range(300)]
    made = spark.createDataFrame(rows, "id long, councillor_id long, at long, duration_min long") \
        .withColumn("starts_at", F.timestamp_seconds("at"))
    got = {(r.first_id, r.second_id): r.overlap_minutes for r in schedule.overlapping(made).collect()}
    want = {}
    for (i, c, a, m), (j, d, b, n) in itertools.combinations(rows, 2):
        both = min(a + (m or 0) * 60, b + (n or 0) * 60) - max(a, b)
        if c == d and m and n and both > 0:
            want[i, j] = both / 60
    assert got == pytest.approx(want) and want


def _tables(spark, folder, lat, poll, user=7):
    account = {"id": "7", "address": {"location": {"lat": lat, "lng": 1.0}, "region": "North"}}
    spark.createDataFrame([(poll, poll, json.dumps(account))], "landing_id long, poll_id long, body string") \
        .withColumn("fetched_at", F.timestamp_seconds("poll_id")).write.parquet(f"{folder}/account_feed.parquet")
    spark.createDataFrame([(1, user, "2026", "2026", None, "w", user)], "id long, user_id long, created string, updated string, "
                          "guardian_phone_number string, ward string, at long") \
        .withColumn("fetched_at", F.timestamp_seconds("at")).drop("at").write.parquet(f"{folder}/patient_feed.parquet")
    return folder


def test_directory_follows_accounts_and_lost_accounts(spark, scratch_dir):
    root = f"{scratch_dir}/directory"

    def merged(folder):
        return [(r.patients_id, r.patients_latitude) for r in accounts.patient_directory_merge(spark, folder, root).collect()]

    first, moved = _tables(spark, f"{scratch_dir}/a", 9.0, 1), _tables(spark, f"{scratch_dir}/b", 5.0, 2)
    assert merged(first) == [(1, 9.0)]
    assert merged(moved) == merged(first) == [(1, 5.0)]
    assert merged(_tables(spark, f"{scratch_dir}/c", 5.0, 3, user=8)) == []


def test_late_cache_writes_change_earlier_minutes(spark, scratch_dir):
    source = f"{scratch_dir}/writes"

    def land(*rows):
        spark.createDataFrame(rows, "key string, value binary, version long, at long") \
            .withColumn("written_at", F.timestamp_seconds("at")).drop("at").coalesce(1).write.mode("append").parquet(source)
        return [r.distance_m for r in watch_stream(source, "k", f"{scratch_dir}/out", spark).orderBy("minute").collect()]

    assert land(("k", b"10", 1, 0), ("other", b"1", 1, 200)) == [10, 10, 10, 10]
    assert land(("k", b"20", 2, 70)) == [10, 20, 20, 20]


def test_replies_that_are_no_array_fail(spark, scratch_dir):
    bodies = {"good": '[{"id": 7}, {"id": 8}]', "object": '{"id": 7}', "cut": '[{"id": 7}', "empty": "[]"}
    for name, body in bodies.items():
        with open(f"{scratch_dir}/{name}.json", "w") as f:
            f.write(body)
    rows = feeds.rest_json_scan(spark, [f"file://{scratch_dir}/{n}.json" for n in [*bodies, "missing"]]).collect()
    assert sorted((r.url.split("/")[-1], r.failed, r.id) for r in rows if r.id) == [("good.json", False, "7"), ("good.json", False, "8")]
    assert sorted(r.url.split("/")[-1] for r in rows if r.failed) == ["cut.json", "missing.json", "object.json"]
    assert len(rows) == 5


def test_replies_are_not_shuffled(spark, small_tables):
    plan = distinct_outcomes(load_requests(spark, small_tables))._jdf.queryExecution().optimizedPlan().toString()
    assert "body" not in plan.split("Project")[0]
