"""Account history, role dedup, directory merge and quality reports."""

from __future__ import annotations

import json

import pytest
from oracle import assert_matches_sql, normalize

from skein.operators.dedup import merge_by_key
from skein.plans import accounts, accounts_sql

CASES = [
    ("account_latest", accounts.account_latest, accounts_sql.ACCOUNT_LATEST_SQL),
    ("account_changes", accounts.account_changes, accounts_sql.ACCOUNT_CHANGES_SQL),
    ("account_location_history", accounts.account_location_history, accounts_sql.ACCOUNT_LOCATION_HISTORY_SQL),
    ("patient_latest", accounts.patient_latest, accounts_sql.PATIENT_LATEST_SQL),
    ("councillor_latest", accounts.councillor_latest, accounts_sql.COUNCILLOR_LATEST_SQL),
    ("patient_directory_merge", accounts.patient_directory_merge, accounts_sql.PATIENT_DIRECTORY_MERGE_SQL),
    ("account_quarantine", accounts.account_quarantine, accounts_sql.ACCOUNT_QUARANTINE_SQL),
    ("account_field_profile", accounts.account_field_profile, accounts_sql.ACCOUNT_FIELD_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_tables, name, job, sql):
    assert_matches_sql(job(spark, odd_tables), odd_tables, sql)


def test_merge_is_idempotent_and_order_free(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k bigint, v string, t bigint")
    updates = spark.createDataFrame([(2, "c", 2), (3, "d", 1), (2, "e", 2)], "k bigint, v string, t bigint")
    once = merge_by_key(target, updates, ["k"], ["t"])
    twice = merge_by_key(once, updates, ["k"], ["t"])
    reordered = merge_by_key(updates, target, ["k"], ["t"])
    assert normalize(once.collect()) == normalize(twice.collect()) == normalize(reordered.collect())
    assert normalize(once.collect()) == normalize([(1, "a", 1), (2, "e", 2), (3, "d", 1)])


def _feed(spark, rows):
    return spark.createDataFrame([(i, p, None, json.dumps(b) if b is not None else None)
                                  for i, (p, b) in enumerate(rows)],
                                 "landing_id bigint, poll_id bigint, fetched_at timestamp, body string")


def test_changes_and_runs_with_gap(spark):
    loc = {"location": {"lat": 1.0, "lng": 2.0}, "region": "R"}
    moved = {"location": {"lat": 5.0, "lng": 2.0}, "region": "R"}
    feed = _feed(spark, [(1, {"id": "7", "address": loc}), (2, {"id": "007", "address": loc}),
                         (3, {"id": "7", "address": moved}), (3, {"id": "8", "address": None}),
                         (4, {"id": "8", "address": None}), (5, {"id": "7", "address": moved})])
    keyed = accounts.keyed_accounts(feed)
    changes = sorted(tuple(r)[:3] for r in accounts.poll_changes(keyed, spark.range(1, 6).withColumnRenamed("id", "poll_id")).collect())
    assert changes == [(3, 7, "update"), (3, 8, "insert"), (4, 7, "delete"), (5, 7, "insert"), (5, 8, "delete")]
    history = spark.createDataFrame([], accounts.HISTORY_SCHEMA)
    for p in [1, 2, 3, 4, 5]:
        history = accounts.merge_poll_into_history(history, keyed.where(f"poll_id = {p}"), p)
    runs = sorted((r.account_id, r.from_poll, r.to_poll) for r in history.collect())
    assert runs == [(7, 1, 2), (7, 3, 3), (7, 5, 5), (8, 3, 4)]
    assert normalize(accounts.backfill_runs(keyed).collect()) == normalize(history.collect())


def test_quarantine_reasons(spark):
    # Bodies made up for the test, including deliberately broken ones.
    feed = spark.createDataFrame(
        [(1, 1, None, None), (2, 1, None, "[1]"), (3, 1, None, '{"id": "1", "address": {"location": {"lat": "x"}}}'),
         (4, 1, None, '{"email": "a"}'), (5, 1, None, '{"id": "acct-1"}'), (6, 1, None, '{"id": " 12 "}'),
         (7, 1, None, '{"id": "99999999999999999999"}')],
        "landing_id bigint, poll_id bigint, fetched_at timestamp, body string")
    got = {r.landing_id: r.reason for r in accounts.account_id_reason(feed).collect()}
    assert got == {1: "unreadable", 2: "unreadable", 3: "mistyped", 4: "no_id", 5: "bad_id", 6: None, 7: "bad_id"}
