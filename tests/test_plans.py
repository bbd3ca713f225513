"""Physical plans: pruned scans, pushed filters, no Python in JVM-only jobs."""

from __future__ import annotations

import re

import pytest

from skein.plans import accounts, care, rates, routes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


def test_flagship_scans_only_needed_columns(spark, tables):
    plan = _plan(care.patient_locations(spark, tables))
    account_scans = _scans(plan, "account_feed")
    assert account_scans and all("ReadSchema: struct<poll_id:bigint,body:string>" in s for s in account_scans)
    assert all(re.search(r"PushedFilters: \[[^]]*EqualTo\(poll_id,\d+\)", s) for s in account_scans)
    for scan in _scans(plan, "patient_feed"):
        assert "guardian_phone_number" not in scan and "created" not in scan and "updated" not in scan


def test_route_jobs_read_only_needed_columns(spark, tables):
    plan = _plan(routes.route_top_keys(spark, tables))
    scans = _scans(plan, "route_requests")
    assert scans and all("ReadSchema: struct<request_id:bigint,route_key:string>" in s for s in scans)


@pytest.mark.parametrize("job", [care.patient_locations, care.account_parse, accounts.account_changes,
                                 rates.rates_latest, routes.route_top_keys, routes.cache_value_decode,
                                 routes.route_heavy_hitters_approx])
def test_no_python_evaluation(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_dedup_is_hash_based(spark, tables):
    plan = _plan(routes.route_request_dedup(spark, tables))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_per_key_choices_combine_before_the_shuffle(spark, tables):
    plan = _plan(routes.current_cache(routes.load_cache_writes(spark, tables)))
    assert "partial_max" in plan
    plan = _plan(routes.requests_per_key(routes.load_requests(spark, tables)))
    assert "partial_count" in plan
