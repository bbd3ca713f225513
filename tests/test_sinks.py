"""Sinks never remove files the job did not write in the same run."""

from __future__ import annotations

import os

import pytest

from skein.sinks.files import parquet_compact, parquet_overwrite


def test_overwrite_refuses_foreign_path(spark, scratch_dir):
    foreign = os.path.join(scratch_dir, "someone-elses")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as f:
        f.write("not ours")
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(FileExistsError):
        parquet_overwrite(df, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_overwrite_replaces_own_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ours")
    parquet_overwrite(spark.createDataFrame([(1,), (2,)], "a int"), path)
    parquet_overwrite(spark.createDataFrame([(3,)], "a int"), path)
    assert [r.a for r in spark.read.parquet(path).collect()] == [3]


def test_compact_caps_rows_per_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "compact")
    parquet_compact(spark.range(25).toDF("a"), path, writers=1, max_records=10)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) == 3 and spark.read.parquet(path).count() == 25


def test_partition_replace_keeps_other_partitions(spark, scratch_dir):
    from skein.sinks.files import parquet_partitions_replace

    path = os.path.join(scratch_dir, "raw")
    first = spark.createDataFrame([("account", "a1"), ("account", "a2"), ("patient", "p1")], "feed string, record string")
    parquet_partitions_replace(first, path, "feed")
    parquet_partitions_replace(spark.createDataFrame([("patient", "p2")], "feed string, record string"), path, "feed")
    got = sorted((r.feed, r.record) for r in spark.read.parquet(path).collect())
    assert got == [("account", "a1"), ("account", "a2"), ("patient", "p2")]


def test_upsert_versions_rerun_changes_nothing(spark, scratch_dir):
    from skein.sinks.versions import upsert_version, versions

    root = os.path.join(scratch_dir, "table")
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k bigint, v string, t bigint")
    later = spark.createDataFrame([(2, "c", 2), (3, "d", 1)], "k bigint, v string, t bigint")
    v1 = sorted(map(tuple, upsert_version(first, root, ["k"], ["t"]).collect()))
    v2 = sorted(map(tuple, upsert_version(later, root, ["k"], ["t"]).collect()))
    v3 = sorted(map(tuple, upsert_version(later, root, ["k"], ["t"]).collect()))
    assert v1 == [(1, "a", 1), (2, "b", 1)]
    assert v2 == v3 == [(1, "a", 1), (2, "c", 2), (3, "d", 1)]
    assert versions(spark, root) == [1, 2, 3]
    assert sorted(map(tuple, spark.read.parquet(os.path.join(root, "v=1")).collect())) == v1


def test_account_latest_rerun_over_same_polls(spark, tables, scratch_dir):
    from skein.plans import accounts

    root = os.path.join(scratch_dir, "accounts")
    once = sorted(map(tuple, accounts.account_latest(spark, tables, table_root=root).collect()))
    twice = sorted(map(tuple, accounts.account_latest(spark, tables, table_root=root).collect()))
    assert once == twice and len(once) > 0
