"""Versioned tables for upserts: each merge writes the next version folder.

A table lives under a root as ``v=1``, ``v=2``, ...; a merge reads the newest
version, applies the updates with ``merge_by_key`` and writes the result as
the next version. Nothing is overwritten or removed, readers of an older
version are never disturbed, and a rerun with the same updates produces a
version equal to the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from skein.operators.dedup import empty_like, merge_by_key
from skein.sinks.files import parquet_overwrite

PREFIX = "v="


def versions(spark: SparkSession, root: str, finished: bool = True) -> list[int]:
    """Version numbers under ``root``, without those whose write did not end
    unless ``finished`` is false (listed on the driver: one entry per version,
    not per file)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit() and (
                not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(name[len(PREFIX):]))
    return sorted(found)


def upsert_version(updates: DataFrame, root: str, keys: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """Merge ``updates`` into the newest version under ``root`` (or an empty
    table) and write the result as the next version; returns it."""
    spark = updates.sparkSession
    present = versions(spark, root)
    current = spark.read.parquet(f"{root}/{PREFIX}{present[-1]}") if present else empty_like(updates)
    nxt = f"{root}/{PREFIX}{max(versions(spark, root, finished=False), default=0) + 1}"
    parquet_overwrite(merge_by_key(current, updates.select(*current.columns), keys, order), nxt)
    return spark.read.parquet(nxt)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version under ``root`` and return it. Once it is
    finished, ``current_table`` reads it in place of the version before,
    whichever process wrote that one; nothing is removed."""
    nxt = f"{root}/{PREFIX}{max(versions(df.sparkSession, root, finished=False), default=0) + 1}"
    parquet_overwrite(df, nxt)
    return current_table(df.sparkSession, root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of the table under ``root``."""
    present = versions(spark, root)
    if not present:
        raise FileNotFoundError(f"{root} holds no finished version of a table")
    return spark.read.parquet(f"{root}/{PREFIX}{present[-1]}")
