"""Landed tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Where a landed table lives: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table. Callers select the columns they need so the
    Parquet scan reads only those (the plan shows them in ``ReadSchema``)."""
    return spark.read.parquet(table_path(tables_dir, name))
