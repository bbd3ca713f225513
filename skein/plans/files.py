"""File conversions: CSV to Parquet, Parquet replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.plans.routes import REQUEST_COLUMNS, load_requests
from skein.session import work_dir
from skein.sinks.files import parquet_overwrite
from skein.sinks.versions import replace_table
from skein.sources.files import csv_inferred_scan, json_inferred_scan


def csv_to_parquet(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Read headerless CSV files with inferred types and replace the Parquet
    dataset at ``destination`` with them; returns the destination read back.
    The destination must be new or written earlier in this run by these
    sinks: files the job did not make are never removed."""
    parquet_overwrite(csv_inferred_scan(spark, source), destination)
    return spark.read.parquet(destination)


def parquet_overwrite_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole request log to a Parquet path, then replace it with
    only the requests answered with status 200; returns the path read back
    (no row of the first write survives)."""
    path = work_dir(spark, "requests-parquet")
    requests = load_requests(spark, tables_dir).select(*REQUEST_COLUMNS)
    parquet_overwrite(requests, path)
    parquet_overwrite(requests.where(F.col("status") == 200), path)
    return spark.read.parquet(path)


def json_feed_to_parquet(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Turn a folder of JSON files without a declared schema into the current
    table at ``destination``, in place of an earlier run's; returns it.

    Each file holds one value, an array of records or a single record, in any
    layout. Column types are merged over all records of all files: whole numbers
    are bigint, with fractions among them double; text stays text; a column
    that is null everywhere, or holds values of several kinds, is text. Columns
    are in the order of their names.
    """
    return replace_table(json_inferred_scan(spark, source, multi_line=True), destination)
