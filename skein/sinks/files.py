"""File sinks: Parquet and CSV writers and their read-back manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per Parquet file when publishing rate tables.
MAX_RECORDS_PER_FILE = 100_000

# Paths written by these sinks in this process. A sink replaces files only
# at a path it wrote itself in the same run; any other existing path is
# left alone and the write fails instead.
_WRITTEN: set[str] = set()


def _key(path: str) -> str:
    return path.rstrip("/").replace("file:///", "/").replace("file:/", "/")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replaceable(df: DataFrame, path: str) -> str:
    """The write mode for ``path``: 'overwrite' when the path is new or was
    written by these sinks earlier in this run; otherwise the write is
    refused, so files the job did not make are never removed."""
    if _key(path) not in _WRITTEN and _exists(df.sparkSession, path):
        raise FileExistsError(f"{path} exists and was not written by this run; refusing to replace it")
    _WRITTEN.add(_key(path))
    return "overwrite"


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path``: no earlier file survives. Only a
    path this run created (or a new one) may be replaced."""
    df.write.mode(replaceable(df, path)).parquet(path)


def parquet_compact(df: DataFrame, path: str, writers: int = 1,
                    max_records: int = MAX_RECORDS_PER_FILE) -> None:
    """Overwrite ``path`` through ``writers`` tasks, at most ``max_records``
    rows per file. Fewer writers give fewer, larger files; each writer still
    rolls to a new file at the row cap, so no file grows without bound."""
    (df.repartition(writers).write.mode(replaceable(df, path))
       .option("maxRecordsPerFile", max_records).parquet(path))


def parquet_partitions_replace(df: DataFrame, path: str, partition_by: str,
                               max_records: int = MAX_RECORDS_PER_FILE) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite), so
    publishing one base or feed leaves the others in place. Each task writes
    its own rows of every partition (no shuffle by the partition column, so
    a partition holding most rows is still written by many tasks), and no
    file exceeds ``max_records`` rows."""
    (df.write.mode(replaceable(df, path))
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", max_records)
       .partitionBy(partition_by).parquet(path))


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under ``path`` with its row count, computed by
    the scan itself from the hidden file-path column (no listing on the
    driver)."""
    return (spark.read.parquet(path)
            .groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("file_rows")))


def csv_write(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite ``path`` with CSV files; values with commas, quotes or line
    breaks are quoted and surrounding spaces kept, so they read back
    unchanged (read with ``multiLine`` and ``escape='"'``)."""
    (df.write.mode(replaceable(df, path)).option("header", header).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back: one job, and the
    returned frame's lineage starts at the written files (cheaper than an
    RDD checkpoint, which computes its input a second time to save it)."""
    df.write.mode(replaceable(df, path)).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_apart(df: DataFrame, path: str, side: Column, sides: tuple[str, str] = ("good", "rejects")) -> None:
    """Write the rows of ``df`` into two tables under ``path`` in one pass:
    ``path/<sides[0]>`` where ``side`` is true and ``path/<sides[1]>``
    otherwise (a partitioned write, so the input is computed once)."""
    kind = F.when(side, F.lit(sides[0])).otherwise(F.lit(sides[1]))
    df.withColumn("_side", kind).write.mode(replaceable(df, path)).partitionBy("_side").parquet(path)


def read_side(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """One table written by ``write_apart`` (empty when no row went there);
    the side is a partition, so only its files are read."""
    return (spark.read.schema(f"{schema}, _side string").parquet(path)
            .where(F.col("_side") == name).drop("_side"))
