"""Shared pieces of the streaming jobs: sources, idempotent batch writes.

Every stream here runs ``foreachBatch`` with a checkpoint. Each micro-batch
writes its output into a partition named by its batch id with dynamic
partition overwrite, so a batch that is retried after a failure replaces
its own partition instead of appending a second copy, and a restart from
the checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` (a landing folder, or
    one file, which is watched on its own)."""
    schema = spark.read.parquet(path).schema
    if os.path.basename(path.rstrip("/")).endswith(".parquet"):
        # A single file: watch it alone through a one-file glob.
        path = path.rstrip("/")[:-1] + "[" + path.rstrip("/")[-1] + "]"
    # Without this, files a week older than the newest one are passed over.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write this batch's partition of the table at ``path``. Only a retry
    of the same batch finds the partition present, and then replaces the
    stream's own output for that batch, never any other file."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty batch-partitioned table at ``path`` unless one exists."""
    spark.createDataFrame([], f"{schema}, {BATCH} bigint").write.mode("ignore").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all written batches (optionally only those before a batch
    id), without the batch column. The table must exist (``ensure_table``)."""
    df = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df.drop(BATCH)


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path).where(F.col(BATCH) == batch_id).drop(BATCH)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; a later
    run with the same checkpoint continues where this one ended."""
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
