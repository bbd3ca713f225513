"""Streaming route jobs: enrichment with a live cache, and a cache watch.

``route_enrich_stream`` serves the request log as it arrives: re-delivered
requests are dropped by a streaming ``dropDuplicates`` on request_id (its
state lives in the checkpoint; use the RocksDB state store provider for
large logs), and every micro-batch is served against the cache as of the
end of the previous batch, so a key filled in one batch is a hit in the
next. Fills are written per batch, never for a failure.

``cache_watch_stream`` follows the write log of the cache and appends, per
UTC minute, the watched key's decoded distance as of the end of that
minute. The watched key's writes and the log's high-water mark are kept as
small per-batch tables; each batch appends the minutes it completes, and a
minute re-emitted by a later batch supersedes the earlier row when the
table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.bytes import decode_long
from skein.plans.routes import (classify_requests, decoded_cache, first_successes, load_cache_writes,
                                load_requests, requests_per_key, serve_requests)
from skein.session import work_dir
from skein.sources.tables import table_path
from skein.streaming.common import BATCH, ensure_table, file_stream, read_batch, read_batches, run_until_caught_up, write_batch

SERVED = "request_id bigint, route_key string, distance_m bigint, source string, outcome string"
FILLS = "key string, distance_m bigint"
WATCHED_WRITES = "key string, value binary, version bigint, written_at timestamp"
HIGH_WATER = "written_at timestamp"
MINUTES = "minute timestamp, key string, distance_m bigint"


def enrich_stream(source: str, writes: DataFrame, out: str, spark: SparkSession) -> DataFrame:
    """Serve requests arriving under ``source`` in request_id order, starting
    from the cache of ``writes`` and filling it as keys succeed."""
    parquet_overwrite_if_absent(decoded_cache(writes).select(F.col("key").alias("route_key"), "distance_m"),
                                f"{out}/initial_hits")
    ensure_table(spark, f"{out}/served", SERVED)
    ensure_table(spark, f"{out}/fills", FILLS)
    initial = spark.read.parquet(f"{out}/initial_hits")

    def process(batch: DataFrame, batch_id: int) -> None:
        filled = read_batches(spark, f"{out}/fills", FILLS, before=batch_id).select(
            F.col("key").alias("route_key"), "distance_m")
        hits = initial.unionByName(filled)
        classified = batch.persist()
        first_ok = first_successes(classified, hits, ["request_id"]).persist()
        served, fills = serve_requests(classified, hits, ["request_id"], first_ok=first_ok)
        write_batch(served, f"{out}/served", batch_id)
        write_batch(fills, f"{out}/fills", batch_id)
        first_ok.unpersist()
        classified.unpersist()

    # Replies are read where they lie, so that only short rows are shuffled and kept.
    classified = classify_requests(file_stream(spark, source)).select("request_id", "route_key", "outcome", "length_m")
    stream = classified.dropDuplicates(["request_id"])
    run_until_caught_up(stream, process, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/served", SERVED)


def parquet_overwrite_if_absent(df: DataFrame, path: str) -> None:
    """Write ``df`` once; a restart keeps the first run's table."""
    df.write.mode("ignore").parquet(path)


def minute_readings(watched: DataFrame, first: F.Column, last: F.Column, keep_undecodable: bool = False) -> DataFrame:
    """(minute, key, distance_m) for each minute in [first, last]: the key's
    current entry (greatest version, then value, then written_at) among its
    writes before the end of the minute, when that entry decodes.

    The running entry is computed over the minutes that have writes; the
    minute grid is then filled forward from the latest change at or before
    each minute. Both windows hold at most one row per minute of the span,
    which is the size of the output itself.
    """
    entry = F.struct("version", "value", "written_at")
    # The best write within each minute (an aggregate, combined map-side),
    # then the running best over the minutes: the window holds one row per
    # minute with writes, never one per write.
    per_minute = (watched.groupBy("key", F.date_trunc("minute", "written_at").alias("minute"))
                  .agg(F.max(entry).alias("_best")))
    by_minute = Window.partitionBy("key").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    changes = per_minute.select("key", "minute", F.max("_best").over(by_minute).alias("entry"))
    bounds = changes.groupBy("key").agg(F.min("minute").alias("_k0")).select(
        "key", F.greatest("_k0", first).alias("_a"), F.lit(last).alias("_b"))
    grid = bounds.select("key", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MINUTE"))).alias("minute"),
                         F.lit(None).cast(changes.schema["entry"].dataType).alias("entry"))
    fill = Window.partitionBy("key").orderBy("minute", F.col("entry").isNull().asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    both = grid.unionByName(changes).withColumn("_cur", F.last("entry", ignorenulls=True).over(fill))
    on_grid = both.where(F.col("entry").isNull()).join(bounds, "key").where(
        F.col("minute").between(F.col("_a"), F.col("_b")))
    readings = on_grid.select("minute", "key", decode_long(F.col("_cur.value")).alias("distance_m"))
    return readings if keep_undecodable else readings.where(F.col("distance_m").isNotNull())


def watch_stream(source: str, key: str, out: str, spark: SparkSession) -> DataFrame:
    """Append per-minute readings of ``key`` from cache writes arriving under
    ``source``; returns one row per minute (the latest emission wins, and
    minutes whose entry does not decode are left out)."""
    ensure_table(spark, f"{out}/watched", WATCHED_WRITES)
    ensure_table(spark, f"{out}/high_water", HIGH_WATER)
    ensure_table(spark, f"{out}/minutes", MINUTES)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("key") == F.lit(key)).select("key", "value", "version", "written_at"),
                    f"{out}/watched", batch_id)
        write_batch(batch.agg(F.max("written_at").alias("written_at")).where(F.col("written_at").isNotNull()),
                    f"{out}/high_water", batch_id)
        watched = read_batches(spark, f"{out}/watched", WATCHED_WRITES, before=batch_id + 1)
        high = read_batches(spark, f"{out}/high_water", HIGH_WATER, before=batch_id + 1).agg(
            F.max("written_at")).first()[0]
        if high is None:
            return
        emitted = read_batches(spark, f"{out}/minutes", MINUTES, before=batch_id).agg(F.max("minute")).first()[0]
        last = F.date_trunc("minute", F.lit(high))
        # Minutes are recomputed from the earliest that this batch wrote in, however late it comes.
        touched = read_batch(spark, f"{out}/watched", WATCHED_WRITES, batch_id).agg(F.min("written_at")).first()[0]
        since = [t for t in (emitted, touched) if t is not None] if emitted is not None else []
        first = F.date_trunc("minute", F.lit(min(since))) if since else F.lit(None).cast("timestamp")
        readings = minute_readings(watched, F.coalesce(first, F.lit("0001-01-01").cast("timestamp")), last,
                                   keep_undecodable=True)
        write_batch(readings, f"{out}/minutes", batch_id)

    run_until_caught_up(file_stream(spark, source), process, f"{out}/_checkpoint")
    minutes = spark.read.schema(f"{MINUTES}, {BATCH} bigint").parquet(f"{out}/minutes")
    latest = minutes.groupBy("minute").agg(F.max(F.struct(BATCH, "key", "distance_m")).alias("_m"))
    return latest.select("minute", "_m.key", "_m.distance_m").where(F.col("distance_m").isNotNull())


def busiest_route_key(spark: SparkSession, tables_dir: str) -> str | None:
    """The route key with the most distinct requests (ties: smallest key)."""
    top = requests_per_key(load_requests(spark, tables_dir)).orderBy(F.desc("requests"), "route_key").first()
    return None if top is None else top.route_key


def route_enrich_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Route enrichment as a stream over the request log, with the cache
    updated as keys fill; returns the served requests."""
    return enrich_stream(table_path(tables_dir, "route_requests"), load_cache_writes(spark, tables_dir),
                         out or work_dir(spark, "enrich-stream"), spark)


def cache_watch_stream(spark: SparkSession, tables_dir: str, key: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Once a minute (of cache-write time), the watched route key's cached
    distance; the key defaults to the busiest requested route."""
    k = key if key is not None else busiest_route_key(spark, tables_dir)
    return watch_stream(table_path(tables_dir, "cache_writes"), k, out or work_dir(spark, "cache-watch"), spark)
