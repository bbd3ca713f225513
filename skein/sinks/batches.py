"""Objects published in batches, each with a manifest that comes last.

Tasks store the objects one by one and report each result as a row, so an
object that the store refuses fails its batch and nothing else. The manifest of
a batch is set once all its objects are stored. Readers go by manifests, so they
never see half a batch, and a later run takes up only the batches without one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import ship_package, work_dir
from skein.sinks.files import stage
from skein.sinks.kv import kv_publish, kv_read

# Objects listed by one part of a manifest.
PART_OBJECTS = 10_000
ENTRIES = "array<struct<id:string,key:string,size_bytes:bigint,run:int>>"


def _manifest_key(batch: Column) -> Column:
    return F.concat(F.lit("manifests/"), batch)


def _store(batches: Iterator[pd.DataFrame], factory: Callable) -> Iterator[pd.DataFrame]:
    client = factory()
    for pdf in batches:
        errors = []
        for key, content in zip(pdf["key"], pdf["content"]):
            try:
                client.set_many([(key, content)])
                errors.append(None)
            except Exception as e:  # the row says what the store refused
                errors.append(f"{type(e).__name__}: {e}")
        yield pd.DataFrame({"batch": pdf["batch"], "id": pdf["id"], "key": pdf["key"], "size_bytes": pdf["content"].map(len), "error": pd.array(errors, dtype="string")})


def publish_batches(objects: DataFrame, client: Callable, run: int) -> DataFrame:
    """Store the ``objects`` (batch, id, key, content) of every batch that has
    no manifest yet, and publish the manifests of those that are complete.

    ``client`` makes a key-value client inside a task. Returns what was tried:
    batch, id, key, size_bytes and error. Keys are the caller's, so storing an
    object again replaces it. Every object needs a batch, a key and content.
    """
    spark = objects.sparkSession
    ship_package(spark)
    out = work_dir(spark, "batches")
    manifests = kv_read(objects.select(_manifest_key(F.col("batch")).alias("key")).distinct(), client).where("found")
    done = stage(manifests.select(F.substring("key", len("manifests/") + 1, 1 << 30).alias("batch")), f"{out}/done")
    tried = stage(objects.join(done, "batch", "left_anti").select("batch", F.col("id").cast("string").alias("id"), "key", "content")
                  .mapInPandas(lambda b: _store(b, client), "batch string, id string, key string, size_bytes bigint, error string"), f"{out}/tried")
    whole = tried.groupBy("batch").agg(F.count("*").alias("objects"), F.count("error").alias("refused")).where("refused = 0")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("objects") / PART_OBJECTS))
    entry = F.struct("id", "key", "size_bytes", F.lit(run).alias("run"))
    parts = tried.join(whole, "batch").groupBy("batch", part.alias("part")).agg(F.to_json(F.array_sort(F.collect_list(entry))).alias("entries")) \
        .withColumn("key", F.concat(_manifest_key(F.col("batch")), F.lit("/"), F.col("part").cast("string")))
    parts = stage(parts, f"{out}/parts")
    stage(kv_publish(parts.select("key", F.col("entries").cast("binary").alias("value")), client), f"{out}/listed")
    index = parts.groupBy("batch").agg(F.to_json(F.array_sort(F.collect_list("key"))).alias("keys"))
    stage(kv_publish(index.select(_manifest_key(F.col("batch")).alias("key"), F.col("keys").cast("binary").alias("value")), client), f"{out}/published")
    return tried


def published_objects(batches: DataFrame, client: Callable) -> DataFrame:
    """(batch, id, key, size_bytes, run) of every object in the manifests of the
    named ``batches``; batches without a manifest have no rows."""
    index = kv_read(batches.select(_manifest_key(F.col("batch")).alias("key")).distinct(), client).where("found")
    batch = F.substring("key", len("manifests/") + 1, 1 << 30)
    keys = index.select(batch.alias("batch"), F.explode(F.from_json(F.col("value").cast("string"), "array<string>")).alias("part"))
    parts = kv_read(keys.select(F.col("part").alias("key")), client).select(F.col("key").alias("part"), F.from_json(F.col("value").cast("string"), ENTRIES).alias("entries"))
    return keys.join(parts, "part").select("batch", F.inline("entries"))
