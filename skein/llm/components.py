"""Connected components of an edge table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b`` of type
    long), the component being its smallest node.

    Alternates two steps that hang each node's neighbours on the smallest of
    them, until no edge changes; the number of passes grows with the logarithm
    of the longest chain. Minima are combined before the shuffle. The edges and
    each pass are written to the shared folder, as a pass reads them several
    times and would else compute them each time.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")
    edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct() \
        .write.parquet(f"{root}/edges")
    now = spark.read.parquet(f"{root}/edges")
    seen, step = None, 0
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        now = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        hung = now.join(least, "a")
        now = hung.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                            F.struct("a", F.col("m").alias("b")))).alias("e")) \
            .select("e.a", "e.b").where("a <> b").distinct()
        path = f"{root}/pass-{step}"
        now.write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(now.select("b", "b").distinct())
