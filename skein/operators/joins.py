"""Equi-joins that stay balanced when one key holds a large share of rows.

``hot_key_join`` counts rows per key on the large side (a grouped count,
combined map-side), and treats as hot every key with more rows than one task
should take. The hot-key table has at most ``rows / rows_per_task`` entries,
so collecting and broadcasting it is bounded by the data size over the task
size (about 10^5 small rows for 10^11 input rows at the default). Rows of a hot key are
spread over ``ceil(count / rows_per_task)`` salts; only the matching rows of
the other side are replicated once per salt. Keys below the threshold keep
salt 0 and join exactly as a plain equi-join would.

The salt is a hash of the row's values, so a task that runs again, over rows
in another order, deals every row to the same salt and none is lost or
doubled. Exact copies of a row share a salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(``_hot_key``, ``_salts``) for keys with more than ``rows_per_task``
    rows; at most count(df) / rows_per_task rows."""
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > rows_per_task)
            .select("_hot_key", F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts")))


def hot_key_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner",
                 rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key`` (inner or
    left), with the rows of hot keys split across several tasks. The result
    has the columns of both sides.

    The hot-key list is computed first (a combined count whose result is
    bounded as above); when no key is hot the plain equi-join is returned.
    """
    spark = big.sparkSession
    found = hot_keys(big, big_key, rows_per_task).collect()
    if not found:
        return big.join(small, big[big_key] == small[small_key], how)
    key_type = big.schema[big_key].dataType.simpleString()
    hot = F.broadcast(spark.createDataFrame(found, f"_hot_key {key_type}, _salts int"))
    # By the row's values: a task that runs again deals its rows alike.
    row = F.xxhash64(*[big[f.name] for f in big.schema.fields if f.dataType.typeName() not in ("map", "variant")])
    salted_big = (big.join(hot, big[big_key] == hot["_hot_key"], "left")
                  .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                              .otherwise(F.pmod(row, F.col("_salts")).cast("int")))
                  .drop("_hot_key", "_salts"))
    salted_small = (small.join(hot, small[small_key] == hot["_hot_key"], "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                                                   .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
                    .drop("_hot_key", "_salts")
                    .withColumnRenamed("_salt", "_salt_s"))
    cond = (salted_big[big_key] == salted_small[small_key]) & (salted_big["_salt"] == salted_small["_salt_s"])
    return salted_big.join(salted_small, cond, how).drop("_salt", "_salt_s")
