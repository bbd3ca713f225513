"""Keep one row per key, chosen by an ordering, as an aggregate.

``latest_per_key`` is a grouped ``max`` over ``struct(order..., row)``. It is
an ordinary aggregate, so Spark combines map-side before the shuffle: a key
holding a third of all rows is reduced to one partial result per input task
instead of landing whole on one reducer, as a window would. Ties on the
ordering fall through to the row's own values, so the choice is the same on
every run and in every input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple
    (nulls lowest), all columns kept in their original order."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                          F.struct(*payload).alias("_row"))).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]).select(*df.columns)


def merge_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str | Column]) -> DataFrame:
    """Upsert ``updates`` into ``target``: per key the row with the greatest
    ``order`` wins. Applying the same updates again, or in another order,
    gives the same table (the merge is idempotent and commutative)."""
    return latest_per_key(target.unionByName(updates), keys, order)


def empty_like(df: DataFrame) -> DataFrame:
    """An empty frame with ``df``'s schema: the target of a first merge."""
    return df.sparkSession.createDataFrame([], df.schema)
