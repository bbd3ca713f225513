"""Column-oriented JSON snapshots of a table, and their decoding.

A snapshot holds one chunk of a table as
``{"column": {"0": value, "1": value, ...}, ...}``: row numbers start at 0
in the chunk's sort order and every column maps row numbers to values, with
nulls as JSON null. Such documents go to key-value stores whole.

Each chunk's snapshot is a single value under the chunk's own name, whatever
its size, so callers choose chunks that a store accepts as one value. The work
before that is spread: rows are numbered across range partitions of one sort,
and fragments of ``FRAGMENT_ROWS`` rows become JSON text apart from each other.
Only finished fragments of a chunk meet in one task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.session import work_dir
from skein.sinks.files import stage

FRAGMENT_ROWS = 10_000


def number_rows(df: DataFrame, chunk: Column, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(``chunk``, ``_n``, ``_v``): the rows of each chunk numbered from 0, with
    their values. The sorted rows are written first, and each partition's
    part of a chunk is counted, so no window runs over the rows themselves."""
    place = F.monotonically_increasing_id()
    rows = df.select(chunk.cast("string").alias("chunk"), F.struct(*order).alias("_o"), F.struct(*columns).alias("_v")) \
        .orderBy("chunk", "_o", "_v").select("chunk", "_v", F.shiftright(place, 33).alias("_part"), place.alias("_place"))
    placed = stage(rows, f"{work_dir(df.sparkSession, 'snapshot-rows')}/rows")
    parts = placed.groupBy("chunk", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    before = F.sum("_rows").over(Window.partitionBy("chunk").orderBy("_part")) - F.col("_rows")  # one row for each written part
    starts = parts.select(F.col("chunk").alias("_chunk"), F.col("_part").alias("_p"), (before - F.col("_first")).alias("_shift"))
    same = (placed["_part"] == starts["_p"]) & placed["chunk"].eqNullSafe(starts["_chunk"])
    return placed.join(starts, same).select("chunk", (F.col("_place") + F.col("_shift")).alias("_n"), "_v")


def snapshot_encode(df: DataFrame, chunk: Column | str, order: Sequence[str], columns: Sequence[str],
                    fragment_rows: int = FRAGMENT_ROWS) -> DataFrame:
    """One row per chunk: ``chunk``, ``rows`` and the ``snapshot`` JSON text.

    Rows are numbered from 0 by ``order`` ascending, nulls first; rows tied on
    every order column are ordered by their values, so numbering is stable.
    Nulls are a chunk of their own, apart from empty text.
    """
    numbered = number_rows(df, F.col(chunk) if isinstance(chunk, str) else chunk, order, columns)
    fragments = numbered.groupBy("chunk", F.floor(F.col("_n") / fragment_rows).alias("_at")) \
        .agg(F.array_sort(F.collect_list(F.struct("_n", "_v"))).alias("_rows"))
    numbers = F.transform("_rows", lambda x: x["_n"].cast("string"))

    def entries(column: str) -> Column:
        text = F.to_json(F.map_from_arrays(numbers, F.transform("_rows", lambda x: x["_v"][column])))
        return F.substr(text, F.lit(2), F.length(text) - 2).alias(f"_{columns.index(column)}")

    texts = fragments.select("chunk", "_at", F.size("_rows").alias("_size"), *[entries(c) for c in columns])
    whole = texts.groupBy("chunk").agg(F.sum("_size").alias("rows"), F.array_sort(F.collect_list(
        F.struct("_at", *[f"_{i}" for i in range(len(columns))]))).alias("_fragments"))
    maps = [F.concat(F.lit(json.dumps(c) + ":{"), F.array_join(F.col(f"_fragments._{i}"), ","), F.lit("}")) for i, c in enumerate(columns)]
    return whole.select("chunk", "rows", F.concat(F.lit("{"), F.concat_ws(",", *maps), F.lit("}")).alias("snapshot"))


def snapshot_decode(snapshots: DataFrame, schema: T.StructType, chunk: str = "chunk",
                    snapshot: str = "snapshot") -> DataFrame:
    """Snapshots back to rows: (chunk, row_number, columns of ``schema``).

    Values are read under the declared types (so '007' stays text). Every
    column map of a snapshot holds the same row numbers in the same order,
    as ``snapshot_encode`` writes them.
    """
    map_schema = T.StructType([T.StructField(f.name, T.MapType(T.StringType(), f.dataType)) for f in schema.fields])
    parsed = snapshots.select(F.col(chunk).alias("chunk"), F.from_json(F.col(snapshot), map_schema).alias("_s"))
    first = schema.fields[0].name
    values = parsed.select("chunk", *[F.map_values(F.col("_s")[f.name]).alias(f"_v_{f.name}") for f in schema.fields],
                           F.map_keys(F.col("_s")[first]).alias("_keys"))
    rows = F.transform("_keys", lambda k, i: F.struct(
        k.cast("bigint").alias("row_number"),
        *[F.get(F.col(f"_v_{f.name}"), i).alias(f.name) for f in schema.fields]))
    return values.select("chunk", F.inline(rows))
