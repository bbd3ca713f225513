"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut at its quantiles into equally full steps, the steps of one
document are a cell of a cube, and the curve visits all cells so that
neighbours on it are neighbours in the cube. Shards are runs of the curve
with equal row counts, and files are shorter runs, so the minima and maxima
that Parquet keeps per file skip most files for a filter on any of the
columns, not only on the first.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.session import ship_package, work_dir
from skein.sources.tables import read_table

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of cells given as (dimension, row), each
    coordinate having ``bits`` bits; Skilling's transform, on all rows at once."""
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


def _number(docs: DataFrame, name: str) -> Column:
    """A column as a number in the same order; of texts, the first seven bytes."""
    column = docs[name]
    if docs.schema[name].dataType.typeName() in ("string", "binary"):
        head = F.rpad(F.substring(F.hex(column), 1, 14), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return (column.cast("timestamp") if docs.schema[name].dataType.typeName() == "date" else column).cast("double")


def curve_position(docs: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """Hilbert index of each row over ``columns``; nulls are in the first step.
    The quantiles are computed over all rows, ``2 ** bits - 1`` a column."""
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    numbers = [_number(docs, c) for c in columns]
    cuts = docs.agg(*[F.percentile_approx(n, steps, 1000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    cuts = [np.array(c if c is not None else [], dtype=float) for c in cuts]

    @F.pandas_udf("long")
    def position(*values: pd.Series) -> pd.Series:
        cells = [np.where(v.isna(), 0, np.searchsorted(c, v.fillna(0), "left")) for c, v in zip(cuts, values)]
        return pd.Series(hilbert_index(np.stack(cells), bits))

    return position(*numbers)


def write_shards(docs: DataFrame, path: str, columns: list[str], id_col: str = "doc_id", shards: int = 16) -> DataFrame:
    """Write ``docs`` under ``path`` as Parquet folders ``shard=0`` and so on,
    each a run of the curve, and return them with ``curve`` (position on the
    curve), ``shard`` and ``slot`` (position in the shard, without gaps).

    Row counts of shards differ by one at most. Rows that agree in curve
    position and id can't be told apart and stay together, which can move a
    count by their number. Shards beyond the number of rows stay empty. All
    columns of ``docs`` are kept, except for any named ``curve`` or ``shard``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("curve", "shard")
    curve = curve_position(docs, columns)
    root = work_dir(spark, "curve")
    place = F.monotonically_increasing_id()
    docs.select(curve.alias("curve"), F.col(id_col).alias("id")).orderBy("curve", "id") \
        .withColumns({"part": F.shiftright(place, 33), "at": place.bitwiseAND((1 << 33) - 1)}).write.parquet(f"{root}/order")
    order = spark.read.parquet(f"{root}/order")
    parts = order.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")  # one row for each written part
    ranked = order.join(parts.select("part", before.alias("before")), "part").select("curve", "id", (F.col("before") + F.col("at")).alias("rank"))
    rows = order.count()
    firsts = [-(-k * rows // shards) for k in range(1, shards)]
    borders = ranked.where(F.col("rank").isin([r for r in firsts if r < rows])).orderBy("rank").collect()
    by_rank = {b["rank"]: b for b in borders}

    kind = order.schema["id"].dataType
    here = F.struct("curve", F.col(id_col).alias("id"))
    beyond = [(here >= F.struct(F.lit(b["curve"]).alias("curve"), F.lit(b["id"]).cast(kind).alias("id"))).cast("int")
              for b in (by_rank[r] for r in firsts if r in by_rank)]
    shard = reduce(lambda a, b: a + b, beyond, F.lit(0))
    docs.withColumn("curve", curve).withColumn("shard", shard) \
        .repartitionByRange("shard", "curve", id_col).sortWithinPartitions("shard", "curve", id_col) \
        .write.partitionBy("shard").parquet(path)
    return read_shards(spark.read.schema(T.StructType([*docs.schema, T.StructField("curve", T.LongType()), T.StructField("shard", T.IntegerType())]))
                       .parquet(path), id_col)


def read_shards(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of written shards, read as ``files``, with their ``slot``."""
    rows = files.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    files = rows.groupBy("shard", "_file").agg(F.min(F.struct("curve", id_col)).alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("first", "_file")) - F.col("rows")
    return rows.join(files.select("_file", before.alias("_before")), "_file") \
        .withColumn("slot", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def hilbert_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards ordered by source, language, length and id."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, work_dir(spark, "shards"), ["source", "lang", "n_chars", "doc_id"]).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "curve")
