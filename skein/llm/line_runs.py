"""Lines that many documents share, kept in levelled sorted runs of hashes.

Documents come in batches. Each batch adds one run: its distinct lines as
hashes, with the number of documents and the greatest id that hold them, sorted
and bucketed by hash. Whenever a level has enough runs they are merged into
one of the next level, so a history of any length is a few runs, and a line is
rewritten once a level. To clean a batch, its lines are merge-joined to the
runs, which are read in their order and never shuffled again.

Runs are Parquet tables of the session's catalog, named for the batches they
cover. A merged run stands in for those whose batches it covers, so nothing is
removed, and a run that was cut off while being written doesn't count.
Everything is Spark SQL.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import work_dir
from skein.sources.tables import read_table

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
MERGED_RUNS = 4
# A line held by more than one in so many of all (line, document) pairs is matched by broadcast; fewer than this many can be.
FREQUENT_SHARE = 10_000
SPACES = " \t\n\x0b\x0c\r"
_SPAN = re.compile(r"_(\d{8})_(\d{8})$")


class LineRuns(NamedTuple):
    """A store of line runs: the prefix of its tables' names, the folder of its
    files and the number of buckets of every run."""

    name: str
    folder: str
    buckets: int = 64


def line_key(line: Column) -> Column:
    """A line without white space at its ends, and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(docs: DataFrame, text_col: str) -> Column:
    return F.split(F.coalesce(docs[text_col], F.lit("")), "\n", -1)


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """(doc, row, at, line, check) of every line that is long enough; ``row``
    tells texts of equal ids apart. 96 bits stand for a line."""
    key = line_key(F.col("_line"))
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("row"), F.posexplode(_lines(docs, text_col)).alias("at", "_line")) \
        .where(F.char_length(key) >= least_chars) \
        .select("doc", "row", "at", F.xxhash64(key).alias("line"), (F.crc32(key) - (1 << 31)).cast("int").alias("check"))


def current_runs(spark: SparkSession, store: LineRuns) -> list[tuple[int, int, str]]:
    """(first batch, last batch, table) of the runs that are in force."""
    names = [t.name for t in spark.catalog.listTables(pattern=f"{store.name}_*")]
    spans = sorted((int(m[1]), -int(m[2]), n) for n in names if (m := _SPAN.search(n)) and n[:m.start()] == store.name)
    runs: list[tuple[int, int, str]] = []
    for first, last, name in spans:
        if not runs or -last > runs[-1][1]:
            runs.append((first, -last, name))
    return runs


def _write_run(rows: DataFrame, store: LineRuns, first: int, last: int) -> None:
    name = f"{store.name}_{first:08}_{last:08}"
    rows.repartition(store.buckets, "line", "check").write.bucketBy(store.buckets, "line", "check").sortBy("line", "check") \
        .option("path", f"{work_dir(rows.sparkSession, store.folder)}/{name}").saveAsTable(name)


def _merged(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row a line over several runs. Their files are read as one table:
    a union of bucketed tables can be taken for bucketed when it isn't."""
    files = [f for name in tables for f in spark.table(name).inputFiles()]
    rows = spark.read.schema(spark.table(tables[0]).schema).parquet(*files) if files else spark.table(tables[0])
    return rows.groupBy("line", "check").agg(F.sum("documents").alias("documents"), F.max("latest").alias("latest"))


def add_lines(docs: DataFrame, store: LineRuns, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> None:
    """Add the lines of the next batch of documents as a run of its own, and
    merge the runs of each level that has ``MERGED_RUNS`` of them.

    A document must come in one batch only. Rows that share an id are one
    document; rows without an id add nothing.
    """
    spark = docs.sparkSession
    batch = max((last for _, last, _ in current_runs(spark, store)), default=-1) + 1
    held = _hashed_lines(docs, id_col, text_col, least_chars).select("line", "check", "doc").distinct()
    _write_run(held.groupBy("line", "check").agg(F.count("*").alias("documents"), F.max("doc").alias("latest")), store, batch, batch)
    size = MERGED_RUNS
    while (batch + 1) % size == 0:
        runs = [r for r in current_runs(spark, store) if r[0] > batch - size]
        _write_run(_merged(spark, [name for _, _, name in runs]), store, batch + 1 - size, batch)
        size *= MERGED_RUNS


def drop_common_lines(docs: DataFrame, store: LineRuns, id_col: str = "doc_id", text_col: str = "text",
                      least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that at least ``least_documents`` documents of
    the store hold, except in the one with the greatest id.

    Adds ``n_lines`` (before), ``n_dropped`` and ``kept``, the other lines
    joined again. Lines are compared by ``line_key``; shorter ones than
    ``least_chars`` stay. A null or empty text is one empty line. Rows without
    an id keep all their lines. Columns of the added names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "kept")
    lines = _hashed_lines(docs, id_col, text_col, least_chars)
    tables = [name for _, _, name in current_runs(spark, store)]
    if tables:
        known = _merged(spark, tables) if len(tables) > 1 else spark.table(tables[0])
        common = known.where(F.col("documents") >= least_documents)
        pairs = known.agg(F.sum("documents")).first()[0] or 0
        frequent = common.where(F.col("documents") * FREQUENT_SHARE > pairs)
        # Frequent lines, fewer than FREQUENT_SHARE, are matched first, and go through the merge under spread keys that match nothing.
        spread = F.when(F.col("_often").isNull(), F.col("line")).otherwise(F.xxhash64("doc", "at"))
        marked = lines.join(F.broadcast(frequent.select("line", "check", F.col("latest").alias("_often"))), ["line", "check"], "left") \
            .withColumn("line", spread).withColumn("check", F.when(F.col("_often").isNull(), F.col("check")))
        rare = common.where(F.col("documents") * FREQUENT_SHARE <= pairs)
        dropped = marked.join(rare, ["line", "check"], "left").where(F.col("doc") != F.coalesce("_often", "latest"))
    else:
        dropped = lines.where("false")
    places = dropped.groupBy("doc", "row").agg(F.collect_set("at").alias("_dropped"))
    same = (docs[id_col] == places["doc"]) & (F.xxhash64(docs[text_col]) == places["row"])
    rows = docs.join(places, same, "left").drop("doc", "row").withColumn("_lines", _lines(docs, text_col))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    n_dropped = F.coalesce(F.size("_dropped"), F.lit(0))
    return rows.withColumns({
        "n_lines": F.size("_lines").cast("long"), "n_dropped": n_dropped.cast("long"),
        "kept": F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text_col), F.lit("")))
                 .otherwise(F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))}).drop("_lines", "_dropped")


def common_lines_query(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """All documents, which came in batches in the order of their ids, without
    the lines that three or more of them share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    name = work_dir(spark, "lines").rsplit("/", 1)[-1].replace("-", "_")
    store = LineRuns(name, name, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    borders = [None, *sorted(set(cuts)), None]
    for after, upto in zip(borders[:-1], borders[1:]):
        batch = docs if after is None else docs.where(F.col("doc_id") > after)
        add_lines(batch if upto is None else batch.where(F.col("doc_id") <= upto), store)
    return drop_common_lines(docs, store).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
