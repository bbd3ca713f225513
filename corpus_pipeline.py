"""From raw documents to training samples, stage by stage.

Each stage takes the documents that the one before it kept, as ``(spark,
docs, sf_dir)``, and returns the documents it keeps, with the columns of the
``documents`` table; the last returns sampled segmentations. ``sf_dir`` is
the folder of tables that holds labels and benchmark items. ``run`` writes
the result of each stage and reads it for the next one, so a lost executor
costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.contamination import without_benchmark
from skein.llm.jaccard_join import similar_groups
from skein.llm.pseudonyms import pseudonymise, secret_key
from skein.llm.segmentations import segment_documents
from skein.llm.site_quality import document_quality
from skein.session import work_dir
from skein.sources.tables import read_table


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a number of its own, ``row``, as ids may be
    repeated or null. Written, so that the numbers stay when tasks run again, and
    compressed well, as it is one more copy of all texts."""
    path = f"{work_dir(spark, 'numbered')}/rows"
    docs.select(F.struct(docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")) \
        .write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their text and their site speak for. Each row is judged by
    itself, also where rows share an id or have none."""
    rows = numbered(spark, docs)
    scored = document_quality(rows.select("row", "doc.doc_id", "doc.text", "doc.source", "doc.lang"), read_table(spark, sf_dir, "labels"), "row")
    return rows.join(scored.where(~F.col("keep")).select("row"), "row", "left_anti").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id,
    and one of them where rows share it or none has an id."""
    rows = numbered(spark, docs)
    groups = similar_groups(rows.select(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("key"), "doc.text"), id_col="key")
    others = groups.where("key.row <> component_id.row").select("key.row")
    return rows.join(others, "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in their texts and lengths to match."""
    replaced = pseudonymise(docs, secret_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def sample_segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled subword segmentations of every document."""
    return segment_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("pseudonyms", replace_personal_values),
    ("segmentation", sample_segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    root = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
