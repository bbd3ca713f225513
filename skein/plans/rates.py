"""Exchange rates: rate documents to currency rows, latest tables and history.

Each ``rate_docs`` row is one fetch of the rate endpoint. A good reply is one
JSON object with an envelope (result, provider, update times, base_code) and
a ``rates`` object mapping currency codes to numbers. Bodies are parsed once
into a variant; the envelope is read by path and the rate map is exploded
into rows in the JVM, keeping each value's JSON kind so text, null and
non-positive rates can be told apart.

Scale notes: documents are independent, so parsing and exploding are narrow.
The per-base and per-currency choices are aggregates over ``max(struct)``,
combined map-side before the shuffle, so one dominant base costs no single
task more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.fetch import fetch_error_text, fetch_outcome
from skein.functions.json import is_json_object, kind_is_integer, kind_is_number, parse_json_object, variant_kind
from skein.operators.dedup import latest_per_key
from skein.session import work_dir
from skein.sinks.files import (file_manifest, parquet_compact, parquet_overwrite,
                               parquet_partitions_replace, read_side, write_apart)
from skein.sinks.versions import upsert_version
from skein.sources.tables import read_table

# Envelope fields read as text and as 64-bit integers, in document order.
ENVELOPE_TEXT = ["result", "provider", "documentation", "terms_of_use"]
ENVELOPE_TIMES = [("time_last_update_unix", "bigint"), ("time_last_update_utc", "string"),
                  ("time_next_update_unix", "bigint"), ("time_next_update_utc", "string"),
                  ("time_eol_unix", "bigint"), ("base_code", "string")]


# ---------------------------------------------------------------- operators

def _text_at(v: Column, path: str) -> Column:
    """A JSON string at path as its value; numbers and booleans as JSON text."""
    kind = variant_kind(v, path)
    return (F.when(kind == "STRING", F.try_variant_get(v, path, "string"))
            .when(kind_is_number(kind) | (kind == "BOOLEAN"), F.to_json(F.try_variant_get(v, path, "variant"))))


def _integer_at(v: Column, path: str) -> Column:
    return F.when(kind_is_integer(variant_kind(v, path)), F.try_variant_get(v, path, "bigint"))


def base_code() -> Column:
    """The base code that a classified document states."""
    return _text_at(F.col("doc"), "$.base_code")


def envelope_integer(name: str) -> Column:
    """An integer of a classified document's envelope."""
    return _integer_at(F.col("doc"), f"$.{name}")


def classify_rate_fetches(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``outcome`` and ``error`` to each fetch.

    A fetch is ok when its reply is a JSON object whose ``rates`` is a JSON
    object (possibly empty); a 'result: error' document has no rates object
    and is a shape error.
    """
    doc = parse_json_object(F.col("body"))
    shape_ok = is_json_object(F.col("body")) & variant_kind(doc, "$.rates").startswith("OBJECT")
    outcome = fetch_outcome(F.col("status"), shape_ok)
    return (docs.withColumn("doc", F.when(F.col("status").between(200, 299), doc))
                .withColumn("outcome", outcome)
                .withColumn("error", fetch_error_text(F.col("outcome"), F.col("error"), F.col("body"))))


def rate_entries(classified: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per entry of the rates object of each ok document: ``currency``
    and ``value`` (a variant holding the JSON value), plus ``keep`` columns.
    Those are read once a document, and the document itself stays behind."""
    rates = F.try_variant_get(F.col("doc"), "$.rates", "map<string,variant>")
    read = classified.where(F.col("outcome") == "ok").select(*keep, rates.alias("_rates"))
    return read.select(*[c for c in read.columns if c != "_rates"], F.explode("_rates").alias("currency", "value"))


def rate_value(value: Column) -> Column:
    """A JSON number as a double (integers widen); anything else is null."""
    return F.when(kind_is_number(F.schema_of_variant(value)), F.try_variant_get(value, "$", "double"))


def rate_rows_of(classified: DataFrame, *keep: str) -> DataFrame:
    """doc_id, base_code, currency, rate for every entry of every ok document."""
    e = rate_entries(classified, "doc_id", base_code().alias("base_code"), *keep,
                     envelope_integer("time_last_update_unix").alias("_t"))
    return e.select("doc_id", "base_code", "currency", rate_value(F.col("value")).alias("rate"), *keep, "_t")


def load_rate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed fetches of the rate endpoint."""
    return read_table(spark, tables_dir, "rate_docs")


# ---------------------------------------------------------------- jobs

def rate_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch classified as ok or as a transport, HTTP or shape failure.

    Good fetches and rejects are written apart; the result is the two read
    back together, so good plus rejected rows equal the input rows.
    """
    c = classify_rate_fetches(load_rate_docs(spark, tables_dir)).select(
        "doc_id", "url", "status", "outcome", "error")
    out = work_dir(spark, "rate-fetches")
    write_apart(c, out, F.col("outcome") == "ok")
    schema = "doc_id bigint, url string, status int, outcome string, error string"
    return read_side(spark, out, "good", schema).unionByName(read_side(spark, out, "rejects", schema))


def rate_map_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ok document reduced to its base code and currency-to-rate map."""
    c = classify_rate_fetches(load_rate_docs(spark, tables_dir)).where(F.col("outcome") == "ok")
    rates = F.try_variant_get(F.col("doc"), "$.rates", "map<string,variant>")
    return c.select("doc_id", _text_at(F.col("doc"), "$.base_code").alias("base_code"),
                    F.transform_values(rates, lambda k, v: rate_value(v)).alias("rates"))


def rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per currency of each ok document, with its base code."""
    c = classify_rate_fetches(load_rate_docs(spark, tables_dir))
    return rate_rows_of(c).drop("_t")


def rate_doc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per currency with the document's envelope repeated on each."""
    c = classify_rate_fetches(load_rate_docs(spark, tables_dir))
    d = F.col("doc")
    env = [_text_at(d, f"$.{n}").alias(n) for n in ENVELOPE_TEXT]
    env += [(_integer_at(d, f"$.{n}") if t == "bigint" else _text_at(d, f"$.{n}")).alias(n)
            for n, t in ENVELOPE_TIMES]
    return rate_entries(c, "doc_id", *env).withColumn("rate", rate_value(F.col("value"))).drop("value")


def rate_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of ok documents whose value is null, not a number, or not
    positive, with the reason and the value's JSON text. Valid rate rows and
    quarantined entries are written apart; the quarantine is returned."""
    c = classify_rate_fetches(load_rate_docs(spark, tables_dir))
    e = rate_entries(c, "doc_id")
    kind = F.schema_of_variant(F.col("value"))
    num = F.try_variant_get(F.col("value"), "$", "double")
    reason = (F.when(kind == "VOID", "null")
              .when(~kind_is_number(kind), "not_number")
              .when(num <= 0, "not_positive"))
    judged = e.select("doc_id", "currency", reason.alias("reason"),
                      F.when(kind != "VOID", F.to_json(F.col("value"))).alias("raw"),
                      rate_value(F.col("value")).alias("rate"))
    out = work_dir(spark, "rate-values")
    write_apart(judged, out, F.col("reason").isNull(), ("valid", "quarantine"))
    return read_side(spark, out, "quarantine",
                     "doc_id bigint, currency string, reason string, raw string, rate double").drop("rate")


def latest_rates(classified: DataFrame) -> DataFrame:
    """Per (base_code, currency), the rate from the newest publication that
    lists it; ties by later fetch, then greater doc_id."""
    rows = rate_rows_of(classified, "fetched_at").where(F.col("_t").isNotNull())
    best = latest_per_key(rows.select("base_code", "currency", "rate", "_t", "fetched_at", "doc_id"),
                          ["base_code", "currency"], ["_t", "fetched_at", "doc_id"])
    return best.select("base_code", "currency", "rate", F.col("_t").alias("time_last_update_unix"))


def rates_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rate per base and currency by publication time: a late fetch
    of an older publication never overrides a newer one."""
    return latest_rates(classify_rate_fetches(load_rate_docs(spark, tables_dir)))


def rates_history(classified: DataFrame) -> DataFrame:
    """History keyed by (base_code, publication time, currency); repeated
    fetches of a publication collapse to the latest fetched document."""
    rows = rate_rows_of(classified, "fetched_at").where(F.col("_t").isNotNull())
    return rows.select("base_code", F.col("_t").alias("time_last_update_unix"), "currency",
                       "rate", "doc_id", "fetched_at")


HISTORY_KEY = ["base_code", "time_last_update_unix", "currency"]
HISTORY_ORDER = ["fetched_at", "doc_id"]


def rates_history_merge(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert every publication into the rate history table, keyed by
    (base_code, publication time, currency): matches are updated and new
    keys inserted. The table keeps fetched_at, so merging the same
    documents again, or in another order, picks the same winner."""
    updates = rates_history(classify_rate_fetches(load_rate_docs(spark, tables_dir)))
    root = table_root or work_dir(spark, "rates-history")
    return upsert_version(updates, root, HISTORY_KEY, HISTORY_ORDER).drop("fetched_at")


def published_rates(classified: DataFrame) -> DataFrame:
    """For each base, the rate rows of its most recently fetched ok document
    (even if it carries an older publication)."""
    ok = classified.where(F.col("outcome") == "ok").select(
        "doc_id", "fetched_at", _text_at(F.col("doc"), "$.base_code").alias("base_code"))
    latest_doc = latest_per_key(ok, ["base_code"], ["fetched_at", "doc_id"]).select("doc_id")
    rows = rate_rows_of(classified.join(latest_doc, "doc_id", "left_semi"))
    return rows.select("base_code", "currency", "rate", F.col("_t").alias("time_last_update_unix"),
                       "doc_id")


def publish_rates(rates: DataFrame, path: str) -> DataFrame:
    """Replace the files of each base in ``rates`` under ``path`` and return the
    whole table. Files are parted by a copy of the code: the code itself stays
    in them as text, so '007' and an empty code are read back as written."""
    parquet_partitions_replace(rates.withColumn("base", F.col("base_code")), path, "base")
    schema = T.StructType([*rates.schema.fields, T.StructField("base", T.StringType())])
    return rates.sparkSession.read.schema(schema).parquet(path).drop("base")


def rates_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole exchange-rate job: classify fetches, record rejects, publish the
    latest table per base as Parquet (each publish replaces that base's
    files, at most 100,000 rows per file) and return the published table."""
    c = classify_rate_fetches(load_rate_docs(spark, tables_dir))
    out = work_dir(spark, "rates-published")
    parquet_overwrite(c.where(F.col("outcome") != "ok").select("doc_id", "url", "status", "outcome", "error"),
                      f"{out}/_rejects")
    return publish_rates(published_rates(c), f"{out}/rates")


def parquet_compact_rates(spark: SparkSession, tables_dir: str, writers: int = 1) -> DataFrame:
    """Write all rate rows through ``writers`` tasks with at most 100,000
    rows per file; return one row per written file with its row count."""
    rows = rate_rows(spark, tables_dir)
    path = work_dir(spark, "rates-compact")
    parquet_compact(rows, path, writers=writers)
    return file_manifest(spark, path).select("file_rows")


def object_store_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the latest rate tables straight to a URI twice; the second
    publish replaces the first. Returns the manifest of the files now there."""
    table = published_rates(classify_rate_fetches(load_rate_docs(spark, tables_dir)))
    dest = work_dir(spark, "object-store")
    parquet_overwrite(table, dest)
    parquet_overwrite(table, dest)
    return file_manifest(spark, dest).select("file_rows")
