"""Streaming ingest: accounts, rate fetches and uploads as they land.

Each job reads its landed table as a file stream, judges every arriving row
with the same column logic as the batch job, and appends good rows and
rejects to separate tables per micro-batch (idempotently, see
``skein.streaming.common``). Stopping and restarting at any point gives the
same final tables: committed batches are never reprocessed and a retried
batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.plans.accounts import account_id_reason
from skein.plans.care import flatten_accounts, parse_accounts, strip_personal
from skein.plans.intake import JUDGED_COLUMNS, judge_uploads
from skein.plans.rates import classify_rate_fetches, rate_rows_of
from skein.session import work_dir
from skein.sinks.blobs import blob_put
from skein.sources.rest import poll_urls
from skein.sources.tables import table_path
from skein.streaming.common import ensure_table, file_stream, read_batch, read_batches, run_until_caught_up, write_batch

ACCOUNT_ROWS = "landing_id bigint, poll_id bigint, id string, latitude double, longitude double, region string"
ACCOUNT_REJECTS = "landing_id bigint, poll_id bigint, reason string, body string"
RATE_ROWS = "doc_id bigint, fetched_at timestamp, base_code string, currency string, rate double"
RATE_FETCHES = "doc_id bigint, fetched_at timestamp, url string, status int, body string, error string"
RATE_REJECTS = "doc_id bigint, url string, status int, outcome string, error string"
UPLOAD_ROWS = "upload_id bigint, accepted boolean, reason string, mime string, object_key string"
UPLOAD_REJECTS = "upload_id bigint, reason string, mime string"


def land_accounts(source: str, out: str, spark: SparkSession) -> DataFrame:
    """Stream account records from ``source`` into ``out``/accounts (good,
    stripped of personal fields) and ``out``/quarantine (bad, with reason)."""
    ensure_table(spark, f"{out}/accounts", ACCOUNT_ROWS)
    ensure_table(spark, f"{out}/quarantine", ACCOUNT_REJECTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = account_id_reason(batch)
        good = strip_personal(flatten_accounts(parse_accounts(judged.where(F.col("reason").isNull()))))
        write_batch(good, f"{out}/accounts", batch_id)
        write_batch(judged.where(F.col("reason").isNotNull()).select("landing_id", "poll_id", "reason", "body"),
                    f"{out}/quarantine", batch_id)

    run_until_caught_up(file_stream(spark, source), process, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/accounts", ACCOUNT_ROWS)


def _rate_batches(out: str, spark: SparkSession):
    """The micro-batch step of the rate streams: currency rows of ok fetches
    to ``out``/rates, failed fetches to ``out``/rejects."""
    ensure_table(spark, f"{out}/rates", RATE_ROWS)
    ensure_table(spark, f"{out}/rejects", RATE_REJECTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = classify_rate_fetches(batch)
        rows = rate_rows_of(c, "fetched_at").select("doc_id", "fetched_at", "base_code", "currency", "rate")
        write_batch(rows, f"{out}/rates", batch_id)
        write_batch(c.where(F.col("outcome") != "ok").select("doc_id", "url", "status", "outcome", "error"),
                    f"{out}/rejects", batch_id)

    return process


def poll_rates(source: str, out: str, spark: SparkSession) -> DataFrame:
    """Stream landed rate fetches: currency rows of ok documents are appended
    to ``out``/rates, failed fetches to ``out``/rejects."""
    run_until_caught_up(file_stream(spark, source), _rate_batches(out, spark), f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/rates", RATE_ROWS)


def poll_rate_endpoint(spark: SparkSession, urls: list[str], out: str, interval_seconds: float = 60,
                       timeout: float = 10.0, trigger_seconds: float | None = None) -> StreamingQuery:
    """Poll rate endpoint URLs live (every URL once per ``interval_seconds``
    tick, each fetch in a task) and append their currency rows and rejects
    as ``poll_rates`` does. The query checks for a new tick every
    ``trigger_seconds`` (default: the tick interval). Returns the running
    query; its checkpoint is ``out``/_checkpoint, so a restart continues
    from the last tick."""
    polls = poll_urls(spark, urls, interval_seconds, timeout)
    land = _rate_batches(out, spark)
    ensure_table(spark, f"{out}/fetches", RATE_FETCHES)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Reading a polled batch fetches its URLs, so it is read once and kept.
        write_batch(batch, f"{out}/fetches", batch_id)
        land(read_batch(spark, f"{out}/fetches", RATE_FETCHES, batch_id), batch_id)

    fetches = polls.select(
        F.xxhash64("url", "tick").alias("doc_id"),
        F.timestamp_seconds(F.col("tick") * F.lit(interval_seconds)).alias("fetched_at"),
        "url", "status", "body", "error")
    return (fetches.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(processingTime=f"{max(1, int(trigger_seconds or interval_seconds))} seconds").start())


def intake_uploads(source: str, out: str, store_root: str, spark: SparkSession) -> DataFrame:
    """Stream uploads: accepted bytes are stored under their keys (a retried
    batch rewrites the same objects), verdicts are appended to
    ``out``/verdicts and rejects to ``out``/rejects."""
    ensure_table(spark, f"{out}/verdicts", UPLOAD_ROWS)
    ensure_table(spark, f"{out}/rejects", UPLOAD_REJECTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = judge_uploads(batch).persist()
        objects = judged.where("accepted").select(F.col("object_key").alias("key"), "content")
        blob_put(objects, store_root).write.format("noop").mode("overwrite").save()
        write_batch(judged.select(*JUDGED_COLUMNS), f"{out}/verdicts", batch_id)
        write_batch(judged.where(~F.col("accepted")).select("upload_id", "reason", "mime"), f"{out}/rejects", batch_id)
        judged.unpersist()

    run_until_caught_up(file_stream(spark, source), process, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/verdicts", UPLOAD_ROWS)


def account_landing_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Account feed as a stream: parse, quarantine bad records, append good
    stripped records; returns the landed accounts."""
    return land_accounts(table_path(tables_dir, "account_feed"), out or work_dir(spark, "accounts-stream"), spark)


def rates_poll_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rate fetches as a stream: each ok fetch appends its currency rows."""
    return poll_rates(table_path(tables_dir, "rate_docs"), out or work_dir(spark, "rates-stream"), spark)


def upload_intake_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """File intake as a stream: validate and store uploads as they arrive."""
    o = out or work_dir(spark, "intake-stream")
    return intake_uploads(table_path(tables_dir, "uploads"), o, f"{o}/store", spark)
