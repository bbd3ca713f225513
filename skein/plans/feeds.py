"""Raw feeds: landing, opaque schedule records, CSV export and REST scans.

The five care feeds land in one raw table partitioned by feed; the schedule
feed's opaque JSON records are read into typed appointment and availability
tables; accounts export to CSV; and JSON array responses are scanned from
URLs under the declared account schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.json import (ACCOUNT_SCHEMA, is_json_object, kind_is_integer, parse_json_object,
                                  read_json_object, variant_kind)
from skein.plans.care import latest_poll, parse_accounts
from skein.session import work_dir
from skein.sinks.files import csv_write, parquet_partitions_replace
from skein.sources.rest import array_elements, fetch_once, fetch_rows, fill_template
from skein.sources.tables import read_table

FEED_COLUMNS = ["feed", "url", "fetched_at", "record"]


# ---------------------------------------------------------------- operators

def _int_at(v: Column, path: str) -> Column:
    return F.when(kind_is_integer(variant_kind(v, path)), F.try_variant_get(v, path, "bigint"))


def _text_at(v: Column, path: str) -> Column:
    return F.when(variant_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def schedule_records(schedule: DataFrame, feed: str, *keep: str) -> DataFrame:
    """Rows of one schedule feed whose body is a single JSON object, with the
    body parsed once into a variant ``v``, and the columns ``keep``."""
    return (schedule.where((F.col("feed") == feed) & is_json_object(F.col("body")))
            .select("landing_id", *keep, parse_json_object(F.col("body")).alias("v")))


def parse_appointments(schedule: DataFrame, *keep: str) -> DataFrame:
    """Typed appointments: integer ids and duration, text start, status, notes;
    values of another JSON type are null. ``keep`` names columns to carry."""
    v = F.col("v")
    return schedule_records(schedule, "appointment", *keep).select(
        "landing_id", *keep, _int_at(v, "$.id").alias("id"), _int_at(v, "$.patient_id").alias("patient_id"),
        _int_at(v, "$.councillor_id").alias("councillor_id"), _text_at(v, "$.start").alias("start"),
        _int_at(v, "$.duration_min").alias("duration_min"), _text_at(v, "$.status").alias("status"),
        _text_at(v, "$.notes").alias("notes"))


def _slot(s: Column) -> Column:
    is_obj = F.schema_of_variant(s).startswith("OBJECT")
    return F.when(is_obj, F.struct(_text_at(s, "$.from").alias("from"), _text_at(s, "$.to").alias("to")))


def parse_availability(schedule: DataFrame, *keep: str) -> DataFrame:
    """Typed availability with its slots in body order (empty list when
    empty, null when absent or not a list). ``keep`` names columns to carry."""
    v = F.col("v")
    slots = F.when(variant_kind(v, "$.slots").startswith("ARRAY"),
                   F.transform(F.try_variant_get(v, "$.slots", "array<variant>"), _slot))
    return schedule_records(schedule, "availability", *keep).select(
        "landing_id", *keep, _int_at(v, "$.id").alias("id"), _int_at(v, "$.councillor_id").alias("councillor_id"),
        _text_at(v, "$.day").alias("day"), slots.alias("slots"))


def as_json_record(df: DataFrame, exclude: list[str]) -> Column:
    """Every column but ``exclude`` as one JSON object, nulls kept as null."""
    return F.to_json(F.struct(*[c for c in df.columns if c not in exclude]), {"ignoreNullFields": "false"})


def landed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, fetched_at, record) for every row of the five feeds."""
    acc = read_table(spark, tables_dir, "account_feed").select(
        F.lit("account").alias("feed"), "fetched_at", F.col("body").alias("record"))
    pat = read_table(spark, tables_dir, "patient_feed")
    con = read_table(spark, tables_dir, "councillor_feed")
    sch = read_table(spark, tables_dir, "schedule_feed").select("feed", "fetched_at", F.col("body").alias("record"))
    return (acc
            .unionByName(pat.select(F.lit("patient").alias("feed"), "fetched_at",
                                    as_json_record(pat, ["fetched_at"]).alias("record")))
            .unionByName(con.select(F.lit("councillor").alias("feed"), "fetched_at",
                                    as_json_record(con, ["fetched_at"]).alias("record")))
            .unionByName(sch))


# ---------------------------------------------------------------- jobs

def appointment_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opaque appointment records as typed columns."""
    return parse_appointments(read_table(spark, tables_dir, "schedule_feed"))


def availability_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opaque availability records as typed columns with their time slots."""
    return parse_availability(read_table(spark, tables_dir, "schedule_feed"))


def feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the five feeds unchanged in one raw table partitioned by feed,
    tagged with each feed's endpoint URL. Reloading a feed replaces only its
    partition (dynamic partition overwrite)."""
    endpoints = read_table(spark, tables_dir, "endpoints").select("feed", "url")
    # The endpoint table is fixed (one row per feed), so broadcasting it is
    # bounded whatever the feed sizes.
    raw = landed_feeds(spark, tables_dir).join(F.broadcast(endpoints), "feed", "left")
    out = work_dir(spark, "raw-feeds")
    parquet_partitions_replace(raw.select(*FEED_COLUMNS), out, "feed")
    return spark.read.parquet(out).select(*FEED_COLUMNS)


def account_csv_export(spark: SparkSession, tables_dir: str, poll_id: int | None = None) -> DataFrame:
    """One poll's parsed accounts as CSV with a header (address as JSON text),
    read back with every column as text."""
    feed = read_table(spark, tables_dir, "account_feed")
    p = latest_poll(feed) if poll_id is None else poll_id
    rows = parse_accounts(feed.where((F.col("poll_id") == F.lit(p)) & is_json_object(F.col("body"))))
    cols = [f.name for f in ACCOUNT_SCHEMA.fields]
    out = rows.select(*[F.to_json(F.col(c), {"ignoreNullFields": "false"}).alias(c) if c == "address" else c
                        for c in cols])
    path = work_dir(spark, "accounts-csv")
    csv_write(out, path, header=True)
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema(", ".join(f"{c} string" for c in cols)).csv(path))


def rest_json_scan(spark: SparkSession, urls: list[str], timeout: float = 10.0) -> DataFrame:
    """Scan JSON array responses from URLs (one task per URL) into typed
    account rows: (url, failed, thirteen account columns). Each element is
    read under the declared schema as a single account body; a URL whose
    fetch failed, or whose reply is no JSON array, gives one row with
    failed = true and null columns. Each URL is fetched once."""
    rec = F.col("_record")
    return array_elements(fetch_once(spark, urls, timeout)).withColumn("_record", read_json_object(F.col("record"), ACCOUNT_SCHEMA)).select(
        "url", "failed", *[F.when(~F.col("failed"), rec[f.name]).alias(f.name) for f in ACCOUNT_SCHEMA.fields])


def rest_fetch_rows(spark: SparkSession, tables_dir: str, timeout: float = 5.0,
                    tasks: int = 16, concurrency: int = 8) -> DataFrame:
    """Fetch the routing endpoint for every distinct requested route key on
    the workers and attach status, body and error to each key. At most
    ``tasks`` x ``concurrency`` requests are in flight at once, however many
    executors the cluster has."""
    template = endpoint_url(spark, tables_dir, "route")
    keys = read_table(spark, tables_dir, "route_requests").select("route_key").distinct()
    got = fetch_rows(keys, fill_template(F.lit(template), "route_key", F.col("route_key")),
                     partitions=tasks, timeout=timeout, concurrency=concurrency)
    return got.select("route_key", F.col("_url").alias("url"), "status", "body", "error")


def endpoint_url(spark: SparkSession, tables_dir: str, feed: str) -> str:
    """The URL template of one feed from the fixed endpoints table."""
    row = read_table(spark, tables_dir, "endpoints").where(F.col("feed") == feed).select("url").first()
    if row is None:
        raise ValueError(f"no endpoint for feed {feed!r}")
    return row.url
