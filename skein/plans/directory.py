"""Publishing the care directory: snapshots per region and the whole job.

The located patient and councillor tables are encoded as column-oriented
JSON snapshots, one per region chunk, and published to a key-value store
under ``patient_data/<chunk>`` and ``councilor_data/<chunk>``. Decoding a
published snapshot gives the table's rows back.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.ids import decimal_long
from skein.operators.snapshot import snapshot_decode as decode_snapshots
from skein.operators.snapshot import snapshot_encode
from skein.plans import care
from skein.plans.routes import current_cache, load_cache_writes
from skein.session import work_dir
from skein.sinks.files import parquet_overwrite, stage
from skein.sinks.kv import FileKeyValueStore, kv_publish as publish_entries, kv_read
from skein.sources.rest import DEFAULT_TIMEOUT, array_elements, read_arrays
from skein.sources.tables import read_table

PATIENT_COLUMNS = ["id", "patients_latitude", "patients_longitude", "patients_region",
                   "patients_id", "patients_user_id", "ward"]
PATIENT_ORDER = ["patients_id", "id", "patients_user_id", "ward"]
COUNCILLOR_COLUMNS = ["id", "latitude", "longitude", "region", "councilors_id", "councilors_user_id"]
COUNCILLOR_ORDER = ["councilors_id", "id", "councilors_user_id"]
PATIENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("patients_latitude", T.DoubleType()),
    T.StructField("patients_longitude", T.DoubleType()), T.StructField("patients_region", T.StringType()),
    T.StructField("patients_id", T.LongType()), T.StructField("patients_user_id", T.LongType()),
    T.StructField("ward", T.StringType()),
])
COUNCILLOR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("region", T.StringType()),
    T.StructField("councilors_id", T.LongType()), T.StructField("councilors_user_id", T.LongType()),
])
# Store keys of the two published tables (single-l "councilor" as published).
PATIENT_KEY = "patient_data"
COUNCILLOR_KEY = "councilor_data"


def encode_patients(located: DataFrame) -> DataFrame:
    """Located patients as snapshots per region, rows ordered by patient."""
    return snapshot_encode(located, "patients_region", PATIENT_ORDER, PATIENT_COLUMNS)


def encode_councillors(located: DataFrame) -> DataFrame:
    """Located councillors as snapshots per region, rows ordered by councillor."""
    return snapshot_encode(located, "region", COUNCILLOR_ORDER, COUNCILLOR_COLUMNS)


def snapshot_entries(snapshots: DataFrame, prefix: str) -> DataFrame:
    """Store entries for snapshots: key '<prefix>/<chunk as JSON>' (a null
    chunk gives '{}'), value the snapshot's UTF-8 bytes."""
    key = F.concat(F.lit(prefix + "/"), F.to_json(F.struct(F.col("chunk"))))
    return snapshots.select(key.alias("key"), F.col("snapshot").cast("binary").alias("value"))


def patient_snapshot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located patients as one column-oriented snapshot per region."""
    return encode_patients(care.patient_locations(spark, tables_dir))


def councillor_snapshot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located councillors as one column-oriented snapshot per region."""
    return encode_councillors(care.councillor_locations(spark, tables_dir))


def snapshot_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published patient snapshots decoded back into typed rows."""
    return decode_snapshots(patient_snapshot_encode(spark, tables_dir), PATIENT_SCHEMA)


def both_directories(patients: DataFrame, councillors: DataFrame) -> DataFrame:
    """Located patients and councillors in one shape, tagged by directory."""
    shape = {"id": "id", "latitude": "latitude", "longitude": "longitude", "region": "region"}
    patient = {c: f"patients_{c}" for c in ("latitude", "longitude", "region")} | {"role_id": "patients_id", "role_user_id": "patients_user_id"}
    councillor = {"role_id": "councilors_id", "role_user_id": "councilors_user_id"}
    return patients.select(F.lit(PATIENT_KEY).alias("directory"), *[F.col(c).alias(name) for name, c in (shape | patient).items()]).unionByName(
        councillors.select(F.lit(COUNCILLOR_KEY).alias("directory"), *[F.col(c).alias(name) for name, c in (shape | councillor).items()]))


def care_directory_etl(spark: SparkSession, tables_dir: str, poll_id: int | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Whole care directory job.

    Parses the account bodies of the poll (corrupt records are written
    apart), strips personal columns before joining, joins the accounts to
    patients and councillors, publishes both tables as decodable snapshots,
    and returns both tables in one shape, tagged by directory. A rerun
    republishes the same keys and values.
    """
    out = work_dir(spark, "care-directory")
    store = store_root or f"{out}/store"
    feed = read_table(spark, tables_dir, "account_feed")
    p = care.latest_poll(feed) if poll_id is None else poll_id
    # Corrupt records go apart under the full declared schema; the joins
    # read only the id and location of each account.
    rows = feed.where(F.col("poll_id") == F.lit(p))
    parsed = care.parse_accounts(rows)
    parquet_overwrite(parsed.where(F.col("corrupt_record").isNotNull()), f"{out}/corrupt_accounts")
    accounts = care.located_accounts(rows).withColumn("account_key", decimal_long(F.col("id")))
    # Each located table is computed once and feeds both the snapshots and
    # the returned rows.
    patients = stage(care.locate_patients(
        accounts, care.trim_patients(read_table(spark, tables_dir, "patient_feed"))), f"{out}/patients")
    councillors = stage(care.locate_councillors(
        accounts, care.trim_councillors(read_table(spark, tables_dir, "councillor_feed"))), f"{out}/councillors")
    client = functools.partial(FileKeyValueStore, store)
    entries = (snapshot_entries(encode_patients(patients), PATIENT_KEY)
               .unionByName(snapshot_entries(encode_councillors(councillors), COUNCILLOR_KEY)))
    parquet_overwrite(publish_entries(entries, client), f"{out}/published")
    return both_directories(patients, councillors)


class FeedError(RuntimeError):
    """A feed that couldn't be fetched, or whose reply is no JSON array."""


def publish_directory(tables: dict[str, DataFrame], client: Callable) -> None:
    """Publish the snapshots of each table to a store, all or nothing.

    Snapshots go to new keys, ``<table>/<version>/<chunk>``. Once all of them
    are stored, the keys named like the tables are set in one call to the lists
    of those snapshots, so readers see the old directory or the new one.
    """
    version = uuid.uuid4().hex
    entries = [snapshot_entries(encoded, f"{name}/{version}").withColumn("table", F.lit(name)) for name, encoded in tables.items()]
    spark = entries[0].sparkSession
    parts = stage(reduce(DataFrame.unionByName, entries), f"{work_dir(spark, 'directory-parts')}/parts")
    stage(publish_entries(parts, client), f"{work_dir(spark, 'directory-published')}/published")
    names = spark.createDataFrame([(name,) for name in tables], "table string")
    lists = names.join(parts.select("table", "key"), "table", "left").groupBy("table").agg(F.to_json(F.array_sort(F.collect_list("key"))).alias("keys"))
    index = lists.select(F.col("table").alias("key"), F.col("keys").cast("binary").alias("value")).coalesce(1)
    publish_entries(index, client).write.format("noop").mode("overwrite").save()


def published_directory(spark: SparkSession, name: str, client: Callable, schema: T.StructType) -> DataFrame:
    """The rows of a published table, or none if it was never published."""
    index = kv_read(spark.createDataFrame([(name,)], "key string"), client).where("found")
    keys = index.select(F.explode(F.from_json(F.col("value").cast("string"), "array<string>")).alias("key"))
    snapshots = kv_read(keys.repartition("key"), client).select(F.col("key").alias("chunk"), F.col("value").cast("string").alias("snapshot"))
    return decode_snapshots(snapshots, schema).drop("chunk", "row_number")


def directory_from_feeds(spark: SparkSession, accounts_url: str, patients_url: str, councillors_url: str, client: Callable,
                         timeout: float = DEFAULT_TIMEOUT) -> None:
    """Fetch the three feeds, locate patients and councillors, and publish both
    tables under ``PATIENT_KEY`` and ``COUNCILLOR_KEY`` to the store that
    ``client`` makes a connection to in each task.

    Raises ``FeedError`` before anything is published if a feed isn't one
    successful reply with a JSON array. Elements that are no objects of the
    expected kind match no account. Only ids and locations reach the store, and
    the ward of patients.
    """
    fetched = read_arrays(spark, list(dict.fromkeys([accounts_url, patients_url, councillors_url])), timeout)
    reason = F.coalesce("error", F.concat(F.lit("status "), "status", F.lit(", no JSON array")))
    pieces = fetched.withColumn("reason", reason).repartition(spark.sparkContext.defaultParallelism)
    records = stage(array_elements(pieces), f"{work_dir(spark, 'feed-records')}/records")  # each feed is fetched once
    failed = records.where("failed").groupBy("url").agg(F.min("reason").alias("reason")).collect()  # three at most
    if failed:
        raise FeedError("; ".join(f"{r.url}: {r.reason}" for r in failed))

    def elements(url: str) -> DataFrame:
        return records.where(F.col("url") == url)

    def people(url: str) -> DataFrame:
        person = F.from_json("record", "id bigint, user_id bigint, ward string")
        return elements(url).select(F.inline(F.array(person))).withColumn("fetched_at", F.lit(None).cast("timestamp"))

    none = F.lit(None).cast("long")
    feed = elements(accounts_url).select(F.col("record").alias("body"), none.alias("landing_id"), none.alias("poll_id"))
    accounts = care.located_accounts(feed).withColumn("account_key", decimal_long(F.col("id")))
    publish_directory({PATIENT_KEY: encode_patients(care.locate_patients(accounts, care.trim_patients(people(patients_url)))),
                       COUNCILLOR_KEY: encode_councillors(care.locate_councillors(accounts, care.trim_councillors(people(councillors_url))))}, client)


def kv_publish(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the current cache entries (non-null values) to the key-value
    store twice, in batched idempotent writes from the tasks, and return the
    store's contents for those keys."""
    store = store_root or work_dir(spark, "kv-store")
    client = functools.partial(FileKeyValueStore, store)
    entries = current_cache(load_cache_writes(spark, tables_dir)).where(F.col("value").isNotNull())
    for _ in range(2):
        publish_entries(entries, client).write.format("noop").mode("overwrite").save()
    got = kv_read(entries.select("key"), client)
    return got.where("found").select("key", "value")
