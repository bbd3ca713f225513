"""Care directory: accounts, patients and councillors placed on the map.

The account feed lands one JSON body per account per poll. Patients and
councillors refer to accounts by ``user_id``. The jobs here read the bodies
under the declared account schema, strip personal fields, and attach each
patient or councillor to the location of its account.

Scale notes: every step is a projection except the two joins, which are
equi-joins on a 64-bit key. One account is referenced by far more patients
than any other; the joins find such keys with a combined count and spread
their rows over several tasks (``skein.operators.joins``), and adaptive
execution can further split skewed partitions. Only the id and location of
each body are parsed. The latest poll is found with a one-column aggregate,
then pushed down to the Parquet scan as a literal filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.ids import decimal_long
from skein.functions.json import ACCOUNT_SCHEMA, ACCOUNT_STRING_FIELDS, CORRUPT, LOCATION_TYPE, read_json_object
from skein.operators.columns import drop_columns, flatten_nested, keep_columns, prefix_columns
from skein.operators.joins import ROWS_PER_TASK, hot_key_join
from skein.sources.tables import read_table

# Fields lifted out of the nested address, by output name.
LOCATION_PATHS = {
    "latitude": "address.location.lat",
    "longitude": "address.location.lng",
    "region": "address.region",
}
# What survives personal-data stripping: the id and the location.
LOCATED_ACCOUNT_COLUMNS = ["id", "latitude", "longitude", "region"]
# The part of the declared account schema that the located views read.
LOCATED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("address", T.StructType([
        T.StructField("location", LOCATION_TYPE),
        T.StructField("region", T.StringType()),
    ])),
])
# Audit and personal columns dropped from the role feeds before joining.
PATIENT_DROP = ["created", "updated", "guardian_phone_number"]
COUNCILLOR_DROP = ["created", "guardian_phone_number", "updated", "specialization", "description"]
# Role prefixes; "councilors_" keeps the published single-l spelling.
PATIENT_PREFIX = "patients_"
COUNCILLOR_PREFIX = "councilors_"


# ---------------------------------------------------------------- operators

def parse_accounts(feed: DataFrame) -> DataFrame:
    """account_feed rows to typed accounts under the declared schema.

    Keeps landing_id, poll_id and fetched_at, adds the thirteen declared
    fields and ``corrupt_record`` (the body when unreadable or mistyped).
    """
    rec = F.col("_record")
    return feed.withColumn("_record", read_json_object(F.col("body"), ACCOUNT_SCHEMA)).select(
        "landing_id", "poll_id", "fetched_at",
        *[rec[f.name].alias(f.name) for f in ACCOUNT_SCHEMA.fields],
        rec[CORRUPT].alias("corrupt_record"),
    )


def flatten_accounts(parsed: DataFrame) -> DataFrame:
    """Lift latitude, longitude and region to the top and drop the address."""
    flat = flatten_nested(parsed, LOCATION_PATHS, drop=["address"])
    return flat.select("landing_id", "poll_id", *ACCOUNT_STRING_FIELDS, *LOCATION_PATHS)


def strip_personal(flat: DataFrame) -> DataFrame:
    """Allow-list the id and location; every personal field is gone."""
    return keep_columns(flat, ["landing_id", "poll_id", *LOCATED_ACCOUNT_COLUMNS])


def located_accounts(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accounts reduced to landing_id, poll_id, id and location, plus the
    ``extra`` top-level string fields asked for.

    Reads only those fields of the declared schema: values are the same as a
    full read (a wrongly typed field nulls only itself), and the JSON reader
    skips every personal field instead of building it.
    """
    schema = T.StructType(LOCATED_SCHEMA.fields + [T.StructField(f, T.StringType()) for f in extra])
    rec = F.col("_record")
    return feed.withColumn("_record", read_json_object(F.col("body"), schema)).select("landing_id", "poll_id", rec["id"].alias("id"),
                       rec["address"]["location"]["lat"].alias("latitude"),
                       rec["address"]["location"]["lng"].alias("longitude"),
                       rec["address"]["region"].alias("region"),
                       *[rec[f].alias(f) for f in extra])


def latest_poll(feed: DataFrame) -> int | None:
    """The greatest poll_id of the account feed (a one-column aggregate)."""
    return feed.agg(F.max("poll_id")).first()[0]


def poll_accounts(feed: DataFrame, poll_id: int | None = None) -> DataFrame:
    """Located accounts of one poll (default: the latest) with ``account_key``,
    the id as a 64-bit integer when it is one."""
    p = latest_poll(feed) if poll_id is None else poll_id
    rows = feed.where(F.col("poll_id") == F.lit(p))
    return located_accounts(rows).withColumn("account_key", decimal_long(F.col("id")))


def trim_patients(patients: DataFrame) -> DataFrame:
    """Drop audit and guardian-phone columns; prefix id and user_id."""
    out = prefix_columns(drop_columns(patients, PATIENT_DROP), PATIENT_PREFIX, ["id", "user_id"])
    return out.select("patients_id", "patients_user_id", "ward", "fetched_at")


def trim_councillors(councillors: DataFrame) -> DataFrame:
    """Drop audit, specialization and description; prefix id and user_id."""
    out = prefix_columns(drop_columns(councillors, COUNCILLOR_DROP), COUNCILLOR_PREFIX, ["id", "user_id"])
    return out.select("councilors_id", "councilors_user_id", "fetched_at")


def locate_patients(accounts: DataFrame, patients: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner join of keyed accounts to trimmed patients on the account key.

    Repeated rows on either side multiply; null and unmatched keys vanish.
    An account referenced by more patients than one task should take has
    its patients split over several tasks (``hot_key_join``).
    """
    j = hot_key_join(patients, accounts, "patients_user_id", "account_key", "inner", rows_per_task)
    return j.select(
        "id",
        F.col("latitude").alias("patients_latitude"),
        F.col("longitude").alias("patients_longitude"),
        F.col("region").alias("patients_region"),
        "patients_id", "patients_user_id", "ward",
    )


def locate_councillors(accounts: DataFrame, councillors: DataFrame,
                       rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner join of keyed accounts to trimmed councillors; location columns
    stay unprefixed."""
    j = hot_key_join(councillors, accounts, "councilors_user_id", "account_key", "inner", rows_per_task)
    return j.select("id", "latitude", "longitude", "region", "councilors_id", "councilors_user_id")


def orphans(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (id, user_id) role pairs that no account matches, with reason
    'null_user' or 'no_account'. Pairs without a user need no join, and the
    others become distinct before it, so that a hot user's can be split."""
    keys = accounts.select(F.col("account_key").alias("user_id")).where(F.col("user_id").isNotNull())
    pairs = roles.select("id", "user_id").distinct()
    nobody = pairs.where(F.col("user_id").isNull()).withColumn("reason", F.lit("null_user"))
    unmatched = pairs.where(F.col("user_id").isNotNull()).join(keys, "user_id", "left_anti")
    return nobody.unionByName(unmatched.select("id", "user_id", F.lit("no_account").alias("reason")))


# ---------------------------------------------------------------- jobs

def account_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account body read under the declared schema; unreadable or
    mistyped bodies are kept and reported in ``corrupt_record``."""
    return parse_accounts(read_table(spark, tables_dir, "account_feed"))


def account_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with latitude, longitude and region lifted to the top."""
    return flatten_accounts(parse_accounts(read_table(spark, tables_dir, "account_feed")))


def account_strip_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts reduced to id and location: no contact, identity, password,
    audit or status field survives."""
    return located_accounts(read_table(spark, tables_dir, "account_feed"))


def patient_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient rows without audit or guardian-phone columns, keys prefixed."""
    return trim_patients(read_table(spark, tables_dir, "patient_feed"))


def councillor_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Councillor rows without audit, specialization or description, keys
    prefixed with the single-l 'councilors_'."""
    return trim_councillors(read_table(spark, tables_dir, "councillor_feed"))


def patient_locations(spark: SparkSession, tables_dir: str, poll_id: int | None = None) -> DataFrame:
    """Each patient attached to its account's location (latest poll by default)."""
    accounts = poll_accounts(read_table(spark, tables_dir, "account_feed"), poll_id)
    patients = read_table(spark, tables_dir, "patient_feed")
    return locate_patients(accounts, trim_patients(patients))


def councillor_locations(spark: SparkSession, tables_dir: str, poll_id: int | None = None) -> DataFrame:
    """Each councillor attached to its account's location (latest poll by default)."""
    accounts = poll_accounts(read_table(spark, tables_dir, "account_feed"), poll_id)
    councillors = read_table(spark, tables_dir, "councillor_feed")
    return locate_councillors(accounts, trim_councillors(councillors))


def orphan_patients(spark: SparkSession, tables_dir: str, poll_id: int | None = None) -> DataFrame:
    """Patient (id, user_id) pairs that cannot be placed, with the reason."""
    accounts = poll_accounts(read_table(spark, tables_dir, "account_feed"), poll_id)
    return orphans(read_table(spark, tables_dir, "patient_feed"), accounts)


def orphan_councillors(spark: SparkSession, tables_dir: str, poll_id: int | None = None) -> DataFrame:
    """Councillor (id, user_id) pairs that cannot be placed, with the reason."""
    accounts = poll_accounts(read_table(spark, tables_dir, "account_feed"), poll_id)
    return orphans(read_table(spark, tables_dir, "councillor_feed"), accounts)
