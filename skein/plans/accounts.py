"""Account history across polls: current table, changes, location runs, and
data-quality reports (quarantine, field profile).

Each poll of the account feed is a full snapshot. Accounts are keyed by the
integer value of their id ('007' is 7); ids that are not integers are left
out of keyed views. Within a poll, repeated deliveries of an account collapse
to the one with the greatest landing_id.

Scale notes: per-key choices are ``max(struct)`` aggregates combined
map-side. Poll-to-poll comparison is a full outer equi-join of each poll
with the previous one (poll ids shifted by one), keyed by (poll, account),
which spreads evenly. The location history up to the previous poll is built
in one pass with a window per account (at most one row per poll each), and
the newest poll is merged into it with ``merge_poll_into_history``, the step
a daily run applies to the stored history when a poll lands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.ids import decimal_long
from skein.functions.json import (ACCOUNT_LEAVES, ACCOUNT_SCHEMA, CORRUPT, is_json_object, kind_is_number,
                                  parse_json_object, read_json_object, variant_kind)
from skein.operators.dedup import latest_per_key
from skein.operators.joins import hot_key_join
from skein.plans.care import located_accounts
from skein.session import work_dir
from skein.sinks.files import read_side, write_apart
from skein.sinks.versions import upsert_version
from skein.sources.tables import read_table

LOCATION = ["latitude", "longitude", "region"]


# ---------------------------------------------------------------- operators

def keyed_accounts(feed: DataFrame) -> DataFrame:
    """Flattened accounts with ``account_id`` (integer ids only), one row per
    (poll_id, account_id): the delivery with the greatest landing_id."""
    flat = located_accounts(feed, extra=("role", "is_active"))
    keyed = flat.withColumn("account_id", decimal_long(F.col("id"))).where(F.col("account_id").isNotNull())
    return latest_per_key(keyed.select("poll_id", "account_id", "landing_id", *LOCATION, "role", "is_active"),
                          ["poll_id", "account_id"], ["landing_id"])


def same_location(a: str, b: str) -> Column:
    """Null-safe equality of the location columns of two aliased sides."""
    conds = [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in LOCATION]
    return conds[0] & conds[1] & conds[2]


def poll_changes(keyed: DataFrame, polls: DataFrame) -> DataFrame:
    """Insert, delete and update rows between each of the ``polls`` (poll_id)
    and the one before, but for the first.

    Each poll p (after the first) is compared with poll p-1 by a full outer
    join of (poll, account) against the previous poll shifted by one.
    """
    later = polls.select("poll_id").distinct().where(F.col("poll_id") > F.lit(polls.agg(F.min("poll_id")).first()[0]))
    cur = keyed.select("poll_id", "account_id", *LOCATION, F.lit(True).alias("_here")).alias("c")
    prev = keyed.select((F.col("poll_id") + 1).alias("poll_id"), "account_id", *LOCATION,
                        F.lit(True).alias("_here")).alias("p")
    j = cur.join(prev, ["poll_id", "account_id"], "full_outer").join(later, "poll_id", "left_semi")
    in_c, in_p = F.col("c._here").isNotNull(), F.col("p._here").isNotNull()
    change = (F.when(in_c & ~in_p, "insert").when(~in_c & in_p, "delete")
              .when(~same_location("c", "p"), "update"))
    return j.select("poll_id", "account_id", change.alias("change"),
                    *[F.col(f"c.{c}").alias(c) for c in LOCATION]).where(F.col("change").isNotNull())


HISTORY_SCHEMA = "account_id bigint, from_poll bigint, to_poll bigint, latitude double, longitude double, region string"


def merge_poll_into_history(history: DataFrame, poll: DataFrame, p: int) -> DataFrame:
    """Merge the accounts of poll ``p`` into the run history in one pass.

    The history is joined to the poll on the account and on the run being
    open at p-1, so each account meets at most its open run. An open run
    whose account is present with the same location is extended to p; one
    whose account changed or vanished stays closed at p-1; changed and new
    accounts open a run (p, p); all other runs pass through. Each joined row
    yields its (possibly extended) run and, when needed, a new run.
    """
    o = history.alias("o")
    n = poll.select("account_id", *LOCATION, F.lit(True).alias("_here")).alias("n")
    j = o.join(n, (F.col("o.account_id") == F.col("n.account_id")) & (F.col("o.to_poll") == p - 1), "full_outer")
    had, has = F.col("o.from_poll").isNotNull(), F.col("n._here").isNotNull()
    same = had & has & same_location("o", "n")
    account = F.coalesce(F.col("o.account_id"), F.col("n.account_id"))
    kept = F.when(had, F.struct(account.alias("account_id"), F.col("o.from_poll").alias("from_poll"),
                                F.when(same, F.lit(p).cast("bigint")).otherwise(F.col("o.to_poll")).alias("to_poll"),
                                *[F.col(f"o.{c}").alias(c) for c in LOCATION]))
    opened = F.when(has & ~same, F.struct(account.alias("account_id"), F.lit(p).cast("bigint").alias("from_poll"),
                                          F.lit(p).cast("bigint").alias("to_poll"),
                                          *[F.col(f"n.{c}").alias(c) for c in LOCATION]))
    runs = j.select(F.explode(F.array(kept, opened)).alias("_r")).where(F.col("_r").isNotNull())
    return runs.select("_r.*")


def account_id_reason(feed: DataFrame) -> DataFrame:
    """Every account_feed row with its parsed record and quarantine reason
    (null for good rows): unreadable, mistyped, no_id or bad_id, first match
    wins."""
    rec = F.col("_record")
    idc = rec["id"]
    reason = (F.when(F.col("body").isNull() | ~is_json_object(F.col("body")), "unreadable")
              .when(rec[CORRUPT].isNotNull(), "mistyped")
              .when(idc.isNull(), "no_id")
              .when(decimal_long(idc).isNull(), "bad_id"))
    return feed.withColumn("_record", read_json_object(F.col("body"), ACCOUNT_SCHEMA)) \
        .select("landing_id", "poll_id", "fetched_at", "body", reason.alias("reason"))


def field_profile(feed: DataFrame) -> DataFrame:
    """Per declared leaf field: records (rows whose body is one JSON object),
    nulls after reading, and values of a wrong JSON kind.

    Each body is parsed once into a variant and every leaf is judged by its
    JSON kind: a string field reads text, numbers and booleans; a double
    field reads numbers; anything else (or an absent value, or a value under
    a null or wrongly typed parent) reads as null. One global aggregate,
    combined per task, then unpivoted to one row per field.
    """
    objects = feed.where(is_json_object(F.col("body")))
    v = parse_json_object(F.col("body"))
    aggs = [F.count(F.lit(1)).alias("records")]
    for i, (path, kind) in enumerate(ACCOUNT_LEAVES):
        k = variant_kind(v, f"$.{path}")
        if kind == "double":
            readable = kind_is_number(k)
            wrong = k.isNotNull() & (k != "VOID") & ~kind_is_number(k)
        else:
            readable = (k == "STRING") | (k == "BOOLEAN") | kind_is_number(k)
            wrong = k.startswith("OBJECT") | k.startswith("ARRAY")
        aggs.append(F.sum(F.when(F.coalesce(readable, F.lit(False)), 0).otherwise(1)).alias(f"n{i}"))
        aggs.append(F.sum(F.when(F.coalesce(wrong, F.lit(False)), 1).otherwise(0)).alias(f"m{i}"))
    totals = objects.agg(*aggs)
    stack = ", ".join(f"'{path}', n{i}, m{i}" for i, (path, _) in enumerate(ACCOUNT_LEAVES))
    return totals.selectExpr(
        "records", f"stack({len(ACCOUNT_LEAVES)}, {stack}) AS (field, nulls, mistyped)"
    ).select("field", F.col("records").cast("bigint"),
             F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
             F.coalesce(F.col("mistyped"), F.lit(0)).cast("bigint").alias("mistyped"))


# ---------------------------------------------------------------- jobs

def load_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed account feed."""
    return read_table(spark, tables_dir, "account_feed")


def poll_ids(feed: DataFrame) -> list[int]:
    """The distinct poll ids, ascending (one small aggregate)."""
    return [r[0] for r in feed.select("poll_id").distinct().orderBy("poll_id").collect()]


def current_accounts(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """``account_latest`` with the landing_id of each record."""
    keyed = keyed_accounts(load_feed(spark, tables_dir)).withColumnRenamed("poll_id", "last_poll")
    cols = ["account_id", "last_poll", *LOCATION, "role", "is_active", "landing_id"]
    updates = keyed.select(*cols)
    root = table_root or work_dir(spark, "accounts-current")
    return upsert_version(updates, root, ["account_id"], ["last_poll", "landing_id"])


def account_latest(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Current account table: per account its record from the latest poll it
    appears in (deletions are not applied). Upserted into the stored table
    by account_id; rerunning over the same polls changes nothing."""
    return current_accounts(spark, tables_dir, table_root).drop("landing_id")


def account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, deleted and moved accounts between consecutive polls."""
    feed = load_feed(spark, tables_dir)
    return poll_changes(keyed_accounts(feed), feed)


def backfill_runs(keyed: DataFrame) -> DataFrame:
    """Run history of keyed accounts over all their polls in one pass.

    A run breaks where the account was absent from the previous poll id or
    its location changed (nulls equal nulls). The window is per account and
    an account has at most one row per poll, so no window group grows with
    the size of a poll.
    """
    w = Window.partitionBy("account_id").orderBy("poll_id")
    prev = F.lag(F.struct("poll_id", *LOCATION)).over(w)
    same = (prev.isNotNull() & (prev["poll_id"] == F.col("poll_id") - 1)
            & prev["latitude"].eqNullSafe(F.col("latitude")) & prev["longitude"].eqNullSafe(F.col("longitude"))
            & prev["region"].eqNullSafe(F.col("region")))
    flagged = keyed.select("account_id", "poll_id", *LOCATION,
                           F.when(same, 0).otherwise(1).alias("_start"))
    numbered = flagged.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("account_id", "_run")
            .agg(F.min("poll_id").alias("from_poll"), F.max("poll_id").alias("to_poll"),
                 *[F.max(c).alias(c) for c in LOCATION])
            .select("account_id", "from_poll", "to_poll", *LOCATION))


def account_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unbroken run of polls in which an account keeps the same
    location. The history up to the previous poll is built in one pass, and
    the newest poll is merged into it, closing changed runs, as the job does
    each time a poll lands."""
    feed = load_feed(spark, tables_dir)
    polls = poll_ids(feed)
    if not polls:
        return spark.createDataFrame([], f"{HISTORY_SCHEMA}, is_current boolean")
    last = polls[-1]
    # Both filters reach the scan (poll_id is a grouping key of the per-poll
    # dedup), so each side parses only its own polls.
    keyed = keyed_accounts(feed).select("poll_id", "account_id", *LOCATION)
    earlier = backfill_runs(keyed.where(F.col("poll_id") < last))
    history = merge_poll_into_history(earlier, keyed.where(F.col("poll_id") == last), last)
    return history.withColumn("is_current", F.col("to_poll") == F.lit(last))


def account_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad account records with one reason each. Good accounts and the
    quarantine are written apart; together they equal the input rows."""
    judged = account_id_reason(load_feed(spark, tables_dir)).select(
        "landing_id", "poll_id", "reason", "body", "fetched_at")
    out = work_dir(spark, "account-quarantine")
    write_apart(judged, out, F.col("reason").isNull(), ("accounts", "quarantine"))
    return read_side(spark, out, "quarantine",
                     "landing_id bigint, poll_id bigint, reason string, body string, fetched_at timestamp"
                     ).drop("fetched_at")


def account_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared account field, how many records leave it null and how
    many give it a wrong type."""
    return field_profile(load_feed(spark, tables_dir))


def patient_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's most recently fetched record (ties: later 'updated'
    text, then greater user_id, nulls lowest)."""
    return latest_per_key(read_table(spark, tables_dir, "patient_feed"), ["id"], ["fetched_at", "updated", "user_id"])


def councillor_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each councillor's most recently fetched record."""
    return latest_per_key(read_table(spark, tables_dir, "councillor_feed"), ["id"],
                          ["fetched_at", "updated", "user_id"])


DIRECTORY_COLUMNS = ["patients_id", "patients_user_id", "patients_latitude", "patients_longitude",
                     "patients_region", "ward"]


def patient_directory_merge(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Located patient directory keyed by patient id, merged from the latest
    patient and account records (update matches, insert new rows).

    A newer record of the patient wins, then a newer one of the account, so
    an account that moves takes its patients along. Patients without an
    account stay in the stored table as such, to replace a row from when they
    had one, and are left out of the result."""
    patients = patient_latest(spark, tables_dir)
    accounts = current_accounts(spark, tables_dir)
    # The hot account's patients are spread over tasks (hot_key_join).
    located = hot_key_join(patients, accounts, "user_id", "account_id", "left").select(
        F.col("id").alias("patients_id"), F.col("user_id").alias("patients_user_id"),
        F.col("latitude").alias("patients_latitude"), F.col("longitude").alias("patients_longitude"),
        F.col("region").alias("patients_region"), "ward",
        F.struct("fetched_at", "updated", "user_id").alias("patient_as_of"), F.struct("last_poll", "landing_id").alias("account_as_of"),
        F.col("account_id").isNotNull().alias("has_account"))
    root = table_root or work_dir(spark, "patient-directory")
    return upsert_version(located, root, ["patients_id"], ["patient_as_of", "account_as_of"]) \
        .where("has_account").select(*DIRECTORY_COLUMNS)
