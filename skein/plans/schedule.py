"""Appointments: where they take place, how they load and where they collide.

All jobs start from the current appointments: the last landed record of each
appointment id, so records delivered again change nothing. Starts are read as
instants, whatever offset they are written with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.dedup import latest_per_key
from skein.operators.joins import hot_key_join
from skein.plans.accounts import account_latest, councillor_latest, patient_latest
from skein.plans.care import COUNCILLOR_PREFIX, PATIENT_PREFIX
from skein.plans.feeds import parse_appointments
from skein.sources.tables import read_table

INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# 2^33 minutes are longer than all years that a start can be written in.
LONGEST_SPAN = 33


# ---------------------------------------------------------------- operators

def instant(text: Column) -> Column:
    """Text like 2026-04-09T03:47:34Z, with Z or an offset, as a timestamp."""
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def current_appointments(schedule: DataFrame) -> DataFrame:
    """The last landed record of each appointment id, with ``starts_at``, its
    start as an instant."""
    rows = parse_appointments(schedule, "fetched_at").where(F.col("id").isNotNull())
    return latest_per_key(rows, ["id"], ["fetched_at", "landing_id"]).withColumn("starts_at", instant(F.col("start")))


def kept_appointments(schedule: DataFrame) -> DataFrame:
    """Current appointments that occupy a councillor at a known time."""
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    return current_appointments(schedule).where(
        ~cancelled & F.col("councillor_id").isNotNull() & F.col("starts_at").isNotNull())


def located_people(people: DataFrame, accounts: DataFrame, person_id: str, prefix: str) -> DataFrame:
    """``person_id`` with the location of the person's account, for those who
    have one."""
    return hot_key_join(people.select(F.col("id").alias(f"_{prefix}id"), "user_id"), accounts, "user_id", "account_id").select(
        F.col(f"_{prefix}id").alias(person_id), *[F.col(c).alias(f"{prefix}{c}") for c in ("latitude", "longitude", "region")])


def overlapping(appointments: DataFrame) -> DataFrame:
    """Pairs of one councillor's appointments that share more than an instant.

    Appointments are sorted into spans of 2^k minutes, the smallest that hold
    them. Whatever starts during an appointment does so in the span where it
    starts or in the next one, so only neighbours in time meet, however many
    appointments a councillor has, and each pair meets once.
    """
    a = appointments.where("duration_min > 0").select(
        "councillor_id", F.col("id"), F.unix_micros("starts_at").alias("at"), F.col("duration_min").alias("minutes")) \
        .withColumn("minute", F.floor(F.col("at") / 60_000_000)) \
        .withColumn("span", F.least(F.ceil(F.log2("minutes")), F.lit(LONGEST_SPAN)).cast("int"))
    spans = [r.span for r in a.select("span").distinct().collect()]  # at most LONGEST_SPAN + 1
    if not spans:
        spans = [0]
    first = a.withColumn("cell", F.explode(F.expr("array(shiftright(minute, span), shiftright(minute, span) + 1)")))
    later = a.drop("span").withColumn("span", F.explode(F.array(*[F.lit(s) for s in spans]))) \
        .withColumn("cell", F.expr("shiftright(minute, span)"))
    f, s = first.alias("f"), later.alias("s")
    pairs = f.join(s, ["councillor_id", "span", "cell"]).where(
        (F.col("f.at") < F.col("s.at")) | ((F.col("f.at") == F.col("s.at")) & (F.col("f.id") < F.col("s.id"))))
    left = F.col("f.minutes") - (F.col("s.at") - F.col("f.at")) / 60_000_000
    return pairs.where(left > 0).select(
        F.least("f.id", "s.id").alias("first_id"), F.greatest("f.id", "s.id").alias("second_id"), "councillor_id",
        F.least(left, F.col("s.minutes").cast("double")).alias("overlap_minutes"))


# ---------------------------------------------------------------- jobs

def appointment_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current appointment with the location of its patient and of its
    councillor, null where a person is unknown or has no account."""
    accounts = account_latest(spark, tables_dir).select("account_id", "latitude", "longitude", "region")
    patients = located_people(patient_latest(spark, tables_dir), accounts, "_patient", PATIENT_PREFIX)
    councillors = located_people(councillor_latest(spark, tables_dir), accounts, "_councillor", COUNCILLOR_PREFIX)
    rows = current_appointments(read_table(spark, tables_dir, "schedule_feed")).select(
        F.col("id").alias("appointment_id"), "start", "status", "patient_id", "councillor_id")
    rows = hot_key_join(rows, patients, "patient_id", "_patient", "left")
    rows = hot_key_join(rows, councillors, "councillor_id", "_councillor", "left")
    return rows.select("appointment_id", "start", "status", "patient_id", *[c for c in patients.columns if c != "_patient"],
                       "councillor_id", *[c for c in councillors.columns if c != "_councillor"])


def councillor_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments and scheduled minutes of each councillor per UTC day; an
    appointment counts on the day it starts."""
    rows = kept_appointments(read_table(spark, tables_dir, "schedule_feed"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("starts_at") / 86400).cast("int"))
    return rows.groupBy("councillor_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("appointments"), F.sum(F.coalesce("duration_min", F.lit(0))).alias("scheduled_minutes"))


def appointment_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of appointments that need the same councillor at the same time,
    with the minutes both cover."""
    return overlapping(kept_appointments(read_table(spark, tables_dir, "schedule_feed")))
