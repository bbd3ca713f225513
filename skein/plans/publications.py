"""What the rate publications say over time: cross rates, moves and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.plans.rates import base_code, classify_rate_fetches, envelope_integer, load_rate_docs, rates_history_merge
from skein.session import work_dir
from skein.sinks.files import stage

PUBLICATION = ["base_code", "time_last_update_unix"]
#: The years 1 to 9999 in seconds since 1970.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


# ---------------------------------------------------------------- operators

def usable_rates(history: DataFrame) -> DataFrame:
    """History rows with a base and a positive rate."""
    return history.where(F.col("base_code").isNotNull() & (F.col("rate") > 0)).select(*PUBLICATION, "currency", "rate")


def cross_rates(rates: DataFrame) -> DataFrame:
    """The rate between every two currencies of each publication. Publications
    list a few hundred currencies at most, so a publication's pairs are few
    and publications spread over tasks."""
    a = rates.select(*PUBLICATION, F.col("currency").alias("from_currency"), F.col("rate").alias("_from"))
    b = rates.select(*PUBLICATION, F.col("currency").alias("to_currency"), F.col("rate").alias("_to"))
    return a.join(b, PUBLICATION).where("from_currency <> to_currency").select(
        *PUBLICATION, "from_currency", "to_currency", (F.col("_to") / F.col("_from")).alias("cross_rate"))


def overdue_fetches(events: DataFrame) -> DataFrame:
    """Fetches at which the newest publication known by then was past its next
    update. ``events`` are fetches (``doc_id``) and publications (``pub``) of
    a base in time.

    The newest publication so far is found within each day of a base, and
    over the days from one row each, so a base with most of the fetches is
    still spread over many tasks.
    """
    events = events.withColumn("_day", F.floor(F.unix_seconds("fetched_at") / 86400))
    days = events.groupBy("base_code", "_day").agg(F.max("pub").alias("_best"))
    before = Window.partitionBy("base_code").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col("base_code").alias("_base"), F.col("_day").alias("_on"), F.max("_best").over(before).alias("_carried"))
    so_far = Window.partitionBy("base_code", "_day").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("_today", F.max("pub").over(so_far)).where(F.col("doc_id").isNotNull()).join(
        carried, F.col("base_code").eqNullSafe(F.col("_base")) & (F.col("_day") == F.col("_on")))
    late = known.withColumn("_pub", F.greatest("_today", "_carried"))
    due, at = F.col("_pub.time_next_update_unix"), F.unix_seconds("fetched_at")
    past = (at > due) | ((at == due) & (F.unix_micros("fetched_at") % 1_000_000 != 0))
    return late.where(past).select("doc_id", "fetched_at", "base_code", "_pub.time_last_update_unix", "_pub.time_next_update_unix",
                                   (at - due).alias("overdue_seconds"))


def month_averages(rates: DataFrame) -> DataFrame:
    """Average and closing rate of each base, currency and UTC month in which
    the base published. A rate holds until the next one, from its own first day
    to the base's last. Publications of a time outside the years 1 to 9999 take
    no part.

    Rates stay as they are published, weighted by the days that they held, so
    no row is made for each day. Every month of publications gets a row on its
    first day, which takes over the rate of the months before.
    """
    day = F.floor(F.col("time_last_update_unix") / 86400)
    dated = rates.where(F.col("time_last_update_unix").between(FIRST_SECOND, LAST_SECOND)).select(
        "base_code", "currency", F.date_from_unix_date(day.cast("int")).alias("day"), F.struct("time_last_update_unix", "rate").alias("_last"))
    daily = dated.groupBy("base_code", "currency", "day").agg(F.max("_last").alias("_last"))
    months = daily.groupBy("base_code", F.trunc("day", "month").alias("month")).agg(F.max("day").alias("_end"))
    ends = months.groupBy("base_code").agg(F.max("_end").alias("_end"))
    began = daily.groupBy("base_code", "currency").agg(F.min("day").alias("_began"))
    firsts = began.join(months.select("base_code", "month"), "base_code").where("month > _began").select(
        "base_code", "currency", F.col("month").alias("day"), F.lit(None).cast(daily.schema["_last"].dataType).alias("_last"))
    known = daily.unionByName(firsts).groupBy("base_code", "currency", "day").agg(F.max("_last").alias("_last"))
    w = Window.partitionBy("base_code", "currency").orderBy("day")
    held = known.select("base_code", "currency", "day", F.last("_last.rate", ignorenulls=True).over(w).alias("rate"), F.lead("day").over(w).alias("_next")) \
        .join(ends, "base_code").withColumn("month", F.trunc("day", "month"))
    until = F.least(F.col("_next"), F.date_add(F.last_day("day"), 1), F.date_add("_end", 1))
    return held.withColumn("_days", F.datediff(until, "day")).groupBy("base_code", "currency", "month").agg(
        F.sum("_days").cast("int").alias("days"), (F.sum(F.col("rate") * F.col("_days")) / F.sum("_days")).alias("average_rate"),
        F.max_by("rate", "day").alias("closing_rate"))


# ---------------------------------------------------------------- jobs

def rate_cross_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of one currency for another, through the base of a publication."""
    return cross_rates(usable_rates(rates_history_merge(spark, tables_dir)))


def rate_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rate beside the one published before it, and the ratio of both."""
    w = Window.partitionBy("base_code", "currency").orderBy("time_last_update_unix")
    moved = usable_rates(rates_history_merge(spark, tables_dir)).select(
        "base_code", "currency", "time_last_update_unix", "rate",
        F.lag("time_last_update_unix").over(w).alias("previous_update_unix"), F.lag("rate").over(w).alias("previous_rate"))
    return moved.where(F.col("previous_rate").isNotNull()).withColumn("change_ratio", F.col("rate") / F.col("previous_rate"))


def rate_month_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly exchange rates for bookkeeping: days without a publication have
    the rate last published before them."""
    return month_averages(usable_rates(rates_history_merge(spark, tables_dir)))


def rate_publication_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches made when the feed already owed a newer publication of the base
    in their URL, with the seconds it was late by."""
    docs = classify_rate_fetches(load_rate_docs(spark, tables_dir))
    updated = envelope_integer("time_last_update_unix")
    pub = F.when((F.col("outcome") == "ok") & updated.isNotNull(), F.struct(
        updated.alias("time_last_update_unix"), "fetched_at", "doc_id",
        envelope_integer("time_next_update_unix").alias("time_next_update_unix")))
    # One read of each document gives its fetch and its publication, whose bases may differ.
    rows = docs.select("doc_id", "fetched_at", F.substring_index("url", "/", -1).alias("asked"), base_code().alias("told"), pub.alias("pub"))
    events = rows.select("fetched_at", F.explode(F.array(
        F.struct(F.col("asked").alias("base_code"), "doc_id", F.when(F.lit(False), F.col("pub")).alias("pub")),
        F.struct(F.col("told").alias("base_code"), F.lit(None).cast("long").alias("doc_id"), "pub"))).alias("e")) \
        .select("fetched_at", "e.*").where("doc_id is not null or pub is not null")
    return overdue_fetches(stage(events, work_dir(spark, "rate-events")))
