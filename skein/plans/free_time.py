"""When councillors can still be booked: their availability less their appointments.

Between two clock changes a local week maps evenly onto universal time, so slots
are placed there for each such segment of the period. Slots and appointments
are then cut at midnight UTC and set off against each other day by day, so that
a councillor with very many appointments is spread over as many tasks as days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.plans.availability import MINUTE, MONDAY, WEEK, known_zones, weekly_availability
from skein.plans.schedule import LONGEST_SPAN, kept_appointments
from skein.sources.tables import read_table

DAY = 1440 * MINUTE


def clock_segments(zones: DataFrame, begin: int, end: int) -> DataFrame:
    """(time_zone, begin, end, ahead, first_week, last_week): stretches of the
    period, in microseconds, in which a zone's clock stays ``ahead`` of UTC by
    the same time, and the local weeks they meet. The zones in use are few
    hundred at most, with some changes a year."""
    time = zones.sparkSession.sparkContext._jvm.java.time
    rows = []
    for (name,) in zones.select("time_zone").distinct().collect():
        rules, at = time.ZoneId.of(name).getRules(), begin
        while at < end:
            here = time.Instant.ofEpochSecond(at // 1_000_000)
            change = rules.nextTransition(here)
            until = min(end, change.getInstant().getEpochSecond() * 1_000_000) if change else end
            ahead = rules.getOffset(here).getTotalSeconds() * 1_000_000
            rows.append((name, at, until, ahead, (at + ahead + MONDAY) // WEEK, (until - 1 + ahead + MONDAY) // WEEK))
            at = until
    return zones.sparkSession.createDataFrame(rows, "time_zone string, begin long, end long, ahead long, first_week long, last_week long")


def _by_day(stretches: DataFrame) -> DataFrame:
    """Stretches (councillor_id, a, b), cut at midnight UTC, with their ``day``."""
    days = F.sequence(F.floor(F.col("a") / DAY), F.floor((F.col("b") - 1) / DAY))
    return stretches.where("a < b").withColumn("day", F.explode(days)).select(
        "councillor_id", "day", F.greatest("a", F.col("day") * DAY).alias("a"), F.least("b", (F.col("day") + 1) * DAY).alias("b"))


def free_time(appointments: DataFrame, week: DataFrame, zones: DataFrame, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """Unbroken stretches from ``begin`` to before ``end`` in which a councillor
    is available and has no appointment: councillor_id, free_from, free_to.

    Appointments without a positive duration take no time. Councillors without
    a known zone or without slots have no free time. Local times that a clock
    change skips give none, repeated ones give it twice.
    """
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    low, high = ((t - epoch) // dt.timedelta(microseconds=1) for t in (begin, end))
    segments = clock_segments(zones, low, high)
    slots = week.join(zones, "councillor_id").join(segments, "time_zone") \
        .withColumn("_week", F.explode(F.sequence("first_week", "last_week"))).withColumn("_slot", F.explode("week"))
    monday = F.col("_week") * WEEK - MONDAY - F.col("ahead")
    open_ = slots.select("councillor_id", F.greatest("begin", monday + F.col("_slot.a").cast("long") * MINUTE).alias("a"),
                         F.least("end", monday + F.col("_slot.b").cast("long") * MINUTE).alias("b"))
    start, minutes = F.unix_micros("starts_at"), F.least(F.col("duration_min").cast("long"), F.lit(1 << LONGEST_SPAN))
    busy = appointments.where("duration_min > 0").select(
        "councillor_id", F.greatest(start, F.lit(low)).alias("a"), F.least(start + minutes * MINUTE, F.lit(high)).alias("b"))

    # How many slots and appointments begin less how many end at each moment of a day.
    edges = _by_day(open_).withColumns({"open": F.lit(1), "busy": F.lit(0)}).unionByName(_by_day(busy).withColumns({"open": F.lit(0), "busy": F.lit(1)}))
    moments = edges.select("councillor_id", "day", F.explode(F.array(
        F.struct(F.col("a").alias("at"), "open", "busy"), F.struct(F.col("b").alias("at"), (-F.col("open")).alias("open"), (-F.col("busy")).alias("busy")))).alias("m")) \
        .groupBy("councillor_id", "day", "m.at").agg(F.sum("m.open").alias("open"), F.sum("m.busy").alias("busy"))
    w = Window.partitionBy("councillor_id", "day").orderBy("at")
    free = moments.select("councillor_id", F.col("at").alias("a"), F.lead("at").over(w).alias("b"), F.sum("open").over(w).alias("open"), F.sum("busy").over(w).alias("busy")) \
        .where("open > 0 and busy = 0")

    # Stretches that touch are one.
    w = Window.partitionBy("councillor_id").orderBy("a")
    apart = F.coalesce((F.col("a") > F.lag("b").over(w)).cast("int"), F.lit(1))
    return free.withColumn("_new", apart).withColumn("_nth", F.sum("_new").over(w)).groupBy("councillor_id", "_nth").agg(
        F.timestamp_micros(F.min("a")).alias("free_from"), F.timestamp_micros(F.max("b")).alias("free_to")).drop("_nth")


def councillor_free_time(spark: SparkSession, tables_dir: str, begin: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.UTC),
                         end: dt.datetime = dt.datetime(2026, 5, 1, tzinfo=dt.UTC)) -> DataFrame:
    """The times of each councillor that can still be booked in a period."""
    schedule = read_table(spark, tables_dir, "schedule_feed")
    return free_time(kept_appointments(schedule), weekly_availability(schedule), known_zones(read_table(spark, tables_dir, "councillor_zones")), begin, end)
