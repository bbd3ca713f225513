"""When councillors are available, on the clocks of their own time zones.

Availability is a week of slots in local time. It is kept as disjoint stretches
of minutes since Monday 0:00, so however many records a councillor has, their
week is a short list. An appointment is cut where its councillor's clock
changes; in each part local time runs evenly, and what the slots cover of it is
a sum over the week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.dedup import latest_per_key
from skein.operators.joins import hot_key_join
from skein.plans.feeds import parse_availability
from skein.plans.schedule import kept_appointments
from skein.sources.tables import read_table

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
CLOCK = r"^(([01]\d|2[0-3]):[0-5]\d|24:00)\z"
MINUTE = 60_000_000
WEEK = 7 * 1440 * MINUTE
# Day 0 of the epoch is a Thursday.
MONDAY = 3 * 1440 * MINUTE
# A longer appointment meets every slot of the week, on either side of a clock change.
LONG = 8 * 1440


def _minutes(clock: Column) -> Column:
    return F.when(clock.rlike(CLOCK), F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int"))


def weekly_availability(schedule: DataFrame) -> DataFrame:
    """(councillor_id, ``week``): disjoint, ordered stretches (a, b) in minutes
    since Monday 0:00, from the last landed record of each availability id.
    Slots that aren't two times HH:MM, the later one last, are left out."""
    records = latest_per_key(parse_availability(schedule, "fetched_at").where(F.col("id").isNotNull()), ["id"], ["fetched_at", "landing_id"])
    day = F.array_position(F.array(*[F.lit(d) for d in DAYS]), F.lower("day")) - 1
    slots = records.where(F.col("councillor_id").isNotNull() & (day >= 0)).select("councillor_id", (day * 1440).alias("day"), F.explode("slots").alias("s"))
    week = slots.select("councillor_id", (F.col("day") + _minutes(F.col("s.from"))).alias("a"), (F.col("day") + _minutes(F.col("s.to"))).alias("b"))
    stretches = week.where("a < b").groupBy("councillor_id").agg(F.array_sort(F.collect_set(F.struct("a", "b"))).alias("all"))
    merged = F.expr("""aggregate(all, slice(all, 1, 1), (done, x) ->
        if(x.a <= element_at(done, -1).b,
           concat(slice(done, 1, size(done) - 1), array(named_struct('a', element_at(done, -1).a, 'b', greatest(element_at(done, -1).b, x.b)))),
           concat(done, array(x))))""")
    return stretches.select("councillor_id", merged.alias("week"))


def known_zones(zones: DataFrame) -> DataFrame:
    """(councillor_id, time_zone) where the zone is exactly a name of the IANA
    time zone database; the names in use are few."""
    names = zones.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    used = [r.time_zone for r in zones.select("time_zone").where(F.col("time_zone").isin(*names)).distinct().collect()]
    return zones.where(F.col("time_zone").isin(*used)).select("councillor_id", "time_zone") if used else zones.select("councillor_id", "time_zone").limit(0)


def _offset(micros: Column) -> Column:
    """Microseconds that the clock of ``time_zone`` is ahead of UTC."""
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), F.col("time_zone"))) - micros


def _covered(begin: Column, end: Column) -> Column:
    """Microseconds of a local stretch, up to two weeks long, inside the week's slots."""
    at = F.pmod(begin + MONDAY, F.lit(WEEK))
    until = at + (end - begin)

    def share(total: Column, s: Column) -> Column:
        for turn in range(3):
            a, b = s["a"].cast("long") * MINUTE + turn * WEEK, s["b"].cast("long") * MINUTE + turn * WEEK
            total = total + F.greatest(F.least(until, b) - F.greatest(at, a), F.lit(0).cast("long"))
        return total

    return F.coalesce(F.aggregate("week", F.lit(0).cast("long"), share), F.lit(0))


def outside_availability(appointments: DataFrame, week: DataFrame, zones: DataFrame) -> DataFrame:
    """Appointments whose councillor isn't available throughout, with
    ``partly``, true if for part of the time.

    ``appointments`` has id, councillor_id, start, starts_at and duration_min;
    one without a positive duration only needs its first moment. Those of
    councillors without a known zone are left out."""
    rows = hot_key_join(appointments, zones.withColumnRenamed("councillor_id", "_zoned"), "councillor_id", "_zoned").drop("_zoned")
    rows = hot_key_join(rows, week.withColumnRenamed("councillor_id", "_open"), "councillor_id", "_open", "left").drop("_open")
    minutes = F.greatest(F.coalesce("duration_min", F.lit(0)), F.lit(0))
    rows = rows.withColumn("_minutes", minutes).withColumn("_from", F.unix_micros("starts_at")) \
        .withColumn("_to", F.col("_from") + F.when(F.col("_minutes") > 0, F.least("_minutes", F.lit(LONG)) * MINUTE).otherwise(1))
    rows = rows.withColumns({"_first": _offset(F.col("_from")), "_last": _offset(F.col("_to") - 1)})
    # The clock changes on a full minute; halving the stretch between finds it.
    halved = F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.struct(F.floor(F.col("_from") / MINUTE).alias("a"), F.ceil(F.col("_to") / MINUTE).alias("b")), lambda s, _: F.when(
        s["b"] - s["a"] <= 1, s).when(_offset(F.floor((s["a"] + s["b"]) / 2) * MINUTE) == F.col("_first"), F.struct(F.floor((s["a"] + s["b"]) / 2).alias("a"), s["b"].alias("b")))
        .otherwise(F.struct(s["a"].alias("a"), F.floor((s["a"] + s["b"]) / 2).alias("b"))))
    rows = rows.withColumn("_change", F.when(F.col("_first") == F.col("_last"), F.col("_to")).otherwise(F.least(halved["b"] * MINUTE, F.col("_to"))))
    covered = _covered(F.col("_from") + F.col("_first"), F.col("_change") + F.col("_first")) \
        + F.when(F.col("_change") < F.col("_to"), _covered(F.col("_change") + F.col("_last"), F.col("_to") + F.col("_last"))).otherwise(0)
    return rows.withColumn("_covered", covered).where(F.col("_covered") < F.col("_to") - F.col("_from")) \
        .select(F.col("id").alias("appointment_id"), "councillor_id", "start", (F.col("_covered") > 0).alias("partly"))


def availability_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments that fall outside their councillor's availability, wholly or
    partly, in the councillor's own time zone."""
    schedule = read_table(spark, tables_dir, "schedule_feed")
    return outside_availability(kept_appointments(schedule), weekly_availability(schedule), known_zones(read_table(spark, tables_dir, "councillor_zones")))
