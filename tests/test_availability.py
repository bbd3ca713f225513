"""Availability against a look at every minute on the councillor's clock."""

from __future__ import annotations

import datetime as dt
import json
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from skein.plans.availability import known_zones, outside_availability, weekly_availability
from skein.plans.schedule import kept_appointments

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
FEED = "landing_id long, feed string, fetched_at timestamp, body string"


def text(minute):
    return f"{minute // 60:02}:{minute % 60:02}"


def test_equal_to_every_minute_around_clock_changes(spark):
    # Records made up for the test, around both yearly clock changes.
    rng = random.Random(9)
    zones = {1: "Europe/Berlin", 2: "America/New_York", 3: "Australia/Lord_Howe", 4: "UTC", 5: "local", 6: None, 7: "Asia/Kolkata"}
    slots, bodies = {c: [] for c in zones}, []
    for i in range(60):
        c, day = rng.choice(list(zones)), rng.randrange(7)
        pairs = [(rng.choice([0, 60, 120, 150, 600]), rng.choice([90, 180, 240, 1020, 1440])) for _ in range(rng.randrange(1, 3))]
        slots[c] += [(day, a, b) for a, b in pairs if a < b]
        bodies.append(("availability", {"id": i, "councillor_id": c, "day": rng.choice([str, str.upper])(DAYS[day]),
                                        "slots": [{"from": text(a), "to": text(b)} for a, b in pairs] + [{"from": "9:00", "to": "25:00"}, {"from": None}]}))
    bodies.append(("availability", {"id": 0, "councillor_id": 4, "day": "never", "slots": [{"from": "00:00", "to": "24:00"}]}))
    first = next(b for f, b in bodies if b["id"] == 0)
    slots[first["councillor_id"]] = [s for i, s in enumerate(slots[first["councillor_id"]]) if i >= sum(
        x["from"] is not None and x["from"] < x["to"] and x["to"] != "25:00" for x in first["slots"])]
    appointments = {}
    for i in range(500):
        near = dt.datetime(2026, *rng.choice([(3, 29), (10, 25), (3, 8), (11, 1), (4, 5), (10, 4)]), tzinfo=dt.UTC)
        start = near + dt.timedelta(minutes=rng.randrange(-1500, 1500), seconds=rng.choice([0, 0, 30]))
        a = {"id": i, "councillor_id": rng.choice(list(zones)), "start": start.strftime("%Y-%m-%dT%H:%M:%SZ"), "duration_min": rng.choice([None, -5, 0, 1, 30, 90, 700, 3000]),
             "status": rng.choice(["booked", "cancelled", None])}
        appointments[i] = (a, start)
        bodies.append(("appointment", a))
    feed = spark.createDataFrame([(n, f, dt.datetime(2026, 1, 1), json.dumps(b)) for n, (f, b) in enumerate(bodies)], FEED)
    clocks = spark.createDataFrame(list(zones.items()), "councillor_id long, time_zone string")
    got = {r.appointment_id: r.partly for r in outside_availability(kept_appointments(feed), weekly_availability(feed), known_zones(clocks)).collect()}

    want = {}
    for i, (a, start) in appointments.items():
        zone = zones[a["councillor_id"]]
        if a["status"] == "cancelled" or zone in (None, "local"):
            continue
        hits = []
        for half in range(max(2 * (a["duration_min"] or 0), 1)):
            now = (start + dt.timedelta(seconds=30 * half)).astimezone(ZoneInfo(zone))
            hits.append(any(now.weekday() == d and x <= now.hour * 60 + now.minute < y for d, x, y in slots[a["councillor_id"]]))
        if not all(hits):
            want[i] = any(hits)
    assert got == want and 50 < len(want)


def test_long_appointments_and_full_weeks(spark):
    always = [("availability", {"id": d, "councillor_id": 1, "day": day, "slots": [{"from": "00:00", "to": "24:00"}]}) for d, day in enumerate(DAYS)]
    always += [("availability", {"id": 9, "councillor_id": 2, "day": "Monday", "slots": [{"from": "00:00", "to": "00:01"}]})]
    booked = [("appointment", {"id": c, "councillor_id": c, "start": "2026-03-20T10:00:00+02:00", "duration_min": 10 ** 6}) for c in (1, 2, 3)]
    feed = spark.createDataFrame([(n, f, dt.datetime(2026, 1, 1), json.dumps(b)) for n, (f, b) in enumerate(always + booked)], FEED)
    clocks = spark.range(1, 4).select(F.col("id").alias("councillor_id"), F.lit("Europe/Paris").alias("time_zone"))
    got = outside_availability(kept_appointments(feed), weekly_availability(feed), known_zones(clocks)).collect()
    assert sorted((r.appointment_id, r.partly) for r in got) == [(2, True), (3, False)]
