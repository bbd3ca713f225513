"""Free time against a look at every half minute on the councillor's clock."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest

from skein.plans.free_time import councillor_free_time, free_time

ZONES = {1: "Europe/Berlin", 2: "America/New_York", 3: "Australia/Lord_Howe", 4: "UTC", 5: "Asia/Kolkata"}
HALF = dt.timedelta(seconds=30)


@pytest.mark.parametrize("begin", [dt.datetime(2026, 3, 28, 7, tzinfo=dt.UTC), dt.datetime(2026, 4, 3, tzinfo=dt.UTC), dt.datetime(2026, 10, 23, tzinfo=dt.UTC)])
def test_equal_to_every_half_minute(spark, begin):
    # Slots and appointments made up for the test, around clock changes.
    rng, end = random.Random(4), begin + dt.timedelta(days=4)
    weeks = {}
    for c in ZONES:
        marks = sorted(rng.sample(range(0, 7 * 1440, 30), 24))
        weeks[c] = list(zip(marks[::2], marks[1::2])) + ([(7 * 1440 - 20, 7 * 1440)] if marks[-1] < 7 * 1440 - 30 else [])
    weeks[4] = [(0, 7 * 1440)]  # always
    booked = [(c, begin + HALF * rng.randrange(-400, 11_600), rng.choice([None, -3, 0, 1, 45, 600])) for c in [*ZONES, 9] for _ in range(12)]
    booked += booked[:5] + [(5, begin + dt.timedelta(days=3), 2 ** 60)]
    got = free_time(spark.createDataFrame(booked, "councillor_id long, starts_at timestamp, duration_min long"),
                    spark.createDataFrame(list(weeks.items()), "councillor_id long, week array<struct<a:int,b:int>>"),
                    spark.createDataFrame(list(ZONES.items()), "councillor_id long, time_zone string"), begin, end).selectExpr(
        "councillor_id", "unix_seconds(free_from) a", "unix_seconds(free_to) b").collect()
    want = []
    for c, zone in ZONES.items():
        taken = [(s, s + dt.timedelta(minutes=min(m, 10 ** 6))) for k, s, m in booked if k == c and m and m > 0]
        now, since = begin, None
        while now <= end:
            local = now.astimezone(ZoneInfo(zone))
            minute = local.weekday() * 1440 + local.hour * 60 + local.minute
            free = now < end and any(a <= minute < b for a, b in weeks[c]) and not any(a <= now < b for a, b in taken)
            if free and since is None:
                since = now
            elif not free and since is not None:
                want.append((c, int(since.timestamp()), int(now.timestamp())))
                since = None
            now += HALF
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 20


def test_tables_with_odd_rows(spark, odd_tables):
    rows = councillor_free_time(spark, odd_tables).collect()
    assert rows and all(r.free_from < r.free_to for r in rows) and len({(r.councillor_id, r.free_from) for r in rows}) == len(rows)
