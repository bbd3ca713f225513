"""Nearest places against a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np

from skein.operators import nearest as module
from skein.operators.nearest import nearest, zones_in_reach

SCHEMA = "id long, latitude double, longitude double"


def km(a, b):
    (la, oa), (lb, ob) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(max(0, 1 - h)))


def test_equal_to_all_pairs(spark):
    rng = random.Random(8)

    def somewhere():
        kind = rng.randrange(5)
        if kind == 0:
            return rng.choice([-90.0, 90.0, 89.99]), rng.uniform(-180, 180)
        if kind == 1:
            return rng.uniform(-60, 60), rng.choice([-180.0, 180.0, 179.999, -179.999])
        if kind == 2:
            return 48 + rng.gauss(0, 0.05), 11 + rng.gauss(0, 0.05)
        if kind == 3:
            return float(rng.randrange(-2, 3)), float(rng.randrange(-2, 3))
        return math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)

    places = [(i, *somewhere()) for i in range(700)]
    places += [(i + 1000, *p[1:]) for i, p in enumerate(places[::3])]
    points = [(i, *somewhere()) for i in range(400)]
    odd = [(9000, None, 1.0), (9001, 91.0, 1.0), (9002, 1.0, -180.5), (9003, float("nan"), 1.0), (9004, 1.0, None)]
    got = nearest(spark.createDataFrame(points + points[:3] + odd, SCHEMA).repartition(5), spark.createDataFrame(places + odd, SCHEMA), zone_places=5).collect()
    assert sorted(r.id for r in got) == sorted([p[0] for p in points] + [0, 1, 2])
    for r in got:
        want = min((round(km((r.latitude, r.longitude), p[1:]), 7), p[0]) for p in places)
        assert r.nearest_id == want[1] and abs(r.distance_km - want[0]) < 1e-6


def test_no_places_and_one_place(spark):
    points, none = spark.createDataFrame([(1, -90.0, 0.0)], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert nearest(points, none).collect() == [] and nearest(none, points).collect() == []
    far = nearest(points, spark.createDataFrame([(5, 90.0, 7.0)], SCHEMA)).first()
    assert far.nearest_id == 5 and abs(far.distance_km - 6371 * math.pi) < 1e-6


def test_zones_in_reach_are_those_of_a_search_of_all_zones():
    rng = np.random.default_rng(3)

    def on_sphere(n):
        at = rng.normal(size=(n, 3))
        return at / np.linalg.norm(at, axis=1)[:, None]

    members, at = on_sphere(500), on_sphere(700)
    low, high = members - rng.uniform(0, 0.1, (500, 3)), members + rng.uniform(0, 0.1, (500, 3))
    for zones in (slice(None), members[:, 2] > 0.9, slice(0, 1)):
        reach, found = zones_in_reach(at, low[zones], high[zones], members[zones])
        for p, far, near in zip(at, reach, found):
            want = np.sqrt(((p - members[zones]) ** 2).sum(axis=1).min())
            gap = np.sqrt((np.maximum(np.maximum(low[zones] - p, p - high[zones]), 0) ** 2).sum(axis=1))
            assert abs(far - want) < 1e-8 and list(near) == list(np.flatnonzero(gap <= far))


def test_far_places_of_a_zone_are_not_compared(spark, monkeypatch):
    rng, pairs = random.Random(4), []
    places, points = ([(i, rng.uniform(-60, 60), rng.uniform(-170, 170)) for i in range(n)] for n in (3000, 300))
    compared = module.pairs_in_reach
    monkeypatch.setattr(module, "pairs_in_reach", lambda *sides: pairs.append((compared(*sides), module.hot_key_join(*sides, "_zone", "zone"))) or pairs[0][0])
    assert nearest(spark.createDataFrame(points, SCHEMA), spark.createDataFrame(places, SCHEMA)).count() == 300
    (within, zones), = pairs
    assert within.count() < zones.count() / 2


def test_points_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(1, 10.0, 20.0), (1, 10.0, 20.0), (2, 10.0, 20.0), (None, -5.0, 7.5), (4, None, 7.5)]
    points = spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA)
    got = nearest(points, spark.createDataFrame([(8, 10.0, 21.0), (9, 0.0, 7.0)], SCHEMA)).collect()
    assert sorted((r.id or 0, r.nearest_id) for r in got) == [(0, 9), (1, 8), (1, 8), (2, 8)]
    assert computed.value == len(rows)
