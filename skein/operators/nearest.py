"""The nearest of many places for each of many points on the globe, exactly.

Places are cut into zones of about equal count: bands of latitude, each cut by
longitude. A zone is known by a box around its places, as points in space, and
by one of its places. For a point, the nearest of those places bounds how far
its nearest place can be, so only zones whose box begins within that distance
are searched, and only places within it are compared. Straight distances through the globe order places as distances
along it do, so poles and the 180th meridian need no special care.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.joins import hot_key_join
from skein.session import ship_package, work_dir
from skein.sinks.files import stage

EARTH_KM = 6371.0
ZONE_PLACES = 64
# At most MOST_BANDS^2 zones are made known to all tasks; beyond that, zones hold more places.
MOST_BANDS = 128
# What floating point may lose of a distance through a globe of radius 1.
SLACK = 1e-9
# Distances are compared to 0.1 mm, which covers what floating point loses.
TIE_DIGITS = 7


def on_globe(latitude: Column, longitude: Column) -> Column:
    """True for coordinates of a point on the globe; false for nulls."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def sphere_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column, radius: float = EARTH_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    up, along = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lng_b - lng_a) / 2)
    h = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return 2 * radius * F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0))))


def _in_space(latitude: Column, longitude: Column) -> dict[str, Column]:
    lat, lng = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}


def _step(value: Column, cuts: Column) -> Column:
    return F.size(F.filter(cuts, lambda c: c < value))


def zoned(places: DataFrame, zone_places: int = ZONE_PLACES) -> DataFrame:
    """``places`` with the number of their ``zone``."""
    bands = min(MOST_BANDS, math.ceil(math.sqrt(places.count() / zone_places)))
    if bands < 2:
        return places.withColumn("zone", F.lit(0))
    shares = [i / bands for i in range(1, bands)]
    banded = places.withColumn("_band", _step(F.col("latitude"), F.lit(places.agg(F.percentile_approx("latitude", shares)).first()[0])))
    cuts = {r["_band"]: r.cuts for r in banded.groupBy("_band").agg(F.percentile_approx("longitude", shares).alias("cuts")).collect()}
    by_band = F.array(*[F.lit(cuts.get(b, [])).cast("array<double>") for b in range(bands)])
    return banded.withColumn("zone", F.col("_band") * bands + _step(F.col("longitude"), F.get(by_band, F.col("_band")))).drop("_band")


def zones_in_reach(at: np.ndarray, low: np.ndarray, high: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each row of ``at`` (points in space), how far its nearest place can be,
    and the zones whose box (``low`` to ``high``) begins within that distance.

    Points are taken in order of height, so that the ones looked at together
    need only the zones a little above and below them.
    """
    reach, found = np.empty(len(at)), [np.empty(0, int)] * len(at)
    upwards = np.argsort(at[:, 2])
    for a in range(0, len(at), 256):
        rows = upwards[a:a + 256]
        p = at[rows, None]
        apart = np.maximum(np.maximum(low[:, 2] - at[rows[-1], 2], at[rows[0], 2] - high[:, 2]), 0)
        beside = members[apart <= apart.min(initial=np.inf)]
        most = np.sqrt(((p - beside) ** 2).sum(axis=2).min(axis=1, initial=np.inf).max())
        close = np.flatnonzero(apart <= most + SLACK)
        reach[rows] = np.sqrt(((p - members[close]) ** 2).sum(axis=2).min(axis=1, initial=np.inf)) + SLACK
        gap = np.sqrt((np.maximum(np.maximum(low[close] - p, p - high[close]), 0) ** 2).sum(axis=2))
        for row, near in zip(rows, gap <= reach[rows, None]):
            found[row] = close[near]
    return reach, found


def pairs_in_reach(asked: DataFrame, spots: DataFrame) -> DataFrame:
    """Each asked spot with the places of its zones that are within its reach."""
    km = sphere_km(F.col("_lat"), F.col("_lng"), F.col("latitude"), F.col("longitude"))
    return hot_key_join(asked, spots, "_zone", "zone").withColumn("km", km).where(F.col("km") <= F.col("_reach_km"))


def nearest(points: DataFrame, places: DataFrame, zone_places: int = ZONE_PLACES) -> DataFrame:
    """Each row of ``points`` (id, latitude, longitude) with ``nearest_id``, the
    nearest row of ``places`` (same columns), and ``distance_km``.

    Equally near places go by the smallest id. Rows that aren't on the globe
    take no part; without any place there are no rows. Points at one spot are
    searched once, and so are places.
    """
    spark = points.sparkSession
    ship_package(spark)
    out = work_dir(spark, "nearest")
    spot = F.concat_ws(" ", "latitude", "longitude")
    points = points.where(on_globe(F.col("latitude"), F.col("longitude"))).select("id", "latitude", "longitude", spot.alias("spot"))
    points = stage(points, f"{out}/points")  # read for the search, to count hot spots and for the result
    spots = places.where(on_globe(F.col("latitude"), F.col("longitude"))).groupBy("latitude", "longitude").agg(F.min("id").alias("nearest_id"))
    spots = stage(zoned(stage(spots, f"{out}/spots"), zone_places), f"{out}/zoned")
    space = spots.withColumns(_in_space(F.col("latitude"), F.col("longitude")))
    zones = space.groupBy("zone").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in "xyz" for f in (F.min, F.max)],
                                      F.min(F.struct("x", "y", "z")).alias("member")).collect()  # MOST_BANDS^2 at most
    numbers = np.array([z.zone for z in zones], dtype=np.int32)
    low, high = (np.array([[z[f"{side}_{c}"] for c in "xyz"] for z in zones]).reshape(-1, 3) for side in ("min", "max"))
    members = np.array([list(z.member) for z in zones]).reshape(-1, 3)

    @F.arrow_udf("struct<km double, zones array<int>>")
    def search(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        reach, found = zones_in_reach(np.stack([c.to_numpy(zero_copy_only=False) for c in (x, y, z)], axis=1), low, high, members)
        km = 2 * EARTH_KM * np.arcsin(np.minimum(reach / 2, 1))
        return pa.StructArray.from_arrays([pa.array(km), pa.array([numbers[i] for i in found], pa.list_(pa.int32()))], ["km", "zones"])

    asked = points.select("spot", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng")).distinct()
    asked = asked.withColumns(_in_space(F.col("_lat"), F.col("_lng"))).withColumn("_search", search("x", "y", "z")) \
        .select("spot", "_lat", "_lng", F.col("_search.km").alias("_reach_km"), F.explode("_search.zones").alias("_zone"))
    best = pairs_in_reach(stage(asked, f"{out}/asked"), spots).groupBy("spot") \
        .agg(F.min(F.struct(F.round("km", TIE_DIGITS).alias("about"), "nearest_id", "km")).alias("_best"))
    best = stage(best.select(F.col("spot").alias("_spot"), "_best.nearest_id", F.col("_best.km").alias("distance_km")), f"{out}/best")
    return hot_key_join(points, best, "spot", "_spot").drop("spot", "_spot")
