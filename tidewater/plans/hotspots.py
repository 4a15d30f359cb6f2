"""Where taxis should wait: the places nearest to most pickups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.routing import seeded_fraction
from tidewater.plans.rides import EARTH_RADIUS_KM, is_pickup, rides
from tidewater.session import materialize

Place = tuple[float, float]             # latitude and longitude in degrees
Direction = tuple[float, float, float]  # the same as a point on a globe of radius 1
LEAST_GAIN = 0.005  # places are moved while that lowers the mean squared distance by a larger share


def _direction(place: Place) -> Direction:
    latitude, longitude = map(math.radians, place)
    return math.cos(latitude) * math.cos(longitude), math.cos(latitude) * math.sin(longitude), math.sin(latitude)


def _distinct_positions(pickups: DataFrame) -> DataFrame:
    """Each position once, with its number of pickups and its direction from the centre of the earth."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return pickups.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")).select(
        "*", (F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"))


def _nearest(places: Sequence[Direction]) -> Column:
    """The nearest of ``places``: its squared straight ``chord`` on a globe of radius 1, and its index."""
    found = [F.struct(sum((F.col(axis) - at) * (F.col(axis) - at) for axis, at in zip("xyz", place)).alias("chord"),
                      F.lit(i).alias("place")) for i, place in enumerate(places)]
    return F.least(*found) if len(found) > 1 else found[0]


def _km2(chord: Column) -> Column:
    """Squared great-circle kilometres of a squared chord."""
    angle = 2 * F.asin(F.least(F.sqrt(chord) / 2, F.lit(1.0)))
    return angle * angle * EARTH_RADIUS_KM**2


def _add_places(positions: DataFrame, places: list[Place], k: int, seed: int) -> list[Place]:
    """Fill ``places`` up to ``k`` with pickup positions, drawn the likelier the further they are from the others."""
    directions = [_direction(place) for place in places]
    while len(places) < k:
        need = F.col("n") * (_nearest(directions)["chord"] if places else F.lit(1.0))
        drawn = F.log(seeded_fraction(f"{seed}|{len(places)}", F.col("latitude"), F.col("longitude")) + 2.0**-53)
        at = F.struct("latitude", "longitude", "x", "y", "z")
        found = positions.agg(F.max_by(at, F.try_divide(drawn, need))).first()[0]
        if found is None:   # every position is a place already
            break
        places, directions = [*places, tuple(found[:2])], [*directions, tuple(found[2:])]
    return places


def _groups(positions: DataFrame, places: Sequence[Place]) -> list[Row]:
    """Of each place that is the nearest to some pickups: their number, mean position and squared distances."""
    nearest = _nearest([_direction(place) for place in places])
    return (positions.withColumn("nearest", nearest).groupBy("nearest.place").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * _km2(F.col("nearest.chord"))).alias("km2"),
        (F.sum(F.col("n") * F.col("latitude")) / F.sum("n")).alias("latitude"),
        (F.sum(F.col("n") * F.col("longitude")) / F.sum("n")).alias("longitude")).collect())


def hotspots(pickups: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """The ``k`` places with the least mean squared distance to ``pickups(latitude, longitude)``.

    Places start at pickups that lie far apart and move to the middle of the
    pickups they are nearest to, until that gains next to nothing.  Each step is
    one pass over the distinct positions; only the places come to the driver.
    """
    spark = pickups.sparkSession
    positions = materialize(_distinct_positions(pickups))
    places = _add_places(positions, [], k, seed)
    groups = _groups(positions, places) if places else []
    while groups:
        moved = [(g.latitude, g.longitude) for g in groups]
        after = _groups(positions, moved)
        if sum(g.km2 for g in after) >= (1 - LEAST_GAIN) * sum(g.km2 for g in groups):
            break
        while len(after) < len(places):   # a place lost its pickups to others
            moved = _add_places(positions, [moved[g.place] for g in after], len(places), seed)
            after = _groups(positions, moved)
        places, groups = moved, after
    ranked = sorted(((g.n, *places[g.place]) for g in groups), reverse=True)
    return spark.createDataFrame([(i, a, b, n) for i, (n, a, b) in enumerate(ranked, 1)],
                                 "hotspot_no bigint, latitude double, longitude double, n_pickups bigint")


def taxi_pickup_hotspots(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` places where waiting taxis would be nearest to all pickups, busiest first."""
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return hotspots(rides(spark, data_dir, "latitude", "longitude", where=is_pickup() & on_earth,
                          statuses=("pickup",)), k)
