"""Distances, typed conversion and phrases on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F
from tidewater.operators.routing import trailing_number_modulo
from tidewater.plans import messages, rides

START = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


def _kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    chord = (math.sin((lat2 - lat1) / 2) ** 2
             + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(math.sqrt(chord))


def test_distance_crosses_time_buckets(spark):
    places = [(40.0, -74.0), (40.1, -74.0), (40.1, -73.8), (41.0, -73.0), (41.0, -73.0)]
    minutes = [0, 10, 59, 61, 400]
    rows = [(i, "r", START + dt.timedelta(minutes=m), *p) for i, (m, p) in enumerate(zip(minutes, places))]
    rows += [(9, "single", START, 1.0, 1.0)]
    points = spark.createDataFrame(rows[::-1], "message_id long, ride_id string, publish_time timestamp, "
                                               "latitude double, longitude double")
    got = {r.ride_id: (r.n_points, r.distance_km) for r in rides.distance_driven(points).collect()}
    assert got["single"] == (1, 0.0)
    assert got["r"] == (5, pytest.approx(sum(map(_kilometres, places, places[1:]))))


def test_typed_ride_records(spark, odd_dir):
    records = rides.convert_typed_records(spark, odd_dir)
    expected = rides.ride_message_decode(spark, odd_dir).where(
        "ride_id is not null and latitude is not null and longitude is not null "
        "and event_time is not null and ride_status is not null")
    assert 0 < records.count() <= expected.count()
    assert records.select("message_id", "latitude").exceptAll(expected.select("message_id", "latitude")).count() == 0


def test_factory_numbers_of_any_length(spark):
    codes = ["f" + "1" * 50, "f7", "9", "none", ""]
    frame = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in frame.select(trailing_number_modulo(F.col("code"), 4)).collect()]
    assert got == [int("1" * 50) % 4, 3, 1, None, None]


def test_relay_values_are_python_literals(spark):
    position = '"latitude": 1.5, "longitude": 2, "passenger_count": 3'
    single = position.replace('"', "'")
    good = [f"{{{position}, \"a\": []}}", f"{{{position}, \"a\": \"it's true\"}}", f"{{{single}, 'a': None}}"]
    bad = [f"{{{position}, \"a\": [1, null]}}", f"{{{position}, \"a\": [true, 1]}}", f"{{{single}, 'a': true}}", "[1]"]
    frame = spark.createDataFrame([(v.encode(),) for v in good + bad], "value binary")
    positions, rejected = messages.decode_relay_values(frame)
    assert [tuple(r) for r in positions.collect()] == [(1.5, 2.0, 3)] * len(good)
    assert sorted(bytes(r.value).decode() for r in rejected.collect()) == sorted(bad)
