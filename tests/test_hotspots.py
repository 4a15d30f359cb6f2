"""Pickup hotspots against distances computed with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.plans import hotspots, rides


def _km2(points, places):
    a, b = np.radians(points)[:, None], np.radians(places)[None]
    chord = (np.sin((b[..., 0] - a[..., 0]) / 2) ** 2
             + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b[..., 1] - a[..., 1]) / 2) ** 2)
    return (2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(chord, 1)))) ** 2


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_places_are_in_the_middle_of_their_pickups(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = np.array([(r.latitude, r.longitude) for r in rides.rides(
        spark, data_dir, "latitude", "longitude", "ride_status").collect()
        if r.ride_status == "pickup" and r.latitude is not None and r.longitude is not None
        and -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180])
    got = hotspots.taxi_pickup_hotspots(spark, data_dir).collect()
    places = np.array([(r.latitude, r.longitude) for r in got])
    distances = _km2(points, places)
    nearest = distances.argmin(1)
    assert len(got) == min(20, len(np.unique(points, axis=0)))
    assert [r.hotspot_no for r in got] == list(range(1, len(got) + 1))
    assert [r.n_pickups for r in got] == np.bincount(nearest, minlength=len(got)).tolist()
    assert sorted((r.n_pickups for r in got), reverse=True) == [r.n_pickups for r in got] and got[-1].n_pickups > 0
    mean = distances.min(1).mean()
    middle = np.array([points[nearest == i].mean(0) for i in range(len(got))])
    assert _km2(points, middle).min(1).mean() >= 0.99 * mean
    assert mean <= 0.12 * _km2(points, points.mean(0)[None]).mean()


def test_fewer_positions_than_places(spark):
    columns = "latitude double, longitude double"
    rows = spark.createDataFrame([(1.0, 2.0)] * 3 + [(5.0, 6.0)], columns)
    assert [tuple(r) for r in hotspots.hotspots(rows).collect()] == [(1, 1.0, 2.0, 3), (2, 5.0, 6.0, 1)]
    assert hotspots.hotspots(rows.where("latitude > 9")).isEmpty()
