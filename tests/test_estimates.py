"""Sketch-based jobs stay within their stated error bounds; random splits are fair."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import regex

from tidewater.plans import rides, sensors
from tidewater.sources.tables import read_table

WORD = regex.compile(r"[\p{L}\p{N}_']+")


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions)


def test_fare_quantiles(spark, sf001):
    drops = rides.rides(spark, sf001, "publish_time", "meter_reading", where=rides.is_dropoff()).collect()
    by_hour = defaultdict(list)
    for r in drops:
        if r.meter_reading is not None:
            by_hour[r.publish_time.replace(minute=0, second=0, microsecond=0)].append(r.meter_reading)
    for r in rides.approx_fare_quantiles_per_hour(spark, sf001).collect():
        vals = by_hour[r.hour_start]
        assert r.n_dropoffs == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_sensor_medians(spark, sf001):
    got = sensors.approx_sensor_median_per_factory(spark, sf001).collect()
    parsed = sensors.readings(spark, sf001, "publish_time", "factory_code", "value").collect()
    groups = defaultdict(list)
    for r in parsed:
        if math.isfinite(r.value) and r.value >= 10:
            groups[(r.publish_time.replace(minute=0, second=0, microsecond=0), r.factory_code)].append(r.value)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.hour_start, r.factory_code)]
        assert r.n_readings == len(vals) and _rank_ok(vals, r.median, 0.5)


def test_distinct_rides_within_five_percent(spark, sf001):
    pts = rides.rides(spark, sf001, "ride_id", "publish_time").collect()
    exact, msgs = defaultdict(set), Counter()
    for r in pts:
        k = r.publish_time.replace(second=0, microsecond=0)
        msgs[k] += 1
        if r.ride_id is not None:
            exact[k].add(r.ride_id)
    got = rides.approx_distinct_rides_per_minute(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.active_rides - len(exact[r.period_start])) <= 0.05 * len(exact[r.period_start])
        assert r.n_messages == msgs[r.period_start]


def test_train_test_split(spark, sf001):
    split = rides.ride_train_test_split(spark, sf001, seed=11).collect()
    ids = {r.ride_id for r in rides.rides(spark, sf001, "ride_id").collect() if r.ride_id is not None}
    assert {r.ride_id for r in split} == ids and len(split) == len(ids)
    n, p = len(split), 0.9
    share = sum(r.split == "train" for r in split) / n
    assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)
    again = rides.ride_train_test_split(spark, sf001, seed=11).repartition(3).collect()
    assert {(r.ride_id, r.split) for r in again} == {(r.ride_id, r.split) for r in split}
