"""User-code operators, the synthetic readings and the word-count report job."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pandas as pd
from pyspark.sql import functions as F

from tidewater.functions.sensors import parse_sensor_lines
from tidewater.sources.messages import synthetic_readings


def test_synthetic_readings_are_seeded_and_normal(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    a = synthetic_readings(spark, 20000, ["f1", "f2"], ["m1", "m2", "m3"], start, 100.0, seed=5)
    b = synthetic_readings(spark, 20000, ["f1", "f2"], ["m1", "m2", "m3"], start, 100.0, seed=5).repartition(7)
    assert a.exceptAll(b).count() == 0
    values = [r.value for r in a.select("value").collect()]
    assert abs(statistics.mean(values) - 60) < 0.5 and abs(statistics.stdev(values) - 12) < 0.5
    parsed, rejected = parse_sensor_lines(a.select("message_id", "publish_time", "line"))
    assert rejected.count() == 0 and parsed.count() == 20000
    assert {r.factory_code for r in a.select("factory_code").distinct().collect()} == {"f1", "f2"}
