"""Live outages, quality log and rates: late messages, restarts and arrival in any order.

All sensor lines, fares and ticks are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.operators.asof import in_force
from tidewater.plans import sensors
from tidewater.sources.tables import read_table
from tidewater.streaming import feeds, jobs, rates

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _deliver(spark, topic, rows):
    """Add a file of ``(message_id, seconds after noon, factory, value)`` to a sensor topic."""
    lines = [(i, NOON + dt.timedelta(seconds=s), f"t,{factory},m,v,{value}") for i, s, factory, value in rows]
    (spark.createDataFrame(lines, "message_id bigint, publish_time timestamp, line string")
     .coalesce(1).write.mode("append").parquet(f"{topic}/sensor_lines.parquet"))


def _outages(spark, folder):
    feeds.run_feed_activity(spark, f"{folder}/topic", f"{folder}/activity", f"{folder}/checkpoint").awaitTermination()
    rows = feeds.feed_outages(spark, f"{folder}/activity").select(
        "factory_code", (F.unix_micros("silent_from") / 1_000_000 - int(NOON.timestamp())).alias("at"), "duration_s")
    return sorted(tuple(r) for r in rows.collect())


def test_outages_open_close_split_and_vanish(spark, scratch):
    folder = f"{scratch}/outages"
    _deliver(spark, f"{folder}/topic", [(1, 0, "a", 1), (2, 0, "b", 1), (3, 700, "b", 1), (4, 990, "b", "x")])
    assert _outages(spark, folder) == [("a", 0.0, None), ("b", 0.0, 700.0)]
    # The next message of "a" closes its outage, and a late one of "b" splits off less than five minutes.
    _deliver(spark, f"{folder}/topic", [(5, 650, "a", 1), (6, 299, "b", 1)])
    assert _outages(spark, folder) == [("a", 0.0, 650.0), ("b", 299.0, 401.0)]
    # Late messages end both; a gap of exactly five minutes remains.
    _deliver(spark, f"{folder}/topic", [(7, 300, "a", 1), (8, 401, "b", 1), (8, 401, "b", 1), (9, 599, "a", 1)])
    assert _outages(spark, folder) == [("a", 0.0, 300.0)]


def test_quality_log_goes_on_after_a_restart(spark, scratch):
    folder = f"{scratch}/quality"

    def log():
        feeds.run_quality_log(spark, f"{folder}/topic", f"{folder}/log", f"{folder}/warnings",
                              f"{folder}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in feeds.quality_log(spark, f"{folder}/log").collect())

    _deliver(spark, f"{folder}/topic", [(1, 0, "a", 12), (1, 0, "a", 12), (2, 1, "a", -3), (3, 2, "b", "x")])
    first = log()
    assert [row[1:] for row in first] == [(4, 3, 2, 1, 1, 1, 0)]
    assert log() == first
    _deliver(spark, f"{folder}/topic", [(2, 1, "a", -3), (4, 3, "b", "NaN")])
    both = log()
    assert both[:1] == first and [row[1:] for row in both[1:]] == [(2, 1, 1, 0, 0, 0, 1)]
    warnings = feeds.negative_reading_warnings(spark, f"{folder}/warnings").collect()
    assert [(r.message_id, r.factory_code, r.value) for r in warnings] == [(2, "a", -3.0)]


def test_quality_log_adds_up_to_the_counters(spark, odd_dir, scratch):
    folder = f"{scratch}/quality-total"
    read_table(spark, odd_dir, "sensor_lines").repartition(3).write.parquet(f"{folder}/sensor_lines.parquet")
    feeds.run_quality_log(spark, folder, f"{folder}/log", f"{folder}/warnings", f"{folder}/checkpoint",
                          max_files=1).awaitTermination()
    log = feeds.quality_log(spark, f"{folder}/log")
    expected = sensors.sensor_quality_counters(spark, odd_dir).first()
    assert log.count() == 3
    assert log.agg(*[F.sum(c).alias(c) for c in expected.asDict()]).first() == expected


def test_late_rate_corrects_fares(spark, scratch):
    folder = f"{scratch}/live-rates"

    def tick(number, seconds, rate):
        (spark.createDataFrame([(number, "EUR", rate, NOON + dt.timedelta(seconds=seconds))],
                               "tick_id bigint, currency string, rate double, tick_time timestamp")
         .coalesce(1).write.mode("append").parquet(f"{folder}/rate_ticks.parquet"))

    def fares():
        for query in rates.run_fares_and_rates(spark, folder, folder, f"{folder}/kept", f"{folder}/checkpoint"):
            query.awaitTermination()
        return {r.message_id: r.fare for r in rates.fares_at_live_rates(spark, f"{folder}/kept").collect()}

    rides = [(i, NOON + dt.timedelta(seconds=s), bytearray(b'{"ride_id": "r", "ride_status": "dropoff", "meter_reading": 10}'))
             for i, s in ((1, -1), (2, 50), (3, 5000))]
    (spark.createDataFrame(rides, "message_id bigint, publish_time timestamp, payload binary")
     .write.parquet(f"{folder}/ride_messages.parquet"))
    tick(1, 0, 0.5)
    assert fares() == {1: None, 2: 5.0, 3: 5.0}
    tick(2, 4000, 2.0)
    assert fares() == {1: None, 2: 5.0, 3: 20.0}
    tick(3, 50, 0.25)
    assert fares() == {1: None, 2: 2.5, 3: 20.0}


def test_version_in_force_equals_a_search(spark):
    rng = random.Random(5)
    versions = [(rng.choice("ab"), rng.choice([None, *range(0, 400, 7)]), i) for i in range(60)]
    events = [(rng.choice(["a", "b", "none"]), rng.choice([None, *range(-20, 500)]), i) for i in range(300)]

    def frame(rows, names):
        return spark.createDataFrame(rows, "key string, s bigint, id bigint").select(
            "key", F.timestamp_seconds("s").alias(names[0]), F.col("id").alias(names[1]))

    got = in_force(frame(events, ("at", "event")), frame(versions, ("since", "number")), ["key"], "at", "since",
                   tiebreak=["number"], bucket_seconds=30)
    found = {r.event: r.number for r in got.select("event", "version.number").collect()}
    assert found == {i: max(((t, n) for k, t, n in versions if k == key and t is not None and s is not None and t <= s),
                            default=(None, None))[1] for key, s, i in events}


def test_late_ride_messages_correct_pairs(spark, scratch):
    folder = f"{scratch}/late-pairs"

    def pairs(*messages):
        rows = [(i, NOON + dt.timedelta(seconds=s), bytearray(
            f'{{"ride_id": "r", "ride_status": "{status}", "timestamp": "t{i}"}}'.encode())) for i, s, status in messages]
        (spark.createDataFrame(rows, "message_id bigint, publish_time timestamp, payload binary")
         .coalesce(1).write.mode("append").parquet(f"{folder}/ride_messages.parquet"))
        jobs.run_ride_pairs_stream(spark, folder, f"{folder}/kept", f"{folder}/checkpoint").awaitTermination()
        complete, incomplete = jobs.current_ride_panes(spark, f"{folder}/kept")
        return (sorted((r.pane_no, r.pickup, r.dropoff) for r in complete.collect()),
                [r.message_id for r in incomplete.collect()])

    assert pairs((2, 10, "pickup"), (9, 15, "enroute")) == ([], [2])
    assert pairs((3, 20, "dropoff"), (2, 10, "pickup")) == ([(0, "t2", "t3")], [])
    # A message from before both moves them to other panes.
    assert pairs((1, 5, "pickup")) == ([(0, "t2", None)], [3])
