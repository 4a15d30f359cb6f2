"""File round trips, the header text sink, table sinks and streaming equals batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tidewater.plans import rides, sensors
from tidewater.streaming import jobs


def _topic(spark, src, root, name, parts=4):
    spark.read.parquet(f"{src}/{name}.parquet").repartition(parts).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_ride_streams_equal_batch_in_any_order(spark, sf001, scratch):
    root = f"{scratch}/shuffled_topic"
    df = spark.read.parquet(f"{sf001}/ride_messages.parquet")
    for part in range(3):  # each file holds messages of all times
        df.where(F.pmod(F.xxhash64("message_id", F.lit(1)), F.lit(3)) == part).coalesce(1).write.mode(
            "append").parquet(f"{root}/ride_messages.parquet")
    jobs.run_ride_pairs_stream(spark, root, f"{scratch}/panes", f"{scratch}/ck_pairs", max_files=1).awaitTermination()
    pairs, incomplete = jobs.current_ride_panes(spark, f"{scratch}/panes")
    for got, expected in ((pairs, rides.taxi_ride_pairs(spark, sf001)),
                          (incomplete, rides.incomplete_panes(spark, sf001))):
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))

    jobs.run_live_positions(spark, root, f"{scratch}/live", f"{scratch}/ck_live", max_files=1).awaitTermination()
    latest = {}
    for r in rides.rides(spark, sf001, "ride_id", "publish_time", "latitude", "longitude", "ride_status",
                         "passenger_count", where=rides.has_position()).collect():
        if r.ride_id not in latest or (r.publish_time, r.message_id) > latest[r.ride_id][:2]:
            latest[r.ride_id] = (r.publish_time, r.message_id, r.latitude, r.longitude, r.ride_status, r.passenger_count)
    got = {r.ride_id: tuple(r)[1:] for r in jobs.live_positions(spark, f"{scratch}/live").collect()}
    assert got == {ride: (row[0], *row[2:]) for ride, row in latest.items()}


def test_discount_and_currency_streams(spark, sf001, scratch):
    root = f"{scratch}/topics2"
    _topic(spark, sf001, root, "ride_messages")
    discounts = spark.read.parquet(f"{sf001}/fare_discounts.parquet")
    spark.sql("CREATE TABLE fares_t (message_id bigint, ride_id string, passenger_count bigint, meter_reading double, "
              "meter_after_discount double, discount double) USING parquet")
    jobs.run_discounted_fares_stream(spark, root, discounts, "fares_t", f"{scratch}/ck_fares").awaitTermination()
    expected = rides.taxi_discounted_fares(spark, sf001)
    assert spark.table("fares_t").exceptAll(expected).count() == 0 and spark.table("fares_t").count() == expected.count()
    rates = spark.read.parquet(f"{sf001}/exchange_rates.parquet")
    jobs.run_multi_currency_stream(spark, root, rates, f"{scratch}/fares_fx", f"{scratch}/ck_fx").awaitTermination()
    got = spark.read.parquet(f"{scratch}/fares_fx")
    expected = rides.taxi_fares_multi_currency(spark, sf001)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_session_and_sql_streams(spark, sf001, scratch):
    root = f"{scratch}/ordered_topic2"
    df = spark.read.parquet(f"{sf001}/ride_messages.parquet")
    cuts = df.selectExpr("percentile_approx(unix_micros(publish_time), array(0.25, 0.5, 0.75))").first()[0]
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.unix_micros("publish_time") >= lo)
        if hi is not None:
            part = part.where(F.unix_micros("publish_time") < hi)
        part.coalesce(1).write.mode("append").parquet(f"{root}/ride_messages.parquet")
    jobs.run_ride_sessions_stream(spark, root, f"{scratch}/sessions", f"{scratch}/ck_sessions",
                                  lateness="20 minutes", max_files=1).awaitTermination()
    got = spark.read.parquet(f"{scratch}/sessions")
    expected = rides.ride_sessions(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and got.count() >= 0.9 * expected.count()

    # Out-of-order files: without a watermark every late message still counts.
    shuffled = f"{scratch}/shuffled_topic"
    _topic(spark, sf001, shuffled, "ride_messages")
    _topic(spark, sf001, shuffled, "sensor_lines")
    jobs.run_ride_sessions_stream(spark, shuffled, f"{scratch}/sessions_all", f"{scratch}/ck_sessions_all",
                                  max_files=1).awaitTermination()
    got = jobs.latest_snapshot(spark, f"{scratch}/sessions_all")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    jobs.run_machine_sessions_stream(spark, shuffled, f"{scratch}/machines", f"{scratch}/ck_machines",
                                     max_files=1).awaitTermination()
    got = jobs.latest_snapshot(spark, f"{scratch}/machines")
    expected = sensors.machine_activity_sessions(spark, sf001)
    assert got.count() == expected.count()
    assert got.drop("mean_value").exceptAll(expected.drop("mean_value")).count() == 0

    jobs.await_all(jobs.run_decode_stream(spark, root, f"{scratch}/points", f"{scratch}/points_dead",
                                          f"{scratch}/ck_points"))
    got = spark.read.parquet(f"{scratch}/points")
    expected = rides.ride_message_decode(spark, sf001)
    assert got.count() == expected.count() and got.exceptAll(expected.select(*got.columns)).count() == 0
    assert spark.read.parquet(f"{scratch}/points_dead").count() == rides.ride_message_rejects(spark, sf001).count()

    jobs.create_changelog_table(spark, "rev_sql_t", jobs.REVENUE_DDL)
    jobs.run_revenue_sql_stream(spark, root, "rev_sql_t", f"{scratch}/ck_rev_sql").awaitTermination()
    got = jobs.latest_rows(spark.table("rev_sql_t"), ["period_start"])
    expected = rides.taxi_revenue_per_minute(spark, sf001)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_monitor_and_relay_streams(spark, sf001, scratch):
    from tidewater.plans import messages

    root = f"{scratch}/topics3"
    _topic(spark, sf001, root, "sensor_lines")
    _topic(spark, sf001, root, "ride_messages")
    spark.sql(f"CREATE TABLE monitor_t ({jobs.MONITOR_DDL}, batch_id bigint) USING parquet")
    qs = jobs.run_sensor_monitor(spark, root, f"{scratch}/errors", "monitor_t", f"{scratch}/ck_monitor",
                                 dead_letter_dir=f"{scratch}/monitor_dead")
    jobs.await_all(qs)
    got = jobs.latest_rows(spark.table("monitor_t"), ["factory_code", "window_start"]).drop("timestamp")
    expected = sensors.sensor_monitor(spark, sf001).drop("timestamp")
    joined = got.join(expected, ["factory_code", "window_start", "window_end"], "full_outer")
    assert joined.count() == expected.count() == got.count()
    both_nan = F.isnan(got["mean"]) & F.isnan(expected["mean"])
    off = F.abs(got["mean"] - expected["mean"]) > 1e-9 * F.greatest(F.lit(1.0), F.abs(expected["mean"]))
    assert joined.where(~both_nan & off).count() == 0
    assert spark.read.parquet(f"{scratch}/errors").count() == sensors.sensor_error_lines(spark, sf001).count()
    metrics = qs["errors"].lastProgress["observedMetrics"]["sensor_quality"]
    assert metrics["bad"] >= 0 and spark.read.parquet(f"{scratch}/monitor_dead").count() > 0

    qs = jobs.run_relay(spark, root, f"{scratch}/relay", f"{scratch}/positions", f"{scratch}/relay_dead",
                        f"{scratch}/ck_relay")
    jobs.await_all(qs)
    relayed = spark.read.parquet(f"{scratch}/relay")
    assert relayed.where(F.col("key").isNull() | (F.length("key") != 0)).count() == 0
    got = spark.read.parquet(f"{scratch}/positions")
    expected = messages.taxi_message_relay(spark, sf001)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
