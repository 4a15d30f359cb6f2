"""Operators on small invented rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions.json_fields import parse_json_object
from tidewater.functions.rides import decode_ride_messages
from tidewater.functions.sensors import parse_sensor_lines
from tidewater.operators import aggregates as A
from tidewater.operators import joins as J
from tidewater.operators import routing as R
from tidewater.session import accept_repeated_fields
from tidewater.operators.windows import sessionize, count_panes, tumbling, window_start

# Invented depots: name, parcels handled, region.
DEPOTS = [("d1", 40, "north"), ("d2", 75, "north"), ("d3", 12, "north"), ("d4", 90, "south"), ("d5", 8, "south"),
          ("d6", 33, "west")]


@pytest.fixture
def depots(spark):
    return spark.createDataFrame(DEPOTS, "depot string, parcels long, region string")


def test_top_per_key(depots):
    top = {r.region: r.top_values for r in A.top_values_per_group(depots, ["region"], "parcels", 2).collect()}
    assert top == {"north": [75, 40], "south": [90, 8], "west": [33]}


def test_top_per_key_plans_partial_limit(depots):
    plan = A.top_n_per_group(depots, ["region"], [F.col("parcels").desc()], 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_global(depots):
    rows = A.top_global(depots, [F.col("parcels").desc(), F.col("depot")], 3).collect()
    assert [(r["rank"], r.depot) for r in rows] == [(1, "d4"), (2, "d2"), (3, "d1")]


def test_tumbling_totals(spark):
    scans = spark.createDataFrame([("a", 3, 5), ("b", 4, 29), ("a", 5, 30), ("a", 6, 59), ("b", 7, 60)],
                                  "belt string, weight long, t long").withColumn("ts", F.timestamp_seconds("t"))
    totals = {(int(r.window_start.timestamp()), r.belt): r.total
              for r in tumbling(scans, "ts", 30).groupBy("window_start", "belt")
              .agg(F.sum("weight").alias("total")).collect()}
    assert totals == {(0, "a"): 3, (0, "b"): 4, (30, "a"): 11, (60, "b"): 7}


@pytest.fixture
def routes_drivers(spark):
    routes = spark.createDataFrame([("van1", "harbour"), ("van1", "airport"), ("van2", "harbour"), ("van3", "mill")],
                                   "van string, route string")
    drivers = spark.createDataFrame([("van1", "Ode"), ("van1", "Bix"), ("van2", "Tam"), ("van4", "Lu")],
                                    "van string, driver string")
    return routes, drivers


def test_cogroup(routes_drivers):
    routes, drivers = routes_drivers
    got = {r.van: (r.routes, r.drivers) for r in J.cogroup({"routes": routes, "drivers": drivers}, "van",
                                                          {"routes": "route", "drivers": "driver"}).collect()}
    assert got == {"van1": (["airport", "harbour"], ["Bix", "Ode"]), "van2": (["harbour"], ["Tam"]),
                   "van3": (["mill"], []), "van4": ([], ["Lu"])}


def test_inner_and_lookup_join_agree(routes_drivers):
    a, b = J.inner_join(*routes_drivers, "van"), J.lookup_join(*routes_drivers, "van")
    assert a.count() == 5 and sorted(a.collect()) == sorted(b.collect())
    assert "BroadcastHashJoin" in b._jdf.queryExecution().executedPlan().toString()


def test_null_safe_join(spark):
    a = spark.createDataFrame([(None, 1), ("k", 2)], "key string, x long")
    b = spark.createDataFrame([(None, 10), ("k", 20)], "key string, y long")
    assert J.inner_join(a, b, "key").count() == 1
    assert J.inner_join(a, b, "key", null_safe=True).count() == 2


def test_currency_convert(spark):
    amounts = spark.createDataFrame([("USD", 10.0), ("SEK", 200.0)], "currency string, amount double")
    rates = spark.createDataFrame([("USD", "SEK", 8.0), ("USD", "USD", 1.0), ("SEK", "USD", 0.25), ("SEK", "SEK", 1.0)],
                                  "src string, dst string, rate double")
    conv = J.convert_currency(amounts, F.col("currency"), rates, ["SEK", "USD"])
    got = {r.currency: (r.amount * r._rate_SEK, r.amount * r._rate_USD) for r in conv.collect()}
    assert got == {"USD": (80.0, 10.0), "SEK": (200.0, 50.0)}
    with pytest.raises(ValueError):
        J.require_rates(rates, "USD", ["GBP"])


def test_partition_and_tags(spark):
    nums = spark.range(10).withColumnRenamed("id", "n")
    routed = nums.withColumn("out", R.index_route(F.pmod(F.col("n"), F.lit(2)).cast("int"), 2))
    outs = R.split_outputs(routed, "out", [0, 1])
    assert sorted(r.n for r in outs[0].collect()) == [0, 2, 4, 6, 8]
    tagged = R.tagged_rows(spark.range(8).withColumnRenamed("id", "n"),
                           {"x": F.col("n") % 2 == 0, "y": F.col("n") % 3 == 0})
    by_tag = {}
    for r in tagged.collect():
        by_tag.setdefault(r.tag, []).append(r.n)
    assert sorted(by_tag["x"]) == [0, 2, 4, 6] and sorted(by_tag["y"]) == [0, 3, 6] and len(by_tag["main"]) == 8


def test_threshold_route(spark):
    df = spark.createDataFrame([(10.0,), (9.99,), (float("nan"),), (None,), (float("-inf"),)], "v double")
    got = [r.r for r in df.select(R.threshold_route(F.col("v")).alias("r")).collect()]
    assert got == ["good", "bad", "good", "bad", "bad"]


def test_mergeable_mean_ignores_partitioning(spark):
    df = spark.range(100).withColumn("v", F.col("id").cast("double"))
    for parts in (1, 3, 7):
        row = A.mergeable_aggregate(df.repartition(parts), "v", [], A.MEAN).first()
        assert row.result == 49.5
    keyed = A.mergeable_aggregate(df.withColumn("k", F.col("id") % 2), "v", ["k"], A.MEAN)
    assert dict((r.k, r.result) for r in keyed.collect()) == {0: 49.0, 1: 50.0}


def test_mergeable_mean_of_nothing_is_one_null(spark):
    nothing = spark.range(5).select(F.col("id").cast("double").alias("v")).where("v < 0")
    assert [r.result for r in A.mergeable_aggregate(nothing, "v", [], A.MEAN).collect()] == [None]


def test_json_object_is_alone_in_its_text(spark):
    # Made-up payloads, some deliberately malformed.
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"z": 1, "z": 2}', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}] y', "[1]", ""]
    accept_repeated_fields(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in df.where(parse_json_object(F.col("t")).isNotNull()).collect()}
    assert got == {0, 1, 2}


def _envelope(spark, rows):
    data = [(i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s),
             json.dumps(p).encode() if isinstance(p, dict) else p) for i, s, p in rows]
    return spark.createDataFrame(data, "message_id long, publish_time timestamp, payload binary")


def test_ride_pairs_fixture(spark):
    def ride(r, status, fare=None, pax=None):
        return {"ride_id": r, "ride_status": status, "timestamp": f"t-{r}-{status}", "meter_reading": fare,
                "passenger_count": pax}
    msgs = _envelope(spark, [
        (1, 0, ride("a", "pickup")), (2, 10, ride("a", "enroute")), (3, 30, ride("a", "dropoff", 10.0, 2)),
        (4, 5, ride("b", "pickup")), (5, 59, ride("b", "dropoff", 20.0, 0)), (6, 60, ride("c", "dropoff", 8.0, 7)),
        (7, 0, ride("d", "pickup")), (8, 3600, ride("d", "dropoff", 40.0, 1)),
        (9, 0, ride("e", "pickup")), (10, 20, ride("e", "pickup")),
        # Deliberately corrupted payloads, made up for the test.
        (11, 1, b"{truncated"), (12, 2, b""),
    ])
    rides_df, rejected = decode_ride_messages(msgs)
    assert rejected.count() == 2
    kept = rides_df.where(~F.col("ride_status").eqNullSafe("enroute"))
    panes = count_panes(sessionize(kept, ["ride_id"], "publish_time", 3600, tiebreak=["message_id"]))
    order = F.struct("publish_time", "message_id")
    agg = panes.groupBy("ride_id", "session_start", "pane_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("timestamp", F.when(F.col("ride_status") == "pickup", order)).alias("pickup"),
        F.max_by("timestamp", F.when(F.col("ride_status") == "dropoff", order)).alias("dropoff"))
    complete = {r.ride_id: (r.pickup, r.dropoff) for r in agg.where("n = 2").collect()}
    assert complete == {"a": ("t-a-pickup", "t-a-dropoff"), "b": ("t-b-pickup", "t-b-dropoff"),
                        "e": ("t-e-pickup", None)}
    assert sorted(r.ride_id for r in agg.where("n = 1").collect()) == ["c", "d", "d"]
    drops = rides_df.where(F.col("ride_status") == "dropoff")
    per_min = sorted((int(r.s.timestamp()) % 86400, r.total, r.n) for r in
                     drops.groupBy(window_start(F.col("publish_time"), 60).alias("s"))
                     .agg(F.sum("meter_reading").alias("total"), F.count(F.lit(1)).alias("n")).collect())
    assert per_min == [(0, 30.0, 2), (60, 8.0, 1), (3600, 40.0, 1)]


def test_filters_on_decoded_rides_parse_no_payload_again(spark):
    msgs = _envelope(spark, [(1, 0, {"ride_id": "a", "latitude": 1.5}), (2, 1, {"ride_id": "b"}), (3, 2, {"latitude": 2})])
    located = decode_ride_messages(msgs)[0].where("ride_id is not null and latitude is not null")
    assert [r.message_id for r in located.collect()] == [1]
    assert located._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1


def test_sensor_fixture(spark):
    lines = [(0, "t,factory1,machine1,pressureInBar,10.0"), (9, "t,factory1,machine2,pressureInBar,70.0,extra"),
             (10, "t,factory1,machine1,pressureInBar,55.0"), (3, "t,factory2,machine1,pressureInBar,9.99"),
             (4, "t,factory2,machine1,pressureInBar,-1.0"), (5, "t,factory2,machine1"),
             (6, "t,factory2,machine1,pressureInBar,abc")]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s), l)
                                for i, (s, l) in enumerate(lines)], "message_id long, publish_time timestamp, line string")
    readings, rejected = parse_sensor_lines(df)
    assert rejected.count() == 2
    routed = readings.withColumn("route", R.threshold_route(F.col("value")))
    means = {(r.window_start.second, r.factory_code): r.mean for r in tumbling(routed.where("route = 'good'"), "publish_time", 10)
             .groupBy("window_start", "factory_code").agg(F.avg("value").alias("mean")).collect()}
    assert means == {(0, "factory1"): 40.0, (10, "factory1"): 55.0}
    routed, obs = R.observe_counts(routed, "q", bad=F.col("route") == "bad", negative=F.col("value") < 0)
    routed.count()
    assert obs.get == {"bad": 2, "negative": 1}


def test_deduplicated_frames_compose_with_set_operations(spark, sf001):
    from tidewater.functions.rides import dedupe_messages

    raw = spark.read.parquet(f"{sf001}/ride_messages.parquet")
    once = dedupe_messages(raw)
    assert once.count() == raw.select("message_id").distinct().count()
    assert once.exceptAll(once).count() == 0


def test_enroute_exclusion_is_exact(spark):
    from tidewater.functions.rides import status_prefilter, surely_status, tag_ride_messages

    # Made-up payloads probing the raw-text rules.
    payloads = [
        '{"ride_id": "a", "ride_status": "enroute"}',
        '{"ride_id": "a", "ride_status": "enroute"',
        '{"ride_id": "a", "meta": {"ride_status": "enroute"}}',
        '{"ride_id": "a", "note": "{", "ride_status": "enroute"}',
        '{"ride_id": "a", "note": "\\"ride_status\\": \\"enroute\\"", "ride_status": "pickup"}',
        '{"ride_status": "enroute", "ride_status": "dropoff"}',
        '{"ride_status":"enroute"}',
        '{"ride_status": "Enroute"}',
        '{"ride_status": "enroute2"}',
        '{"ride_status": "dropoff", "note": "enroute"}',
        '{"ride_status": "drop\\u006fff"}',
    ]
    rows = [(i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), p.encode()) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, payload binary")
    tagged = tag_ride_messages(df).select("message_id", "_ok", "ride_status")
    flags = df.select("message_id", surely_status("enroute").alias("skip"),
                      status_prefilter(["dropoff"]).alias("maybe_dropoff"))
    for r in tagged.join(flags, "message_id").collect():
        if r.skip:
            assert not r._ok or r.ride_status == "enroute", payloads[r.message_id]
        if r._ok and r.ride_status == "dropoff":
            assert r.maybe_dropoff, payloads[r.message_id]
