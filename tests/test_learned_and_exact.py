"""Exact means, user aggregates of any shape, fare estimates and exactly named text files."""

from __future__ import annotations

import bz2
import gzip
import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidewater.operators import aggregates
from tidewater.operators.estimators import LinearEstimator, fit_linear
from tidewater.operators.exact import merged_means, partial_sums
from tidewater.plans import payments, rides, sensors
from tidewater.sources.text_shards import shard_name, write_text_shards


def mean_of(spark, values, partitions):
    rows = spark.createDataFrame([(v,) for v in values], "v double").repartition(partitions)
    return tuple(merged_means(partial_sums(rows, "v")).first())


def test_means_do_not_depend_on_order_and_never_overflow(spark):
    rng = random.Random(1)
    spread = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(300)] + [0.0, -0.0, 5e-324]
    ordinary = [rng.uniform(-50, 900) for _ in range(300)]
    for values in (spread, ordinary, [1.7e308] * 3, [9e25] * 3, [1e-20] * 7, [1e300, 1.0, -1e300]):
        found = {mean_of(spark, rng.sample(values, len(values)), n) for n in (1, 3, 7)}
        assert len(found) == 1
        count, mean = found.pop()
        exact = float(sum(map(Fraction, values)) / len(values))
        assert count == len(values) and mean == pytest.approx(exact, rel=1e-14)
    assert mean_of(spark, [], 1) == mean_of(spark, [None], 1) == (0, None)


def test_mean_payment_of_very_large_amounts(spark, scratch):
    folder = f"{scratch}/large_payments"
    # Invented payments: one row is a repeat, one is in another currency.
    rows = [(1, "USD", 9e25), (1, "USD", 9e25), (2, "USD", 9e25), (3, "USD", -3e25), (4, "EUR", 1.0), (5, "USD", None)]
    spark.createDataFrame(rows, "payment_id bigint, currency string, amount double").write.parquet(
        f"{folder}/payments.parquet")
    assert tuple(payments.payment_mean_amount(spark, folder).first()) == (3, pytest.approx(5e25, rel=1e-15))


def test_histograms_add_up_for_any_partitioning(spark, sf0001):
    rows = {r.factory_code: r for r in sensors.sensor_value_histogram(spark, sf0001).collect()}
    overall = rows.pop(None)
    assert overall.counts == [sum(c) for c in zip(*(r.counts for r in rows.values()))]
    assert sum(overall.counts[:2]) == sensors.sensor_quality_counters(spark, sf0001).first().n_bad
    assert all(r.n_readings == sum(r.counts) for r in rows.values())
    values = [float("-inf"), -1.0, 0.0, 9.99, 10.0, float("inf"), float("nan")]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", float("nan")), (None, 5.0)], "k string, v double")
    for n in (1, 5):
        got = aggregates.mergeable_aggregate(df.repartition(n), "v", ["k"], aggregates.histogram([0, 10]),
                                             "array<bigint>", total=True)
        assert sorted((r.k or "", r.result) for r in got.collect()) == [
            ("", [0, 1, 0]), ("", [2, 3, 2]), ("a", [2, 2, 2]), ("b", [0, 0, 0])]


def test_user_aggregate_with_a_growing_accumulator(spark):
    """Distinct remainders of a hot key, kept as a set."""
    distinct = aggregates.CombineFn(create=frozenset, add=lambda acc, s: acc | set(s.tolist()),
                                    merge=lambda accs: frozenset().union(*accs), extract=len)
    df = spark.range(3000, numPartitions=90).select((F.col("id") % 100 == 0).alias("rare"), (F.col("id") % 7).alias("v"))
    got = aggregates.mergeable_aggregate(df, "v", ["rare"], distinct, "int").collect()
    assert sorted(map(tuple, got)) == [(False, 7), (True, 7)]
    assert aggregates.mergeable_aggregate(df.limit(0), "v", [], distinct, "int").first().result == 0


def test_linear_estimator_finds_the_line_and_is_stored(spark, scratch):
    rows = spark.range(50).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).alias("b"),
                                  F.lit(3).alias("same")).withColumn("y", 2 * F.col("a") - F.col("b") + 5)
    fitted = fit_linear(rows, ["a", "b", "same"], "y")
    fitted.save(spark, f"{scratch}/estimator")
    loaded = LinearEstimator.load(spark, f"{scratch}/estimator")
    assert loaded == fitted and loaded.weights == pytest.approx((2, -1, 0)) and loaded.intercept == pytest.approx(5)
    assert rows.select(F.max(F.abs(loaded.estimate() - F.col("y")))).first()[0] < 1e-9
    nothing = fit_linear(rows.limit(0), ["a"], "y")
    assert rows.select(nothing.estimate().alias("y")).first().y is None
    huge = fit_linear(rows.withColumn("y", F.lit(1e300) * F.col("a")), ["a"], "y")
    assert rows.select(huge.estimate().alias("y")).first().y < float("inf")


def test_fare_estimates_beat_the_mean_fare(spark, sf001, scratch):
    trips = rides.ride_fare_estimate(spark, sf001, estimator_dir=f"{scratch}/fares").toPandas()
    train, test = (trips[trips.split == s] for s in ("train", "test"))
    error = (test.estimated_fare - test.fare).abs().mean()
    assert len(test) >= 30 and error <= 0.75 * (test.fare - train.fare.mean()).abs().mean()
    split = {r.ride_id: r.split for r in rides.ride_train_test_split(spark, sf001).collect()}
    assert all(split[r.ride_id] == r.split for r in trips.itertuples())
    assert LinearEstimator.load(spark, f"{scratch}/fares").features == rides.TRIP_FEATURES


@pytest.mark.parametrize("suffix, opener", [(".txt", open), (".txt.gz", gzip.open), (".bz2", bz2.open)])
def test_shards_have_exactly_the_given_names(spark, scratch, suffix, opener):
    folder = f"{scratch}/shards{suffix}"
    lines = [f"línea {i}" for i in range(50)] + ["", None, "a b"]
    df = spark.createDataFrame([(x,) for x in lines], "text string")
    listed = write_text_shards(df, folder, "out", 3, "_N-SS", suffix, header="H").orderBy("shard_no").collect()
    assert [r.file_name for r in listed] == [f"out_3-0{i}{suffix}" for i in range(3)] == sorted(os.listdir(folder))
    found = []
    for row in listed:
        with opener(f"{folder}/{row.file_name}", "rb") as file:
            header, empty, *rest, end = file.read().decode().split("\n")
        assert (header, empty, end, len(rest)) == ("H", "", "", row.n_lines)
        found += rest
    assert sorted(found) == sorted(x or "" for x in lines)
    with pytest.raises(FileExistsError):
        write_text_shards(df, folder, "out", 3, "_N-SS", suffix)


def test_failed_export_leaves_no_files(spark, scratch):
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made-up failure"))).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        write_text_shards(broken, f"{scratch}/failed", shards=4)
    assert not os.path.isdir(f"{scratch}/failed") or os.listdir(f"{scratch}/failed") == []


def test_empty_exports_and_template_rules(spark, scratch):
    nothing = spark.createDataFrame([], "text string")
    assert [tuple(r) for r in write_text_shards(nothing, f"{scratch}/none", shards=2).orderBy("shard_no").collect()] == [
        (0, "lines-00000-of-00002.txt", 0), (1, "lines-00001-of-00002.txt", 0)]
    assert write_text_shards(nothing, f"{scratch}/single", template="").first().file_name == "lines.txt"
    assert shard_name("S", "-SSS-N", ".N", 7, 12) == "S-007-12.N"
    with pytest.raises(ValueError):
        write_text_shards(nothing, f"{scratch}/same", template="-NN", shards=2)
