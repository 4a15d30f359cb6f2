"""Sensor monitoring over the sensor-line topic.

Messages carry one unquoted CSV reading each.  Jobs parse every distinct
message once, route readings below a threshold to an error output and
aggregate the rest per factory, machine and time window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tidewater.functions.sensors import (
    READING_COLUMNS, encode_sensor_line, is_bad, is_finite, iso_millis, parse_sensor_lines,
    parsed_readings, tag_sensor_lines,
)
from tidewater.functions.rides import dedupe_messages
from tidewater.operators.aggregates import CombineFn, histogram, mergeable_aggregate, top_values_per_group
from tidewater.operators.exact import merged_means, partial_sums
from tidewater.operators.routing import tagged_rows, threshold_route, trailing_number_modulo
from tidewater.operators.windows import sessionize, tumbling, utc_day, window_start
from tidewater.session import materialize
from tidewater.sources.tables import SENSOR_LINES, read_table

BAD_THRESHOLD = 10.0
MONITOR_WINDOW_SECONDS = 10


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message envelopes of the sensor topic."""
    return read_table(spark, data_dir, SENSOR_LINES, "message_id", "publish_time", "line")


def readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Parsed readings of distinct messages, restricted to ``columns``."""
    return parsed_readings(sensor_lines(spark, data_dir), *columns)


def sensor_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sensor message parsed into a five-field reading."""
    return readings(spark, data_dir, *READING_COLUMNS).select(*READING_COLUMNS)


def sensor_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter output: ``message_id, line, error`` of lines that do not parse."""
    _, rejected = parse_sensor_lines(sensor_lines(spark, data_dir))
    return dedupe_messages(rejected)


# -- monitor ------------------------------------------------------------------

def good_means(good: DataFrame, seconds: int = MONITOR_WINDOW_SECONDS,
               clock: Column | None = None) -> DataFrame:
    """Mean of good readings per factory and tumbling window of publish time."""
    windowed = tumbling(good, "publish_time", seconds)
    means = windowed.groupBy("factory_code", "window_start", "window_end").agg(F.avg("value").alias("mean"))
    stamp = iso_millis(clock if clock is not None else F.current_timestamp())
    return means.withColumn("timestamp", stamp)


def error_lines(bad: DataFrame) -> DataFrame:
    """Bad readings encoded back into unquoted CSV lines for the error topic."""
    return bad.select("message_id", encode_sensor_line(
        F.col("source_timestamp"), F.col("factory_code"), F.col("machine_id"),
        F.col("variable_name"), F.col("value")).alias("line"))


def route_readings(parsed: DataFrame, threshold: float = BAD_THRESHOLD) -> DataFrame:
    """Add ``route``: ``bad`` below the threshold, ``good`` otherwise."""
    return parsed.withColumn("route", threshold_route(F.col("value"), threshold))


def sensor_monitor(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD,
                   seconds: int = MONITOR_WINDOW_SECONDS) -> DataFrame:
    """Mean of good readings per factory and 10-second window of message time."""
    parsed = readings(spark, data_dir, "publish_time", "factory_code", "value")
    good = route_readings(parsed, threshold).where(F.col("route") == "good")
    return good_means(good, seconds).select("factory_code", "window_start", "window_end", "mean", "timestamp")


def sensor_monitor_outputs(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD,
                           seconds: int = MONITOR_WINDOW_SECONDS) -> dict[str, object]:
    """All outputs of the monitor as a batch: means, error lines, dead letters, counters.

    The routed readings are written once to the shared checkpoint folder
    (:func:`tidewater.session.materialize`) so that both branches read them
    without parsing the topic twice.  The
    ``counters`` entry is an :class:`Observation` filled once ``error_lines``
    has been written or collected.
    """
    parsed = readings(spark, data_dir, *READING_COLUMNS)
    routed = materialize(route_readings(parsed, threshold))
    bad = routed.where(F.col("route") == "bad")
    counters = Observation("sensor_quality")
    bad = bad.observe(counters, F.count(F.lit(1)).alias("bad"), F.count_if(F.col("value") < 0).alias("negative"))
    return {
        "means": good_means(routed.where(F.col("route") == "good"), seconds),
        "error_lines": error_lines(bad),
        "rejected": sensor_line_rejects(spark, data_dir),
        "counters": counters,
    }


def sensor_error_lines(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD) -> DataFrame:
    """The error-topic lines of readings below the threshold."""
    parsed = readings(spark, data_dir, *READING_COLUMNS)
    return error_lines(parsed.where(is_bad(F.col("value"), threshold)))


def sensor_quality_counters(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD) -> DataFrame:
    """Messages, rejects, bad, negative and NaN readings in one pass over the topic.

    Every row is classified in place; copies of a message are collapsed by a
    shuffle of ``(message_id, flags)`` only.  The same counts are exposed as
    observed metrics (``sensor_quality``) while the rows pass.
    """
    tagged = tag_sensor_lines(sensor_lines(spark, data_dir))
    ok = F.col("_complete") & F.col("value").isNotNull()
    value = F.col("value")
    per_msg = tagged.select("message_id", ok.alias("ok"), F.when(ok, value).alias("value")).groupBy(
        "message_id").agg(F.count(F.lit(1)).alias("copies"), F.first("value", True).alias("value"),
                          F.max(F.col("ok").cast("int")).alias("parsed"))
    observed = per_msg.observe(
        "sensor_quality",
        F.count_if(is_bad(value, threshold)).alias("bad"),
        F.count_if(value < 0).alias("negative"),
    )
    zero = F.lit(0).cast("bigint")
    return observed.agg(
        F.coalesce(F.sum("copies"), zero).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("parsed"), zero).cast("bigint").alias("n_readings"),
        F.coalesce(F.sum(1 - F.col("parsed")), zero).cast("bigint").alias("n_rejected"),
        F.count_if(is_bad(value, threshold)).alias("n_bad"),
        F.count_if(value < 0).alias("n_negative"),
        F.count_if(F.isnan(value)).alias("n_nan"),
    )


# -- aggregates -----------------------------------------------------------------

def sensor_mean_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and extremes of the finite readings of each machine."""
    parsed = readings(spark, data_dir, "factory_code", "machine_id", "value")
    finite = parsed.where(is_finite(F.col("value")))
    return finite.groupBy("factory_code", "machine_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def readings_per_window(parsed: DataFrame, seconds: int = MONITOR_WINDOW_SECONDS) -> DataFrame:
    """Reading count and total of finite values per tumbling window over all factories."""
    windowed = tumbling(parsed, "publish_time", seconds)
    return windowed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.when(is_finite(F.col("value")), F.col("value"))).alias("total_value"),
    )


def sensor_readings_per_window(spark: SparkSession, data_dir: str, seconds: int = MONITOR_WINDOW_SECONDS) -> DataFrame:
    """Readings and total of finite values per 10-second window over all factories."""
    return readings_per_window(readings(spark, data_dir, "publish_time", "value"), seconds)


def sensor_factory_daily_summary(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD) -> DataFrame:
    """Per factory and UTC day: readings, bad and negative ones, mean of good ones, largest value."""
    parsed = readings(spark, data_dir, "publish_time", "factory_code", "value")
    v = F.col("value")
    good_finite = is_finite(v) & (v >= threshold)
    return parsed.groupBy(utc_day(F.col("publish_time")).alias("day"), "factory_code").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(is_bad(v, threshold)).alias("n_bad"),
        F.count_if(v < 0).alias("n_negative"),
        F.avg(F.when(good_finite, v)).alias("mean_good"),
        F.max(F.when(is_finite(v), v)).alias("max_value"),
    )


def sensor_mean_mergeable(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD) -> DataFrame:
    """Mean of good finite readings per factory and overall, from exact partial sums.

    Partial sums merge exactly, so the result is the same for any partitioning
    or order.  The overall row merges those of the factories rather than
    re-reading the readings.
    """
    v = F.col("value")
    good = readings(spark, data_dir, "factory_code", "value").where(is_finite(v) & (v >= threshold))
    sums = partial_sums(good, "value", "factory_code")
    overall = merged_means(sums, count="n_readings", mean="mean_value")
    return merged_means(sums, "factory_code", count="n_readings", mean="mean_value").unionByName(
        overall.select(F.lit(None).cast("string").alias("factory_code"), "n_readings", "mean_value"))


HISTOGRAM_EDGES = tuple(range(0, 121, 10))


def sensor_value_histogram(spark: SparkSession, data_dir: str, edges: Sequence[float] = HISTOGRAM_EDGES,
                           aggregate: CombineFn | None = None) -> DataFrame:
    """Histogram of the readings per factory, and of all of them in a row without a factory.

    ``counts`` has an entry for the values below the first edge, between each
    two, and from the last on.  ``aggregate`` replaces the histogram by a user
    aggregate that returns a list of counts.
    """
    counted = mergeable_aggregate(readings(spark, data_dir, "factory_code", "value"), "value", ["factory_code"],
                                  aggregate or histogram(edges), "array<bigint>", "counts", total=True)
    n_readings = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, count: total + count)
    return counted.select("factory_code", n_readings.alias("n_readings"), "counts")


def sensor_top_readings_per_machine(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest finite readings of each machine, as a descending list."""
    parsed = readings(spark, data_dir, "factory_code", "machine_id", "value")
    finite = parsed.where(is_finite(F.col("value")))
    return top_values_per_group(finite, ["factory_code", "machine_id"], "value", n, tiebreak=["message_id"])


def approx_sensor_median_per_factory(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate hourly median of good readings per factory, from mergeable quantile sketches."""
    parsed = readings(spark, data_dir, "publish_time", "factory_code", "value")
    v = F.col("value")
    good = parsed.where(is_finite(v) & (v >= threshold))
    return good.groupBy(window_start(F.col("publish_time"), 3600).alias("hour_start"), "factory_code").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
    )


def machine_activity_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Each machine's readings grouped into sessions closed by ``gap_seconds`` of silence."""
    parsed = readings(spark, data_dir, "publish_time", "factory_code", "machine_id", "value")
    sess = sessionize(parsed, ["factory_code", "machine_id"], "publish_time", gap_seconds, tiebreak=["message_id"])
    return sess.groupBy("factory_code", "machine_id", "session_start").agg(
        (F.max("publish_time") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(F.when(is_finite(F.col("value")), F.col("value"))).alias("mean_value"),
    )


# -- routing --------------------------------------------------------------------

def factory_partitions(spark: SparkSession, data_dir: str, n: int = 4) -> tuple[DataFrame, DataFrame]:
    """Readings with their output index (factory number modulo ``n``), and dead letters."""
    parsed = readings(spark, data_dir, "factory_code", "machine_id", "value")
    tagged = parsed.withColumn("_index", trailing_number_modulo(F.col("factory_code"), n))
    routed = tagged.where(F.col("_index").isNotNull()).select(
        "message_id", "factory_code", "machine_id", "value",
        F.col("_index").cast("int").alias("output_index"))
    rejected = tagged.where(F.col("_index").isNull()).select(
        "message_id", "factory_code", "machine_id", "value",
        F.lit("factory code has no trailing number").alias("error"))
    return routed, rejected


def sensor_partition_by_factory(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Parsed readings with their output index, the factory number modulo ``n``."""
    return factory_partitions(spark, data_dir, n)[0]


def write_partitions(routed: DataFrame, out_dir: str, route: str = "output_index") -> None:
    """Write every output to its own folder (``route=<value>``) in one pass."""
    routed.write.mode("errorifexists").partitionBy(route).parquet(out_dir)


SENSOR_TAGS = {
    "low": lambda v: is_bad(v, BAD_THRESHOLD),
    "negative": lambda v: v < 0,
    "nan": lambda v: F.isnan(v),
}


def sensor_tagged_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (reading, matching tag) plus a ``main`` row per reading."""
    parsed = readings(spark, data_dir, "factory_code", "value")
    v = F.col("value")
    tagged = tagged_rows(parsed, {name: cond(v) for name, cond in SENSOR_TAGS.items()})
    return tagged.select("message_id", "tag", "factory_code", "value")


def write_tagged(tagged: DataFrame, out_dir: str) -> None:
    """Deliver one folder per tag plus the main output in a single pass."""
    tagged.write.mode("errorifexists").partitionBy("tag").parquet(out_dir)


def sensor_mean_user_combine(spark: SparkSession, data_dir: str, threshold: float = BAD_THRESHOLD) -> DataFrame:
    """Mean of good finite readings per factory through a user-written mergeable aggregate.

    The mean is given as create/add/merge/extract functions
    (:data:`tidewater.operators.aggregates.MEAN`); each task folds its rows
    into one ``(sum, count)`` accumulator per factory and only accumulators
    are shuffled, so no task loads a whole factory's readings.
    """
    from tidewater.operators.aggregates import MEAN, mergeable_aggregate

    parsed = readings(spark, data_dir, "factory_code", "value")
    v = F.col("value")
    good = parsed.where(is_finite(v) & (v >= threshold)).select("factory_code", "value")
    return mergeable_aggregate(good, "value", ["factory_code"], MEAN, out="mean_value")
