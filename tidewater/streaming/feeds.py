"""Live supervision of the sensor feed: silent factories and a log of its quality.

Both jobs append what each micro-batch adds to a folder of Parquet files and
never rewrite it.  A batch that is retried after a failure may append its rows a
second time; the readers of these folders fold such copies, so that they count
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.sensors import is_bad, parse_sensor_lines, tag_sensor_lines
from tidewater.session import run_dir
from tidewater.sources.tables import SENSOR_LINES, topic_stream
from tidewater.streaming.jobs import start

SILENCE_SECONDS = 300
ACTIVITY_DDL = "factory_code string, period bigint, first_time timestamp, last_time timestamp"


def run_feed_activity(spark: SparkSession, topic_dir: str | DataFrame, out_dir: str, checkpoint: str,
                      period_seconds: int = SILENCE_SECONDS, available_now: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    """Record when each factory's feed was active, for :func:`feed_outages`.

    Two readings of one period are less than ``period_seconds`` apart, so no
    outage of that length lies between them, and the first and last time of a
    period say all about it.  These only ever move apart as messages arrive.
    So each micro-batch appends its own first and last times, and neither late
    nor repeated messages need any state.
    """
    _empty_log(spark, out_dir, ACTIVITY_DDL)
    readings, _ = parse_sensor_lines(topic_stream(spark, topic_dir, SENSOR_LINES, max_files))
    times = readings.select("factory_code", "publish_time", F.floor(
        F.unix_micros("publish_time") / (period_seconds * 1_000_000)).alias("period"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _extents(batch, "publish_time", "publish_time").write.mode("append").parquet(out_dir)

    return start(times.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def _extents(times: DataFrame, first: str, last: str) -> DataFrame:
    return times.groupBy("factory_code", "period").agg(F.min(first).alias("first_time"), F.max(last).alias("last_time"))


def feed_outages(spark: SparkSession, activity_dir: str, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Times without readings of a factory, as of what :func:`run_feed_activity` has recorded so far.

    An outage lasts ``silence_seconds`` or more, which must be at least the
    recorded period.  It is open, with null ``silent_until`` and ``duration_s``,
    while the factory is silent and others are not.  Late messages shorten,
    split or remove outages the next time this is read.
    """
    periods = _extents(spark.read.schema(ACTIVITY_DDL).parquet(activity_dir), "first_time", "last_time")
    following = F.lead("first_time").over(Window.partitionBy("factory_code").orderBy("period"))
    newest = periods.agg(F.max("last_time")).scalar()
    gaps = periods.select("factory_code", F.col("last_time").alias("silent_from"), following.alias("silent_until"),
                          newest.alias("newest"))
    silent = F.unix_micros(F.coalesce("silent_until", "newest")) - F.unix_micros("silent_from")
    return gaps.where(silent >= silence_seconds * 1_000_000).select(
        "factory_code", "silent_from", "silent_until",
        ((F.unix_micros("silent_until") - F.unix_micros("silent_from")) / 1_000_000).alias("duration_s"))


def sensor_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of five minutes or more per factory after the sensor topic has been read as a stream."""
    root = run_dir(spark, "streams/feed-outages")
    run_feed_activity(spark, data_dir, f"{root}/activity", f"{root}/checkpoint").awaitTermination()
    return feed_outages(spark, f"{root}/activity")


QUALITY_DDL = ("batch_id bigint, n_rows bigint, n_messages bigint, n_readings bigint, n_rejected bigint, "
               "n_bad bigint, n_negative bigint, n_nan bigint")
WARNINGS_DDL = "batch_id bigint, message_id bigint, factory_code string, value double, warning string"


def run_quality_log(spark: SparkSession, topic_dir: str | DataFrame, log_dir: str, warnings_dir: str, checkpoint: str,
                    threshold: float = 10.0, available_now: bool = True,
                    max_files: int | None = None) -> StreamingQuery:
    """Log the quality counts of each micro-batch, and warn of every negative reading.

    A message counts in the batch that brings it first; the ids seen so far are
    the query's state.  Its copies count as delivered rows only.
    """
    _empty_log(spark, log_dir, QUALITY_DDL)
    _empty_log(spark, warnings_dir, WARNINGS_DDL)
    lines = topic_stream(spark, topic_dir, SENSOR_LINES, max_files)
    parsed = F.col("_complete") & F.col("value").isNotNull()
    messages = tag_sensor_lines(lines).select(
        "message_id", "factory_code", parsed.alias("parsed"), F.when(parsed, F.col("value")).alias("value")
    ).dropDuplicates(["message_id"]).withColumn("delivered", F.lit(0))
    deliveries = lines.select(F.lit(1).alias("delivered"))
    value, is_message = F.col("value"), F.col("delivered") == 0

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        batch.where(value < 0).select(
            number, "message_id", "factory_code", "value",
            F.format_string("negative reading %s from factory %s", value.cast("string"), "factory_code").alias("warning"),
        ).write.mode("append").parquet(warnings_dir)
        counts = batch.agg(
            F.sum("delivered").alias("n_rows"),
            F.count_if(is_message).alias("n_messages"),
            F.count_if(is_message & F.col("parsed")).alias("n_readings"),
            F.count_if(is_message & ~F.col("parsed")).alias("n_rejected"),
            F.count_if(is_bad(value, threshold)).alias("n_bad"),
            F.count_if(value < 0).alias("n_negative"),
            F.count_if(F.isnan(value)).alias("n_nan"))
        counts.where("n_rows > 0").select(number, "*").write.mode("append").parquet(log_dir)
        batch.unpersist()

    rows = messages.unionByName(deliveries, allowMissingColumns=True)
    return start(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def quality_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row of counts for each micro-batch of :func:`run_quality_log`."""
    return spark.read.schema(QUALITY_DDL).parquet(log_dir).distinct()


def negative_reading_warnings(spark: SparkSession, warnings_dir: str) -> DataFrame:
    """The warnings of :func:`run_quality_log`, one for each negative reading."""
    return spark.read.schema(WARNINGS_DDL).parquet(warnings_dir).distinct()


def sensor_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per micro-batch after the sensor topic has been read as a stream."""
    root = run_dir(spark, "streams/quality-log")
    run_quality_log(spark, data_dir, f"{root}/log", f"{root}/warnings", f"{root}/checkpoint").awaitTermination()
    return quality_log(spark, f"{root}/log")


def _empty_log(spark: SparkSession, out_dir: str, ddl: str) -> None:
    """Make the folder readable before the first batch; one that exists is left as it is."""
    spark.createDataFrame([], ddl).write.mode("ignore").parquet(out_dir)
