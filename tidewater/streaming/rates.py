"""Fares at exchange rates that change while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.asof import in_force
from tidewater.session import run_dir
from tidewater.sources.tables import RATE_TICKS, SCHEMAS, topic_stream
from tidewater.streaming.jobs import await_all, distinct_dropoffs, start

FARES_DDL = "message_id bigint, ride_id string, publish_time timestamp, meter_reading double"


def run_fares_and_rates(spark: SparkSession, ride_topic: str | DataFrame, rate_topic: str | DataFrame, out_dir: str,
                        checkpoint: str, available_now: bool = True, max_files: int | None = None
                        ) -> list[StreamingQuery]:
    """Keep drop-off fares and rate ticks as they arrive, for :func:`fares_at_live_rates`.

    Both are written by file sinks, which keep every row exactly once across restarts.
    """
    fares = distinct_dropoffs(spark, ride_topic, max_files).select("message_id", "ride_id", "publish_time", "meter_reading")
    ticks = topic_stream(spark, rate_topic, RATE_TICKS, max_files)
    return [start(rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
                  .option("checkpointLocation", f"{checkpoint}/{name}"), available_now)
            for name, rows in (("fares", fares), ("ticks", ticks))]


def convert_at_rates(fares: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every fare in every currency of ``ticks``, at the rate in force when its message was published.

    ``rate``, ``rate_time`` and ``fare`` are null before a currency's first tick.
    """
    currencies = ticks.agg(F.collect_set("currency")).scalar()
    wanted = fares.withColumn("currencies", currencies).withColumn("currency", F.explode("currencies")).drop("currencies")
    rated = in_force(wanted, ticks, ["currency"], "publish_time", "tick_time", tiebreak=["tick_id"])
    return rated.select("message_id", "ride_id", "publish_time", "currency", "meter_reading", "version.rate",
                        F.col("version.tick_time").alias("rate_time"),
                        (F.col("meter_reading") * F.col("version.rate")).alias("fare"))


def fares_at_live_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fares in all currencies as of what :func:`run_fares_and_rates` has kept so far.

    A new tick applies from the next reading on, without a restart, and a tick
    that arrives late also changes the fares after it that were given before.
    """
    return convert_at_rates(spark.read.schema(FARES_DDL).parquet(f"{out_dir}/fares"),
                            spark.read.schema(SCHEMAS[RATE_TICKS]).parquet(f"{out_dir}/ticks"))


def taxi_fares_live_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off fares at the rates in force, after the ride and rate topics have been read as streams."""
    root = run_dir(spark, "streams/live-rates")
    await_all(run_fares_and_rates(spark, data_dir, data_dir, f"{root}/kept", f"{root}/checkpoint"))
    return fares_at_live_rates(spark, f"{root}/kept")
