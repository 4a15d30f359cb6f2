"""Message-topic envelopes from brokers and the seeded sensor-reading generator.

Every topic is normalised to the envelope ``(key binary, value binary,
timestamp timestamp)``.  The Kafka source and sink need Spark's Kafka
package on the class path; without it they fail with Spark's error for a
missing data source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.sensors import encode_sensor_line


def kafka_envelope_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                          starting_offsets: str = "earliest") -> DataFrame:
    """``(key, value, timestamp)`` records of Kafka ``topics`` as a stream."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select("key", "value", "timestamp")


def write_kafka_stream(envelope: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish ``(key, value)`` records of a stream to a Kafka topic."""
    return (envelope.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())


def _uniform(seed: int, salt: int) -> Column:
    """A uniform number in (0, 1) from the row id, the seed and a salt."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(salt))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def synthetic_readings(spark: SparkSession, n: int, factories: Sequence[str], machines: Sequence[str],
                       start: dt.datetime, rate_per_second: float, seed: int = 42,
                       mean: float = 60.0, stddev: float = 12.0) -> DataFrame:
    """``n`` seeded sensor readings as message envelopes and CSV lines.

    Factory and machine are uniform over the given lists; the value is
    normal with ``mean`` and ``stddev`` (Box-Muller on two hashed uniforms);
    row ``i`` is published ``i / rate_per_second`` seconds after ``start``.
    Rows are generated by ``spark.range`` on the executors, so the size is
    limited only by the cluster, and the same seed gives the same rows for
    any partitioning.
    """
    ids = spark.range(n)
    u1, u2 = _uniform(seed, 1), _uniform(seed, 2)
    value = F.lit(mean) + F.lit(stddev) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
    fac = F.element_at(F.array(*[F.lit(f) for f in factories]),
                       (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(3)), F.lit(len(factories))) + 1).cast("int"))
    mac = F.element_at(F.array(*[F.lit(m) for m in machines]),
                       (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(4)), F.lit(len(machines))) + 1).cast("int"))
    start_us = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    publish = F.timestamp_micros(F.lit(start_us) + (F.col("id") * (1_000_000 / rate_per_second)).cast("bigint"))
    rows = ids.select(F.col("id").alias("message_id"), publish.alias("publish_time"),
                      fac.alias("factory_code"), mac.alias("machine_id"), value.alias("value"))
    stamp = F.date_format(F.col("publish_time"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return rows.withColumn("line", encode_sensor_line(stamp, F.col("factory_code"), F.col("machine_id"),
                                                      F.lit("pressure_bar"), F.col("value")))
