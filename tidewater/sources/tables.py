"""Parquet tables of the message topics and their lookup tables.

Every reader selects only the columns a job names so that the Parquet scan
prunes the rest (``ReadSchema`` in the plan), and leaves filters to Catalyst,
which pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import accept_repeated_fields

RIDE_MESSAGES = "ride_messages"
PAYMENTS = "payments"
SENSOR_LINES = "sensor_lines"
TEXT_LINES = "text_lines"
PERSON_LINES = "person_lines"
FARE_DISCOUNTS = "fare_discounts"
EXCHANGE_RATES = "exchange_rates"
RATE_TICKS = "rate_ticks"

# Column layout of each table, used for streaming reads that need a schema.
SCHEMAS = {
    RIDE_MESSAGES: "message_id bigint, publish_time timestamp, payload binary",
    PAYMENTS: "payment_id bigint, ride_id string, currency string, amount double, paid_at timestamp",
    SENSOR_LINES: "message_id bigint, publish_time timestamp, line string",
    TEXT_LINES: "line_id bigint, file_name string, line_no bigint, text string, publish_time timestamp",
    PERSON_LINES: "line_id bigint, file_name string, line_no bigint, format string, line string",
    FARE_DISCOUNTS: "passenger bigint, discount double",
    EXCHANGE_RATES: "src string, dst string, rate double",
    RATE_TICKS: "tick_id bigint, currency string, rate double, tick_time timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; with ``columns``, only those."""
    accept_repeated_fields(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files as an unbounded source of rows.

    A folder of Parquet files stands in for a message topic: new files are
    picked up as they land, and the source's offsets are recorded in the
    query checkpoint, so a restart neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The glob matches both a single file and a folder of files named like the table.
    return reader.load(table_path(data_dir, name) + "*")


def topic_stream(spark: SparkSession, topic: str | DataFrame, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic: a streaming frame with the columns of table ``name``, or a folder of its files."""
    accept_repeated_fields(spark)
    if isinstance(topic, DataFrame):
        return topic
    return read_table_stream(spark, topic, name, max_files_per_trigger)
