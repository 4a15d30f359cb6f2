"""Parsing and encoding of unquoted sensor CSV lines.

A sensor line is ``sourceTimestamp,factoryCode,machineId,variableName,value``.
There is no quoting: the line is cut at every comma, fields after the fifth
are ignored, and the value must be a decimal number, ``NaN`` or
``Infinity``.  Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.rides import dedupe_messages

READING_COLUMNS = [
    "message_id", "publish_time", "source_timestamp", "factory_code", "machine_id",
    "variable_name", "value",
]

# A decimal with optional sign, fraction and exponent, or a signed NaN/Infinity.
NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$"
# Characters at or below U+0020 at either end of the value field.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def parse_value(text: Column) -> Column:
    """The double a value field denotes, or null if it is not a number."""
    trimmed = F.regexp_replace(text, EDGE_CONTROL, "")
    return (
        F.when(~trimmed.rlike(NUMBER), F.lit(None).cast("double"))
        .when(trimmed.endswith("NaN"), F.lit(float("nan")))
        .when(trimmed == "-Infinity", F.lit(float("-inf")))
        .when(trimmed.endswith("Infinity"), F.lit(float("inf")))
        .otherwise(trimmed.try_cast("double"))
    )


def parse_sensor_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sensor messages into readings and rejected lines.

    ``lines`` has ``message_id, publish_time, line``.  Returns
    ``(readings, rejected)``: readings have :data:`READING_COLUMNS`;
    rejected rows have ``message_id, line, error``.
    """
    tagged = tag_sensor_lines(lines)
    ok = F.col("_complete") & F.col("value").isNotNull()
    readings = tagged.where(ok).select(*READING_COLUMNS)
    rejected = tagged.where(~ok).select(
        "message_id", "line",
        F.when(~F.col("_complete"), F.lit("line has fewer than five fields"))
        .otherwise(F.lit("value field is not a number")).alias("error"),
    )
    return readings, rejected


def tag_sensor_lines(lines: DataFrame) -> DataFrame:
    """Every line with its five fields, ``value`` (null if not a number) and ``_complete``."""
    parts = F.split(F.col("line"), ",", -1)
    return lines.select(
        "message_id", "publish_time", "line",
        F.get(parts, 0).alias("source_timestamp"),
        F.get(parts, 1).alias("factory_code"),
        F.get(parts, 2).alias("machine_id"),
        F.get(parts, 3).alias("variable_name"),
        parse_value(F.get(parts, 4)).alias("value"),
        (F.size(parts) >= 5).alias("_complete"),
    )


def parsed_readings(lines: DataFrame, *columns: str) -> DataFrame:
    """Readings of distinct messages; redelivered copies and bad lines skipped.

    Lines are parsed once, ahead of the de-duplication aggregate; the
    "parsed" test is applied after it, so the optimizer cannot copy the
    parsing into a filter below.  Copies repeat the whole row, so parsing
    before de-duplication is exact and the shuffle carries only ``columns``.
    """
    tagged = tag_sensor_lines(lines)
    keep = [c for c in (columns or READING_COLUMNS) if c != "message_id"]
    ok = F.col("_complete") & F.col("value").isNotNull()
    picked = tagged.select("message_id", *keep, ok.alias("_ok"))
    return dedupe_messages(picked).where(F.col("_ok")).drop("_ok")


def is_finite(value: Column) -> Column:
    """Neither NaN nor an infinity."""
    return ~F.isnan(value) & (F.abs(value) != float("inf"))


def is_bad(value: Column, threshold: float = 10.0) -> Column:
    """Below the threshold; negative infinity is bad, NaN is not."""
    return ~F.isnan(value) & (value < threshold)


def encode_sensor_line(source_timestamp: Column, factory_code: Column, machine_id: Column,
                       variable_name: Column, value: Column) -> Column:
    """Comma-joined line with no quoting.

    The value is written as Java prints a double (shortest round-trip digits,
    ``5.0E-4`` below 0.001, ``-Infinity``), which is what a double cast to
    text gives.  ``concat`` rather than ``concat_ws`` keeps a null field from
    shifting the others.
    """
    comma = F.lit(",")
    return F.concat(
        F.coalesce(source_timestamp, F.lit("")), comma,
        F.coalesce(factory_code, F.lit("")), comma,
        F.coalesce(machine_id, F.lit("")), comma,
        F.coalesce(variable_name, F.lit("")), comma,
        value.cast("string"),
    )


def iso_millis(clock: Column) -> Column:
    """ISO-8601 text with milliseconds and offset, as the monitor stamps rows."""
    return F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
