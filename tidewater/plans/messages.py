"""Message envelopes: merging topics and relaying ride messages to a second topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_fields import parse_json_object, typed_field
from tidewater.functions.rides import dedupe_messages
from tidewater.sources.tables import RIDE_MESSAGES, SENSOR_LINES, read_table

ENVELOPE = ["source", "message_id", "publish_time", "payload"]

# Quoted strings of a literal, with either quote.
_STRINGS = r"""\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"""
# The same, capturing what stands between the quotes, where it needs no other escaping in JSON.
_QUOTED = r"""\"([^\"\\]*+(?:\\.[^\"\\]*+)*+)\"|'([^'\"\\]*+)'"""


def message_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride and sensor envelopes as one collection; every row kept, repeats included."""
    rides = read_table(spark, data_dir, RIDE_MESSAGES, "message_id", "publish_time", "payload").select(
        F.lit("ride").alias("source"), "message_id", "publish_time", "payload")
    sensors = read_table(spark, data_dir, SENSOR_LINES, "message_id", "publish_time", "line").select(
        F.lit("sensor").alias("source"), "message_id", "publish_time", F.encode("line", "UTF-8").alias("payload"))
    return rides.unionByName(sensors)


def relay_records(messages: DataFrame) -> DataFrame:
    """Topic records for the relay: an empty (not null) key and the payload unchanged."""
    return messages.select(F.lit(b"").cast("binary").alias("key"), F.col("payload").alias("value"))


def tag_relay_values(records: DataFrame, *keep: str) -> DataFrame:
    """Every relayed record with its decoded position fields and an ``error`` (null when it decodes).

    Values are Python literals.  A JSON object is one too unless it holds
    ``true``, ``false`` or ``null`` outside its strings, which Python spells
    differently, so such values are rejected.  Strings may have single quotes.
    A value decodes when it is a mapping with numeric ``latitude`` and
    ``longitude`` and an integer ``passenger_count``.
    """
    text = F.col("value").cast("string")
    as_json = text
    for python, json in (("None", "null"), ("True", "true"), ("False", "false")):
        as_json = F.replace(as_json, F.lit(python), F.lit(json))  # strings are not read, so they may change
    as_json = F.regexp_replace(as_json, _QUOTED, '"$1$2"')
    obj = F.when(F.is_valid_utf8(text), F.coalesce(
        parse_json_object(text), F.when(text.contains("'"), parse_json_object(as_json))))
    bare = F.regexp_replace(text, _STRINGS, "")
    parsed = records.select(*keep, "value", obj.alias("_obj"),
                            bare.rlike(r"\b(true|false|null)\b").alias("_not_python"))
    non_python = F.col("_not_python")
    lat = typed_field(F.col("_obj"), "latitude", "double")
    lon = typed_field(F.col("_obj"), "longitude", "double")
    pax = typed_field(F.col("_obj"), "passenger_count", "bigint")
    error = (F.when(F.col("_obj").isNull(), F.lit("value is not a literal mapping"))
             .when(non_python, F.lit("value holds true, false or null, which are not Python literals"))
             .when(lat.isNull() | lon.isNull(), F.lit("latitude or longitude is not a number"))
             .when(pax.isNull(), F.lit("passenger_count is not an integer")))
    return parsed.select(*keep, "value", lat.alias("latitude"), lon.alias("longitude"),
                         pax.alias("passenger_count"), error.alias("error"))


def decode_relay_values(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split relayed records into ``(positions, rejected)``; see :func:`tag_relay_values`."""
    tagged = tag_relay_values(records)
    positions = tagged.where(F.col("error").isNull()).select("latitude", "longitude", "passenger_count")
    rejected = tagged.where(F.col("error").isNotNull()).select("value", "error")
    return positions, rejected


def taxi_message_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions decoded from every distinct ride message after the relay (batch form).

    Values are decoded once before the copies are collapsed; the "decoded"
    test is applied after the de-duplication aggregate.
    """
    msgs = read_table(spark, data_dir, RIDE_MESSAGES, "message_id", "payload")
    records = msgs.select("message_id", F.lit(b"").cast("binary").alias("key"), F.col("payload").alias("value"))
    tagged = tag_relay_values(records, "message_id").select(
        "message_id", "latitude", "longitude", "passenger_count", F.col("error").isNull().alias("_ok"))
    return dedupe_messages(tagged).where(F.col("_ok")).select("latitude", "longitude", "passenger_count")
