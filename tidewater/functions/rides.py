"""Decoding of taxi-ride messages.

A ride message is a message envelope ``(message_id, publish_time, payload)``
whose payload is a UTF-8 JSON object describing one position of a ride.
Decoding is a per-row column expression, so it runs inside whole-stage code
generation and needs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_fields import json_error, parse_json_text, typed_field, whole_object

# Payload fields of a ride message with their column types.
RIDE_FIELDS = [
    ("ride_id", "string"),
    ("point_idx", "bigint"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("timestamp", "string"),
    ("meter_reading", "double"),
    ("meter_increment", "double"),
    ("ride_status", "string"),
    ("passenger_count", "bigint"),
]

RIDE_COLUMNS = [
    "message_id", "publish_time", "ride_id", "point_idx", "latitude", "longitude",
    "timestamp", "event_time", "meter_reading", "meter_increment", "ride_status",
    "passenger_count",
]

# ISO-8601 date and time, seconds optional, with a UTC designator or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 time text with its offset applied, else null."""
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 6)))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(with_seconds))


def dedupe_messages(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """Keep one copy of each redelivered message.

    Redelivered copies repeat the whole row, and every column here is a
    function of the message, so any one row per id is exact.  A batch frame
    is grouped by the id keeping ``max`` of each other column (all copies
    agree; a hash aggregate combined map-side, so copies in one task never
    reach the shuffle, and the shuffle on a unique id cannot skew).  A stream
    uses ``dropDuplicates`` on the id, which keeps the seen ids in state.
    """
    if messages.isStreaming:
        return messages.dropDuplicates([key])
    others = [c for c in messages.columns if c != key]
    if not others:
        return messages.select(key).distinct()
    return messages.groupBy(key).agg(*[F.max(c).alias(c) for c in others]).select(*messages.columns)


def _tag_payloads(messages: DataFrame) -> DataFrame:
    text = F.col("payload").cast("string")
    obj = whole_object(text, F.col("_json"))
    return messages.withColumn("_json", parse_json_text(text)).select(
        "message_id", "publish_time", "payload",
        F.when(F.is_valid_utf8(text), obj).alias("_obj"),
        json_error(F.col("payload"), text, obj).alias("_error"),
    )


def tag_ride_messages(messages: DataFrame, filtered: bool = False) -> DataFrame:
    """Every message with its typed ride fields, ``event_time``, ``_ok`` and ``error``.

    The payload is parsed once in a projection; ``_ok`` marks payloads that
    are UTF-8 JSON objects and ``error`` says why the others are not.  Set
    ``filtered`` if the result is filtered without an aggregate in between:
    the optimizer would move such a filter ahead of the projection and parse
    the payload again for every field that it tests.
    """
    tagged = _tag_payloads(messages)
    if filtered:  # no filter on a generated column moves below its generator
        tagged = tagged.select("message_id", "publish_time", "payload", "_error",
                               F.explode(F.array("_obj")).alias("_obj"))
    fields = [typed_field(F.col("_obj"), name, kind).alias(name) for name, kind in RIDE_FIELDS]
    decoded = tagged.select("message_id", "publish_time", "payload", F.col("_obj").isNotNull().alias("_ok"),
                            F.coalesce("_error", F.lit("undecodable payload")).alias("error"), *fields)
    return decoded.withColumn("event_time", iso_instant(F.col("timestamp")))


def decode_ride_messages(messages: DataFrame, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split ride messages into typed ride points and rejected payloads.

    Returns ``(rides, rejected)``.  ``rides`` has :data:`RIDE_COLUMNS`; a
    field that is absent, null or of the wrong JSON type is null.
    ``rejected`` has ``message_id, payload, error`` for payloads that are
    empty, not UTF-8, not JSON or not a JSON object.  With ``distinct``
    redelivered copies are dropped first; the split is applied after that.
    Either way each payload is parsed once, whatever filters follow.
    """
    tagged = tag_ride_messages(messages, filtered=not distinct)
    if distinct:
        tagged = dedupe_messages(tagged)
    rides = tagged.where(F.col("_ok")).select(*RIDE_COLUMNS)
    rejected = tagged.where(~F.col("_ok")).select("message_id", "payload", "error")
    return rides, rejected


def status_prefilter(statuses: Sequence[str]) -> Column:
    """A cheap test on the raw payload that every message with one of ``statuses`` passes.

    A JSON string that decodes to ``dropoff`` is written either with those
    letters or with at least one backslash escape, so the test never drops a
    wanted message; it only spares the JSON parse for most others.
    """
    text = F.col("payload").cast("string")
    test = text.contains("\\")
    for status in statuses:
        test = test | text.contains(status)
    return test


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def surely_status(status: str) -> Column:
    """True only for payloads that either fail to decode or decode to exactly ``status``.

    Without a backslash a JSON string cannot hold a double quote, so the text
    ``"ride_status": "<status>"`` is a key and its value; with a single ``{``
    there is no nested object, and with a single ``"ride_status"`` there is no
    second key.  Such a payload, if it decodes at all, has that status, so a
    job that drops the status (and undecodable payloads) may skip parsing it.
    """
    text = F.col("payload").cast("string")
    return (~text.contains("\\")
            & (_occurrences(text, "{") == 1)
            & (_occurrences(text, '"ride_status"') == 1)
            & text.contains(f'"ride_status": "{status}"'))


def decoded_rides(messages: DataFrame, *columns: str, where: Column | None = None,
                  statuses: Sequence[str] = (), skip_status: str | None = None) -> DataFrame:
    """Distinct messages decoded into ride points, undecodable ones skipped.

    Each payload is parsed once, in a projection ahead of the
    de-duplication aggregate.  ``where`` is evaluated there too but applied
    after the aggregate, which the optimizer cannot push it below, so the
    parse is never repeated inside a filter.  Copies are identical, so
    de-duplicating after decoding is exact, and the shuffle carries only
    ``columns`` (``message_id`` is always kept).  ``statuses`` adds an exact
    raw-text pre-filter (see :func:`status_prefilter`) for jobs that keep
    only those statuses; ``skip_status`` one (see :func:`surely_status`) for
    jobs that drop that status.
    """
    if statuses:
        messages = messages.where(status_prefilter(statuses))
    if skip_status:
        messages = messages.where(~surely_status(skip_status))
    tagged = _tag_payloads(messages)
    fields = [typed_field(F.col("_obj"), name, kind).alias(name) for name, kind in RIDE_FIELDS]
    decoded = tagged.select("message_id", "publish_time", F.col("_obj").isNotNull().alias("_ok"), *fields)
    decoded = decoded.withColumn("event_time", iso_instant(F.col("timestamp")))
    keep = [c for c in (columns or RIDE_COLUMNS) if c != "message_id"]
    cond = F.col("_ok") if where is None else F.col("_ok") & F.coalesce(where, F.lit(False))
    picked = decoded.select("message_id", *keep, cond.alias("_keep"))
    return dedupe_messages(picked).where(F.col("_keep")).drop("_keep")


def dropoffs(rides: DataFrame) -> DataFrame:
    """Ride points whose status is exactly ``dropoff`` (case and spaces matter)."""
    return rides.where(F.col("ride_status") == "dropoff")
