"""Taxi-ride analytics over the ride-message topic.

Every job reads ``ride_messages`` (message envelopes whose payload is a JSON
ride point), decodes each distinct message once and works on the typed
rows.  Jobs take the folder holding the tables and return a DataFrame; the
same transformations run on a streaming frame (see ``tidewater.streaming``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.json_fields import parse_json_object, typed_field
from tidewater.functions.persons import DeclaredSchema, Field, tag_json_lines
from tidewater.functions.rides import (
    RIDE_COLUMNS, decode_ride_messages, decoded_rides, dedupe_messages, iso_instant,
)
from tidewater.operators.aggregates import (
    ordered_concat, sorted_list, top_global, top_values_per_group,
)
from tidewater.operators.estimators import LinearEstimator, fit_linear
from tidewater.operators.joins import convert_currency, require_rates
from tidewater.operators.routing import train_test_route
from tidewater.operators.windows import count_panes, sessionize, tumbling, window_start
from tidewater.session import materialize, run_dir
from tidewater.sources.files import TIMESTAMP_FORMAT, check_format, load_into_table, write_records
from tidewater.sources.tables import (
    EXCHANGE_RATES, FARE_DISCOUNTS, RIDE_MESSAGES, read_table,
)


def is_dropoff() -> Column:
    """Status exactly ``dropoff`` (case and spaces matter)."""
    return F.col("ride_status") == "dropoff"


def is_pickup() -> Column:
    """Status exactly ``pickup``."""
    return F.col("ride_status") == "pickup"


DEFAULT_TARGETS = ("EUR", "CHF")
RIDE_GAP_SECONDS = 3600


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message envelopes of the ride topic."""
    return read_table(spark, data_dir, RIDE_MESSAGES, "message_id", "publish_time", "payload")


def rides(spark: SparkSession, data_dir: str, *columns: str, where: Column | None = None,
          statuses: tuple[str, ...] = (), skip_status: str | None = None) -> DataFrame:
    """Distinct, decodable ride points of the table, restricted to ``columns``.

    ``statuses`` lets a job that keeps only those statuses skip parsing most
    other messages (an exact pre-filter on the raw payload).
    """
    return decoded_rides(ride_messages(spark, data_dir), *columns, where=where, statuses=statuses,
                         skip_status=skip_status)


# -- decoding -----------------------------------------------------------------

def ride_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ride message as a typed ride point."""
    return rides(spark, data_dir, *RIDE_COLUMNS).select(*RIDE_COLUMNS)


def ride_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter output of decoding: ``message_id, payload, error`` per distinct message."""
    _, rejected = decode_ride_messages(ride_messages(spark, data_dir), distinct=True)
    return rejected


def ride_message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct messages, decodable, undecodable and drop-off messages.

    Each row is classified in place; only ``(message_id, copies, flags)`` is
    shuffled to collapse copies, and a global aggregate sums the flags.
    """
    msgs = ride_messages(spark, data_dir)
    text = F.col("payload").cast("string")
    obj = F.when(F.is_valid_utf8(text), parse_json_object(text))
    status = typed_field(obj, "ride_status", "string")
    flags = msgs.select("message_id", obj.isNotNull().alias("ok"),
                        F.coalesce(status == "dropoff", F.lit(False)).alias("drop"))
    per_msg = flags.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("ok").cast("int")).alias("ok"),
        F.max(F.col("drop").cast("int")).alias("drop"),
    )
    return per_msg.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("n_decoded"),
        F.coalesce(F.sum(1 - F.col("ok")), F.lit(0)).cast("bigint").alias("n_rejected"),
        F.coalesce(F.sum("drop"), F.lit(0)).cast("bigint").alias("n_dropoffs"),
    )


# -- revenue per window -------------------------------------------------------

def revenue_per_window(dropoffs: DataFrame, seconds: int = 60) -> DataFrame:
    """``period_start, total_cost, total_rides`` per tumbling window of publish time."""
    return (tumbling(dropoffs, "publish_time", seconds, start="period_start", end=None)
            .groupBy("period_start")
            .agg(F.sum("meter_reading").alias("total_cost"),
                 F.count(F.lit(1)).alias("total_rides")))


def taxi_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off fares and ride counts per one-minute window of message time."""
    drops = rides(spark, data_dir, "publish_time", "meter_reading", where=is_dropoff(), statuses=("dropoff",))
    return revenue_per_window(drops, 60).select("period_start", "total_cost", "total_rides")


# The revenue query in Spark SQL over a view of decoded ride points; {points} names the view.
REVENUE_PER_MINUTE_SPARK_SQL = """
SELECT window.start AS period_start,
       SUM(meter_reading) AS total_cost,
       COUNT(*) AS total_rides
FROM {points}
WHERE ride_status = 'dropoff'
GROUP BY window(publish_time, '1 minute')
"""


def revenue_sql(spark: SparkSession, points: DataFrame) -> DataFrame:
    """Run the revenue statement over ``points`` registered under a view name of its own."""
    import uuid

    view = f"ride_points_{uuid.uuid4().hex[:12]}"
    points.select("publish_time", "meter_reading", "ride_status").createOrReplaceTempView(view)
    return spark.sql(REVENUE_PER_MINUTE_SPARK_SQL.format(points=view))


def taxi_revenue_per_minute_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same result through ``spark.sql`` on a temporary view of decoded rides."""
    return revenue_sql(spark, rides(spark, data_dir, "publish_time", "meter_reading", "ride_status",
                                    where=is_dropoff(), statuses=("dropoff",)))


def revenue_in_currencies(per_window: DataFrame, rates: DataFrame,
                          targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per-window USD revenue (``period_start, total_cost, total_rides``) in each target currency.

    Works on the batch result or on the folded change log of the revenue
    stream.
    """
    require_rates(rates, "USD", targets)
    usd = per_window.withColumnRenamed("total_cost", "total_cost_usd")
    conv = convert_currency(usd, F.lit("USD"), rates, targets)
    return conv.select("period_start", "total_rides", "total_cost_usd",
                       *[(F.col("total_cost_usd") * F.col(f"_rate_{t}")).alias(f"total_cost_{t}") for t in targets])


def taxi_revenue_per_minute_converted(spark: SparkSession, data_dir: str,
                                      targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per-minute drop-off revenue in USD and in each target currency."""
    rates = read_table(spark, data_dir, EXCHANGE_RATES)
    require_rates(rates, "USD", targets)
    drops = rides(spark, data_dir, "publish_time", "meter_reading", where=is_dropoff(), statuses=("dropoff",))
    return revenue_in_currencies(revenue_per_window(drops, 60), rates, targets)


def discount_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored passenger-count discount table."""
    return read_table(spark, data_dir, FARE_DISCOUNTS, "passenger", "discount")


def join_discounts(drops: DataFrame, discounts: DataFrame) -> DataFrame:
    """Drop-offs joined to the discount table on passenger count (SQL equality).

    A repeated discount row repeats the message.
    """
    return drops.join(discounts, drops["passenger_count"] == discounts["passenger"], "inner")


def taxi_discounted_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs with the passenger-count discount applied to the fare."""
    drops = rides(spark, data_dir, "ride_id", "passenger_count", "meter_reading", where=is_dropoff(), statuses=("dropoff",))
    joined = join_discounts(drops, discount_table(spark, data_dir))
    return joined.select("message_id", "ride_id", "passenger_count", "meter_reading",
                         (F.col("meter_reading") * F.col("discount")).alias("meter_after_discount"),
                         "discount")


def discounted_revenue(joined: DataFrame, seconds: int = 60) -> DataFrame:
    """Per-window fare totals before and after discount over drop-offs joined to discounts."""
    return (joined.withColumn("period_start", window_start(F.col("publish_time"), seconds))
            .groupBy("period_start")
            .agg(F.sum("meter_reading").alias("total_before_discount"),
                 F.sum(F.col("meter_reading") * F.col("discount")).alias("total_after_discount"),
                 F.count(F.lit(1)).alias("total_rides")))


def discounted_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute drop-off fares before and after the passenger-count discount."""
    drops = rides(spark, data_dir, "publish_time", "passenger_count", "meter_reading", where=is_dropoff(), statuses=("dropoff",))
    return discounted_revenue(join_discounts(drops, discount_table(spark, data_dir)))


def taxi_fares_multi_currency(spark: SparkSession, data_dir: str,
                              targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Every drop-off fare in USD and in each target currency."""
    rates = read_table(spark, data_dir, EXCHANGE_RATES)
    require_rates(rates, "USD", targets)
    drops = rides(spark, data_dir, "ride_id", "meter_reading", where=is_dropoff(), statuses=("dropoff",))
    conv = convert_currency(drops, F.lit("USD"), rates, targets)
    return conv.select("message_id", "ride_id", "meter_reading",
                       *[(F.col("meter_reading") * F.col(f"_rate_{t}")).alias(f"meter_reading_{t}") for t in targets])


# -- per-key aggregates -------------------------------------------------------

def fare_total_per_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off fare total, count and mean per passenger count (null counts form a group)."""
    drops = rides(spark, data_dir, "passenger_count", "meter_reading", where=is_dropoff(), statuses=("dropoff",))
    return drops.groupBy("passenger_count").agg(
        F.sum("meter_reading").alias("total_fare"),
        F.count(F.lit(1)).alias("n_dropoffs"),
        F.avg("meter_reading").alias("mean_fare"),
    )


def points_per_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per ride with the first and last message time, to size and date each ride."""
    pts = rides(spark, data_dir, "ride_id", "publish_time")
    return pts.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )


def _ride_hours(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    pts = rides(spark, data_dir, "ride_id", "publish_time", *columns, where=F.col("ride_id").isNotNull())
    return pts.withColumn("hour_start", window_start(F.col("publish_time"), 3600))


def ride_status_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride and hour, the statuses in message order joined by ``'. '``."""
    pts = _ride_hours(spark, data_dir, "ride_status")
    return pts.groupBy("ride_id", "hour_start").agg(
        ordered_concat(F.col("ride_status"), [F.col("publish_time"), F.col("message_id")]).alias("trail"),
        F.count("ride_status").alias("n_statuses"),
    )


def ride_point_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride and hour, the point indexes sorted ascending, nulls last, repeats kept."""
    pts = _ride_hours(spark, data_dir, "point_idx")
    return pts.groupBy("ride_id", "hour_start").agg(
        sorted_list(F.col("point_idx")).alias("points"),
        F.count(F.lit(1)).alias("n_points"),
    )


def top_fares_per_passenger_count(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` largest drop-off fares per passenger count, as a descending list."""
    drops = rides(spark, data_dir, "passenger_count", "meter_reading",
                  where=is_dropoff() & F.col("meter_reading").isNotNull(),
                  statuses=("dropoff",))
    return top_values_per_group(drops, ["passenger_count"], "meter_reading", n,
                                out="top_fares", tiebreak=["message_id"])


def top_fares_global(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest drop-off fares overall with their messages, ties broken by message id."""
    drops = rides(spark, data_dir, "ride_id", "meter_reading",
                  where=is_dropoff() & F.col("meter_reading").isNotNull(),
                  statuses=("dropoff",))
    top = top_global(drops, [F.col("meter_reading").desc(), F.col("message_id").asc()], n)
    return top.select("rank", "message_id", "ride_id", "meter_reading")


def busiest_rides(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` rides with the most messages and their share of all ride messages."""
    pts = rides(spark, data_dir, "ride_id", where=F.col("ride_id").isNotNull())
    counts = pts.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n_points"))
    total = counts.agg(F.sum("n_points")).scalar()
    top = top_global(counts, [F.col("n_points").desc(), F.col("ride_id").asc()], n)
    return top.select("rank", "ride_id", "n_points", (F.col("n_points") / total).alias("share"))


def ride_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, p: float = 0.9) -> DataFrame:
    """Each distinct ride goes to train with probability ``p``, decided by seed and ride id."""
    ids = rides(spark, data_dir, "ride_id", where=F.col("ride_id").isNotNull()).select("ride_id").distinct()
    return ids.withColumn("split", train_test_route(seed, p, F.col("ride_id")))


def write_train_test(split: DataFrame, out_dir: str) -> None:
    """Write the train and test rides into separate folders in one pass."""
    split.write.mode("errorifexists").partitionBy("split").parquet(out_dir)


# -- distances ------------------------------------------------------------------

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(start: Column, end: Column) -> Column:
    """Distance between two ``latitude, longitude`` structs in degrees, by the haversine formula; null if one is."""
    lat1, lat2 = F.radians(start["latitude"]), F.radians(end["latitude"])
    half = F.radians(end["longitude"] - start["longitude"]) / 2
    chord = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(half), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, F.lit(1.0)).otherwise(chord)))


def distance_driven(points: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Kilometres between consecutive positions of each ride, in order of publish time and message id.

    Rows are ordered within ``(ride, time bucket)`` only; the steps between
    buckets are added from one row per bucket, so a ride with very many
    messages spreads over many tasks.
    """
    at = F.struct("latitude", "longitude")
    points = points.select("ride_id", "publish_time", "message_id", at.alias("at"),
                           window_start(F.col("publish_time"), bucket_seconds).alias("bucket"))
    in_order = Window.partitionBy("ride_id", "bucket").orderBy("publish_time", "message_id")
    steps = points.withColumn("km", great_circle_km(F.lag("at").over(in_order), F.col("at")))
    place = F.struct("publish_time", "message_id", "at")
    buckets = steps.groupBy("ride_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("km").alias("km"), F.min(place).alias("first"), F.max(place).alias("last"))
    previous = F.lag("last").over(Window.partitionBy("ride_id").orderBy("bucket"))
    joined = buckets.withColumn("between", great_circle_km(previous["at"], F.col("first.at")))
    zero = F.lit(0.0)
    return joined.groupBy("ride_id").agg(
        F.sum("n").alias("n_points"),
        F.sum(F.coalesce("km", zero) + F.coalesce("between", zero)).alias("distance_km"))


def has_position() -> Column:
    """A ride message that says which ride is where."""
    return F.col("ride_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def ride_distance_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of positions and kilometres driven of every ride, to compare with its meter."""
    return distance_driven(rides(spark, data_dir, "ride_id", "publish_time", "latitude", "longitude",
                                 where=has_position()))


# -- conversion -----------------------------------------------------------------

RIDE_RECORD_SCHEMA = DeclaredSchema((
    Field("ride_id", "STRING", True), Field("latitude", "FLOAT", True), Field("longitude", "FLOAT", True),
    Field("timestamp", "TIMESTAMP", True), Field("ride_status", "STRING", True),
    Field("point_idx", "INTEGER", False), Field("meter_reading", "FLOAT", False),
    Field("passenger_count", "INTEGER", False)))


def convert_messages(messages: DataFrame, schema: DeclaredSchema, output_dir: str, output_format: str,
                     dead_letter_dir: str) -> None:
    """Write the JSON payloads of distinct messages under a declared schema in a chosen format.

    The output has ``message_id`` and the declared fields with their types.
    Messages that break the schema go to ``dead_letter_dir`` as Parquet:
    ``message_id, payload, error``.  An unknown format fails before anything
    is read.
    """
    check_format(output_format)
    text = F.col("payload").cast("string")
    lines = messages.select("message_id", "payload", F.when(F.is_valid_utf8(text), text).alias("line"))
    tagged = tag_json_lines(lines, schema, prefix="f_")
    # Only rejected payloads are carried on.
    tagged = materialize(dedupe_messages(tagged.select(
        "message_id", *[f"f_{name}" for name in schema.names], "f_error",
        F.when(F.col("f_error").isNotNull(), F.col("payload")).alias("payload"))))
    valid = tagged.where(F.col("f_error").isNull())
    write_records(valid.select("message_id", *[F.col(f"f_{name}").alias(name) for name in schema.names]),
                  output_dir, output_format)
    tagged.where(F.col("f_error").isNotNull()).select(
        "message_id", "payload", F.col("f_error").alias("error")).write.parquet(dead_letter_dir)


def convert_typed_records(spark: SparkSession, data_dir: str, schema: DeclaredSchema = RIDE_RECORD_SCHEMA,
                          output_format: str = "parquet", output_dir: str | None = None) -> DataFrame:
    """Ride records converted to typed files, read back.

    The files go to ``output_dir``, by default a new folder under the shared
    checkpoint folder: records to ``records`` and dead letters to ``rejected``.
    """
    output_dir = output_dir or run_dir(spark, "typed-records")
    messages = read_table(spark, data_dir, RIDE_MESSAGES, "message_id", "payload")
    convert_messages(messages, schema, f"{output_dir}/records", output_format, f"{output_dir}/rejected")
    columns = ", ".join(["message_id bigint", *[f"`{f.name}` {f.spark_type}" for f in schema.fields]])
    reader = spark.read.schema(columns).format(output_format.lower())
    if output_format.lower() in ("json", "csv"):
        reader = reader.options(timestampFormat=TIMESTAMP_FORMAT, header=True, escape='"')
    return reader.load(f"{output_dir}/records")


# -- sketches -----------------------------------------------------------------

def distinct_rides_per_window(points: DataFrame, seconds: int = 60, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct rides and exact message count per window.

    The sketches are order- and merge-independent, so the estimate is the
    same however the messages are partitioned or batched.
    """
    per_min = points.withColumn("period_start", window_start(F.col("publish_time"), seconds)).groupBy("period_start").agg(
        F.approx_count_distinct("ride_id", rsd).cast("double").alias("active_rides"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count("ride_id").alias("_with_ride"),
    )
    return per_min.where(F.col("_with_ride") > 0).drop("_with_ride")


def approx_distinct_rides_per_minute(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active rides per minute; sketches merge map-side."""
    return distinct_rides_per_window(rides(spark, data_dir, "ride_id", "publish_time"), 60, rsd)


def approx_fare_quantiles_per_hour(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of drop-off fares per hour from mergeable quantile sketches."""
    drops = rides(spark, data_dir, "publish_time", "meter_reading",
                  where=is_dropoff() & F.col("meter_reading").isNotNull(),
                  statuses=("dropoff",))
    q = F.percentile_approx("meter_reading", [0.5, 0.95], accuracy)
    return (drops.withColumn("hour_start", window_start(F.col("publish_time"), 3600))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("n_dropoffs"), q.alias("_q"))
            .select("hour_start", "n_dropoffs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


# -- sessions and panes -------------------------------------------------------

def ride_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = RIDE_GAP_SECONDS) -> DataFrame:
    """Pickup and drop-off messages of a ride grouped into one-hour-gap sessions."""
    ends = rides(spark, data_dir, "ride_id", "publish_time", "ride_status",
                 where=F.col("ride_status").isin("pickup", "dropoff"), statuses=("pickup", "dropoff"))
    sess = sessionize(ends, ["ride_id"], "publish_time", gap_seconds, tiebreak=["message_id"])
    return sess.groupBy("ride_id", "session_start").agg(
        (F.max("publish_time") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(is_pickup()).alias("n_pickups"),
        F.count_if(is_dropoff()).alias("n_dropoffs"),
    )


def ride_panes(spark: SparkSession, data_dir: str, gap_seconds: int = RIDE_GAP_SECONDS) -> DataFrame:
    """Two-message panes of one-hour sessions, en-route points removed."""
    kept = rides(spark, data_dir, "ride_id", "publish_time", "ride_status", "timestamp",
                 where=~F.col("ride_status").eqNullSafe("enroute"), skip_status="enroute")
    return panes_of_two(kept, gap_seconds)


def panes_of_two(kept: DataFrame, gap_seconds: int = RIDE_GAP_SECONDS) -> DataFrame:
    """Panes of ``kept(ride_id, publish_time, message_id, ride_status, timestamp)``.

    One row per pane with its message count, so complete panes (two messages)
    and a session's trailing single message can be told apart.
    """
    panes = count_panes(sessionize(kept, ["ride_id"], "publish_time", gap_seconds, tiebreak=["message_id"]))
    order = F.struct("publish_time", "message_id")
    return panes.groupBy("ride_id", "session_start", "pane_no").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max_by("timestamp", F.when(is_pickup(), order)).alias("pickup"),
        F.max_by("timestamp", F.when(is_dropoff(), order)).alias("dropoff"),
        F.min_by("message_id", order).alias("first_message_id"),
    )


def taxi_ride_pairs(spark: SparkSession, data_dir: str, gap_seconds: int = RIDE_GAP_SECONDS) -> DataFrame:
    """Pickup and drop-off times of every complete two-message pane."""
    panes = ride_panes(spark, data_dir, gap_seconds)
    return panes.where(F.col("n_messages") == 2).select("ride_id", "session_start", "pane_no", "pickup", "dropoff")


def incomplete_panes(spark: SparkSession, data_dir: str, gap_seconds: int = RIDE_GAP_SECONDS) -> DataFrame:
    """Side output: sessions' trailing single messages that never formed a pane."""
    panes = ride_panes(spark, data_dir, gap_seconds)
    return panes.where(F.col("n_messages") < 2).select(
        "ride_id", "session_start", "pane_no", F.col("first_message_id").alias("message_id"), "pickup", "dropoff")


def ride_trip_durations(spark: SparkSession, data_dir: str, gap_seconds: int = RIDE_GAP_SECONDS) -> DataFrame:
    """Seconds from pickup to drop-off of every pane holding both, as instants."""
    pairs = taxi_ride_pairs(spark, data_dir, gap_seconds)
    timed = pairs.select("ride_id", "session_start", "pane_no",
                         iso_instant(F.col("pickup")).alias("pickup_time"),
                         iso_instant(F.col("dropoff")).alias("dropoff_time"))
    timed = timed.where(F.col("pickup_time").isNotNull() & F.col("dropoff_time").isNotNull())
    return timed.withColumn(
        "duration_s", (F.unix_micros("dropoff_time") - F.unix_micros("pickup_time")) / 1_000_000.0)


# -- late arrivals --------------------------------------------------------------

def taxi_late_message_report(spark: SparkSession, data_dir: str, window_seconds: int = 60,
                             delay_seconds: int = 0, block_rows: int = 100_000) -> DataFrame:
    """Ride messages that arrive after their revenue window was already emitted.

    Messages arrive in the order of the topic's file names and of the rows in
    each file (``_metadata.file_path``, ``_metadata.row_index``).  A streaming revenue
    query emits a window once its watermark, the greatest publish time seen so
    far minus ``delay_seconds``, passes the window's end; a message is late if
    the watermark at its arrival already had.  The running maximum over the
    arrival order is computed in blocks of ``block_rows`` so that no task
    holds more than one block: only the maxima of all blocks, one row each, are
    scanned in a single sequence and joined back.  Returns one row per late delivery with its lateness.
    """
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{RIDE_MESSAGES}.parquet").select(
        "message_id", "publish_time",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.row_index").alias("row_index"))
    raw = raw.withColumn("block", F.floor(F.col("row_index") / block_rows).cast("bigint"))
    in_block = Window.partitionBy("file_name", "block").orderBy("row_index")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    rows = raw.withColumn("_max_in_block", F.max(F.unix_micros("publish_time")).over(earlier))
    blocks = raw.groupBy("file_name", "block").agg(F.max(F.unix_micros("publish_time")).alias("_bmax"))
    arrived = Window.orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_max_before", F.max("_bmax").over(arrived)).select("file_name", "block", "_max_before")
    seen = rows.join(blocks, ["file_name", "block"]).withColumn(
        "_max_seen", F.greatest("_max_in_block", "_max_before"))
    watermark_us = F.col("_max_seen") - delay_seconds * 1_000_000
    window_end_us = (F.floor(F.unix_micros("publish_time") / (window_seconds * 1_000_000)) + 1) * window_seconds * 1_000_000
    late = seen.where(watermark_us >= window_end_us)
    return late.select(
        "message_id", "publish_time",
        window_start(F.col("publish_time"), window_seconds).alias("window_start"),
        F.timestamp_micros(watermark_us.cast("bigint")).alias("watermark_at_arrival"),
        ((watermark_us - window_end_us) / 1_000_000.0).alias("seconds_after_emit"),
        "file_name", "row_index",
    )


# -- stored tables --------------------------------------------------------------

DISCOUNT_SCHEMA_TEXT = "passenger:INTEGER,discount:FLOAT"


def load_discount_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the fare-discount rows into a stored table, creating it if needed.

    The table's schema is declared as ``passenger:INTEGER,discount:FLOAT``
    (bigint and double).  An existing table gets the rows appended, so a
    second run doubles them.  Without ``table`` a new, uniquely named table
    is used.  Returns the table's content.
    """
    import uuid

    name = table or f"fare_discounts_{uuid.uuid4().hex[:12]}"
    load_into_table(discount_table(spark, data_dir), name, DeclaredSchema.from_compact(DISCOUNT_SCHEMA_TEXT))
    return spark.table(name)


# -- expected fares ---------------------------------------------------------------

# What a trip's fare is estimated from; the meter itself is never used.
TRIP_FEATURES = ("minutes", "n_points", "distance_km")


def whole_trips(points: DataFrame) -> DataFrame:
    """Rides with exactly one pickup and one metered drop-off: ``ride_id, fare`` and the features of the trip.

    ``distance_km`` is the straight line from pickup to drop-off, 0 where a position is missing.
    """
    def end(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct("publish_time", "latitude", "longitude", "meter_reading")))

    trips = points.groupBy("ride_id").agg(
        F.count_if(is_pickup()).alias("pickups"), F.count_if(is_dropoff()).alias("dropoffs"),
        F.count(F.lit(1)).cast("double").alias("n_points"),
        end(is_pickup()).alias("start"), end(is_dropoff()).alias("stop"))
    distance = great_circle_km(F.col("start"), F.col("stop"))
    return (trips.where("pickups = 1 and dropoffs = 1 and stop.meter_reading is not null").select(
        "ride_id", F.col("stop.meter_reading").alias("fare"), "n_points",
        ((F.unix_micros("stop.publish_time") - F.unix_micros("start.publish_time")) / 60e6).alias("minutes"),
        F.coalesce(F.nanvl(distance, F.lit(0.0)), F.lit(0.0)).alias("distance_km")))


def ride_fare_estimate(spark: SparkSession, data_dir: str, seed: int = 42, p: float = 0.9,
                       estimator_dir: str | None = None) -> DataFrame:
    """Fare and expected fare of every whole trip, to find faulty meters.

    The estimator learns from the train trips of :func:`ride_train_test_split`
    and is stored in ``estimator_dir`` (a new folder; by default one under the
    checkpoint folder), from where later jobs load it with
    :class:`LinearEstimator`.
    """
    points = rides(spark, data_dir, "ride_id", "publish_time", "latitude", "longitude", "ride_status",
                   "meter_reading", where=F.col("ride_id").isNotNull())
    trips = materialize(whole_trips(points).withColumn("split", train_test_route(seed, p, F.col("ride_id"))))
    folder = estimator_dir or run_dir(spark, "fare-estimator")
    fit_linear(trips.where("split = 'train'"), TRIP_FEATURES, "fare").save(spark, folder)
    expected = LinearEstimator.load(spark, folder).estimate()
    return trips.select("ride_id", "split", "fare", expected.alias("estimated_fare"))
