"""Structured Streaming forms of the jobs.

The message topics are read as unbounded sources (a folder of Parquet files
stands in for a topic; a Kafka source gives the same envelope), every
message is de-duplicated by id, and the batch transformations of
``tidewater.plans`` are applied unchanged.

Windowed results must count every message however late it arrives, so they
run without a watermark in update mode: each micro-batch emits the windows
it changed, and :func:`changelog_sink` appends those rows, tagged with the
batch id, to a stored table.  :func:`latest_rows` folds that change log into
the current result.  Retried batches rewrite identical rows with the same
batch id, so the folded result is exactly-once.  State holds one entry per
window (and one per message id for de-duplication), spread over the shuffle
partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.rides import decode_ride_messages, dedupe_messages, status_prefilter, surely_status
from tidewater.functions.sensors import parse_sensor_lines
from tidewater.plans.messages import decode_relay_values, relay_records
from tidewater.plans.rides import has_position, is_dropoff, join_discounts, panes_of_two, revenue_per_window
from tidewater.plans.sensors import error_lines, good_means, route_readings
from tidewater.plans.text import word_count_windows
from tidewater.operators.joins import convert_currency, require_rates
from tidewater.sources.tables import RIDE_MESSAGES, SENSOR_LINES, TEXT_LINES, topic_stream
from tidewater.session import run_dir


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start(writer, available_now: bool) -> StreamingQuery:
    """Start a stream that ends after the messages that are there now, or goes on until it is stopped."""
    return _trigger(writer, available_now).start()


def changelog_sink(table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer appending a micro-batch's changed rows to ``table``.

    Rows carry the ``batch_id``; the table must already exist.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = batch.sparkSession.table(table)
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]).write.insertInto(table)
    return write


def latest_rows(changes: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """Fold a change log into one row per key: the row of the highest version."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", version)


def require_table(spark: SparkSession, table: str) -> None:
    """Fail unless ``table`` exists; the stream jobs never create their targets."""
    if not spark.catalog.tableExists(table):
        raise RuntimeError(f"table {table} does not exist; the job never creates it")


def create_changelog_table(spark: SparkSession, table: str, ddl: str) -> None:
    """Create a change-log table with columns ``ddl`` plus ``batch_id``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, batch_id bigint) USING parquet")


# -- rides ------------------------------------------------------------------------

def distinct_ride_stream(spark: SparkSession, topic_dir: str | DataFrame, max_files: int | None = None,
                         keep: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Decoded ride points of a ride topic stream, each message id once, and the rejects.

    ``keep`` is a test on the raw payload; the state that recognises copies
    holds only the ids of messages that pass it.
    """
    msgs = topic_stream(spark, topic_dir, RIDE_MESSAGES, max_files)
    return decode_ride_messages(msgs if keep is None else msgs.where(keep), distinct=True)


def distinct_dropoffs(spark: SparkSession, topic_dir: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """Drop-off messages of a ride topic stream, each id once."""
    rides, _ = distinct_ride_stream(spark, topic_dir, max_files, status_prefilter(["dropoff"]))
    return rides.where(is_dropoff())


REVENUE_DDL = "period_start timestamp, total_cost double, total_rides bigint"


def run_revenue_stream(spark: SparkSession, topic_dir: str | DataFrame, table: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Per-minute drop-off revenue from the ride topic into change-log ``table``."""
    require_table(spark, table)
    drops = distinct_dropoffs(spark, topic_dir, max_files)
    per_min = revenue_per_window(drops.select("publish_time", "meter_reading"), 60)
    writer = (per_min.writeStream.outputMode("update").foreachBatch(changelog_sink(table))
              .option("checkpointLocation", checkpoint).queryName(f"revenue_{table}"))
    return _trigger(writer, available_now).start()


def run_decode_stream(spark: SparkSession, topic_dir: str | DataFrame, out_dir: str, dead_letter_dir: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Typed ride points and dead letters of the ride topic, each to its own folder."""
    rides, rejected = distinct_ride_stream(spark, topic_dir)
    q1 = _trigger(rides.writeStream.format("parquet").option("path", out_dir)
                  .option("checkpointLocation", f"{checkpoint}/rides"), available_now).start()
    q2 = _trigger(rejected.writeStream.format("parquet").option("path", dead_letter_dir)
                  .option("checkpointLocation", f"{checkpoint}/rejected"), available_now).start()
    return [q1, q2]


def run_discounted_fares_stream(spark: SparkSession, topic_dir: str | DataFrame, discounts: DataFrame, table: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream-static join of drop-offs with the stored discount table, appended to ``table``."""
    require_table(spark, table)
    drops = distinct_dropoffs(spark, topic_dir).select("message_id", "ride_id", "passenger_count", "meter_reading")
    joined = join_discounts(drops, discounts).select(
        "message_id", "ride_id", "passenger_count", "meter_reading",
        (F.col("meter_reading") * F.col("discount")).alias("meter_after_discount"), "discount")
    writer = joined.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).toTable(table)


def run_multi_currency_stream(spark: SparkSession, topic_dir: str | DataFrame, rates: DataFrame, out_dir: str,
                              checkpoint: str, targets: Sequence[str] = ("EUR", "CHF"),
                              available_now: bool = True) -> StreamingQuery:
    """Every drop-off fare in each target currency, appended to ``out_dir``; fails if a rate is missing."""
    require_rates(rates, "USD", targets)
    drops = distinct_dropoffs(spark, topic_dir).select("message_id", "ride_id", "meter_reading")
    conv = convert_currency(drops, F.lit("USD"), rates, targets).select(
        "message_id", "ride_id", "meter_reading",
        *[(F.col("meter_reading") * F.col(f"_rate_{t}")).alias(f"meter_reading_{t}") for t in targets])
    writer = conv.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def run_relay(spark: SparkSession, topic_dir: str | DataFrame, relay_dir: str, out_dir: str, dead_letter_dir: str,
              checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Relay every ride message to a second topic under an empty key, then read it back.

    Step one writes ``(key, value)`` records to ``relay_dir`` (an exactly-once
    file sink standing in for the second topic); step two reads that topic as
    a stream and decodes positions, dead-lettering values that do not decode.
    """
    msgs = topic_stream(spark, topic_dir, RIDE_MESSAGES).dropDuplicates(["message_id"])
    q1 = _trigger(relay_records(msgs).writeStream.format("parquet").option("path", relay_dir)
                  .option("checkpointLocation", f"{checkpoint}/relay"), available_now).start()
    if available_now:
        q1.awaitTermination()
    records = spark.readStream.schema("key binary, value binary").parquet(relay_dir)
    positions, rejected = decode_relay_values(records)
    q2 = _trigger(positions.writeStream.format("parquet").option("path", out_dir)
                  .option("checkpointLocation", f"{checkpoint}/positions"), available_now).start()
    q3 = _trigger(rejected.writeStream.format("parquet").option("path", dead_letter_dir)
                  .option("checkpointLocation", f"{checkpoint}/rejected"), available_now).start()
    return [q1, q2, q3]


RIDE_ENDS_DDL = "message_id bigint, ride_id string, publish_time timestamp, ride_status string, timestamp string"


def _create_changes(spark: SparkSession, out_dir: str, ddl: str) -> None:
    """An empty first version, so that a topic without messages has a readable result."""
    spark.createDataFrame([], ddl).write.mode("ignore").parquet(f"{out_dir}/batch_id=-1")


def run_ride_pairs_stream(spark: SparkSession, topic_dir: str | DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the pickup, drop-off and other messages of all rides except en-route ones.

    Each message is written once, as it arrives, by a file sink that neither
    loses nor repeats rows across restarts.  The stream holds no state, so a
    ride with very many messages costs no more than many rides do.
    :func:`current_ride_panes` pairs what is there.
    """
    msgs = topic_stream(spark, topic_dir, RIDE_MESSAGES, max_files).where(~surely_status("enroute"))
    rides, _ = decode_ride_messages(msgs)
    ends = rides.where(~F.col("ride_status").eqNullSafe("enroute")).select(
        "message_id", "ride_id", "publish_time", "ride_status", "timestamp")
    return start(ends.writeStream.format("parquet").option("path", out_dir)
                 .option("checkpointLocation", checkpoint), available_now)


def current_ride_panes(spark: SparkSession, out_dir: str, gap_seconds: int = 3600) -> tuple[DataFrame, DataFrame]:
    """``(pairs, incomplete)`` of the messages that :func:`run_ride_pairs_stream` has kept so far.

    A pair appears as soon as both messages are there, and a late message
    corrects the panes after it the next time this is read.
    """
    ends = dedupe_messages(spark.read.schema(RIDE_ENDS_DDL).parquet(out_dir))
    panes = panes_of_two(ends, gap_seconds)
    pairs = panes.where(F.col("n_messages") == 2).select("ride_id", "session_start", "pane_no", "pickup", "dropoff")
    incomplete = panes.where(F.col("n_messages") < 2).select(
        "ride_id", "session_start", "pane_no", F.col("first_message_id").alias("message_id"), "pickup", "dropoff")
    return pairs, incomplete


def taxi_ride_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off pairs after the ride topic has been read as a stream."""
    root = run_dir(spark, "streams/ride-pairs")
    run_ride_pairs_stream(spark, data_dir, f"{root}/messages", f"{root}/checkpoint").awaitTermination()
    return current_ride_panes(spark, f"{root}/messages")[0]


POSITIONS_DDL = ("ride_id string, publish_time timestamp, message_id bigint, latitude double, longitude double, "
                 "ride_status string, passenger_count bigint")


def run_live_positions(spark: SparkSession, topic_dir: str | DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """The latest position of every ride, updated as messages arrive.

    The state is one row per ride.  The greatest publish time and message id
    win, so late messages and copies never replace a newer position.  Each
    micro-batch writes the rides it touched to ``<out_dir>/batch_id=<n>``;
    :func:`live_positions` reads the newest row of every ride.
    """
    _create_changes(spark, out_dir, POSITIONS_DDL)
    rides, _ = decode_ride_messages(topic_stream(spark, topic_dir, RIDE_MESSAGES, max_files))
    latest = rides.where(has_position()).groupBy("ride_id").agg(F.max(F.struct(
        "publish_time", "message_id", "latitude", "longitude", "ride_status", "passenger_count")).alias("latest"))
    writer = (latest.select("ride_id", "latest.*").writeStream.outputMode("update")
              .foreachBatch(snapshot_sink(out_dir)).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def live_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per ride: where it was last seen, its status and passengers."""
    changes = spark.read.schema(f"{POSITIONS_DDL}, batch_id bigint").parquet(out_dir)
    return latest_rows(changes, ["ride_id"]).drop("message_id")


def ride_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known position of every ride after the ride topic has been read as a stream."""
    root = run_dir(spark, "streams/live-positions")
    run_live_positions(spark, data_dir, f"{root}/positions", f"{root}/checkpoint").awaitTermination()
    return live_positions(spark, f"{root}/positions")


def session_window_of(ts: str, gap_seconds: int):
    """Spark's session window closed by a gap, with events exactly one gap apart split.

    Spark merges an event into a session while it is at most ``gap`` after the
    last one; the batch rule starts a new session at a gap of exactly ``gap``,
    so the window gap is one microsecond shorter.
    """
    return F.session_window(ts, f"{gap_seconds - 1} seconds 999999 microseconds")


def stream_ride_sessions(rides: DataFrame, gap_seconds: int = 3600, lateness: str | None = "15 minutes") -> DataFrame:
    """Sessions of pickup and drop-off messages per ride on a stream.

    With ``lateness`` the stream has a watermark and suits append mode: a
    session is emitted once the watermark passes its end, and messages later
    than that are dropped.  With ``lateness=None`` there is no watermark and the
    result suits complete mode, where every message counts however late.
    """
    ends = rides.where(F.col("ride_status").isin("pickup", "dropoff"))
    if lateness:
        ends = ends.withWatermark("publish_time", lateness)
    sess = ends.groupBy("ride_id", session_window_of("publish_time", gap_seconds).alias("w")).agg(
        F.max("publish_time").alias("_last"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("ride_status") == "pickup").alias("n_pickups"),
        F.count_if(F.col("ride_status") == "dropoff").alias("n_dropoffs"))
    return sess.select("ride_id", F.col("w.start").alias("session_start"),
                       (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                       "n_messages", "n_pickups", "n_dropoffs")


def snapshot_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer of complete results: one folder per micro-batch.

    A retried batch overwrites its own folder, so each snapshot is exact;
    :func:`latest_snapshot` reads the newest.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the newest complete snapshot under ``out_dir``."""
    snaps = spark.read.parquet(out_dir)
    newest = snaps.agg(F.max("batch_id")).scalar()
    return snaps.where(F.col("batch_id") == newest).drop("batch_id")


def run_ride_sessions_stream(spark: SparkSession, topic_dir: str | DataFrame, out_dir: str, checkpoint: str,
                             gap_seconds: int = 3600, lateness: str | None = None,
                             available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Ride sessions of the ride topic.

    By default (``lateness=None``) every message counts however late: the
    query runs in complete mode and writes a snapshot of all sessions per
    micro-batch (read with :func:`latest_snapshot`); its state and output
    grow with the number of sessions.  With a ``lateness`` it runs in append
    mode into ``out_dir`` (an exactly-once file sink), emitting each session
    once the watermark passes it and bounding the state.
    """
    rides, _ = distinct_ride_stream(spark, topic_dir, max_files, status_prefilter(["pickup", "dropoff"]))
    sess = stream_ride_sessions(rides, gap_seconds, lateness)
    if lateness:
        writer = sess.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    else:
        writer = sess.writeStream.outputMode("complete").foreachBatch(snapshot_sink(out_dir))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def stream_machine_sessions(readings: DataFrame, gap_seconds: int = 300, lateness: str | None = None) -> DataFrame:
    """Activity sessions per factory and machine on a stream of parsed readings.

    ``lateness`` as in :func:`stream_ride_sessions`: None for complete mode
    (late readings still count), a delay for append mode with a watermark.
    """
    from tidewater.functions.sensors import is_finite

    marked = readings.withWatermark("publish_time", lateness) if lateness else readings
    sess = marked.groupBy("factory_code", "machine_id", session_window_of("publish_time", gap_seconds).alias("w")).agg(
        F.max("publish_time").alias("_last"),
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(F.when(is_finite(F.col("value")), F.col("value"))).alias("mean_value"))
    return sess.select("factory_code", "machine_id", F.col("w.start").alias("session_start"),
                       (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                       "n_readings", "mean_value")


def run_machine_sessions_stream(spark: SparkSession, topic_dir: str | DataFrame, out_dir: str, checkpoint: str,
                                gap_seconds: int = 300, available_now: bool = True,
                                max_files: int | None = None) -> StreamingQuery:
    """Machine activity sessions of the sensor topic, late readings included (complete snapshots)."""
    lines = topic_stream(spark, topic_dir, SENSOR_LINES, max_files)
    readings, _ = parse_sensor_lines(lines)
    sess = stream_machine_sessions(readings.dropDuplicates(["message_id"]), gap_seconds, None)
    writer = sess.writeStream.outputMode("complete").foreachBatch(snapshot_sink(out_dir))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def run_revenue_sql_stream(spark: SparkSession, topic_dir: str | DataFrame, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """The revenue query as a Spark SQL statement over a streaming view of decoded rides."""
    from tidewater.plans.rides import revenue_sql

    require_table(spark, table)
    per_min = revenue_sql(spark, distinct_dropoffs(spark, topic_dir))
    writer = (per_min.writeStream.outputMode("update").foreachBatch(changelog_sink(table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# -- sensors ----------------------------------------------------------------------

MONITOR_DDL = "factory_code string, window_start timestamp, window_end timestamp, mean double, timestamp string"
READINGS_DDL = ("message_id bigint, publish_time timestamp, source_timestamp string, factory_code string, "
                "machine_id string, variable_name string, value double")


def run_sensor_monitor(spark: SparkSession, subscription_dir: str | DataFrame, error_topic_dir: str,
                       output_table: str, checkpoint: str, dead_letter_dir: str, threshold: float = 10.0,
                       seconds: int = 10, available_now: bool = True) -> dict[str, StreamingQuery]:
    """The sensor monitor as three streaming queries over one replayable topic.

    * ``means``: mean of good readings per factory and window, appended as a
      change log to ``output_table``, which must already exist;
    * ``errors``: bad readings as CSV lines to the error topic, with the bad
      and negative counts observed as the ``sensor_quality`` metric;
    * ``rejected``: lines that do not parse, to the dead-letter folder.

    Each query has its own checkpoint, so a restart resumes every output
    without losing or repeating messages.
    """
    require_table(spark, output_table)
    lines = topic_stream(spark, subscription_dir, SENSOR_LINES)
    readings, rejected = parse_sensor_lines(lines)
    routed = route_readings(readings.dropDuplicates(["message_id"]), threshold)
    means = good_means(routed.where(F.col("route") == "good"), seconds).select(
        "factory_code", "window_start", "window_end", "mean", "timestamp")
    q_means = _trigger(means.writeStream.outputMode("update").foreachBatch(changelog_sink(output_table))
                       .option("checkpointLocation", f"{checkpoint}/means"), available_now).start()
    bad = routed.where(F.col("route") == "bad").observe(
        "sensor_quality", F.count(F.lit(1)).alias("bad"), F.count_if(F.col("value") < 0).alias("negative"))
    q_errors = _trigger(error_lines(bad).writeStream.format("parquet").option("path", error_topic_dir)
                        .option("checkpointLocation", f"{checkpoint}/errors"), available_now).start()
    q_rejected = _trigger(rejected.dropDuplicates(["message_id"]).writeStream.format("parquet")
                          .option("path", dead_letter_dir)
                          .option("checkpointLocation", f"{checkpoint}/rejected"), available_now).start()
    return {"means": q_means, "errors": q_errors, "rejected": q_rejected}


def run_readings_to_table(spark: SparkSession, topic_dir: str | DataFrame, table: str, checkpoint: str,
                          dead_letter_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append parsed readings to an existing table; refuse to start if it is missing.

    The table's file sink commits each micro-batch through its metadata log,
    so readers see every message exactly once, also across a restart.
    """
    require_table(spark, table)
    lines = topic_stream(spark, topic_dir, SENSOR_LINES)
    readings, rejected = parse_sensor_lines(lines)
    q = _trigger(readings.dropDuplicates(["message_id"]).writeStream
                 .option("checkpointLocation", f"{checkpoint}/readings"), available_now).toTable(table)
    dead = _trigger(rejected.dropDuplicates(["message_id"]).writeStream.format("parquet")
                    .option("path", dead_letter_dir)
                    .option("checkpointLocation", f"{checkpoint}/rejected"), available_now).start()
    return [q, dead]


# -- text -------------------------------------------------------------------------

WORDS_DDL = "window_start timestamp, word string, count bigint"


def run_word_count_stream(spark: SparkSession, topic_dir: str | DataFrame, table: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Word frequencies per minute of publish time into change-log ``table``."""
    require_table(spark, table)
    lines = topic_stream(spark, topic_dir, TEXT_LINES, max_files).dropDuplicates(["line_id"])
    counts = word_count_windows(lines.select("text", "publish_time"), 60)
    writer = (counts.writeStream.outputMode("update").foreachBatch(changelog_sink(table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def run_aggregate_stream(source: DataFrame, aggregate: Callable[[DataFrame], DataFrame], table: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a windowed aggregate over a stream into change-log ``table``, late rows included.

    ``aggregate`` is the same frame-to-frame function the batch job uses; the
    stream runs without a watermark in update mode, so every message counts
    however late, and :func:`latest_rows` folds the table into the result.
    """
    spark = source.sparkSession
    require_table(spark, table)
    writer = (aggregate(source).writeStream.outputMode("update").foreachBatch(changelog_sink(table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def parsed_reading_stream(spark: SparkSession, topic_dir: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """Parsed readings of the sensor topic, each message id once."""
    readings, _ = parse_sensor_lines(topic_stream(spark, topic_dir, SENSOR_LINES, max_files))
    return readings.dropDuplicates(["message_id"])


def text_line_stream(spark: SparkSession, topic_dir: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """Lines of the text topic, each line id once."""
    return topic_stream(spark, topic_dir, TEXT_LINES, max_files).dropDuplicates(["line_id"])


def await_all(queries) -> None:
    """Wait for one query, a list or a dict of queries to finish."""
    for q in (queries.values() if isinstance(queries, dict) else queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()


def fresh_checkpoint(spark: SparkSession, job: str) -> str:
    """A new checkpoint folder for one run of ``job`` under the shared checkpoint root."""
    return run_dir(spark, f"streams/{job}")
