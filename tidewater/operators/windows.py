"""Event-time windows: tumbling buckets, gap sessions and count panes.

Tumbling windows are epoch-aligned and half-open, independent of the session
time zone.  Sessions are computed so that no single task has to hold all rows
of one key: rows are first ordered inside short time buckets of a key, and
only one summary row per bucket crosses buckets.  A key holding a third of
all rows therefore spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

MICROS = 1_000_000


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``[start, start + seconds)`` window holding ``ts``."""
    size = seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / size).cast("bigint") * size)


def window_end(ts: Column, seconds: int) -> Column:
    """End (exclusive) of the epoch-aligned window holding ``ts``."""
    size = seconds * MICROS
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / size).cast("bigint") + 1) * size)


def tumbling(df: DataFrame, ts: str, seconds: int, start: str = "window_start",
             end: str | None = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window holding each row.

    On a streaming frame use Spark's ``window`` so that a watermark can close
    windows; on a batch frame both give the same bounds.
    """
    if df.isStreaming:
        w = F.window(ts, f"{seconds} seconds")
        df = df.withColumn(start, w.start)
        return df.withColumn(end, w.end) if end else df
    df = df.withColumn(start, window_start(F.col(ts), seconds))
    return df.withColumn(end, window_end(F.col(ts), seconds)) if end else df


def event_time_from_epoch(seconds: Column) -> Column:
    """Event time from an epoch-seconds field (integral or fractional)."""
    return F.timestamp_micros((seconds * MICROS).cast("bigint"))


def with_event_time(df: DataFrame, ts: str, lateness: str | None = None) -> DataFrame:
    """On a stream, declare ``ts`` as event time with a watermark ``lateness`` behind the newest row.

    The watermark is what closes windows in append mode and drops later
    rows; batch frames are returned unchanged.
    """
    return df.withWatermark(ts, lateness) if df.isStreaming and lateness else df


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * MICROS)).cast("int"))


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
               tiebreak: Sequence[str] = (), bucket_seconds: int = 60,
               start_col: str = "session_start", seq_col: str = "session_seq",
               reuse_input: bool = True) -> DataFrame:
    """Give each row its gap session and its 1-based position in the session.

    Per key, rows are ordered by ``(ts, *tiebreak)``; a row starts a new
    session when it follows the previous row by ``gap_seconds`` or more, so
    rows exactly one gap apart fall in different sessions.  Adds
    ``start_col`` (time of the session's first row) and ``seq_col``.

    Works on any key skew: rows are ordered only within
    ``(key, bucket_seconds bucket)``; a per-bucket summary (first and last
    time, row count, last session start) is scanned per key to carry
    sessions across buckets, and joined back on ``(key, bucket)``, by which the
    rows are partitioned already.

    Both the rows and their summary are built from the input, so with
    ``reuse_input`` the input is written once to the shared checkpoint folder
    (:func:`tidewater.session.materialize`) instead of being computed twice.
    """
    keys = list(keys)
    gap = int(round(gap_seconds * MICROS))
    order = [F.col(ts), *[F.col(c) for c in tiebreak]]
    bucket_cols = [*keys, "_bucket"]

    if reuse_input:
        df = materialize(df)
    rows = df.withColumn("_us", F.unix_micros(F.col(ts))).withColumn(
        "_bucket", F.floor(F.col("_us") / (bucket_seconds * MICROS)).cast("bigint"))
    # One column for the key and bucket keeps the rows where they are from the first window to the
    # join.  The struct is never null and null fields compare equal, so a null key is a group of its own.
    rows = rows.withColumn("_link", F.struct(*[F.col(c) for c in bucket_cols]))
    in_bucket = Window.partitionBy("_link").orderBy(*order)
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        rows.withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn("_prev", F.lag("_us").over(in_bucket))
        .withColumn("_inner_start", (F.col("_rn") > 1) & (F.col("_us") - F.col("_prev") >= gap))
        .withColumn("_start_rn", F.max(F.when(F.col("_inner_start"), F.col("_rn"))).over(upto_row))
        .withColumn("_start_us", F.max(F.when(F.col("_inner_start"), F.col("_us"))).over(upto_row))
    )

    buckets = rows.groupBy("_link").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_inner_start"), F.col("_rn"))).alias("_inner_rn"),
        F.max(F.when(F.col("_inner_start"), F.col("_us"))).alias("_inner_us"),
    ).select("*", *[F.col("_link")[c].alias(c) for c in bucket_cols])
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last_us").over(by_key)
    buckets = (
        buckets.withColumn("_first_starts", prev_last.isNull() | (F.col("_first_us") - prev_last >= gap))
        .withColumn("_last_start_rn", F.coalesce("_inner_rn", F.when(F.col("_first_starts"), F.lit(1))))
        .withColumn("_last_start_us", F.coalesce("_inner_us", F.when(F.col("_first_starts"), F.col("_first_us"))))
        .withColumn("_carried_us", F.last("_last_start_us", ignorenulls=True).over(before))
        .withColumn("_tail", F.when(F.col("_last_start_rn").isNotNull(),
                                    F.col("_n") - F.col("_last_start_rn") + 1).otherwise(F.col("_n")))
        .withColumn("_grp", F.sum(F.col("_last_start_rn").isNotNull().cast("int")).over(upto))
    )
    in_grp = Window.partitionBy(*keys, "_grp").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_upto_end", F.sum("_tail").over(in_grp))
        .withColumn("_prev_rows", F.lag("_upto_end").over(by_key))
        .select("_link", "_first_starts", "_first_us", "_carried_us", "_prev_rows")
    )

    joined = rows.join(buckets, "_link")
    started_here = F.col("_start_rn").isNotNull()
    out = joined.withColumn(start_col, F.timestamp_micros(
        F.when(started_here, F.col("_start_us")).when(F.col("_first_starts"), F.col("_first_us"))
        .otherwise(F.col("_carried_us")))
    ).withColumn(seq_col, (
        F.when(started_here, F.col("_rn") - F.col("_start_rn") + 1).when(F.col("_first_starts"), F.col("_rn"))
        .otherwise(F.col("_prev_rows") + F.col("_rn"))).cast("bigint"))
    return out.drop("_us", "_bucket", "_link", "_rn", "_prev", "_inner_start", "_first_starts", "_first_us",
                    "_carried_us", "_prev_rows", "_start_rn", "_start_us")


def count_panes(sessions: DataFrame, seq_col: str = "session_seq", size: int = 2,
                pane_col: str = "pane_no") -> DataFrame:
    """Number consecutive groups of ``size`` rows of a session: 0, 0, 1, 1, ..."""
    return sessions.withColumn(pane_col, F.floor((F.col(seq_col) - 1) / size).cast("bigint"))
