"""As-of joins: the version of a changing value that was in force at an event's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(events: DataFrame, versions: DataFrame, on: Sequence[str], event_time: str, version_time: str,
             tiebreak: Sequence[str] = (), bucket_seconds: int = 60) -> DataFrame:
    """``events`` with a struct ``version``: the newest row of ``versions`` at or before each event.

    Rows match on equal ``on`` columns.  Among versions of one time the greatest
    ``tiebreak`` wins.  ``version`` is null for events before their first version
    or without a time; versions without a time are never in force.

    Events are ordered only within a key and a bucket of time, so a key that
    holds most events is spread over as many tasks as it has buckets.  What a
    bucket starts with comes from the last versions of earlier buckets, of which
    there is one row a bucket.
    """
    on = list(on)

    def bucket(time: str):
        return F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000))

    first = [version_time, *tiebreak]
    fields = first + [c for c in versions.columns if c not in first and c not in on]
    known = versions.where(F.col(version_time).isNotNull()).select(
        *on, bucket(version_time).alias("_bucket"), F.col(version_time).alias("_time"), F.struct(*fields).alias("version"))
    asked = events.select(*on, bucket(event_time).alias("_bucket"), F.col(event_time).alias("_time"),
                          F.struct(*events.columns).alias("_event"))

    ends = known.groupBy(*on, "_bucket").agg(F.max("version").alias("version"))
    buckets = (ends.unionByName(asked.select(*on, "_bucket").distinct(), allowMissingColumns=True)
               .groupBy(*on, "_bucket").agg(F.max("version").alias("version")))
    earlier = Window.partitionBy(*on).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(*on, "_bucket", F.last("version", ignorenulls=True).over(earlier).alias("version"))

    rows = (known.unionByName(carried.where("version IS NOT NULL"), allowMissingColumns=True)
            .unionByName(asked, allowMissingColumns=True))
    # Carried versions have no time and come first; at one time, versions come before events.
    so_far = (Window.partitionBy(*on, "_bucket").orderBy(F.col("_time").asc_nulls_first(), F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    version = F.when(F.col("_time").isNotNull(), F.max("version").over(so_far))
    return rows.withColumn("version", version).where("_event IS NOT NULL").select("_event.*", "version")
