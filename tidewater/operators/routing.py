"""Splitting one input into several outputs.

Each router adds a route column in one pass; callers then either filter per
output (after persisting or checkpointing the routed frame, so the input is
read once) or write all outputs at once with ``partitionBy`` on the route.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def index_route(index: Column, n: int) -> Column:
    """Output index in ``0..n-1``; an index outside that range fails the job."""
    return F.when((index >= 0) & (index < n), index).otherwise(
        F.raise_error(F.format_string(f"output index %s outside 0..{n - 1}", index.cast("string"))).cast("int"))


def trailing_number_modulo(text: Column, n: int) -> Column:
    """Remainder by ``n`` of the trailing decimal digits of ``text``, however many; null if none."""
    digits = F.regexp_extract_all(F.regexp_extract(text, r"(\d+)$", 1), F.lit(r"(\d)"), 1)
    remainder = F.aggregate(digits, F.lit(0).cast("bigint"), lambda r, d: (r * 10 + d.cast("bigint")) % n)
    return F.when(F.size(digits) > 0, remainder)


def split_outputs(routed: DataFrame, route: str, names: Sequence) -> dict:
    """One filtered frame per route value."""
    return {name: routed.where(F.col(route) == F.lit(name)) for name in names}


def seeded_fraction(seed: int | str, *keys: Column) -> Column:
    """A uniform number in ``[0, 1)`` decided only by the seed and the key.

    Uses the first 52 bits of the MD5 of ``seed|key``, so the draw does not
    depend on partitioning, order or the engine's hash function.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return bits.cast("double") / float(1 << 52)


def train_test_route(seed: int | str, p: float, *keys: Column) -> Column:
    """``'train'`` with probability ``p``, else ``'test'``, per key and seed."""
    return F.when(seeded_fraction(seed, *keys) < p, F.lit("train")).otherwise(F.lit("test"))


def tagged_rows(df: DataFrame, tags: Mapping[str, Column], main: str | None = "main",
                tag_col: str = "tag") -> DataFrame:
    """One row per (row, matching tag), plus a ``main`` row for every row.

    Tags are built as an array of matching names in one projection and
    exploded, so the input is scanned once for all outputs.
    """
    names = [F.when(cond, F.lit(name)) for name, cond in tags.items()]
    if main is not None:
        names = [F.lit(main)] + names
    return df.withColumn(tag_col, F.explode(F.array_compact(F.array(*names))))


def threshold_route(value: Column, threshold: float = 10.0, good: str = "good", bad: str = "bad") -> Column:
    """``bad`` below the threshold (negative infinity included), else ``good``.

    Exactly the threshold is good, and so is NaN.  A null value is bad, so that
    no row vanishes from both outputs.
    """
    return F.when(value.isNull(), F.lit(bad)).when(~F.isnan(value) & (value < threshold), F.lit(bad)).otherwise(F.lit(good))


def observe_counts(df: DataFrame, name: str, **conditions: Column) -> tuple[DataFrame, Observation]:
    """Count rows meeting each condition while they flow through ``df``.

    Returns the observed frame and an :class:`Observation` whose ``get`` holds
    the counts once an action on the frame has finished.  On a stream, use
    :func:`observe_counts_named` and read them from the query progress.
    """
    obs = Observation(name)
    exprs = [F.count_if(c).alias(k) for k, c in conditions.items()]
    return df.observe(obs, *exprs), obs


def observe_counts_named(df: DataFrame, name: str, **conditions: Column) -> DataFrame:
    """Streaming form: counts appear in ``StreamingQueryProgress.observedMetrics``."""
    exprs = [F.count_if(c).alias(k) for k, c in conditions.items()]
    return df.observe(name, *exprs)
