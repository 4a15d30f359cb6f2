"""Joins, co-grouping and lookups against small tables.

No join carries a broadcast hint.  The planner ships a side to every task only
if its size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``, judged
from statistics or, with adaptive execution, from the bytes measured at run
time; larger sides are shuffled and skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               null_safe: bool = False) -> DataFrame:
    """Many-to-many inner equi-join: every matching pair, unmatched rows dropped.

    With ``null_safe`` a null key matches a null key, as a dictionary keyed by
    ``None`` would.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        return left.join(right, on=keys, how="inner")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def lookup_join(large: DataFrame, small: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join with a lookup table, which is sent to every task while it is small."""
    return large.join(small, on=[on] if isinstance(on, str) else list(on), how="inner")


def cogroup(inputs: Mapping[str, DataFrame], key: str, values: Mapping[str, Column | str]) -> DataFrame:
    """One row per key found in any input, with one sorted list per input.

    Each input contributes ``values[name]`` under column ``name``.  The inputs
    are tagged and unioned, then grouped once; a key missing from an input gets
    an empty list.  Lists are sorted ascending with nulls last, repeats kept.
    """
    parts = []
    names = list(inputs)
    for name, df in inputs.items():
        v = values[name]
        v = F.col(v) if isinstance(v, str) else v
        cols = [F.col(key)] + [
            (v if other == name else F.lit(None)).alias(f"_v_{other}") for other in names
        ] + [F.lit(name).alias("_tag")]
        parts.append(df.select(*cols))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    aggs = []
    for name in names:
        v = F.col(f"_v_{name}")
        items = F.collect_list(F.when(F.col("_tag") == name, F.struct(v.isNull().alias("_n"), v.alias("_x"))))
        aggs.append(F.transform(F.array_sort(items), lambda s: s["_x"]).alias(name))
    return tagged.groupBy(key).agg(*aggs)


def rate_columns(rates: DataFrame, targets: Sequence[str], src: str = "src", dst: str = "dst",
                 rate: str = "rate") -> DataFrame:
    """Pivot a long ``(src, dst, rate)`` table into one row per ``src``.

    The row has one rate column per target currency, null where the pair is
    missing.  The target list is an argument because columns must be known
    when the plan is built.
    """
    return rates.groupBy(src).pivot(dst, list(targets)).agg(F.max(rate))


def require_rates(rates: DataFrame, base: str, targets: Sequence[str]) -> None:
    """Fail before any large input is read if a ``base -> target`` rate is missing.

    Reads only the matching rows of the small rate table.
    """
    found = {r[0] for r in rates.where((F.col("src") == base) & F.col("dst").isin(list(targets)))
             .select("dst").distinct().collect()}
    missing = [t for t in targets if t not in found]
    if missing:
        raise ValueError(f"exchange rate table has no rate from {base} to {', '.join(missing)}")


def convert_currency(df: DataFrame, currency: Column, rates: DataFrame, targets: Sequence[str],
                     prefix: str = "_rate_", how: str = "inner") -> DataFrame:
    """Attach the rate from each row's currency to every target currency.

    The pivoted rate table has one row per source currency, so the large side
    is not shuffled.
    Adds one ``prefix + target`` column per target, null where the pair is
    missing.  With ``how="inner"`` rows whose currency is not a source drop;
    with ``"left"`` they stay with null rates.
    """
    pivot = rate_columns(rates, targets)
    pivot = pivot.select(F.col("src").alias("_src"),
                         *[F.col(f"`{t}`").alias(f"{prefix}{t}") for t in targets])
    return df.join(pivot, currency == pivot["_src"], how).drop("_src")
