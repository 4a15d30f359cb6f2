"""Means of floating-point values that are the same for every order and partitioning.

Adding doubles rounds after every step, so the result depends on the order of
the rows.  Here values of similar size are scaled into the range of a decimal
and added exactly; what remains is one sum per magnitude, and a double has fewer
than a hundred of those.  They are combined from large to small at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 24  # binary digits that one magnitude spans
_SCALED = "decimal(38,16)"


def _times_power(value: Column, magnitude: Column, sign: int) -> Column:
    """``value`` times two to the ``sign * 24 * magnitude``, in two steps that never overflow."""
    half = F.pow(F.lit(2.0), magnitude * (sign * _BITS // 2))
    return value * half * half


def partial_sums(df: DataFrame, value: str, *keys: str) -> DataFrame:
    """Exact sums of finite ``value`` per key and magnitude: ``*keys, magnitude, n, total``.

    They merge by addition, so partial sums of parts of the data can be kept and added up later.
    """
    magnitude = F.coalesce(F.floor(F.log2(F.abs(F.col(value))) / _BITS), F.lit(0)).cast("int")
    return (df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), magnitude.alias("magnitude"))
            .select(*keys, "magnitude", _times_power(F.col("_value"), F.col("magnitude"), -1).cast(_SCALED).alias("_part"))
            .groupBy(*keys, "magnitude").agg(F.count(F.lit(1)).alias("n"), F.sum("_part").alias("total")))


def merged_means(sums: DataFrame, *keys: str, count: str = "n", mean: str = "mean") -> DataFrame:
    """Number and mean of the values behind :func:`partial_sums`, per key or, without keys, in one row."""
    merged = sums.groupBy(*keys, "magnitude").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    groups = merged.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("_n"),
                                       F.collect_list(F.struct("magnitude", "total")).alias("_sums"))

    def add(so_far: Column, part: Column) -> Column:
        return so_far + _times_power(part["total"].cast("double") / F.col("_n"), part["magnitude"], 1)

    total = F.aggregate(F.sort_array("_sums", asc=False), F.lit(0.0), add)
    return groups.select(*keys, F.col("_n").alias(count), F.when(F.col("_n") > 0, total).alias(mean))
