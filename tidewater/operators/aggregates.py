"""Combiners: counts, sums, means, ordered concatenation, lists and top-k.

Built-in aggregates run as a partial aggregate before the shuffle and a final
one after it, so a hot key costs one partial row per map task.  Ordered
concatenation and lists sort inside the aggregate so the result does not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ship_package


def ordered_concat(value: Column, order: Sequence[Column], sep: str = ". ") -> Column:
    """Non-null ``value`` joined by ``sep`` in ``order``; ``''`` when there is none.

    Values travel as ``struct(order..., value)`` so that nulls survive the list
    and ties are broken by the value itself.
    """
    items = F.collect_list(F.struct(*order, value.alias("_v")))
    return F.coalesce(F.array_join(F.transform(F.array_sort(items), lambda s: s["_v"]), sep), F.lit(""))


def sorted_list(value: Column) -> Column:
    """All values of the group, repeats kept, ascending with nulls last."""
    items = F.collect_list(F.struct(value.isNull().alias("_null"), value.alias("_v")))
    return F.transform(F.array_sort(items), lambda s: s["_v"])


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (which must be total), ranked from 1.

    ``row_number() <= n`` plans a partial ``WindowGroupLimit`` before the
    shuffle, so each map task forwards at most ``n`` rows per group and a hot
    group never reaches the final sort in full.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_values_per_group(df: DataFrame, group: Sequence[str], value: str, n: int,
                         out: str = "top_values", tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``n`` largest values of each group as one descending list."""
    order = [F.col(value).desc(), *[F.col(c) for c in tiebreak]]
    top = top_n_per_group(df.select(*group, value, *tiebreak), group, order, n, "_rank")
    return top.groupBy(*group).agg(
        F.sort_array(F.collect_list(value), asc=False).alias(out))


def top_global(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall under a total ``order``, ranked from 1.

    ``orderBy(...).limit(n)`` plans ``TakeOrderedAndProject``: each partition
    keeps its own top ``n`` and only those rows meet in one task.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


@dataclass(frozen=True)
class CombineFn:
    """A user aggregate given as four functions over an accumulator.

    ``create()`` makes an empty accumulator, ``add(acc, values)`` folds a
    pandas Series of inputs into it, ``merge(accs)`` combines accumulators
    without changing them, and ``extract(acc)`` gives the result.  An
    accumulator is any object that can be pickled.
    """
    create: Callable[[], Any]
    add: Callable[[Any, pd.Series], Any]
    merge: Callable[[Iterable[Any]], Any]
    extract: Callable[[Any], Any]


# The arithmetic mean as a mergeable aggregate: accumulator (sum, count).
MEAN = CombineFn(
    create=lambda: (0.0, 0),
    add=lambda acc, s: (acc[0] + float(s.sum()), acc[1] + int(s.count())),
    merge=lambda accs: tuple(map(sum, zip(*accs))),
    extract=lambda acc: (acc[0] / acc[1]) if acc[1] else None,
)


def histogram(edges: Sequence[float]) -> CombineFn:
    """Counts of the values below the first of the ascending ``edges``, between them, and from the last on.

    A value equal to an edge counts above it; nulls and NaN do not count.
    """
    bounds = np.array(edges, float)

    def add(counts: np.ndarray, values: pd.Series) -> np.ndarray:
        found = np.searchsorted(bounds, values.dropna().to_numpy(float), "right")
        return counts + np.bincount(found, minlength=len(bounds) + 1)

    return CombineFn(create=lambda: np.zeros(len(bounds) + 1, np.int64), add=add,
                     merge=lambda accs: np.sum(list(accs), axis=0), extract=lambda counts: counts.tolist())


# Keys for which a task holds accumulators at a time.
MAX_OPEN_KEYS = 100_000
# A key's accumulators are first merged in so many groups of tasks, then across the groups.
MERGE_GROUPS = 64


def mergeable_aggregate(df: DataFrame, value: str, keys: Sequence[str], fn: CombineFn,
                        result_type: str = "double", out: str = "result", total: bool = False) -> DataFrame:
    """Apply a user :class:`CombineFn` per key with partial accumulation.

    Each map task folds its rows into one accumulator per key
    (``mapInPandas``); only accumulators are shuffled, and grouped pandas
    functions merge them in two levels and extract the result.  No task ever
    loads all rows of a key, nor all accumulators of a key that every task has,
    and the result does not depend on partitioning as long as ``merge`` is
    associative and commutative.  Without keys there is one row, also for no
    input; ``total`` adds such a row, with null keys, to the rows per key.
    """
    keys = list(keys)
    key_schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.select(*keys).schema.fields)
    acc_schema = key_schema + "_total boolean, _tasks int, _acc binary"
    no_key = [None] * len(keys)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        tasks = TaskContext.get().partitionId() % MERGE_GROUPS

        def rows() -> pd.DataFrame:
            found = [[*k, not keys, tasks, cloudpickle.dumps(acc)] for k, acc in accs.items()]
            if keys and total and accs:
                found.append([*no_key, True, tasks, cloudpickle.dumps(fn.merge(list(accs.values())))])
            return pd.DataFrame(found, columns=[*keys, "_total", "_tasks", "_acc"])

        for pdf in batches:
            if len(accs) >= MAX_OPEN_KEYS:  # a key's accumulators are merged later anyway
                yield rows()
                accs.clear()
            if keys:
                for k, grp in pdf.groupby(keys, dropna=False, sort=False):
                    k = tuple(None if pd.isna(part) else part for part in (k if isinstance(k, tuple) else (k,)))
                    accs[k] = fn.add(accs[k] if k in accs else fn.create(), grp[value])
            elif len(pdf):
                accs[()] = fn.add(accs[()] if () in accs else fn.create(), pdf[value])
        yield rows()

    def merged(pdf: pd.DataFrame) -> Any:
        return fn.merge([cloudpickle.loads(acc) for acc in pdf["_acc"]])

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.iloc[:1].assign(_acc=[cloudpickle.dumps(merged(pdf))])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.iloc[:1][keys].assign(**{out: [fn.extract(merged(pdf))]})

    spark = df.sparkSession
    ship_package(spark)
    partial = df.select(*keys, value).mapInPandas(partials, acc_schema)
    if total or not keys:
        partial = partial.union(spark.createDataFrame([(*no_key, True, 0, cloudpickle.dumps(fn.create()))], acc_schema))
    return (partial.groupBy(*keys, "_total", "_tasks").applyInPandas(merge_group, acc_schema)
            .groupBy(*keys, "_total").applyInPandas(finish, f"{key_schema}`{out}` {result_type}"))
