"""Linear estimators fitted from sums that Spark aggregates, stored for later use.

Fitting reads the rows once: means and covariances are the only values that
leave the executors, so its cost on the driver does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORED = "features array<string>, weights array<double>, intercept double"


@dataclass(frozen=True)
class LinearEstimator:
    """``intercept`` plus the weighted ``features``; an estimator learned from nothing has no intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float | None

    def estimate(self) -> Column:
        """The estimate from columns named like the features; null for an estimator learned from nothing."""
        total = F.lit(self.intercept).cast("double")
        for feature, weight in zip(self.features, self.weights):
            total = total + F.col(feature) * weight
        return total

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the estimator in a new folder."""
        row = (list(self.features), list(self.weights), self.intercept)
        spark.createDataFrame([row], STORED).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearEstimator:
        """The estimator that :meth:`save` stored at ``path``."""
        row = spark.read.schema(STORED).parquet(path).first()
        return cls(tuple(row.features), tuple(row.weights), row.intercept)


def fit_linear(rows: DataFrame, features: Sequence[str], target: str) -> LinearEstimator:
    """Least-squares estimator of ``target`` from ``features``, over rows without nulls in them.

    Features that never vary, or repeat others, get no weight of their own.  Where
    the values are too large for covariances, every estimate is the target's median.
    """
    columns = [*features, target]
    complete = rows.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    found = complete.agg(
        F.percentile_approx(target, 0.5).alias("median"), *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.covar_pop(columns[i], columns[j]).alias(f"cov_{i}_{j}") for i, j in pairs]).first()
    nothing = (0.0,) * len(features)
    if found["median"] is None:
        return LinearEstimator(tuple(features), nothing, None)
    means = np.array([found[f"mean_{i}"] for i in range(len(columns))], float)
    covariance = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        covariance[i, j] = covariance[j, i] = found[f"cov_{i}_{j}"]
    if not (np.isfinite(covariance).all() and np.isfinite(means).all()):
        return LinearEstimator(tuple(features), nothing, float(found["median"]))
    scale = np.sqrt(np.diag(covariance))[:-1]
    scale[scale == 0] = 1
    inner = covariance[:-1, :-1] / np.outer(scale, scale)
    weights = np.linalg.lstsq(inner, covariance[:-1, -1] / scale, rcond=1e-9)[0] / scale
    return LinearEstimator(tuple(features), tuple(weights.tolist()), float(means[-1] - weights @ means[:-1]))
