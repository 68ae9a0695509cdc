"""Feature standardisation to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation over ``row_count`` rows. Constant features scale to 0.

    Unlike MLlib's scaler, it divides by n and looks up features by name rather than by vector position.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the scaling statistics in a single scan. ``features`` must have no nulls in ``df``."""
        return cls(list(features), *df.agg(*cls.measures(features)).first())

    @staticmethod
    def measures(features: Sequence[str]) -> list[Column]:
        """Return expressions for the means, standard deviations and row count, for use in a larger aggregation."""
        means = [F.coalesce(F.avg(name), F.lit(0.0)) for name in features]
        # Rounding can give a constant feature a tiny standard deviation, so detect constants by comparing min and max.
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in features
        ]
        return [F.array(means), F.array(stddevs), F.count(features[0])]

    def columns(self) -> list[Column]:
        """Return the standardised feature columns, aliased to their original names."""
        return [
            (
                (F.col(name) - mean) / stddev if stddev else F.col(name) * F.lit(0.0)
            ).alias(name)
            for name, mean, stddev in zip(
                self.features, self.means, self.deviations, strict=True
            )
        ]

    def squared_distance(self, point: Sequence[float | Column]) -> Column:
        """Return each row's squared Euclidean distance from a standardised ``point``."""
        diffs = [
            feature - coordinate
            for feature, coordinate in zip(self.columns(), point, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    def standardise(self, points: np.ndarray) -> np.ndarray:
        """Standardise points given in their original units."""
        return (points - self.means) / [stddev or np.inf for stddev in self.deviations]

    def restore(self, points: np.ndarray) -> np.ndarray:
        """Convert standardised points back to their original units."""
        return points * self.deviations + self.means
