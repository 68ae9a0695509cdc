"""Euclidean k-means with many starts, which share their passes over the data.

MLlib fits one start at a time and scans the rows in each of its iterations, which makes hundreds of scans for twenty
starts and thousands for an elbow curve. Here every scan takes all starts for all numbers of clusters one step of
Lloyd's algorithm further, until each has settled on the rows, and the one with the least inertia there wins. The starts
are seeded from a weighted sample, which brings them close enough to need few scans.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.ml.features import ROW_KEY
from contrail.ml.points import to_matrix, to_points
from contrail.ml.scaling import Scaling
from contrail.operators.sampling import uniform
from contrail.session import cached

# The expected size, at most, of the sample from which each start's first centres are found.
SEEDING_ROWS = 20_000

# A start is seeded with the best of this many fits to the sample, which cost no scan.
SEEDING_TRIES = 3

# A start has settled when the squared distances that its centres would move add up to less than this.
TOLERANCE = 1e-4

# A squared distance below this is rounding error.
NEGLIGIBLE = 1e-18

SEEDS = "k long, start long, centres array<array<double>>"
TALLY = "fit long, totals array<double>, worst_cost double, worst_point array<double>"


@dataclass(frozen=True)
class Clustering:
    """How points fall to ``centres``.

    ``members`` and ``sums`` count and add up the points nearest to each centre. ``inertia`` is the sum of all squared
    distances, and ``worst_cost`` the greatest of them, which is that of ``worst_point``.
    """

    centres: np.ndarray
    members: np.ndarray
    sums: np.ndarray
    inertia: float
    worst_cost: float
    worst_point: Sequence[float]

    @classmethod
    def of(
        cls, centres: np.ndarray, points: np.ndarray, weights: np.ndarray
    ) -> "Clustering":
        """Give each point to its nearest centre."""
        squares = _squared_distances(centres, points)
        owners = squares.argmin(axis=0)
        costs = squares.min(axis=0)
        members = np.bincount(owners, weights, len(centres))
        sums = np.column_stack(
            [np.bincount(owners, weights * axis, len(centres)) for axis in points.T]
        )
        return cls(
            centres, members, sums, costs @ weights, costs.max(), points[costs.argmax()]
        )

    def next_centres(self) -> np.ndarray:
        """Each centre moved to its members' mean, and one without members to the worst served point."""
        has_members = self.members > 0
        moved = self.centres.copy()
        moved[has_members] = self.sums[has_members] / self.members[has_members, None]
        if self._wastes_a_centre():
            moved[self.members.argmin()] = self.worst_point
        return moved

    def is_settled(self) -> bool:
        """Whether another step would change next to nothing."""
        return (
            not self._wastes_a_centre()
            and np.square(self.next_centres() - self.centres).sum() < TOLERANCE
        )

    def _wastes_a_centre(self) -> bool:
        return self.members.min() == 0 and self.worst_cost > NEGLIGIBLE


# Centres and clusterings by their number of clusters and the number of their start.
Centres = dict[tuple[int, int], np.ndarray]
Clusterings = dict[tuple[int, int], Clustering]


def best_clusterings(
    rows: DataFrame,
    scaling: Scaling,
    sizes: Sequence[int],
    starts: int,
    max_iterations: int,
    seed: int,
) -> dict[int, Clustering]:
    """For each number of clusters in ``sizes``, which ascend, the best of ``starts`` fits to all the rows."""
    features = scaling.features
    with cached(to_points(rows, scaling, ROW_KEY)) as points:
        fits = fit_starts(points, scaling, sizes, starts, max_iterations, seed)
        best = {
            k: _least_inertia([fits[k, start] for start in range(starts)])
            for k in sizes
        }
        for fewer, more in pairwise(sizes):
            # More clusters can always do as well as fewer, by starting from their centres.
            if best[more].inertia > best[fewer].inertia:
                extended = {
                    (more, starts): np.resize(
                        best[fewer].centres, (more, len(features))
                    )
                }
                (best[more],) = _lloyd(
                    partial(_assign_rows, points, features), extended, max_iterations
                ).values()
    return best


def fit_starts(
    points: DataFrame,
    scaling: Scaling,
    sizes: Sequence[int],
    starts: int,
    max_iterations: int,
    seed: int,
) -> Clusterings:
    """Every start for every number of clusters, settled on all the standardised ``points``."""
    seeds = _init_centres(
        _sample_coreset(points, scaling, seed),
        scaling.features,
        sizes,
        starts,
        max_iterations,
        seed,
    )
    return _lloyd(
        partial(_assign_rows, points, scaling.features), seeds, max_iterations
    )


def _least_inertia(fits: Sequence[Clustering]) -> Clustering:
    """Of starts that differ only by rounding the first is taken, so that the choice does not depend on the layout."""
    least = min(fit.inertia for fit in fits)
    return next(fit for fit in fits if math.isclose(fit.inertia, least))


def _lloyd(
    assign: Callable[[Centres], Clusterings], moving: Centres, max_iterations: int
) -> Clusterings:
    """Lloyd's algorithm: assign the points and move the centres, until each set of centres has settled."""
    latest = {}
    for _ in range(max_iterations):
        latest |= assign(moving)
        moving = {
            key: latest[key].next_centres()
            for key in moving
            if not latest[key].is_settled()
        }
        if not moving:
            break
    return latest


def _sample_coreset(points: DataFrame, scaling: Scaling, seed: int) -> DataFrame:
    """A lightweight coreset (Bachem and others, 2018): far points are likelier to be drawn, and weigh less for it."""
    remoteness = sum(F.col(name) * F.col(name) for name in scaling.features) / len(
        scaling.features
    )
    chance = F.least(
        SEEDING_ROWS / scaling.row_count * (1 + remoteness) / 2, F.lit(1.0)
    )
    return points.filter(uniform("seeding", seed, ROW_KEY) < chance).withColumn(
        "weight", 1 / chance
    )


def _init_centres(
    drawn: DataFrame,
    features: Sequence[str],
    sizes: Sequence[int],
    starts: int,
    max_iterations: int,
    seed: int,
) -> Centres:
    """The first centres of every start, each found in a task on its own copy of the sample."""

    def seed_start(key: tuple, copy: pa.Table) -> pa.Table:
        # The order in which points arrive must not decide which of them are drawn.
        start = key[0].as_py()
        ordered = copy.sort_by(ROW_KEY)
        matrix = to_matrix(ordered, features)
        weights = ordered["weight"].to_numpy()

        def assign(moving: Centres) -> Clusterings:
            return {
                fit: Clustering.of(centres, matrix, weights)
                for fit, centres in moving.items()
            }

        chance = np.random.default_rng([seed, start])
        tries = range(SEEDING_TRIES)
        spread = {
            (k, attempt): _kmeans_plus_plus(matrix, weights, k, chance)
            for k in sizes
            for attempt in tries
        }
        fits = _lloyd(assign, spread, max_iterations)
        centres = [
            _least_inertia([fits[k, attempt] for attempt in tries]).centres.tolist()
            for k in sizes
        ]
        return pa.table(
            {"k": list(sizes), "start": [start] * len(sizes), "centres": centres}
        )

    copies = drawn.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1)))
    )
    seeds = (
        copies.repartition(starts, "start")
        .groupBy("start")
        .applyInArrow(seed_start, SEEDS)
    )
    return {
        (k, start): np.array(centres) for k, start, centres in sorted(seeds.collect())
    }


def _assign_rows(
    points: DataFrame, features: Sequence[str], moving: Centres
) -> Clusterings:
    """One scan that assigns all the points to each set of centres. Only a few totals for each set are shuffled."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch, features)
            fits = [
                Clustering.of(centres, matrix, np.ones(len(matrix)))
                for centres in moving.values()
            ]
            yield pa.record_batch(
                {
                    "fit": np.arange(len(fits)),
                    "totals": [
                        np.concatenate([[fit.inertia], fit.members, fit.sums.ravel()])
                        for fit in fits
                    ],
                    "worst_cost": [fit.worst_cost for fit in fits],
                    "worst_point": [fit.worst_point for fit in fits],
                }
            )

    entries = points.mapInArrow(tally, TALLY).select(
        "*", F.posexplode("totals").alias("place", "total")
    )
    worst = F.max(
        F.when(F.col("place") == 0, F.struct("worst_cost", "worst_point"))
    ).alias("worst")
    summed = sorted(
        entries.groupBy("fit", "place")
        .agg(F.sum("total").alias("total"), worst)
        .collect()
    )
    clusterings = {}
    for (key, centres), (_, group) in zip(
        moving.items(), groupby(summed, itemgetter(0)), strict=True
    ):
        first, *others = group
        members, sums = np.split(
            np.array([row.total for row in others]), [len(centres)]
        )
        clusterings[key] = Clustering(
            centres, members, sums.reshape(centres.shape), first.total, *first.worst
        )
    return clusterings


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, chance: np.random.Generator
) -> np.ndarray:
    """Greedy k-means++ (Arthur and Vassilvitskii, 2007): each centre is the best of a few far from the earlier ones."""
    centres = chance.choice(points, size=1, p=weights / weights.sum())
    while len(centres) < k:
        gaps = _squared_distances(centres, points).min(axis=0) + NEGLIGIBLE
        candidates = chance.choice(points, size=3, p=gaps * weights / (gaps @ weights))
        remaining = np.minimum(gaps, _squared_distances(candidates, points)) @ weights
        centres = np.vstack([centres, candidates[remaining.argmin()]])
    return centres


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The squared distance from each centre, by row, to each point, by column."""
    return sum(
        np.square(axis - coordinates[:, None])
        for axis, coordinates in zip(points.T, centres.T, strict=True)
    )
