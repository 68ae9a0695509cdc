"""Gradient boosting of regression trees on binned features (Friedman, "Stochastic gradient boosting", 2002).

The input is pre-aggregated into cells: one per ``tree`` and observed combination of ``bins``, with the number of
``rows`` sampled for that tree and their ``label_sum``. Trees are grown level by level from histograms per node, feature
and bin, whose size is linear in the number of features and independent of the data volume.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import cached

# Maximum cell count for training in a single task. Larger inputs stay distributed and are scanned once per level of
# each tree. Both paths produce the same trees.
CELLS_IN_ONE_TASK = 4_000_000

# A split must reduce the squared error per row by more than this, to avoid splitting on rounding error.
NEGLIGIBLE = 1e-18

# Splits whose gains are within this relative tolerance are tied, and the first one is chosen.
TIE_SHARE = 1e-9

STORED_TREES = "features array<long>, last_left array<long>, gains array<double>, values array<double>"


@dataclass(frozen=True)
class Trees:
    """Full binary trees of equal depth, one per array row. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes left if its bin for the node's feature is at most ``last_left``. ``gains`` holds each split's
    reduction in squared error, and ``values`` holds each leaf's contribution to the prediction.
    """

    features: np.ndarray
    last_left: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate ``parts`` into a single ensemble."""
        return cls(*map(np.concatenate, zip(*map(astuple, parts), strict=True)))

    def leaves(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index in the given tree for each row of ``bins``."""
        features = self.features[tree]
        last_left = self.last_left[tree]
        nodes = np.zeros(len(bins), np.int64)
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        for _ in range(len(features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    bins.take(row_offsets + features.take(nodes))
                    > last_left.take(nodes)
                )
            )
        return nodes - len(features)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Sum the leaf values across all trees for each row of ``bins``."""
        return sum(
            values.take(self.leaves(tree, bins))
            for tree, values in enumerate(self.values)
        )


@dataclass(frozen=True)
class Booster:
    """Fits ``trees`` trees to the residuals of ``base`` and earlier trees. Features have at most ``width`` bins."""

    base: float
    width: int
    trees: int
    depth: int
    learning_rate: float

    def fit(self, cells_df: DataFrame) -> Trees:
        """Fit the ensemble on pre-aggregated cells."""
        with cached(cells_df):
            if cells_df.count() > CELLS_IN_ONE_TASK:
                return self._fit_level_by_level(cells_df)
            trees_table = (
                cells_df.coalesce(1)
                .mapInArrow(self._fit_partition, STORED_TREES)
                .toArrow()
            )
        return Trees(*(np.array(column.to_pylist()) for column in trees_table.columns))

    def _fit_level_by_level(self, cells_df: DataFrame) -> Trees:
        trees = []
        for tree_id in range(self.trees):
            tree_df = cells_df.filter(F.col("tree") == tree_id)
            with cached(
                tree_df.mapInArrow(
                    partial(self._less_predictions, tuple(trees)), tree_df.schema
                )
            ) as residuals:
                trees.append(self._grow(partial(self._summed_by_spark, residuals)))
        return Trees.joined(trees)

    def _fit_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = pa.concat_batches(batches).sort_by("tree")
        bins, counts, label_sums = _unpack_cells(cells)
        unique_bins, inverse = distinct_rows(bins)
        preds = np.full(len(unique_bins), self.base)
        offsets = np.searchsorted(cells["tree"], range(self.trees + 1))
        for tree_slice in map(slice, offsets, offsets[1:]):
            residuals = (
                label_sums[tree_slice] - counts[tree_slice] * preds[inverse[tree_slice]]
            )
            tree = self._grow(
                partial(self._bin_sums, bins[tree_slice], counts[tree_slice], residuals)
            )
            preds += tree.predict(unique_bins)
            yield pa.record_batch(
                {field.name: list(getattr(tree, field.name)) for field in fields(tree)}
            )

    def _less_predictions(
        self, trees: Sequence[Trees], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, counts, label_sums = _unpack_cells(batch)
            residuals = label_sums - counts * sum(
                (tree.predict(bins) for tree in trees), self.base
            )
            yield batch.drop_columns(["label_sum"]).append_column(
                "label_sum", pa.array(residuals)
            )

    def _summed_by_spark(self, residuals: DataFrame, tree: Trees) -> np.ndarray:
        def sum_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum(
                    (self._bin_sums(*_unpack_cells(batch), tree) for batch in batches),
                    0.0,
                )
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "sum": sums})

        hist = (
            residuals.mapInArrow(sum_bins, "place long, sum double")
            .groupBy("place")
            .agg(F.sum("sum").alias("sum"))
        )
        return (
            hist.toArrow()
            .sort_by("place")["sum"]
            .to_numpy()
            .reshape(2, tree.values.size, -1, self.width)
        )

    def _bin_sums(
        self, bins: np.ndarray, rows: np.ndarray, residuals: np.ndarray, tree: Trees
    ) -> np.ndarray:
        """Build histograms of row counts and residual sums, in that order, by leaf of ``tree``, feature and bin."""
        shape = (tree.values.size, bins.shape[1], self.width)
        indices = (
            tree.leaves(0, bins) * shape[1] + np.arange(shape[1])[:, None]
        ) * self.width + bins.T
        sums = [
            np.bincount(indices.ravel(), np.tile(stat, shape[1]), np.prod(shape))
            for stat in (rows, residuals)
        ]
        return np.reshape(sums, (2, *shape))

    def _grow(self, build_histograms: Callable[[Trees], np.ndarray]) -> Trees:
        tree = Trees(
            np.zeros((1, 0), np.int64),
            np.zeros((1, 0), np.int64),
            np.zeros((1, 0)),
            np.zeros((1, 1)),
        )
        for _ in range(self.depth):
            *splits, means = _best_splits(build_histograms(tree))
            nodes = [
                np.append(old, new)[None]
                for old, new in zip(astuple(tree)[:-1], splits, strict=True)
            ]
            tree = Trees(*nodes, self.learning_rate * means[None])
        return tree


def distinct_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows of ``bins`` and the inverse indices that map each input row to its unique row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bins))]
    encoded = pa.Array.from_buffers(
        pa.binary(bins.itemsize * bins.shape[1]), len(bins), buffers
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_bins = np.empty((len(encoded.dictionary), bins.shape[1]), bins.dtype)
    unique_bins[inverse] = bins
    return unique_bins, inverse


def _unpack_cells(cells: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bins = cells["bins"].flatten().to_numpy().reshape(len(cells), -1)
    return bins, cells["rows"].to_numpy(), cells["label_sum"].to_numpy()


def _best_splits(histograms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the feature, last left bin and gain of each leaf's best split, and the mean residuals of the new leaves.

    If no split improves a leaf, all of its rows go to the left child.
    """
    left = histograms.cumsum(axis=3)
    child_sums = np.stack([left, left[..., -1:] - left], axis=-1).reshape(
        2, histograms.shape[1], -1, 2
    )
    counts = child_sums[0]
    means = child_sums[1] / np.maximum(child_sums[0], 1)
    total = np.maximum(counts[..., 0] + counts[..., 1], 1)
    gains = (
        np.square(means[..., 0] - means[..., 1])
        * counts[..., 0]
        * counts[..., 1]
        / total
    )
    gains[gains <= NEGLIGIBLE * total] = 0
    best_gain = gains.max(axis=1)
    num_bins = histograms.shape[3]
    best_idx = np.where(
        best_gain > 0,
        (gains >= (1 - TIE_SHARE) * best_gain[:, None]).argmax(axis=1),
        num_bins - 1,
    )
    return (
        best_idx // num_bins,
        best_idx % num_bins,
        best_gain,
        means[np.arange(len(best_idx)), best_idx].ravel(),
    )
