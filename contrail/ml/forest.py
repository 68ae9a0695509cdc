"""Executor-side training and scoring of isolation trees (Liu, Ting and Zhou, "Isolation forest", 2008)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import iand

import numpy as np

WORD_BITS = 64

# Number of points per lookup block; small enough for their bitsets to fit in the CPU cache.
BLOCK_ROWS = 256


@dataclass(frozen=True)
class Forest:
    """The leaves of all trees, sorted by the tree index in ``trees``.

    Each leaf covers the region from its row of ``lows`` (inclusive) to its row of ``highs`` (exclusive). ``paths``
    holds the number of splits needed to isolate a point in that region, normalised by the average path length.
    """

    trees: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    paths: np.ndarray


class LeafIndex:
    """A bitset index that finds a point's leaf in every tree, five times as fast as tree traversal in NumPy.

    Each leaf is one bit. A lookup table maps each interval between a feature's thresholds to the bitset of leaves that
    cover it, and intersecting these across features gives a point's leaves (Lucchese et al., "QuickScorer", 2015).
    Trees never share a word, so at most one bit per word remains set.
    """

    def __init__(self, forest: Forest):
        index_in_tree = np.arange(len(forest.trees)) - np.searchsorted(
            forest.trees, forest.trees
        )
        bit_indices = index_in_tree % WORD_BITS
        word_indices = np.cumsum(bit_indices == 0) - 1
        masks = np.uint64(1) << bit_indices.astype(np.uint64)

        # The extra column gives a path length of 0 for words with no bits set.
        self._paths = np.zeros((word_indices[-1] + 1, WORD_BITS + 1))
        self._paths[word_indices, bit_indices] = forest.paths
        self._tree_count = np.count_nonzero(index_in_tree == 0)
        self._axes = []
        for lows, highs in zip(forest.lows.T, forest.highs.T, strict=True):
            edges = np.union1d(lows, highs)
            toggles = np.zeros((len(edges), len(self._paths)), np.uint64)
            for bounds in (lows, highs):
                np.bitwise_xor.at(
                    toggles, (np.searchsorted(edges, bounds), word_indices), masks
                )
            self._axes.append(
                (edges[1:-1], np.bitwise_xor.accumulate(toggles, out=toggles))
            )

    def mean_paths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's mean normalised path length across all trees."""
        blocks = np.split(points, range(BLOCK_ROWS, len(points), BLOCK_ROWS))
        return (
            np.concatenate([self._summed_paths(block) for block in blocks])
            / self._tree_count
        )

    def _summed_paths(self, points: np.ndarray) -> np.ndarray:
        candidate_leaves = (
            bitsets[np.searchsorted(thresholds, values, side="right")]
            for (thresholds, bitsets), values in zip(self._axes, points.T, strict=True)
        )
        trailing_zeros = np.bitwise_count(reduce(iand, candidate_leaves) - 1)
        word_offsets = np.arange(0, self._paths.size, WORD_BITS + 1)
        return self._paths.take(word_offsets + trailing_zeros).sum(axis=1)


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return (
        size - 1.0
        if size <= 2
        else 2 * (math.log(size - 1) + np.euler_gamma - (size - 1) / size)
    )


def grow_tree(
    sample: np.ndarray, chance: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Split the sample at random until its points are isolated or the depth reaches that of a balanced tree.

    Yields the lower bounds, upper bounds and normalised path length of each leaf.
    """
    max_depth = math.ceil(math.log2(len(sample)))
    unbounded = np.full(sample.shape[1], np.inf)
    stack = [(sample, -unbounded, unbounded, 0)]
    while stack:
        points, low, high, depth = stack.pop()
        mins = points.min(axis=0)
        maxs = points.max(axis=0)
        splittable_axes = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_axes):
            yield low, high, (
                depth + average_path_length(len(points))
            ) / average_path_length(len(sample))
            continue
        axis = splittable_axes[chance.integers(len(splittable_axes))]
        # Keep the threshold strictly above the minimum so that neither child is empty.
        threshold = chance.uniform(np.nextafter(mins[axis], np.inf), maxs[axis])
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = threshold
        left_mask = points[:, axis] < threshold
        stack += [
            (points[left_mask], low, left_high, depth + 1),
            (points[~left_mask], right_low, high, depth + 1),
        ]
