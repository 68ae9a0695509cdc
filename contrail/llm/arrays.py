"""NumPy helpers for ragged arrays: variable-length groups stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads small integers across all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def group_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = group_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. For large integers, sorting is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = group_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and group lengths."""
    return pa.ListArray.from_arrays(
        pa.array(group_offsets(lengths), pa.int32()), values
    )


class KeyIndex:
    """Index over sorted integer ``keys``. A hash filter rejects most missing keys before the binary search."""

    FLAGS_PER_KEY = 16

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = max(16, (len(keys) * self.FLAGS_PER_KEY).bit_length())
        self._flags = np.zeros(1 << self._bits, bool)
        self._flags[self._slots(keys)] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``queries`` found in ``keys``, and the first position of each in ``keys``."""
        candidates = np.flatnonzero(self._flags.take(self._slots(queries)))
        positions = np.searchsorted(self.keys, queries[candidates])
        found = self.keys.take(positions, mode="clip") == queries[candidates]
        return candidates[found], positions[found]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.astype(np.uint64, copy=False) * GOLDEN_GAMMA
        slots >>= 64 - self._bits
        return slots.view(np.int64)
