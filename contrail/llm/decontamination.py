"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between an item and a long document even if the document contains
the whole item. Items are therefore partitioned by size (Zhu et al., 2016), and each partition is probed with document
windows no longer than its upper size bound. Within a partition, a given containment implies a minimum hash collision
probability, which determines how many hash functions must match. Candidates are verified against the exact shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from contrail.llm.arrays import (
    KeyIndex,
    distinct,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
    slices_by_size,
)
from contrail.llm.batches import apply_text_udf, broadcast_model
from contrail.llm.expressions import sanitized_text
from contrail.llm.words import Words, hash_word_ngrams, split_terms
from contrail.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

HASH_FUNCTIONS = 96
MIN_WINDOW_SIZE = 4

# Maximum false negative probability for a pair whose containment is right at the threshold.
MISS_PROBABILITY = 1e-7

# A benchmark whose estimated index size exceeds this limit is searched in multiple blocks.
MAX_INDEX_BYTES = 128 << 20

_INDEX_BYTES_PER_ITEM = 48 * HASH_FUNCTIONS
_INDEX_BYTES_PER_TEXT_BYTE = 5
_HITS_PER_BATCH = 1 << 20

# Odd multipliers, each defining a different permutation of the 32-bit shingle hashes.
_MULTIPLIERS = (
    mix64(np.arange(1, HASH_FUNCTIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

MATCHES = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "shared_shingles": pa.int64(),
            "item_shingles": pa.int64(),
            "containment": pa.float64(),
        }
    )
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the ``(doc_id, item_id)`` pairs where the document contains at least ``threshold`` of the item's shingles.

    Each row also has ``shared_shingles``, ``item_shingles`` and their ratio, ``containment``. Matching ignores case and
    punctuation, and shingles may occur anywhere in the document. An item shorter than one shingle must occur in full.
    Empty and null texts never match, on either side. Duplicate documents produce duplicate matches, while items are
    deduplicated. Null IDs are preserved, an empty input produces no rows, and other columns are ignored. The documents
    are not shuffled.
    """
    first_column, *other_columns = _match_columns(
        items, threshold, shingle_words, max_index_bytes
    )
    doc_matches = docs.select("doc_id", first_column.alias("matches"))
    for match_column in other_columns:
        doc_matches = doc_matches.union(docs.select("doc_id", match_column))
    return doc_matches.select("doc_id", F.inline("matches"))


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would match, preserving all columns."""
    *other_columns, last_column = _match_columns(
        items, threshold, shingle_words, max_index_bytes
    )
    for match_column in other_columns:
        # Materialize the filtered rows so that a task holds only one block's index at a time.
        docs = materialize(docs.where(F.size(match_column) == 0), "decontaminated")
    return docs.where(F.size(last_column) == 0)


def _match_columns(
    items: DataFrame, threshold: float, shingle_words: int, max_index_bytes: int
) -> Iterator[Column]:
    """Yield one column per block of ``items``, listing each document's matches in that block."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a share above 0 and up to 1.")
    unique_items = items.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    estimated_bytes = (
        F.octet_length("text").cast("long") * _INDEX_BYTES_PER_TEXT_BYTE
        + _INDEX_BYTES_PER_ITEM
    )
    num_blocks = math.ceil(
        (unique_items.agg(F.sum(estimated_bytes)).first()[0] or 1) / max_index_bytes
    )
    for block in range(num_blocks):
        block_items = unique_items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        words = split_terms(block_items["text"].combine_chunks().cast(pa.string()))
        index = ItemIndex(
            block_items["item_id"].to_pylist(), words, threshold, shingle_words
        )
        yield apply_text_udf(
            ItemIndex.matches,
            broadcast_model(items.sparkSession, index),
            from_arrow_type(MATCHES),
        )


class ItemIndex:
    """MinHash index of benchmark items, partitioned by shingle width and shingle count."""

    def __init__(
        self,
        item_ids: list[int | None],
        words: Words,
        threshold: float,
        shingle_words: int,
    ):
        self._item_ids = item_ids
        self._words = words
        self._threshold = threshold
        self._widths = np.minimum(words.counts, shingle_words)
        self._partitions = {
            width: list(self._partitioned(width))
            for width in distinct(self._widths[self._widths > 0]).tolist()
        }

    def candidates(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) pairs with enough MinHash matches between the item and the text's windows."""
        for width, partitions in self._partitions.items():
            window = partitions[0].window
            signatures, owners = window_signatures(
                *hash_word_ngrams(words.hashes, words.owners, range(width)), window
            )
            for partition in partitions:
                while window < partition.window:
                    (signatures, owners), window = (
                        _merge_adjacent_windows(signatures, owners),
                        2 * window,
                    )
                yield from partition.probe(signatures, owners)

    def matches(self, texts: pa.StringArray) -> pa.Array:
        """Return each text's candidate items whose exact containment meets the threshold."""
        words = split_terms(texts)
        results = [[] for _ in range(len(texts))]
        pairs = sorted(
            (text_idx, self._widths[item_idx], item_idx)
            for text_idx, item_idx in self.candidates(words)
        )
        for (text_idx, width), group in groupby(pairs, itemgetter(0, 1)):
            text_shingles = _shingles(words, text_idx, width)
            for _, _, item_idx in group:
                item_shingles = _shingles(self._words, item_idx, width)
                overlap = len(item_shingles & text_shingles)
                if overlap / len(item_shingles) >= self._threshold:
                    results[text_idx].append(
                        (
                            self._item_ids[item_idx],
                            overlap,
                            len(item_shingles),
                            overlap / len(item_shingles),
                        )
                    )
        return pa.array(results, MATCHES)

    def _partitioned(self, width: int) -> Iterator["_Partition"]:
        hashes, owners = hash_word_ngrams(
            self._words.hashes, self._words.owners, range(width)
        )
        shingles = distinct(
            (owners << 32 | hashes.astype(np.uint32))[self._widths[owners] == width]
        )
        items, sizes = np.unique(shingles >> 32, return_counts=True)
        bounds = np.maximum(
            1 << np.ceil(np.log2(sizes)).astype(np.int64), MIN_WINDOW_SIZE
        )
        for window in distinct(bounds).tolist():
            partition_shingles = shingles[np.repeat(bounds == window, sizes)]
            keys = _keys(
                window_signatures(partition_shingles, partition_shingles >> 32, window)[
                    0
                ]
            )
            order = np.argsort(keys)
            min_hits = [
                min_signature_matches(size, window, self._threshold)
                for size in sizes[bounds == window].tolist()
            ]
            yield _Partition(
                window,
                items[bounds == window],
                np.array(min_hits),
                keys[order],
                order % len(min_hits),
            )


@dataclass(frozen=True)
class _Partition:
    """Index of ``items`` with up to ``window`` shingles. ``members`` maps the sorted ``keys`` to their items."""

    window: int
    items: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    members: np.ndarray

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.keys)

    def probe(
        self, signatures: np.ndarray, owners: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (text index, item index) pairs. ``owners`` holds the text index of each window signature."""
        query_indices, positions = self._index.find(_keys(signatures))
        hits = distinct(
            owners[query_indices % max(len(owners), 1)] * len(self.keys) + positions
        )
        text_indices, positions = np.divmod(hits, len(self.keys))
        fanout = np.searchsorted(self.keys, self.keys[positions], "right") - positions
        # A phrase shared by many items fans out to many pairs, so count them in small batches of texts.
        for text_slice in slices_by_size(
            np.bincount(text_indices, fanout).astype(np.int64), _HITS_PER_BATCH
        ):
            batch = slice(
                *np.searchsorted(text_indices, [text_slice.start, text_slice.stop])
            )
            members = self.members[concat_ranges(positions[batch], fanout[batch])]
            pairs, counts = np.unique(
                np.repeat(text_indices[batch], fanout[batch]) << 32 | members,
                return_counts=True,
            )
            candidates = pairs[counts >= self.needed[pairs & 0xFFFFFFFF]]
            yield from zip(
                (candidates >> 32).tolist(),
                self.items[candidates & 0xFFFFFFFF].tolist(),
                strict=True,
            )


def min_signature_matches(size: int, window: int, threshold: float) -> int:
    """Return how many hash matches can be required while keeping the false negative rate within ``MISS_PROBABILITY``.

    A hash function matches if a shared shingle has the minimum hash in the union of the item and that shingle's window,
    which has fewer than ``size + window`` shingles. This holds wherever the shared shingles occur. At least one match
    is always required, which reduces recall only at thresholds below 0.5.
    """
    match_prob = max(1, threshold * size) / (size + window - 1)
    pmf = (
        math.comb(HASH_FUNCTIONS, count)
        * match_prob**count
        * (1 - match_prob) ** (HASH_FUNCTIONS - count)
        for count in range(HASH_FUNCTIONS + 1)
    )
    return max(
        1,
        next(
            count for count, cdf in enumerate(accumulate(pmf)) if cdf > MISS_PROBABILITY
        ),
    )


def window_signatures(
    hashes: np.ndarray, owners: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's hashes into windows. Return ``signatures[function, window]`` and each window's text index."""
    sizes = np.bincount(owners)
    offsets = group_offsets(sizes)
    window_counts = -(-sizes // window)
    window_owners = group_indices(window_counts)
    starts = offsets[window_owners] + window * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    # Pad each text's last window by repeating its last hash.
    padded = hashes.astype(np.uint32)[
        np.minimum(starts + np.arange(window)[:, None], offsets[window_owners + 1] - 1)
    ]
    return (
        np.stack([(padded * multiplier).min(axis=0) for multiplier in _MULTIPLIERS]),
        window_owners,
    )


def _merge_adjacent_windows(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the signatures of adjacent windows within each text, doubling the window size."""
    offsets = group_offsets(np.bincount(owners))
    left = np.flatnonzero((np.arange(len(owners)) - offsets[owners]) % 2 == 0)
    right = np.minimum(left + 1, offsets[owners[left] + 1] - 1)
    return (
        np.minimum(signatures.take(left, axis=1), signatures.take(right, axis=1)),
        owners[left],
    )


def _keys(signatures: np.ndarray) -> np.ndarray:
    return (
        np.arange(HASH_FUNCTIONS, dtype=np.uint64)[:, None] << 32 | signatures
    ).ravel()


def _shingles(words: Words, text_idx: int, width: int) -> set[tuple[str, ...]]:
    tokens = words.values[
        words.offsets[text_idx] : words.offsets[text_idx + 1]
    ].to_pylist()
    return set(zip(*(tokens[shift:] for shift in range(width)), strict=False))
