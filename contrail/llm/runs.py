"""Exact token n-gram counts over a corpus.

An n-gram is serialized as its tokens' symbols joined by spaces, and is always counted and matched on that string.
Hashes are only used to partition n-grams, locate candidates and prune n-grams that are definitely not in a table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, islice, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import GOLDEN_GAMMA, to_list_array, concat_ranges
from contrail.llm.batches import broadcast_model, text_slices
from contrail.llm.words import Words, hash_strings, split_words, utf8_bytes

# Words are never empty, so this is a safe end-of-text sentinel. As a context, it marks the start of a text.
END_TOKEN = ""

COUNT_SLICE_BYTES = 2 << 20

# N-gram counts are aggregated in buckets. The bucket count scales with the corpus to keep bucket size stable.
TOKENS_PER_BUCKET = 250_000
MIN_BUCKETS = 256

# A saturated Bloom filter has more false positives, which costs time but does not affect results.
NGRAMS_PER_BLOOM_BLOCK = 4
MAX_BLOOM_BLOCKS = 1 << 22

_LITERAL_PREFIX = "!"
_DIGITS = [chr(code) for code in range(ord(_LITERAL_PREFIX) + 1, 127)]


def tokenize(texts: pa.StringArray) -> Words:
    """Split each text into ASCII-lowercased words and append ``END_TOKEN``."""
    words = split_words(pc.ascii_lower(texts))
    indices = concat_ranges(words.offsets[:-1], words.counts + 1)
    indices[np.cumsum(words.counts + 1) - 1] = len(words.values)
    return Words(
        pa.concat_arrays([words.values, pa.array([END_TOKEN])]).take(indices),
        words.counts + 1,
    )


class StringIndex:
    """A string hash index that verifies matches byte for byte. Unlike ``index_in``, it builds its hash table once."""

    def __init__(self, strings: pa.StringArray):
        hashes = pd.Index(hash_strings(strings))
        is_collision = hashes.duplicated()
        self._strings = strings
        self._hashes = hashes[~is_collision]
        self._places = np.flatnonzero(~is_collision)
        self._colliding = np.flatnonzero(is_collision)

    def places(self, keys: pa.StringArray) -> np.ndarray:
        """Return the position of each key in the indexed strings, or -1 if it is missing."""
        indices = self._hashes.get_indexer(hash_strings(keys))
        hits = np.flatnonzero(indices >= 0)
        indices[hits] = self._places[indices[hits]]
        is_mismatch = pc.not_equal(keys.take(hits), self._strings.take(indices[hits]))
        mismatches = hits[is_mismatch.to_numpy(zero_copy_only=False)]
        collision_indices = pc.index_in(
            keys.take(mismatches), self._strings.take(self._colliding)
        )
        indices[mismatches] = (
            pc.take(self._colliding, collision_indices).fill_null(-1).to_numpy()
        )
        return indices


@dataclass(frozen=True)
class SymbolTable:
    """Maps each token to a unique symbol: a short code for ``common`` tokens, and a prefixed literal for the rest."""

    common: pa.StringArray

    @cached_property
    def _codes(self) -> pa.StringArray:
        codes = chain.from_iterable(
            product(_DIGITS, repeat=length) for length in count(1)
        )
        return pa.array(
            ["".join(code) for code in islice(codes, len(self.common))], pa.string()
        )

    @cached_property
    def _index(self) -> StringIndex:
        return StringIndex(self.common)

    def of(self, tokens: pa.StringArray) -> pa.StringArray:
        """Return the symbol for each token."""
        indices = self._index.places(tokens)
        oov_positions = np.flatnonzero(indices < 0)
        indices[oov_positions] = len(self._codes) + np.arange(len(oov_positions))
        literals = pc.binary_replace_slice(
            tokens.take(oov_positions), 0, 0, _LITERAL_PREFIX
        )
        return pa.concat_arrays([self._codes, literals]).take(indices)


class TextNgrams:
    """The n-grams in a batch of texts, each indexed by the position of its last token in the flattened ``tokens``."""

    def __init__(self, texts: pa.StringArray, symbols: SymbolTable):
        self.tokens = tokenize(texts)
        encoded = self.tokens.values.dictionary_encode()
        self._symbols = symbols.of(encoded.dictionary)
        self._numbers = encoded.indices.to_numpy()
        self._hashes = [hash_strings(self._symbols).take(self._numbers)]
        self.preceding = concat_ranges(
            np.ones_like(self.tokens.counts), self.tokens.counts
        )

    def places(self, symbol_index: StringIndex) -> np.ndarray:
        """Return the position of each token in ``symbol_index``, or -1 if it is missing."""
        return symbol_index.places(self._symbols).take(self._numbers)

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of positions where an n-gram of ``length`` ends. The start of a text counts as a token."""
        return self.preceding >= length - 1

    def hashes(self, length: int) -> np.ndarray:
        """Return the ``hash_ngrams`` hash of the n-gram of ``length`` at each position. Valid only where one fits."""
        while len(self._hashes) < length:
            # Every text ends with END_TOKEN, so after the roll it also precedes the first token of every text.
            next_hashes = np.roll(self._hashes[-1], 1)
            next_hashes *= GOLDEN_GAMMA
            next_hashes += self._hashes[0]
            self._hashes.append(next_hashes)
        return self._hashes[length - 1]

    def written(self, length: int, ends: np.ndarray) -> pa.StringArray:
        """Serialize the n-grams of ``length`` that end at the positions in ``ends``."""
        symbol_ids = np.stack(
            [self._numbers.take(ends - lag) for lag in reversed(range(length))], axis=1
        )
        symbol_ids[:, 1:] += len(self._symbols)
        data, offsets = utf8_bytes(self._bare_and_spaced.take(symbol_ids.ravel()))
        return pa.StringArray.from_buffers(
            len(ends), pa.py_buffer(offsets[::length].copy()), pa.py_buffer(data)
        )

    @cached_property
    def _bare_and_spaced(self) -> pa.StringArray:
        return pa.concat_arrays(
            [self._symbols, pc.binary_replace_slice(self._symbols, 0, 0, " ")]
        )


def hash_ngrams(ngrams: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    symbols = split_words(ngrams)
    return hash_suffixes(symbols, symbols.counts)


def hash_suffixes(symbols: Words, lengths: np.ndarray) -> np.ndarray:
    """Hash the last ``lengths`` symbols of each n-gram, consistently with ``hash_ngrams``."""
    exponents = -concat_ranges(1 - symbols.counts, symbols.counts)
    weights = GOLDEN_GAMMA ** exponents.astype(np.uint64) * (
        exponents < np.repeat(lengths, symbols.counts)
    )
    return np.add.reduceat(symbols.hashes * weights, symbols.offsets[:-1])


def drop_first_token(ngrams: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return each multi-token n-gram without its first token, along with the indices of those n-grams."""
    parts = pc.split_pattern(ngrams, " ", max_splits=1)
    offsets = parts.offsets.to_numpy()
    multi_token_indices = np.flatnonzero(np.diff(offsets) > 1)
    return parts.values.take(offsets[multi_token_indices] + 1), multi_token_indices


def suffix_indices(ngrams: pa.StringArray, index: StringIndex) -> np.ndarray:
    """Return the position in ``index`` of each n-gram without its first token, or -1 if it is missing."""
    indices, (suffixes, multi_token_indices) = np.full(
        len(ngrams), -1
    ), drop_first_token(ngrams)
    indices[multi_token_indices] = index.places(suffixes)
    return indices


def sum_over_suffixes(terms: np.ndarray, suffix_links: np.ndarray) -> np.ndarray:
    """Sum each n-gram's column of ``terms`` with those of all its suffixes. Appends a zero column for index -1."""
    terms = np.pad(terms, [(0, 0), (0, 1)])
    suffix_links = np.append(suffix_links, -1)
    totals, indices = terms.copy(), suffix_links
    while indices.max() >= 0:
        totals += terms.take(indices, axis=1)
        indices = suffix_links.take(indices)
    return totals


@dataclass(frozen=True)
class Sieve:
    """A size-bounded Bloom filter over a table's n-grams. It has occasional false positives but no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, ngrams_df: DataFrame) -> "Sieve":
        """Build a Bloom filter from the ``run`` column."""
        blocks = np.zeros(
            min(ngrams_df.count() // NGRAMS_PER_BLOOM_BLOCK + 1, MAX_BLOOM_BLOCKS),
            np.int64,
        )
        num_blocks = len(blocks)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (ngrams,) in text_slices(batches):
                yield pa.record_batch(
                    [*_bloom_blocks_and_masks(hash_ngrams(ngrams), num_blocks)],
                    ["cell", "bits"],
                )

        masks_df = ngrams_df.select("run").mapInArrow(
            compute_masks, "cell long, bits long"
        )
        block_masks = (
            masks_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes whose n-grams might be in the table."""
        block_indices, masks = _bloom_blocks_and_masks(hashes, len(self.cells))
        return (self.cells.take(block_indices) & masks) == masks


def frequent_ngrams(
    texts: DataFrame,
    symbols: SymbolTable,
    prev_level_df: DataFrame,
    length: int,
    min_count: int,
    total_tokens: int,
) -> DataFrame:
    """Return each n-gram (``run``) of ``length`` that occurs at least ``min_count`` times, with its ``count``.

    Uses Apriori pruning: an n-gram can only be frequent if its prefix and suffix are both among the frequent
    (n-1)-grams in ``prev_level_df``.
    """
    broadcast = broadcast_model(texts.sparkSession, (symbols, Sieve.of(prev_level_df)))
    num_buckets = max(MIN_BUCKETS, math.ceil(total_tokens / TOKENS_PER_BUCKET))

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (text_slice,) in text_slices(batches, COUNT_SLICE_BYTES):
            yield _count_candidates(text_slice, *broadcast.value, length, num_buckets)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        ngrams = pc.list_flatten(pc.split_pattern(bucket["runs"], "\n"))
        counts = pc.list_flatten(bucket["counts"])
        sums = (
            pa.table({"run": ngrams, "count": counts})
            .group_by("run", use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = pa.table({"run": sums["run"], "count": sums["count_sum"]})
        return totals.filter(pc.greater_equal(totals["count"], min_count))

    partial_counts_df = texts.mapInArrow(
        count_slices, "bucket int, runs string, counts array<int>"
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, "run string, count long"
    )


def _count_candidates(
    texts: pa.StringArray,
    symbols: SymbolTable,
    bloom: Sieve,
    length: int,
    num_buckets: int,
) -> pa.RecordBatch:
    """Count the n-grams that could be frequent. Emits one row per bucket, not per n-gram, to reduce shuffle size."""
    text_ngrams = TextNgrams(texts, symbols)
    maybe_frequent = bloom.passes(text_ngrams.hashes(length - 1))
    ends = np.flatnonzero(
        text_ngrams.fits(length) & maybe_frequent & np.roll(maybe_frequent, 1)
    )
    encoded = text_ngrams.written(length, ends).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    bucket_ids = np.empty(len(encoded.dictionary), np.int32)
    bucket_ids[ngram_ids] = (text_ngrams.hashes(length)[ends] >> 32) % num_buckets
    order, (nonempty_buckets, sizes) = np.argsort(bucket_ids), np.unique(
        bucket_ids, return_counts=True
    )
    ngrams = pc.binary_join(to_list_array(encoded.dictionary.take(order), sizes), "\n")
    counts = to_list_array(pa.array(np.bincount(ngram_ids)[order], pa.int32()), sizes)
    return pa.record_batch(
        {"bucket": nonempty_buckets, "runs": ngrams, "counts": counts}
    )


def _bloom_blocks_and_masks(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    one = np.uint64(1)
    masks = (
        one << (hashes >> 14 & 63)
        | one << (hashes >> 20 & 63)
        | one << (hashes >> 26 & 63)
    )
    return ((hashes >> 32) * num_blocks >> 32).view(np.int64), masks.view(np.int64)
