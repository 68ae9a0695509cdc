"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from contrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
)

# Masks for the first 0 to 8 bytes of a little-endian 64-bit integer.
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SYMBOLS = r"[^\pL\pN\pM\x00-\x7f]"


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, and the word count per text."""

    values: pa.StringArray
    counts: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's words, followed by the end offset of the last text."""
        return group_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return group_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.values)

    def only(self, mask: np.ndarray) -> "Words":
        """Return the words where ``mask`` is true."""
        dropped_counts = np.diff(np.searchsorted(np.flatnonzero(~mask), self.offsets))
        return (
            Words(self.values.filter(mask), self.counts - dropped_counts)
            if dropped_counts.any()
            else self
        )


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Words(
        word_lists.flatten(),
        pc.list_value_length(word_lists).to_numpy().astype(np.int64),
    )
    return words.only(pc.binary_length(words.values).to_numpy() > 0)


def split_terms(texts: pa.StringArray) -> Words:
    """Split texts into lowercase runs of letters, digits and combining marks, discarding punctuation."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOLS, " ")
    )
    normalized = data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES)
    return split_words(
        pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
        )
    )


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their byte offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack ``lengths`` bytes (at most eight) from each offset in ``starts`` into a 64-bit integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[np.minimum(starts, len(data))] & _LEADING_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each string."""
    data, offsets = utf8_bytes(strings)
    starts = offsets[:-1].astype(np.int64)
    lengths = np.diff(offsets).astype(np.int64)
    hashes = mix64(
        pack_bytes(data, starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_indices = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_indices] - 1) // 8
    string_indices = np.repeat(long_indices, num_tail_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(num_tail_blocks), num_tail_blocks)
    tail_blocks = pack_bytes(
        data,
        starts[string_indices] + block_offsets,
        lengths[string_indices] - block_offsets,
    )
    np.add.at(
        hashes,
        string_indices,
        mix64(tail_blocks - block_offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes


def hash_word_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, pattern: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that does not cross a text boundary.

    ``pattern`` lists an n-gram's relative positions: (0, 1) gives bigrams, and (0, 2) skip-grams with a gap of one.
    """
    count = max(0, len(hashes) - pattern[-1])
    combined = np.zeros(count, np.uint64)
    for position in pattern:
        combined += hashes[position : position + count]
        combined += np.uint64(position)
        combined *= GOLDEN_GAMMA
    is_same_text = text_indices[:count] == text_indices[pattern[-1] :]
    return mix64(combined[is_same_text]), text_indices[:count][is_same_text]
