"""Turning texts into token ids with a tokenizer file of the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from contrail.llm.arrays import GOLDEN_GAMMA, mix64, group_offsets, concat_ranges
from contrail.llm.words import pack_bytes, utf8_bytes

# How token ids are laid out in binary columns: little-endian, unsigned, 32 bits.
TOKEN_DTYPE = np.dtype("<u4")

END_OF_DOCUMENT = 2

# The ids of several texts end to end, and how many each text has.
Encoded = tuple[np.ndarray, np.ndarray]

# Shows whether a tokenizer gives the same ids for a text and for the chunks that the text is cut into.
_PROBE_TEXT = " It's  two\tlines,\n\n  don't\u00a0 they?\nÉté 2024: 3.14; naïve.\r\nEnd... e\u0301 ΟΔΟΣ.\nΩ 東京 a,b!  "

# How a byte-level vocabulary spells the space that leads a word.
_LEADING_SPACE = "Ġ"

_CHUNKS_PER_CALL = 128


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """The file ``name`` in ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class Encoder:
    """A tokenizer that can be sent to tasks, and that remembers the ids of the words that it has seen.

    Most of a text's words have occurred before, and looking them up is several times quicker than encoding them.
    A tokenizer whose tokens can span words is given whole texts instead.
    """

    def __init__(self, path: str | Path, end_id: int = END_OF_DOCUMENT):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, texts: pa.StringArray) -> Encoded:
        """The ids of all texts end to end, each text's followed by the end id, and how many each text has."""
        ids, lengths = (
            self._by_chunks(texts)
            if self._splits_at_words
            else self._apart(texts.to_pylist())
        )
        return np.insert(ids, group_offsets(lengths)[1:], self._end_id), lengths + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library is not to start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_ChunkCache":
        return _ChunkCache()

    @cached_property
    def _splits_at_words(self) -> bool:
        return np.array_equal(
            self._by_chunks(pa.array([_PROBE_TEXT]))[0], self._apart([_PROBE_TEXT])[0]
        )

    @cached_property
    def _word_edges(self) -> np.ndarray:
        """For each id, whether its token opens a word, and whether it closes one."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        edges = np.zeros((2, max(vocabulary.values()) + 1), bool)
        edges[
            0,
            [
                number
                for token, number in vocabulary.items()
                if token.startswith(_LEADING_SPACE)
            ],
        ] = not suffix
        edges[
            1,
            [
                number
                for token, number in vocabulary.items()
                if suffix and token.endswith(suffix)
            ],
        ] = True
        return edges

    def _by_chunks(self, texts: pa.StringArray) -> Encoded:
        data, text_offsets = utf8_bytes(texts)
        bounds = _chunk_bounds(data, text_offsets)
        chunks = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
        )
        ids, counts = self._cache.encode(chunks, self._new_chunks)
        return ids, np.diff(
            group_offsets(counts)[np.searchsorted(bounds, text_offsets)]
        )

    def _new_chunks(self, chunks: pa.StringArray) -> Encoded:
        is_word = pc.match_substring_regex(chunks, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        encoded = self._in_lines(chunks.filter(is_word).to_pylist()), self._apart(
            chunks.filter(~is_word).to_pylist()
        )
        ids, counts = map(np.concatenate, zip(*encoded, strict=True))
        places = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        return (
            ids[concat_ranges(group_offsets(counts)[places], counts[places])],
            counts[places],
        )

    def _in_lines(self, words: list[str]) -> Encoded:
        """Like ``_apart`` for words with their leading space, which the library encodes quicker as one text."""
        ids, _ = self._apart(
            ["".join(line) for line in batched(words, _CHUNKS_PER_CALL)]
        )
        opens, closes = self._word_edges[:, ids]
        starts = np.flatnonzero(opens | np.roll(closes, 1))
        return (
            (ids, np.diff(starts, append=len(ids)))
            if len(starts) == len(words)
            else self._apart(words)
        )

    def _apart(self, texts: list[str]) -> Encoded:
        encoded = [
            encoding.ids
            for call in batched(texts, _CHUNKS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                call, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE), np.fromiter(
            map(len, encoded), np.int64
        )


class _ChunkCache:
    """The ids of short chunks in a table of fixed size. A chunk's bytes are its key, so a hit is always right."""

    SLOT_BITS = 21
    LONGEST_KEY = 15
    POOL_IDS = 12 << 20

    def __init__(self):
        # Each slot holds the two halves of a key, and the place and number of its ids in the pool.
        self._slots = np.zeros(
            1 << self.SLOT_BITS,
            [("low", "u8"), ("high", "u8"), ("start", "i4"), ("count", "i4")],
        )
        self._pool = np.zeros(self.POOL_IDS, TOKEN_DTYPE)
        self._used = 0

    def encode(
        self, chunks: pa.StringArray, encode_new: Callable[[pa.StringArray], Encoded]
    ) -> Encoded:
        """Encode non-empty ``chunks``, with ``encode_new`` for those that are not in the table."""
        data, bounds = utf8_bytes(chunks)
        if self._used + len(data) > self.POOL_IDS:
            self._slots["high"], self._used = 0, 0
        starts = bounds[:-1].astype(np.int64)
        lengths = np.diff(bounds).astype(np.int64)
        stated_length = np.minimum(lengths, self.LONGEST_KEY + 1).view(np.uint64) << 56
        low = pack_bytes(data, starts, lengths)
        high = (
            pack_bytes(data, starts + 8, np.minimum(lengths, self.LONGEST_KEY) - 8)
            | stated_length
        )
        places = (mix64(low + high * GOLDEN_GAMMA) >> 64 - self.SLOT_BITS).view(
            np.int64
        )
        found = self._slots.take(places)
        missed = np.flatnonzero((found["low"] != low) | (found["high"] != high))
        if len(missed):
            unknown = chunks.take(missed).dictionary_encode()
            ids, counts = encode_new(unknown.dictionary)
            which = unknown.indices.to_numpy()
            found["low"], found["high"] = low, high
            found["start"][missed], found["count"][missed] = (
                self._store(ids) + group_offsets(counts)[which],
                counts[which],
            )
            short = missed[lengths[missed] <= self.LONGEST_KEY]
            self._slots[places[short]] = found[short]
        return (
            self._pool.take(concat_ranges(found["start"], found["count"])),
            found["count"],
        )

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Where UTF-8 texts can be cut without changing their tokens.

    That is before the space that leads a word, between a letter and a comma or full stop, and around a single line
    break. Runs of white space stay whole, because their tokens depend on what follows them.
    """
    # These four bytes lead all white space outside ASCII.
    visible = (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    letter = (data | 0x20) - ord("a") < 26
    line_end = (data[1:] == ord("\n")) & visible[:-1] & (data[:-1] < 0x80)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[:-2] = (data[:-1] == ord(" ")) & visible[1:]
    cuts[text_offsets - 1] = False
    cuts[1:-1] |= line_end | (
        letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    cuts[2:-1] |= line_end[:-1] & visible[2:]
    cuts[text_offsets] = True
    return np.flatnonzero(cuts)
