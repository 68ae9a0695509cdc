"""Packing documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from contrail.llm.arrays import group_offsets
from contrail.llm.batches import broadcast_model, text_slices, select_text_and_id
from contrail.llm.tokens import TOKEN_DTYPE, Encoder

CAPACITY = 4096

# To bound memory, a task flushes its partially filled windows once it has this many.
MAX_OPEN_WINDOWS = 4096

_SEQUENCES_PER_BATCH = 128

PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
SEQUENCE_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "token_ids": pa.binary(), "pieces": pa.list_(PIECE_TYPE)}
)


class Piece(NamedTuple):
    """A contiguous chunk of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class Packer:
    """An online bin packer that balances the number of open windows across fill levels.

    Keeping a few windows at many levels means a piece of almost any length is likely to fill one exactly.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open_windows = 0
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` tokens minimizes the sum of squared window counts.

        Ties go to the fullest level. Level 0 means opening a new window.
        """
        source_counts = self.levels[: self.capacity - length + 1]
        target_counts = self.levels[length:]
        cost_delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts) + 2,
            np.iinfo(np.int64).max,
        )
        # Empty and full windows do not count toward the cost.
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any windows it completes. It is split only if it is longer than a window."""
        while len(piece.ids) > self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        # Copy the ids so an open window does not keep the whole batch's token buffer in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        if level + len(piece.ids) == self.capacity:
            yield window
        else:
            self._put(level + len(piece.ids), window)

    def close(self, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With ``fill_gaps``, first split the emptiest to fill the largest remaining gaps."""
        fill_levels = np.repeat(np.arange(self.capacity + 1), self.levels).tolist()
        num_to_split = (
            (len(fill_levels) * self.capacity - sum(fill_levels)) // self.capacity
            if fill_gaps
            else 0
        )
        pending_pieces = [
            piece for level in fill_levels[:num_to_split] for piece in self._take(level)
        ]
        for level in fill_levels[num_to_split:]:
            window = self._take(level)
            gap = self.capacity - level
            while pending_pieces and gap:
                head, remainder = pending_pieces.pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending_pieces.append(remainder)
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        self.levels[level] += 1
        self.open_windows += 1
        self._windows[level].append(window)


def pack(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    pad_id: int = 0,
    fill_gaps: bool = True,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens, without a shuffle.

    Each sequence has a unique ``sequence_id``, ``n_tokens`` non-padding tokens, ``token_ids`` as 32-bit little-endian
    binary, and the document ``pieces`` it contains. It is padded to ``capacity`` unless its length is a power of two.

    Each partition is sorted by ``doc_id`` and text and packed independently, so task retries produce the same
    sequences. With ``fill_gaps``, the windows still open at the end have less than one window of padding in total;
    without it, documents that fit in a window are never split.

    Every row is treated as a document, including duplicates and rows with a null id. An empty or null text has only
    the end token, and a long text fills whole windows first. Empty input returns no sequences. Other columns are
    ignored.
    """
    encoder_broadcast = broadcast_model(docs.sparkSession, encoder)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for texts, doc_ids in text_slices(batches):
            token_ids, lengths = encoder_broadcast.value.encode(texts)
            for doc_id, doc_token_ids in zip(
                doc_ids.to_pylist(),
                np.split(token_ids, group_offsets(lengths)[1:-1]),
                strict=True,
            ):
                yield Piece(doc_id, len(doc_token_ids), 0, doc_token_ids)

    def to_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in batched(
            packed_windows(encode_documents(batches), capacity, fill_gaps),
            _SEQUENCES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence(window, capacity, pad_id) for window in windows],
                SEQUENCE_SCHEMA,
            )

    sorted_docs = select_text_and_id(docs).sortWithinPartitions("doc_id", "text")
    sequences = sorted_docs.mapInArrow(to_sequences, from_arrow_schema(SEQUENCE_SCHEMA))
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def packed_windows(
    documents: Iterable[Piece],
    capacity: int,
    fill_gaps: bool,
    max_open: int = MAX_OPEN_WINDOWS,
) -> Iterator[list[Piece]]:
    """Pack a stream of documents, keeping at most ``max_open`` windows in memory."""
    packer = Packer(capacity)
    for document in documents:
        yield from packer.add(document)
        if packer.open_windows >= max_open:
            yield from packer.close(fill_gaps)
    yield from packer.close(fill_gaps)


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per document piece, with the CRC-32 of its token ids as stored in the sequence."""
    bytes_per_token = TOKEN_DTYPE.itemsize

    def with_checksum(piece: Column) -> Column:
        token_bytes = F.substring(
            "token_ids",
            (piece["offset"] * bytes_per_token + 1).cast("int"),
            (piece["length"] * bytes_per_token).cast("int"),
        )
        return piece.withField("ids_crc32", F.crc32(token_bytes))

    exploded = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return exploded.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _build_sequence(window: list[Piece], capacity: int, pad_id: int) -> dict:
    *offsets, length = group_offsets([len(piece.ids) for piece in window]).tolist()
    padding = np.full(
        0 if length.bit_count() == 1 else capacity - length, pad_id, TOKEN_DTYPE
    )
    return {
        "n_tokens": length,
        "token_ids": b"".join([*(piece.ids for piece in window), padding]),
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets, strict=True)
        ],
    }
