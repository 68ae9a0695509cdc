import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from contrail.llm import packing, queries
from contrail.llm.packing import Packer, Piece, packed_windows
from contrail.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    generate_text,
    read_texts,
)
from tests.support import get_physical_plan

TOKENIZER_NAME = queries.PACKING_TOKENIZER


def make_pieces(lengths) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(TOKENIZER_NAME))


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer, level_counts = Packer(12), Counter()

    def counts_after(level: int, length: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] if level + length < 12 else [])
        )

    for piece, length in zip(make_pieces(lengths), lengths, strict=True):
        candidates = [level for level in [0, *level_counts] if level + length <= 12]
        best = min(
            candidates,
            key=lambda level: (
                sum(n**2 for n in counts_after(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best
        list(packer.add(piece))
        level_counts = counts_after(best, length)


@given(
    st.lists(st.integers(1, 40), max_size=60), st.booleans(), st.sampled_from([2, 1000])
)
def test_every_token_is_packed_exactly_once(lengths, fill_gaps, max_open):
    windows = list(packed_windows(make_pieces(lengths), 16, fill_gaps, max_open))
    pieces = [piece for window in windows for piece in window]
    assert all(0 < sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]
    if not fill_gaps:
        assert len(pieces) == sum(-(-length // 16) for length in lengths)
    elif max_open == 1000:
        assert len(windows) == -(-sum(lengths) // 16)


def test_packing_efficiency_is_high_without_gap_filling():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.5, 1)) + 1 for _ in range(20_000)]
    num_windows = sum(
        1 for _ in packed_windows(make_pieces(lengths), 4096, fill_gaps=False)
    )
    assert sum(lengths) / (num_windows * 4096) > 0.99


def test_sequences_preserve_tokens_of_edge_case_rows(spark, encoder):
    rows = [
        (doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    sequences = packing.pack(documents(spark, rows), encoder, capacity=256).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    token_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, TOKEN_DTYPE).tolist()
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            token_counts.update(
                (doc_id, doc_tokens, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
    encoded = [
        (doc_id, reference_token_ids(TOKENIZER_NAME, text)) for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("text", "padding"), [("a a a", 0), ("a a a a", 11), (None, 0)]
)
def test_pads_sequence_unless_length_is_power_of_two(spark, encoder, text, padding):
    (sequence,) = packing.pack(
        documents(spark, [(1, text)]), encoder, capacity=16, pad_id=9
    ).collect()
    assert sequence.token_ids == token_ids_to_bytes(
        reference_token_ids(TOKENIZER_NAME, text) + [9] * padding
    )


def test_empty_table_produces_no_sequences(spark, encoder):
    assert packing.pieces(packing.pack(documents(spark, []), encoder)).count() == 0


def test_packs_stored_corpus_without_gaps_or_shuffle(spark, small_capture):
    ids_by_doc = {
        doc_id: reference_token_ids(TOKENIZER_NAME, text)
        for doc_id, text in read_texts(small_capture)
    }
    result = queries.packed_pieces(spark, small_capture)
    assert "Exchange" not in get_physical_plan(result)
    pieces = result.collect()
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_offsets.values())
        == 4096
        > 4096 * len(sequence_offsets) - sum(sequence_offsets.values())
    )
