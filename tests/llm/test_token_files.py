import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from contrail.llm import queries, token_files, tokens
from contrail.llm.grammar import compress
from contrail.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    documents,
    sorted_rows,
    reference_token_ids,
    generate_text,
    read_texts,
)

TOKENIZER_NAME = queries.STORAGE_TOKENIZER

EDGE_CASE_CHARACTERS = " \n\t\r,.'!aZ7éΣ東🙂\u0301\u00a0\u2003\u3000\u0085\ufdd0\x00"
EDGE_CASE_FRAGMENTS = [*EDGE_CASE_CHARACTERS, "'s", "  ", " word", "<|endoftext|>"]


@pytest.fixture(
    scope="module", params=[queries.STORAGE_TOKENIZER, queries.PACKING_TOKENIZER]
)
def named_encoder(request):
    return request.param, Encoder(tokenizer_file(request.param))


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    ids, lengths = encoder.encode(pa.array(texts))
    ids_per_text = np.split(ids, np.cumsum(lengths)[:-1])
    assert [token_ids.tolist() for token_ids in ids_per_text] == [
        reference_token_ids(tokenizer_name, text) for text in texts
    ]


def test_cache_overflow_and_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens._ChunkCache, "SLOT_BITS", 4)
    monkeypatch.setattr(tokens._ChunkCache, "POOL_IDS", 2000)
    encoder = Encoder(tokenizer_file(TOKENIZER_NAME))
    for seed, length in enumerate([100, 100, 3000, 100, 100]):
        text = generate_text(seed, length) + " abcdefghijklmnopq abcdefghijklmnopr"
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            TOKENIZER_NAME, text
        )


def test_encodes_full_text_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"s": 0, " ": 1, "end": 2, "s ": 3}
    Tokenizer(models.BPE(vocabulary, [("s", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    assert Encoder(tmp_path / "spanning.json").encode(pa.array(["s s"]))[
        0
    ].tolist() == [3, 0, 2]


@given(st.lists(st.integers(0, 3), min_size=1, max_size=400), st.data())
def test_grammar_extract_matches_slice_of_original_ids(ids, data):
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert (
        compress(np.array(ids, TOKEN_DTYPE), min_uses=2).extract(start, stop).tolist()
        == ids[start:stop]
    )


def test_most_frequent_pair_is_replaced_first():
    grammar = compress(
        np.array(
            [token for filler in range(10, 60) for token in (7, 8, filler)], TOKEN_DTYPE
        )
    )
    assert grammar.terminals[grammar.rules].tolist() == [[7, 8]]
    assert (grammar.expansion_lengths.tolist(), len(grammar.sequence)) == ([2], 100)


@pytest.mark.parametrize(
    "ids",
    [np.zeros(100_000), np.tile(np.arange(70_000), 8)],
    ids=["one id", "wide alphabet"],
)
def test_repetitive_input_compresses_into_nested_rules(ids):
    grammar = compress(ids.astype(TOKEN_DTYPE))
    assert len(grammar.sequence) < 100
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


def reference_token_stream(rows) -> list[tuple]:
    ordered_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids_per_doc = [
        reference_token_ids(TOKENIZER_NAME, text) for _, text in ordered_rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, token_ids_to_bytes(ids))
        for row, offset, ids in zip(ordered_rows, offsets, ids_per_doc, strict=False)
    ]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [(i * 7 % 101, generate_text(i, 80)) for i in range(101)] + EDGE_CASE_ROWS
    token_dir = str(tmp_path_factory.mktemp("tokens") / "files")
    token_files.write(
        documents(spark, rows),
        token_dir,
        Encoder(tokenizer_file(TOKENIZER_NAME)),
        shard_text_bytes=2000,
        parts=5,
    )
    return token_dir, reference_token_stream(rows)


def test_token_files_contain_all_rows_in_order(spark, stored):
    token_dir, expected = stored
    assert (
        list(
            map(
                tuple,
                token_files.read_documents(spark, token_dir).orderBy("start").collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("first", "last"), [(17, 17), (3, 60), (-(2**63), 1), (200, 300)]
)
def test_read_documents_filters_by_doc_id_range(spark, stored, first, last):
    token_dir, all_rows = stored
    expected = [
        row for row in all_rows if row[0] is not None and first <= row[0] <= last
    ]
    assert sorted_rows(
        token_files.read_documents(spark, token_dir, (first, last)).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(("start", "stop"), [(0, 1), (1234, 9876), (10**9, 10**9 + 5)])
def test_read_range_returns_only_requested_tokens(spark, stored, start, stop):
    token_dir, expected = stored
    parts = (
        token_files.read_range(spark, token_dir, start, stop).orderBy("start").collect()
    )
    assert (
        b"".join(part.token_ids for part in parts)
        == b"".join(row[2] for row in expected)[4 * start : 4 * stop]
    )


@pytest.mark.parametrize(
    ("hot_id", "different_texts"),
    [(None, 900), (150, 1)],
    ids=["null ids", "one repeated row"],
)
def test_skewed_doc_id_is_split_across_partitions(
    spark, tmp_path, hot_id, different_texts
):
    rows = [(i, generate_text(i, 5)) for i in range(300)]
    rows += [(hot_id, generate_text(i % different_texts, 5)) for i in range(900)]
    token_dir = str(tmp_path / "files")
    token_files.write(
        documents(spark, rows).repartition(12),
        token_dir,
        Encoder(tokenizer_file(TOKENIZER_NAME)),
        parts=6,
    )
    assert list(
        map(
            tuple,
            token_files.read_documents(spark, token_dir).orderBy("start").collect(),
        )
    ) == reference_token_stream(rows)
    shards_df = spark.read.parquet(f"{token_dir}/shards").selectExpr(
        "part", "size(doc_ids) AS docs"
    )
    assert (
        max(
            doc_count
            for _, doc_count in shards_df.groupBy("part").sum("docs").collect()
        )
        <= 300
    )


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    token_files.write(
        documents(spark, []),
        str(tmp_path / "files"),
        Encoder(tokenizer_file(TOKENIZER_NAME)),
    )
    assert token_files.read_documents(spark, str(tmp_path / "files")).count() == 0


def test_corpus_round_trips_through_token_files(spark, small_capture):
    ids_by_doc = {
        doc_id: reference_token_ids(TOKENIZER_NAME, text)
        for doc_id, text in sorted(read_texts(small_capture))
    }
    offsets = dict(
        zip(
            ids_by_doc,
            accumulate(map(len, ids_by_doc.values()), initial=0),
            strict=False,
        )
    )
    expected = [
        (doc_id, offsets[doc_id], len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert (
        sorted(map(tuple, queries.grammar_token_files(spark, small_capture).collect()))
        == expected
    )
