import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from contrail.llm.arrays import KeyIndex, slices_by_size
from contrail.llm.words import hash_word_ngrams, hash_strings, split_terms, split_words
from tests.llm.support import tokenize


@given(st.lists(st.text(" \t\n\x0b\x1c\u00a0aé🙂\x00"), min_size=2))
def test_split_words_matches_regex_tokenizer_on_sliced_array(texts):
    words = split_words(pa.array(texts)[1:])
    assert words.values.to_pylist() == [
        word for text in texts[1:] for word in tokenize(text)
    ]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts[1:]]


def test_split_terms_lowercases_and_strips_punctuation():
    terms = split_terms(pa.array(["“ÉTÉ”—it's 42!", "", "?!"]))
    assert (terms.values.to_pylist(), terms.counts.tolist()) == (
        ["été", "it", "s", "42"],
        [4, 0, 0],
    )


@given(st.lists(st.text("ab\x00", max_size=40)))
def test_hashes_are_equal_if_and_only_if_strings_are_equal(strings):
    hashes = hash_strings(pa.array(strings + strings, pa.string())).tolist()
    assert (
        len(set(hashes))
        == len(set(zip(hashes, strings + strings, strict=True)))
        == len(set(strings))
    )


def test_ngrams_skip_words_and_respect_document_boundaries():
    words = split_words(pa.array(["a x b", "a y b c", "b z a"]))
    hashes, doc_indices = hash_word_ngrams(words.hashes, words.owners, (0, 2))
    assert doc_indices.tolist() == [0, 1, 1, 2]
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 3


@given(st.sets(st.integers(-50, 50)), st.lists(st.integers(-60, 60)))
def test_key_index_finds_exactly_the_indexed_keys(keys, lookup_keys):
    sorted_keys = sorted(keys)
    match_indices, key_positions = KeyIndex(np.array(sorted_keys, np.int64)).find(
        np.array(lookup_keys, np.int64)
    )
    expected = [
        (i, sorted_keys.index(key)) for i, key in enumerate(lookup_keys) if key in keys
    ]
    assert list(zip(match_indices, key_positions, strict=True)) == expected


def test_oversized_element_gets_its_own_slice():
    assert list(slices_by_size(np.array([2, 2, 9, 0, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
