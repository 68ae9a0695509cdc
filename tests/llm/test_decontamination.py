import random

import pyarrow as pa
import pytest
import regex

from contrail.llm import queries, queries_sql
from contrail.llm.decontamination import (
    ItemIndex,
    find_contamination,
    remove_contaminated,
)
from contrail.llm.words import split_terms
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan, records, run_sql

BENCHMARK_ITEM_LENGTHS = (3, 5, 6, 9, 14, 20, 21, 37, 70, 300, 1100)
BENCHMARK_ITEMS = [
    (i, generate_text(1000 + i, length))
    for i, length in enumerate(BENCHMARK_ITEM_LENGTHS)
]
EDGE_CASE_ITEMS = [
    (90, None),
    (91, ""),
    (92, "?!"),
    (None, generate_text(2000, 12)),
    BENCHMARK_ITEMS[4],
]


def make_contaminated_rows() -> list:
    rows = []
    for _, item in BENCHMARK_ITEMS + EDGE_CASE_ITEMS[3:4]:
        words, prefix, suffix = (
            item.split(),
            generate_text(len(rows), 3000),
            generate_text(len(rows) + 1, 500),
        )
        midpoint = len(words) // 2
        texts = [
            item,
            f"{prefix} {item} {suffix}",
            f"{prefix}\n{', '.join(words).upper()}!",
            " ".join([*words[midpoint:], prefix, *words[: midpoint + 4]]),
            *(
                " ".join([suffix, *words[: int(len(words) * fraction)]])
                for fraction in (0.5, 0.78, 0.85, 0.95)
            ),
        ]
        rows += enumerate(texts, len(rows))
    return rows + EDGE_CASE_ROWS + [(None, BENCHMARK_ITEMS[3][1]), rows[0]]


def find_contamination_brute_force(rows, items, threshold) -> list:
    def extract_shingles(text, width):
        terms = regex.findall(r"[\pL\pN\pM]+", (text or "").lower())
        width = width or min(5, len(terms))
        return width, set(
            zip(*(terms[offset:] for offset in range(width)), strict=False)
        )

    shingled_items = [
        (item_id, *extract_shingles(text, None)) for item_id, text in set(items)
    ]
    matches = []
    for doc_id, text in rows:
        doc_shingles = {
            width: extract_shingles(text, width)[1]
            for width in {width for _, width, _ in shingled_items}
        }
        for item_id, width, shingles in shingled_items:
            if (
                shingles
                and (overlap := len(shingles & doc_shingles[width])) / len(shingles)
                >= threshold
            ):
                matches.append(
                    (doc_id, item_id, overlap, len(shingles), overlap / len(shingles))
                )
    return matches


def benchmark(spark, items):
    return (
        documents(spark, items).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize(
    ("threshold", "max_index_bytes"), [(0.8, 1 << 20), (0.5, 1 << 20), (1.0, 40_000)]
)
def test_find_contamination_matches_brute_force(spark, threshold, max_index_bytes):
    rows = make_contaminated_rows()
    items = BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), threshold, 5, max_index_bytes
    )
    assert sorted_rows(matches_df.collect()) == sorted_rows(
        find_contamination_brute_force(rows, items, threshold)
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 60_000])
def test_remove_contaminated_preserves_clean_rows_and_all_columns(
    spark, max_index_bytes
):
    rows = make_contaminated_rows()
    docs = documents(spark, rows)
    clean_df = remove_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS), max_index_bytes=max_index_bytes
    )
    assert clean_df.columns == docs.columns
    expected = [
        row
        for row in rows
        if not find_contamination_brute_force([row], BENCHMARK_ITEMS, 0.8)
    ]
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_common_phrase_produces_few_candidates():
    phrase = "which of the following is true"
    items = pa.array([f"{phrase} {generate_text(seed, 50)}" for seed in range(300)])
    texts = pa.array(
        [f"{generate_text(1000 + seed, 200)} {phrase}" for seed in range(300)]
    )
    index = ItemIndex(list(range(300)), split_terms(items), 0.8, 5)
    assert len(list(index.candidates(split_terms(texts)))) < 0.02 * 300 * 300


def test_finds_non_contiguous_shingles():
    items = [generate_text(seed, 30).split() for seed in range(200)]
    texts = [
        " ".join(
            f"{' '.join(item[i : i + 5])} {generate_text(i, 70)}"
            for i in random.Random(1).sample(range(26), 21)
        )
        for item in items
    ]
    index = ItemIndex(
        list(range(200)), split_terms(pa.array(map(" ".join, items))), 0.8, 5
    )
    matches_by_doc = index.matches(pa.array(texts)).to_pylist()
    assert all(
        item_id in [match["item_id"] for match in matches]
        for item_id, matches in enumerate(matches_by_doc)
    )


def test_empty_tables_produce_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert remove_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            documents(spark, EDGE_CASE_ROWS[:3]), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_stored_corpus_matches_reference_sql_without_shuffle(spark, capture):
    result = queries.benchmark_contamination(spark, capture)
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(records(result), run_sql(capture, queries_sql.SHINGLE_CONTAINMENT))
