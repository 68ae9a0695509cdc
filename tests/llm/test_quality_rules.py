import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import queries
from contrail.llm.expressions import WORD
from contrail.llm.quality_rules import (
    BAD,
    fit_label_model,
    apply_quality_rules,
    keep_good,
    compute_text_metrics,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_text,
    read_rows,
    read_texts,
    tokenize,
)
from tests.support import get_physical_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \n", "#\r\n"], k=4 * size))
        for size in range(100)
    ]
    texts += ["a " * length for length in (7, 8, 9, 19, 20, 30_000)]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, filler)} {generate_text(1, 15)}"
        for filler in (69, 70)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scored_df = apply_quality_rules(documents(spark, rows))
    assert sorted_rows(scored_df.select(*COUNT_COLUMNS).collect()) == sorted_rows(
        reference_counts(*row) for row in rows
    )
    assert scored_df.where("base_failed AND kept OR kept IS NULL").count() == 0


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(4)
    accuracies = np.array([0.97, 0.9, 0.85, 0.7, 0.55, 0.55])
    labels = np.where(rng.random(30_000) < 0.65, 1, -1)[:, None]
    votes = np.where(rng.random((30_000, 6)) < accuracies, labels, -labels) * (
        rng.random((30_000, 6)) < 0.8
    )
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": list(votes.astype(np.int32))})), 6
    )
    assert model.good_share == pytest.approx(0.65, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    posteriors = [
        model.posterior(F.lit(rule_votes))
        for rule_votes in ([1, 0, 0, 0, -1, -1], [0] * 6)
    ]
    conflict_posterior, abstain_posterior = spark.range(1).select(posteriors).first()
    assert conflict_posterior > 0.9 and abstain_posterior == pytest.approx(
        model.good_share
    )


def test_single_failed_rule_does_not_reject_document(spark):
    clean = [generate_text(seed, 100) for seed in range(80)]
    noisy = [
        " ".join(f"{word}!! ###" for word in tokenize(generate_text(seed, 100).upper()))
        for seed in range(20)
    ]
    with_duplicate_lines = "\n".join([generate_text(1, 100), *["chorus"] * 4])
    scored_rows = (
        apply_quality_rules(
            documents(spark, list(enumerate([with_duplicate_lines, *clean, *noisy])))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert BAD in scored_rows[0].votes
    assert [row.kept for row in scored_rows] == [True] * 81 + [False] * 20


def test_counts_separators_and_consecutive_repeated_words(spark):
    rows = [
        (1, "| home | » é 7 a|b ..."),
        (2, "no no\nno No yes no"),
        (3, None),
        (4, "- -"),
    ]
    metrics = (
        compute_text_metrics(documents(spark, rows))
        .select("doc_id", "n_separators", "n_stutters")
        .collect()
    )
    assert sorted_rows(metrics) == [(1, 4, 0), (2, 0, 2), (3, 0, 0), (4, 2, 1)]


def test_rejects_menus_and_repeated_words_that_pass_base_rules(spark):
    clean = [generate_text(seed, 90) for seed in range(300)]
    menus = [
        " | ".join(f"{word}department" for word in tokenize(generate_text(seed, 40)))
        for seed in range(10)
    ]
    repetitive = [
        " ".join(f"{word} " * 4 for word in tokenize(generate_text(seed, 20)))
        for seed in range(10)
    ]
    scored_rows = (
        apply_quality_rules(
            documents(spark, list(enumerate([*clean, *menus, *repetitive])))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in scored_rows)
    assert [row.kept for row in scored_rows] == [True] * 300 + [False] * 20


def test_filter_returns_accepted_rows_and_preserves_schema(spark):
    rows = [
        *((seed, generate_text(seed, 10 + seed)) for seed in range(30)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    filtered_df = keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert filtered_df.exceptAll(docs).count() == 0 < filtered_df.count() < len(rows)
    accepted = (
        apply_quality_rules(docs).where("kept").select("doc_id", "n_words").collect()
    )
    assert sorted_rows(
        (row.doc_id, len(tokenize(row.text))) for row in filtered_df.collect()
    ) == sorted_rows(accepted)


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        apply_quality_rules(
            documents(
                spark, [(seed, generate_text(seed, 20 + seed)) for seed in range(200)]
            )
        )
        .where("kept")
        .count()
        == 200
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(documents(spark, [])).count()
        == keep_good(documents(spark, [])).count()
        == 0
    )


def test_text_metrics_tokenize_once_without_python_udfs_or_shuffle(spark, capture):
    plan = get_physical_plan(
        compute_text_metrics(spark.read.parquet(f"{capture}/documents.parquet"))
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count(f"{WORD}, 0)") == 1
    )


def test_rule_quality_query_agrees_with_corpus_labels(spark, capture):
    scored_rows = queries.rule_quality(spark, capture).collect()
    assert sorted_rows(row[:7] for row in scored_rows) == sorted_rows(
        reference_counts(*row) for row in read_texts(capture)
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(capture, "labels")}
    for label in (0, 1):
        predictions = [
            row.kept
            for row in scored_rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert np.mean(np.array(predictions) == label) > 0.95
