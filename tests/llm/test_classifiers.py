"""Tests for the toxicity and quality classifiers. The toxic terms here are made-up words."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from contrail.llm import queries
from contrail.llm.quality_model import QualityModel, QualityTrainer, extract_features
from contrail.llm.toxicity import (
    Example,
    ToxicityModel,
    ToxicityTrainer,
    log_term_frequencies,
)
from contrail.llm.training import sample_labelled, fit_on_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_text,
    read_rows,
)
from tests.support import get_physical_plan

QUERIES = {
    "toxic": (queries.toxicity_scores, 3, 1, 0.7),
    "quality": (queries.quality_scores, 5, 0, 0.3),
}


def create_labels_df(spark, rows):
    ids, labels = ([row[column] for row in rows] for column in (0, 1))
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "mark": pa.array(labels, pa.int32())}
        )
    )


@pytest.mark.parametrize(
    "x", [np.ones(30), np.linspace(3, 0, 30)], ids=["flags", "values"]
)
def test_updates_match_reference_ftrl_proximal(x):
    rng = random.Random(8)
    trainer = ToxicityTrainer(epochs=1, l1=0.6)
    examples = [np.array(rng.sample(range(30), 4)) for _ in range(300)]
    labels = np.array([int(0 in example or 1 in example) for example in examples])
    term_freqs = [{i: rng.uniform(0.25, 3) for i in example} for example in examples]
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i):
        thresholded = (
            0.0 if abs(z[i]) <= trainer.l1 else z[i] - math.copysign(trainer.l1, z[i])
        )
        return -thresholded / (
            (trainer.beta + math.sqrt(n[i])) / trainer.alpha + trainer.l2
        )

    for row in np.random.default_rng(trainer.seed).permutation(300):
        w = {i: compute_weight(i) for i in examples[row]}
        error = (
            1 / (1 + math.exp(-sum(w[i] * x[i] * term_freqs[row][i] for i in w)))
            - labels[row]
        )
        for i in w:
            g = error * x[i] * term_freqs[row][i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / trainer.alpha * w[i]
            )
            n[i] += g * g
    vectors = [
        Example(np.array(list(freqs)), np.array(list(freqs.values())))
        for freqs in term_freqs
    ]
    assert trainer.follow_leader(vectors, labels, x) == pytest.approx(
        [compute_weight(i) for i in range(30)]
    )


def test_log_term_frequency_tracks_feature_rate_and_stays_positive():
    doc_indices = np.array([2, 0, 0, 0])
    features = np.array([7, 2**32 - 1, 7, 2**32 - 1], np.uint32)
    doc_indices, features, log_freqs = log_term_frequencies(
        doc_indices, features, np.array([80, 0, 10**12])
    )
    assert (doc_indices.tolist(), features.tolist()) == ([0, 0, 2], [7, 2**32 - 1, 7])
    assert log_freqs == pytest.approx(
        [math.log(2), math.log(3), math.log(1 + 100 / 120)]
    )


def test_distinguishes_frequent_toxic_term_from_single_mention():
    def make_text(seed: int) -> str:
        return " blorg ".join(
            generate_text(10 * seed + part, 30 if seed % 2 else 120)
            for part in range(8 if seed % 2 else 2)
        )

    sample = pa.table(
        {"text": [make_text(seed) for seed in range(200)], "label": [0, 1] * 100}
    )
    model = ToxicityModel(**ToxicityTrainer().fit_sample(sample))
    scores = model.toxicity(
        pa.array([make_text(seed) for seed in range(200, 400)])
    ).to_numpy()
    assert scores[1::2].min() > 0.7 > scores[::2].max()


def test_feature_value_is_smoothed_log_count_ratio():
    labels = np.repeat([1, 0], 20)
    examples = [Example(np.array([0, 2 - label]), np.ones(2)) for label in labels]
    values = ToxicityTrainer(prior_documents=10, harmless_scale=0.5).feature_values(
        examples, labels, 4
    )
    assert values == pytest.approx([0, math.log(25 / 5), 0.5 * math.log(25 / 5), 0])


def test_learns_toxic_terms_in_long_texts_from_few_examples():
    toxic_terms = ["blorgish", "snarkle", "grumpwit", "zonkhead"]

    def make_text(seed: int) -> str:
        return f"{generate_text(seed, 30 + seed * 37 % 400)} {toxic_terms[seed // 8 % 4] if seed % 8 == 0 else ''}"

    sample = pa.table(
        {
            "text": [make_text(seed) for seed in range(256)],
            "label": [1, 0, 0, 0, 0, 0, 0, 0] * 32,
        }
    )
    model = ToxicityModel(**ToxicityTrainer().fit_sample(sample))
    flagged = (
        model.toxicity(pa.array([make_text(seed) for seed in range(256, 1056)]))
        .to_numpy()
        .reshape(-1, 8)
        >= 0.7
    )
    assert flagged[:, 0].mean() >= 0.95 and not flagged[:, 1:].any()
    long_text = generate_text(-1, 20_000, "0123456789")
    assert model.toxicity(
        pa.array([long_text, f"{long_text} {toxic_terms[0]}"])
    ).to_numpy().round().tolist() == [0, 1]


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(label):
    sample = pa.table(
        {"text": [generate_text(seed, 30) for seed in range(50)], "label": [label] * 50}
    )
    scores = ToxicityModel(**ToxicityTrainer().fit_sample(sample)).toxicity(
        pa.array([generate_text(99, 30), ""])
    )
    assert scores.to_numpy().round().tolist() == [label, label]


def test_learns_skip_gram_with_sparse_weights():
    def make_text(seed: int) -> str:
        first, last = ("you", "blorg") if seed % 2 else ("blorg", "you")
        return f"{generate_text(seed, 20)} {first} {generate_text(seed + 5000, 1)} {last} {generate_text(seed + 9000, 20)}"

    sample = pa.table(
        {
            "text": [make_text(seed) for seed in range(600)],
            "label": [seed % 2 for seed in range(600)],
        }
    )
    model = ToxicityModel(**ToxicityTrainer().fit_sample(sample))
    scores = model.toxicity(
        pa.array([make_text(seed) for seed in range(600, 700)])
    ).to_numpy()
    assert scores[1::2].min() > 0.7 > 0.3 > scores[::2].max()
    assert len(model.weights) < 50


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(9)
    model = QualityModel(0.3, rng.normal(size=500), rng.normal(size=(500, 4)))
    features = extract_features(
        pa.array([generate_text(1, 40), "", "A a b!"]), pa.array([[1], [2], [-3]]), 500
    )
    for row, margin in enumerate(model.margins(features, 3)):
        entries = list(
            zip(
                features.columns[features.rows == row],
                features.values[features.rows == row],
                strict=True,
            )
        )
        pairwise = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert margin == pytest.approx(
            model.bias + sum(model.weights[i] * x for i, x in entries) + pairwise,
            rel=1e-5,
        )


def test_learns_interaction_between_structure_and_metadata(spark):
    rows = [
        (seed, generate_text(seed, 30).upper() if seed % 2 else generate_text(seed, 30))
        for seed in range(600)
    ]
    docs = documents(
        spark, rows, genre=["telegram" if seed % 4 < 2 else None for seed in range(600)]
    )
    labels = [(seed, int(seed % 4 in (1, 2))) for seed in range(600)]
    model = QualityTrainer(metadata=("genre",)).fit(
        docs, create_labels_df(spark, labels[:500]), "mark"
    )
    assert sorted_rows(
        model.score(docs).select("doc_id", "predicted").collect()
    ) == sorted_rows(labels)
    filtered_df = model.keep_good(docs)
    assert (filtered_df.schema, filtered_df.count()) == (docs.schema, 300)


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "taken"),
    [(1000, 10**6, 100), (30, 10**6, 30), (1000, 95, 10)],
)
def test_sample_respects_limits_regardless_of_order_and_partitioning(
    spark, max_rows, max_bytes, taken
):
    rows = (
        [(doc_id, f"{doc_id:010}") for doc_id in range(120)]
        + [(5, "0000000005")] * 300
        + [(None, "no id")]
    )
    labels = create_labels_df(
        spark,
        [(doc_id, 0) for doc_id in range(-50, 100)] + [(5, 1), (110, None), (None, 1)],
    )

    def sample_texts(docs):
        sampled = sample_labelled(docs, labels, "mark", max_rows, seed=1)
        result = fit_on_sample(
            docs,
            sampled,
            lambda table: {"texts": np.array(table["text"].to_pylist())},
            max_bytes,
        )
        return result["texts"].tolist()

    texts = sample_texts(documents(spark, rows))
    assert len(texts) == len(set(texts)) == taken
    assert sample_texts(documents(spark, rows[::-1]).repartition(5)) == texts


@pytest.mark.parametrize(
    "trainer", [ToxicityTrainer(), QualityTrainer()], ids=["toxicity", "quality"]
)
def test_handles_edge_case_rows_and_empty_tables(spark, trainer):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = create_labels_df(
        spark,
        [(doc_id, i % 2) for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)]
        + [(9001, None)],
    )
    scored_df = trainer.fit(docs, labels, "mark").score(docs)
    assert scored_df.columns == docs.columns
    scores = scored_df.select("text", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({(text or "", score) for text, score in scores}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    untrained_model = trainer.fit(docs, create_labels_df(spark, []), "mark")
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
    assert (
        trainer.fit(documents(spark, []), labels, "mark")
        .score(documents(spark, []))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("label", "least_accuracy", "least_ranking"),
    [("toxic", 0.92, 0.9), ("quality", 0.98, 0.99)],
)
def test_held_out_accuracy_and_auc_on_stored_corpus(
    spark, capture, label, least_accuracy, least_ranking
):
    query, num_folds, fold, threshold = QUERIES[label]
    result = query(spark, capture)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    labels = {row["doc_id"]: row[label] for row in read_rows(capture, "labels")}
    assert len(rows) == len(read_rows(capture))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % num_folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out])
        >= least_accuracy
    )
    negative, positive = (
        np.array([row.score for row in held_out if labels[row.doc_id] == y])
        for y in (0, 1)
    )
    assert (positive[:, None] > negative).mean() >= least_ranking


@pytest.mark.parametrize("label", QUERIES)
def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, small_capture, tmp_path, label
):
    query, num_folds, fold, _ = QUERIES[label]
    flipped_labels = [
        row
        | {
            label: row[label]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold)
        }
        for row in read_rows(small_capture, "labels")
    ]
    modified_docs = [
        row | {"lang": "xx", "source": "elsewhere"} for row in read_rows(small_capture)
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(modified_docs), tmp_path / "documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, small_capture).collect()
    )
