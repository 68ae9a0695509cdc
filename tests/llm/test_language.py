import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from contrail.llm import chains, queries
from contrail.llm.language import LanguageModel, LanguageTrainer, likelihood_gradient
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_rows

# Synthetic languages, distinguished by their partially overlapping alphabets.
ALPHABETS_BY_LANGUAGE = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "aeijkéßя"}


def compute_path_weights(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    paths = product(range(len(scores)), repeat=scores.shape[1])
    return {
        path: np.exp(
            scores[path, range(len(path))].sum()
            + sum(transitions[edge] for edge in pairwise(path))
        )
        for path in paths
    }


@pytest.mark.parametrize("lane_length", [2, 64])
def test_forward_backward_matches_sum_over_all_paths(monkeypatch, lane_length):
    monkeypatch.setattr(chains, "LANE_LENGTH", lane_length)
    rng = np.random.default_rng(10)
    bounds = [0, 7, 8, 13]
    scores = rng.normal(size=(3, 13))
    transitions = rng.normal(size=(3, 3)) + 4 * np.eye(3)
    marginals = np.zeros((3, 13))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(bounds):
        weights = compute_path_weights(scores[:, start:stop], transitions)
        total = sum(weights.values())
        for path, weight in weights.items():
            marginals[path, range(start, stop)] += weight / total
            for edge in pairwise(path):
                transition_counts[edge] += weight / total
    result = chains.forward_backward(
        scores, transitions, np.isin(np.arange(13), bounds)
    )
    assert result.marginals == pytest.approx(
        marginals
    ) and result.steps == pytest.approx(transition_counts)


def test_likelihood_gradient_matches_finite_differences():
    sample = pa.table(
        {
            "text": [
                generate_text(1, 200, alphabet)
                for alphabet in ALPHABETS_BY_LANGUAGE.values()
            ],
            "label": list(ALPHABETS_BY_LANGUAGE),
        }
    )
    model = LanguageModel(**LanguageTrainer(steps=1, rate=0.05).fit_sample(sample))
    words = pa.array(["abe", "e", "kéя", "e"])
    labels = (0, 0, 2, 1)

    def log_likelihood() -> float:
        weights = compute_path_weights(
            model.emissions(*model.features(words), 4), model.transitions
        )
        return np.log(weights[labels] / sum(weights.values()))

    baseline = log_likelihood()
    gradients = likelihood_gradient(model, words, np.array(labels))
    for params, gradient in zip(
        (model.weights, model.transitions), gradients, strict=True
    ):
        direction = np.random.default_rng(11).normal(size=params.shape)
        params += 1e-7 * direction
        assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )
        params -= 1e-7 * direction


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 3
    rows = [
        (seed, generate_text(seed, 150, ALPHABETS_BY_LANGUAGE[language]))
        for seed, language in enumerate(languages)
    ]
    docs = documents(
        spark,
        rows + EDGE_CASE_ROWS,
        lang=languages + ["wordless"] * 3 + [None] * (len(EDGE_CASE_ROWS) - 3),
    )
    return LanguageTrainer(max_rows_per_language=10, steps=60).fit(docs)


def test_learns_rare_languages_and_favors_self_transitions(model):
    assert model.languages.tolist() == list(ALPHABETS_BY_LANGUAGE)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_splits_multilingual_text_into_language_spans(spark, model):
    segments = [("bb", 30), ("cc", 50), ("aa", 20)]
    text = ", 42 ".join(
        generate_text(777, length, ALPHABETS_BY_LANGUAGE[language])
        for language, length in segments
    )
    result = model.identify(documents(spark, [(1, text)])).first()
    assert [span.lang for span in result.stretches] == ["bb", "cc", "aa"]
    assert [span.first_word for span in result.stretches] == pytest.approx(
        [0, 30, 80], abs=1
    )
    assert (result.lang_pred, result.score) == ("cc", pytest.approx(0.5, abs=0.03))


def test_identify_handles_edge_case_rows(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions_df = model.identify(docs)
    assert predictions_df.columns == docs.columns
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    undetermined = {
        row.doc_id: (row.score, row.stretches) for row in rows if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([9001, 9002, 9003, 9006], (0.0, []))


def test_fit_handles_edge_case_rows(spark):
    languages = [
        "endless word" if doc_id == 9008 else "aa" for doc_id, _ in EDGE_CASE_ROWS
    ]
    docs = documents(spark, EDGE_CASE_ROWS, lang=languages)
    assert {
        row.lang_pred
        for row in LanguageTrainer(steps=5).fit(docs).identify(docs).collect()
    } == {"aa", "und"}


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [], lang=pa.array([], pa.string()))
    untrained_model = LanguageTrainer().fit(empty_df)
    assert untrained_model.identify(empty_df).collect() == []
    assert {
        row.lang_pred
        for row in untrained_model.identify(documents(spark, EDGE_CASE_ROWS)).collect()
    } == {"und"}


def test_predictions_ignore_held_out_languages_and_sources(
    spark, small_capture, tmp_path
):
    modified_docs = [
        row
        | {
            "source": "elsewhere",
            "lang": (
                "xx"
                if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
                else row["lang"]
            ),
        }
        for row in read_rows(small_capture)
    ]
    pq.write_table(pa.Table.from_pylist(modified_docs), tmp_path / "documents.parquet")
    actual, expected = (
        queries.language_labels(spark, path).collect()
        for path in (str(tmp_path), small_capture)
    )
    assert actual == expected


def test_held_out_accuracy_on_stored_corpus(spark, capture):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(capture)}
    rows = queries.language_labels(spark, capture).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )
