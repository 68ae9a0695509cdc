"""Tests for task retries, executors without the library installed, and model persistence."""

import pickle
import subprocess
import sys

import pytest

from contrail.llm import corpus, packing, queries, simhash, token_files
from contrail.llm.batches import _PickledByValue
from contrail.llm.language import LanguageTrainer
from contrail.llm.likelihood import TextModelTrainer
from contrail.llm.quality_model import QualityTrainer
from contrail.llm.tokens import Encoder, tokenizer_file
from contrail.llm.toxicity import ToxicityTrainer
from contrail.llm.training import load_classifier, save_classifier
from contrail.session import new_work_dir
from tests.support import assert_same_rows, records
from tests.test_retries import fail_first_task_attempt


def packed(docs):
    return packing.pieces(
        packing.pack(docs, Encoder(tokenizer_file(queries.PACKING_TOKENIZER)))
    )


def stored(docs):
    output_dir = new_work_dir(docs.sparkSession, "tokens")
    token_files.write(
        docs, output_dir, Encoder(tokenizer_file(queries.STORAGE_TOKENIZER))
    )
    return token_files.read_documents(docs.sparkSession, output_dir)


def scored(docs):
    return TextModelTrainer().fit(docs).score(docs)


@pytest.mark.parametrize("operator", [packed, stored, scored, simhash.near_duplicates])
def test_result_is_unaffected_by_task_retries_and_row_order(
    spark, small_capture, operator
):
    docs = corpus.documents(spark, small_capture).repartition(2, "doc_id")
    assert_same_rows(
        records(operator(fail_first_task_attempt(docs.sortWithinPartitions("text")))),
        records(operator(docs)),
    )


def test_pickled_model_works_without_library_installed():
    payload = pickle.dumps(
        _PickledByValue(Encoder(tokenizer_file(queries.STORAGE_TOKENIZER)))
    )
    load_script = "import pickle, pyarrow, sys; sys.modules['contrail'] = None; model = pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", f"{load_script}; model.encode(pyarrow.array(['a b']))"],
        input=payload,
        check=True,
    )


def test_classifier_predictions_are_unchanged_after_save_and_load(
    spark, small_capture, tmp_path
):
    docs = corpus.documents(spark, small_capture)
    labels = corpus.labels(spark, small_capture)
    classifiers = [
        (ToxicityTrainer().fit(docs, labels), "score"),
        (QualityTrainer(metadata=("n_chars",)).fit(docs, labels), "score"),
        (LanguageTrainer(steps=10).fit(docs), "identify"),
    ]
    for model, method in classifiers:
        model_dir = str(tmp_path / type(model).__name__)
        save_classifier(spark, model, model_dir)
        loaded = load_classifier(spark, type(model), model_dir)
        assert (
            getattr(loaded, method)(docs).collect()
            == getattr(model, method)(docs).collect()
        )
