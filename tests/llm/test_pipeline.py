import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from contrail.llm import corpus, queries
from contrail.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    read_rows,
)
from tests.llm.test_decontamination import find_contamination_brute_force
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_components


def collect_stage_results(spark, docs, corpus_dir) -> list[list]:
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        results.append(docs.collect())
    return results


def get_packed_doc_lengths(sequences) -> dict:
    return {
        piece.doc_id: piece.doc_tokens
        for sequence in sequences
        for piece in sequence.pieces
    }


def test_each_stage_processes_previous_stage_output(
    spark, small_capture, tmp_path, monkeypatch
):
    *corpora, sequences = collect_stage_results(
        spark, corpus.documents(spark, small_capture), small_capture
    )
    filtered, deduped, clean, redacted = (
        {row.doc_id: row.text for row in rows} for rows in corpora
    )
    items = [
        (row["item_id"], row["text"]) for row in read_rows(small_capture, "benchmark")
    ]
    assert len(read_rows(small_capture)) > len(filtered) > len(deduped) > len(clean)
    predictions = queries.quality_scores(spark, small_capture).collect()
    assert filtered.keys() == {row.doc_id for row in predictions if row.predicted}
    assert deduped.keys() == {
        min_doc_id for _, _, min_doc_id in reference_components(filtered.items())
    }
    assert clean.keys() == deduped.keys() - {
        match[0]
        for match in find_contamination_brute_force(deduped.items(), items, 0.8)
    }
    assert redacted != clean
    assert all(
        (redacted[doc_id] != text) == bool(reference_spans(text))
        for doc_id, text in clean.items()
    )
    assert all(
        row.n_chars == len(row.text) and not reference_spans(row.text)
        for row in corpora[-1]
    )
    lengths = {
        doc_id: len(reference_token_ids(queries.PACKING_TOKENIZER, text))
        for doc_id, text in redacted.items()
    }
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", small_capture, str(tmp_path / "packed")]
    )
    corpus_pipeline.main()
    cli_sequences = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert (
        get_packed_doc_lengths(sequences)
        == get_packed_doc_lengths(cli_sequences)
        == lengths
    )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(EDGE_CASE_ROWS, [14, 11, 10, 10]), ([], [0, 0, 0, 0])],
    ids=["odd", "empty"],
)
def test_handles_edge_case_and_empty_corpora_without_labels(
    spark, tmp_path, rows, counts
):
    pq.write_table(
        pa.table({"doc_id": [9004], "quality": pa.nulls(1, pa.int32())}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [generate_text(-9010, 30), None]}),
        tmp_path / "benchmark.parquet",
    )
    docs = documents(spark, rows, n_chars=pa.nulls(len(rows), pa.int64()))
    *corpora, sequences = collect_stage_results(spark, docs, str(tmp_path))
    assert list(map(len, corpora)) == counts
    assert all(row.score == row.spans == row.identity == "other" for row in corpora[-1])
    assert get_packed_doc_lengths(sequences).keys() == {
        row.doc_id for row in corpora[-1]
    }
