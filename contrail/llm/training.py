"""Draw a bounded sample of labelled documents, fit a classifier on it in a single task, and save the model."""

import io
from collections.abc import Callable, Iterator
from dataclasses import asdict
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.expressions import sanitized_text
from contrail.operators.joins import join_lookup
from contrail.operators.ranking import top_n_per_group
from contrail.operators.sampling import sample, uniform
from contrail.session import cached, checkpoint_aggregate

Model = TypeVar("Model")
Parameters = dict[str, np.ndarray]


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``doc_id``, ``label`` and the random sort key ``place``.

    Null ids and labels are dropped. If an id has multiple labels, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_df = sample(
        deduped_labels.join(docs.select("doc_id").distinct(), "doc_id"),
        max_rows,
        "doc_id",
        seed,
    )
    return sample_df.withColumn("place", uniform("place", seed, "doc_id"))


def sample_per_label(
    docs: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Like ``sample_labelled``, but stratified by ``label_col`` in ``docs``, with up to ``max_rows`` rows per label."""
    valid_labels = docs.select(
        "doc_id", F.col(label_col).cast("string").alias("label")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return top_n_per_group(
        deduped_labels,
        "label",
        [uniform("place", seed, "doc_id"), F.col("doc_id")],
        max_rows,
        "doc_id",
    )


def fit_on_sample(
    docs: DataFrame,
    sample_df: DataFrame,
    fit: Callable[[pa.Table], Parameters],
    max_bytes: int,
    *extra_cols: Column,
) -> Parameters | None:
    """Run ``fit`` on the text, ``extra_cols`` and label of the documents in ``sample_df``; return None if none match.

    Rows are deduplicated by id, then whole texts are taken in ``place`` order until they reach ``max_bytes``.
    The remaining texts are never sent to the single training task, and only the fitted arrays are collected.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield pa.record_batch(
                {"arrays": [_to_bytes(fit(pa.Table.from_batches(all_batches)))]}
            )

    inputs_df = docs.select(
        "doc_id", F.struct(sanitized_text().alias("text"), *extra_cols).alias("inputs")
    )
    labelled_df = join_lookup(
        inputs_df, checkpoint_aggregate(sample_df.repartition(1)), "doc_id"
    ).filter(F.col("label").isNotNull())
    with cached(
        labelled_df.groupBy("doc_id", "label", "place").agg(
            F.min("inputs").alias("inputs")
        )
    ) as deduped_df:
        train_df = (
            _limit_by_bytes(deduped_df, max_bytes)
            .repartition(1)
            .sortWithinPartitions("place", "doc_id")
        )
        results = (
            train_df.select("inputs.*", "label")
            .mapInArrow(fit_partition, "arrays binary")
            .collect()
        )
    return _from_bytes(results[0].arrays) if results else None


def save_classifier(spark: SparkSession, model: object, path: str) -> None:
    """Save a toxicity, quality or language model to a new directory at ``path``, as plain arrays with no code."""
    spark.createDataFrame(
        pa.table({"arrays": [_to_bytes(asdict(model))]})
    ).write.parquet(path)


def load_classifier(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a ``model_cls`` instance that ``save_classifier`` wrote to ``path``."""
    return model_cls(**_from_bytes(spark.read.parquet(path).first().arrays))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0)."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _limit_by_bytes(df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep rows whose text starts within the first ``max_bytes``. The cutoff is computed from text sizes alone."""
    sort_key = F.struct("place", "doc_id")
    sizes_df = df.select(
        sort_key.alias("position"), F.octet_length("inputs.text").alias("size")
    )
    offsets_df = sizes_df.withColumn(
        "bytes_before", F.sum("size").over(Window.orderBy("position")) - F.col("size")
    )
    return df.filter(
        sort_key
        <= offsets_df.filter(F.col("bytes_before") < max_bytes)
        .agg(F.max("position"))
        .scalar()
    )


def _to_bytes(parameters: Parameters) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **parameters)
    return buffer.getvalue()


def _from_bytes(data: bytes) -> Parameters:
    return dict(np.load(io.BytesIO(data)))
