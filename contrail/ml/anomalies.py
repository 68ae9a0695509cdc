"""Anomaly detection with an isolation forest.

Each tree is fitted in a task on its own small sample, and all samples are drawn in a single scan. The forest's size
depends only on its hyperparameters, so it is serialized with the scoring UDF and scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.features import rescale
from contrail.functions.scores import is_anomaly
from contrail.ml.features import ANOMALY_FEATURES, MIN_TRAINING_ROWS, ROW_KEY
from contrail.ml.fitting import FitResult
from contrail.ml.forest import Forest, LeafIndex, grow_tree
from contrail.ml.points import to_matrix
from contrail.ml.scaling import Scaling
from contrail.operators.filters import all_not_null, drop_incomplete_rows
from contrail.operators.sampling import DEFAULT_SEED, draw_samples
from contrail.session import materialize

LEAF_SCHEMA = "tree long, low array<double>, high array<double>, path double"


@dataclass(frozen=True)
class AnomalyModel:
    """An isolation forest over standardised features, with the bounds for min-max scaling its raw scores."""

    outputs: ClassVar = ("raw_score", "anomaly_score", "is_anomaly")

    scaling: Scaling
    forest: Forest
    low_score: float = 0.0
    high_score: float = 1.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``anomaly_score`` (rescaled using the saved bounds) and ``is_anomaly``."""
        return self._grade(self.with_raw_score(df))

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score`` in (0, 1], which is higher for shorter isolation paths and null if any feature is null."""
        forest = self.forest

        @F.arrow_udf("double")
        def mean_path_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = LeafIndex(forest)
            for batch in batches:
                matrix = (
                    batch.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(batch), -1)
                )
                yield pa.array(index.mean_paths(matrix))

        score = F.pow(2.0, -mean_path_length(F.array(self.scaling.columns())))
        return df.withColumn(
            "raw_score", F.when(all_not_null(self.scaling.features), score)
        )

    def calibrate(self, df: DataFrame) -> tuple["AnomalyModel", DataFrame]:
        """Min-max scale ``raw_score`` over ``df``, and return the model with those bounds and the scored rows.

        The rows are materialized with all their columns, so the forest scores each row only once.
        """
        raw_scores_df = materialize(df, "scores")
        min_score, max_score = raw_scores_df.agg(
            F.min("raw_score"), F.max("raw_score")
        ).first()
        model = replace(self, low_score=min_score or 0.0, high_score=max_score or 0.0)
        return model, model._grade(raw_scores_df)

    def _grade(self, raw_scores_df: DataFrame) -> DataFrame:
        score = rescale(
            F.col("raw_score"), F.lit(self.low_score), F.lit(self.high_score)
        )
        return raw_scores_df.withColumn("anomaly_score", score).withColumn(
            "is_anomaly", is_anomaly(F.col("anomaly_score"))
        )


@dataclass(frozen=True)
class AnomalyTrainer:
    """Fits an ``AnomalyModel`` with ``trees`` trees, each trained on ``sample_size`` random rows."""

    name: ClassVar = "anomaly_detector"
    model_type: ClassVar = "anomaly"
    key_metric: ClassVar = "anomaly_rate_pct"

    features: Sequence[str] = ANOMALY_FEATURES
    trees: int = 200
    sample_size: int = 256
    seed: int = DEFAULT_SEED
    min_rows: int = MIN_TRAINING_ROWS

    def fit(self, df: DataFrame) -> FitResult | None:
        """Fit the forest and materialize the complete rows with their scores. Pass only the columns you need."""
        df = drop_incomplete_rows(df, self.features)
        scaling = Scaling.fit(df, self.features)
        if scaling.row_count < max(self.min_rows, 1):
            return None
        uncalibrated_model = AnomalyModel(scaling, self._grow(df, scaling))
        model, scored_df = uncalibrated_model.calibrate(
            uncalibrated_model.with_raw_score(df)
        )
        return FitResult(model, scaling.row_count, scored_df)

    def evaluate(self, fit_result: FitResult) -> dict[str, float]:
        """Return the percentage of training rows flagged as anomalies."""
        return {
            self.key_metric: 100
            * fit_result.scored.filter("is_anomaly").count()
            / fit_result.row_count
        }

    def _grow(self, df: DataFrame, scaling: Scaling) -> Forest:
        features, seed = scaling.features, self.seed

        def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
            tree_id = key[0].as_py()
            leaves = grow_tree(
                to_matrix(sample, features), np.random.default_rng([seed, tree_id])
            )
            lower_bounds, upper_bounds, path_lengths = zip(*leaves, strict=True)
            return pa.table(
                {
                    "tree": [tree_id] * len(path_lengths),
                    "low": lower_bounds,
                    "high": upper_bounds,
                    "path": path_lengths,
                }
            )

        scaled_df = df.select(ROW_KEY, *scaling.columns())
        samples = draw_samples(
            scaled_df, scaling.row_count, self.trees, self.sample_size, ROW_KEY, seed
        )
        # Safe to collect to the driver: each tree has at most one leaf per sampled row.
        leaf_table = (
            samples.groupBy("sample_id")
            .applyInArrow(fit_tree, LEAF_SCHEMA)
            .toArrow()
            .sort_by("tree")
        )
        return Forest(*(np.array(column.to_pylist()) for column in leaf_table.columns))
