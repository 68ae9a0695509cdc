"""The speed model: gradient-boosted regression trees, trained in two passes over the data.

As in MLlib, trees split only on quantile bin boundaries, so rows in the same grid cell (the same bin for every
feature) always reach the same leaf. Under squared loss, a tree only needs the row count and label sum of its
subsample in each cell. A single aggregation computes these histograms for all trees, which are then fitted from them.
MLlib's own booster would scan the data once per level of every tree, 800 times in total.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.ml.boosting import Booster, Trees, distinct_rows
from contrail.ml.features import MIN_TRAINING_ROWS, ROW_KEY, SPEED_FEATURES, SPEED_LABEL
from contrail.ml.fitting import FitResult
from contrail.ml.metrics import regression_report
from contrail.ml.scaling import Scaling
from contrail.operators.filters import all_not_null, drop_incomplete_rows
from contrail.operators.sampling import DEFAULT_SEED, with_test_flag, uniform
from contrail.schemas import DOUBLE, INT, STRING, struct
from contrail.session import coalesce_splits, create_literal_df, get_task_slots

# Target number of training rows to subsample and aggregate per task.
ROWS_PER_TASK = 2_000_000

IMPORTANCE_SCHEMA = struct(feature=STRING, importance=DOUBLE, place=INT)


@dataclass(frozen=True)
class Grid:
    """The bin ``edges`` of each standardised feature, from negative to positive infinity."""

    scaling: Scaling
    edges: list[list[float]]

    @classmethod
    def at_quantiles(cls, scaling: Scaling, quantiles: list[list[float]]) -> "Grid":
        """Build a grid that splits each non-constant feature at its quantiles.

        A value that spans several quantiles, such as an altitude of 0, gets its own bin.
        """
        splits = []
        for scaled_quantiles, stddev in zip(
            scaling.standardise(np.transpose(quantiles)).T,
            scaling.deviations,
            strict=True,
        ):
            values, counts = np.unique(scaled_quantiles, return_counts=True)
            splits.append(
                np.union1d(values, np.nextafter(values[counts > 1], np.inf)).tolist()
                if stddev
                else []
            )
        return cls(
            scaling,
            [[-math.inf, *feature_splits, math.inf] for feature_splits in splits],
        )

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins per feature."""
        return tuple(len(edges) - 1 for edges in self.edges)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``bins``, an array with the bin index of each feature. Expects non-null features."""
        scaled_columns, bin_columns = (
            [f"{name}_{suffix}" for name in self.scaling.features]
            for suffix in ("scaled", "bin")
        )
        binned = df.withColumns(
            dict(zip(scaled_columns, self.scaling.columns(), strict=True))
        )
        for input_column, output_column, edges in zip(
            scaled_columns, bin_columns, self.edges, strict=True
        ):
            if len(edges) > 2:
                binned = Bucketizer(
                    splits=edges, inputCol=input_column, outputCol=output_column
                ).transform(binned)
            else:
                binned = binned.withColumn(output_column, F.lit(0.0))
        return binned.select(
            *df.columns, F.array(bin_columns).cast("array<short>").alias("bins")
        )

    def bins_of(self, scaled_features: np.ndarray) -> np.ndarray:
        """Return the bin indices for a standardised feature matrix, consistent with ``locate``."""
        edges_and_values = zip(self.edges, scaled_features.T, strict=True)
        return np.column_stack(
            [
                np.searchsorted(edges[1:-1], values, "right")
                for edges, values in edges_and_values
            ]
        )


@dataclass(frozen=True)
class SpeedModel:
    """Predicts speed in km/h as the training mean (``base``) plus the trees' output for the binned features.

    ``importances`` holds each feature's fraction of the total split gain (reduction in squared error).
    """

    outputs: ClassVar = ("predicted_velocity",)

    grid: Grid
    base: float
    trees: Trees
    importances: list[float]

    @property
    def scaling(self) -> Scaling:
        """The feature names, means and standard deviations."""
        return self.grid.scaling

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_velocity``, which is null for rows with a missing feature."""
        grid = self.grid
        base = self.base
        trees = self.trees

        @F.arrow_udf("double")
        def predict_speed(scaled_features: pa.Array) -> pa.Array:
            matrix = (
                scaled_features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(scaled_features), -1)
            )
            unique_bins, inverse_indices = distinct_rows(grid.bins_of(matrix))
            return pa.array(base + trees.predict(unique_bins)[inverse_indices])

        prediction = F.when(
            all_not_null(self.scaling.features),
            predict_speed(F.array(self.scaling.columns())),
        )
        return df.drop(*self.outputs).withColumn("predicted_velocity", prediction)

    def ranked_importances(self, spark: SparkSession) -> DataFrame:
        """Return the features ranked by ascending importance."""
        ranked = enumerate(
            sorted(zip(self.importances, self.scaling.features, strict=True)), 1
        )
        return create_literal_df(
            spark,
            [(feature, importance, rank) for rank, (importance, feature) in ranked],
            IMPORTANCE_SCHEMA,
        )


@dataclass(frozen=True)
class SpeedTrainer:
    """Fits a ``SpeedModel`` to mean segment speed, holding out ``test_share`` of the segments for testing."""

    name: ClassVar = "velocity_predictor"
    model_type: ClassVar = "regression"
    key_metric: ClassVar = "r2"

    features: Sequence[str] = SPEED_FEATURES
    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    max_bins: int = 64
    test_share: float = 0.2
    seed: int = DEFAULT_SEED
    min_rows: int = MIN_TRAINING_ROWS

    def split(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null feature or label, and add the ``is_test`` flag."""
        return with_test_flag(
            drop_incomplete_rows(df, [*self.features, SPEED_LABEL]),
            self.test_share,
            ROW_KEY,
            self.seed,
        )

    def fit(self, df: DataFrame) -> FitResult | None:
        """Fit the model. The scaling, bins and trees use only the training split."""
        df = self.split(df)
        is_training = ~F.col("is_test")
        columns = [*self.features, SPEED_LABEL]
        training_values = df.select(
            [
                F.when(is_training, F.col(name).cast("double")).alias(name)
                for name in columns
            ]
        )
        probabilities = F.lit(np.linspace(0, 1, self.max_bins + 1)[1:-1])
        quantile_agg = F.array(
            [
                F.percentile_approx(name, probabilities, 16 * self.max_bins)
                for name in self.features
            ]
        )
        stats = coalesce_splits(training_values).agg(
            F.count("*"),
            F.avg(SPEED_LABEL),
            quantile_agg,
            *Scaling.measures(self.features),
        )
        row_count, label_mean, quantiles, *scaling_stats = stats.first()
        if row_count < self.min_rows or label_mean is None:
            return None

        grid = Grid.at_quantiles(
            Scaling(list(self.features), *scaling_stats), quantiles
        )
        booster = Booster(
            label_mean, max(grid.shape), self.trees, self.depth, self.learning_rate
        )
        trees = booster.fit(self._cells(df.filter(is_training), grid))
        gains = np.bincount(
            trees.features.ravel(), trees.gains.ravel(), len(self.features)
        )
        model = SpeedModel(
            grid, label_mean, trees, (gains / (gains.sum() or 1)).tolist()
        )
        return FitResult(model, row_count, model.transform(df))

    def evaluate(self, fit_result: FitResult) -> dict[str, float]:
        """Compute MAE, RMSE and R-squared on the test split."""
        return (
            regression_report(fit_result.scored.filter("is_test"))
            .drop("pair_count")
            .first()
            .asDict()
        )

    def draws(self, df: DataFrame) -> DataFrame:
        """Emit each row once for every ``tree`` whose subsample includes it."""
        exploded = df.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        return exploded.filter(
            uniform("subsample", self.seed, ROW_KEY, "tree") < self.subsample
        )

    def _cells(self, training_df: DataFrame, grid: Grid) -> DataFrame:
        """Compute the row count and label sum per tree and grid cell.

        Rows are repartitioned by cell before subsampling so that each task aggregates few cells. Salting spreads
        hot cells across partitions.
        """
        bin_columns = [f"bin_{index}" for index in range(len(self.features))]
        bin_exprs = [
            F.col("bins")[index].alias(name) for index, name in enumerate(bin_columns)
        ]
        binned = grid.locate(training_df).select(ROW_KEY, SPEED_LABEL, *bin_exprs)
        num_salts = math.ceil(grid.scaling.row_count / ROWS_PER_TASK)
        num_partitions = max(num_salts, get_task_slots(training_df.sparkSession))
        repartitioned = binned.repartition(
            num_partitions, *bin_columns, F.pmod(F.xxhash64(ROW_KEY), num_salts)
        )
        aggregates = [F.count("*").alias("rows"), F.sum(SPEED_LABEL).alias("label_sum")]
        cell_stats = (
            self.draws(repartitioned).groupBy("tree", *bin_columns).agg(*aggregates)
        )
        return cell_stats.select(
            "tree", F.array(bin_columns).alias("bins"), "rows", "label_sum"
        )
