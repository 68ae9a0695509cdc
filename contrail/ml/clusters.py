"""The flight pattern model: k-means on speed, altitude, climb rate and number of observations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.ml import metrics
from contrail.ml.features import CLUSTER_FEATURES, MIN_TRAINING_ROWS
from contrail.ml.fitting import FitResult
from contrail.ml.kmeans import best_clusterings
from contrail.ml.scaling import Scaling
from contrail.operators.filters import drop_incomplete_rows
from contrail.operators.sampling import DEFAULT_SEED
from contrail.schemas import DOUBLE, INT, LONG, struct
from contrail.session import create_literal_df, run_concurrently


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in standardised space, with the number of training rows assigned to each."""

    outputs: ClassVar = ("cluster_id", "distance")

    scaling: Scaling
    centres: np.ndarray
    members: list[int]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centre and the ``distance`` to it."""
        sq_dists = F.array(
            [self.scaling.squared_distance(centre) for centre in self.centres.tolist()]
        )
        nearest = F.array_min("squares")
        outputs = {
            "cluster_id": (F.array_position("squares", nearest) - 1).cast("int"),
            "distance": F.sqrt(nearest),
        }
        return df.withColumn("squares", sq_dists).withColumns(outputs).drop("squares")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty cluster, with its centre in the original feature units."""
        centres = enumerate(
            zip(self.members, self.scaling.restore(self.centres).tolist(), strict=True)
        )
        return create_literal_df(
            spark,
            [
                (cluster_id, size, self.scaling.row_count, *centre)
                for cluster_id, (size, centre) in centres
                if size
            ],
            description_schema(self.scaling.features),
        )


@dataclass(frozen=True)
class ClusterTrainer:
    """Fits a ``ClusterModel``, keeping the best of ``starts`` k-means runs."""

    name: ClassVar = "flight_clusterer"
    model_type: ClassVar = "clustering"
    key_metric: ClassVar = "silhouette"

    features: Sequence[str] = CLUSTER_FEATURES
    clusters: int = 6
    starts: int = 20
    max_iterations: int = 300
    seed: int = DEFAULT_SEED
    min_rows: int = MIN_TRAINING_ROWS

    def fit(self, df: DataFrame) -> FitResult | None:
        """Fit the model. Clusters are sorted by their first feature to keep cluster IDs stable across refits."""
        df = drop_incomplete_rows(df, self.features)
        scaling = Scaling.fit(df, self.features)
        if scaling.row_count < max(self.min_rows, 1):
            return None
        best_by_k = best_clusterings(
            df, scaling, [self.clusters], self.starts, self.max_iterations, self.seed
        )
        best = best_by_k[self.clusters]
        order = np.argsort(best.centres[:, 0], kind="stable")
        model = ClusterModel(
            scaling, best.centres[order], best.members[order].astype(int).tolist()
        )
        return FitResult(model, scaling.row_count, model.transform(df))

    def evaluate(self, fit_result: FitResult) -> dict[str, float]:
        """Compute the mean silhouette score and the Davies-Bouldin index."""
        scored_df = fit_result.scored
        scaling = fit_result.model.scaling
        metric_fns = {
            "silhouette": lambda: metrics.silhouette(scored_df, scaling, seed=self.seed)
            .first()
            .silhouette,
            "davies_bouldin": lambda: metrics.davies_bouldin(scored_df, scaling)
            .first()
            .davies_bouldin,
        }
        return dict(
            zip(
                metric_fns,
                run_concurrently(scored_df.sparkSession, metric_fns.values()),
                strict=True,
            )
        )


def description_schema(features: Sequence[str]) -> StructType:
    """Return the output schema of ``ClusterModel.describe`` for the given features."""
    return struct(
        struct(cluster_id=INT, members=LONG, fitted_rows=LONG),
        metrics.centre_schema(features),
    )


def elbow_curve(
    df: DataFrame,
    features: Sequence[str] = CLUSTER_FEATURES,
    k_values: Sequence[int] = range(2, 10),
    starts: int = 10,
    max_iterations: int = 300,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the lowest inertia found for each k, skipping any k above the number of complete rows."""
    df = drop_incomplete_rows(df, features)
    scaling = Scaling.fit(df, features)
    valid_k_values = sorted(k for k in k_values if k <= scaling.row_count)
    best_by_k = (
        best_clusterings(df, scaling, valid_k_values, starts, max_iterations, seed)
        if valid_k_values
        else {}
    )
    return create_literal_df(
        df.sparkSession,
        [
            (k, scaling.row_count, clustering.inertia)
            for k, clustering in best_by_k.items()
        ],
        struct(k=INT, fitted_rows=LONG, inertia=DOUBLE),
    )
