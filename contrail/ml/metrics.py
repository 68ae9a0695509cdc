"""Evaluation metrics for regression and clustering models."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.features import coalesce_zero, ratio
from contrail.ml.features import ROW_KEY, SPEED_LABEL
from contrail.ml.points import to_matrix, to_points
from contrail.ml.scaling import Scaling
from contrail.operators.filters import drop_incomplete_rows
from contrail.operators.joins import join_lookup
from contrail.operators.sampling import DEFAULT_SEED, sample
from contrail.schemas import DOUBLE, struct
from contrail.session import checkpoint_aggregate

# Approximate number of clusters per block in the Davies-Bouldin self-join.
BLOCK_CLUSTERS = 1_000

# Number of points per block; small enough for their distances to all probes to fit in the CPU cache.
BLOCK_ROWS = 32

DISTANCE_TALLY = (
    "probe long, cluster_id long, is_own boolean, distance double, members long"
)


def regression_report(
    rows: DataFrame, actual: str = SPEED_LABEL, predicted: str = "predicted_velocity"
) -> DataFrame:
    """Return one row with MAE, RMSE and R^2 over non-null pairs. R^2 is 1 or 0 if the actual values are constant."""
    error = F.col(actual) - F.col(predicted)
    mse = F.avg(error * error)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return drop_incomplete_rows(rows, [actual, predicted]).agg(
        F.count("*").alias("pair_count"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.count("*") > 1, r2.otherwise((mse == 0).cast("double"))).alias("r2"),
    )


def actual_vs_predicted(
    scored: DataFrame, size: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of actual and predicted speeds, with axis bounds that cover the full dataset."""
    pairs = scored.select(
        ROW_KEY,
        F.col(SPEED_LABEL).alias("actual"),
        F.col("predicted_velocity").alias("predicted"),
    )
    min_max_aggs = [
        F.min(F.least("actual", "predicted")),
        F.max(F.greatest("actual", "predicted")),
    ]
    pair_count, low, high = pairs.agg(F.count("*"), *min_max_aggs).first()
    bounds = {
        "axis_low": F.lit(low).cast("double"),
        "axis_high": F.lit(high).cast("double"),
    }
    return sample(pairs, size, ROW_KEY, seed, pair_count).withColumns(bounds)


def centre_schema(features: Sequence[str]) -> StructType:
    """Return the schema of a cluster centre in the original feature units."""
    return struct(
        **{f"centre_{name.removeprefix('avg_')}": DOUBLE for name in features}
    )


def davies_bouldin(rows: DataFrame, scaling: Scaling) -> DataFrame:
    """Return the centre, scatter and maximum similarity ratio per ``cluster_id``, plus the mean of those ratios.

    Distances are Euclidean in standardised space (Davies and Bouldin, "A cluster separation measure", 1979).
    """
    names = centre_schema(scaling.features).names
    centre_aggs = [
        F.avg(feature).alias(name)
        for feature, name in zip(scaling.features, names, strict=True)
    ]
    clusters_df = rows.groupBy("cluster_id").agg(
        F.count("*").alias("members"), *centre_aggs
    )
    axes = {
        f"axis_{axis}": scaled
        for axis, scaled in enumerate(replace(scaling, features=names).columns())
    }
    clusters_df = checkpoint_aggregate(clusters_df.withColumns(axes))
    distance = F.sqrt(scaling.squared_distance([F.col(axis) for axis in axes]))
    joined_df = join_lookup(
        rows.select("cluster_id", *scaling.features, ROW_KEY), clusters_df, "cluster_id"
    )
    stats_df = checkpoint_aggregate(
        joined_df.groupBy(clusters_df.columns).agg(F.avg(distance).alias("scatter"))
    )

    num_blocks = 1 + stats_df.count() // BLOCK_CLUSTERS
    left_df = stats_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    right_df = stats_df.select(
        F.pmod(F.hash("cluster_id"), num_blocks).alias("block"),
        F.struct("*").alias("other"),
    )
    separation = F.sqrt(sum((F.col(axis) - F.col("other")[axis]) ** 2 for axis in axes))
    max_ratio = F.max(
        ratio(F.col("scatter") + F.col("other.scatter"), separation)
    ).alias("worst_ratio")
    ratios_df = (
        left_df.join(right_df, "block")
        .groupBy("cluster_id", "members", *names, "scatter")
        .agg(max_ratio)
    )
    return ratios_df.withColumn(
        "davies_bouldin", ratios_df.agg(F.avg("worst_ratio")).scalar()
    )


def silhouette(
    rows: DataFrame, scaling: Scaling, num_probes: int = 2_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row with the row count, cluster count and mean silhouette score (Rousseeuw, 1987).

    Scores are computed for ``num_probes`` sampled rows from their Euclidean distances to all rows. The mean has a
    standard error below 1 / sqrt(num_probes), and is exact if the sample covers every row. ``scaling`` must have been
    fitted on ``rows``.
    """
    points = to_points(rows, scaling, ROW_KEY, "cluster_id")
    probes = sample(points, num_probes, ROW_KEY, seed, scaling.row_count).toArrow()
    per_cluster_df = (
        _partial_distance_sums(points.drop(ROW_KEY), probes, scaling.features)
        .groupBy("probe", "cluster_id", "is_own")
        .agg(F.sum("distance").alias("distance"), F.sum("members").alias("members"))
    )
    intra_dist = F.max(
        F.when(F.col("is_own"), F.try_divide("distance", F.col("members") - 1))
    )
    inter_dist = F.min(F.when(~F.col("is_own"), F.col("distance") / F.col("members")))
    per_probe_df = per_cluster_df.groupBy("probe").agg(
        F.sum("members").alias("row_count"),
        F.count("*").alias("clusters"),
        ratio(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)).alias(
            "silhouette"
        ),
    )
    counts = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in ("row_count", "clusters")
    ]
    return per_probe_df.agg(
        *counts, coalesce_zero(F.avg("silhouette")).alias("silhouette")
    )


def _partial_distance_sums(
    points: DataFrame, probes: pa.Table, features: list[str]
) -> DataFrame:
    """Compute the point count and the sum of distances to the probe for each batch, probe and cluster."""
    targets = to_matrix(probes, features)
    probe_cluster_ids = probes["cluster_id"].to_numpy()

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch, features)
            cluster_ids = batch["cluster_id"].to_numpy()
            for cluster_id in np.unique(cluster_ids):
                is_member = cluster_ids == cluster_id
                yield pa.record_batch(
                    {
                        "probe": np.arange(len(targets)),
                        "cluster_id": np.full(len(targets), cluster_id, np.int64),
                        "is_own": probe_cluster_ids == cluster_id,
                        "distance": _summed_distances(targets, matrix[is_member]),
                        "members": np.full(len(targets), is_member.sum()),
                    }
                )

    return points.mapInArrow(aggregate_batches, DISTANCE_TALLY)


def _summed_distances(targets: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Sum each target's distances to all points, using |p - t|^2 = dot((p, |p|^2, 1), (-2t, 1, |t|^2))."""
    left = np.column_stack(
        [points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    right = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), np.square(targets).sum(axis=1)]
    )
    totals = np.zeros(len(targets))
    for offset in range(0, len(points), BLOCK_ROWS):
        sq_dists = left[offset : offset + BLOCK_ROWS] @ right
        totals += np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists).sum(axis=0)
    return totals
