"""Plans for preprocessing training data and evaluating stored model scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs.training import TRAINERS
from contrail.ml import features, metrics
from contrail.ml.features import (
    CLUSTER_FEATURES,
    OPTIONAL_MEASURES,
    ROW_KEY,
    SPEED_LABEL,
    Medians,
)
from contrail.ml.scaling import Scaling
from contrail.ml.speed import SpeedTrainer
from contrail.operators import alerts, profiling
from contrail.operators.filters import drop_incomplete_rows
from contrail.plans.inputs import training_rows
from contrail.sources.capture import CAPTURE_TIME, SEGMENTS

SEGMENT_MEASURES = (
    "baro_altitude",
    "avg_velocity_kmh",
    "max_velocity_kmh",
    "avg_altitude",
    "max_altitude",
    "avg_vertical_rate",
    "observation_count",
    "on_ground_count",
)
DERIVED_FEATURES = ("on_ground_ratio", "altitude_log", "speed_delta")


def training_set(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return valid segments from the last week, with their model features."""
    dimension_columns = (
        ROW_KEY,
        "icao24",
        "origin_country",
        "altitude_level",
        "flight_region",
    )
    fallback_columns = ("vertical_rate", "true_track")
    return training_rows(spark, capture, now).select(
        *dimension_columns, *SEGMENT_MEASURES, *DERIVED_FEATURES, *fallback_columns
    )


def training_set_statistics(spark: SparkSession, capture: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for the measures and derived features of all valid segments."""
    return profiling.describe(
        features.study_set(SEGMENTS.read(spark, capture)),
        SEGMENT_MEASURES + DERIVED_FEATURES,
    )


def complete_case_gate(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Check whether each model has enough training rows with no missing features."""
    features_by_model = {trainer.name: trainer.features for trainer in TRAINERS}
    return features.check_completeness(
        training_rows(spark, capture, now), features_by_model
    )


def median_impute(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Impute missing optional measures in the training data with exact medians."""
    measures_df = training_rows(spark, capture, now).select(ROW_KEY, *OPTIONAL_MEASURES)
    return Medians.fit(measures_df, OPTIONAL_MEASURES).fill(measures_df)


def train_test_split(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Randomly split the speed model's input 80/20 into training and test rows, flagged by ``is_test``."""
    return (
        SpeedTrainer()
        .split(training_rows(spark, capture, now))
        .select(ROW_KEY, SPEED_LABEL, "is_test")
    )


def standard_scale(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Standardise the clustering features of complete training rows to z-scores."""
    complete_df = drop_incomplete_rows(
        training_rows(spark, capture, now), CLUSTER_FEATURES
    )
    scaled_df = complete_df.select(
        ROW_KEY, *Scaling.fit(complete_df, CLUSTER_FEATURES).columns()
    )
    return scaled_df.toDF(
        ROW_KEY, "velocity_z", "altitude_z", "vertical_rate_z", "count_z"
    )


def regression_report(spark: SparkSession, capture: str) -> DataFrame:
    """Compute regression metrics for the stored speed predictions against observed speeds."""
    return metrics.regression_report(SEGMENTS.read(spark, capture))


def cluster_davies_bouldin(spark: SparkSession, capture: str) -> DataFrame:
    """Profile the stored clusters and compute their Davies-Bouldin index."""
    return metrics.davies_bouldin(*_read_clustered_segments(spark, capture))


def cluster_silhouette(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the mean silhouette score of the stored clusters."""
    return metrics.silhouette(*_read_clustered_segments(spark, capture))


def anomaly_rate(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the proportion of stored anomaly scores flagged as anomalous."""
    return alerts.anomaly_rate(SEGMENTS.read(spark, capture))


def anomaly_histogram(spark: SparkSession, capture: str) -> DataFrame:
    """Compute a 50-bin histogram of the stored anomaly scores."""
    return alerts.score_histogram(SEGMENTS.read(spark, capture))


def _read_clustered_segments(
    spark: SparkSession, capture: str
) -> tuple[DataFrame, Scaling]:
    clustered_df = drop_incomplete_rows(
        SEGMENTS.read(spark, capture), ["cluster_id", *CLUSTER_FEATURES]
    )
    return clustered_df, Scaling.fit(clustered_df, CLUSTER_FEATURES)
