"""Plans for exploratory analysis, feature engineering and approximate statistics over the full history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs import reports
from contrail.jobs.history import CapturedHistory
from contrail.operators import distributions, observations, profiling, traffic
from contrail.operators.observations import (
    CANDIDATE_FEATURES,
    EXPLORATION_LOOKBACK,
    FEATURE_LOOKBACK,
    MEASURES,
)
from contrail.plans.inputs import (
    read_enriched_observations,
    read_recent_enriched_observations,
    create_warehouse,
)
from contrail.sources.capture import CAPTURE_TIME, OBSERVATIONS


def latest_observations(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the latest 5,000 observations from the last hour."""
    return observations.latest(
        observations.filter_recent_observations(OBSERVATIONS.read(spark, capture), now)
    )


def located_positions(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return all non-null positions observed in the last hour."""
    return observations.positions(
        read_recent_enriched_observations(spark, capture, now, EXPLORATION_LOOKBACK)
    )


def observation_statistics(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each measure over the last hour."""
    return profiling.describe(
        read_recent_enriched_observations(spark, capture, now, EXPLORATION_LOOKBACK),
        MEASURES,
    )


def missing_values(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Count nulls per column in the last hour's observations."""
    return profiling.missing_values(
        observations.filter_recent_observations(OBSERVATIONS.read(spark, capture), now)
    )


def top_countries_by_aircraft(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the top 20 countries by distinct aircraft count in the last hour."""
    return traffic.countries_by_aircraft(
        observations.filter_recent_observations(OBSERVATIONS.read(spark, capture), now)
    )


def altitude_frequencies(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Compute the count and percentage of observations per altitude band over the last hour."""
    return distributions.band_shares(
        read_recent_enriched_observations(spark, capture, now, EXPLORATION_LOOKBACK),
        "observations",
    )


def airborne_sample(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Randomly sample up to 2,000 observations of moving aircraft from the last hour."""
    return observations.airborne_sample(
        read_recent_enriched_observations(spark, capture, now, EXPLORATION_LOOKBACK)
    )


def exploration_report(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Write all exploratory analysis results and return the summary metrics."""
    return reports.summarize_exploration(
        reports.explore(CapturedHistory(spark, capture), create_warehouse(spark), now)
    )


def feature_slice(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Select the feature engineering inputs from the last two hours of enriched observations."""
    return read_recent_enriched_observations(
        spark, capture, now, FEATURE_LOOKBACK
    ).select(*observations.FEATURE_INPUTS)


def speed_histogram(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Compute a speed histogram with 30 km/h bins over the last two hours."""
    return distributions.observed_speed_histogram(
        read_recent_enriched_observations(spark, capture, now, FEATURE_LOOKBACK)
    )


def heading_histogram(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Compute a heading histogram with 36 compass sectors over the last two hours."""
    return distributions.heading_histogram(
        read_recent_enriched_observations(spark, capture, now, FEATURE_LOOKBACK)
    )


def status_speed_box(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Compute box plot statistics for speed by ground/airborne status over the last two hours."""
    return distributions.status_speed_box(
        read_recent_enriched_observations(spark, capture, now, FEATURE_LOOKBACK)
    )


def correlation_matrix(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Compute pairwise correlations between the candidate features over the last two hours."""
    features_df = observations.feature_table(
        read_recent_enriched_observations(spark, capture, now, FEATURE_LOOKBACK)
    )
    return profiling.correlations(features_df, CANDIDATE_FEATURES)


def feature_summary(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Compute count, mean, stddev, min and max for each candidate feature over the last two hours."""
    features_df = observations.feature_table(
        read_recent_enriched_observations(spark, capture, now, FEATURE_LOOKBACK)
    )
    return profiling.summarize(features_df, CANDIDATE_FEATURES, "feature")


def feature_table_build(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Write all feature engineering results and return the features for each observation."""
    features_df = reports.build_features(
        CapturedHistory(spark, capture), create_warehouse(spark), now
    )["feature_table"]
    engineered_columns = [
        name for name in features_df.columns if name not in observations.FEATURE_INPUTS
    ]
    return features_df.select("observation_id", "velocity_kmh", *engineered_columns)


def approx_hourly_aircraft(spark: SparkSession, capture: str) -> DataFrame:
    """Compute approximate distinct aircraft counts per hour, per day and over the full history."""
    return profiling.approximate_distinct_aircraft(OBSERVATIONS.read(spark, capture))


def approx_observation_quartiles(spark: SparkSession, capture: str) -> DataFrame:
    """Compute approximate quartiles for each measure over the full history."""
    return profiling.approximate_quartiles(
        read_enriched_observations(spark, capture), MEASURES
    )
