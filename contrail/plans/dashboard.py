"""Plans for individual dashboard panels and visual report views, and for building each full set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.times import HOUR
from contrail.jobs import reports
from contrail.jobs.history import CapturedHistory
from contrail.operators import alerts, distributions, maps, traffic
from contrail.plans.inputs import create_warehouse
from contrail.plans.warehouse import country_snapshot
from contrail.sources.capture import CAPTURE_TIME, SEGMENTS


def summary_metrics(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return summary metrics for the last 10 minutes."""
    return traffic.summary_metrics(SEGMENTS.read(spark, capture), now)


def active_flights(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the distinct aircraft count and mean speed for the last 5 minutes."""
    return traffic.active_flights(SEGMENTS.read(spark, capture), now)


def flight_map(
    spark: SparkSession,
    capture: str,
    now: datetime = CAPTURE_TIME,
    country: str | None = None,
) -> DataFrame:
    """Return the latest 2,000 positions for the world map."""
    return maps.flight_map(SEGMENTS.read(spark, capture), now, country)


def flight_map_by_country(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the map positions for each country filter option."""
    return maps.build_flight_map_by_country(SEGMENTS.read(spark, capture), now)


def country_traffic(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the top 30 countries by flight count for the last 30 minutes."""
    return traffic.busiest_countries(country_snapshot(spark, capture), now)


def country_leaderboard(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the top 20 countries by flight count for the last hour."""
    return traffic.leaderboard(country_snapshot(spark, capture), now)


def country_top_ten(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the top 10 countries by flight count for the last hour, ranking unknown countries as one group."""
    ranked_df = traffic.busiest_countries(
        country_snapshot(spark, capture), now, HOUR, limit=10, include_unknown=True
    )
    return ranked_df.select("origin_country", "place", "flight_count")


def velocity_histogram(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return a histogram of mean segment speed in 50 km/h bins for the last 30 minutes."""
    return distributions.segment_speed_histogram(
        traffic.filter_recent_segments(SEGMENTS.read(spark, capture), now)
    )


def altitude_share(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the count and share of segments in each altitude band for the last 30 minutes."""
    return distributions.band_shares(
        traffic.filter_recent_segments(SEGMENTS.read(spark, capture), now), "segments"
    )


def traffic_time_series(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME, hours: int = 24
) -> DataFrame:
    """Return the hourly flight count, mean speed and mean altitude for the last ``hours`` hours."""
    span = hours * HOUR
    return traffic.time_series(
        CapturedHistory(spark, capture).hours(now - span), now, span
    )


def distinct_countries(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the distinct countries seen in the last 30 minutes, numbered in name order."""
    return traffic.distinct_countries(SEGMENTS.read(spark, capture), now)


def region_summary(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return traffic metrics per world region for the last 30 minutes."""
    return traffic.region_summary(SEGMENTS.read(spark, capture), now)


def region_index(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return each known region's traffic and speed as a percentage of the maximum across regions."""
    return traffic.region_index(SEGMENTS.read(spark, capture), now)


def heatmap_points(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return speed-weighted positions for the last 30 minutes."""
    return maps.weighted_positions(SEGMENTS.read(spark, capture), now)


def geo_density_grid(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return speed-weighted traffic on a one-degree grid for the last 30 minutes."""
    return maps.density_grid(SEGMENTS.read(spark, capture), now)


def globe_positions(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return positions from the last 30 minutes for the globe view."""
    return maps.globe_positions(SEGMENTS.read(spark, capture), now)


def cruise_filter(spark: SparkSession, capture: str) -> DataFrame:
    """Return the speed and altitude of all segments that meet the cruise thresholds, regardless of age."""
    cruising_df = distributions.filter_cruising_segments(SEGMENTS.read(spark, capture))
    return cruising_df.select("segment_id", "avg_velocity_kmh", "avg_altitude")


def speed_altitude_density(spark: SparkSession, capture: str) -> DataFrame:
    """Bin all cruising segments into a 40 by 40 grid of speed and altitude."""
    return distributions.speed_altitude_density(SEGMENTS.read(spark, capture))


def cluster_points(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return segments from the last 30 minutes with their stored cluster assignments and scores."""
    return maps.cluster_points(SEGMENTS.read(spark, capture), now)


def anomaly_alerts(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the 50 most anomalous segments from the last 30 minutes."""
    return alerts.alerts(SEGMENTS.read(spark, capture), now)


def anomaly_history(spark: SparkSession, capture: str) -> DataFrame:
    """Rank all anomalous segments, regardless of age."""
    return alerts.history(SEGMENTS.read(spark, capture))


def dashboard_refresh(
    spark: SparkSession,
    capture: str,
    now: datetime = CAPTURE_TIME,
    country: str | None = None,
    hours: int = 24,
) -> DataFrame:
    """Write all 11 dashboard panels and return the row count and total for each."""
    panels = reports.refresh_dashboard(
        CapturedHistory(spark, capture), create_warehouse(spark), now, country, hours
    )
    return reports.summarize_counts(panels, "panel")


def visual_report(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Write the six visual report views and return the row count and total for each."""
    views = reports.build_visuals(
        CapturedHistory(spark, capture), create_warehouse(spark), now
    )
    return reports.summarize_counts(views, "view_name")
