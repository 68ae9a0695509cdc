"""Queries over recent positions for the world map, density map, globe and cluster plot."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import MINUTE
from contrail.operators.filters import drop_incomplete_rows, located
from contrail.operators.ranking import newest, latest_n_per_group
from contrail.operators.traffic import PANEL_LOOKBACK, filter_recent_segments

MAP_LOOKBACK = 15 * MINUTE
MAP_LIMIT = 2_000
MAP_COLUMNS = (
    "segment_id",
    "place",
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude",
    "avg_velocity_kmh",
    "altitude_level",
    "flight_region",
    "cluster_id",
    "anomaly_score",
)

# Values displayed on the map in place of nulls.
DISPLAY_DEFAULTS = {
    "callsign": "N/A",
    "origin_country": "Unknown",
    "baro_altitude": 0.0,
    "avg_velocity_kmh": 0.0,
}


def flight_map(
    segments: DataFrame,
    now: datetime,
    country: str | None = None,
    span: timedelta = MAP_LOOKBACK,
    limit: int = MAP_LIMIT,
) -> DataFrame:
    """Return the latest positions for display, optionally filtered by country. Aircraft are not deduplicated."""
    positions = located(filter_recent_segments(segments, now, span))
    if country:
        positions = positions.filter(F.col("origin_country") == country)
    return (
        newest(positions, "last_updated", "segment_id", limit)
        .select(*MAP_COLUMNS)
        .fillna(DISPLAY_DEFAULTS)
    )


def build_flight_map_by_country(
    segments: DataFrame,
    now: datetime,
    span: timedelta = MAP_LOOKBACK,
    limit: int = MAP_LIMIT,
) -> DataFrame:
    """Return the latest positions per non-blank country, so that changing the map's filter needs no new query."""
    positions = located(filter_recent_segments(segments, now, span)).filter(
        F.col("origin_country") != ""
    )
    return latest_n_per_group(
        positions, "origin_country", "last_updated", "segment_id", limit
    ).select(*MAP_COLUMNS)


def weighted_positions(
    segments: DataFrame,
    now: datetime,
    span: timedelta = PANEL_LOOKBACK,
    missing_weight: float = 1.0,
) -> DataFrame:
    """Return every recent position, with its speed as ``weight``."""
    weight = F.coalesce("avg_velocity_kmh", F.lit(missing_weight)).alias("weight")
    return located(filter_recent_segments(segments, now, span)).select(
        "segment_id", "longitude", "latitude", weight
    )


def density_grid(
    segments: DataFrame,
    now: datetime,
    span: timedelta = PANEL_LOOKBACK,
    cell_degrees: float = 1.0,
    missing_weight: float = 500.0,
) -> DataFrame:
    """Count recent positions and sum their speeds in each cell of a longitude-latitude grid."""
    return (
        weighted_positions(segments, now, span, missing_weight)
        .groupBy(
            F.floor(F.col("longitude") / cell_degrees).alias("lon_cell"),
            F.floor(F.col("latitude") / cell_degrees).alias("lat_cell"),
        )
        .agg(F.count("*").alias("segments"), F.sum("weight").alias("total_weight"))
    )


def globe_positions(
    segments: DataFrame, now: datetime, span: timedelta = PANEL_LOOKBACK
) -> DataFrame:
    """Return every recent position with its callsign, speed and altitude band."""
    positions = located(filter_recent_segments(segments, now, span))
    return positions.select(
        "segment_id",
        "callsign",
        "longitude",
        "latitude",
        "avg_velocity_kmh",
        "altitude_level",
    )


def cluster_points(
    segments: DataFrame, now: datetime, span: timedelta = PANEL_LOOKBACK
) -> DataFrame:
    """Return the recent segments that can be plotted by speed and altitude, labelled with their stored cluster."""
    required_columns = ["cluster_id", "longitude", "avg_velocity_kmh", "avg_altitude"]
    return drop_incomplete_rows(
        filter_recent_segments(segments, now, span), required_columns
    ).select(
        "segment_id",
        "icao24",
        "callsign",
        "longitude",
        "latitude",
        "avg_velocity_kmh",
        "avg_altitude",
        F.col("cluster_id").cast("string").alias("cluster_label"),
        "anomaly_score",
        "predicted_velocity",
    )
