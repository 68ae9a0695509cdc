"""Filters, samples and feature engineering for enriched observations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import features, flight
from contrail.functions.times import HOUR
from contrail.operators.distributions import FLYING_KMH
from contrail.operators.filters import drop_incomplete_rows, located, recent
from contrail.operators.ranking import newest
from contrail.operators.sampling import DEFAULT_SEED, sample

EXPLORATION_LOOKBACK = HOUR
FEATURE_LOOKBACK = 2 * HOUR

# Numeric columns profiled in the exploration report.
MEASURES = (
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity_kmh",
    "true_track",
    "vertical_rate",
)

# Candidate model inputs compared in the feature report.
CANDIDATE_FEATURES = (
    "baro_altitude",
    "velocity_kmh",
    "true_track",
    "vertical_rate",
    "altitude_log",
    "velocity_log",
    "heading_sin",
    "heading_cos",
)

# Observation columns passed through to the feature table.
FEATURE_INPUTS = (
    "observation_id",
    "ingested_at",
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude",
    "geo_altitude",
    "on_ground",
    "velocity",
    "velocity_kmh",
    "true_track",
    "vertical_rate",
    "altitude_level",
    "flight_region",
)


def filter_recent_observations(
    observations: DataFrame, now: datetime, span: timedelta = EXPLORATION_LOOKBACK
) -> DataFrame:
    """Return observations ingested within the last ``span``, regardless of event time."""
    return recent(observations, "ingested_at", now, span)


def latest(observations: DataFrame, limit: int = 5_000) -> DataFrame:
    """Return the ``limit`` most recently ingested observations."""
    return newest(observations, "ingested_at", "observation_id", limit).drop("place")


def positions(observations: DataFrame) -> DataFrame:
    """Select the map display columns for observations that have both coordinates."""
    return located(observations).select(
        "observation_id",
        "longitude",
        "latitude",
        "callsign",
        "origin_country",
        "baro_altitude",
        "velocity_kmh",
    )


def airborne_sample(
    observations: DataFrame, size: int = 2_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of observations above ``FLYING_KMH`` that have an altitude, for a scatter plot."""
    airborne_df = drop_incomplete_rows(observations, ["baro_altitude"]).filter(
        F.col("velocity_kmh") > FLYING_KMH
    )
    points_df = airborne_df.select(
        "observation_id", "origin_country", "velocity_kmh", "baro_altitude"
    )
    return sample(points_df, size, "observation_id", seed)


def feature_table(observations: DataFrame) -> DataFrame:
    """Derive speed, altitude, heading and status features for each observation."""
    speed = F.col("velocity_kmh")
    altitude = F.col("baro_altitude")
    heading = features.heading_radians(F.col("true_track"))
    return observations.select(*FEATURE_INPUTS).withColumns(
        {
            "velocity_kmh_recalc": flight.mps_to_kmh(F.col("velocity")),
            "velocity_log": features.log_scale(speed),
            "velocity_bin": features.speed_class(speed),
            "altitude_class": flight.altitude_level(altitude),
            "altitude_log": features.log_scale(altitude),
            "altitude_geo_diff": features.gap(F.col("geo_altitude"), altitude),
            "heading_rad": heading,
            "heading_sin": F.sin(heading),
            "heading_cos": F.cos(heading),
            "status": features.ground_status(F.col("on_ground")),
        }
    )
