"""Sessionization of each aircraft's observations into flights, split on inactivity gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.times import MINUTE, from_epoch
from contrail.operators.layers import POSITION_COLUMNS
from contrail.schemas import FLIGHT_SESSION

SESSION_GAP = 30 * MINUTE

LAST_NON_NULL_COLUMNS = ("callsign", "origin_country", *POSITION_COLUMNS)

# Output column -> source column for per-session averages and maxima.
AVG_COLUMNS = {
    "avg_velocity_kmh": "velocity_kmh",
    "avg_altitude": "baro_altitude",
    "avg_vertical_rate": "vertical_rate",
}
MAX_COLUMNS = {"max_velocity_kmh": "velocity_kmh", "max_altitude": "baro_altitude"}


def flight_sessions(observations: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate enriched observations into one row per aircraft session, splitting on event-time gaps over ``gap``.

    Rows with a null event time are dropped. The rest are pre-aggregated into time buckets too short to contain a
    session break, so the gap-detection window sees at most one row per aircraft and bucket, however dense the input.
    """
    gap_seconds = int(gap.total_seconds())
    event_time = F.col("event_timestamp")

    def to_timestamped_value(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull(),
            F.struct(event_time, "observation_id", F.col(name).alias("value")),
        )

    max_inputs = (
        {"last": event_time}
        | {name: to_timestamped_value(name) for name in LAST_NON_NULL_COLUMNS}
        | MAX_COLUMNS
    )
    additive_aggs = {
        "observation_count": F.count("*"),
        "on_ground_count": F.count_if("on_ground"),
    }
    for name, source_column in AVG_COLUMNS.items():
        additive_aggs |= {
            f"{name}_sum": F.sum(source_column),
            f"{name}_count": F.count(source_column),
        }

    by_bucket = observations.filter(event_time.isNotNull()).groupBy(
        "icao24", F.try_subtract(event_time, F.pmod(event_time, gap_seconds + 1))
    )
    buckets_df = by_bucket.agg(
        F.min(event_time).alias("first"),
        *[F.max(value).alias(name) for name, value in max_inputs.items()],
        *[expr.alias(name) for name, expr in additive_aggs.items()],
    )
    aircraft_window = Window.partitionBy("icao24").orderBy("first")
    is_same_session = (
        F.try_subtract("first", F.lag("last").over(aircraft_window)) <= gap_seconds
    )
    boundaries_df = buckets_df.withColumn(
        "opens", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    sessions_df = (
        boundaries_df.withColumn("start", F.max("opens").over(aircraft_window))
        .groupBy("icao24", "start")
        .agg(
            *[F.max(name).alias(name) for name in max_inputs],
            *[F.sum(name).alias(name) for name in additive_aggs],
        )
    )
    output_columns = {
        "session_start": from_epoch(F.col("start")),
        "session_end": from_epoch(F.col("last")),
    }
    output_columns |= {name: F.col(name)["value"] for name in LAST_NON_NULL_COLUMNS}
    output_columns |= {
        name: F.try_divide(f"{name}_sum", f"{name}_count") for name in AVG_COLUMNS
    }
    return sessions_df.withColumns(output_columns).select(FLIGHT_SESSION.names)
