"""Traffic summary metrics and breakdowns by country, hour and region.

Averages over segments or batches are unweighted: each row counts once, regardless of its observation count.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flight import UNKNOWN
from contrail.functions.times import ACTIVE_PERIOD, DAY, HOUR, MINUTE
from contrail.operators.filters import drop_incomplete_rows, recent
from contrail.operators.ranking import with_global_row_number_small, top_n

# Default lookback for dashboard panels. Only the time series panel uses a longer one.
PANEL_LOOKBACK = 30 * MINUTE

LEADERBOARD_LOOKBACK = HOUR


def filter_recent_segments(
    segments: DataFrame, now: datetime, span: timedelta = PANEL_LOOKBACK
) -> DataFrame:
    """Return segments updated within the last ``span``."""
    return recent(segments, "last_updated", now, span)


def summary_metrics(
    segments: DataFrame, now: datetime, span: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return one row of summary metrics, rounded for display."""
    rounded_columns = {
        "avg_speed_kmh": F.round("avg_speed_kmh", 1),
        "avg_altitude_m": F.round("avg_altitude_m"),
    }
    return compute_summary_metrics(
        filter_recent_segments(segments, now, span)
    ).withColumns(rounded_columns)


def compute_summary_metrics(segments: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys``: distinct aircraft and countries, mean speed and altitude, and on-ground observations."""
    return segments.groupBy(*keys).agg(
        F.count_distinct("icao24").alias("active_flights"),
        F.avg("avg_velocity_kmh").alias("avg_speed_kmh"),
        F.avg("avg_altitude").alias("avg_altitude_m"),
        F.count_distinct("origin_country").alias("countries"),
        F.sum("on_ground_count").alias("on_ground"),
    )


def active_flights(
    segments: DataFrame, now: datetime, span: timedelta = ACTIVE_PERIOD
) -> DataFrame:
    """Return one row with the distinct aircraft count and unrounded mean speed for the last ``span``."""
    return filter_recent_segments(segments, now, span).agg(
        F.count_distinct("icao24").alias("active_flights"),
        F.avg("avg_velocity_kmh").alias("avg_speed_kmh"),
    )


def busiest_countries(
    country_snapshots: DataFrame,
    now: datetime,
    span: timedelta = PANEL_LOOKBACK,
    limit: int = 30,
    include_unknown: bool = False,
) -> DataFrame:
    """Return the top countries by flight count. Batch counts are summed, so an aircraft counts once per batch."""
    snapshots_df = recent(country_snapshots, "snapshot_time", now, span)
    if not include_unknown:
        snapshots_df = drop_incomplete_rows(snapshots_df, ["origin_country"])
    order_by = [F.desc("flight_count"), F.asc_nulls_last("origin_country")]
    ranked_df = top_n(
        _aggregate_batch_metrics(snapshots_df, "origin_country"), order_by, limit
    )
    return ranked_df.select(
        "origin_country", "place", "flight_count", "avg_altitude", "avg_velocity"
    )


def leaderboard(
    country_snapshots: DataFrame,
    now: datetime,
    span: timedelta = LEADERBOARD_LOOKBACK,
    limit: int = 20,
) -> DataFrame:
    """Return ``busiest_countries`` with a longer default lookback and a smaller default limit."""
    return busiest_countries(country_snapshots, now, span, limit)


def time_series(hourly: DataFrame, now: datetime, span: timedelta = DAY) -> DataFrame:
    """Aggregate traffic for each hour starting in the last ``span``. ``hourly`` may be at hour or batch grain."""
    return _aggregate_batch_metrics(
        recent(hourly, "bucket", now, span), "bucket"
    ).withColumnRenamed("bucket", "hour_start")


def distinct_countries(
    segments: DataFrame, now: datetime, span: timedelta = PANEL_LOOKBACK
) -> DataFrame:
    """Return the country filter options: recently seen countries, numbered in code point order."""
    countries_df = (
        drop_incomplete_rows(
            filter_recent_segments(segments, now, span), ["origin_country"]
        )
        .select("origin_country")
        .distinct()
    )
    return with_global_row_number_small(
        countries_df, [F.asc("origin_country")]
    ).withColumn("place", F.col("place").cast("int"))


def countries_by_aircraft(observations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top countries by distinct aircraft count, deduplicated across batches."""
    by_country = drop_incomplete_rows(observations, ["origin_country"]).groupBy(
        "origin_country"
    )
    counts_df = by_country.agg(F.count_distinct("icao24").alias("aircraft"))
    ranked_df = top_n(counts_df, [F.desc("aircraft"), F.asc("origin_country")], limit)
    return ranked_df.select("origin_country", "place", "aircraft")


def region_summary(
    segments: DataFrame, now: datetime, span: timedelta = PANEL_LOOKBACK
) -> DataFrame:
    """Rank regions by descending aircraft count, with mean speed and altitude. Null means are filled with 0."""
    row_number = F.row_number().over(
        Window.orderBy(F.desc("flight_count"), "flight_region")
    )
    regions_df = _aggregate_by_region(
        filter_recent_segments(segments, now, span)
    ).fillna(0.0, ["avg_speed", "avg_altitude"])
    return regions_df.select(
        "flight_region",
        row_number.alias("place"),
        "flight_count",
        F.col("avg_speed").alias("avg_velocity"),
        "avg_altitude",
    )


def region_index(
    segments: DataFrame, now: datetime, span: timedelta = PANEL_LOOKBACK
) -> DataFrame:
    """Express each known region's aircraft count and mean speed as a percentage of the maximum across regions."""
    regions_df = _aggregate_by_region(
        filter_recent_segments(segments, now, span).filter(
            F.col("flight_region") != UNKNOWN
        )
    )
    index_metrics = {"count_index": "flight_count", "speed_index": "avg_speed"}
    global_window = Window.partitionBy()
    return regions_df.withColumns(
        {
            name: 100 * F.try_divide(metric, F.max(metric).over(global_window))
            for name, metric in index_metrics.items()
        }
    )


def _aggregate_batch_metrics(batch_metrics: DataFrame, key: str) -> DataFrame:
    return batch_metrics.groupBy(key).agg(
        F.sum("flight_count").alias("flight_count"),
        F.avg("avg_velocity").alias("avg_velocity"),
        F.avg("avg_altitude").alias("avg_altitude"),
    )


def _aggregate_by_region(segments: DataFrame) -> DataFrame:
    """Aggregate segments by region. There are only eight regions, so unpartitioned windows over the result are safe."""
    return (
        drop_incomplete_rows(segments, ["flight_region"])
        .groupBy("flight_region")
        .agg(
            F.count_distinct("icao24").alias("flight_count"),
            F.avg("avg_velocity_kmh").alias("avg_speed"),
            F.avg("avg_altitude").alias("avg_altitude"),
        )
    )
