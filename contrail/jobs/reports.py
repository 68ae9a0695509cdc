"""The dashboard refresh and the exploration, feature and visualization reports.

Each job writes its results to ``reports/<report>/<name>`` in the warehouse, overwriting the previous run, and
returns the written tables by name. An empty result is written as an empty table, with no placeholder rows.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import DAY, HOUR
from contrail.jobs.history import History
from contrail.operators import (
    alerts,
    distributions,
    maps,
    observations,
    profiling,
    sessions,
    traffic,
)
from contrail.operators.digests import table_totals, union_all
from contrail.schemas import OBSERVATION
from contrail.session import run_concurrently
from contrail.sources.warehouse import Warehouse

# The count column of each panel or view that has one.
COUNT_COLUMNS = {
    "summary_metrics": "active_flights",
    "country_traffic": "flight_count",
    "country_leaderboard": "flight_count",
    "traffic_time_series": "flight_count",
    "region_summary": "flight_count",
    "region_index": "flight_count",
    "velocity_histogram": "segments",
    "altitude_share": "segments",
    "geo_density_grid": "segments",
    "speed_altitude_density": "segments",
}


def store_report(
    warehouse: Warehouse, report: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write a report's tables concurrently, so that small jobs use the cores that large ones leave idle."""

    def write_table(name: str) -> DataFrame:
        return warehouse.report_table(report, name).replace(builders[name]())

    tables = run_concurrently(
        warehouse.spark, [partial(write_table, name) for name in builders]
    )
    return dict(zip(builders, tables, strict=True))


def refresh_dashboard(
    history: History,
    warehouse: Warehouse,
    now: datetime,
    country: str | None = None,
    hours: int = 24,
    alert_threshold: float = alerts.ALERT_THRESHOLD,
) -> dict[str, DataFrame]:
    """Refresh all eleven panels as of ``now``. ``country`` filters the map; ``hours`` sets the time series lookback."""
    since = now - traffic.PANEL_LOOKBACK
    series_span = hours * HOUR
    segments_df = history.segments(since)
    panels = {
        "summary_metrics": partial(traffic.summary_metrics, segments_df, now),
        "flight_map": partial(maps.flight_map, segments_df, now, country),
        "country_traffic": partial(
            traffic.busiest_countries, history.countries(since), now
        ),
        "velocity_histogram": partial(
            distributions.segment_speed_histogram, segments_df
        ),
        "altitude_share": partial(distributions.band_shares, segments_df, "segments"),
        "traffic_time_series": partial(
            traffic.time_series, history.hours(now - series_span), now, series_span
        ),
        "heatmap_points": partial(maps.weighted_positions, segments_df, now),
        "cluster_points": partial(maps.cluster_points, segments_df, now),
        "anomaly_alerts": partial(alerts.alerts, segments_df, now, alert_threshold),
        "region_summary": partial(traffic.region_summary, segments_df, now),
        "distinct_countries": partial(traffic.distinct_countries, segments_df, now),
    }
    return store_report(warehouse, "dashboard", panels)


def build_visuals(
    history: History, warehouse: Warehouse, now: datetime
) -> dict[str, DataFrame]:
    """Write the density map, two-day traffic, speed-altitude grid, leaderboard, globe and region radar tables."""
    segments_df = history.segments(now - traffic.PANEL_LOOKBACK)
    views = {
        "geo_density_grid": partial(maps.density_grid, segments_df, now),
        "traffic_time_series": partial(
            traffic.time_series, history.hours(now - 2 * DAY), now, 2 * DAY
        ),
        "speed_altitude_density": partial(
            distributions.speed_altitude_density, history.segments()
        ),
        "country_leaderboard": partial(
            traffic.leaderboard,
            history.countries(now - traffic.LEADERBOARD_LOOKBACK),
            now,
        ),
        "globe_positions": partial(maps.globe_positions, segments_df, now),
        "region_index": partial(traffic.region_index, segments_df, now),
    }
    return store_report(warehouse, "visuals", views)


def explore(
    history: History, warehouse: Warehouse, now: datetime
) -> dict[str, DataFrame]:
    """Profile the last hour's observations, including missing values, and write the exploration report."""
    recent_df = history.observations(now - observations.EXPLORATION_LOOKBACK)
    tables_to_count = {"table": history.observations(), "recent": recent_df}
    builders = {
        "row_counts": lambda: table_totals(tables_to_count, "rows", {}).drop("total"),
        "observation_statistics": partial(
            profiling.describe, recent_df, observations.MEASURES
        ),
        "missing_values": partial(
            profiling.missing_values, recent_df.select(OBSERVATION.names)
        ),
        "top_countries_by_aircraft": partial(traffic.countries_by_aircraft, recent_df),
        "altitude_frequencies": partial(
            distributions.band_shares, recent_df, "observations"
        ),
        "airborne_sample": partial(observations.airborne_sample, recent_df),
        "located_positions": partial(observations.positions, recent_df),
    }
    return store_report(warehouse, "exploration", builders)


def build_features(
    history: History, warehouse: Warehouse, now: datetime
) -> dict[str, DataFrame]:
    """Write the feature table for the last two hours of observations, along with its summaries."""
    recent_df = history.observations(now - observations.FEATURE_LOOKBACK)
    features_df = warehouse.report_table("features", "feature_table").replace(
        observations.feature_table(recent_df)
    )
    summaries = {
        "speed_histogram": partial(distributions.observed_speed_histogram, features_df),
        "altitude_frequencies": partial(
            distributions.band_shares, features_df, "observations"
        ),
        "heading_histogram": partial(distributions.heading_histogram, features_df),
        "correlation_matrix": partial(
            profiling.correlations, features_df, observations.CANDIDATE_FEATURES
        ),
        "status_speed_box": partial(distributions.status_speed_box, features_df),
        "feature_summary": partial(
            profiling.summarize, features_df, observations.CANDIDATE_FEATURES, "feature"
        ),
    }
    return {
        "feature_table": features_df,
        **store_report(warehouse, "features", summaries),
    }


def build_sessions(
    history: History, warehouse: Warehouse, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Sessionize all observations, splitting on inactivity longer than ``gap``, and overwrite ``flight_sessions``."""
    return warehouse.flight_sessions.replace(
        sessions.flight_sessions(history.observations(), gap)
    )


def summarize_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per panel or view, with its row count and the sum of its count column."""
    return table_totals(tables, label_col, COUNT_COLUMNS)


def summarize_exploration(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the key metrics of an exploration report as (``section``, ``item``, ``figure``) rows."""

    def build_section(
        name: str, table_name: str, item: Column, metric: Column
    ) -> DataFrame:
        return (
            tables[table_name]
            .select(F.lit(name), item, metric.cast("double"))
            .toDF("section", "item", "figure")
        )

    return union_all(
        [
            build_section("rows", "row_counts", F.col("rows"), F.col("row_count")),
            build_section("rows", "located_positions", F.lit("located"), F.count("*")),
            build_section("rows", "airborne_sample", F.lit("sampled"), F.count("*")),
            build_section(
                "mean", "observation_statistics", F.col("column_name"), F.col("mean")
            ),
            build_section(
                "missing", "missing_values", F.col("column_name"), F.col("missing")
            ),
            build_section(
                "countries",
                "top_countries_by_aircraft",
                F.col("origin_country"),
                F.col("aircraft"),
            ),
            build_section(
                "bands",
                "altitude_frequencies",
                F.col("altitude_level"),
                F.col("observations"),
            ),
        ]
    )
