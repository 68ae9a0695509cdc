"""DuckDB reference queries for the dashboard plans."""

from contrail.plans.inputs_sql import NOW, recent_segments_sql, totals
from contrail.plans.warehouse_sql import COUNTRY_SNAPSHOT, HOURLY_BATCH_COUNTS

_RECENT_SEGMENTS = recent_segments_sql("30 minutes")
_HAS_POSITION = "longitude IS NOT NULL AND latitude IS NOT NULL"
_NEWEST_FIRST = "ORDER BY last_updated DESC, segment_id DESC"
_HIGHEST_SCORE_FIRST = "ORDER BY anomaly_score DESC, segment_id DESC"


def _top_countries_sql(
    lookback: str, limit: int, condition: str = "origin_country IS NOT NULL"
) -> str:
    return f"""
        SELECT origin_country,
               row_number() OVER (ORDER BY sum(flight_count) DESC, origin_country NULLS LAST)::INT AS place,
               sum(flight_count)::BIGINT AS flight_count,
               avg(avg_altitude) AS avg_altitude, avg(avg_velocity) AS avg_velocity
        FROM ({COUNTRY_SNAPSHOT}) WHERE snapshot_time >= {NOW} - INTERVAL '{lookback}' AND {condition}
        GROUP BY origin_country
        QUALIFY place <= {limit}
    """


def _time_series_sql(lookback: str) -> str:
    return f"""
        SELECT bucket AS hour_start, sum(flight_count)::BIGINT AS flight_count,
               avg(avg_velocity) AS avg_velocity, avg(avg_altitude) AS avg_altitude
        FROM ({HOURLY_BATCH_COUNTS}) WHERE bucket >= {NOW} - INTERVAL '{lookback}'
        GROUP BY bucket
    """


SUMMARY_METRICS = f"""
    SELECT count(DISTINCT icao24) AS active_flights, round(avg(avg_velocity_kmh), 1) AS avg_speed_kmh,
           round(avg(avg_altitude)) AS avg_altitude_m, count(DISTINCT origin_country) AS countries,
           sum(on_ground_count)::BIGINT AS on_ground
    FROM {recent_segments_sql("10 minutes")}
"""

ACTIVE_FLIGHTS = f"""
    SELECT count(DISTINCT icao24) AS active_flights, avg(avg_velocity_kmh) AS avg_speed_kmh
    FROM {recent_segments_sql("5 minutes")}
"""

FLIGHT_MAP = f"""
    SELECT segment_id, row_number() OVER ({_NEWEST_FIRST})::INT AS place, icao24,
           coalesce(callsign, 'N/A') AS callsign, coalesce(origin_country, 'Unknown') AS origin_country,
           longitude, latitude, coalesce(baro_altitude, 0) AS baro_altitude,
           coalesce(avg_velocity_kmh, 0) AS avg_velocity_kmh, altitude_level, flight_region, cluster_id, anomaly_score
    FROM {recent_segments_sql("15 minutes")} WHERE {_HAS_POSITION}
    QUALIFY place <= 2000
"""

FLIGHT_MAP_BY_COUNTRY = f"""
    SELECT segment_id, row_number() OVER (PARTITION BY origin_country {_NEWEST_FIRST})::INT AS place,
           icao24, callsign, origin_country, longitude, latitude, baro_altitude, avg_velocity_kmh,
           altitude_level, flight_region, cluster_id, anomaly_score
    FROM {recent_segments_sql("15 minutes")} WHERE {_HAS_POSITION} AND origin_country <> ''
    QUALIFY place <= 2000
"""

COUNTRY_TRAFFIC = _top_countries_sql("30 minutes", 30)
COUNTRY_LEADERBOARD = _top_countries_sql("1 hour", 20)
COUNTRY_TOP_TEN = f"SELECT origin_country, place, flight_count FROM ({_top_countries_sql('1 hour', 10, 'true')})"

TRAFFIC_TIME_SERIES = _time_series_sql("24 hours")

VELOCITY_HISTOGRAM = f"""
    SELECT (avg_velocity_kmh - avg_velocity_kmh % 50)::BIGINT AS velocity_bucket, count(*) AS segments
    FROM {_RECENT_SEGMENTS} WHERE avg_velocity_kmh > 0
    GROUP BY 1
"""

ALTITUDE_SHARE = f"""
    SELECT altitude_level, count(*) AS segments, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM {_RECENT_SEGMENTS} WHERE altitude_level IS NOT NULL
    GROUP BY altitude_level
"""

DISTINCT_COUNTRIES = f"""
    SELECT origin_country, row_number() OVER (ORDER BY origin_country)::INT AS place
    FROM {_RECENT_SEGMENTS} WHERE origin_country IS NOT NULL
    GROUP BY origin_country
"""

_REGION_METRICS = f"""(
    SELECT flight_region, count(DISTINCT icao24) AS flight_count,
           avg(avg_velocity_kmh) AS avg_speed, avg(avg_altitude) AS avg_altitude
    FROM {_RECENT_SEGMENTS} WHERE flight_region IS NOT NULL
    GROUP BY flight_region
)"""

REGION_SUMMARY = f"""
    SELECT flight_region, row_number() OVER (ORDER BY flight_count DESC, flight_region)::INT AS place, flight_count,
           coalesce(avg_speed, 0) AS avg_velocity, coalesce(avg_altitude, 0) AS avg_altitude
    FROM {_REGION_METRICS}
"""

REGION_INDEX = f"""
    SELECT *, 100 * flight_count / max(flight_count) OVER () AS count_index,
           100 * avg_speed / nullif(max(avg_speed) OVER (), 0) AS speed_index
    FROM {_REGION_METRICS} WHERE flight_region <> 'unknown'
"""

HEATMAP_POINTS = f"""
    SELECT segment_id, longitude, latitude, coalesce(avg_velocity_kmh, 1) AS weight FROM {_RECENT_SEGMENTS} WHERE {_HAS_POSITION}
"""

GEO_DENSITY_GRID = f"""
    SELECT floor(longitude)::BIGINT AS lon_cell, floor(latitude)::BIGINT AS lat_cell, count(*) AS segments,
           sum(coalesce(avg_velocity_kmh, 500)) AS total_weight
    FROM {_RECENT_SEGMENTS} WHERE {_HAS_POSITION}
    GROUP BY 1, 2
"""

GLOBE_POSITIONS = f"""
    SELECT segment_id, callsign, longitude, latitude, avg_velocity_kmh, altitude_level
    FROM {_RECENT_SEGMENTS} WHERE {_HAS_POSITION}
"""

CRUISE_FILTER = """
    SELECT segment_id, avg_velocity_kmh, avg_altitude
    FROM flight_segments WHERE avg_velocity_kmh > 50 AND avg_altitude > 100
"""

SPEED_ALTITUDE_DENSITY = """
    SELECT speed_bin, altitude_bin, v_low + speed_bin * v_width / 40 AS speed_from,
           h_low + altitude_bin * h_width / 40 AS altitude_from, count(*) AS segments
    FROM (
        SELECT *, if(v_width = 0, 0, least(floor(40 * (v - v_low) / v_width), 39))::INT AS speed_bin,
               if(h_width = 0, 0, least(floor(40 * (h - h_low) / h_width), 39))::INT AS altitude_bin
        FROM (
            SELECT avg_velocity_kmh AS v, min(v) OVER () AS v_low, max(v) OVER () - min(v) OVER () AS v_width,
                   avg_altitude AS h, min(h) OVER () AS h_low, max(h) OVER () - min(h) OVER () AS h_width
            FROM flight_segments WHERE v > 50 AND h > 100
        )
    )
    GROUP BY ALL
"""

CLUSTER_POINTS = f"""
    SELECT segment_id, icao24, callsign, longitude, latitude, avg_velocity_kmh, avg_altitude,
           cluster_id::VARCHAR AS cluster_label, anomaly_score, predicted_velocity
    FROM {_RECENT_SEGMENTS} WHERE cluster_id + longitude + avg_velocity_kmh + avg_altitude IS NOT NULL
"""

ANOMALY_ALERTS = f"""
    SELECT segment_id, row_number() OVER ({_HIGHEST_SCORE_FIRST})::INT AS place, icao24, callsign,
           coalesce(callsign, icao24) AS label, origin_country, longitude, latitude, avg_velocity_kmh, avg_altitude,
           anomaly_score, round(100 * anomaly_score, 1) AS score_pct,
           if(anomaly_score >= 0.8, 'red', if(anomaly_score >= 0.65, 'orange', 'green')) AS severity
    FROM {_RECENT_SEGMENTS} WHERE anomaly_score >= 0.6
    QUALIFY place <= 50
"""

ANOMALY_HISTORY = f"""
    SELECT segment_id, row_number() OVER ({_HIGHEST_SCORE_FIRST}) AS place, icao24, callsign, anomaly_score
    FROM flight_segments WHERE anomaly_score >= 0.7
"""

DASHBOARD_REFRESH = totals(
    "panel",
    {
        "summary_metrics": (SUMMARY_METRICS, "active_flights"),
        "flight_map": (FLIGHT_MAP, "1"),
        "country_traffic": (COUNTRY_TRAFFIC, "flight_count"),
        "velocity_histogram": (VELOCITY_HISTOGRAM, "segments"),
        "altitude_share": (ALTITUDE_SHARE, "segments"),
        "traffic_time_series": (TRAFFIC_TIME_SERIES, "flight_count"),
        "heatmap_points": (HEATMAP_POINTS, "1"),
        "cluster_points": (CLUSTER_POINTS, "1"),
        "anomaly_alerts": (ANOMALY_ALERTS, "1"),
        "region_summary": (REGION_SUMMARY, "flight_count"),
        "distinct_countries": (DISTINCT_COUNTRIES, "1"),
    },
)

VISUAL_REPORT = totals(
    "view_name",
    {
        "geo_density_grid": (GEO_DENSITY_GRID, "segments"),
        "traffic_time_series": (_time_series_sql("48 hours"), "flight_count"),
        "speed_altitude_density": (SPEED_ALTITUDE_DENSITY, "segments"),
        "country_leaderboard": (COUNTRY_LEADERBOARD, "flight_count"),
        "globe_positions": (GLOBE_POSITIONS, "1"),
        "region_index": (REGION_INDEX, "flight_count"),
    },
)
