"""DuckDB reference queries for the warehouse plans."""

from contrail.plans.inputs_sql import (
    EVENT_HOUR,
    FLIGHT_AGGREGATES,
    NOW,
    OBSERVATIONS,
    PARSED_MESSAGES,
    SEGMENT_KEYS,
    STAGED_MESSAGES,
    TRAFFIC_AGGREGATES,
    last_non_null_sql,
    recent_segments_sql,
    totals,
)

STAGING_LAYER_LOAD = (
    f"SELECT * EXCLUDE (received_at), true AS is_valid FROM {STAGED_MESSAGES}"
)

BATCH_BOUNDS = """
    SELECT ingested_at,
           to_timestamp(min(event_timestamp)) AS window_start, to_timestamp(max(event_timestamp)) AS window_end
    FROM flight_observations
    GROUP BY ingested_at
"""

AIRCRAFT_ROLLUP = f"""
    SELECT ingested_at AS last_updated, {SEGMENT_KEYS}, {last_non_null_sql("longitude", "latitude", "baro_altitude")},
           {FLIGHT_AGGREGATES}, window_start, window_end
    FROM {OBSERVATIONS} JOIN ({BATCH_BOUNDS}) USING (ingested_at)
    GROUP BY ingested_at, {SEGMENT_KEYS}, window_start, window_end
"""

COUNTRY_SNAPSHOT = f"""
    SELECT snapshot_time, origin_country, flight_count, avg_altitude, avg_velocity
    FROM (SELECT ingested_at AS snapshot_time, origin_country, {TRAFFIC_AGGREGATES} FROM {OBSERVATIONS} GROUP BY 1, 2)
"""

HOURLY_BATCH_COUNTS = f"""
    SELECT ingested_at, {EVENT_HOUR} AS bucket, {TRAFFIC_AGGREGATES}
    FROM {OBSERVATIONS} WHERE event_timestamp IS NOT NULL
    GROUP BY 1, 2
"""

HOURLY_COUNTS_UPSERT = f"""
    SELECT {EVENT_HOUR} AS bucket, {TRAFFIC_AGGREGATES},
           CASE WHEN max(ingested_at) < {NOW} - INTERVAL '30 minutes' THEN 'kept'
                WHEN min(ingested_at) >= {NOW} - INTERVAL '30 minutes' THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM {OBSERVATIONS} WHERE event_timestamp IS NOT NULL
    GROUP BY 1
"""

FLIGHT_SESSIONS = f"""
    WITH marked AS (
        SELECT *, event_timestamp - lag(event_timestamp) OVER track > 1800 AS opens
        FROM {OBSERVATIONS} WHERE event_timestamp IS NOT NULL
        WINDOW track AS (PARTITION BY icao24 ORDER BY event_timestamp)
    )
    SELECT icao24, to_timestamp(min(event_timestamp)) AS session_start,
           to_timestamp(max(event_timestamp)) AS session_end,
           {last_non_null_sql("callsign", "origin_country", "longitude", "latitude", "baro_altitude")}, {FLIGHT_AGGREGATES}
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY event_timestamp) AS flight FROM marked)
    GROUP BY icao24, flight
"""


def _build_layer_queries(staged: str) -> dict[str, tuple[str, str]]:
    with_event_time = f"{staged} WHERE event_timestamp IS NOT NULL"
    return {
        "raw": (f"FROM {staged}", "1"),
        "staging": (f"FROM {staged}", "1"),
        "rollup": (
            f"SELECT count(*) AS n FROM {staged} GROUP BY ingested_at, {SEGMENT_KEYS}",
            "n",
        ),
        "country": (
            f"SELECT {TRAFFIC_AGGREGATES} FROM {staged} GROUP BY ingested_at, origin_country",
            "flight_count",
        ),
        "hourly": (
            f"SELECT {TRAFFIC_AGGREGATES} FROM {with_event_time} GROUP BY {EVENT_HOUR}",
            "flight_count",
        ),
    }


WAREHOUSE_BACKFILL = totals("layer", _build_layer_queries(STAGED_MESSAGES))

_ROLLUP_CONSTRAINTS = """length(icao24) <= 16 AND length(coalesce(callsign, '')) <= 16
    AND length(coalesce(origin_country, '')) <= 128"""

# Constraints a message must satisfy to be loaded into each database layer.
_LAYER_CONSTRAINTS = {
    "raw": "true",
    "staging": f"{_ROLLUP_CONSTRAINTS} AND length(coalesce(squawk, '')) <= 8",
    "rollup": _ROLLUP_CONSTRAINTS,
    "country": "length(origin_country) <= 128",
    "hourly": "true",
}

DATABASE_LOAD = totals(
    "layer",
    {
        layer: _build_layer_queries(f"(FROM {STAGED_MESSAGES} WHERE {predicate})")[
            layer
        ]
        for layer, predicate in _LAYER_CONSTRAINTS.items()
    }
    | {
        "rejected": (
            f"FROM {PARSED_MESSAGES} WHERE ({' AND '.join(_LAYER_CONSTRAINTS.values())}) IS NOT TRUE",
            "1",
        )
    },
)

WAREHOUSE_QUERY = f"""
    SELECT altitude_level, count(*) AS segments, count(DISTINCT icao24) AS aircraft,
           avg(avg_velocity_kmh) AS avg_speed_kmh
    FROM {recent_segments_sql("24 hours")} WHERE origin_country = 'Île d''Orvane'
    GROUP BY altitude_level
"""
