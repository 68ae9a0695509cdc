"""DuckDB reference queries for the final output of the streaming plans."""

from contrail.plans.ingest_sql import STATE_VECTOR_DECODE
from contrail.plans.inputs_sql import (
    ALTITUDE_LEVEL,
    KAFKA_COORDINATES,
    DERIVED_COLUMNS,
    EVENT_HOUR,
    FLIGHT_AGGREGATES,
    VELOCITY_KMH,
    OBSERVATIONS,
    REGION_TEMPLATE,
    SEGMENT_KEYS,
    STAGED_MESSAGES,
    TRAFFIC_AGGREGATES,
    last_non_null_sql,
)

FEED_TO_SUMMARY = f"""
    SELECT to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS period_start,
           count(DISTINCT icao24) AS active_flights, avg(avg_velocity_kmh) AS avg_speed_kmh,
           avg(avg_altitude) AS avg_altitude_m, count(DISTINCT origin_country) AS countries,
           sum(on_ground_count)::BIGINT AS on_ground
    FROM (
        SELECT snapshot_id, {SEGMENT_KEYS}, {FLIGHT_AGGREGATES}
        FROM (SELECT *, {DERIVED_COLUMNS} FROM ({STATE_VECTOR_DECODE}))
        GROUP BY ALL
    ) JOIN feed_snapshots USING (snapshot_id)
    GROUP BY 1
"""

SNAPSHOT_PUBLISH = f"""
    SELECT snapshot_id || ':' || vector_index AS event_id, if(icao24 = '', 'unknown', icao24) AS msg_key,
           21 AS field_count, icao24, callsign, origin_country, longitude, latitude, {VELOCITY_KMH} AS velocity_kmh,
           {ALTITUDE_LEVEL} AS altitude_level, {REGION_TEMPLATE.format(lt="<")} AS flight_region, event_timestamp
    FROM ({STATE_VECTOR_DECODE})
"""

STREAM_ETL = f"""
    SELECT {SEGMENT_KEYS}, observation_count, on_ground_count, max_velocity_kmh, max_altitude
    FROM (SELECT {SEGMENT_KEYS}, {FLIGHT_AGGREGATES} FROM {STAGED_MESSAGES} GROUP BY ALL)
"""

STREAM_LAND_ONCE = f"""
    SELECT DISTINCT {KAFKA_COORDINATES}, received_at,
           octet_length(msg_key)::INT AS key_bytes, octet_length(msg_value)::INT AS value_bytes
    FROM flight_messages
"""

STREAM_HOURLY_COUNTS = f"""
    SELECT {EVENT_HOUR} AS bucket, {TRAFFIC_AGGREGATES} FROM {STAGED_MESSAGES} WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_COUNTRY_SNAPSHOTS = f"""
    SELECT snapshot_time, origin_country, flight_count, avg_altitude, avg_velocity
    FROM (SELECT ingested_at AS snapshot_time, origin_country, {TRAFFIC_AGGREGATES} FROM {STAGED_MESSAGES} GROUP BY 1, 2)
"""

STREAM_AIRCRAFT_UPSERT = f"""
    SELECT icao24, {last_non_null_sql("callsign", "origin_country", "longitude", "latitude", "baro_altitude")},
           {FLIGHT_AGGREGATES},
           to_timestamp(min(event_timestamp)) AS first_seen, to_timestamp(max(event_timestamp)) AS last_seen
    FROM {OBSERVATIONS}
    GROUP BY icao24
"""

STREAM_ACTIVE_FLIGHTS = """
    SELECT to_timestamp(first_second) AS period_start, to_timestamp(first_second + 300) AS period_end,
           count(DISTINCT icao24) AS active_flights, avg(avg_velocity_kmh) AS avg_speed_kmh
    FROM (SELECT *, (floor(epoch(last_updated) / 30) - unnest(range(10))) * 30 AS first_second FROM flight_segments)
    GROUP BY first_second
"""
