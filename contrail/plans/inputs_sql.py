"""Shared DuckDB SQL fragments for plan inputs. As in the plans, the capture time is used as the current time."""

from contrail.schemas import MESSAGE_FIELDS

NOW = "TIMESTAMPTZ '2025-03-10 12:20:00+00'"

VELOCITY_KMH = "round(velocity * 3.6, 2)"

ALTITUDE_LEVEL = """
    CASE WHEN baro_altitude >= 12000 THEN 'very_high'
         WHEN baro_altitude >= 6000 THEN 'high'
         WHEN baro_altitude >= 1000 THEN 'medium'
         WHEN baro_altitude > 0 THEN 'low'
         WHEN baro_altitude IS NOT NULL THEN 'ground'
         ELSE 'unknown' END"""

# ``{lt}`` is the bounding box comparison operator: <= for inclusive bounds, < for exclusive bounds.
REGION_TEMPLATE = """
    CASE WHEN longitude + latitude IS NULL THEN 'unknown'
         WHEN abs(latitude) > 60 THEN if(latitude > 0, 'arctic', 'antarctic')
         WHEN 0 {lt} latitude AND latitude {lt} 60 AND -30 {lt} longitude AND longitude {lt} 60 THEN 'europe_africa'
         WHEN 0 {lt} latitude AND latitude {lt} 60 AND 60 {lt} longitude AND longitude {lt} 150 THEN 'asia_pacific'
         WHEN 0 {lt} latitude AND latitude {lt} 60 AND -180 {lt} longitude AND longitude {lt} -30 THEN 'north_america'
         WHEN -60 {lt} latitude AND latitude {lt} 0 AND -90 {lt} longitude AND longitude {lt} -30 THEN 'south_america'
         ELSE 'other' END"""

DERIVED_COLUMNS = f"{VELOCITY_KMH} AS velocity_kmh, {ALTITUDE_LEVEL} AS altitude_level, {REGION_TEMPLATE.format(lt='<=')} AS flight_region"

EVENT_HOUR = "to_timestamp(floor(event_timestamp / 3600) * 3600)"
RECEIPT_SLOT_END = "to_timestamp(floor(epoch(received_at) / 15) * 15 + 15)"

KAFKA_COORDINATES = "kafka_topic, kafka_partition, kafka_offset"

MESSAGE_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM (SELECT *, try(decode(msg_value)) AS payload FROM flight_messages)
)"""

# JSON value types accepted for each column type.
ACCEPTED_JSON_TYPES = {
    "string": "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'ARRAY', 'OBJECT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "boolean": "'BOOLEAN'",
}

JSON_FIELD_COLUMNS = ", ".join(
    f"CASE WHEN json_type(document, '$.{name}') IN ({ACCEPTED_JSON_TYPES[data_type]})"
    f" THEN try_cast(document ->> '$.{name}' AS {data_type}) END AS {name}"
    for name, data_type in (
        (field.name, field.dataType.simpleString()) for field in MESSAGE_FIELDS
    )
)

PARSED_MESSAGES = f"(SELECT {KAFKA_COORDINATES}, {JSON_FIELD_COLUMNS}, received_at FROM {MESSAGE_DOCUMENTS})"

STAGED_MESSAGES = f"""(
    SELECT * REPLACE ({DERIVED_COLUMNS}), {RECEIPT_SLOT_END} AS ingested_at FROM {PARSED_MESSAGES} WHERE icao24 IS NOT NULL
)"""

OBSERVATIONS = f"(SELECT *, {DERIVED_COLUMNS} FROM flight_observations)"

TRAFFIC_AGGREGATES = """
    count(DISTINCT icao24) AS flight_count, avg(velocity_kmh) AS avg_velocity, avg(baro_altitude) AS avg_altitude"""

SEGMENT_KEYS = "icao24, callsign, origin_country, altitude_level, flight_region"

FLIGHT_AGGREGATES = """
    avg(velocity_kmh) AS avg_velocity_kmh, max(velocity_kmh) AS max_velocity_kmh,
    avg(baro_altitude) AS avg_altitude, max(baro_altitude) AS max_altitude, avg(vertical_rate) AS avg_vertical_rate,
    count(*) AS observation_count, count(*) FILTER (on_ground) AS on_ground_count"""


def recent_segments_sql(lookback: str) -> str:
    """Build a subquery for segments updated within the ``lookback`` window, such as '30 minutes'."""
    return f"(SELECT * FROM flight_segments WHERE last_updated >= {NOW} - INTERVAL '{lookback}')"


def recent_observations_sql(lookback: str) -> str:
    """Build a subquery for enriched observations ingested within the ``lookback`` window."""
    return f"(SELECT * FROM {OBSERVATIONS} WHERE ingested_at >= {NOW} - INTERVAL '{lookback}')"


def last_non_null_sql(*columns: str) -> str:
    """Build aggregate expressions for the latest non-null value of each given observation column."""
    order_by = "ORDER BY event_timestamp NULLS FIRST, observation_id"
    return ", ".join(
        f"last({name} {order_by}) FILTER ({name} IS NOT NULL) AS {name}"
        for name in columns
    )


def column_stats_sql(
    source: str, columns: tuple[str, ...], label_column: str, aggregates: str
) -> str:
    """Build a query with one row of ``aggregates`` per given column of ``source``, which they reference as ``x``."""
    queries = (
        f"SELECT '{name}' AS {label_column}, {aggregates} FROM (SELECT {name} AS x FROM source)"
        for name in columns
    )
    return f"WITH source AS {source} " + " UNION ALL ".join(queries)


def totals(label_column: str, queries_by_label: dict[str, tuple[str, str]]) -> str:
    """Build a query returning the row count and total for each ``label: (query, sum_expr)`` entry."""
    return " UNION ALL ".join(
        f"SELECT '{label}' AS {label_column}, count(*) AS row_count, coalesce(sum({sum_expr}), 0)::BIGINT AS total"
        f" FROM ({query})"
        for label, (query, sum_expr) in queries_by_label.items()
    )


SUMMARY_AGGREGATES = """
    count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev,
    min(x)::DOUBLE AS min_value, max(x)::DOUBLE AS max_value"""

DESCRIBE_AGGREGATES = """
    count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x)::DOUBLE AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x)::DOUBLE AS max_value"""
