"""DuckDB reference queries for the ingest plans."""

from contrail.plans.inputs_sql import (
    KAFKA_COORDINATES,
    MESSAGE_DOCUMENTS,
    PARSED_MESSAGES,
    RECEIPT_SLOT_END,
    STAGED_MESSAGES,
)

_POLLS = """(
    SELECT *, CASE WHEN json_type(document, '$.states') = 'ARRAY' THEN document -> '$.states[*]' ELSE [] END AS vectors
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_snapshots)
)"""

_IS_USABLE = "json_type(vector) = 'ARRAY' AND json_type(vector, '$[0]') <> 'NULL'"

# SQL templates that parse a state vector element as each type; ``{}`` is the array index.
_TEXT = r"regexp_replace(vector ->> {}, '^\s+|\s+$', '', 'g')"
_NUMBER = "list_filter([try_cast(vector ->> {} AS DOUBLE)], lambda x: isfinite(x))[1]"
_INTEGER = f"try_cast(trunc({_NUMBER}) AS BIGINT)"
_FLAG = "CASE vector ->> {} WHEN 'true' THEN true WHEN '1' THEN true WHEN 'false' THEN false WHEN '0' THEN false END"

STATE_VECTOR_DECODE = f"""
    SELECT snapshot_id, vector_index,
           {_TEXT.format(0)} AS icao24, {_TEXT.format(1)} AS callsign, {_TEXT.format(2)} AS origin_country,
           {_INTEGER.format(3)} AS time_position, {_INTEGER.format(4)} AS last_contact,
           {_NUMBER.format(5)} AS longitude, {_NUMBER.format(6)} AS latitude, {_NUMBER.format(7)} AS baro_altitude,
           {_FLAG.format(8)} AS on_ground, {_NUMBER.format(9)} AS velocity, {_NUMBER.format(10)} AS true_track,
           {_NUMBER.format(11)} AS vertical_rate, {_NUMBER.format(13)} AS geo_altitude, {_TEXT.format(14)} AS squawk,
           {_FLAG.format(15)} AS spi, {_INTEGER.format(16)} AS position_source, event_timestamp
    FROM (
        SELECT snapshot_id, unnest(vectors) AS vector, (generate_subscripts(vectors, 1) - 1)::INT AS vector_index,
               coalesce(trunc(try_cast(document ->> 'time' AS DOUBLE)), floor(epoch(fetched_at)))::BIGINT
                   AS event_timestamp
        FROM {_POLLS}
    )
    WHERE {_IS_USABLE}
"""

SNAPSHOT_INGEST_COUNTS = f"""
    SELECT snapshot_id, coalesce(json_type(document) = 'OBJECT', false) AS readable, len(vectors) AS vectors_seen,
           len(list_filter(vectors, lambda vector: {_IS_USABLE})) AS published, vectors_seen - published AS skipped
    FROM {_POLLS}
"""

MESSAGE_PARSE = f"SELECT * EXCLUDE (received_at) FROM {PARSED_MESSAGES}"

MESSAGE_ENRICH = f"SELECT * EXCLUDE (received_at, ingested_at) FROM {STAGED_MESSAGES}"

MESSAGE_VALIDATE = f"""
    SELECT {KAFKA_COORDINATES}, icao24, note = '' AS is_valid, nullif(note, '') AS validation_note
    FROM (
        SELECT *, concat_ws(',',
            CASE WHEN icao24 IS NULL THEN 'icao24_missing' END,
            CASE WHEN length(icao24) > 16 THEN 'icao24_too_long' END,
            CASE WHEN length(callsign) > 16 THEN 'callsign_too_long' END,
            CASE WHEN origin_country IS NULL THEN 'country_missing' END,
            CASE WHEN length(origin_country) > 128 THEN 'country_too_long' END,
            CASE WHEN length(squawk) > 8 THEN 'squawk_too_long' END) AS note
        FROM {PARSED_MESSAGES}
    )
"""

BATCH_INGEST_COUNTS = f"""
    SELECT {RECEIPT_SLOT_END} AS batch_time, count(*) AS messages, count(icao24) AS kept,
           count(*) - count(icao24) AS dropped,
           to_timestamp(min(event_timestamp) FILTER (icao24 IS NOT NULL)) AS window_start,
           to_timestamp(max(event_timestamp) FILTER (icao24 IS NOT NULL)) AS window_end
    FROM {PARSED_MESSAGES}
    GROUP BY 1
"""

PAYLOAD_SEARCH = f"""
    SELECT 'callsign' AS search_name, {KAFKA_COORDINATES}, received_at, payload
    FROM {MESSAGE_DOCUMENTS} WHERE payload LIKE '%"callsign": "QB_1%'
    UNION ALL
    SELECT 'emergency', {KAFKA_COORDINATES}, received_at, payload
    FROM {MESSAGE_DOCUMENTS} WHERE regexp_matches(payload, '"squawk": ?"7[567]00"')
"""

PAYLOAD_FIELD_EXTRACT = f"""
    SELECT {KAFKA_COORDINATES}, document ->> '$.squawk' AS squawk,
           list_filter([try_cast(document ->> '$.velocity' AS DOUBLE)], lambda x: isfinite(x))[1] AS velocity,
           document ->> '$.relay.squawk' AS relay_squawk, document ->> '$.relay.trace' AS relay_trace
    FROM {MESSAGE_DOCUMENTS}
"""
