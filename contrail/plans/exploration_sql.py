"""DuckDB reference queries for the exploration plans."""

from itertools import product

from contrail.operators.observations import CANDIDATE_FEATURES, FEATURE_INPUTS, MEASURES
from contrail.plans.inputs_sql import (
    DESCRIBE_AGGREGATES,
    SUMMARY_AGGREGATES,
    recent_observations_sql,
    column_stats_sql,
)
from contrail.schemas import OBSERVATION

_LAST_HOUR = recent_observations_sql("1 hour")
_LAST_TWO_HOURS = recent_observations_sql("2 hours")

_FEATURES = f"""(
    SELECT *, velocity * 3.6 AS velocity_kmh_recalc,
           ln(1 + if(velocity_kmh < 0, 0, velocity_kmh)) AS velocity_log,
           ln(1 + if(baro_altitude < 0, 0, baro_altitude)) AS altitude_log,
           CASE WHEN velocity_kmh <= 0 THEN NULL
                WHEN velocity_kmh <= 150 THEN 'slow'
                WHEN velocity_kmh <= 350 THEN 'medium'
                WHEN velocity_kmh <= 600 THEN 'fast'
                WHEN velocity_kmh <= 900 THEN 'very_fast'
                WHEN velocity_kmh <= 1500 THEN 'supersonic' END AS velocity_bin,
           abs(coalesce(geo_altitude, 0) - coalesce(baro_altitude, 0)) AS altitude_geo_diff,
           radians(coalesce(true_track, 0)) AS heading_rad,
           sin(heading_rad) AS heading_sin, cos(heading_rad) AS heading_cos,
           CASE on_ground WHEN true THEN 'Ground' WHEN false THEN 'Airborne' ELSE 'Unknown' END AS status
    FROM {_LAST_TWO_HOURS}
)"""

LATEST_OBSERVATIONS = f"""
    SELECT {", ".join(OBSERVATION.names)} FROM {_LAST_HOUR} ORDER BY ingested_at DESC, observation_id DESC LIMIT 5000
"""

LOCATED_POSITIONS = f"""
    SELECT observation_id, longitude, latitude, callsign, origin_country, baro_altitude, velocity_kmh
    FROM {_LAST_HOUR} WHERE longitude IS NOT NULL AND latitude IS NOT NULL
"""

OBSERVATION_STATISTICS = column_stats_sql(
    _LAST_HOUR, MEASURES, "column_name", DESCRIBE_AGGREGATES
)

MISSING_VALUES = column_stats_sql(
    _LAST_HOUR,
    tuple(OBSERVATION.names),
    "column_name",
    "count(*) - count(x) AS missing, (2000 * missing + count(*)) // nullif(2 * count(*), 0) / 10 AS pct_missing",
)

TOP_COUNTRIES_BY_AIRCRAFT = f"""
    SELECT origin_country, row_number() OVER (ORDER BY count(DISTINCT icao24) DESC, origin_country)::INT AS place,
           count(DISTINCT icao24) AS aircraft
    FROM {_LAST_HOUR} WHERE origin_country IS NOT NULL
    GROUP BY origin_country
    QUALIFY place <= 20
"""

ALTITUDE_FREQUENCIES = f"""
    SELECT altitude_level, count(*) AS observations, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM {_LAST_HOUR}
    GROUP BY altitude_level
"""

EXPLORATION_REPORT = f"""
    SELECT 'rows' AS section, 'table' AS item, count(*)::DOUBLE AS figure FROM flight_observations
    UNION ALL SELECT 'rows', 'recent', count(*) FROM {_LAST_HOUR}
    UNION ALL SELECT 'rows', 'located', count(*) FROM ({LOCATED_POSITIONS})
    UNION ALL SELECT 'rows', 'sampled', least(count(baro_altitude), 2000) FROM {_LAST_HOUR} WHERE velocity_kmh > 50
    UNION ALL SELECT 'mean', column_name, mean FROM ({OBSERVATION_STATISTICS})
    UNION ALL SELECT 'missing', column_name, missing FROM ({MISSING_VALUES})
    UNION ALL SELECT 'countries', origin_country, aircraft FROM ({TOP_COUNTRIES_BY_AIRCRAFT})
    UNION ALL SELECT 'bands', altitude_level, observations FROM ({ALTITUDE_FREQUENCIES})
"""

FEATURE_SLICE = f"SELECT {', '.join(FEATURE_INPUTS)} FROM {_LAST_TWO_HOURS}"

SPEED_HISTOGRAM = f"""
    SELECT (velocity_kmh - velocity_kmh % 30)::INT AS bin_start, count(*) AS observations
    FROM {_LAST_TWO_HOURS} WHERE velocity_kmh >= 0 AND velocity_kmh < 1200
    GROUP BY 1
"""

HEADING_HISTOGRAM = f"""
    SELECT edge::INT AS sector_start, count(true_track) AS observations
    FROM range(0, 360, 10) AS sectors(edge)
    LEFT JOIN {_LAST_TWO_HOURS} ON true_track >= edge AND (true_track < edge + 10 OR edge = 350 AND true_track = 360)
    GROUP BY edge
"""

STATUS_SPEED_BOX = f"""
    WITH speeds AS (SELECT status, velocity_kmh AS x FROM {_FEATURES} WHERE velocity_kmh BETWEEN 0 AND 1200),
    boxes AS (SELECT status, {DESCRIBE_AGGREGATES} FROM speeds GROUP BY status)
    SELECT status, count(*) AS observations, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
           max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM speeds JOIN boxes USING (status)
    )
    GROUP BY ALL
"""

CORRELATION_MATRIX = f"WITH features AS {_FEATURES} " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,"
    f" CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation"
    f" FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in product(CANDIDATE_FEATURES, repeat=2)
)

FEATURE_SUMMARY = column_stats_sql(
    _FEATURES, CANDIDATE_FEATURES, "feature", SUMMARY_AGGREGATES
)

FEATURE_TABLE_BUILD = f"""
    SELECT observation_id, velocity_kmh, velocity_kmh_recalc, velocity_log, velocity_bin,
           altitude_level AS altitude_class, altitude_log, altitude_geo_diff, heading_rad, heading_sin, heading_cos,
           status
    FROM {_FEATURES}
"""
