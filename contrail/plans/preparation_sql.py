"""DuckDB reference queries for the model preparation plans."""

from contrail.plans.inputs_sql import (
    DESCRIBE_AGGREGATES,
    column_stats_sql,
    recent_segments_sql,
)
from contrail.plans.preparation import DERIVED_FEATURES, SEGMENT_MEASURES

_IS_USABLE = "avg_velocity_kmh IS NOT NULL AND avg_altitude IS NOT NULL"
_HAS_CLUSTER_FEATURES = (
    f"{_IS_USABLE} AND avg_vertical_rate IS NOT NULL AND observation_count IS NOT NULL"
)

TRAINING_ROWS = f"(SELECT * FROM {recent_segments_sql('168 hours')} WHERE {_IS_USABLE})"

_RATIO_AND_LOG = """
    coalesce(on_ground_count / nullif(observation_count, 0), 0) AS on_ground_ratio,
    ln(1 + greatest(avg_altitude, 0)) AS altitude_log"""

_Z_SCORE_TEMPLATE = "if(min({0}) OVER () = max({0}) OVER (), 0, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ())"
_Z_SCORES = f"""
    {_Z_SCORE_TEMPLATE.format("avg_velocity_kmh")} AS velocity_z, {_Z_SCORE_TEMPLATE.format("avg_altitude")} AS altitude_z,
    {_Z_SCORE_TEMPLATE.format("avg_vertical_rate")} AS vertical_rate_z, {_Z_SCORE_TEMPLATE.format("observation_count")} AS count_z"""

TRAINING_SET = f"""
    SELECT segment_id, icao24, origin_country, altitude_level, flight_region, {", ".join(SEGMENT_MEASURES)},
           {_RATIO_AND_LOG}, abs(coalesce(max_velocity_kmh, 0) - avg_velocity_kmh) AS speed_delta,
           avg_vertical_rate AS vertical_rate, 0::DOUBLE AS true_track
    FROM {TRAINING_ROWS}
"""

TRAINING_SET_STATISTICS = column_stats_sql(
    f"""(
        SELECT *, {_RATIO_AND_LOG}, coalesce(abs(max_velocity_kmh - avg_velocity_kmh), 0) AS speed_delta
        FROM flight_segments WHERE {_IS_USABLE}
    )""",
    SEGMENT_MEASURES + DERIVED_FEATURES,
    "column_name",
    DESCRIBE_AGGREGATES,
)

COMPLETE_CASE_GATE = f"""
    SELECT unnest(['velocity_predictor', 'flight_clusterer', 'anomaly_detector']) AS model_name, candidate_rows,
           unnest(counts) AS complete_rows, unnest(counts) >= 100 AS can_train
    FROM (
        SELECT count(*) AS candidate_rows,
               [count(baro_altitude + avg_vertical_rate), count(avg_vertical_rate + observation_count),
                count(avg_vertical_rate + max_velocity_kmh + max_altitude)] AS counts
        FROM {TRAINING_ROWS}
    )
"""

_OPTIONAL_COLUMNS = (
    "baro_altitude",
    "avg_vertical_rate",
    "max_velocity_kmh",
    "max_altitude",
    "observation_count",
)
_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}) OVER ())::DOUBLE AS {name}"
    for name in _OPTIONAL_COLUMNS
)
_IMPUTED_COUNT = " + ".join(
    f"({name} IS NULL AND count({name}) OVER () > 0)::INT" for name in _OPTIONAL_COLUMNS
)

MEDIAN_IMPUTE = f"SELECT segment_id, {_IMPUTED_COLUMNS}, {_IMPUTED_COUNT} AS filled_count FROM {TRAINING_ROWS}"

STANDARD_SCALE = (
    f"SELECT segment_id, {_Z_SCORES} FROM {TRAINING_ROWS} WHERE {_HAS_CLUSTER_FEATURES}"
)

REGRESSION_REPORT = """
    SELECT count(*) AS pair_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN min(actual) = max(actual) THEN (max(abs(miss)) = 0)::DOUBLE
                ELSE 1 - sum(miss * miss) / regr_sxx(actual, actual) END AS r2
    FROM (SELECT avg_velocity_kmh AS actual, actual - predicted_velocity AS miss FROM flight_segments)
    WHERE miss IS NOT NULL
"""

CLUSTER_DAVIES_BOULDIN = f"""
    WITH points AS (SELECT *, {_Z_SCORES} FROM flight_segments WHERE cluster_id IS NOT NULL AND {_HAS_CLUSTER_FEATURES}),
    centroids AS (
        SELECT cluster_id, [avg(velocity_z), avg(altitude_z), avg(vertical_rate_z), avg(count_z)] AS centroid
        FROM points GROUP BY cluster_id
    ),
    clusters AS (
        SELECT cluster_id, count(*) AS members, avg(avg_velocity_kmh) AS centre_velocity_kmh,
               avg(avg_altitude) AS centre_altitude, avg(avg_vertical_rate) AS centre_vertical_rate,
               avg(observation_count) AS centre_observation_count,
               avg(list_distance([velocity_z, altitude_z, vertical_rate_z, count_z], centroid)) AS scatter, centroid
        FROM points JOIN centroids USING (cluster_id)
        GROUP BY cluster_id, centroid
    )
    SELECT *, avg(worst_ratio) OVER () AS davies_bouldin
    FROM (
        SELECT * EXCLUDE (centroid), (
            SELECT coalesce(max((a.scatter + b.scatter) / list_distance(a.centroid, b.centroid)), 0)
            FROM clusters AS b WHERE b.cluster_id <> a.cluster_id AND b.centroid <> a.centroid
        ) AS worst_ratio
        FROM clusters AS a
    )
"""

ANOMALY_RATE = """
    SELECT count(anomaly_score) AS scored, count(*) FILTER (anomaly_score >= 0.7) AS flagged,
           (20000 * flagged + scored) // nullif(2 * scored, 0) / 100 AS anomaly_rate_pct
    FROM flight_segments
"""

ANOMALY_HISTOGRAM = """
    SELECT least(floor(50 * anomaly_score), 49)::INT AS score_bin, anomaly_score >= 0.7 AS is_anomaly,
           count(*) AS segments
    FROM flight_segments WHERE anomaly_score BETWEEN 0 AND 1
    GROUP BY 1, 2
"""
