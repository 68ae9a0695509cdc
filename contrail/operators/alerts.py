"""Reports on the ``anomaly_score`` of segments."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.scores import ANOMALY_THRESHOLD, is_anomaly, severity
from contrail.operators.ranking import with_global_row_number, top_n
from contrail.operators.traffic import PANEL_LOOKBACK, filter_recent_segments

# Lower than the anomaly threshold so that the alert list also includes borderline segments.
ALERT_THRESHOLD = 0.6


def alerts(
    segments: DataFrame,
    now: datetime,
    threshold: float = ALERT_THRESHOLD,
    span: timedelta = PANEL_LOOKBACK,
    limit: int = 50,
) -> DataFrame:
    """Return the most anomalous recent segments, each with a label, percentage score and severity tier."""
    score = F.col("anomaly_score")
    candidates = filter_recent_segments(segments, now, span).filter(score >= threshold)
    return top_n(candidates, _anomaly_sort_order(), limit).select(
        "segment_id",
        "place",
        "icao24",
        "callsign",
        F.coalesce("callsign", "icao24").alias("label"),
        "origin_country",
        "longitude",
        "latitude",
        "avg_velocity_kmh",
        "avg_altitude",
        "anomaly_score",
        F.round(100 * score, 1).alias("score_pct"),
        severity(score).alias("severity"),
    )


def history(segments: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return all anomalous segments regardless of age, ranked by score."""
    flagged = segments.filter(F.col("anomaly_score") >= threshold)
    ranked = with_global_row_number(
        flagged.select("segment_id", "icao24", "callsign", "anomaly_score"),
        _anomaly_sort_order(),
    )
    return ranked.select("segment_id", "place", "icao24", "callsign", "anomaly_score")


def anomaly_rate(segments: DataFrame) -> DataFrame:
    """Return one row with the scored and flagged segment counts, and the anomaly rate as a percentage."""
    counts = segments.agg(
        F.count("anomaly_score").alias("scored"),
        F.count_if(is_anomaly(F.col("anomaly_score"))).alias("flagged"),
    )
    return counts.withColumn(
        "anomaly_rate_pct", F.round(F.try_divide(100 * F.col("flagged"), "scored"), 2)
    )


def score_histogram(segments: DataFrame, bins: int = 50) -> DataFrame:
    """Count segments in equal-width score bins from 0 to 1, split by anomaly flag. The last bin includes 1."""
    score = F.col("anomaly_score")
    score_bin = F.least(F.floor(bins * score), F.lit(bins - 1)).cast("int")
    return (
        segments.filter(score.between(0, 1))
        .groupBy(score_bin.alias("score_bin"), is_anomaly(score).alias("is_anomaly"))
        .agg(F.count("*").alias("segments"))
    )


def _anomaly_sort_order() -> list[Column]:
    return [F.desc("anomaly_score"), F.desc("segment_id")]
