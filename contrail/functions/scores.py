"""Thresholds and severity tiers for anomaly scores, which range from 0 to 1."""

from pyspark.sql import Column

from contrail.functions.flight import first_matching_label

# Minimum score that is flagged as an anomaly.
ANOMALY_THRESHOLD = 0.7

# Minimum score for each severity tier above "green".
SEVERITY_THRESHOLDS = {"red": 0.8, "orange": 0.65}


def is_anomaly(score: Column) -> Column:
    """Return whether a score meets the anomaly threshold."""
    return score >= ANOMALY_THRESHOLD


def severity(score: Column) -> Column:
    """Return the severity tier for a score, or null if the score is null."""
    tiers = {
        tier: score >= threshold for tier, threshold in SEVERITY_THRESHOLDS.items()
    }
    return first_matching_label({**tiers, "green": score.isNotNull()})
