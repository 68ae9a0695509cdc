"""Feature engineering for segments: row filtering, derived features and null imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.features import gap, known_gap, log_scale, ratio
from contrail.functions.flight import mps_to_kmh
from contrail.functions.times import DAY
from contrail.operators.filters import all_not_null, drop_incomplete_rows
from contrail.operators.profiling import aggregate_per_label
from contrail.operators.quantiles import exact_medians
from contrail.operators.traffic import filter_recent_segments

ROW_KEY = "segment_id"
SPEED_LABEL = "avg_velocity_kmh"

# Input features for each model. The modelling study uses a separate feature set for the speed model.
SPEED_FEATURES = ("baro_altitude", "true_track", "vertical_rate", "on_ground_ratio")
STUDY_SPEED_FEATURES = (
    "baro_altitude",
    "avg_vertical_rate",
    "on_ground_ratio",
    "altitude_log",
)
CLUSTER_FEATURES = (
    "avg_velocity_kmh",
    "avg_altitude",
    "avg_vertical_rate",
    "observation_count",
)
ANOMALY_FEATURES = (
    "avg_velocity_kmh",
    "avg_altitude",
    "avg_vertical_rate",
    "max_velocity_kmh",
    "max_altitude",
)

# The stored model inputs that can be null in a usable segment.
OPTIONAL_MEASURES = (
    "baro_altitude",
    "avg_vertical_rate",
    "max_velocity_kmh",
    "max_altitude",
    "observation_count",
)
FILLED_FEATURES = (*OPTIONAL_MEASURES, "vertical_rate")

TRAINING_SPAN = 7 * DAY

# Minimum number of complete rows required to fit a model.
MIN_TRAINING_ROWS = 100


def filter_usable_segments(segments: DataFrame) -> DataFrame:
    """Keep segments with a non-null mean speed and mean altitude."""
    return drop_incomplete_rows(segments, [SPEED_LABEL, "avg_altitude"])


def with_fallbacks(df: DataFrame) -> DataFrame:
    """Add missing feature columns from their fallback columns, defaulting to 0. Nulls are not filled."""
    fallbacks = {
        SPEED_LABEL: ("velocity", mps_to_kmh(F.col("velocity"))),
        "baro_altitude": ("avg_altitude", F.col("avg_altitude")),
        "vertical_rate": ("avg_vertical_rate", F.col("avg_vertical_rate")),
    }
    defaults = dict.fromkeys(
        [*SPEED_FEATURES, *CLUSTER_FEATURES, *ANOMALY_FEATURES, "on_ground_count"],
        F.lit(0.0),
    )
    defaults |= {
        name: value
        for name, (source, value) in fallbacks.items()
        if source in df.columns
    }
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def with_model_features(
    segments: DataFrame, missing_peak_as_zero: bool = True
) -> DataFrame:
    """Add the derived features.

    ``speed_delta`` is the difference between peak and mean speed. A null peak is treated as a speed of 0 if
    ``missing_peak_as_zero`` is set; otherwise it gives a delta of 0.
    """
    delta_fn = gap if missing_peak_as_zero else known_gap
    return with_fallbacks(segments).withColumns(
        {
            "on_ground_ratio": ratio(
                F.col("on_ground_count"), F.col("observation_count")
            ),
            "altitude_log": log_scale(F.col("avg_altitude")),
            "speed_delta": delta_fn(F.col("max_velocity_kmh"), F.col(SPEED_LABEL)),
        }
    )


def training_set(
    segments: DataFrame, now: datetime, lookback: timedelta = TRAINING_SPAN
) -> DataFrame:
    """Return the usable segments within the ``lookback`` window, with their features."""
    return filter_usable_segments(
        with_model_features(filter_recent_segments(segments, now, lookback))
    )


def study_set(segments: DataFrame) -> DataFrame:
    """Return all usable segments regardless of age, with the modelling study's features."""
    return filter_usable_segments(
        with_model_features(segments, missing_peak_as_zero=False)
    )


def check_completeness(
    df: DataFrame, features_by_model: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each model, count the rows with no null features and report whether there are enough to train it."""
    aggs_by_model = {}
    for name, features in features_by_model.items():
        complete_count = F.count_if(all_not_null(features))
        aggs_by_model[name] = {
            "candidate_rows": F.count("*"),
            "complete_rows": complete_count,
            "can_train": complete_count >= MIN_TRAINING_ROWS,
        }
    return aggregate_per_label(df, "model_name", aggs_by_model)


@dataclass(frozen=True)
class Medians:
    """Imputes null features at scoring time with their exact medians from the training data."""

    features: list[str]
    values: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FILLED_FEATURES) -> "Medians":
        """Compute the median of each feature that has a non-null value in ``df``."""
        medians = exact_medians(df, features)
        return cls(list(medians), list(medians.values()))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in the features present in ``df`` and record the number imputed per row in ``filled_count``."""
        medians = {
            name: value
            for name, value in zip(self.features, self.values, strict=True)
            if name in df.columns
        }
        imputed_cols = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(value))
            for name, value in medians.items()
        }
        null_count = sum(
            (F.col(name).isNull().cast("int") for name in medians), F.lit(0)
        )
        return df.withColumns({**imputed_cols, "filled_count": null_count})
