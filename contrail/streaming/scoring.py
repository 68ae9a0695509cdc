"""Streaming model inference.

Imputation medians and score bounds come from the model store rather than the current batch, so a row's score does not
depend on the other rows in its batch. Both jobs fail at startup if their model or the medians are missing.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.features import coalesce_zero
from contrail.functions.times import BATCH_INTERVAL
from contrail.ml.anomalies import AnomalyTrainer
from contrail.ml.features import filter_usable_segments
from contrail.ml.speed import SpeedTrainer
from contrail.ml.store import MEDIANS, ModelStore
from contrail.schemas import SPEED_PREDICTION
from contrail.sources.tables import CommittedLoadStream
from contrail.sources.warehouse import Warehouse
from contrail.streaming.runner import for_each_batch


def start_speed_predictions(
    observations: DataFrame,
    warehouse: Warehouse,
    store: ModelStore,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a query that appends each observation's predicted speed and input features to the warehouse."""
    model, medians = store.load_all([SpeedTrainer.name, MEDIANS])
    features_df = observations.withColumn(
        "on_ground_ratio", coalesce_zero(F.col("on_ground").cast("double"))
    )
    predictions_df = model.transform(
        medians.fill(features_df).fillna(0.0, "true_track")
    ).select(SPEED_PREDICTION.names)
    checkpoint_path = warehouse.progress_folder("speed_predictions")
    return for_each_batch(
        predictions_df, warehouse.speed_predictions.append, checkpoint_path, interval
    )


def start_anomaly_flags(
    segments: DataFrame | CommittedLoadStream,
    warehouse: Warehouse,
    store: ModelStore,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a query that appends the anomaly score of each usable segment to the warehouse."""
    model, medians = store.load_all([AnomalyTrainer.name, MEDIANS])

    def score_batch(df: DataFrame, load_id: int) -> None:
        features_df = filter_usable_segments(df).select(
            "segment_id", "last_updated", "icao24", *model.scaling.features
        )
        imputed_df = medians.fill(features_df).withColumn(
            "was_imputed", F.col("filled_count") > 0
        )
        warehouse.anomaly_flags.append(model.transform(imputed_df), load_id)

    return for_each_batch(
        segments, score_batch, warehouse.progress_folder("anomaly_flags"), interval
    )
