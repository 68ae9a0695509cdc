"""Plans for model training, persistence, registration and scoring. A plan returns no rows if its model cannot be fit."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail import schemas
from contrail.functions.scores import ANOMALY_THRESHOLD
from contrail.functions.times import MINUTE
from contrail.jobs import adhoc, loading, reports, training
from contrail.jobs.history import CapturedHistory, StoredHistory
from contrail.jobs.training import TRAINERS, Run
from contrail.ml import clusters, features, metrics, registry, scoring
from contrail.ml.anomalies import AnomalyTrainer
from contrail.ml.clusters import ClusterTrainer
from contrail.ml.speed import IMPORTANCE_SCHEMA, SpeedTrainer
from contrail.ml.store import ModelStore
from contrail.operators.layers import SEGMENT_KEYS
from contrail.plans.inputs import create_warehouse, split_by_time, training_rows
from contrail.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, struct
from contrail.session import create_literal_df, new_work_dir
from contrail.sources.capture import (
    CAPTURE_TIME,
    MESSAGES,
    MODEL_RUNS,
    OBSERVATIONS,
    REQUESTS,
    SEGMENTS,
)
from contrail.sources.database import DatabaseRegistry, create_scratch_database
from contrail.streaming.scoring import start_anomaly_flags, start_speed_predictions

PREDICTED_ROW = struct(
    segment_id=LONG, avg_velocity_kmh=DOUBLE, is_test=BOOLEAN, predicted_velocity=DOUBLE
)
CLUSTERED_ROW = struct(segment_id=LONG, cluster_id=INT, distance=DOUBLE)
GRADED_ROW = struct(
    segment_id=LONG, raw_score=DOUBLE, anomaly_score=DOUBLE, is_anomaly=BOOLEAN
)
SCORED_ROW = struct(
    segment_id=LONG,
    icao24=STRING,
    was_imputed=BOOLEAN,
    predicted_velocity=DOUBLE,
    cluster_id=INT,
    anomaly_score=DOUBLE,
)


def speed_model_train(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Train, evaluate and save the speed model, and return predictions for the training and test sets."""
    run = training.train(
        SpeedTrainer(), training_rows(spark, capture, now), _new_store(spark)
    )
    return _get_scored_rows(spark, run, PREDICTED_ROW)


def speed_feature_importance(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Rank the speed model's features by importance (error reduction)."""
    fit = SpeedTrainer().fit(training_rows(spark, capture, now))
    return (
        fit.model.ranked_importances(spark)
        if fit
        else create_literal_df(spark, [], IMPORTANCE_SCHEMA)
    )


def actual_vs_predicted(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return up to 500 test set rows for plotting actual against predicted speed."""
    fit = SpeedTrainer().fit(training_rows(spark, capture, now))
    predictions_df = fit.scored if fit else create_literal_df(spark, [], PREDICTED_ROW)
    return metrics.actual_vs_predicted(predictions_df.filter("is_test"))


def flight_clusters(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Train and save the flight clustering model, and assign each training row to a cluster."""
    run = training.train(
        ClusterTrainer(),
        training_rows(spark, capture, now),
        _new_store(spark),
        evaluate=False,
    )
    return _get_scored_rows(spark, run, CLUSTERED_ROW)


def cluster_centres(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Return the size and centroid of each of the six flight clusters."""
    trainer = ClusterTrainer()
    fit = trainer.fit(training_rows(spark, capture, now))
    return (
        fit.model.describe(spark)
        if fit
        else create_literal_df(spark, [], clusters.description_schema(trainer.features))
    )


def elbow_curve(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the clustering cost over all segments for k = 2 to 9."""
    return clusters.elbow_curve(SEGMENTS.read(spark, capture))


def anomaly_detector_train(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Train, evaluate and save the anomaly detector, and score each training row."""
    training_df = training_rows(spark, capture, now).select(
        features.ROW_KEY, *features.ANOMALY_FEATURES
    )
    return _get_scored_rows(
        spark,
        training.train(AnomalyTrainer(), training_df, _new_store(spark)),
        GRADED_ROW,
    )


def batch_score(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Train and save all three models, and score every training row, including those with missing features."""
    training_df = training.select_model_inputs(training_rows(spark, capture, now))
    store = _new_store(spark)
    runs = training.train_for_scoring(TRAINERS, training_df, store, evaluate=False)
    if len(runs) < len(TRAINERS):
        return create_literal_df(spark, [], SCORED_ROW)
    return scoring.score_segments(
        training_df, store, runs[AnomalyTrainer.name].fit.scored
    ).select(SCORED_ROW.names)


def model_store_status(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Save and reload all three models, also try a retired model name, and report which are usable and unchanged."""
    training_df = training.select_model_inputs(training_rows(spark, capture, now))
    store = _new_store(spark)
    runs = training.train_each(TRAINERS, training_df, store, evaluate=False)
    model_names = [*(trainer.name for trainer in TRAINERS), "retired_model"]
    return store.status(
        model_names, {name: run.fit.model for name, run in runs.items()}, training_df
    )


def model_registry_update(
    spark: SparkSession,
    capture: str,
    second_load_from: datetime = CAPTURE_TIME - features.TRAINING_SPAN,
) -> DataFrame:
    """Register historical training runs in two batches and return the model registry."""
    return _register_in_two_loads(
        create_warehouse(spark).model_runs,
        MODEL_RUNS.read(spark, capture),
        second_load_from,
    )


def database_model_registry(
    spark: SparkSession,
    capture: str,
    second_load_from: datetime = CAPTURE_TIME - features.TRAINING_SPAN,
) -> DataFrame:
    """Register historical training runs in a new database table in two batches and return the model registry.

    Runs with names that exceed the column length limits are rejected. Connects to
    ``spark.contrail.database.url``; a local session falls back to an embedded database.
    """
    model_registry = DatabaseRegistry(create_scratch_database(spark))
    return _register_in_two_loads(
        model_registry, MODEL_RUNS.read(spark, capture), second_load_from
    )


def train_all_models(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Register historical runs, then run the full training job: fit, save, register, score and write back."""
    warehouse = create_warehouse(spark)
    registry.register(warehouse.model_runs, MODEL_RUNS.read(spark, capture))
    registered_df = training.train_and_publish(
        CapturedHistory(spark, capture), warehouse, _new_store(spark), now
    )
    return registered_df.drop("run_id", "trained_at")


def warehouse_train_score(
    spark: SparkSession,
    capture: str,
    now: datetime = CAPTURE_TIME,
    min_rows: int = features.MIN_TRAINING_ROWS,
    alert_threshold: float = ANOMALY_THRESHOLD,
    second_load_from: datetime = CAPTURE_TIME - 5 * MINUTE,
) -> DataFrame:
    """Backfill a warehouse, train on its rollup, run an incremental load and refresh the dashboard.

    Returns the resulting rollup as exposed to ad hoc queries, with ``is_scored`` and ``is_alert`` flags per segment.
    """
    warehouse = create_warehouse(spark)
    history = StoredHistory(warehouse)
    backfill_df, incremental_df = split_by_time(
        MESSAGES.read(spark, capture), "received_at", second_load_from
    )
    registry.register(warehouse.model_runs, MODEL_RUNS.read(spark, capture))
    loading.backfill(warehouse, backfill_df)
    training.train_and_publish(
        history, warehouse, _new_store(spark), now, min_rows=min_rows
    )
    loading.load_batch(warehouse, incremental_df, load_id=0)
    panels = reports.refresh_dashboard(
        history, warehouse, now, alert_threshold=alert_threshold
    )
    alert_segment_ids = [
        alert.segment_id for alert in panels["anomaly_alerts"].collect()
    ]
    return adhoc.run_query(spark, history.tables(), "SELECT * FROM rollup").select(
        "last_updated",
        *SEGMENT_KEYS,
        "avg_velocity_kmh",
        "avg_altitude",
        "observation_count",
        F.col("cluster_id").isNotNull().alias("is_scored"),
        "predicted_velocity",
        "cluster_id",
        "anomaly_score",
        F.col("segment_id").isin(alert_segment_ids).alias("is_alert"),
    )


def model_study_report(spark: SparkSession, capture: str) -> DataFrame:
    """Write all model analysis results and return the evaluation metrics."""
    results = training.run_study(
        SEGMENTS.read(spark, capture), create_warehouse(spark), _new_store(spark)
    )
    return results["metrics"].filter(F.col("metric_name") != "davies_bouldin")


def request_speed_predict(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Train and save the speed model, then reload it to score every prediction request."""
    store = _new_store(spark)
    training.train(
        SpeedTrainer(), training_rows(spark, capture, now), store, evaluate=False
    )
    return scoring.score_requests(REQUESTS.read(spark, capture), store)


def stream_speed_predict(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Train and save the speed model, then use it to score the observation stream."""
    warehouse = create_warehouse(spark)
    store = _new_store(spark)
    training.train_for_scoring(
        [SpeedTrainer()], training_rows(spark, capture, now), store, evaluate=False
    )
    start_speed_predictions(
        OBSERVATIONS.stream(spark, capture), warehouse, store, interval=None
    ).awaitTermination()
    return (
        warehouse.speed_predictions.read()
        .select(schemas.SPEED_PREDICTION.names)
        .drop("ingested_at")
    )


def stream_anomaly_scores(
    spark: SparkSession, capture: str, now: datetime = CAPTURE_TIME
) -> DataFrame:
    """Train and save the anomaly detector, then use it to score the segment stream."""
    warehouse = create_warehouse(spark)
    store = _new_store(spark)
    training_df = training.select_model_inputs(training_rows(spark, capture, now))
    training.train_for_scoring([AnomalyTrainer()], training_df, store, evaluate=False)
    start_anomaly_flags(
        SEGMENTS.stream(spark, capture), warehouse, store, interval=None
    ).awaitTermination()
    return (
        warehouse.anomaly_flags.read()
        .select(schemas.ANOMALY_FLAG.names)
        .drop("last_updated")
    )


def _new_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_work_dir(spark, "models"))


def _register_in_two_loads(
    model_registry: registry.Registry, runs: DataFrame, second_load_from: datetime
) -> DataFrame:
    for batch_df in split_by_time(runs, "trained_at", second_load_from):
        registry.register(model_registry, batch_df)
    return model_registry.read().withColumn(
        "training_rows", F.col("training_rows").cast("int")
    )


def _get_scored_rows(
    spark: SparkSession, run: Run | None, schema: StructType
) -> DataFrame:
    return (
        run.fit.scored.select(schema.names)
        if run
        else create_literal_df(spark, [], schema)
    )
