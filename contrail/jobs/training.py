"""The training job and the modelling study."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.jobs.history import History
from contrail.jobs.reports import store_report
from contrail.ml import features, registry, scoring
from contrail.ml.anomalies import AnomalyTrainer
from contrail.ml.clusters import ClusterTrainer
from contrail.ml.features import ROW_KEY, SPEED_LABEL, Medians
from contrail.ml.fitting import FitResult, Trainer
from contrail.ml.speed import SpeedTrainer
from contrail.ml.store import MEDIANS, ModelStore
from contrail.schemas import (
    DOUBLE,
    LOAD_ID,
    LONG,
    MODEL_RUN,
    REGISTERED_RUN,
    STRING,
    struct,
)
from contrail.session import create_literal_df, materialize, run_concurrently
from contrail.sources.database import DatabaseRegistry
from contrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINERS = (SpeedTrainer(), ClusterTrainer(), AnomalyTrainer())
STUDY_TRAINERS = (
    SpeedTrainer(features.STUDY_SPEED_FEATURES),
    ClusterTrainer(),
    AnomalyTrainer(),
)

MODEL_METRIC_SCHEMA = struct(
    model_name=STRING, metric_name=STRING, training_rows=LONG, metric_value=DOUBLE
)


@dataclass(frozen=True)
class Run:
    """A training run whose model was fitted and saved. ``metrics`` is empty if evaluation was skipped."""

    trainer: Trainer
    fit: FitResult
    path: str
    metrics: dict[str, float]
    trained_at: datetime


def train(
    trainer: Trainer, rows: DataFrame, store: ModelStore, evaluate: bool = True
) -> Run | None:
    """Fit one model, save it with its metrics and log them. Return None if there are too few complete rows."""
    fit = trainer.fit(rows)
    if fit is None:
        log.warning(
            "%s skipped: fewer than %d complete rows", trainer.name, trainer.min_rows
        )
        return None
    metrics = trainer.evaluate(fit) if evaluate else {}
    path = store.save(trainer.name, fit.model, metrics)
    log.info(
        "%s fitted on %d rows and saved to %s %s",
        trainer.name,
        fit.row_count,
        path,
        metrics or "",
    )
    return Run(trainer, fit, path, metrics, datetime.now(UTC))


def train_each(
    trainers: Sequence[Trainer],
    rows: DataFrame,
    store: ModelStore,
    evaluate: bool = True,
) -> dict[str, Run]:
    """Train models concurrently and return their runs keyed by model name, omitting skipped models."""
    runs = run_concurrently(
        rows.sparkSession,
        [partial(train, trainer, rows, store, evaluate) for trainer in trainers],
    )
    return {run.trainer.name: run for run in runs if run}


def train_for_scoring(
    trainers: Sequence[Trainer],
    rows: DataFrame,
    store: ModelStore,
    evaluate: bool = True,
) -> dict[str, Run]:
    """Run ``train_each`` and save the feature medians with the models, to impute missing values at scoring time."""
    actions = [
        partial(train_each, trainers, rows, store, evaluate),
        partial(Medians.fit, rows),
    ]
    runs, medians = run_concurrently(rows.sparkSession, actions)
    if runs:
        store.save(MEDIANS, medians)
    return runs


def train_and_publish(
    history: History,
    warehouse: Warehouse,
    store: ModelStore,
    now: datetime,
    trainers: Sequence[Trainer] = TRAINERS,
    min_rows: int = features.MIN_TRAINING_ROWS,
) -> DataFrame:
    """Train models on the last week's segments, register them and return their registry entries.

    A model with fewer than ``min_rows`` complete rows is skipped. All metrics are written to a report table. If all
    three models were trained, they also score the training rows, and those scores are merged into the full segments
    table. If ``history`` is backed by a database, the registry and the scores are written there.
    """
    trainers = [replace(trainer, min_rows=min_rows) for trainer in trainers]
    rows = _materialize_model_inputs(
        features.training_set(history.segments(now - features.TRAINING_SPAN), now),
        trainers,
    )
    runs_by_name = train_for_scoring(trainers, rows, store)
    runs = list(runs_by_name.values())
    actions = [
        partial(
            _register,
            (
                DatabaseRegistry(history.database)
                if history.database
                else warehouse.model_runs
            ),
            runs,
        ),
        partial(
            warehouse.report_table("training", "metrics").replace,
            _metrics_table(warehouse.spark, runs),
        ),
    ]
    if len(runs) == len(TRAINERS):
        actions.append(
            partial(
                _write_scores_back,
                history,
                warehouse,
                store,
                rows,
                runs_by_name[AnomalyTrainer.name].fit,
            )
        )
    registered_df, *_ = run_concurrently(warehouse.spark, actions)
    return registered_df


def run_study(
    segments_df: DataFrame, warehouse: Warehouse, store: ModelStore
) -> dict[str, DataFrame]:
    """Fit the three models on segments of any age, and write their metrics and per-row predictions.

    The study's speed model uses a different feature set, so ``store`` must not be the one used for serving.
    """
    spark = warehouse.spark
    runs = train_each(
        STUDY_TRAINERS,
        _materialize_model_inputs(features.study_set(segments_df), STUDY_TRAINERS),
        store,
    )
    speed_run, cluster_run, anomaly_run = (
        runs.get(trainer.name) for trainer in STUDY_TRAINERS
    )
    builders = {"metrics": partial(_metrics_table, spark, list(runs.values()))}
    if speed_run:
        test_df = speed_run.fit.scored.filter("is_test")
        builders["speed_importances"] = partial(
            speed_run.fit.model.ranked_importances, spark
        )
        builders["held_out_predictions"] = partial(
            test_df.select, ROW_KEY, SPEED_LABEL, "predicted_velocity"
        )
    if cluster_run:
        builders["cluster_centres"] = partial(cluster_run.fit.model.describe, spark)
        builders["row_clusters"] = partial(
            cluster_run.fit.scored.select, ROW_KEY, "cluster_id"
        )
    if anomaly_run:
        builders["row_anomaly_scores"] = partial(
            anomaly_run.fit.scored.select, ROW_KEY, "anomaly_score", "is_anomaly"
        )
    return store_report(warehouse, "modelling", builders)


def select_model_inputs(
    rows: DataFrame, trainers: Sequence[Trainer] = TRAINERS
) -> DataFrame:
    """Select only the columns needed for training and scoring."""
    feature_cols = [name for trainer in trainers for name in trainer.features]
    columns = dict.fromkeys(
        [
            ROW_KEY,
            "icao24",
            "last_updated",
            SPEED_LABEL,
            *features.FILLED_FEATURES,
            *feature_cols,
        ]
    )
    return rows.select(*columns)


def _materialize_model_inputs(
    rows: DataFrame, trainers: Sequence[Trainer]
) -> DataFrame:
    """Materialize the result of ``select_model_inputs``, so that repeated passes do not rescan the source."""
    return materialize(select_model_inputs(rows, trainers), "training")


def _write_scores_back(
    history: History,
    warehouse: Warehouse,
    store: ModelStore,
    rows: DataFrame,
    forest: FitResult,
) -> None:
    updated_df = scoring.write_back(
        history.segments(), scoring.score_segments(rows, store, forest.scored)
    )
    if history.database:
        history.database.update_scores(updated_df.filter("was_updated"))
    elif LOAD_ID in updated_df.columns:
        warehouse.scored_rollup.replace(updated_df)
    else:
        warehouse.scored_rollup.replace(updated_df.withColumn(LOAD_ID, F.lit(None)))


def _metrics_table(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    records = [
        (run.trainer.name, metric, run.fit.row_count, value)
        for run in runs
        for metric, value in run.metrics.items()
    ]
    return create_literal_df(spark, records, MODEL_METRIC_SCHEMA)


def _register(stored: registry.Registry, runs: Sequence[Run]) -> DataFrame:
    existing_df = stored.read()
    max_run_id = existing_df.agg(F.max("run_id")).first()[0] or 0
    records = [
        (
            run_id,
            run.trainer.name,
            run.trainer.model_type,
            run.fit.row_count,
            run.trainer.key_metric,
            run.metrics[run.trainer.key_metric],
            run.path,
            run.trained_at,
        )
        for run_id, run in enumerate(runs, max_run_id + 1)
    ]
    schema = struct(**{name: REGISTERED_RUN[name].dataType for name in MODEL_RUN.names})
    updated_df = registry.register(
        stored,
        create_literal_df(existing_df.sparkSession, records, schema),
        promote=True,
    )
    return updated_df.filter(F.col("run_id") > max_run_id)
