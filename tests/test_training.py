"""Tests for the training job and the code that consumes its saved models."""

import json
import re
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from contrail import schemas
from contrail.jobs import training
from contrail.jobs.history import CapturedHistory
from contrail.ml import registry, scoring
from contrail.ml.features import CLUSTER_FEATURES, study_set
from contrail.ml.speed import SpeedTrainer
from contrail.ml.store import MEDIANS, ModelStore, ModelUnavailableError
from contrail.plans import models
from contrail.plans.inputs import training_rows
from contrail.plans.preparation_sql import (
    COMPLETE_CASE_GATE,
    MEDIAN_IMPUTE,
    TRAINING_ROWS,
)
from contrail.plans.warehouse_sql import WAREHOUSE_BACKFILL
from contrail.sources.capture import OBSERVATIONS, SEGMENTS
from contrail.sources.files import stream_files
from contrail.sources.tables import Table
from contrail.streaming.scoring import start_anomaly_flags, start_speed_predictions
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    append_parquet_file,
    records,
    run_sql,
    table,
    to_sorted_tuples,
    create_warehouse,
)
from tests.test_models import reference_silhouette, standardise

MODEL_NAMES = [trainer.name for trainer in training.TRAINERS]


@pytest.fixture(scope="module")
def trained(spark, small_capture, tmp_path_factory):
    """Run the training job against a registry seeded with a single future-dated run."""
    root = tmp_path_factory.mktemp("trained")
    warehouse = create_warehouse(spark, root / "warehouse")
    store = ModelStore(spark, root / "models")
    existing_run = {
        "run_id": 7,
        "model_name": SpeedTrainer.name,
        "trained_at": datetime(2999, 1, 1, tzinfo=UTC),
    }
    registry.register(
        warehouse.model_runs, table(spark, schemas.MODEL_RUN, [existing_run])
    )
    runs = records(
        training.train_and_publish(
            CapturedHistory(spark, small_capture), warehouse, store, NOW
        )
    )
    scores = pd.DataFrame(
        records(scoring.score_segments(training_rows(spark, small_capture, NOW), store))
    )
    scores = scores.set_index("segment_id").sort_index()
    return SimpleNamespace(warehouse=warehouse, store=store, runs=runs, scores=scores)


@pytest.fixture(scope="module")
def complete_rows(small_capture):
    return {
        row["model_name"]: row["complete_rows"]
        for row in run_sql(small_capture, COMPLETE_CASE_GATE)
    }


def requests(spark, *bodies):
    raw_bodies = [
        json.dumps(body) if isinstance(body, dict) else body for body in bodies
    ]
    return table(
        spark,
        schemas.PREDICT_REQUEST,
        [{"request_id": n, "body": text} for n, text in enumerate(raw_bodies)],
    )


def test_new_runs_are_registered_as_the_only_active_runs(trained, complete_rows):
    assert {
        run["model_name"]: run["training_rows"] for run in trained.runs
    } == complete_rows
    assert {run["metric_name"] for run in trained.runs} == {
        "r2",
        "silhouette",
        "anomaly_rate_pct",
    }
    assert all(re.fullmatch(r"\d{8}_\d{4}", run["version"]) for run in trained.runs)
    assert all(Path(run["artifact_path"]).is_dir() for run in trained.runs)
    registered = to_sorted_tuples(
        trained.warehouse.model_runs.read(), "run_id", "is_active"
    )
    assert registered == [(7, False), (8, True), (9, True), (10, True)]


def test_all_run_metrics_are_stored(trained):
    metrics = dict(
        to_sorted_tuples(
            trained.warehouse.report_table("training", "metrics").read(),
            "metric_name",
            "metric_value",
        )
    )
    assert metrics.keys() == {
        "mae",
        "rmse",
        "r2",
        "silhouette",
        "davies_bouldin",
        "anomaly_rate_pct",
    }
    assert all(
        metrics[run["metric_name"]] == run["metric_value"] for run in trained.runs
    )
    assert trained.store.metrics(SpeedTrainer.name) == {
        name: metrics[name] for name in ("mae", "rmse", "r2")
    }


def test_every_training_row_is_scored_even_if_incomplete(trained, small_capture):
    expected_imputed = {
        row["segment_id"]: row["filled_count"] > 0
        for row in run_sql(small_capture, MEDIAN_IMPUTE)
    }
    assert trained.scores.was_imputed.to_dict() == expected_imputed
    assert trained.scores.notna().all(axis=None)
    assert (trained.scores.anomaly_score.min(), trained.scores.anomaly_score.max()) == (
        0,
        1,
    )


def test_reused_forest_scores_match_full_rescoring(spark, trained, small_capture):
    expected = trained.scores.reset_index()[models.SCORED_ROW.names].to_dict("records")
    assert_same_rows(records(models.batch_score(spark, small_capture)), expected)


def test_oldest_scores_per_aircraft_are_written_to_all_its_segments(
    spark, trained, small_capture
):
    oldest_scores = (
        trained.scores.sort_values(["last_updated", "segment_id"])
        .groupby("icao24")[schemas.SCORES.names]
        .first()
    )
    scores_by_aircraft = oldest_scores.to_dict("index")
    expected = [
        row | scores_by_aircraft.get(row["icao24"], {})
        for row in records(SEGMENTS.read(spark, small_capture))
    ]
    assert_same_rows(
        records(trained.warehouse.scored_rollup.read().select(schemas.SEGMENT.names)),
        expected,
    )


def test_training_one_model_skips_score_write_back(
    spark, small_capture, warehouse, store
):
    runs = training.train_and_publish(
        CapturedHistory(spark, small_capture), warehouse, store, NOW, [SpeedTrainer()]
    )
    assert to_sorted_tuples(runs, "model_name") == [(SpeedTrainer.name,)]
    assert warehouse.scored_rollup.location() is None


def test_models_below_min_rows_are_skipped(
    spark, small_capture, warehouse, store, complete_rows
):
    history = CapturedHistory(spark, small_capture)
    min_rows = max(complete_rows.values()) + 1
    assert training.train_and_publish(
        history, warehouse, store, NOW, min_rows=min_rows
    ).isEmpty()
    assert warehouse.scored_rollup.location() is None


@pytest.mark.parametrize("plan", [models.train_all_models, models.model_study_report])
def test_reported_metrics_match_saved_models(spark, capture, store, monkeypatch, plan):
    monkeypatch.setattr(models, "_new_store", lambda _: store)
    metrics = dict(
        to_sorted_tuples(plan(spark, capture), "metric_name", "metric_value")
    )
    is_study = plan is models.model_study_report
    training_df = (
        study_set(SEGMENTS.read(spark, capture))
        if is_study
        else training_rows(spark, capture, NOW)
    )
    speed_model, cluster_model, anomaly_model = store.load_all(MODEL_NAMES)

    def score_complete_rows(model, df):
        return pd.DataFrame(
            records(model.transform(df.dropna(subset=model.scaling.features)))
        )

    held_out = score_complete_rows(
        speed_model,
        SpeedTrainer(speed_model.scaling.features).split(training_df).where("is_test"),
    )
    errors = held_out.predicted_velocity - held_out.avg_velocity_kmh
    clustered = score_complete_rows(cluster_model, training_df)
    silhouette = reference_silhouette(
        standardise(clustered[list(CLUSTER_FEATURES)]), clustered.cluster_id.to_numpy()
    )
    assert metrics["r2"] == pytest.approx(
        1 - np.square(errors).mean() / held_out.avg_velocity_kmh.var(ddof=0)
    )
    assert metrics["silhouette"] == pytest.approx(silhouette, abs=0.02)
    assert metrics["anomaly_rate_pct"] == pytest.approx(
        100
        * (score_complete_rows(anomaly_model, training_df).anomaly_score >= 0.7).mean()
    )


def test_request_predictions_match_traversal_of_saved_trees(
    spark, capture, store, monkeypatch
):
    monkeypatch.setattr(models, "_new_store", lambda _: store)
    responses = records(models.request_speed_predict(spark, capture))
    model = store.load(SpeedTrainer.name)

    def reference_predict(response):
        scaled_features = model.scaling.standardise(
            np.array([response[name] for name in model.scaling.features])
        )
        bins = [
            sum(value >= edge for edge in edges[1:])
            for value, edges in zip(scaled_features, model.grid.edges)
        ]
        speed = model.base
        for split_features, split_bins, leaf_values in zip(
            model.trees.features, model.trees.last_left, model.trees.values
        ):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    1 if bins[split_features[node]] <= split_bins[node] else 2
                )
            speed += leaf_values[node - len(split_features)]
        return speed

    expected = [
        reference_predict(response) if response["status"] == "ok" else None
        for response in responses
    ]
    assert [response["predicted_velocity"] for response in responses] == pytest.approx(
        expected
    )
    assert {response["status"] for response in responses} == {"ok", "rejected"}


def test_warehouse_preserves_scores_across_incremental_loads(spark, capture):
    rollup = pd.DataFrame(
        records(models.warehouse_train_score(spark, capture, alert_threshold=0.5))
    )
    (expected_counts,) = (
        layer
        for layer in run_sql(capture, WAREHOUSE_BACKFILL)
        if layer["layer"] == "rollup"
    )
    assert (len(rollup), rollup.observation_count.sum()) == (
        expected_counts["row_count"],
        expected_counts["total"],
    )
    # A segment's timestamp is the end of its time window.
    is_early = rollup.last_updated <= ago(minutes=5)
    eligible = rollup[is_early & (rollup.last_updated >= ago(days=7))].dropna(
        subset=["avg_velocity_kmh", "avg_altitude"]
    )
    assert rollup.is_scored.equals(is_early & rollup.icao24.isin(eligible.icao24))
    assert all(
        rollup[name].notna().equals(rollup.is_scored) for name in schemas.SCORES.names
    )
    assert (
        rollup[rollup.is_scored].groupby("icao24")[schemas.SCORES.names].nunique() == 1
    ).all(axis=None)
    alert_candidates = rollup.anomaly_score[
        (rollup.last_updated >= ago(minutes=30)) & (rollup.anomaly_score >= 0.5)
    ]
    assert (
        sorted(rollup.anomaly_score[rollup.is_alert])
        == sorted(alert_candidates.nlargest(50))
        != []
    )


@pytest.mark.parametrize(
    ("pick", "expected"),
    [
        ("oldest", [1, 1, 1, 9, None]),
        ("latest", [2, 2, 2, 9, None]),
        ("own", [1, 2, 9, 9, None]),
    ],
)
def test_write_back_picks_one_row_per_aircraft_and_is_idempotent(
    spark, tmp_path, pick, expected
):
    def make_segments(*rows):
        columns = ("segment_id", "icao24", "last_updated", "cluster_id")
        return table(spark, schemas.SEGMENT, [dict(zip(columns, row)) for row in rows])

    unmatched_rows = [(4, "A", NOW, 9), (5, "", NOW, None)]
    existing_df = make_segments(
        (1, "a", NOW, 9), (2, "a", NOW, 9), (3, "a", ago(days=30), 9), *unmatched_rows
    )
    scores_df = make_segments((1, "a", NOW, 1), (2, "a", NOW, 2))
    history = Table(spark, tmp_path)
    updated_df = history.replace(scoring.write_back(existing_df, scores_df, pick))
    assert [
        cluster
        for _, cluster in to_sorted_tuples(updated_df, "segment_id", "cluster_id")
    ] == expected
    assert_same_rows(
        records(history.replace(scoring.write_back(history.read(), scores_df, pick))),
        records(updated_df),
    )


def test_registering_duplicate_or_older_run_preserves_active_run(spark, warehouse):
    def make_runs(*rows):
        return table(
            spark,
            schemas.MODEL_RUN,
            [dict(zip(("run_id", "model_name", "trained_at"), row)) for row in rows],
        )

    registry.register(
        warehouse.model_runs, make_runs((1, "m", NOW), (2, "m", NOW), (3, "M", NOW))
    )
    updated_df = registry.register(
        warehouse.model_runs, make_runs((1, "m", NOW), (4, "m", ago(days=1)))
    )
    assert to_sorted_tuples(updated_df, "run_id", "is_active") == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]


def test_entire_request_is_rejected_unless_every_row_has_four_numbers(spark):
    # Synthetic malformed request bodies.
    valid_row = [1, 2, 3, 4.5]
    invalid_features = [
        [],
        valid_row,
        [valid_row, [1, 2, 3]],
        [[*valid_row, 5]],
        [valid_row, None],
        [[1, None, 3, 4]],
        [["1", 2, 3, 4], valid_row],
    ]
    invalid_features += [[[True, 2, 3, 4]], [[[1], 2, 3, 4]], "text", None]
    bodies = [{"features": features} for features in invalid_features]
    bodies += [
        {},
        None,
        '{"features": [[1, 2, 3, 4]]',
        '{"features": [[1e999, 2, 3, 4]]}',
    ]
    parsed = to_sorted_tuples(
        scoring.parse_requests(
            requests(spark, {"features": [valid_row, valid_row], "extra": 1}, *bodies)
        )
    )
    assert parsed[:2] == [(0, 0, "ok", *valid_row), (0, 1, "ok", *valid_row)]
    assert [row[1:] for row in parsed[2:]] == [
        (-1, "rejected", None, None, None, None)
    ] * len(bodies)


def test_request_features_map_to_model_inputs_by_name(spark, trained, small_capture):
    rows = records(
        training_rows(spark, small_capture, NOW).dropna(subset=scoring.REQUEST_FEATURES)
    )
    body = {
        "features": [
            [row["baro_altitude"], row["vertical_rate"], row["on_ground_ratio"], 123]
            for row in rows
        ]
    }
    scored_df = scoring.score_requests(requests(spark, body, None), trained.store)
    predictions = to_sorted_tuples(scored_df, "row_index", "predicted_velocity")
    assert predictions == [
        (-1, None),
        *enumerate(
            trained.scores.predicted_velocity[row["segment_id"]] for row in rows
        ),
    ]


def test_prediction_raises_when_model_artifacts_are_missing(
    spark, small_capture, trained, warehouse, store
):
    with pytest.raises(ModelUnavailableError, match=SpeedTrainer.name):
        scoring.score_requests(requests(spark), store)
    store.save(SpeedTrainer.name, trained.store.load(SpeedTrainer.name))
    with pytest.raises(ModelUnavailableError, match=MEDIANS):
        start_speed_predictions(
            OBSERVATIONS.stream(spark, small_capture), warehouse, store
        )


def test_corrupt_model_does_not_prevent_loading_other_models(trained, store):
    model = trained.store.load(SpeedTrainer.name)
    store.save("sound", model)
    for part_file in Path(store.save("damaged", model)).glob("*.parquet"):
        # Deliberately corrupted for the test.
        part_file.write_bytes(b"no longer parquet")
    status_df = store.status(["absent", "damaged", "sound"])
    status_df = status_df.selectExpr(
        "*", "size_kb > 0 AS sized", "load_error != '' AS explained"
    )
    assert to_sorted_tuples(
        status_df, "model_name", "is_present", "is_loaded", "sized", "explained"
    ) == [
        ("absent", False, False, None, True),
        ("damaged", True, False, True, True),
        ("sound", True, True, True, None),
    ]


def test_save_load_round_trip_preserves_scores(spark, small_capture, complete_rows):
    report_df = models.model_store_status(spark, small_capture)
    status = to_sorted_tuples(
        report_df, "model_name", "is_loaded", "rows_compared", "mismatches"
    )
    expected_loaded = [
        (name, True, row_count, 0) for name, row_count in complete_rows.items()
    ]
    assert status == sorted([("retired_model", False, 0, 0), *expected_loaded])


def test_streaming_anomaly_scores_are_independent_of_micro_batching(
    spark, small_capture, trained, warehouse, tmp_path
):
    rows = pq.read_table(SEGMENTS.path(small_capture)).to_pylist()
    for batch in (rows[:3], rows[3:]):
        append_parquet_file(tmp_path / "segments", schemas.SEGMENT, batch)
    segments_df = stream_files(spark, str(tmp_path / "segments"), schemas.SEGMENT, 1)
    start_anomaly_flags(
        segments_df, warehouse, trained.store, interval=None
    ).awaitTermination()

    single_batch_df = models.stream_anomaly_scores(spark, small_capture)
    assert_same_rows(
        records(warehouse.anomaly_flags.read().select(single_batch_df.columns)),
        records(single_batch_df),
    )
    streaming_scores = dict(
        to_sorted_tuples(single_batch_df, "segment_id", "anomaly_score")
    )
    eligible_rows = [
        row
        for row in rows
        if None not in (row["avg_velocity_kmh"], row["avg_altitude"])
    ]
    assert streaming_scores.keys() == {row["segment_id"] for row in eligible_rows}
    assert all(0 <= score <= 1 for score in streaming_scores.values())
    training_scores = dict(
        to_sorted_tuples(
            models.anomaly_detector_train(spark, small_capture),
            "segment_id",
            "anomaly_score",
        )
    )
    assert {
        segment_id: streaming_scores[segment_id] for segment_id in training_scores
    } == pytest.approx(training_scores)


def test_streaming_speed_predictions_use_saved_medians_and_beat_constant_baseline(
    spark, capture
):
    actual = records(models.stream_speed_predict(spark, capture))
    expected = run_sql(
        capture,
        f"""SELECT observation_id,
                   coalesce(baro_altitude, (SELECT median(baro_altitude) FROM {TRAINING_ROWS})) AS baro_altitude,
                   coalesce(vertical_rate, (SELECT median(avg_vertical_rate) FROM {TRAINING_ROWS})) AS vertical_rate,
                   (on_ground IS TRUE)::DOUBLE AS on_ground_ratio, velocity * 3.6 AS kmh
            FROM flight_observations""",
    )
    predicted_speeds = pd.Series(
        {row["observation_id"]: row.pop("predicted_velocity") for row in actual}
    )
    observed_speeds = pd.Series(
        {row["observation_id"]: row.pop("kmh") for row in expected}
    )
    assert_same_rows(actual, expected)
    assert predicted_speeds.notna().all()
    assert (predicted_speeds - observed_speeds).abs().mean() < (
        observed_speeds - observed_speeds.median()
    ).abs().mean()


def test_study_stores_models_and_outputs(spark, small_capture, warehouse, store):
    outputs = training.run_study(SEGMENTS.read(spark, small_capture), warehouse, store)
    metrics = dict(to_sorted_tuples(outputs["metrics"], "metric_name", "metric_value"))
    row_counts = dict(
        to_sorted_tuples(outputs["metrics"], "model_name", "training_rows")
    )
    assert metrics["mae"] <= metrics["rmse"]
    assert outputs["row_clusters"].count() == row_counts["flight_clusterer"]
    assert outputs["row_anomaly_scores"].count() == row_counts["anomaly_detector"]
    assert (
        0 < outputs["held_out_predictions"].count() < row_counts["velocity_predictor"]
    )
    assert ("altitude_log",) in to_sorted_tuples(
        outputs["speed_importances"], "feature"
    )
    assert to_sorted_tuples(store.status(MODEL_NAMES), "is_loaded") == [(True,)] * 3
