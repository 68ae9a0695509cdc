"""Test the speed, cluster and anomaly models against single-node reference implementations and on degenerate input."""

import math
import subprocess
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from contrail.ml import boosting, kmeans, metrics
from contrail.ml.anomalies import AnomalyTrainer
from contrail.ml.clusters import ClusterTrainer, elbow_curve
from contrail.ml.features import (
    ANOMALY_FEATURES,
    CLUSTER_FEATURES,
    STUDY_SPEED_FEATURES,
    Medians,
    with_fallbacks,
)
from contrail.ml.forest import Forest, LeafIndex, grow_tree
from contrail.ml.points import to_points
from contrail.ml.scaling import Scaling
from contrail.ml.speed import SpeedTrainer
from contrail.plans import models, preparation
from contrail.plans.inputs import training_rows
from contrail.plans.preparation_sql import TRAINING_SET
from tests.support import NOW, assert_same_rows, records, run_sql, to_sorted_tuples


def create_features_df(spark, **columns):
    num_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"segment_id": np.arange(num_rows), **columns})
    )


def index_by_segment(rows):
    return pd.DataFrame(rows).set_index("segment_id").sort_index()


def standardise(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


@pytest.fixture(scope="module")
def training(capture):
    return index_by_segment(run_sql(capture, TRAINING_SET))


def reference_gradient_boosting(
    features, labels, sample_masks, max_depth, learning_rate
):
    """Return gradient boosting predictions using exact splits. ``sample_masks`` selects each tree's training rows."""

    def fit_tree(node_mask, sample_mask, residuals, remaining_depth):
        train_mask = node_mask & sample_mask
        splits = [
            values <= threshold
            for values in features.T
            for threshold in np.unique(values[train_mask])[:-1]
        ]
        if not remaining_depth or not splits:
            return node_mask * residuals[train_mask].mean()
        costs = [
            sum(
                residuals[train_mask & child].var() * (train_mask & child).sum()
                for child in (split, ~split)
            )
            for split in splits
        ]
        left_mask = splits[np.argmin(np.round(costs, 6))]
        return fit_tree(
            node_mask & left_mask, sample_mask, residuals, remaining_depth - 1
        ) + fit_tree(
            node_mask & ~left_mask, sample_mask, residuals, remaining_depth - 1
        )

    predictions = np.full(len(labels), labels.mean())
    for sample_mask in sample_masks:
        predictions += learning_rate * fit_tree(
            np.full(len(labels), True), sample_mask, labels - predictions, max_depth
        )
    return predictions


def reference_inertia(matrix, k, starts=10):
    """Return the lowest inertia over ``starts`` runs of Lloyd's algorithm with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(starts):
        centres = matrix[rng.choice(len(matrix), 1)]
        while len(centres) < k:
            min_sq_distances = (
                np.square(matrix[:, None] - centres).sum(axis=2).min(axis=1)
            )
            centres = np.vstack(
                [
                    centres,
                    matrix[
                        rng.choice(
                            len(matrix), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(30):
            sq_distances = np.square(matrix[:, None] - centres).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centres = np.array(
                [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(sq_distances.min(axis=1).sum())
    return min(inertias)


def reference_isolation_scores(matrix, num_trees=200, sample_size=256):
    """Return isolation forest scores, accumulating path lengths for all rows as each tree is built."""
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(matrix))

    def expected_path_length(count):
        return 2 * sum(1 / i for i in range(1, count)) - 2 * (count - 1) / count

    def split_node(sample, row_indices, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.log2(sample_size) or not len(varying_features):
            path_lengths[row_indices] += depth + expected_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        split_node(
            sample[sample[:, feature] <= threshold],
            row_indices[matrix[row_indices, feature] <= threshold],
            depth + 1,
        )
        split_node(
            sample[sample[:, feature] > threshold],
            row_indices[matrix[row_indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(num_trees):
        split_node(
            rng.choice(matrix, sample_size, replace=False), np.arange(len(matrix)), 0
        )
    return 2 ** -(path_lengths / num_trees / expected_path_length(sample_size))


def reference_silhouette(matrix, labels):
    scores = []
    for point, label in zip(matrix, labels):
        distances = np.linalg.norm(matrix - point, axis=1)
        num_other_members = (labels == label).sum() - 1
        intra_distance = distances[labels == label].sum() / max(num_other_members, 1)
        inter_distance = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if num_other_members
            else 0
        )
    return np.mean(scores)


@pytest.mark.parametrize(
    ("subsample", "cells_in_one_task"), [(1, 10**6), (0.8, 10**6), (0.8, 0)]
)
def test_binned_boosting_matches_row_level_reference(
    spark, monkeypatch, subsample, cells_in_one_task
):
    monkeypatch.setattr(boosting, "CELLS_IN_ONE_TASK", cells_in_one_task)
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, size=(400, 2)).astype(float)
    labels = (
        100 * np.sin(features[:, 0]) + 10 * features.prod(axis=1) + rng.normal(size=400)
    )
    df = create_features_df(
        spark, a=features[:, 0], b=features[:, 1], avg_velocity_kmh=labels
    )
    trainer = SpeedTrainer(
        ["a", "b"],
        trees=8,
        depth=3,
        learning_rate=0.3,
        subsample=subsample,
        test_share=0,
    )
    sample_masks = np.zeros((8, 400), bool)
    sample_masks[
        *np.transpose(to_sorted_tuples(trainer.draws(df), "tree", "segment_id"))
    ] = True
    assert sample_masks.mean(axis=1) == pytest.approx(subsample, abs=0.08)
    assert (sample_masks[0] & sample_masks[1]).mean() == pytest.approx(
        subsample**2, abs=0.08
    )
    predictions = index_by_segment(records(trainer.fit(df).scored)).predicted_velocity
    np.testing.assert_allclose(
        predictions, reference_gradient_boosting(features, labels, sample_masks, 3, 0.3)
    )


@pytest.mark.parametrize("folder", ["capture", "small_capture"])
def test_speed_model_outperforms_linear_baseline_on_test_set(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scored_pdf = index_by_segment(records(models.speed_model_train(spark, folder)))
    features_pdf = index_by_segment(run_sql(folder, TRAINING_SET)).dropna(
        subset=["baro_altitude", "vertical_rate"]
    )
    assert scored_pdf.index.equals(features_pdf.index)
    assert scored_pdf.is_test.equals(
        index_by_segment(records(preparation.train_test_split(spark, folder))).is_test
    )
    assert scored_pdf.is_test.sum() == pytest.approx(
        len(features_pdf) / 5, abs=1.6 * len(features_pdf) ** 0.5
    )

    train_pdf = features_pdf[~scored_pdf.is_test]
    test_pdf = features_pdf[scored_pdf.is_test]
    baseline = np.polyval(
        np.polyfit(train_pdf.baro_altitude, train_pdf.avg_velocity_kmh, 1),
        test_pdf.baro_altitude,
    )
    errors = (scored_pdf.predicted_velocity - scored_pdf.avg_velocity_kmh)[
        scored_pdf.is_test
    ]
    assert errors.abs().mean() < (baseline - test_pdf.avg_velocity_kmh).abs().mean()


def test_speed_model_rmse_is_comparable_to_mllib(spark, capture):
    df = training_rows(spark, capture, NOW)
    model_rmses = []
    mllib_rmses = []
    equivalent_params = {
        "maxIter": 15,
        "stepSize": 0.3,
        "maxDepth": 4,
        "subsamplingRate": 0.8,
        "maxBins": 64,
    }
    # Average over seeds: a few speed outliers make both models' RMSE vary by several percent.
    for seed in (42, 1, 2):
        trainer = SpeedTrainer(trees=15, learning_rate=0.3, seed=seed)
        model_rmses.append(trainer.evaluate(trainer.fit(df))["rmse"])
        assembled_df = VectorAssembler(
            inputCols=list(trainer.features), outputCol="features"
        ).transform(trainer.split(df))
        gbt = GBTRegressor(labelCol="avg_velocity_kmh", seed=seed, **equivalent_params)
        predictions_df = gbt.fit(assembled_df.where("NOT is_test")).transform(
            assembled_df.where("is_test")
        )
        mllib_rmses.append(
            metrics.regression_report(predictions_df, predicted="prediction")
            .first()
            .rmse
        )
    assert np.mean(model_rmses) < 1.03 * np.mean(mllib_rmses)


def test_four_feature_model_keeps_all_bins_and_outperforms_linear_baseline(
    spark, capture
):
    fit_result = SpeedTrainer(STUDY_SPEED_FEATURES).fit(
        training_rows(spark, capture, NOW)
    )
    scored_pdf = index_by_segment(records(fit_result.scored))
    train_pdf = scored_pdf[~scored_pdf.is_test]
    test_pdf = scored_pdf[scored_pdf.is_test]
    baseline = np.polyval(
        np.polyfit(train_pdf.baro_altitude, train_pdf.avg_velocity_kmh, 1),
        test_pdf.baro_altitude,
    )
    maes = [
        (predictions - test_pdf.avg_velocity_kmh).abs().mean()
        for predictions in (test_pdf.predicted_velocity, baseline)
    ]
    assert fit_result.model.grid.shape[0] >= 60 <= fit_result.model.grid.shape[3]
    assert maes[0] < maes[1]


def test_held_out_labels_do_not_leak_into_speed_model(spark):
    trainer = SpeedTrainer(["a"], trees=5)
    split_df = trainer.split(
        create_features_df(
            spark, a=np.arange(200.0), avg_velocity_kmh=np.full(200, 500.0)
        )
    )
    corrupted_df = split_df.withColumn(
        "avg_velocity_kmh", F.when(F.col("is_test"), 1e6).otherwise(500.0)
    )
    fit_result = trainer.fit(corrupted_df)
    assert set(to_sorted_tuples(fit_result.scored, "predicted_velocity")) == {(500.0,)}
    assert fit_result.model.importances == [0]


def test_feature_importance_is_highest_for_altitude_and_zero_for_constant_track(
    spark, capture
):
    ranked = to_sorted_tuples(
        models.speed_feature_importance(spark, capture),
        "place",
        "feature",
        "importance",
    )
    assert ranked[0] == (1, "true_track", 0)
    assert ranked[3][:2] == (4, "baro_altitude")
    assert sum(importance for _, _, importance in ranked) == pytest.approx(1)


def test_actual_vs_predicted_samples_test_rows_and_axes_span_full_test_set(
    spark, capture
):
    test_pdf = index_by_segment(
        records(models.speed_model_train(spark, capture).where("is_test"))
    )
    speeds_pdf = test_pdf[["avg_velocity_kmh", "predicted_velocity"]]
    sample_pdf = index_by_segment(records(models.actual_vs_predicted(spark, capture)))
    assert len(sample_pdf) == sample_pdf.index.nunique() == 500 < len(test_pdf)
    np.testing.assert_allclose(
        sample_pdf[["actual", "predicted"]], speeds_pdf.loc[sample_pdf.index]
    )
    np.testing.assert_allclose(
        sample_pdf[["axis_low", "axis_high"]],
        [[speeds_pdf.min(axis=None), speeds_pdf.max(axis=None)]] * 500,
    )


def test_kmeans_converges_with_inertia_comparable_to_reference(
    spark, capture, training
):
    features_pdf = training[list(CLUSTER_FEATURES)].dropna()
    matrix = standardise(features_pdf)
    assignments_pdf = index_by_segment(records(models.flight_clusters(spark, capture)))
    centres_pdf = pd.DataFrame(
        records(models.cluster_centres(spark, capture))
    ).set_index("cluster_id")
    centres = (
        centres_pdf.filter(like="centre_").to_numpy() - features_pdf.mean().to_numpy()
    ) / features_pdf.std(ddof=0).to_numpy()
    distances = np.linalg.norm(matrix[:, None] - centres, axis=2)

    assert assignments_pdf.index.equals(features_pdf.index)
    np.testing.assert_array_equal(assignments_pdf.cluster_id, distances.argmin(axis=1))
    np.testing.assert_allclose(assignments_pdf.distance, distances.min(axis=1))
    np.testing.assert_array_equal(
        centres_pdf.members, np.bincount(assignments_pdf.cluster_id)
    )
    np.testing.assert_allclose(
        centres,
        [matrix[assignments_pdf.cluster_id == i].mean(axis=0) for i in range(6)],
        atol=0.01,
    )
    assert np.square(assignments_pdf.distance).sum() < 1.02 * reference_inertia(
        matrix, 6, starts=20
    )


def test_rare_points_get_a_cluster_even_if_seeding_misses_them(spark):
    df = create_features_df(spark, a=np.concatenate([np.zeros(60_000), [1.0, 2.0]]))
    fit_result = ClusterTrainer(["a"], clusters=4, starts=1).fit(df)
    assert to_sorted_tuples(
        fit_result.model.describe(spark), "centre_a", "members"
    ) == [
        (pytest.approx(0), 60_000),
        (pytest.approx(1), 1),
        (pytest.approx(2), 1),
    ]


def test_kmeans_separates_nearby_points_despite_extreme_outlier(spark):
    df = create_features_df(spark, a=np.append(np.repeat([0.0, 1.0, 2.0], 50), 1e6))
    fit_result = ClusterTrainer(["a"], clusters=4, starts=2).fit(df)
    assert fit_result.model.members == [50, 50, 50, 1]


def test_kmeans_selects_run_with_lowest_inertia_on_full_dataset(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_ROWS", 40)
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        np.repeat(rng.random((12, 2)), 50, axis=0) + rng.normal(0, 0.01, (600, 2))
    )
    df = create_features_df(spark, a=pdf[0], b=pdf[1])
    scaling = Scaling.fit(df, ["a", "b"])

    def compute_inertia(centres):
        return (
            np.square(standardise(pdf)[:, None] - centres).sum(axis=2).min(axis=1).sum()
        )

    runs = kmeans.fit_starts(
        to_points(df, scaling, "segment_id"), scaling, [5], 8, 300, seed=42
    ).values()
    inertias = [compute_inertia(run.centres) for run in runs]
    assert [run.inertia for run in runs] == pytest.approx(inertias)
    assert all(run.is_settled() for run in runs) and max(inertias) > 1.01 * min(
        inertias
    )
    best_model = ClusterTrainer(["a", "b"], clusters=5, starts=8).fit(df).model
    assert compute_inertia(best_model.centres) == pytest.approx(min(inertias))


def test_kmeans_recovers_clusters_despite_small_seeding_sample(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_ROWS", 20)
    true_labels = np.repeat(np.arange(3), 400)
    pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(1_200, 2)) + 12 * true_labels[:, None],
        columns=["a", "b"],
    )
    fit_result = ClusterTrainer(["a", "b"], clusters=3, starts=3).fit(
        create_features_df(spark, **pdf)
    )
    np.testing.assert_array_equal(
        index_by_segment(records(fit_result.scored)).cluster_id, true_labels
    )


def test_cluster_centres_are_independent_of_partitioning(spark):
    df = create_features_df(
        spark,
        **pd.DataFrame(np.random.default_rng(5).random((2_000, 2)), columns=["a", "b"]),
    )
    original_fit, repartitioned_fit = (
        ClusterTrainer(["a", "b"], starts=2).fit(input_df)
        for input_df in (df, df.repartition(3, "b"))
    )
    np.testing.assert_allclose(
        original_fit.model.centres, repartitioned_fit.model.centres, atol=1e-9
    )


def test_elbow_curve_decreases_and_matches_reference(spark, capture):
    features_pdf = pd.DataFrame(
        run_sql(capture, f"SELECT {', '.join(CLUSTER_FEATURES)} FROM flight_segments")
    ).dropna()
    k_values, row_counts, inertias = zip(
        *to_sorted_tuples(models.elbow_curve(spark, capture))
    )
    assert (k_values, set(row_counts)) == (tuple(range(2, 10)), {len(features_pdf)})
    assert list(inertias) == sorted(inertias, reverse=True)
    assert inertias == pytest.approx(
        [reference_inertia(standardise(features_pdf), k) for k in k_values], rel=0.08
    )


def test_elbow_curve_skips_k_greater_than_row_count(spark):
    curve_df = elbow_curve(create_features_df(spark, a=[0.0, 0.0, 3.0, None]), ["a"])
    assert to_sorted_tuples(curve_df) == [
        (2, 3, pytest.approx(0)),
        (3, 3, pytest.approx(0)),
    ]


def test_anomaly_scores_match_reference_isolation_forest(spark, capture, training):
    features_pdf = training[list(ANOMALY_FEATURES)].dropna()
    scored_pdf = index_by_segment(
        records(models.anomaly_detector_train(spark, capture))
    )
    reference_scores = pd.Series(
        reference_isolation_scores(features_pdf.to_numpy()), features_pdf.index
    )
    assert scored_pdf.index.equals(features_pdf.index)
    assert scored_pdf.raw_score.rank().corr(reference_scores.rank()) > 0.95
    assert (scored_pdf.raw_score - reference_scores).abs().mean() < 0.02
    rescaled_scores = (scored_pdf.raw_score - min(scored_pdf.raw_score)) / np.ptp(
        scored_pdf.raw_score
    )
    np.testing.assert_allclose(scored_pdf.anomaly_score, rescaled_scores)
    assert scored_pdf.is_anomaly.equals(scored_pdf.anomaly_score >= 0.7)


def test_leaf_index_matches_brute_force_lookup():
    rng = np.random.default_rng(6)
    leaves = [
        (tree, *leaf)
        for tree in range(6)
        for leaf in grow_tree(rng.random((1_000, 3)), rng)
    ]
    forest = Forest(*map(np.array, zip(*leaves)))
    boundary_points = np.nan_to_num(forest.lows[::7])
    query_points = np.vstack([rng.normal(0.5, 0.5, (600, 3)), boundary_points])
    in_leaf = (
        (forest.lows <= query_points[:, None]) & (query_points[:, None] < forest.highs)
    ).all(axis=2)
    assert np.bincount(forest.trees).max() > 128
    assert set(in_leaf.sum(axis=1)) == {6}
    np.testing.assert_allclose(
        LeafIndex(forest).mean_paths(query_points), in_leaf @ forest.paths / 6
    )


def test_executor_code_unpickles_without_contrail_installed():
    pickled = cloudpickle.dumps((LeafIndex, Forest, grow_tree, kmeans.Clustering))
    unpickle_script = "import pickle, sys; sys.modules['contrail'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", unpickle_script], input=pickled, check=True)


def test_injected_outlier_has_highest_anomaly_score(spark):
    values = np.append(np.random.default_rng(2).normal(size=199), 40.0)
    scored_df = (
        AnomalyTrainer(["a"], trees=30).fit(create_features_df(spark, a=values)).scored
    )
    assert to_sorted_tuples(scored_df.where("anomaly_score = 1"), "segment_id") == [
        (199,)
    ]


def test_identical_rows_are_not_flagged_as_anomalies(spark):
    scored_df = (
        AnomalyTrainer(["a"], trees=5)
        .fit(create_features_df(spark, a=np.full(100, 0.1)))
        .scored
    )
    assert set(
        to_sorted_tuples(scored_df, "raw_score", "anomaly_score", "is_anomaly")
    ) == {(0.5, 0, False)}


@pytest.mark.parametrize(
    "trainer",
    [SpeedTrainer(["a"]), ClusterTrainer(["a"]), AnomalyTrainer(["a"])],
    ids=lambda trainer: trainer.name,
)
def test_fit_returns_none_with_too_few_complete_rows(spark, trainer):
    assert (
        trainer.fit(
            create_features_df(
                spark, a=[*np.arange(99.0), None], avg_velocity_kmh=np.arange(100.0)
            )
        )
        is None
    )


def test_silhouette_is_exact_when_all_rows_are_sampled(spark):
    rng = np.random.default_rng(3)
    labels = np.append(rng.integers(0, 3, 150), 9).astype(np.int32)
    pdf = pd.DataFrame(rng.normal(size=(151, 2)) + labels[:, None], columns=["a", "b"])
    df = create_features_df(spark, **pdf, cluster_id=labels)
    scaling = Scaling.fit(df, ["a", "b"])
    expected = reference_silhouette(standardise(pdf), labels)
    assert to_sorted_tuples(metrics.silhouette(df, scaling)) == [
        (151, 4, pytest.approx(expected))
    ]
    assert to_sorted_tuples(
        metrics.silhouette(df.withColumn("cluster_id", F.lit(0)), scaling)
    ) == [(151, 1, 0)]


def test_approximate_silhouette_is_close_to_exact_value(spark, capture):
    rows = run_sql(
        capture,
        f"SELECT cluster_id, {', '.join(CLUSTER_FEATURES)} FROM flight_segments",
    )
    pdf = pd.DataFrame(rows).dropna()
    expected = reference_silhouette(
        standardise(pdf[list(CLUSTER_FEATURES)]), pdf.cluster_id.to_numpy()
    )
    assert to_sorted_tuples(preparation.cluster_silhouette(spark, capture)) == [
        (len(pdf), 6, pytest.approx(expected, abs=0.02))
    ]


@pytest.mark.parametrize("last_point", [0.0, 1e7], ids=["tame", "wild"])
def test_silhouette_matches_reference_despite_extreme_outlier(spark, last_point):
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 3, 1_500).astype(np.int32)
    pdf = pd.DataFrame(
        rng.normal(size=(1_500, 2)) + 2 * labels[:, None], columns=["a", "b"]
    )
    pdf.iloc[-1] = last_point
    df = create_features_df(spark, **pdf, cluster_id=labels)
    result_df = metrics.silhouette(df, Scaling.fit(df, ["a", "b"]))
    assert to_sorted_tuples(result_df) == [
        (
            1_500,
            3,
            pytest.approx(reference_silhouette(standardise(pdf), labels), abs=1e-3),
        )
    ]


def test_davies_bouldin_is_independent_of_block_size(spark, monkeypatch):
    rng = np.random.default_rng(9)
    df = create_features_df(
        spark,
        a=rng.random(300),
        b=rng.random(300),
        cluster_id=np.arange(300, dtype=np.int32) % 40,
    )
    scaling = Scaling.fit(df, ["a", "b"])
    single_block_rows = records(metrics.davies_bouldin(df, scaling))
    monkeypatch.setattr(metrics, "BLOCK_CLUSTERS", 6)
    assert_same_rows(records(metrics.davies_bouldin(df, scaling)), single_block_rows)


def test_davies_bouldin_is_zero_for_identical_centroids(spark):
    df = create_features_df(
        spark, a=[-1.0, 1.0, -3.0, 3.0], cluster_id=np.array([0, 0, 1, 1], np.int32)
    )
    report_df = metrics.davies_bouldin(df, Scaling.fit(df, ["a"]))
    assert to_sorted_tuples(report_df, "worst_ratio", "davies_bouldin") == [
        (0, 0),
        (0, 0),
    ]


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1.0, 3.0, None], [3.0, 3.0, 1.0], (2, 1, math.sqrt(2), -1)),
        ([0.1] * 3, [0.1] * 3, (3, 0, 0, 1)),
        ([0.1] * 3, [1.1] * 3, (3, 1, 1, 0)),
        ([1.0], [2.0], (1, 1, 1, None)),
    ],
)
def test_regression_report(spark, actual, predicted, expected):
    df = create_features_df(
        spark, avg_velocity_kmh=actual, predicted_velocity=predicted
    )
    assert to_sorted_tuples(metrics.regression_report(df)) == [pytest.approx(expected)]


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_features_df(spark, a=[1.0, 3.0] * 7, b=[0.1] * 14).repartition(3)
    scaled_rows = to_sorted_tuples(df.select(Scaling.fit(df, ["a", "b"]).columns()))
    assert {(round(a, 9), round(b, 9)) for a, b in scaled_rows} == {(-1, 0), (1, 0)}


def test_median_imputation_skips_all_null_columns(spark):
    df = create_features_df(spark, a=[1.0, 2.0, None], b=pa.nulls(3, pa.float64()))
    assert to_sorted_tuples(Medians.fit(df, ["a", "b"]).fill(df)) == [
        (0, 1, None, 0),
        (1, 2, None, 0),
        (2, 1.5, None, 1),
    ]


def test_missing_feature_columns_use_fallbacks(spark):
    df = create_features_df(
        spark,
        velocity=[10.0],
        avg_altitude=[500.0],
        avg_vertical_rate=pa.nulls(1, pa.float64()),
    )
    filled_df = with_fallbacks(df)
    columns = (
        "avg_velocity_kmh",
        "baro_altitude",
        "vertical_rate",
        "true_track",
        "max_altitude",
    )
    assert to_sorted_tuples(filled_df, *columns) == [(36, 500, None, 0, 0)]
