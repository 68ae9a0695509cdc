"""Test job results when tasks fail partway through and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext
from contrail.ml.anomalies import AnomalyTrainer
from contrail.ml.clusters import ClusterTrainer
from contrail.ml.speed import SpeedTrainer
from contrail.operators import alerts
from contrail.plans.dashboard_sql import ANOMALY_HISTORY
from contrail.plans.inputs import training_rows
from contrail.sources.capture import MESSAGES, SEGMENTS
from tests.support import NOW, assert_same_rows, records, run_sql


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has yielded its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_ranking_is_unchanged_by_task_retries(spark, small_capture):
    ranked_df = alerts.history(
        fail_first_task_attempt(SEGMENTS.read(spark, small_capture))
    )
    assert_same_rows(records(ranked_df), run_sql(small_capture, ANOMALY_HISTORY))


@pytest.mark.parametrize(
    "trainer",
    [SpeedTrainer(trees=10), ClusterTrainer(starts=2), AnomalyTrainer(trees=10)],
    ids=lambda t: t.name,
)
def test_model_outputs_are_unchanged_by_task_retries(spark, small_capture, trainer):
    training_df = training_rows(spark, small_capture, NOW)
    baseline_fit = trainer.fit(training_df)
    retried_fit = trainer.fit(fail_first_task_attempt(training_df))
    columns = ["segment_id", *baseline_fit.model.outputs]
    assert_same_rows(
        records(retried_fit.scored.select(columns)),
        records(baseline_fit.scored.select(columns)),
    )
