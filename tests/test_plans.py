"""Compare each plan with its SQL equivalent, where one exists, on recorded, edge-case and empty captures."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from contrail.functions.parsing import SENTINEL_KEY
from contrail.ml.store import ModelUnavailableError
from contrail.plans import dashboard, exploration, ingest, models, preparation
from tests.odd_capture import write_empty_capture, write_edge_case_capture
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    to_sorted_tuples,
)

QUERY_GROUPS = (
    "ingest",
    "warehouse",
    "streams",
    "dashboard",
    "exploration",
    "preparation",
    "models",
)


def iter_plans_with_sql():
    """Yield ``(name, (plan, sql))`` for each plan with a matching constant in its sibling ``_sql`` module."""
    for group in QUERY_GROUPS:
        plan_module, sql_module = (
            importlib.import_module(f"contrail.plans.{group}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, plan in vars(plan_module).items():
            if getattr(plan, "__module__", None) == plan_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield name, (plan, getattr(sql_module, name.upper()))


PLANS = dict(iter_plans_with_sql())


@pytest.fixture(scope="module")
def captures(capture, tmp_path_factory):
    edge_case_capture = write_edge_case_capture(tmp_path_factory.mktemp("odd"))
    empty_capture = write_empty_capture(tmp_path_factory.mktemp("empty"))
    return {"recorded": capture, "odd": edge_case_capture, "empty": empty_capture}


@pytest.fixture(scope="module")
def outcomes(request, spark, captures):
    """Return a future with the result rows and physical plan for each selected test case.

    Cases run concurrently because a single small plan leaves most cores idle.
    """

    def run_plan(name, kind):
        result_df = PLANS[name][0](spark, captures[kind])
        return records(result_df), get_physical_plan(result_df)

    tests = request.session.items
    selected_cases = [
        test.callspec.params
        for test in tests
        if test.originalname == "test_plan_equals_its_sql"
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["kind"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("kind", ["recorded", "odd", "empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_equals_its_sql(outcomes, captures, name, kind):
    rows, physical_plan = outcomes[name, kind].result()
    assert rows or kind == "empty"
    assert_same_rows(rows, run_sql(captures[kind], PLANS[name][1]))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", physical_plan)


@pytest.mark.parametrize(
    "plan",
    [
        exploration.airborne_sample,
        preparation.train_test_split,
        models.speed_model_train,
        models.speed_feature_importance,
        models.actual_vs_predicted,
        models.flight_clusters,
        models.cluster_centres,
        models.elbow_curve,
        models.anomaly_detector_train,
        models.batch_score,
        models.train_all_models,
        models.model_study_report,
        models.warehouse_train_score,
    ],
)
def test_plan_returns_no_rows_for_empty_capture(spark, captures, plan):
    assert records(plan(spark, captures["empty"])) == []


def test_approximate_metrics_are_zero_for_empty_capture(spark, captures):
    assert to_sorted_tuples(
        exploration.approx_hourly_aircraft(spark, captures["empty"])
    ) == [("all", None, 0, 0)]
    assert to_sorted_tuples(
        preparation.cluster_silhouette(spark, captures["empty"])
    ) == [(0, 0, 0)]
    quartiles_df = exploration.approx_observation_quartiles(spark, captures["empty"])
    assert to_sorted_tuples(quartiles_df, "value_count", "median") == [(0, None)] * 6


@pytest.mark.parametrize(
    "plan",
    [
        models.request_speed_predict,
        models.stream_speed_predict,
        models.stream_anomaly_scores,
    ],
)
def test_scoring_raises_when_no_model_can_be_trained(spark, captures, plan):
    with pytest.raises(ModelUnavailableError):
        plan(spark, captures["empty"])


def test_batch_score_scores_all_edge_case_rows(spark, captures):
    scored_rows = records(models.batch_score(spark, captures["odd"]))
    assert len(scored_rows) == preparation.training_set(spark, captures["odd"]).count()
    assert all(None not in row.values() for row in scored_rows)


@pytest.mark.parametrize(
    ("plan", "time_column", "column_count"),
    [
        (dashboard.active_flights, "last_updated", 3),
        (dashboard.country_traffic, "ingested_at", 5),
        (dashboard.traffic_time_series, "event_timestamp", 5),
        (exploration.speed_histogram, "ingested_at", 2),
        (preparation.train_test_split, "last_updated", 6),
    ],
)
def test_scan_uses_time_filter_pushdown_and_column_pruning(
    spark, capture, plan, time_column, column_count
):
    physical_plan = get_physical_plan(plan(spark, capture))
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({time_column}", physical_plan
    )
    assert (
        re.search("ReadSchema: struct<(.*)>", physical_plan)[1].count(":")
        == column_count
    )


def test_each_message_is_parsed_once(spark, capture):
    """Check that the optimizer duplicates neither the JSON parse nor the follow-up syntax check on invalid messages."""
    from_json_fields = re.findall(
        r"from_json\(StructField\((\w+)",
        get_physical_plan(ingest.message_enrich(spark, capture)),
    )
    assert from_json_fields == [SENTINEL_KEY, "closed"]
