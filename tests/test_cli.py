"""End-to-end CLI tests, from snapshot ingestion to scored dashboard panels."""

import shutil
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from contrail import cli
from contrail.jobs.history import StoredHistory
from contrail.operators import traffic
from contrail.plans.ingest_sql import STATE_VECTOR_DECODE
from contrail.schemas import MESSAGE
from contrail.sources.capture import REQUESTS, SNAPSHOTS
from contrail.sources.database import create_scratch_database
from contrail.sources.topics import FolderTopic, KafkaTopic
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    table,
    to_sorted_tuples,
    create_warehouse,
)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("site")


@pytest.fixture(scope="module")
def run(spark, root):
    """Return a function that runs a CLI job, passing whichever test defaults the job accepts."""
    defaults = {
        f"--{name}": root / name
        for name in ("warehouse", "topic", "models", "snapshots", "progress")
    }
    defaults |= {"--now": NOW.isoformat(), "--slice": 86_400}

    def run_job(job, *arguments):
        option_groups = getattr(cli.Commands, job.replace("-", "_")).option_groups
        flags = [flag for group in option_groups for flag in cli.OPTIONS[group]]
        once_flag = ["--once"] if "--once" in flags else []
        cli.main(
            [
                job,
                *(f"{flag}={defaults[flag]}" for flag in flags if flag in defaults),
                *once_flag,
                *arguments,
            ]
        )

    return run_job


@pytest.fixture(scope="module")
def site(spark, root, run, capture):
    """Return the warehouse after running the publish, ETL and training jobs."""
    (root / "snapshots").mkdir()
    shutil.copy(SNAPSHOTS.path(capture), root / "snapshots")
    for job in ("publish", "etl", "train"):
        run(job)
    return create_warehouse(spark, root / "warehouse")


@pytest.fixture(scope="module")
def vectors(capture):
    return run_sql(capture, STATE_VECTOR_DECODE)


def test_all_state_vectors_are_loaded_into_warehouse(site, run, vectors, capsys):
    run("counts")
    assert capsys.readouterr().out.count(f"|{len(vectors)} ") == 5


def test_dashboard_includes_scores_and_is_overwritten_on_refresh(site, run):
    flight_map = site.report_table("dashboard", "flight_map")
    run("dashboard")
    assert not site.report_table("dashboard", "cluster_points").read().isEmpty()
    *other_countries, (country,) = sorted(
        set(
            to_sorted_tuples(
                flight_map.read().filter("origin_country < 'U'"), "origin_country"
            )
        )
    )
    run("dashboard", f"--country={country}", "--threshold=0")
    assert site.report_table("dashboard", "anomaly_alerts").read().count() == 50
    assert other_countries and set(
        to_sorted_tuples(flight_map.read(), "origin_country")
    ) == {(country,)}


def test_rollup_exposes_scores_without_a_join(site, run, capsys):
    run("sql", "SELECT count(*) > 0 AS found FROM rollup WHERE anomaly_score >= 0.7")
    assert "|true " in capsys.readouterr().out
    segments_df = StoredHistory(site).segments()
    assert segments_df.count() == site.rollup.read().count()
    assert "Join" not in get_physical_plan(segments_df)


def test_dashboard_refreshes_until_interrupted(run, monkeypatch):
    mock_refresh = Mock(side_effect=[{}, KeyboardInterrupt])
    monkeypatch.setattr(cli.reports, "refresh_dashboard", mock_refresh)
    with pytest.raises(KeyboardInterrupt):
        run("dashboard", "--every=1")
    first, second = (call.args[1] for call in mock_refresh.call_args_list)
    assert first is second


def test_new_tail_job_skips_backlog(site, run):
    run("tail")
    assert site.live.read().isEmpty()


@pytest.mark.parametrize(
    ("job", "table_name"),
    [
        ("aircraft", "aircraft"),
        ("predict-speeds", "speed_predictions"),
        ("land", "landing"),
    ],
)
def test_streaming_jobs_consume_topic(site, run, vectors, job, table_name):
    run(job)
    expected = (
        len({vector["icao24"] for vector in vectors})
        if job == "aircraft"
        else len(vectors)
    )
    assert getattr(site, table_name).read().count() == expected


@pytest.mark.parametrize(
    ("job", "table_name", "layer"),
    [("hourly", "hourly_counts", "hourly"), ("countries", "country_slots", "country")],
)
def test_streaming_aggregates_match_warehouse_layers(site, run, job, table_name, layer):
    run(job)
    assert to_sorted_tuples(
        site.table(table_name).read(), "flight_count"
    ) == to_sorted_tuples(site.table(layer).read(), "flight_count")


def test_active_aircraft_match_rollup(site, run):
    run("active")
    expected_df = traffic.active_flights(
        site.rollup.read().filter(F.col("last_updated") < NOW), NOW
    )
    actual_df = site.active_periods.read().filter(
        F.col("period_start") == ago(minutes=5)
    )
    assert_same_rows(
        records(actual_df.select(expected_df.columns)), records(expected_df)
    )


def test_loads_and_queries_database(spark, site, run, vectors, capsys):
    url_option = f"--url={create_scratch_database(spark).url}"
    run("database", url_option, "--connections=2")
    rejected_count_sql = "SELECT count(*) FROM database_rejects WHERE validation_note != 'country_missing'"
    run(
        "sql",
        f"SELECT (SELECT count(*) FROM staging) + ({rejected_count_sql}) AS n",
        url_option,
    )
    assert f"|{len(vectors)}|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["explore"], "|located "),
        (["features"], "|heading_cos "),
        (["sessions", "--gap=60"], "|session_start "),
        (["visuals"], "|region_index "),
        (["study"], "|davies_bouldin "),
        (["elbow"], "|9  |"),
        (["validate"], "|country_missing"),
        (["models"], "|velocity_predictor|true      |true "),
        (["search", '--regex="icao24":"0{6}"'], '"icao24":"000000"'),
        (
            [
                "sql",
                "SELECT :word AS said FROM hourly LIMIT 1",
                '--parameters={"word": "it\'s"}',
            ],
            "|it's|",
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_jobs_print_their_result(site, run, capsys, arguments, shown):
    run(*arguments)
    assert shown in capsys.readouterr().out


def test_predict_job_responds_to_every_request(spark, site, run, capture):
    run("predict", f"--requests={REQUESTS.path(capture)}")
    responses_df = site.report_table("requests", "answers").read()
    assert (
        responses_df.select("request_id").distinct().count()
        == REQUESTS.read(spark, capture).count()
    )
    assert responses_df.filter(
        "(status = 'ok') != (predicted_velocity IS NOT NULL)"
    ).isEmpty()


def test_etl_trigger_interval_defaults_to_fifteen_seconds():
    options = cli.build_parser().parse_args(
        ["etl", "--topic=kafka://a.invalid:1,b.invalid:2/states", "--warehouse=w"]
    )
    assert (options.interval.seconds, options.once) == (15, False)
    assert options.topic == KafkaTopic("a.invalid:1,b.invalid:2", "states")


def test_topic_options_are_parsed_from_query_string():
    assert cli.topic("kafka://a.invalid:1/states?startingOffsets=latest").options == {
        "startingOffsets": "latest"
    }
    assert cli.topic("hdfs:///states?file_messages=5000") == FolderTopic(
        "hdfs:///states", file_messages=5_000
    )
