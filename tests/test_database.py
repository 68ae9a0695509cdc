"""Tests for the JDBC sink, run against the embedded database that ships with Spark."""

from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JJavaError

from contrail.jobs import reports
from contrail.ml.registry import register
from contrail.schemas import MESSAGE, MODEL_RUN, SCORES
from contrail.sources.database import (
    Database,
    DatabaseRegistry,
    create_scratch_database,
)
from contrail.sources.warehouse import LAYERS
from tests.support import NOW, ago, make_kafka_message, table, to_sorted_tuples


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


def batch(spark, *payloads):
    defaults = {
        "icao24": "a",
        "origin_country": "Île d'Orvane",
        "event_timestamp": 3_600,
        "velocity": 100,
    }
    return table(
        spark,
        MESSAGE,
        [
            make_kafka_message(offset, defaults | payload)
            for offset, payload in enumerate(payloads)
        ],
    )


def row_counts(database):
    return [database.read(layer).count() for layer in LAYERS]


def test_registry_rejects_oversized_values_and_is_unchanged_after_failed_load(
    spark, database, monkeypatch, caplog
):
    def make_runs(*rows):
        columns = ("run_id", "model_name", "trained_at", "model_type")
        return table(spark, MODEL_RUN, [dict(zip(columns, row)) for row in rows])

    registry = DatabaseRegistry(database)
    initial_runs_df = make_runs(
        (1, "m", ago(days=1)),
        (2, "m", NOW, "x" * 65),
        (3, "m ", NOW),
        (4, "🛩" * 128, NOW),
    )
    assert to_sorted_tuples(
        register(registry, initial_runs_df), "run_id", "is_active"
    ) == [(1, True), (3, True), (4, True)]
    assert "Run 2 refused" in caplog.text
    with monkeypatch.context() as patch:
        patch.setattr(DatabaseRegistry, "admitted", lambda _, runs: runs)
        with pytest.raises(Py4JJavaError):
            register(registry, make_runs((5, "m", NOW), (6, "n", NOW, "x" * 200)))
    assert to_sorted_tuples(registry.read(), "run_id", "is_active") == [
        (1, True),
        (3, True),
        (4, True),
    ]
    assert to_sorted_tuples(
        register(registry, make_runs((5, "m", NOW))).filter("NOT is_active"), "run_id"
    ) == [(1,)]


def test_registers_runs_when_shared_folder_is_a_uri(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr("contrail.session.shared_folder", lambda _: f"file://{tmp_path}")
        registry = DatabaseRegistry(create_scratch_database(spark))
    runs_df = table(
        spark,
        MODEL_RUN,
        [{"run_id": run_id, "model_name": "m", "trained_at": NOW} for run_id in (1, 2)],
    )
    assert to_sorted_tuples(register(registry, runs_df), "run_id", "is_active") == [
        (1, False),
        (2, True),
    ]


def test_large_registry_registers_new_run_within_statement_timeout(
    spark, database, monkeypatch
):
    original_transaction = Database._transaction

    @contextmanager
    def transaction_with_timeout(self):
        with original_transaction(self) as statement:
            statement.setQueryTimeout(20)
            yield statement

    def make_runs(run_ids):
        return table(
            spark,
            MODEL_RUN,
            [
                {"run_id": run_id, "model_name": "m", "trained_at": NOW}
                for run_id in run_ids
            ],
        )

    monkeypatch.setattr(Database, "_transaction", transaction_with_timeout)
    registry = DatabaseRegistry(database)
    register(registry, make_runs(range(30_000)))
    updated_df = register(registry, make_runs([0, 30_000]))
    assert to_sorted_tuples(updated_df, "run_id", "is_active") == [
        (run_id, run_id == 30_000) for run_id in range(30_001)
    ]
