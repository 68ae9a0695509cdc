import random
from itertools import chain
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from contrail.functions.times import DAY, HOUR, MINUTE
from contrail.jobs.adhoc import run_query
from contrail.operators.filters import recent
from contrail.operators.joins import absent_from
from contrail.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from contrail.session import (
    SHARED_DIR_SETTING,
    checkpoint_aggregate,
    materialize,
    shared_folder,
)
from contrail.sources import tables
from contrail.sources.tables import (
    KeyedTable,
    IncrementalTable,
    MissingTableError,
    PartitionOverwriteTable,
    PartitionIntervalError,
    Table,
)
from contrail.sources.totals import (
    TumblingWindowTotals,
    SlidingWindowTotals,
    merge_action,
)
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    get_physical_plan,
    records,
    table,
    to_sorted_tuples,
)

EVENT_SCHEMA = struct(id=LONG, at=TIMESTAMP)
SIGHTING_SCHEMA = struct(hour=TIMESTAMP, country=STRING, icao24=STRING, speed=DOUBLE)


def create_events_df(spark, **timestamps):
    return table(
        spark,
        EVENT_SCHEMA,
        [
            {"id": int(name[1:]), "at": timestamp}
            for name, timestamp in timestamps.items()
        ],
    )


def sightings(spark, *rows):
    return table(
        spark, SIGHTING_SCHEMA, [dict(zip(SIGHTING_SCHEMA.names, row)) for row in rows]
    )


def test_replace_can_read_from_same_table(spark, tmp_path):
    target = Table(spark, tmp_path)
    target.replace(spark.range(2))
    target.replace(target.read().withColumn("id", F.col("id") + 10))
    assert to_sorted_tuples(Table(spark, tmp_path).read()) == [(10,), (11,)]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    target = Table(spark, tmp_path)
    target.replace(spark.range(1))
    with pytest.raises(Exception, match="broken on purpose"):
        target.replace(
            spark.range(1).select(
                F.raise_error("broken on purpose").cast("long").alias("id")
            )
        )
    assert to_sorted_tuples(target.read()) == [(0,)]
    assert to_sorted_tuples(target.replace(spark.range(5, 6))) == [(5,)]


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    (tmp_path / "notes.txt").write_text("not the table's")
    Table(spark, tmp_path).replace(spark.range(1))
    writer = Table(spark, tmp_path)
    for _ in range(3):
        writer.replace(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "v1",
        "v3",
        "v4",
    ]


def test_missing_table_reads_as_empty_only_if_schema_is_known(spark, tmp_path):
    assert (
        IncrementalTable(spark, tmp_path / "declared", EVENT_SCHEMA, "at")
        .read()
        .isEmpty()
    )
    with pytest.raises(MissingTableError):
        Table(spark, tmp_path / "unknown").read()


def test_append_accumulates_loads_and_is_idempotent(spark, tmp_path):
    target = IncrementalTable(spark, tmp_path, EVENT_SCHEMA, "at")
    target.append(create_events_df(spark, n1=NOW, n2=ago(days=3)), 0)
    target.append(create_events_df(spark, n3=NOW), 1)
    files = sorted(target.read().inputFiles())
    target.append(create_events_df(spark, n3=NOW), 1)
    assert to_sorted_tuples(target.read(), "id", "load_id") == [(1, 0), (2, 0), (3, 1)]
    assert sorted(target.read().inputFiles()) == files


def test_append_rewrites_incomplete_load(spark, tmp_path):
    target = IncrementalTable(spark, tmp_path, EVENT_SCHEMA, "at")
    target.write_partitions(
        create_events_df(spark, n1=NOW).withColumn("load_id", F.lit(0))
    )
    target.append(create_events_df(spark, n1=NOW, n2=ago(days=3)), 0)
    assert to_sorted_tuples(target.read(), "id") == [(1,), (2,)]


def test_reads_use_partition_pruning(spark, tmp_path):
    target = IncrementalTable(spark, tmp_path, EVENT_SCHEMA, "at", HOUR)
    target.append(
        create_events_df(
            spark, n1=NOW, n2=ago(minutes=80), n3=ago(minutes=81), n4=ago(days=20_200)
        ),
        0,
    )
    recent_df = recent(target.read(), "at", NOW, NOW - ago(minutes=80))
    assert to_sorted_tuples(recent_df, "id") == [(1,), (2,)]
    assert (
        "slice_end"
        in get_physical_plan(recent_df).split("PartitionFilters")[1].splitlines()[0]
    )
    coverage = target.coverage(create_events_df(spark, n0=ago(days=20_200)))
    assert to_sorted_tuples(target.read_slices(coverage.slices), "id") == [(4,)]


def test_read_since_does_not_list_older_partitions(spark, tmp_path):
    target = IncrementalTable(spark, tmp_path, EVENT_SCHEMA, "at", HOUR)
    assert target.read(since=NOW).isEmpty()
    target.append(
        create_events_df(
            spark, n1=NOW, n2=ago(minutes=30), n3=ago(minutes=31), n4=ago(minutes=81)
        ),
        0,
    )
    recent_df = target.read(since=ago(minutes=30))
    assert to_sorted_tuples(recent_df, "id") == [(1,), (2,)]
    assert len({Path(name).parent for name in recent_df.inputFiles()}) == 2


def test_changing_partition_interval_requires_rebuild(spark, tmp_path):
    IncrementalTable(spark, tmp_path, EVENT_SCHEMA, "at", DAY).append(
        create_events_df(spark, n1=NOW), 0
    )
    hourly_table = IncrementalTable(spark, tmp_path, EVENT_SCHEMA, "at", HOUR)
    with pytest.raises(PartitionIntervalError):
        hourly_table.append(create_events_df(spark, n2=NOW), 1)
    hourly_table.replace(hourly_table.read())
    hourly_table.append(create_events_df(spark, n2=NOW), 1)
    assert to_sorted_tuples(hourly_table.read(), "id") == [(1,), (2,)]


def test_regroup_writes_one_file_per_partition(spark, tmp_path):
    df = create_events_df(
        spark, **{f"n{event_id}": ago(days=event_id % 2) for event_id in range(40)}
    ).repartition(8)
    assert (
        len(
            IncrementalTable(spark, tmp_path, EVENT_SCHEMA, "at", regroup=True)
            .replace(df)
            .inputFiles()
        )
        == 2
    )


def revise(target, df, load_id):
    target.revise(target.coverage(df).slices, df, load_id)


def test_partition_overwrite_does_not_affect_existing_reader(spark, tmp_path):
    target = PartitionOverwriteTable(spark, tmp_path, EVENT_SCHEMA, "at")
    revise(target, create_events_df(spark, n1=NOW, n2=ago(days=1)), 0)
    snapshot_df = target.read()
    revise(target, create_events_df(spark, n3=NOW), 1)
    assert to_sorted_tuples(snapshot_df, "id") == [(1,), (2,)]
    assert to_sorted_tuples(target.read(), "id") == [(2,), (3,)]


def test_incomplete_partition_overwrite_is_not_visible(spark, tmp_path):
    target = PartitionOverwriteTable(spark, tmp_path, EVENT_SCHEMA, "at")
    revise(target, create_events_df(spark, n1=NOW), 0)
    target.write_partitions(
        create_events_df(spark, n2=NOW, n3=ago(days=1)).withColumn("load_id", F.lit(1))
    )
    assert to_sorted_tuples(target.read(), "id") == [(1,)]


def test_writer_deletes_only_its_own_old_partition_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    revise(
        PartitionOverwriteTable(spark, tmp_path, EVENT_SCHEMA, "at"),
        create_events_df(spark, n0=NOW),
        0,
    )
    writer = PartitionOverwriteTable(spark, tmp_path, EVENT_SCHEMA, "at")
    for load_id in range(3):
        revise(writer, create_events_df(spark, n0=NOW), load_id)
    assert sorted(path.name for path in tmp_path.glob("v1/slice_end=*/*")) == [
        "load_id=0",
        "load_id=2",
    ]


def test_upsert_replaces_whole_rows(spark, tmp_path):
    target = KeyedTable(spark, tmp_path, EVENT_SCHEMA, "id")
    target.upsert(create_events_df(spark, n1=NOW, n2=NOW))
    target.upsert(create_events_df(spark, n2=None, n3=NOW))
    assert to_sorted_tuples(target.read()) == [(1, NOW), (2, None), (3, NOW)]


def test_upsert_writes_only_incoming_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "UPSERTS_PER_VERSION", 3)
    target = KeyedTable(spark, tmp_path, EVENT_SCHEMA, "id")
    target.upsert(
        create_events_df(spark, **{f"n{event_id}": NOW for event_id in range(50)})
    )
    for days, rows_in_files in [(1, 51), (2, 52), (3, 50)]:
        target.upsert(create_events_df(spark, n7=ago(days=days)))
        assert (
            sum(pq.read_table(path).num_rows for path in target.read().inputFiles())
            == rows_in_files
        )
        assert to_sorted_tuples(target.read()) == [
            (event_id, ago(days=days * (event_id == 7))) for event_id in range(50)
        ]


@pytest.fixture
def totals(spark, tmp_path):
    return TumblingWindowTotals(
        spark, tmp_path / "totals", "hour", {"mean_speed": "speed"}, labels=["country"]
    )


def test_totals_deduplicate_aircraft_across_loads_and_replays(spark, totals):
    two_days_ago = ago(days=2)
    four_days_ago = ago(days=4)
    first_df = sightings(
        spark,
        (NOW, None, "a", 100),
        (NOW, None, "a", 200),
        (NOW, "x", "a", None),
        (two_days_ago, None, "", 7),
    )
    second_df = sightings(
        spark,
        (NOW, None, "a", 600),
        (NOW, None, "A", None),
        (four_days_ago, "x", "a", 1),
    )
    expected = [
        (four_days_ago, "x", 1, 1, "inserted"),
        (two_days_ago, None, 1, 7, "kept"),
        (NOW, "x", 1, None, "kept"),
    ]
    expected += [(NOW, None, 2, 300, "updated")]
    totals.append(first_df, 0)
    for load_df, load_id in [
        (second_df, 1),
        (second_df, 1),
        (first_df, 0),
        (sightings(spark), 2),
    ]:
        totals.append(load_df, load_id)
        merged_df = totals.read().select(
            "hour", "country", "flight_count", "mean_speed", merge_action(1)
        )
        assert to_sorted_tuples(merged_df) == expected


def test_totals_prefilter_members_with_broadcast_semi_join(spark, totals, monkeypatch):
    aircraft_df = spark.range(20_000).withColumns(
        {"icao24": F.col("id").cast("string"), "speed": F.lit(1.0)}
    )
    totals.append(
        aircraft_df.withColumns({"hour": F.lit(ago(hours=30)), "country": F.lit("x")}),
        0,
    )
    anti_join_spy = Mock(wraps=absent_from)
    monkeypatch.setattr("contrail.sources.totals.absent_from", anti_join_spy)
    totals.append(
        sightings(spark, (ago(hours=30), "x", "7", 1), (ago(hours=30), "x", "late", 1)),
        1,
    )
    _, members_df, _ = anti_join_spy.call_args.args
    assert to_sorted_tuples(members_df, "icao24") == [("7",)]
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(members_df)
    assert to_sorted_tuples(totals.read(), "flight_count") == [(20_001,)]


def test_totals_recover_from_load_that_wrote_only_members(spark, totals, monkeypatch):
    load_df = sightings(spark, (NOW, "x", "a", 10))
    with monkeypatch.context() as patch:
        patch.setattr(PartitionOverwriteTable, "revise", lambda *_: None)
        totals.append(load_df, 0)
    assert totals.read().isEmpty()
    totals.append(load_df, 0)
    totals.append(sightings(spark, (NOW, "x", "a", 30)), 1)
    assert to_sorted_tuples(totals.read(), "flight_count", "mean_speed") == [(1, 20)]


def test_compaction_preserves_rows_and_limits_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_SLICE", 2)
    previous_writer, current_writer = (
        tables.CompactedTable(spark, tmp_path, EVENT_SCHEMA, "at") for _ in range(2)
    )
    for load_id, writer in enumerate([previous_writer] * 4 + [current_writer] * 4):
        load_df = table(spark, EVENT_SCHEMA, [{"id": load_id, "at": NOW}])
        writer.compact(writer.coverage(load_df).slices, before=load_id)
        writer.append(load_df, load_id)
        assert to_sorted_tuples(writer.read(), "id") == [
            (event_id,) for event_id in range(load_id + 1)
        ]
        assert len(writer.read().inputFiles()) <= 3
    # Of the three compactions, only the second is superseded by its own writer, so only its output is deleted.
    assert {folder.name for folder in tmp_path.glob("*/*/load_id=-*")} == {
        "load_id=-4",
        "load_id=-8",
    }


def test_incomplete_compaction_is_not_visible(spark, tmp_path):
    target = tables.CompactedTable(spark, tmp_path, EVENT_SCHEMA, "at")
    target.append(create_events_df(spark, e1=NOW), 0)
    target.append(create_events_df(spark, e2=NOW), 1)
    target.write_partitions(
        create_events_df(spark, e1=NOW).withColumn(
            "load_id", F.lit(tables.REBUILT_LOAD - 2)
        )
    )
    assert to_sorted_tuples(target.read(), "id") == [(1,), (2,)]


def test_totals_stay_exact_when_load_is_interrupted_after_compaction(
    spark, totals, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_SLICE", 1)
    for load_id, aircraft_ids in enumerate(["ab", "bc", "cda"]):
        load_df = sightings(
            spark,
            *[
                (hour, "x", icao24, 10)
                for icao24 in aircraft_ids
                for hour in (NOW, ago(hours=30))
            ],
        )
        with monkeypatch.context() as patch:
            patch.setattr(PartitionOverwriteTable, "revise", lambda *_: None)
            totals.append(load_df, load_id)
        totals.append(load_df, load_id)
        assert (
            to_sorted_tuples(totals.read(), "flight_count", "mean_speed")
            == [(load_id + 2, 10)] * 2
        )


def test_totals_update_incrementally_after_rebuild(spark, totals):
    totals.append(sightings(spark, (ago(days=1), "x", "gone", 1)), 0)
    totals.replace(sightings(spark, (NOW, "x", "a", 10)))
    totals.append(sightings(spark, (NOW, "x", "a", 20), (NOW, "x", "b", 30)), 1)
    assert to_sorted_tuples(totals.read(), "hour", "flight_count", "mean_speed") == [
        (NOW, 2, 20)
    ]


@pytest.mark.parametrize("loads_per_slice", [tables.LOADS_PER_SLICE, 1])
def test_sliding_totals_match_batch_window_aggregation(
    spark, tmp_path, monkeypatch, loads_per_slice
):
    """Check totals when an aircraft's timestamps interleave across loads and windows span multiple partitions."""
    monkeypatch.setattr(tables, "LOADS_PER_SLICE", loads_per_slice)
    rng = random.Random(5)

    def make_random_sighting():
        timestamp = ago(minutes=rng.randrange(20))
        return (
            timestamp,
            rng.choice(["x", None]),
            rng.choice("aaabc"),
            rng.choice([None, 1.0, 250.5]),
        )

    loads = [[make_random_sighting() for _ in range(12)] for _ in range(4)]
    options = {
        "labels": ["country"],
        "slice_length": 2 * MINUTE,
        "step": MINUTE,
        "length": 4 * MINUTE,
    }
    totals = SlidingWindowTotals(
        spark, tmp_path / "totals", "hour", {"mean_speed": "speed"}, **options
    )
    totals.replace(sightings(spark, *loads[0]))
    for load_id, load in enumerate(loads[1:]):
        totals.append(sightings(spark, *load), load_id)

    window_start = F.window("hour", "4 minutes", "1 minute")["start"].alias("start")
    grouped_by_window = (
        sightings(spark, *chain(*loads))
        .select("*", window_start)
        .groupBy(F.col("start").alias("hour"), "country")
    )
    expected_df = grouped_by_window.agg(
        F.count_distinct("icao24").alias("flight_count"),
        F.avg("speed").alias("mean_speed"),
    )
    assert_same_rows(
        records(totals.read().select(expected_df.columns)), records(expected_df)
    )


def test_run_query_binds_parameters_and_propagates_errors(spark):
    table_loaders = {
        "sightings": lambda: sightings(spark, (NOW, "d'Orvane", "a", 1)),
        "not_asked_for": pytest.fail,
    }
    query = "SELECT icao24 FROM sightings WHERE country = :country"
    assert to_sorted_tuples(
        run_query(spark, table_loaders, query, {"country": "d'Orvane"})
    ) == [("a",)]
    assert run_query(spark, table_loaders, query, {"country": "' OR '' = '"}).isEmpty()
    with pytest.raises(AnalysisException):
        run_query(spark, table_loaders, "SELECT no_such_column FROM sightings")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get(SHARED_DIR_SETTING) in path for path in files)


def test_checkpoint_aggregate_writes_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    assert to_sorted_tuples(checkpoint_aggregate(spark.range(2))) == [(0,), (1,)]
    assert set(shared_dir.glob("*/rdd-*")) > existing_checkpoints


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
