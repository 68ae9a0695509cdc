"""Tests for the warehouse layers and their downstream metrics, using data for a single aircraft."""

import json

import pytest

from contrail.operators import layers, maps, traffic
from contrail.operators.messages import enrich, to_observations
from contrail.schemas import (
    KAFKA_COORDINATES,
    MESSAGE,
    MESSAGE_FIELDS,
    OBSERVATION,
    SEGMENT,
)
from tests.support import (
    NOW,
    ago,
    from_epoch_seconds,
    make_kafka_message,
    table,
    to_sorted_tuples,
)


def create_enriched_observations(spark, *rows):
    defaults = {
        "ingested_at": NOW,
        "icao24": "a",
        "origin_country": "Orvane",
        "latitude": 50.0,
    }
    return enrich(
        table(
            spark,
            OBSERVATION,
            [{"observation_id": i, **defaults, **row} for i, row in enumerate(rows)],
        )
    )


@pytest.fixture
def climb(spark):
    """Return one batch of three high-altitude and one medium-altitude observation, then a batch of one medium."""
    columns = (
        "ingested_at",
        "event_timestamp",
        "longitude",
        "baro_altitude",
        "velocity",
    )
    first_batch_ts = ago(seconds=15)
    rows = [
        (first_batch_ts, 0, 8.0, 7e3, 200),
        (first_batch_ts, 10, 8.1, 8e3, 250),
        (first_batch_ts, 20, 8.2, 9e3, None),
    ]
    rows.append((first_batch_ts, 30, 8.3, 5e3, 100))
    return create_enriched_observations(
        spark, *(dict(zip(columns, row)) for row in [*rows, (NOW, 60, 8.4, 5e3, 150)])
    )


def test_rollup_splits_segments_by_altitude_level_and_uses_batch_window_bounds(climb):
    columns = (
        "longitude",
        "avg_velocity_kmh",
        "max_velocity_kmh",
        "observation_count",
        "window_start",
        "window_end",
    )
    assert to_sorted_tuples(
        layers.build_aircraft_rollup(climb, ["observation_id"]), *columns
    ) == [
        (8.2, 810, 900, 3, from_epoch_seconds(0), from_epoch_seconds(30)),
        (8.3, 360, 360, 1, from_epoch_seconds(0), from_epoch_seconds(30)),
        (8.4, 540, 540, 1, from_epoch_seconds(60), from_epoch_seconds(60)),
    ]


def test_summary_averages_are_not_weighted_by_observation_count(climb):
    summary_df = traffic.summary_metrics(
        layers.build_aircraft_rollup(climb, ["observation_id"]), NOW
    )
    assert to_sorted_tuples(summary_df) == [(1, 570.0, 6000.0, 1, 0)]


def test_country_traffic_counts_an_aircraft_once_per_batch(climb):
    assert to_sorted_tuples(
        traffic.busiest_countries(layers.build_country_snapshot(climb), NOW),
        "flight_count",
    ) == [(2,)]
    assert to_sorted_tuples(traffic.countries_by_aircraft(climb), "aircraft") == [(1,)]


@pytest.mark.parametrize("far", [100, 2**63 - 1], ids=["near", "extreme"])
def test_each_position_column_uses_its_latest_non_null_value(spark, far):
    observations_df = create_enriched_observations(
        spark,
        {
            "observation_id": -far,
            "event_timestamp": far,
            "longitude": 1.0,
            "latitude": None,
        },
        {
            "observation_id": 1,
            "event_timestamp": far,
            "longitude": 2.0,
            "latitude": None,
        },
        {
            "observation_id": 2,
            "event_timestamp": -far,
            "longitude": None,
            "latitude": 3.0,
        },
        {
            "observation_id": far,
            "event_timestamp": None,
            "longitude": None,
            "latitude": 4.0,
        },
    )
    assert to_sorted_tuples(
        layers.build_aircraft_rollup(observations_df, ["observation_id"]),
        *layers.POSITION_COLUMNS,
    ) == [(2.0, 3.0, None)]
    assert to_sorted_tuples(
        layers.aggregate_aircraft_state(observations_df, ["observation_id"]),
        *layers.POSITION_COLUMNS,
    ) == [(2.0, 3.0, None)]


def test_hourly_counts_bucket_late_rows_by_event_time_and_skip_null_timestamps(spark):
    observations_df = create_enriched_observations(
        spark,
        {"event_timestamp": 3599},
        {"event_timestamp": 3600},
        {"event_timestamp": 3601},
        {},
    )
    hourly_counts = to_sorted_tuples(
        layers.compute_hourly_batch_counts(observations_df), "bucket", "flight_count"
    )
    assert hourly_counts == [(from_epoch_seconds(0), 1), (from_epoch_seconds(3600), 1)]


def test_flight_map_filters_by_exact_country_and_preserves_empty_strings(spark):
    defaults = {"last_updated": ago(minutes=15), "longitude": 1.0, "latitude": 1.0}
    overrides = [
        {"origin_country": "Orvane", "callsign": ""},
        {"origin_country": "orvane"},
        {},
    ]
    segments_df = table(
        spark,
        SEGMENT,
        [{"segment_id": i, **defaults, **row} for i, row in enumerate(overrides)],
    )
    assert to_sorted_tuples(
        maps.flight_map(segments_df, NOW, "Orvane"), "place", "callsign"
    ) == [(1, "")]
    assert to_sorted_tuples(
        maps.flight_map(segments_df, NOW, "", limit=1), "callsign", "origin_country"
    ) == [("N/A", "Unknown")]


def test_observation_ids_are_unique_and_ordered_by_offset(spark):
    offset_partition_pairs = [
        (5_000_000_000, 0),
        (5_000_000_000, 2),
        (5_000_000_001, 0),
    ]
    messages_df = table(
        spark,
        MESSAGE,
        [
            make_kafka_message(offset, {"icao24": "a"}, partition=p)
            for offset, p in offset_partition_pairs
        ],
    )
    observations_df = layers.with_observation_id(to_observations(messages_df))
    sorted_rows = to_sorted_tuples(
        observations_df, "observation_id", "kafka_offset", "kafka_partition"
    )
    assert [row[1:] for row in sorted_rows] == offset_partition_pairs
    assert len({row[0] for row in sorted_rows}) == 3
