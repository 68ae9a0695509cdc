"""Tests for snapshot, message and payload operators. All test data, including malformed input, is synthetic."""

import json
from datetime import timedelta

import pytest

from contrail.operators import messages, payloads, snapshots
from contrail.schemas import MESSAGE, MESSAGE_FIELDS, SNAPSHOT
from tests.support import (
    NOW,
    NOW_EPOCH_SECONDS,
    ago,
    from_epoch_seconds,
    make_kafka_message,
    records,
    table,
    to_sorted_tuples,
)

STATE_VECTOR = [
    "a00001",
    "FL1     ",
    "Île",
    98,
    99,
    8.5,
    50.0,
    1e4,
    False,
    250.0,
    90.0,
    -1.5,
]
STATE_VECTOR += [[1, 2], 10050.0, "0421", False, 0]


def feed(spark, *bodies):
    raw_bodies = [
        json.dumps(body) if isinstance(body, dict) else body for body in bodies
    ]
    fetched_at = NOW + timedelta(milliseconds=900)
    rows = [
        dict(snapshot_id=index, fetched_at=fetched_at, body=text)
        for index, text in enumerate(raw_bodies)
    ]
    return snapshots.parse_polls(table(spark, SNAPSHOT, rows))


def decode(spark, *bodies):
    return snapshots.decode(feed(spark, *bodies))


def topic(spark, *values):
    return table(
        spark,
        MESSAGE,
        [make_kafka_message(offset, value) for offset, value in enumerate(values)],
    )


def test_decode_maps_state_vector_to_typed_columns(spark):
    (row,) = records(
        decode(spark, {"time": 100, "states": [[*STATE_VECTOR, "surplus"]]}).drop(
            "fetched_at"
        )
    )
    assert list(row.values()) == [
        0,
        0,
        "a00001",
        "FL1",
        *STATE_VECTOR[2:12],
        *STATE_VECTOR[13:],
        100,
    ]


def test_decode_keeps_parsable_fields_of_short_and_mistyped_vectors(spark):
    mistyped_vector = [
        " 0a\t",
        7,
        None,
        12.75,
        "13",
        "east",
        [1],
        "1828.8",
        1,
        "NaN",
        True,
        {},
        None,
        8200,
        2146,
        "maybe",
    ]
    short_row, mistyped_row = sorted(
        records(decode(spark, {"states": [["  "], mistyped_vector]})),
        key=lambda row: row["vector_index"],
    )
    assert {
        name: short_row[name]
        for name in snapshots.STATE_VECTOR_FIELDS
        if short_row[name] is not None
    } == {"icao24": ""}
    assert {
        name: mistyped_row[name]
        for name in snapshots.STATE_VECTOR_FIELDS
        if mistyped_row[name] is not None
    } == {
        "icao24": "0a",
        "callsign": "7",
        "time_position": 12,
        "last_contact": 13,
        "baro_altitude": 1828.8,
        "on_ground": True,
        "geo_altitude": 8200.0,
        "squawk": "2146",
    }
    assert mistyped_row["event_timestamp"] == NOW_EPOCH_SECONDS


def test_invalid_vectors_are_skipped_but_indexed_and_counted(spark):
    body = {
        "time": 5,
        "states": [
            None,
            [],
            [None, "x"],
            7,
            '["text"]',
            {"time": 9, "states": [["no"]]},
            ["kept"],
        ],
    }
    assert to_sorted_tuples(
        decode(spark, body), "vector_index", "icao24", "event_timestamp"
    ) == [(6, "kept", 5)]
    assert to_sorted_tuples(snapshots.ingest_counts(feed(spark, body))) == [
        (0, True, 7, 1, 6)
    ]


def test_decode_returns_no_rows_for_empty_or_malformed_bodies(spark):
    parsable = [{}, {"states": None}, {"states": []}, {"states": "none"}]
    malformed = [
        None,
        "",
        "<html>",
        '{"states": [["a"]]',
        '{"states": [["a"]]} x',
        '[{"states": [["a"]]}]',
        "null",
    ]
    assert decode(spark, *parsable, *malformed).isEmpty()
    counts = to_sorted_tuples(
        snapshots.ingest_counts(feed(spark, *parsable, *malformed))
    )
    assert [row[1:] for row in counts] == [(True, 0, 0, 0)] * len(parsable) + [
        (False, 0, 0, 0)
    ] * len(malformed)


def test_encode_parse_round_trip_preserves_values(spark):
    edge_case_vector = [
        "b",
        'q"\\\n✈',
        "Жеравния",
        2**53 + 1,
        None,
        0.1 + 0.2,
        -1e-300,
        1.7976931348623157e308,
    ]
    decoded_df = decode(
        spark, {"time": 100, "states": [STATE_VECTOR, edge_case_vector, [" "]]}
    )
    encoded_df = messages.encode(decoded_df)
    fields = [*snapshots.STATE_VECTOR_FIELDS, "event_timestamp"]
    assert to_sorted_tuples(messages.parse(encoded_df), *fields) == to_sorted_tuples(
        decoded_df, *fields
    )
    assert to_sorted_tuples(encoded_df, "msg_key") == [
        (b"a00001",),
        (b"b",),
        (b"unknown",),
    ]
    assert all(
        list(json.loads(value)) == MESSAGE_FIELDS.names
        for (value,) in to_sorted_tuples(encoded_df, "msg_value")
    )


def test_region_boundaries_are_exclusive_in_encode_and_inclusive_in_enrich(spark):
    parsed_df = messages.parse(
        messages.encode(
            decode(spark, {"states": [["a", None, None, None, None, 60, 30]]})
        )
    )
    assert to_sorted_tuples(parsed_df, "flight_region") == [("other",)]
    assert to_sorted_tuples(messages.enrich(parsed_df), "flight_region") == [
        ("europe_africa",)
    ]


def test_parse_nulls_only_mistyped_fields(spark):
    value = b"""{"velocity": "212.4", "latitude": 1e999, "longitude": [1], "time_position": 1.5, "on_ground": 1,
                 "true_track": "NaN", "baro_altitude": 9100, "squawk": 2146, "ICAO24": "x", "icao24": " A\\u00e9 "}"""
    (row,) = records(messages.parse(topic(spark, value)).select(MESSAGE_FIELDS.names))
    assert {name: field for name, field in row.items() if field is not None} == {
        "icao24": " Aé ",
        "baro_altitude": 9100.0,
        "squawk": "2146",
    }


def test_to_observations_keeps_parsable_messages_with_icao24_and_recomputes_derived_columns(
    spark,
):
    payload = {
        "icao24": "",
        "velocity": 100,
        "velocity_kmh": 1,
        "altitude_level": "high",
        "flight_region": "arctic",
    }
    messages_df = topic(
        spark,
        payload,
        {"callsign": "A"},
        None,
        b"",
        b'{"icao24": "a\xff"}',
        b'{"icao24": "a"',
    )
    observations_df = messages.to_observations(messages_df)
    derived = to_sorted_tuples(
        observations_df, "icao24", "velocity_kmh", "altitude_level", "flight_region"
    )
    assert derived == [("", 360.0, "unknown", "unknown")]
    assert messages.parse(messages_df).count() == 6


def test_validate_lists_constraint_violations_in_order(spark):
    messages_df = topic(
        spark,
        {
            "icao24": "",
            "origin_country": "🛫" * 128,
            "callsign": "x" * 16,
            "squawk": "x" * 8,
        },
        {
            "icao24": "x" * 17,
            "origin_country": "é" * 129,
            "callsign": " " * 17,
            "squawk": "x" * 9,
        },
        b"not json",
    )
    assert to_sorted_tuples(
        messages.validate(messages.parse(messages_df)),
        "kafka_offset",
        "is_valid",
        "validation_note",
    ) == [
        (0, True, None),
        (
            1,
            False,
            "icao24_too_long,callsign_too_long,country_too_long,squawk_too_long",
        ),
        (2, False, "icao24_missing,country_missing"),
    ]


def test_ingest_counts_use_accepted_messages_for_event_time_bounds(spark):
    rows = [
        make_kafka_message(0, {"icao24": "a", "event_timestamp": 50}, ago(seconds=15)),
        make_kafka_message(1, {"event_timestamp": 1}, ago(seconds=1)),
        make_kafka_message(2, None, ago(seconds=16)),
    ]
    assert to_sorted_tuples(
        messages.compute_ingest_counts(table(spark, MESSAGE, rows))
    ) == [
        (ago(seconds=15), 1, 0, 1, None, None),
        (NOW, 2, 1, 1, from_epoch_seconds(50), from_epoch_seconds(50)),
    ]


def test_search_returns_one_row_per_matching_pattern(spark):
    payloads_df = payloads.with_payload(
        topic(
            spark, b"one\n7700 " + b"x" * 60_000 + b" end", b"7500", b"7700\xff", None
        )
    )
    matches_df = payloads.search(payloads_df, {"long": "o_e%end"}, {"code": "7[57]00"})
    assert to_sorted_tuples(matches_df, "kafka_offset", "search_name") == [
        (0, "code"),
        (0, "long"),
        (1, "code"),
    ]
    with pytest.raises(ValueError, match="at least one"):
        payloads.search(payloads_df)


def test_fields_are_extracted_by_json_path(spark):
    nested_payload = {"v": "212.4", "relay": {"code": 7700, "hops": [4, 5.9]}}
    messages_df = topic(spark, nested_payload, {"v": True, "relay": "x"}, b'{"v": 1')
    fields = {
        "v": ("$.v", "double"),
        "code": ("$.relay.code", "string"),
        "hop": ("$.relay.hops[1]", "bigint"),
    }
    extracted_df = payloads.extract(payloads.with_payload(messages_df), fields)
    assert to_sorted_tuples(extracted_df, "kafka_offset", *fields) == [
        (0, 212.4, "7700", 5),
        (1, None, None, None),
        (2, None, None, None),
    ]
