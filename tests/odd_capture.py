"""A small edge-case capture with nulls, duplicates, a skewed ICAO address, and boundary values.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from contrail import schemas
from contrail.operators.snapshots import STATE_VECTOR_FIELDS
from contrail.sources import capture
from tests.support import (
    NOW,
    NOW_EPOCH_SECONDS,
    append_parquet_file,
    make_kafka_message,
)

WINDOW_BOUNDARY_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (-1, 0, 5, 10, 15, 30, 60, 120, 1_440, 10_080)
]
BOUNDARY_TIMESTAMPS = [
    NOW - offset - timedelta(microseconds=micros)
    for offset in WINDOW_BOUNDARY_OFFSETS
    for micros in (0, 1)
]
ALTITUDES = [-60.96, 0.0, 100.0, 999.9, 1_000.0, 6_000.0, 12_000.0, 35_000.5]
SPEEDS = [-3.6, 0.0, 49.99, 50.0, 150.0, 851.25, 2_227.79]

CHOICES_BY_COLUMN = {
    "icao24": [
        "000000",
        "000000",
        "000000",
        "",
        "abc123",
        "ABC123",
        "abc123 ",
        "ffe07e",
        "f" * 17,
    ],
    "callsign": ["", "QBX12", "qbx12", "a,b", "c" * 17],
    "origin_country": [
        "",
        "Île d'Orvane",
        "île d'orvane",
        "Жеравния",
        "Zed ",
        '"Q"',
        "Ａ",
        "🛫",
        "n" * 129,
    ],
    "squawk": ["0421", "7700", "7500", "123456789"],
    "longitude": [-180.0, -90.0, -30.0, -0.5, 0.0, 60.0, 150.0, 181.0],
    "latitude": [-60.1, -60.0, -0.5, 0.0, 30.0, 60.0, 93.25],
    "velocity": [-1.0, 0.0, 8.33, 13.89, 100.0, 250.0, 333.33, 333.34, 619.74],
    "true_track": [-2.5, 0.0, 9.99, 10.0, 350.0, 360.0, 360.5],
    "event_timestamp": [
        -1,
        0,
        NOW_EPOCH_SECONDS,
        NOW_EPOCH_SECONDS - 1_200,
        NOW_EPOCH_SECONDS - 1_201,
        NOW_EPOCH_SECONDS - 86_400,
    ],
    "altitude_level": ["ground", "high", "High", "unknown", ""],
    "flight_region": ["arctic", "other", "unknown", "Unknown", ""],
    "anomaly_score": [-0.1, 0.0, 0.58, 0.6, 0.65, 0.7, 0.8, 1.0, 1.5],
    "cluster_id": [-1, 0, 1, 7],
    **dict.fromkeys(
        ["baro_altitude", "geo_altitude", "avg_altitude", "max_altitude"], ALTITUDES
    ),
    **dict.fromkeys(
        ["velocity_kmh", "avg_velocity_kmh", "max_velocity_kmh", "predicted_velocity"],
        SPEEDS,
    ),
}
CHOICES_BY_TYPE = {
    "boolean": [True, False],
    "double": [-137.5, 0.0, 0.33],
    "int": [0, 1, 30],
    "bigint": [0, 3, NOW_EPOCH_SECONDS],
    "string": ["a", "A", ""],
    "timestamp": BOUNDARY_TIMESTAMPS,
}
NON_NULLABLE_COLUMNS = {
    "icao24",
    "ingested_at",
    "last_updated",
    "model_name",
    "trained_at",
}

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1, 2]",
    "<html>",
    '{"icao24": "cut", "squawk": "7700"',
    '{"icao24": "a"} tail',
]


def write_edge_case_capture(capture_dir: Path) -> str:
    """Write each capture table as a directory of two Parquet files."""
    rng = random.Random(11)

    def make_row(schema, row_id=None):
        values = {}
        for field in schema:
            choices = (
                CHOICES_BY_COLUMN.get(field.name)
                or CHOICES_BY_TYPE[field.dataType.simpleString()]
            )
            is_null = field.name not in NON_NULLABLE_COLUMNS and rng.random() < 0.12
            values[field.name] = None if is_null else rng.choice(choices)
        return values if row_id is None else values | {schema.names[0]: row_id}

    def make_rows(schema, count):
        rows = [make_row(schema, i - 5) for i in range(count)]
        return rows + [
            duplicate | {schema.names[0]: count + n}
            for n, duplicate in enumerate(rows[:20])
        ]

    def make_message_value():
        if rng.random() < 0.1:
            return rng.choice(
                [
                    b"\xff\xfe",
                    *(text and text.encode() or None for text in MALFORMED_PAYLOADS),
                    b"",
                ]
            )
        overrides = [
            {"icao24": None},
            {"velocity": "212.4"},
            {"squawk": 7700},
            {"on_ground": 1},
        ]
        overrides.append({"relay": {"squawk": "7600"}})
        return make_row(schemas.MESSAGE_FIELDS) | rng.choice([{}] * 10 + overrides)

    def make_state_vector():
        fields = make_row(schemas.MESSAGE_FIELDS)
        vector = [fields[name] for name in STATE_VECTOR_FIELDS]
        vector.insert(12, [1, 2])
        malformed_vectors = [
            vector[:6],
            [*vector, 1],
            [" a\t", 5, None, 1.75, "2", "n/a"],
            [],
            [None],
            None,
            7,
        ]
        return rng.choice([vector] * 8 + malformed_vectors)

    def make_snapshot_body():
        states = [make_state_vector() for _ in range(rng.randrange(12))]
        valid_json = json.dumps(
            rng.choice(
                [
                    {"time": NOW_EPOCH_SECONDS, "states": states},
                    {"states": states},
                    {"time": 1},
                ]
            )
        )
        return rng.choice([valid_json] * 20 + MALFORMED_PAYLOADS)

    messages = [
        make_kafka_message(
            i // 2, make_message_value(), rng.choice(BOUNDARY_TIMESTAMPS), i % 2
        )
        for i in range(300)
    ]
    rows_by_table = {
        capture.SNAPSHOTS.name: [
            {
                "snapshot_id": n - 5,
                "fetched_at": rng.choice(BOUNDARY_TIMESTAMPS),
                "body": make_snapshot_body(),
            }
            for n in range(60)
        ],
        capture.MESSAGES.name: messages + messages[:31],
        capture.OBSERVATIONS.name: make_rows(schemas.OBSERVATION, 600),
        capture.SEGMENTS.name: make_rows(schemas.SEGMENT, 600),
        capture.REQUESTS.name: [
            {"request_id": n, "received_at": NOW, "body": payload}
            for n, payload in enumerate(MALFORMED_PAYLOADS)
        ],
        capture.MODEL_RUNS.name: make_rows(schemas.MODEL_RUN, 40),
    }
    for table in capture.CAPTURED_TABLES:
        for file_index in (0, 1):
            append_parquet_file(
                Path(table.path(capture_dir)),
                table.schema,
                rows_by_table[table.name][file_index::2],
            )
    return str(capture_dir)


def write_empty_capture(capture_dir: Path) -> str:
    """Write each capture table with its schema and no rows."""
    for table in capture.CAPTURED_TABLES:
        append_parquet_file(Path(table.path(capture_dir)), table.schema, [])
    return str(capture_dir)
