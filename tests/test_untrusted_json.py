"""Differential tests of the JSON readers against Python's parser, using recorded and fuzzed documents.

All generated documents and their corruptions are synthetic test data.
"""

import json
import math
import random

import pyarrow.parquet as pq

from contrail.ml.scoring import parse_requests
from contrail.operators import messages, payloads, snapshots
from contrail.schemas import MESSAGE, MESSAGE_FIELDS, PREDICT_REQUEST, SNAPSHOT
from contrail.sources.capture import MESSAGES, REQUESTS, SNAPSHOTS
from tests.support import (
    NOW,
    NOW_EPOCH_SECONDS,
    make_kafka_message,
    table,
    to_sorted_tuples,
)

JSON_NUMBERS = [
    "0",
    "1",
    "-7",
    "12.75",
    "-0.5",
    "1e3",
    "2E-2",
    "1e999",
    "9223372036854775807",
    "123456789012345678901234",
]
JSON_STRINGS = [
    '""',
    '" a\\t"',
    '"Île"',
    '"\\u00e9\\"\\\\"',
    '"212.4"',
    '" 13 "',
    '"NaN"',
    '"Infinity"',
    '"7f"',
    '"}],"',
]
OTHER_JSON_VALUES = [
    "null",
    "true",
    "false",
    "[]",
    "[1, [2]]",
    "{}",
    '{"icao24": "inner", "states": [["inner"]]}',
]
ALL_JSON_VALUES = JSON_NUMBERS + JSON_STRINGS + OTHER_JSON_VALUES

VALID_DOCUMENTS = [
    '{"icao24":"a"}',
    '{"time":1,"states":[["a"]]}',
    '{"squawk":"7700","velocity":1}',
    '{"features":[[1,2,3,4]]}',
]

# JSON injection templates, where @ is the placeholder for a document. When concatenated into a
# JSON envelope, they try to close it early and inject additional content.
INJECTION_TEMPLATES = [
    "@",
    '@,"x":1',
    'null,"document":@',
    '@,"mark":"end of document"}',
    '@],"x":[1',
    '@],"closed":true}',
    '@,{"closed":true}],"closed":true}',
    "@,@",
    "null,@",
    "[@]",
]

MESSAGE_FIELD_TYPES = {
    field.name: field.dataType.simpleString() for field in MESSAGE_FIELDS
}


def format_json_array(items):
    return f"[{', '.join(items)}]"


def generate_documents(generate_members, count=1_500):
    """Yield random JSON objects, followed by JSON injection payloads.

    Each object contains the members from ``generate_members`` in random order. About one in four is corrupted.
    """
    rng = random.Random(9)
    for _ in range(count):
        members = [
            f'"{name}": {value}'
            for name, value in generate_members(rng)
            + [("extra", rng.choice(ALL_JSON_VALUES))]
        ]
        text = "{" + ",\n".join(rng.sample(members, len(members))) + "}"
        position = rng.randrange(len(text))
        corrupted = [
            text[:position],
            text[:position] + text[position + 1 :],
            text + rng.choice(["}", "]", ",", " 1", text]),
        ]
        yield rng.choice([text] * 9 + corrupted)
    yield from (
        template.replace("@", document)
        for template in INJECTION_TEMPLATES
        for document in VALID_DOCUMENTS
    )


def recorded(source, capture, column):
    return pq.read_table(source.path(capture))[column].to_pylist()


def reference_parse_object(document):
    try:
        value = json.loads(
            document.decode() if isinstance(document, bytes) else document
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_finite_number(value):
    return type(value) in (int, float) and math.isfinite(value)


def reference_parse_field(value, data_type):
    """Return the expected value of a message field with the given Spark type.

    Non-string JSON values in string fields stay parsed because their serialised form is unspecified.
    """
    if data_type == "double":
        return float(value) if is_finite_number(value) else None
    if data_type == "bigint":
        return value if type(value) is int and abs(value) < 2**63 else None
    if data_type == "boolean":
        return value if type(value) is bool else None
    # Spark re-serialises a number when reading it as a string, and emits "Infinity" if it overflows a double.
    return '"Infinity"' if value == math.inf else value


def reference_parse_element(value, data_type):
    if value is None:
        return None
    if data_type == "string":
        return str(value).strip()
    if data_type == "boolean":
        return bool(value) if isinstance(value, int) and value in (0, 1) else None
    try:
        number = float(value) if isinstance(value, str) else value
    except ValueError:
        return None
    return reference_parse_field(
        int(number) if data_type == "bigint" and is_finite_number(number) else number,
        data_type,
    )


def test_message_parsing_matches_reference(spark, capture):
    def generate_members(rng):
        return [
            (name, rng.choice(ALL_JSON_VALUES))
            for name in rng.sample(list(MESSAGE_FIELD_TYPES), 8)
        ]

    values = recorded(MESSAGES, capture, "msg_value") + [
        text.encode() for text in generate_documents(generate_members)
    ]
    parsed_df = messages.parse(
        table(
            spark,
            MESSAGE,
            [
                make_kafka_message(*offset_and_value)
                for offset_and_value in enumerate(values)
            ],
        )
    )
    for (_, *fields), value in zip(
        to_sorted_tuples(parsed_df, "kafka_offset", *MESSAGE_FIELD_TYPES),
        values,
        strict=True,
    ):
        members = reference_parse_object(value) or {}
        for field, (name, data_type) in zip(
            fields, MESSAGE_FIELD_TYPES.items(), strict=True
        ):
            expected = reference_parse_field(members.get(name), data_type)
            is_json_text = data_type == "string" and not isinstance(
                expected, str | None
            )
            assert (json.loads(field) if is_json_text else field) == expected, (
                name,
                value,
            )


def test_json_path_extraction_matches_reference(spark, capture):
    def generate_members(rng):
        relay = rng.choice(
            [f'{{"squawk": {rng.choice([*JSON_STRINGS, "7700", "null"])}}}'] * 20
            + ALL_JSON_VALUES
        )
        return [("velocity", rng.choice([*ALL_JSON_VALUES, "NaN"])), ("relay", relay)]

    values = recorded(MESSAGES, capture, "msg_value") + [
        text.encode() for text in generate_documents(generate_members)
    ]
    payloads_df = payloads.with_payload(
        table(
            spark,
            MESSAGE,
            [
                make_kafka_message(*offset_and_value)
                for offset_and_value in enumerate(values)
            ],
        )
    )
    extracted_df = payloads.extract(
        payloads_df,
        {"speed": ("$.velocity", "double"), "code": ("$.relay.squawk", "string")},
    )
    for (_, speed, code), value in zip(
        to_sorted_tuples(extracted_df, "kafka_offset", "speed", "code"),
        values,
        strict=True,
    ):
        members = reference_parse_object(value) or {}
        relay_squawk = (
            members["relay"].get("squawk")
            if isinstance(members.get("relay"), dict)
            else None
        )
        assert speed == reference_parse_element(
            members.get("velocity"), "double"
        ), value
        assert code == (None if relay_squawk is None else str(relay_squawk)), value


def test_snapshot_parsing_matches_reference(spark, capture):
    string_positions = {
        position
        for name, (position, _) in snapshots.STATE_VECTOR_FIELDS.items()
        if MESSAGE_FIELD_TYPES[name] == "string"
    }

    def generate_state_vector(rng):
        positions = range(rng.randrange(19))
        choices = (
            (
                [*JSON_STRINGS, "null", "7"]
                if position in string_positions
                else [*ALL_JSON_VALUES, "NaN"]
            )
            for position in positions
        )
        return (
            format_json_array(map(rng.choice, choices))
            if rng.random() < 0.9
            else rng.choice(ALL_JSON_VALUES[:-3])
        )

    def generate_members(rng):
        states = rng.choice(
            [format_json_array(generate_state_vector(rng) for _ in range(3))] * 5
            + ["null", "7", '{"a": [["b"]]}']
        )
        return [("time", rng.choice(ALL_JSON_VALUES)), ("states", states)][
            rng.randrange(2) :
        ]

    bodies = recorded(SNAPSHOTS, capture, "body") + list(
        generate_documents(generate_members)
    )
    expected_counts, expected_vectors = [], []
    for snapshot_id, body in enumerate(bodies):
        members = reference_parse_object(body)
        states = (
            members["states"] if isinstance((members or {}).get("states"), list) else []
        )
        vectors = {
            index: vector
            for index, vector in enumerate(states)
            if isinstance(vector, list)
        }
        valid_vectors = {
            index: vector
            for index, vector in vectors.items()
            if vector and vector[0] is not None
        }
        expected_counts.append(
            (
                snapshot_id,
                members is not None,
                len(states),
                len(valid_vectors),
                len(states) - len(valid_vectors),
            )
        )
        for index, vector in valid_vectors.items():
            values_by_position = dict(enumerate(vector))
            fields = [
                reference_parse_element(
                    values_by_position.get(position), MESSAGE_FIELD_TYPES[name]
                )
                for name, (position, _) in snapshots.STATE_VECTOR_FIELDS.items()
            ]
            poll_time = reference_parse_element(members.get("time"), "bigint")
            expected_vectors.append(
                (
                    snapshot_id,
                    index,
                    *fields,
                    NOW_EPOCH_SECONDS if poll_time is None else poll_time,
                )
            )

    snapshots_df = table(
        spark,
        SNAPSHOT,
        [
            dict(snapshot_id=n, fetched_at=NOW, body=body)
            for n, body in enumerate(bodies)
        ],
    )
    polls_df = snapshots.parse_polls(snapshots_df)
    decoded_df = snapshots.decode(polls_df).drop("fetched_at")
    for actual_df, expected in [
        (snapshots.ingest_counts(polls_df), expected_counts),
        (decoded_df, expected_vectors),
    ]:
        for actual_row, expected_row in zip(
            to_sorted_tuples(actual_df), expected, strict=True
        ):
            assert actual_row == expected_row, bodies[expected_row[0]]


def test_request_parsing_matches_reference(spark, capture):
    def generate_members(rng):
        def generate_row():
            size = rng.choice([4] * 12 + [0, 3, 5])
            return format_json_array(
                rng.choice(JSON_NUMBERS[:7] * 30 + ALL_JSON_VALUES) for _ in range(size)
            )

        rows = [
            rng.choice([generate_row()] * 200 + ALL_JSON_VALUES)
            for _ in range(rng.randrange(4))
        ]
        return [
            ("features", rng.choice([format_json_array(rows)] * 200 + ALL_JSON_VALUES))
        ]

    bodies = recorded(REQUESTS, capture, "body") + list(
        generate_documents(generate_members)
    )
    expected = []
    for request_id, body in enumerate(bodies):
        rows = (reference_parse_object(body) or {}).get("features")
        has_valid_shape = (
            rows
            and isinstance(rows, list)
            and all(isinstance(row, list) and len(row) == 4 for row in rows)
        )
        if has_valid_shape and all(
            is_finite_number(value) for row in rows for value in row
        ):
            expected += [
                (request_id, index, "ok", *map(float, row))
                for index, row in enumerate(rows)
            ]
        else:
            expected.append((request_id, -1, "rejected", None, None, None, None))

    requests_df = table(
        spark,
        PREDICT_REQUEST,
        [{"request_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(parse_requests(requests_df)), expected, strict=True
    ):
        assert actual_row == expected_row, bodies[expected_row[0]]
