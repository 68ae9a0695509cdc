import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from contrail.functions import features, flight, parsing, scores, times
from contrail.schemas import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    VARIANT,
    struct,
)
from tests.support import NOW, NOW_EPOCH_SECONDS, from_epoch_seconds, records, table


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each key of ``cases`` (a value or argument tuple) and return the results by key."""

    def run(function, cases, data_type=DOUBLE):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [f"input_{index}" for index in range(len(inputs[0]))]
        df = table(
            spark,
            struct(**dict.fromkeys(columns, data_type)),
            [dict(zip(columns, row)) for row in inputs],
        )
        results = records(df.select(function(*map(F.col, columns)).alias("result")))
        return {case: row["result"] for case, row in zip(cases, results)}

    return run


def test_velocity_kmh_converts_and_rounds_half_up(evaluate):
    cases = {
        None: None,
        0.0: 0.0,
        250.0: 900.0,
        123.45: 444.42,
        -1.0: -3.6,
        0.3125: 1.13,
        -0.3125: -1.13,
    }
    assert evaluate(flight.velocity_kmh, cases) == cases


def test_velocity_kmh_matches_builtin_round(spark):
    scales = F.explode(F.lit([1 / 8_000, -1 / 8_000, 0.01, 1 / 3, 12_345.678, 1e15]))
    speeds_df = (
        spark.range(50_000)
        .select("id", scales.alias("scale"))
        .select((F.col("id") * F.col("scale")).alias("v"))
    )
    assert (
        speeds_df.filter(
            flight.velocity_kmh(F.col("v")) != F.round(F.col("v") * 3.6, 2)
        ).count()
        == 0
    )


def test_altitude_level_boundaries(evaluate):
    cases = {
        None: "unknown",
        -5.0: "ground",
        0.0: "ground",
        0.1: "low",
        999.9: "low",
        1000.0: "medium",
    }
    cases |= {5999.9: "medium", 6000.0: "high", 11999.9: "high", 12000.0: "very_high"}
    assert evaluate(flight.altitude_level, cases) == cases


REGION_INTERIOR_CASES = {
    (None, 70): "unknown",
    (10, None): "unknown",
    (10, 60.1): "arctic",
    (10, -60.1): "antarctic",
    (10, 30): "europe_africa",
    (100, 30): "asia_pacific",
    (-100, 30): "north_america",
    (-60, -20): "south_america",
    (20, -20): "other",
    (400, 30): "other",
}
REGION_BOUNDARY_CASES = {
    (10, 60): "europe_africa",
    (60, 30): "europe_africa",
    (-30, 30): "europe_africa",
    (150, 30): "asia_pacific",
    (-180, 30): "north_america",
    (-60, 0): "north_america",
    (-60, -60): "south_america",
}


def test_flight_region_includes_boundaries_by_default(evaluate):
    cases = REGION_INTERIOR_CASES | REGION_BOUNDARY_CASES
    assert evaluate(flight.flight_region, cases) == cases


def test_flight_region_can_exclude_boundaries(evaluate):
    cases = REGION_INTERIOR_CASES | dict.fromkeys(REGION_BOUNDARY_CASES, "other")
    assert (
        evaluate(
            lambda lon, lat: flight.flight_region(lon, lat, include_edges=False), cases
        )
        == cases
    )


def test_speed_class_upper_bounds_are_inclusive(evaluate):
    cases = {
        None: None,
        0: None,
        150: "slow",
        150.01: "medium",
        600: "fast",
        900: "very_fast",
    }
    cases |= {1500: "supersonic", 1500.01: None}
    assert evaluate(features.speed_class, cases) == cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (features.log_scale, {None: None, -10: 0, 0: 0, math.e - 1: 1}),
        (features.ratio, {(1, 4): 0.25, (1, 0): 0, (None, 4): 0, (1, None): 0}),
        (features.gap, {(900, 850): 50, (None, 850): 850, (None, None): 0}),
        (features.known_gap, {(850, 900): 50, (None, 850): 0}),
        (features.heading_radians, {None: 0, 180: math.pi}),
        (
            features.rescale,
            {
                (3, 2, 6): 0.25,
                (9, 2, 6): 1,
                (0, 2, 6): 0,
                (5, 5, 5): 0,
                (None, 2, 6): None,
            },
        ),
        (scores.severity, {0.8: "red", 0.65: "orange", 0.649: "green", None: None}),
        (scores.is_anomaly, {0.7: True, 0.699: False}),
    ],
)
def test_null_and_boundary_handling(evaluate, function, cases):
    assert evaluate(function, cases) == pytest.approx(cases)


def test_ground_status(evaluate):
    cases = {True: "Ground", False: "Airborne", None: "Unknown"}
    assert evaluate(features.ground_status, cases, BOOLEAN) == cases


def test_window_end_uses_inclusive_start_and_handles_pre_epoch_times(evaluate):
    epsilon = timedelta(microseconds=1)
    cases = {
        NOW: NOW + times.BATCH_INTERVAL,
        NOW - epsilon: NOW,
        from_epoch_seconds(0) - epsilon: from_epoch_seconds(0),
    }
    assert (
        evaluate(
            lambda timestamp: times.window_end(timestamp, times.BATCH_INTERVAL),
            cases,
            TIMESTAMP,
        )
        == cases
    )


def test_event_hour_is_utc_and_null_when_out_of_range(evaluate):
    cases = {
        NOW_EPOCH_SECONDS: NOW.replace(minute=0),
        -1: from_epoch_seconds(-3600),
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    assert evaluate(times.event_hour, cases, LONG) == cases


def test_minute_labels_are_utc(evaluate):
    cases = {
        NOW: "20250310_1220",
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC): "19691231_2359",
    }
    assert evaluate(times.minute_label, cases, TIMESTAMP) == cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (parsing.as_text, {"\t A b \r\n": "A b", " x　": "x", "  ": "", None: None}),
        (
            parsing.as_number,
            {
                "1.5": 1.5,
                " -2e3 ": -2000,
                "350f": None,
                "NaN": None,
                "1e999": None,
                "": None,
            },
        ),
        (
            parsing.as_integer,
            {
                "12.7": 12,
                "-12.7": -12,
                "9007199254740993": 2**53 + 1,
                "1e30": None,
                "x": None,
            },
        ),
        (
            parsing.as_flag,
            {
                "true": True,
                "1": True,
                "false": False,
                "0": False,
                "2": None,
                "yes": None,
            },
        ),
    ],
)
def test_tokens_are_cast_or_null_when_invalid(evaluate, function, cases):
    assert evaluate(function, cases, STRING) == cases


def test_utf8_text_returns_null_for_invalid_bytes(evaluate):
    cases = {"Île".encode(): "Île", b"": "", b"a\xff": None}
    assert evaluate(parsing.utf8_text, cases, BINARY) == cases


# Synthetic JSON inputs that are deliberately invalid.
JSON_WITH_TRAILING_CONTENT = [
    '{"a": 1} tail',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    '{"a": 1}}',
]
JSON_WITH_TRAILING_CONTENT += ['{"a": 1', '{"a": 1,}', '{"a": 1, "a": [nll]}']
JSON_WITH_TRAILING_CONTENT += [
    '{"a": 1, "b": tru}',
    '{"a": 1, "b": {"c": 1}',
    '[{"a": 1}]',
    "{'a': 1}",
    "null",
    "1",
    "",
    None,
]


@pytest.mark.parametrize(
    "read_member",
    [
        lambda text: parsing.parse_json_object(text, struct(a=LONG))["a"],
        lambda text: F.try_variant_get(
            parsing.parse_json_object(text, struct(a=VARIANT))["a"], "$", "long"
        ),
    ],
    ids=["typed", "variant"],
)
def test_json_must_be_exactly_one_complete_object(evaluate, read_member):
    cases = {' {\n"a": 1, "other": [{}]}\n': 1, '{"A": 1}': None} | dict.fromkeys(
        JSON_WITH_TRAILING_CONTENT
    )
    assert evaluate(read_member, cases, STRING) == cases
