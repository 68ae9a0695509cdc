"""Check profiling and distribution results against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from contrail.operators import distributions, profiling
from contrail.operators.observations import MEASURES
from contrail.operators.quantiles import (
    exact_medians,
    exact_quantiles,
    compute_column_stats,
)
from contrail.plans import exploration
from contrail.plans.inputs_sql import EVENT_HOUR, OBSERVATIONS, recent_observations_sql
from contrail.schemas import DOUBLE, SEGMENT, struct
from tests.support import records, run_sql, table, to_sorted_tuples


@pytest.fixture(scope="module")
def frame():
    """Return a pandas DataFrame of numeric edge cases, such as ties, outliers and missing values."""
    rng = np.random.default_rng(7)
    normal_values = rng.normal(size=3_001)
    return pd.DataFrame(
        {
            "smooth": normal_values,
            "tied": np.where(rng.random(3_001) < 0.6, 0.0, normal_values.round(1)),
            "wild": np.concatenate([[-1e150, 1e150], normal_values[2:] * 1e-6]),
            "offset": 1e9 + normal_values + rng.normal(size=3_001),
            "gappy": np.where(normal_values > 0.5, np.nan, normal_values**2),
            "constant": 0.1,
            "single": np.concatenate([[4.0], np.full(3_000, np.nan)]),
            "empty": np.nan,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    rows_with_nulls = frame.astype(object).where(frame.notna(), None).to_dict("records")
    return table(
        spark, struct(**dict.fromkeys(frame, DOUBLE)), rows_with_nulls
    ).repartition(4)


@pytest.mark.parametrize(
    "small_range", [3, 100_000], ids=["several passes", "one pass"]
)
def test_exact_quantiles_match_numpy(rows, frame, small_range):
    probabilities = [0, 0.1234, 0.5, 0.75, 1]
    actual = exact_quantiles(
        rows, compute_column_stats(rows, list(frame)), probabilities, small_range
    )
    assert actual.keys() == set(frame) - {"empty"}
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.nanquantile(frame[name], probabilities), rel=1e-12, abs=0
        )


def test_exact_quantiles_terminate_on_extreme_values(spark):
    values = [
        -np.inf,
        -1.7e308,
        -0.0,
        0.0,
        5e-324,
        1e-323,
        1.0,
        1.7e308,
        np.inf,
        np.nan,
        None,
    ]
    df = table(spark, struct(x=DOUBLE), [{"x": value} for value in values])
    assert exact_quantiles(
        df, compute_column_stats(df, ["x"]), [0.25, 0.5], small_range=1
    ) == {"x": [0.0, 5e-324]}


def test_median_interpolates_for_even_row_count(spark):
    assert exact_medians(spark.range(1, 5), ["id"]) == {"id": 2.5}


def test_describe_matches_pandas(rows, frame):
    summary = pd.DataFrame(records(profiling.describe(rows, list(frame)))).set_index(
        "column_name"
    )
    # Exclude the "wild" column because floating-point rounding error dominates its mean.
    stable_columns = [name for name in frame if name != "wild"]
    np.testing.assert_allclose(
        summary.loc[stable_columns].astype(float),
        frame[stable_columns].describe().T,
        rtol=1e-6,
        atol=1e-12,
    )


def test_correlations_match_pandas(rows, frame):
    columns = [name for name in frame if name != "wild"]
    pairs = pd.DataFrame(records(profiling.correlations(rows, columns))).pivot(
        index="feature_a", columns="feature_b"
    )
    non_null = frame[columns].notna().astype(int)
    np.testing.assert_array_equal(
        pairs["pair_count"].loc[columns, columns], non_null.T @ non_null
    )
    np.testing.assert_allclose(
        pairs["correlation"].loc[columns, columns], frame[columns].corr(), atol=1e-7
    )


def test_heading_histogram_matches_numpy(spark):
    tracks = [0, 9.99, 10, 359.9, 360, -1, 360.5]
    df = table(
        spark,
        struct(true_track=DOUBLE),
        [{"true_track": track} for track in [*tracks, None]],
    )
    counts, _ = np.histogram(tracks, 36, (0, 360))
    assert to_sorted_tuples(distributions.heading_histogram(df)) == list(
        zip(range(0, 360, 10), counts)
    )


def test_zero_width_density_axis_has_one_bin(spark):
    points = [(100, 500), (500, 500), (50, 500), (900, 100)]
    segments_df = table(
        spark,
        SEGMENT,
        [
            {"avg_velocity_kmh": speed, "avg_altitude": altitude}
            for speed, altitude in points
        ],
    )
    assert to_sorted_tuples(distributions.speed_altitude_density(segments_df)) == [
        (0, 0, 100, 500, 1),
        (39, 0, 490, 500, 1),
    ]


def test_approx_quartiles_are_within_rank_error(spark, capture):
    observations = pd.DataFrame(
        run_sql(capture, f"SELECT {', '.join(MEASURES)} FROM {OBSERVATIONS}")
    )
    profiles = records(exploration.approx_observation_quartiles(spark, capture))
    assert [profile["column_name"] for profile in profiles] == list(MEASURES)
    for profile in profiles:
        values = observations[profile["column_name"]].dropna()
        assert profile["value_count"] == len(values)
        assert (profile["min_value"], profile["max_value"]) == (
            min(values),
            max(values),
        )
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (values < profile[name]).sum() <= (p + 0.001) * len(values) + 1
            assert (values <= profile[name]).sum() >= (p - 0.001) * len(values) - 1


def test_approx_aircraft_counts_are_close_to_exact_counts(spark, capture):
    exact_counts = run_sql(
        capture,
        f"""SELECT if(hour NOTNULL, 'hour', if(day NOTNULL, 'day', 'all')) AS grain, coalesce(hour, day) AS start,
                   count(*) AS observations, count(DISTINCT icao24) AS aircraft
            FROM (SELECT icao24, {EVENT_HOUR} AS hour, to_timestamp(event_timestamp // 86400 * 86400) AS day
                  FROM flight_observations WHERE event_timestamp NOTNULL)
            GROUP BY ROLLUP (day, hour) ORDER BY grain, start""",
    )
    estimates = to_sorted_tuples(exploration.approx_hourly_aircraft(spark, capture))
    assert estimates == [
        (
            row["grain"],
            row["start"],
            row["observations"],
            pytest.approx(row["aircraft"], rel=0.05, abs=2),
        )
        for row in exact_counts
    ]


def test_airborne_sample_is_uniform_over_moving_observations(spark, capture):
    eligible = pd.DataFrame(
        run_sql(
            capture,
            f"FROM {recent_observations_sql('1 hour')} WHERE velocity_kmh > 50 AND baro_altitude NOTNULL",
        )
    ).set_index("observation_id")
    sample = pd.DataFrame(
        records(exploration.airborne_sample(spark, capture))
    ).set_index("observation_id")
    assert len(sample) == sample.index.nunique() == 2_000 < len(eligible)
    pd.testing.assert_frame_equal(sample, eligible.loc[sample.index, sample.columns])
    for name in ("velocity_kmh", "baro_altitude"):
        assert sample[name].mean() == pytest.approx(
            eligible[name].mean(), abs=4 * eligible[name].std() / 2_000**0.5
        )
