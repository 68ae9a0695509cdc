"""Check ranking, joins and sampling against brute-force results when a hot key holds a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators import ranking, sampling
from contrail.operators.joins import fits_broadcast, join_lookup, deterministic_row_hash
from tests.support import get_physical_plan, session_settings, to_sorted_tuples

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 100 != 1, (F.col("id") % 50).cast("string")
    )
    return spark.range(ROW_COUNT, numPartitions=5).select(
        "id", key.alias("key"), (F.col("id") * 7 % 13).alias("score")
    )


@pytest.fixture
def order():
    return [F.desc("score"), F.desc("id")]


def test_top_n_per_group_matches_row_number_window(skewed, order):
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(order))
    )
    assert to_sorted_tuples(
        ranking.top_n_per_group(skewed, "key", order, 70, "id")
    ) == to_sorted_tuples(expected_df.filter("place <= 70"))


@pytest.fixture(scope="module")
def timed(skewed):
    """Add timestamps: a third are identical, and the rest form groups of up to four, 0.4 s apart, around the epoch."""
    epoch_millis = F.when(F.col("id") % 3 == 0, 190_000).otherwise(
        F.floor(F.col("id") / 5) * 400 - 280_000
    )
    return skewed.withColumn("at", F.timestamp_millis(epoch_millis))


@pytest.mark.parametrize("limit", [1, 70, 500, 5_000, ROW_COUNT + 1])
def test_latest_rows_match_full_sort(timed, limit):
    expected = sorted(to_sorted_tuples(timed, "at", "id"), reverse=True)[:limit]
    actual = to_sorted_tuples(
        ranking.newest(timed, "at", "id", limit), "place", "at", "id"
    )
    assert actual == [(rank, *row) for rank, row in enumerate(expected, 1)]


@pytest.mark.parametrize("limit", [3, 100])
def test_latest_n_per_group_matches_row_number_window(timed, limit):
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("at"), F.desc("id"))
    )
    expected_df = (
        timed.dropna(subset="key")
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
    )
    assert to_sorted_tuples(
        ranking.latest_n_per_group(timed, "key", "at", "id", limit)
    ) == to_sorted_tuples(expected_df)


def test_global_row_number_is_consecutive_across_range_partitions(spark, skewed, order):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = to_sorted_tuples(
            ranking.with_global_row_number(skewed, order), "place", "score", "id"
        )
    expected = sorted(to_sorted_tuples(skewed, "score", "id"), reverse=True)
    assert actual == [(rank, *row) for rank, row in enumerate(expected, 1)]


@pytest.mark.parametrize(("length", "expected"), [(0, 5), (5, 5), (6, 5), (40, 5)])
def test_global_row_number_small_numbers_all_rows_regardless_of_expected_size(
    spark, length, expected
):
    numbered_df = ranking.with_global_row_number_small(
        spark.range(length), [F.desc("id")], expected
    )
    assert numbered_df.dtypes == [("id", "bigint"), ("place", "bigint")]
    assert sorted(numbered_df.collect()) == [
        (row_id, length - row_id) for row_id in range(length)
    ]


def test_fits_broadcast_accounts_for_string_length(spark):
    assert fits_broadcast(
        spark.range(10).withColumn("text", F.lit("x")), max_bytes=1_000
    )
    assert not fits_broadcast(
        spark.range(10).withColumn("text", F.lit("x" * 100)), max_bytes=1_000
    )


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(spark, skewed):
    lookup_df = (
        skewed.filter(F.col("key") != "7")
        .groupBy("key")
        .agg(F.max("id").alias("newest"))
    )
    columns = ("id", "key", "newest")
    expected = to_sorted_tuples(skewed.join(lookup_df, "key", "left"), *columns)
    assert to_sorted_tuples(join_lookup(skewed, lookup_df, "key"), *columns) == expected
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = join_lookup(skewed, lookup_df, "key", max_broadcast_bytes=0)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert to_sorted_tuples(joined_df, *columns) == expected
        hot_key_counts = Counter(
            partition_id
            for key, partition_id in to_sorted_tuples(
                joined_df.select("key", F.spark_partition_id())
            )
            if key == "hot"
        )
    assert max(hot_key_counts.values()) < 0.7 * hot_key_counts.total()


def test_row_hash_ignores_floating_point_rounding_error(skewed):
    baseline_df, perturbed_df = (
        skewed.withColumn("mean", F.lit(mean)) for mean in (0.3, 0.1 + 0.2)
    )
    assert to_sorted_tuples(
        baseline_df.select("id", deterministic_row_hash(baseline_df))
    ) == to_sorted_tuples(
        perturbed_df.select("id", deterministic_row_hash(perturbed_df))
    )


def test_sampling_depends_on_seed_but_not_row_order(skewed):
    shuffled_df = skewed.repartition(3, "score")
    sample = to_sorted_tuples(sampling.sample(skewed, 500, "id"), "id")
    assert len(set(sample)) == 500
    assert sample == to_sorted_tuples(sampling.sample(shuffled_df, 500, "id"), "id")
    assert sample != to_sorted_tuples(sampling.sample(skewed, 500, "id", seed=1), "id")
    assert to_sorted_tuples(
        sampling.with_test_flag(skewed, 0.2, "id")
    ) == to_sorted_tuples(sampling.with_test_flag(shuffled_df, 0.2, "id"))


@pytest.mark.parametrize("size", [1, 500, ROW_COUNT + 1])
def test_sample_selects_rows_with_lowest_random_values(skewed, size):
    random_values = to_sorted_tuples(
        skewed.select(sampling.uniform("sample", 3, "id"), "id")
    )
    assert to_sorted_tuples(
        sampling.sample(skewed, size, "id", seed=3), "id"
    ) == sorted((key,) for _, key in random_values[:size])


def test_sample_is_uniform_and_independent_of_test_split(skewed):
    sample = to_sorted_tuples(
        sampling.sample(sampling.with_test_flag(skewed, 0.2, "id"), 1_000, "id"),
        "id",
        "is_test",
    )
    assert sum(row_id for row_id, _ in sample) / 1_000 == pytest.approx(
        ROW_COUNT / 2, abs=4 * ROW_COUNT / 12_000**0.5
    )
    assert sum(is_test for _, is_test in sample) == pytest.approx(
        200, abs=1.6 * 1_000**0.5
    )


@pytest.mark.parametrize("row_count", [30, 300, ROW_COUNT])
def test_draw_samples_returns_full_samples_without_replacement(skewed, row_count):
    df = skewed.filter(F.col("id") < row_count)
    sampled_rows = to_sorted_tuples(
        sampling.draw_samples(df, row_count, 20, 64, "id", seed=1), "sample_id", "id"
    )
    assert Counter(sample_id for sample_id, _ in set(sampled_rows)) == dict.fromkeys(
        range(20), min(64, row_count)
    )
    assert len({row_id for _, row_id in sampled_rows}) > 0.8 * min(
        row_count, len(sampled_rows)
    )
