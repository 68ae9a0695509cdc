"""Deterministic sampling based on a hash of each row's key.

Results depend only on the seed and the keys, so they are stable across changes in row order or file layout
and across task retries.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Number of random bits a double can represent exactly.
FRACTION_BITS = 53


def uniform(salt: str, seed: int, *keys: str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - FRACTION_BITS) / float(
        1 << FRACTION_BITS
    )


def sample(
    df: DataFrame,
    size: int,
    key: str,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest random values. A prefilter based on ``row_count`` keeps only likely candidates,
    which avoids comparing ``size`` rows from every task. The input is counted if ``row_count`` is not given.
    """
    population_size = (
        df.agg(F.count("*")).scalar() if row_count is None else F.lit(row_count)
    )
    randomized_df = df.withColumn("draw", uniform("sample", seed, key))
    candidates_df = randomized_df.filter(
        F.col("draw") * population_size < _oversample_size(size)
    )
    return candidates_df.orderBy("draw", key).limit(size).drop("draw")


def with_test_flag(
    df: DataFrame, test_fraction: float, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an ``is_test`` column that is true for a random ``test_fraction`` of the rows."""
    return df.withColumn("is_test", uniform("hold out", seed, key) < test_fraction)


def draw_samples(
    df: DataFrame, row_count: int, num_samples: int, size: int, key: str, seed: int
) -> DataFrame:
    """Draw ``num_samples`` uniform samples of ``size`` rows in one scan, identified by a 0-based ``sample_id``.

    Each row is assigned to just enough samples to slightly oversample each one, then the excess is dropped at
    random. About ``num_samples * size`` rows are shuffled, regardless of ``row_count``.
    """
    num_copies = F.floor(
        num_samples * min(1.0, _oversample_size(size) / row_count)
        + uniform("entries", seed, key)
    )
    start_id = F.floor(num_samples * uniform("first entry", seed, key))
    exploded_df = df.filter(num_copies > 0).withColumn(
        "entry", F.explode(F.sequence(start_id, start_id + num_copies - 1))
    )
    candidates_df = exploded_df.withColumn("sample_id", F.col("entry") % num_samples)
    sample_window = Window.partitionBy("sample_id").orderBy(
        uniform("surplus", seed, key, "sample_id"), key
    )
    ranked_df = candidates_df.withColumn("draw", F.row_number().over(sample_window))
    return ranked_df.filter(F.col("draw") <= size).drop("entry")


def _oversample_size(size: int) -> float:
    """Return the target candidate count: about eight standard deviations above ``size``, to avoid short samples."""
    return size + 8 * math.sqrt(size) + 32
