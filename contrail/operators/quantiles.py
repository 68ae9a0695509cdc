"""Exact quantiles without a global sort or moving a whole column into one task.

The value at a given rank is found by iterative histogram refinement. Each pass splits the search range into a few
thousand buckets and keeps the one containing the rank. Small ranges use one bucket per distinct value.
Each pass is one scan that shuffles only bucket counts; a trillion values take about three passes.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.schemas import DOUBLE, INT, LONG, struct
from contrail.session import create_literal_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

NUM_BUCKETS = 8_192

# Ranges with at most this many values use one bucket per distinct value. This bounds the sort size in a single task.
SMALL_RANGE_THRESHOLD = 200_000

RANGE_SCHEMA = struct(series=INT, size=LONG, low=DOUBLE, high=DOUBLE)
RANK_SEARCH_SCHEMA = struct(RANGE_SCHEMA, rank=LONG, offset=LONG)


class ColumnStats(NamedTuple):
    """Non-null count, minimum and maximum of ``column``."""

    column: str
    size: int
    low: float
    high: float


class RankSearch(NamedTuple):
    """Search state for one ``rank`` in a series: the target is at ``offset`` among ``size`` values in [low, high]."""

    series: int
    size: int
    low: float
    high: float
    rank: int
    offset: int


def to_double_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN with null."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> list[ColumnStats]:
    """Return the count, minimum and maximum of each column, ignoring nulls and NaNs."""
    values = {name: to_double_or_null(name) for name in columns}
    aggs = [
        F.struct(F.lit(name), F.count(value), F.min(value), F.max(value))
        for name, value in values.items()
    ]
    return [ColumnStats(*stats) for stats in df.agg(*aggs).first()]


def exact_quantiles(
    df: DataFrame,
    column_stats: Sequence[ColumnStats],
    probabilities: Sequence[float],
    small_range: int = SMALL_RANGE_THRESHOLD,
) -> dict[str, list[float]]:
    """Compute exact quantiles for each non-empty column, interpolating linearly at position p * (n - 1)."""
    column_stats = [stats for stats in column_stats if stats.size]
    value_array = F.array(
        [F.col(stats.column).cast("double") for stats in column_stats]
    )
    values_df = df.select(F.posexplode(value_array).alias("series", "value"))

    searches = [
        RankSearch(series, size, low, high, rank, offset=rank)
        for series, (_, size, low, high) in enumerate(column_stats)
        for rank in {
            round_fn(p * (size - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }
    ]
    while pending := [search for search in searches if search.low < search.high]:
        converged = [search for search in searches if search.low == search.high]
        searches = converged + _narrow_searches(values_df, pending, small_range)
    values_by_rank = {(search.series, search.rank): search.low for search in searches}

    def interpolate(series: int, position: float) -> float:
        lower = values_by_rank[series, math.floor(position)]
        upper = values_by_rank[series, math.ceil(position)]
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        stats.column: [interpolate(series, p * (stats.size - 1)) for p in probabilities]
        for series, stats in enumerate(column_stats)
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each non-empty column."""
    return {
        name: median
        for name, (median,) in exact_quantiles(
            df, compute_column_stats(df, columns), [0.5]
        ).items()
    }


def _narrow_searches(
    values_df: DataFrame, searches: list[RankSearch], small_range: int
) -> list[RankSearch]:
    """Narrow each search to the bucket containing its target rank, in one scan."""
    targets_df = create_literal_df(
        values_df.sparkSession, searches, RANK_SEARCH_SCHEMA
    ).select("series", "low", "rank", "offset")
    ranges_df = create_literal_df(
        values_df.sparkSession,
        {search[: len(RANGE_SCHEMA)] for search in searches},
        RANGE_SCHEMA,
    )
    preceding_count = F.sum("held").over(
        Window.partitionBy("series", "low").orderBy("bucket")
    ) - F.col("held")
    offset_in_bucket = F.col("offset") - F.col("before")
    narrowed_df = (
        values_df.join(F.broadcast(ranges_df), "series")
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy("series", "low", _bucket_index(small_range).alias("bucket"))
        .agg(
            F.count("*").alias("held"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn("before", preceding_count)
        .join(F.broadcast(targets_df), ["series", "low"])
        .filter(offset_in_bucket.between(0, F.col("held") - 1))
        .select("series", "held", "least", "greatest", "rank", offset_in_bucket)
    )
    return [RankSearch(*row) for row in narrowed_df.collect()]


def _bucket_index(small_range: int) -> Column:
    """Assign a value to a bucket. Range endpoints get their own buckets so the range shrinks regardless of skew."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    return (
        F.when(F.col("size") <= small_range, value)
        .when(value == low, -1.0)
        .when(value == high, NUM_BUCKETS + 1.0)
        .otherwise(
            F.nanvl(
                F.rint(F.try_divide(value - low, high - low) * NUM_BUCKETS), F.lit(0.0)
            )
        )
    )
