"""Top-N selection and row numbering without sorting a whole table or group in one task.

The ``place`` column holds the 1-based row number. The sort order must have no ties.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.joins import join_lookup
from contrail.session import checkpoint_aggregate, get_task_slots

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
POSITION_BITS = 33

# Maximum salt buckets per group for top-N selection. More buckets would only enlarge the final ranking stage.
MAX_SALT_BUCKETS = 256


def order_key(bounds: Mapping[str, Sequence[int | None]]) -> Column:
    """Build a composite key that sorts lexicographically by the given integer columns, nulls first.

    ``bounds`` maps each column to its minimum and maximum. A struct key forces aggregates such as ``max_by`` to use
    sort aggregation, so when the combined ranges fit in 64 bits the columns are packed into a long, which allows
    hash aggregation. Otherwise the key falls back to a struct.
    """
    range_sizes = {
        name: (high or 0) - (low or 0) + 2 for name, (low, high) in bounds.items()
    }
    if math.prod(range_sizes.values()) >= 2**63:
        return F.struct(*bounds)
    key = F.lit(0).cast("long")
    for name, (low, _) in bounds.items():
        key = key * range_sizes[name] + F.coalesce(
            F.col(name).cast("long") - (low or 0) + 1, F.lit(0)
        )
    return key


def top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows. Each task keeps only its local top rows, and only the final result is numbered."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column], limit: int, row_key: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group.

    Groups are salted with a hash of ``row_key`` and reduced to ``limit`` rows per salt bucket, so the final
    ranking processes at most ``limit * MAX_SALT_BUCKETS`` rows per group, regardless of skew.
    """

    def select_top_rows(candidates_df: DataFrame, *keys: str | Column) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates_df.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    salt = F.pmod(
        F.xxhash64(row_key), min(get_task_slots(df.sparkSession), MAX_SALT_BUCKETS)
    )
    return select_top_rows(select_top_rows(df, group_key, salt), group_key)


def newest(df: DataFrame, time_column: str, row_key: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows by ``time_column``, breaking ties by descending ``row_key``.

    A cutoff is first computed from per-second row counts, which read only the time column, so the scan of the
    remaining columns can skip older rows.
    """
    latest_counts_df = (
        _count_rows_per_second(df, time_column).orderBy(F.desc("second")).limit(limit)
    )
    candidates_df = df.filter(
        F.col(time_column) >= _compute_time_cutoffs(latest_counts_df, limit).scalar()
    )
    return top_n(candidates_df, [F.desc(time_column), F.desc(row_key)], limit)


def latest_n_per_group(
    df: DataFrame, group_key: str, time_column: str, row_key: str, limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows per non-null group, shuffling only rows at or after the group's time cutoff."""
    cutoffs_df = checkpoint_aggregate(
        _compute_time_cutoffs(
            _count_rows_per_second(df, time_column, group_key), limit, group_key
        )
    )
    candidates_df = (
        join_lookup(df, cutoffs_df, group_key)
        .filter(F.col(time_column) >= F.col("cutoff"))
        .select(df.columns)
    )
    return top_n_per_group(
        candidates_df, group_key, [F.desc(time_column), F.desc(row_key)], limit, row_key
    )


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global row number, computed from each row's index in its sorted partition plus that partition's offset.

    Spark picks range partition boundaries by sampling, so the sorted rows are checkpointed before being counted
    and read.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)
    sorted_df = df.orderBy(*order_by).withColumns(
        {"range": F.spark_partition_id(), "position": row_index}
    )
    checkpointed_df = checkpoint_aggregate(sorted_df)
    # There is only one row per partition, so the unpartitioned window and the broadcast are safe.
    sizes_df = checkpointed_df.groupBy("range").count()
    offsets_df = sizes_df.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("start"),
    )
    numbered_df = checkpointed_df.join(F.broadcast(offsets_df), "range").withColumn(
        "place", F.col("start") + F.col("position") + 1
    )
    return numbered_df.select(*df.columns, "place")


def with_global_row_number_small(
    df: DataFrame, order_by: Sequence[Column], max_rows: int = 1000
) -> DataFrame:
    """Add a global row number in one pass for inputs of at most ``max_rows`` rows.

    Larger inputs fall back to ``with_global_row_number``, at the cost of one extra pass.
    """
    top_df = top_n(df, order_by, max_rows + 1).withColumn(
        "place", F.col("place").cast("long")
    )
    arrow_table = top_df.toArrow()
    if len(arrow_table) > max_rows:
        return with_global_row_number(df, order_by)
    return df.sparkSession.createDataFrame(arrow_table, top_df.schema)


def _count_rows_per_second(df: DataFrame, time_column: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys, F.unix_seconds(time_column).alias("second")).count()


def _compute_time_cutoffs(counts_df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return each group's latest second with at least ``limit`` rows at or after it, or else its earliest second."""
    later_row_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(F.desc("second"))
    ) - F.col("count")
    latest_counts_df = counts_df.withColumn("later_rows", later_row_count).filter(
        F.col("later_rows") < limit
    )
    return latest_counts_df.groupBy(*keys).agg(
        F.timestamp_seconds(F.min("second")).alias("cutoff")
    )
