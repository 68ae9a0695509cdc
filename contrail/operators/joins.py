"""Joins for large tables with potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_aggregate, get_task_slots

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Row size in a join's hash table, excluding variable-length data: a fixed overhead plus one word per column.
ROW_OVERHEAD_BYTES = 32
COLUMN_BYTES = 8


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a DataFrame with a flat schema to check whether it is small enough to broadcast."""
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_size = sum(
        byte_lengths,
        F.lit(ROW_OVERHEAD_BYTES + COLUMN_BYTES * len(rows.columns)).cast("long"),
    )
    return (rows.agg(F.sum(row_size)).first()[0] or 0) <= max_bytes


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup``, which must be unique on ``key``, handling key skew.

    The lookup is broadcast if its measured size allows. Otherwise a salted shuffle join spreads each hot key's rows
    across all task slots and replicates its lookup row once per salt. Either way ``lookup`` is read twice, so
    checkpoint it first if it is expensive to compute. Hot keys are detected from ``key_counts``, which has a
    ``count`` per key, or from an extra pass over ``rows`` if it is not provided.
    """
    if fits_broadcast(lookup, max_broadcast_bytes):
        return rows.join(F.broadcast(lookup), key, "left")
    num_partitions = get_task_slots(rows.sparkSession)
    counts = (
        checkpoint_aggregate(rows.groupBy(key).count())
        if key_counts is None
        else key_counts
    )
    num_salts = F.when(
        F.xxhash64(key).isin(_find_hot_key_hashes(counts, key, num_partitions)),
        num_partitions,
    ).otherwise(1)
    salted_rows = rows.withColumn(
        "salt", F.pmod(deterministic_row_hash(rows), num_salts)
    )
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_lookup, [key, "salt"], "left").drop("salt")


def deterministic_row_hash(rows: DataFrame) -> Column:
    """Return a row hash for salting or partitioning.

    Double columns are excluded. A floating-point mean can differ in its last digit when a task is retried, which
    could send the row to another partition and cause it to be lost or duplicated.
    """
    return F.hash(*[name for name, dtype in rows.dtypes if dtype != "double"])


def absent_from(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in ``others``, using a null-safe anti join."""
    return _filter_by_key_presence(rows, others, key, "left_anti")


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to the keys of ``lookup`` without a shuffle. No-op if the keys are too large to broadcast."""
    keys = lookup.select(*key)
    return (
        _filter_by_key_presence(rows, F.broadcast(keys), key, "left_semi")
        if fits_broadcast(keys)
        else rows
    )


def _filter_by_key_presence(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = others.select([F.col(name).alias(f"known_{name}") for name in key])
    return rows.join(
        other_keys,
        [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in key],
        how,
    )


def _find_hot_key_hashes(counts: DataFrame, key: str, num_partitions: int) -> list[int]:
    """Return the hashes of keys with more rows than an average partition. There are fewer than ``num_partitions``."""
    threshold = counts.agg(F.sum("count") / num_partitions).scalar()
    return [
        key_hash
        for (key_hash,) in counts.filter(F.col("count") > threshold)
        .select(F.xxhash64(key))
        .collect()
    ]
