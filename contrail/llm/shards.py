"""Per-text sums of n-gram score terms, looked up in a table that is too large to fit in one task's memory.

The table is sharded so that each n-gram is co-located with all of its suffixes in the table. A single request for the
longest n-gram ending at a token therefore resolves every n-gram ending there. N-grams are shuffled in bundles: each row
stores many n-grams as compressed, newline-delimited text in ``runs``, plus one array for each of their other columns.
This shuffles far less data than one row per n-gram.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from contrail.llm.arrays import (
    to_list_array,
    group_offsets,
    group_indices,
    concat_ranges,
    slices_by_size,
)
from contrail.llm.runs import (
    StringIndex,
    suffix_indices,
    sum_over_suffixes,
    drop_first_token,
)

# Limits on row size and task memory. They do not affect the sums.
NGRAMS_PER_SHARD = 250_000
NGRAMS_PER_BUNDLE = 1_000
REQUEST_BYTES_PER_GROUP = 24 << 20
LOOKUP_SLICE_BYTES = 1 << 20

_CODEC = "zstd"

TERMS = ("n_known", "log_counts", "lift")

# Schemas for the fields common to all bundles, for lookup table bundles, and for lookup results.
BUNDLE_FIELDS = {"shard": pa.int32(), "runs": pa.binary(), "n_bytes": pa.int32()}
TABLE_FIELDS = BUNDLE_FIELDS | dict.fromkeys(TERMS, pa.list_(pa.float64()))
SUM_FIELDS = {"slice": pa.int64(), "owner": pa.list_(pa.int32())} | dict.fromkeys(
    TERMS, pa.list_(pa.float64())
)


def bundle_ngrams(
    indices: np.ndarray, shards: np.ndarray, runs: pa.StringArray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack the n-grams at ``indices`` into single-shard bundles, preserving their order within each ``shard``.

    ``n_bytes`` is the uncompressed size of a bundle's n-grams.
    """
    order = indices[np.argsort(shards[indices], kind="stable")]
    sizes = np.bincount(shards[indices])
    starts = np.flatnonzero(
        concat_ranges(np.zeros_like(sizes), sizes) % NGRAMS_PER_BUNDLE == 0
    )
    lengths = np.diff(starts, append=len(order))
    lines = pc.binary_join(to_list_array(runs.take(order), lengths), "\n")
    return {
        "shard": pa.array(shards[order[starts]], pa.int32()),
        "runs": pa.array(
            [pa.compress(bundle.as_buffer(), _CODEC, asbytes=True) for bundle in lines],
            pa.binary(),
        ),
        "n_bytes": pc.binary_length(lines),
        **{
            name: to_list_array(pa.array(values[order]), lengths)
            for name, values in columns.items()
        },
    }


def lookup_term_sums(requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the ``slice`` of each bundle in ``requests``, with arrays of term sums per ``owner``.

    A requested n-gram contributes the terms of all its suffixes in ``lookup_df``, including itself. To handle skew, hot
    shards are replicated according to their measured request volume, and requests are salted across the replicas.
    """
    num_replicas = F.ceil(F.sum("n_bytes") / REQUEST_BYTES_PER_GROUP).alias("copies")
    fanout_df = F.broadcast(requests.groupBy("shard").agg(num_replicas))
    salted_df = requests.join(fanout_df, "shard").withColumn(
        "salt", F.pmod(F.xxhash64("slice", "owner"), "copies")
    )
    replicas_df = lookup_df.join(fanout_df, "shard").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    groups = (
        salted_df.drop("copies")
        .groupBy("shard", "salt")
        .cogroup(replicas_df.drop("copies").groupBy("shard", "salt"))
    )
    return groups.applyInArrow(
        _lookup_in_shard, from_arrow_schema(pa.schema(SUM_FIELDS))
    )


def _lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
    if not (len(requests) and len(shard)):
        return pa.schema(SUM_FIELDS).empty_table()
    ngrams = _unbundle_ngrams(shard)
    terms = np.array([pc.list_flatten(shard[name]).to_numpy() for name in TERMS])
    index = StringIndex(ngrams)
    totals = sum_over_suffixes(terms, suffix_indices(ngrams, index))
    chunks = slices_by_size(requests["n_bytes"].to_numpy(), LOOKUP_SLICE_BYTES)
    return pa.concat_tables(
        [_sum_request_terms(requests[chunk], index, totals) for chunk in chunks]
    )


def _sum_request_terms(
    requests: pa.Table, index: StringIndex, totals: np.ndarray
) -> pa.Table:
    sizes = pc.list_value_length(requests["owner"]).to_numpy()
    owners = pc.list_flatten(requests["owner"]).to_numpy()
    is_group_start = np.diff(owners, prepend=-1) != 0
    is_group_start[group_offsets(sizes)[:-1]] = True
    starts = np.flatnonzero(is_group_start)
    match_indices = _longest_suffixes(_unbundle_ngrams(requests), index)
    sums = [np.add.reduceat(total.take(match_indices), starts) for total in totals]
    lengths = np.bincount(group_indices(sizes)[starts])
    arrays = [
        to_list_array(pa.array(values), lengths) for values in (owners[starts], *sums)
    ]
    return pa.table([requests["slice"], *arrays], ["slice", "owner", *TERMS])


def _longest_suffixes(ngrams: pa.StringArray, index: StringIndex) -> np.ndarray:
    """Return each n-gram's position in ``index``, falling back to its longest matching suffix, or -1 if none match."""
    indices = index.places(ngrams)
    missing = np.flatnonzero(indices < 0)
    suffixes, multi_token_indices = drop_first_token(ngrams.take(missing))
    if len(suffixes):
        indices[missing[multi_token_indices]] = _longest_suffixes(suffixes, index)
    return indices


def _unbundle_ngrams(bundles: pa.Table) -> pa.StringArray:
    compressed = zip(bundles["runs"].to_pylist(), bundles["n_bytes"].to_pylist())
    lines = pa.array(
        [
            pa.decompress(payload, size, _CODEC, asbytes=True)
            for payload, size in compressed
        ],
        pa.string(),
    )
    return pc.split_pattern(lines, "\n").flatten()
