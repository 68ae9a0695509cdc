"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures (Zhang et al., 2013).

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment that differs in at
most one bit. Each segment value is indexed by its single-bit wildcard variants. An equi-join on the variants finds
values within one bit of each other, and their fingerprints are then verified as candidates.

Exact duplicates are removed before the join, which runs on segment values rather than fingerprints. Skewed values are
split into blocks that are verified in separate tasks, and each task emits only a spanning forest of its edges, so no
group is expanded into all of its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from contrail.llm.arrays import mix64, group_indices, concat_ranges, slices_by_size
from contrail.llm.batches import apply_text_udf, broadcast_model
from contrail.llm.components import (
    connected_components,
    local_roots,
    local_stars,
    salted_left_join,
    graph_partition_count,
)
from contrail.llm.words import split_words, utf8_bytes
from contrail.operators.joins import join_lookup
from contrail.session import checkpoint_aggregate

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Fingerprints that share a segment value are verified in blocks of about BLOCK_SIZE. If the corpus is large enough for
# random collisions to fill a block, the size scales up to LARGEST_BLOCK. This affects performance, not connectivity.
BLOCK_SIZE = 512
LARGEST_BLOCK = 1 << 16

_PAIRS_AT_ONCE = 1 << 18
_EDGES_HELD = 1 << 19


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id``.

    ``component_id`` is the minimum ``doc_id`` in the connected component formed by linking fingerprints within Hamming
    distance ``max_distance``. Empty and null texts have fingerprint 0 and are linked like any other. Duplicate rows
    produce duplicate results. Rows with a null id are included, but ``component_id`` is only null if every id in the
    component is null. Empty input returns no rows, and other columns are ignored.
    """
    simhash_df = checkpoint_aggregate(
        docs.select("doc_id", _fingerprint(docs, shingle_words))
    )
    return _with_components(simhash_df, max_distance, block_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row with the minimum id from each ``near_duplicates`` component."""
    # The text hash distinguishes rows that share an id.
    row_key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    simhash_df = checkpoint_aggregate(
        docs.select(
            "doc_id", row_key.alias("identity"), _fingerprint(docs, shingle_words)
        )
    )
    components_df = _with_components(simhash_df, max_distance, BLOCK_SIZE)
    min_id_df = components_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_keys_df = min_id_df.groupBy("root").agg(
        F.min("identity").alias("identity")
    )
    keyed_df = docs.select(
        row_key.alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return keyed_df.join(canonical_keys_df.hint("merge"), "identity").select("row.*")


def fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Array:
    """Compute each text's SimHash: a bit is set if it is set in the XXH64 of more than half of the word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    data, offsets = utf8_bytes(pc.binary_join_element_wise(words.values, "", " "))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_indices = group_indices(counts)
    buffer = data.tobytes()
    spans = zip(
        offsets[starts].tolist(),
        (offsets[starts + widths[text_indices]] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:stop], HASH_SEED) for start, stop in spans], "<u8"
    )
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
        ).view("<i8")
    )


def near_duplicate_edges(
    simhash_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges from ``high`` to ``low`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    segments = max_distance // 2 + 1
    block_size = max(block_size, estimate_block_size(simhash_df.count(), segments))
    segments_df = simhash_df.select(
        "fingerprint", F.explode(_segment_values(segments)).alias("value")
    )
    stats_df = segments_df.groupBy("value").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks"),
        F.bit_and("fingerprint").alias("set_in_all"),
        F.bit_or("fingerprint").alias("set_in_any"),
    )
    stats_df = checkpoint_aggregate(
        stats_df.coalesce(graph_partition_count(simhash_df))
    )
    joined_df = join_lookup(
        segments_df,
        stats_df.filter(F.col("blocks") > 1).select("value", "blocks"),
        "value",
    )
    block_id = (
        F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
        .cast("int")
        .alias("block")
    )
    blocks_df = joined_df.groupBy("value", block_id).agg(
        F.collect_list("fingerprint").alias("prints")
    )
    pairs_df = _block_pairs(stats_df, _segment_width(segments), max_distance)
    for side in ("left", "right"):
        pairs_df = pairs_df.join(
            blocks_df.toDF(f"{side}_value", f"{side}_block", side),
            [f"{side}_value", f"{side}_block"],
        )
    return pairs_df.select("left", "right").mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "high long, low long"
    )


def estimate_block_size(count: int, segments: int) -> int:
    """Estimate a block size that fits a segment value's random collisions among ``count`` unrelated fingerprints.

    A block is shuffled once per block it is paired with, so splitting every value would make the shuffle quadratic.
    """
    return min(2 * count >> BITS // segments, LARGEST_BLOCK)


def _fingerprint(docs: DataFrame, shingle_words: int) -> Column:
    return apply_text_udf(
        fingerprints, broadcast_model(docs.sparkSession, shingle_words), "long"
    ).alias("fingerprint")


def _with_components(
    simhash_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Add the minimum fingerprint of each row's component as ``root``, and its minimum id as ``component_id``."""
    num_partitions = graph_partition_count(simhash_df)
    distinct_df = checkpoint_aggregate(
        simhash_df.select("fingerprint").distinct().coalesce(num_partitions)
    )
    roots_df = connected_components(
        near_duplicate_edges(distinct_df, max_distance, block_size), num_partitions
    ).toDF("fingerprint", "root")
    joined_df = salted_left_join(simhash_df, roots_df, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    joined_df = checkpoint_aggregate(joined_df.coalesce(num_partitions))
    return salted_left_join(
        joined_df,
        joined_df.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "root",
    )


def _segment_width(segments: int) -> int:
    return -(-BITS // segments)


def _segment_values(segments: int) -> Column:
    """Split the fingerprint into an array of segment values, each tagged with its segment index in the high bits."""

    def extract_segment(index: int) -> Column:
        start = BITS * index // segments
        stop = BITS * (index + 1) // segments
        bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", BITS - stop), BITS - stop + start
        )
        return bits + F.lit(index << _segment_width(segments))

    return F.array(*map(extract_segment, range(segments)))


def _block_pairs(stats_df: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Return the unique candidate pairs of blocks whose segment values are equal or differ by one bit."""
    wildcard = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position"))
    variants_df = stats_df.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    )
    variants_df = variants_df.withColumn(
        "variant", F.col("value").bitwiseAND(F.bitwise_not(wildcard))
    )
    is_clear = F.col("variant") == F.col("value")
    matched_df = (
        variants_df.filter(is_clear)
        .alias("l")
        .join(variants_df.filter(~is_clear).alias("r"), ["position", "variant"])
    )

    def count_exclusive_bits(side: str, other: str) -> Column:
        return F.bit_count(
            F.col(f"{side}.set_in_all").bitwiseAND(F.bitwise_not(f"{other}.set_in_any"))
        )

    # Prune on a Hamming distance lower bound: the bits that differ in every fingerprint pair across the two values.
    candidates_df = matched_df.filter(
        count_exclusive_bits("l", "r") + count_exclusive_bits("r", "l") <= max_distance
    )
    self_pairs_df = stats_df.filter(F.col("set_in_all") != F.col("set_in_any")).select(
        "value", "blocks", "value", "blocks"
    )
    pairs_df = candidates_df.select("l.value", "l.blocks", "r.value", "r.blocks").union(
        self_pairs_df
    )
    pairs_df = pairs_df.toDF("left_value", "left_blocks", "right_value", "right_blocks")
    exploded_df = pairs_df.withColumn(
        "left_block", F.explode(F.sequence(F.lit(0), F.col("left_blocks") - 1))
    )
    first_right_block = F.when(
        F.col("left_value") == F.col("right_value"), F.col("left_block")
    ).otherwise(0)
    right_blocks = F.sequence(first_right_block, F.col("right_blocks") - 1)
    return exploded_df.repartition("left_value", "left_block").withColumn(
        "right_block", F.explode(right_blocks)
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the fingerprint pairs within ``max_distance`` across each row's two blocks."""
    edge_buffer, buffered_count = [], 0
    for batch in batches:
        left_sizes, right_sizes = (
            pc.list_value_length(side).to_numpy().astype(np.int64)
            for side in batch.columns
        )
        for chunk in slices_by_size(left_sizes * right_sizes, _PAIRS_AT_ONCE):
            edge_buffer.append(_close_pairs(*batch[chunk].columns, max_distance))
            buffered_count += edge_buffer[-1].shape[1] + 1
            if buffered_count > _EDGES_HELD:
                yield pa.record_batch(
                    list(local_stars(np.hstack(edge_buffer))), ["high", "low"]
                )
                edge_buffer, buffered_count = [], 0
    if edge_buffer:
        yield pa.record_batch(
            list(local_stars(np.hstack(edge_buffer))), ["high", "low"]
        )


def _close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Return edges that connect all fingerprints within ``max_distance`` across each row's two blocks.

    By the pigeonhole principle, such fingerprints match on at least one of ``max_distance + 1`` disjoint bands of
    bits, so only pairs with a matching band are compared.
    """
    simhashes = np.concatenate(
        [side.flatten().to_numpy() for side in (left, right)]
    ).view(np.uint64)
    row_indices = [
        group_indices(pc.list_value_length(side).to_numpy()) for side in (left, right)
    ]
    row_keys = mix64(np.concatenate(row_indices).astype(np.uint64))
    num_left = len(row_indices[0])
    roots = np.arange(len(simhashes))
    for band in range(max_distance + 1):
        keys = row_keys ^ (
            simhashes
            & np.uint64(sum(1 << bit for bit in range(band, BITS, max_distance + 1)))
        )
        order = num_left + np.argsort(keys[num_left:])
        starts, stops = (
            np.searchsorted(keys[order], keys[:num_left], side)
            for side in ("left", "right")
        )
        counts = stops - starts
        for chunk in slices_by_size(counts, _PAIRS_AT_ONCE):
            src = chunk.start + group_indices(counts[chunk])
            dst = order[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count(simhashes[src] ^ simhashes[dst]) <= max_distance
            roots = local_roots(
                roots[src[is_match]], roots[dst[is_match]], len(simhashes)
            )[roots]
    return np.stack([simhashes, simhashes[roots]])[
        :, simhashes != simhashes[roots]
    ].view(np.int64)
