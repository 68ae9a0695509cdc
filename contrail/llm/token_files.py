"""Store a tokenized corpus in grammar-compressed files that support random access without full decompression.

The directory contains two Parquet tables. ``shards`` has one row per run of consecutive documents, with their ids,
lengths and token grammar; its files are the ordered parts of the corpus. ``parts`` holds each part's global token
offset. It is written last, so a directory without it is an incomplete write.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from contrail.llm.arrays import group_offsets
from contrail.llm.batches import broadcast_model, text_slices, select_text_and_id
from contrail.llm.grammar import Grammar, compress
from contrail.llm.tokens import TOKEN_DTYPE, Encoder
from contrail.operators.joins import join_lookup
from contrail.operators.sampling import sample

SHARD_TEXT_BYTES = 2 << 20

# Size limits for the id sample used to pick partition boundaries. The sample only affects partition balance.
_SAMPLE_IDS_PER_PARTITION = 100
_MAX_SAMPLE_IDS = 4_000_000

# Binary columns hold little-endian unsigned integers: ``symbol_bytes`` wide in rules and sequence, otherwise 4 bytes.
SHARD_SCHEMA = pa.schema(
    {
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        "terminals": pa.binary(),
        "rules": pa.binary(),
        "expansion_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
)

# Rows are large and already compressed. Small row groups let readers skip the shards they don't need.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    parts: int | None = None,
) -> None:
    """Tokenize ``docs`` and write the token ids to a new directory at ``path``, in ascending ``doc_id`` order.

    Writes at most ``parts`` shard files, defaulting to the number of partitions in ``docs``.

    Each row is one document; rows are not deduplicated. Null ids sort first, and ties are broken by text. An empty
    or null text produces only the end-of-document token, and a text longer than ``shard_text_bytes`` gets its own
    shard. Empty input produces files with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_model(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for texts, doc_ids in text_slices(batches, shard_text_bytes):
            token_ids, lengths = broadcast_encoder.value.encode(texts)
            yield _shard(start, doc_ids, lengths, compress(token_ids))
            start += len(token_ids)

    text_df = select_text_and_id(docs)
    sorted_df = _repartition_by_id_range(
        text_df, parts or docs.rdd.getNumPartitions()
    ).sortWithinPartitions("doc_id", "text")
    shards = sorted_df.mapInArrow(
        encode_partition, from_arrow_schema(SHARD_SCHEMA)
    ).withColumn("part", F.spark_partition_id())
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")
    # The unpartitioned window is safe because there is only one row per file.
    part_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    )
    part_start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents, optionally filtered to the inclusive ``doc_id_range``.

    Returns ``doc_id``, ``start`` (the global token offset) and ``token_ids`` (32-bit little-endian binary).
    """
    shards = _read_shards_with_offsets(spark, path)
    if doc_id_range is None:
        return _decode_shards(
            shards.withColumns({"skip": F.lit(0), "stop": F.col("n_tokens")})
        )
    first_id, last_id = doc_id_range

    def count_tokens_where(predicate: Callable[[Column], Column]) -> Column:
        token_counts = F.zip_with(
            "doc_ids",
            "doc_tokens",
            lambda doc_id, size: F.when(~predicate(doc_id), 0).otherwise(size),
        )
        return F.aggregate(
            token_counts, F.lit(0).cast("long"), lambda total, size: total + size
        )

    matching_shards = shards.where(
        (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
    )
    bounds = {
        "skip": count_tokens_where(lambda doc_id: doc_id < first_id),
        "stop": count_tokens_where(lambda doc_id: doc_id <= last_id),
    }
    return _decode_shards(matching_shards.withColumns(bounds))


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the global token range ``[start, stop)``, with one row per overlapping document, clipped to the range."""
    bounds = {
        "skip": F.greatest(start - F.col("start"), F.lit(0)),
        "stop": F.least(stop - F.col("start"), F.col("n_tokens")),
    }
    matching_shards = (
        _read_shards_with_offsets(spark, path)
        .withColumns(bounds)
        .where(F.col("skip") < F.col("stop"))
    )
    # Find the relevant files from the small metadata columns first, so the grammar scan can prune the rest.
    first_part, last_part = matching_shards.agg(F.min("part"), F.max("part")).first()
    return _decode_shards(
        matching_shards.where(
            F.col("part").between(F.lit(first_part), F.lit(last_part))
        )
    )


def _repartition_by_id_range(df: DataFrame, parts: int) -> DataFrame:
    """Range-partition by ``doc_id``, avoiding the extra text scan ``repartitionByRange`` needs to sample the ids.

    Falls back to ``repartitionByRange`` only on skew, when a single id (or null) has more than one partition's share
    of the rows. The hot key's rows are then partitioned by text, with ties broken by input partition.
    """
    id_counts = df.groupBy(F.col("doc_id").cast("double").alias("doc_id")).count()
    has_hot_id = (F.max("count") - 1) * parts > F.sum("count")
    is_skewed, distinct_count = id_counts.agg(has_hot_id, F.count("doc_id")).first()
    if is_skewed:
        with_split = df.withColumn("split", F.spark_partition_id())
        return with_split.repartitionByRange(parts, "doc_id", "text", "split").select(
            df.columns
        )
    sampled_ids = sample(
        id_counts.select("doc_id").dropna(),
        min(_SAMPLE_IDS_PER_PARTITION * parts, _MAX_SAMPLE_IDS),
        "doc_id",
        row_count=distinct_count,
    )
    sorted_ids = sampled_ids.toArrow()["doc_id"].sort().to_numpy()
    bounds = [
        bucket[0] for bucket in np.array_split(sorted_ids, max(parts, 1)) if len(bucket)
    ] or [0]
    # Null ids and ids below the sample minimum also go to the first partition.
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="position", outputCol="range"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn(
            "position", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
        )
    )
    partition_id = F.greatest(F.col("range").cast("int") - 1, F.lit(0))
    return bucketed_df.repartitionById(len(bounds), partition_id).select(df.columns)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        from_arrow_schema(SHARD_SCHEMA).add("part", "integer")
    ).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    shards = join_lookup(_read_shards(spark, path), parts, "part")
    return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _decode_shards(shards: DataFrame) -> DataFrame:
    """Decode each shard's tokens in ``[skip, stop)`` into one row per document."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _decode_documents(batch.slice(row_index, 1).to_pylist()[0])

    return shards.where(F.col("skip") < F.col("stop")).mapInArrow(
        decode_partition, from_arrow_schema(DOCUMENT_SCHEMA)
    )


def _shard(
    start: int, doc_ids: pa.Array, lengths: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    symbol_dtype = np.dtype(
        "<u2" if len(grammar.terminals) + len(grammar.rules) <= 1 << 16 else "<u4"
    )
    non_null_ids = doc_ids.drop_null().to_pylist()
    row = {
        "start_in_part": start,
        "n_tokens": lengths.sum(),
        "first_doc_id": min(non_null_ids, default=None),
        "last_doc_id": max(non_null_ids, default=None),
        "doc_ids": doc_ids.to_pylist(),
        "doc_tokens": lengths,
        "symbol_bytes": symbol_dtype.itemsize,
        "terminals": grammar.terminals.tobytes(),
        "rules": grammar.rules.astype(symbol_dtype).tobytes(),
        "expansion_lengths": grammar.expansion_lengths.astype("<u4").tobytes(),
        "sequence": grammar.sequence.astype(symbol_dtype).tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], SHARD_SCHEMA)


def _decode_documents(shard: dict) -> pa.RecordBatch:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    grammar = Grammar(
        np.frombuffer(shard["terminals"], TOKEN_DTYPE),
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["expansion_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )
    flat_ids = grammar.extract(shard["skip"], shard["stop"])
    bounds = group_offsets(shard["doc_tokens"]).clip(shard["skip"], shard["stop"])
    byte_offsets = ((bounds - shard["skip"]) * TOKEN_DTYPE.itemsize).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, flat_ids))],
    )
    columns = [
        pa.array(shard["doc_ids"], pa.int64()),
        pa.array(shard["start"] + bounds[:-1]),
        token_ids,
    ]
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    return pa.RecordBatch.from_arrays(columns, schema=DOCUMENT_SCHEMA)[
        non_empty_rows[0] : non_empty_rows[-1] + 1
    ]
