"""Readers for a corpus directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession

from contrail.session import get_task_slots
from contrail.sources.files import Folder

# Minimum on-disk bytes per partition when repartitioning a table too small to have an input split per task slot.
MIN_TASK_BYTES = 2 << 20
MIN_SPLIT_BYTES = 4 << 20


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = f"{corpus_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    size = Folder(spark, path).size_in_bytes()
    slots = get_task_slots(spark)
    num_partitions = min(slots, size // MIN_TASK_BYTES)
    return (
        docs.repartition(num_partitions, "doc_id")
        if num_partitions > 1 and size < slots * MIN_SPLIT_BYTES
        else docs
    )


def labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of the benchmark items that must be excluded from training data."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
