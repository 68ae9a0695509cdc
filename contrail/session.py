"""SparkSession setup and helpers for reusing results and running Spark actions concurrently."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Parquet has no statistics for Spark's default timestamp type, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch creates a checkpoint, which Spark would otherwise never clean up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE coalesce the partitions of small aggregates even when they are cached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "contrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All operators also work with externally created sessions."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large result as Parquet in the shared directory so that it survives executor loss."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_aggregate(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate to the shared directory, which is faster than writing a table."""
    spark = rows.sparkSession
    shared_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in the block finishes, instead of waiting for garbage collection.

    When every step materializes its result, peak shuffle disk usage is the largest shuffle rather than the sum of all.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. The optimizer knows its size, and it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_task_slots(spark: SparkSession) -> int:
    """Return how many tasks the cluster can run concurrently, which is also how many ways a hot key is split."""
    return spark.sparkContext.defaultParallelism


def repartition_for_parallelism(
    rows: DataFrame, max_tasks_per_split: int = 8
) -> DataFrame:
    """Repartition a scan before expensive work if its input splits would leave most task slots idle."""
    if rows.isStreaming:
        return rows
    splits = rows.rdd.getNumPartitions()
    slots = get_task_slots(rows.sparkSession)
    return (
        rows.repartition(min(slots, max_tasks_per_split * splits))
        if 0 < 2 * splits < slots
        else rows
    )


def coalesce_splits(rows: DataFrame, max_splits_per_task: int = 16) -> DataFrame:
    """Coalesce up to ``max_splits_per_task`` input splits into each task, without shuffling or idling task slots.

    In a sketch-based aggregation, every task emits partial sketches that a single task has to merge. Coalescing
    reduces their number while keeping the cost of retrying a failed task bounded.
    """
    return rows.coalesce(
        max(
            2 * get_task_slots(rows.sparkSession),
            math.ceil(rows.rdd.getNumPartitions() / max_splits_per_task),
        )
    )
