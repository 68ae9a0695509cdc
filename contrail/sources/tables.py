"""Parquet tables with atomic overwrites and idempotent appends.

A table is a directory of numbered versions. An overwrite writes the next version and then commits it, so readers
never see partial data, a failed job leaves the previous version current, and a job can read the table it overwrites.

    staging/v2/_COMPLETE                                       version 2 is committed
    staging/v2/_LOADED/17                                      load 17 is committed
    staging/v2/slice_end=1741611600/load_id=17/part-0.parquet  that load's rows in one time partition

A table supports one writer at a time. A long-running writer prunes only the old versions that it wrote itself;
versions from earlier runs are never deleted and are left to the storage retention policy.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.times import HOUR, window_end
from contrail.operators.filters import filter_since
from contrail.schemas import LOAD_ID, LONG, SLICE_END, struct
from contrail.session import create_literal_df
from contrail.sources.files import Folder

VERSION_NAME = re.compile(r"v(\d+)")
UPSERT_NAME = re.compile(r"_(\d+)")
MARK_NAME = re.compile(r"(-?\d+)")
SLICE_NAME = re.compile(rf"{SLICE_END}=(-?\d+)")
LOAD_NAME = re.compile(rf"{LOAD_ID}=(-?\d+)")

# Marker files that record a version's commit status, partition interval and committed loads.
COMPLETE_MARK = "_COMPLETE"
SLICE_MARK = "_SLICE_SECONDS_{:.0f}"
LOAD_MARKS = "_LOADED"
LOAD_MARK = LOAD_MARKS + "/{}"

# How many of its own versions a writer retains, so that in-flight reads of recent versions can finish.
KEPT_VERSIONS = 20

# A keyed table is compacted after this many upserts to drop superseded rows.
UPSERTS_PER_VERSION = 240

# A time partition of a CompactedTable is eligible for compaction above this many load directories.
LOADS_PER_SLICE = 20

# Maximum loads per micro-batch when a streaming reader is catching up.
LOADS_PER_BATCH = 240

# Default partition interval. With a batch every 15 seconds, each partition receives 240 loads.
SLICE_LENGTH = HOUR

# Load ID assigned to rows in a full rebuild. Appended load IDs start at 0.
REBUILT_LOAD = -1


class MissingTableError(LookupError):
    """Raised when a table with no declared schema is read before its first write."""


class PartitionIntervalError(ValueError):
    """Raised when a write uses a different partition interval from the existing table."""


class Table:
    """A table that is fully overwritten on each write. With a declared schema, it initially reads as empty."""

    partition_columns: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._own_versions: list[Folder] = []

    def location(self) -> str | None:
        """Return the path of the current version, or None if no version is committed."""
        version = self._current_version()
        return version and version.path

    def size_in_bytes(self) -> int:
        """Return the storage size of the current version."""
        version = self._current_version()
        return version.size_in_bytes() if version else 0

    def read(self) -> DataFrame:
        """Read the current version."""
        location = self.location()
        if location:
            return (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            ).parquet(location)
        if not self.schema:
            raise MissingTableError(f"Nothing is stored at {self._folder.path}.")
        return create_literal_df(self.spark, [], self.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return a DataFrame backed by the new version."""
        rows = self._conform(rows)
        version = self._next_version()
        self._write_whole(rows, version)
        self._put_in_force(version)
        _track_and_prune_dirs(self._own_versions, version)
        return self.spark.read.schema(rows.schema).parquet(version.path)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.schema.names).to(self.schema) if self.schema else rows

    def _write_whole(self, rows: DataFrame, version: Folder) -> None:
        rows.write.partitionBy(*self.partition_columns).parquet(version.path)

    def _put_in_force(self, version: Folder) -> None:
        version.touch(COMPLETE_MARK)

    def _current_version(self) -> Folder | None:
        newest_first = sorted(_numbers(self._folder, VERSION_NAME), reverse=True)
        versions = (self._folder.child(f"v{version_id}") for version_id in newest_first)
        return next(
            (version for version in versions if version.holds(COMPLETE_MARK)), None
        )

    def _next_version(self) -> Folder:
        return self._folder.child(
            f"v{max(_numbers(self._folder, VERSION_NAME), default=0) + 1}"
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``. Upserts write deltas, and reads keep the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = self._current_version()
        upsert_ids = _numbers(version, UPSERT_NAME) if version else []
        paths = [
            version.child(f"_{n}").path
            for n in upsert_ids
            if version.holds(f"_{n}/{COMPLETE_MARK}")
        ]
        if not paths:
            return super().read()
        df = self.spark.read.schema(struct(self.schema, upsert=LONG)).parquet(
            version.path, *paths
        )
        latest_row = F.max_by(
            F.struct(*self.schema.names), F.coalesce("upsert", F.lit(0))
        )
        return df.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        version = self._current_version()
        if not version:
            self.replace(updates_df)
            return
        upsert_id = max(_numbers(version, UPSERT_NAME), default=0) + 1
        upsert_dir = version.child(f"_{upsert_id}")
        self._conform(updates_df).withColumn(
            "upsert", F.lit(upsert_id).cast("long")
        ).write.parquet(upsert_dir.path)
        upsert_dir.touch(COMPLETE_MARK)
        if upsert_id >= UPSERTS_PER_VERSION:
            self.replace(self.read())


@dataclass(frozen=True)
class CommittedLoadStream:
    """A stream of load commit markers (``marks``) and a function that reads the rows for a batch of markers."""

    marks: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionCoverage:
    """The time partitions that a set of rows falls in, and a predicate for its exact time range."""

    slices: list[int]
    condition: Column


class TimePartitionedTable(Table):
    """A table partitioned by time interval. Each partition (slice) is identified by its end time in epoch seconds.

    With ``regroup``, rows are rebalanced by time partition before writing. This suits narrow aggregation output,
    where every task would otherwise write a small file to every partition.
    """

    partition_columns = (SLICE_END,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        slice_length: timedelta = SLICE_LENGTH,
        regroup: bool = False,
    ):
        super().__init__(
            spark, path, struct(schema, **dict.fromkeys(self.partition_columns, LONG))
        )
        self.time_column = time_column
        self.slice_length = slice_length
        self._regroup = regroup
        self._slice_mark = SLICE_MARK.format(slice_length.total_seconds())

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or those at or after ``since``. Older partitions are pruned before file listing."""
        version = self._current_version()
        existing_ends = _numbers(version, SLICE_NAME) if version else []
        selected_ends = [
            end for end in existing_ends if since is None or end > since.timestamp()
        ]
        return filter_since(
            self._scan(version, self._slice_folders(version, selected_ends)),
            self.time_column,
            since,
        )

    def read_slices(self, partition_ends: Iterable[int]) -> DataFrame:
        """Read the time partitions that end at the given epoch seconds."""
        version = self._current_version()
        existing_ends = [
            end
            for end in partition_ends
            if version and version.holds(_partition_dir(end))
        ]
        return self._scan(version, self._slice_folders(version, existing_ends))

    def coverage(self, rows: DataFrame) -> PartitionCoverage:
        """Compute the time partitions and time range covered by ``rows``."""
        time_col = F.col(self.time_column)
        micros = F.unix_micros(time_col)
        partition_ends, *bounds = rows.agg(
            F.collect_set(self._slice_end()), F.min(micros), F.max(micros)
        ).first()
        min_time, max_time = (
            F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
        )
        return PartitionCoverage(partition_ends, time_col.between(min_time, max_time))

    def read_covered(self, coverage: PartitionCoverage) -> DataFrame:
        """Read the rows within the partitions and time range of ``coverage``."""
        return self.read_slices(coverage.slices).filter(coverage.condition)

    def _slice_folders(
        self, version: Folder | None, partition_ends: list[int]
    ) -> list[str]:
        """Return the data directories of the given existing partitions, relative to ``version``."""
        return [_partition_dir(end) for end in partition_ends]

    def _scan(self, version: Folder | None, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", version.path)
        return reader.parquet(*[version.child(name).path for name in partition_dirs])

    def _put_in_force(self, version: Folder) -> None:
        version.touch(self._slice_mark)
        super()._put_in_force(version)

    def _slice_end(self) -> Column:
        return F.unix_seconds(window_end(F.col(self.time_column), self.slice_length))

    def _conform(self, rows: DataFrame) -> DataFrame:
        conformed_df = super()._conform(rows.withColumn(SLICE_END, self._slice_end()))
        return (
            conformed_df.hint("rebalance", SLICE_END) if self._regroup else conformed_df
        )


class IncrementalTable(TimePartitionedTable):
    """A table built from incremental loads with increasing IDs, such as streaming micro-batches."""

    partition_columns = (SLICE_END, LOAD_ID)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read committed loads, optionally keeping only rows at or after ``since``."""
        version = self._current_version()
        # List commit markers before data files, so a load that commits in between is excluded entirely.
        committed_ids = (
            _numbers(version.child(LOAD_MARKS), MARK_NAME) if version else []
        )
        return (
            super()
            .read(since)
            .filter(F.col(LOAD_ID) <= max(committed_ids, default=REBUILT_LOAD))
        )

    def holds(self, load_id: int) -> bool:
        """Return whether the load is committed."""
        version = self._current_version()
        return version is not None and version.holds(LOAD_MARK.format(load_id))

    def read_load(self, load_id: int, partition_ends: Iterable[int]) -> DataFrame:
        """Read one load from the given time partitions without listing the files of other loads."""
        version = self._current_version()
        load_dirs = [_load_dir(end, load_id) for end in partition_ends]
        return self._scan(
            version, [name for name in load_dirs if version and version.holds(name)]
        )

    def append(self, rows: DataFrame, load_id: int) -> None:
        """Append a load unless it is already committed, overwriting partial output from a failed attempt."""
        if not self.holds(load_id):
            self.write_partitions(rows.withColumn(LOAD_ID, F.lit(load_id)))
            _write_commit_marker(self._open(), load_id)

    def write_partitions(self, rows: DataFrame) -> None:
        """Write ``rows`` using dynamic partition overwrite, without committing the load."""
        writer = self._conform(rows).write.partitionBy(*self.partition_columns)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._open().path, mode="overwrite"
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` as a single load, ``REBUILT_LOAD``, and return the stored rows."""
        return super().replace(rows.withColumn(LOAD_ID, F.lit(REBUILT_LOAD)))

    def stream(self) -> CommittedLoadStream:
        """Stream the current version from its first load. Each load is emitted once, after it commits."""
        version = self._open()
        marker_dir = version.child(LOAD_MARKS)
        marker_dir.create()
        markers_df = self.spark.readStream.option(
            "maxFilesPerTrigger", LOADS_PER_BATCH
        ).text(marker_dir.path)
        return CommittedLoadStream(markers_df, partial(self._read_marked, version))

    def _read_marked(self, version: Folder, markers_df: DataFrame) -> DataFrame:
        load_ids = ",".join(marker.value for marker in markers_df.collect())
        return self._scan(
            version, version.matching(f"{SLICE_END}=*/{LOAD_ID}={{{load_ids}}}")
        )

    def _write_whole(self, rows: DataFrame, version: Folder) -> None:
        super()._write_whole(rows, version)
        _write_commit_marker(version, REBUILT_LOAD)

    def _open(self) -> Folder:
        """Return the version to append to, creating an empty one if none exists."""
        version = self._current_version()
        if not version:
            version = self._next_version()
            self._put_in_force(version)
        elif not version.holds(self._slice_mark):
            raise PartitionIntervalError(
                f"The slices of {version.path} are not {self.slice_length} long."
            )
        return version


class PartitionOverwriteTable(IncrementalTable):
    """A table where each load replaces the time partitions it writes to. Load IDs must arrive in ascending order.

    Reads use each partition's latest committed load, so updates do not delete files that a reader is still using.
    """

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._own_revisions: dict[int, list[Folder]] = defaultdict(list)

    def revise(
        self, partition_ends: Iterable[int], rows: DataFrame, load_id: int
    ) -> None:
        """Overwrite the given time partitions with ``rows``, unless the load is already committed.

        ``partition_ends`` must match the partitions that ``rows`` fall in.
        """
        if not self.holds(load_id):
            self.append(rows, load_id)
            version = self._open()
            for end in partition_ends:
                _track_and_prune_dirs(
                    self._own_revisions[end], version.child(_load_dir(end, load_id))
                )

    def _slice_folders(
        self, version: Folder | None, partition_ends: list[int]
    ) -> list[str]:
        active_dirs = []
        for end in partition_ends:
            for load_id in reversed(_list_load_ids(version, end)):
                if version.holds(LOAD_MARK.format(load_id)):
                    active_dirs.append(_load_dir(end, load_id))
                    break
        return active_dirs


class CompactedTable(IncrementalTable):
    """A table that compacts loads to limit the file count per time partition. Only its writer may read it.

    A partition's loads with IDs below n are compacted into load ``REBUILT_LOAD - n``, which supersedes them.
    """

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._own_merges: dict[int, Folder] = {}

    def compact(self, ends: list[int], before: int) -> None:
        """Compact loads with IDs below ``before`` in whichever of the given partitions has the most active loads.

        At most one partition is compacted per call to keep batch durations even.
        """
        version = self._current_version()
        compacted_id = REBUILT_LOAD - before
        if not version or not ends or self.holds(compacted_id):
            return
        load_count, end = max(
            (len(_get_active_loads(version, _list_load_ids(version, end))), end)
            for end in ends
        )
        if load_count > LOADS_PER_SLICE:
            self.append(
                self.read_slices([end])
                .filter(F.col(LOAD_ID) < before)
                .hint("rebalance", SLICE_END),
                compacted_id,
            )
            if end in self._own_merges:
                self._own_merges[end].remove()
            self._own_merges[end] = version.child(_load_dir(end, compacted_id))

    def _slice_folders(
        self, version: Folder | None, partition_ends: list[int]
    ) -> list[str]:
        active_dirs = []
        for end in partition_ends:
            load_ids = _list_load_ids(version, end)
            active_ids = _get_active_loads(version, load_ids)
            active_dirs += (
                [_partition_dir(end)]
                if active_ids == load_ids
                else [_load_dir(end, n) for n in active_ids]
            )
        return active_dirs


def _list_load_ids(version: Folder, end: int) -> list[int]:
    """List a time partition's load IDs in ascending order, including uncommitted loads."""
    return sorted(_numbers(version.child(_partition_dir(end)), LOAD_NAME))


def _get_active_loads(version: Folder, load_ids: list[int]) -> list[int]:
    """Return the latest committed compaction and all subsequent loads from a partition's ascending ``load_ids``."""
    compacted_ids = (
        n for n in load_ids if n < REBUILT_LOAD and version.holds(LOAD_MARK.format(n))
    )
    compacted_id = next(compacted_ids, REBUILT_LOAD)
    return [
        n for n in load_ids if n == compacted_id or n >= REBUILT_LOAD - compacted_id
    ]


def _partition_dir(end: int) -> str:
    return f"{SLICE_END}={end}"


def _load_dir(end: int, load_id: int) -> str:
    return f"{_partition_dir(end)}/{LOAD_ID}={load_id}"


def _write_commit_marker(version: Folder, load_id: int) -> None:
    version.child(LOAD_MARKS).publish(str(load_id), str(load_id))


def _track_and_prune_dirs(tracked_dirs: list[Folder], new_dir: Folder) -> None:
    """Track a directory created by this writer, and delete the oldest if the count exceeds ``KEPT_VERSIONS``."""
    tracked_dirs.append(new_dir)
    if len(tracked_dirs) > KEPT_VERSIONS:
        tracked_dirs.pop(0).remove()


def _numbers(folder: Folder, pattern: re.Pattern) -> list[int]:
    """Extract the integer from each entry name in ``folder`` that matches ``pattern``."""
    return [int(match[1]) for match in map(pattern.fullmatch, folder.names()) if match]
