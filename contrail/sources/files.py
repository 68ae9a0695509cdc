"""File and directory utilities for any filesystem the Spark session is configured to use."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail.session import new_work_dir, get_task_slots

Store = Callable[[DataFrame], DataFrame]

# Micro-batch size limit, in bytes per task slot, when processing a backlog of files.
BATCH_BYTES_PER_SLOT = 128 * 1024 * 1024


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Stream a Parquet file, or a directory that may keep receiving new ones, oldest file first.

    With ``skip_missing``, files deleted before they are read do not fail the stream.
    """
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", skip_missing)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_SLOT * get_task_slots(spark)
        )
    if path.endswith(".parquet"):
        # Spark streams directories and globs but not single files, so use a glob that matches only this path.
        path = f"{path.removesuffix('.parquet')}[.]parquet"
    return reader.parquet(path)


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str, fs: JavaObject | None = None):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._storage = fs or self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``."""
        return Folder(self._spark, f"{self.path}/{name}", self._storage)

    def names(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self._storage.exists(self._location):
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths(self._storage.listStatus(self._location))
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        matches = self._paths(self._storage.globStatus(self.child(pattern)._location))
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
        ]

    def holds(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._storage.exists(self.child(name)._location)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._storage.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create the empty file ``name`` and any missing parent directories."""
        self._storage.create(self.child(name)._location, False).close()

    def publish(self, name: str, text: str) -> None:
        """Write ``text`` to a temporary file and rename it to ``name`` so that readers never see a partial write."""
        temp_path = self.child(f".{name}.draft")._location
        with closing(self._storage.create(temp_path, True)) as output:
            output.writeBytes(text)
        if not self._storage.rename(temp_path, self.child(name)._location):
            raise OSError(f"{self.path}/{name} could not be created.")

    def size_in_bytes(self) -> int:
        """Return the total size of the directory in bytes, including subdirectories."""
        return self._storage.getContentSummary(self._location).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._storage.delete(self._location, True)

    def _paths(self, statuses: JavaObject) -> list[str]:
        """Fetch a listing's paths from the JVM in bulk to avoid several Py4J calls per entry."""
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )


@contextmanager
def interim_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` that writes to a temporary directory, which is deleted on exit."""
    temp_dir = Folder(spark, new_work_dir(spark, label))

    def materialize_temp(df: DataFrame) -> DataFrame:
        path = f"{temp_dir.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_temp
    finally:
        temp_dir.remove()
