"""Readers for captures: directories with one Parquet table per input type, recorded for replay and analysis."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail import schemas
from contrail.sources.files import stream_files

# Default reference time ("now") for queries on a capture.
CAPTURE_TIME = datetime(2025, 3, 10, 12, 20, tzinfo=UTC)


@dataclass(frozen=True)
class CapturedTable:
    """A table in a capture, stored as the file or directory ``<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, capture_dir: str) -> str:
        """Return the table's path under ``capture_dir``."""
        return f"{capture_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, capture_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(capture_dir))

    def stream(self, spark: SparkSession, capture_dir: str) -> DataFrame:
        """Stream the full table from the beginning."""
        return stream_files(spark, self.path(capture_dir), self.schema)


SNAPSHOTS = CapturedTable("feed_snapshots", schemas.SNAPSHOT)
MESSAGES = CapturedTable("flight_messages", schemas.MESSAGE)
OBSERVATIONS = CapturedTable("flight_observations", schemas.OBSERVATION)
SEGMENTS = CapturedTable("flight_segments", schemas.SEGMENT)
REQUESTS = CapturedTable("predict_requests", schemas.PREDICT_REQUEST)
MODEL_RUNS = CapturedTable("model_runs", schemas.MODEL_RUN)

CAPTURED_TABLES = (SNAPSHOTS, MESSAGES, OBSERVATIONS, SEGMENTS, REQUESTS, MODEL_RUNS)
