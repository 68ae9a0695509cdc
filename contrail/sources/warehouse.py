"""Catalog of all warehouse tables, stored under a single root directory."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail import schemas
from contrail.functions.times import ACTIVE_PERIOD, REFRESH_INTERVAL
from contrail.sources.tables import (
    SLICE_LENGTH,
    KeyedTable,
    IncrementalTable,
    TimePartitionedTable,
    Table,
)
from contrail.sources.totals import TumblingWindowTotals, SlidingWindowTotals

# Tables written by the ingest job.
LAYERS = ("raw", "staging", "rollup", "country", "hourly")

# Tables maintained by other jobs.
SIDE_TABLES = (
    "scored_rollup",
    "database_rejects",
    "landing",
    "live",
    "rejected",
    "aircraft",
    "flight_sessions",
    "hourly_counts",
    "country_slots",
    "active_periods",
    "speed_predictions",
    "anomaly_flags",
    "model_runs",
)


class Warehouse:
    """The tables under ``root``. Each table is created on first write and is written by a single job.

    ``slice_length`` is the time partition interval, and changing it requires a rebuild. Each batch lists the loads in
    the partitions it affects, so use short intervals for frequent batches and long ones for a few large loads.
    """

    def __init__(
        self, spark: SparkSession, root: str, slice_length: timedelta = SLICE_LENGTH
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.slice_length = slice_length
        self._report_tables: dict[str, Table] = {}

    @cached_property
    def raw(self) -> IncrementalTable:
        """Valid messages as JSON text."""
        return self._loads("raw", schemas.RAW, "received_at")

    @cached_property
    def staging(self) -> IncrementalTable:
        """Valid messages as typed, enriched rows."""
        return self._loads("staging", schemas.STAGING, "ingested_at")

    @cached_property
    def rollup(self) -> IncrementalTable:
        """Segments as ingested, without model scores."""
        return self._loads("rollup", schemas.ROLLUP, "last_updated")

    @cached_property
    def country(self) -> IncrementalTable:
        """Traffic per batch and country."""
        return self._loads("country", schemas.COUNTRY, "snapshot_time", regroup=True)

    @cached_property
    def hourly(self) -> TumblingWindowTotals:
        """Traffic totals with one row per event-time hour."""
        return self._totals("hourly", "bucket", means=schemas.TRAFFIC_MEANS)

    @cached_property
    def scored_rollup(self) -> TimePartitionedTable:
        """Scored rollup loads as of the last training run, stored separately so training can run during ingestion."""
        schema = schemas.struct(schemas.ROLLUP, **{schemas.LOAD_ID: schemas.LONG})
        return TimePartitionedTable(
            self.spark,
            f"{self.root}/scored_rollup",
            schema,
            "last_updated",
            self.slice_length,
        )

    @cached_property
    def database_rejects(self) -> IncrementalTable:
        """Messages rejected from any relational database layer, with the constraints they violate."""
        return self._loads("database_rejects", schemas.REJECTED, "received_at")

    @cached_property
    def database_hourly(self) -> TumblingWindowTotals:
        """Traffic per event-time hour for messages sent to a relational database."""
        return self._totals("database_hourly", "bucket", means=schemas.TRAFFIC_MEANS)

    @cached_property
    def landing(self) -> IncrementalTable:
        """An unmodified copy of every message, stored exactly once."""
        return self._loads("landing", schemas.MESSAGE, "received_at")

    @cached_property
    def live(self) -> IncrementalTable:
        """Observations received since the live tail job first started."""
        return self._loads("live", schemas.STAGING, "ingested_at")

    @cached_property
    def rejected(self) -> Table:
        """Messages that failed the latest validation run, with rejection reasons."""
        return Table(self.spark, f"{self.root}/rejected", schemas.REJECTED)

    @cached_property
    def aircraft(self) -> KeyedTable:
        """The current state of each aircraft."""
        return KeyedTable(
            self.spark, f"{self.root}/aircraft", schemas.AIRCRAFT, "icao24"
        )

    @cached_property
    def flight_sessions(self) -> Table:
        """Flights from the latest sessionization of each aircraft's full history."""
        return Table(self.spark, f"{self.root}/flight_sessions", schemas.FLIGHT_SESSION)

    @cached_property
    def hourly_counts(self) -> TumblingWindowTotals:
        """The same metrics as ``hourly``, maintained by a separate job."""
        return self._totals("hourly_counts", "bucket", means=schemas.TRAFFIC_MEANS)

    @cached_property
    def country_slots(self) -> TumblingWindowTotals:
        """Traffic totals with one row per arrival-time window and country, regardless of batch boundaries."""
        return self._totals(
            "country_slots",
            "snapshot_time",
            means=schemas.TRAFFIC_MEANS,
            labels=["origin_country"],
        )

    @cached_property
    def active_periods(self) -> TumblingWindowTotals:
        """Active aircraft counts and mean speed per sliding window."""
        return SlidingWindowTotals(
            self.spark,
            f"{self.root}/active_periods",
            period="period_start",
            means={"avg_speed_kmh": "avg_velocity_kmh"},
            count_name="active_flights",
            slice_length=self.slice_length,
            step=REFRESH_INTERVAL,
            length=ACTIVE_PERIOD,
        )

    @cached_property
    def speed_predictions(self) -> IncrementalTable:
        """The predicted speed of each observation."""
        return self._loads("speed_predictions", schemas.SPEED_PREDICTION, "ingested_at")

    @cached_property
    def anomaly_flags(self) -> IncrementalTable:
        """The anomaly score assigned to each segment on arrival."""
        return self._loads("anomaly_flags", schemas.ANOMALY_FLAG, "last_updated")

    @cached_property
    def model_runs(self) -> Table:
        """The model registry, listing every training run and whether it is active."""
        return Table(self.spark, f"{self.root}/model_runs", schemas.REGISTERED_RUN)

    def report_table(self, report: str, name: str) -> Table:
        """Return the named output table of a report."""
        path = f"{self.root}/reports/{report}/{name}"
        return self._report_tables.setdefault(path, Table(self.spark, path))

    def progress_folder(self, job: str) -> str:
        """Return a streaming job's checkpoint path. Checkpoints determine load IDs, so they live with the tables."""
        return f"{self.root}/progress/{job}"

    def table(self, name: str) -> Table | TumblingWindowTotals:
        """Look up a table listed in ``LAYERS`` or ``SIDE_TABLES``."""
        if name not in LAYERS + SIDE_TABLES:
            raise KeyError(f"The warehouse has no table named {name}.")
        return getattr(self, name)

    def read_tables(
        self, names: tuple[str, ...] = LAYERS + SIDE_TABLES
    ) -> dict[str, DataFrame]:
        """Read the given tables and return their DataFrames keyed by name."""
        return {name: self.table(name).read() for name in names}

    def _loads(
        self, name: str, schema: StructType, time_column: str, regroup: bool = False
    ) -> IncrementalTable:
        return IncrementalTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            time_column,
            self.slice_length,
            regroup,
        )

    def _totals(self, name: str, period: str, **kwargs) -> TumblingWindowTotals:
        return TumblingWindowTotals(
            self.spark,
            f"{self.root}/{name}",
            period,
            slice_length=self.slice_length,
            **kwargs,
        )
