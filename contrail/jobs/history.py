"""Source tables for reports and models, backed by a warehouse, a database or a capture.

Each table is read in full or from the ``since`` timestamp onwards. A job reads a table once and derives all its
results from that DataFrame, so that they all reflect the same loads.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.jobs.adhoc import Readers
from contrail.operators import layers
from contrail.operators.filters import filter_since
from contrail.operators.messages import enrich
from contrail.schemas import LOAD_ID
from contrail.sources.capture import CAPTURED_TABLES, OBSERVATIONS, SEGMENTS
from contrail.sources.database import Database
from contrail.sources.warehouse import LAYERS, SIDE_TABLES, Warehouse


@dataclass(frozen=True)
class StoredHistory:
    """Reads the layer tables from the warehouse, or from ``database`` if one is given."""

    warehouse: Warehouse
    database: Database | None = None

    def observations(self, since: datetime | None = None) -> DataFrame:
        """Return the enriched observations."""
        return layers.with_observation_id(self._layer("staging", since))

    def segments(self, since: datetime | None = None) -> DataFrame:
        """Return the segments with scores from the latest training run. Segments loaded after it are unscored."""
        rollup_df = self._layer("rollup", since)
        if self.database or not self.warehouse.scored_rollup.location():
            return rollup_df
        # Segments with a null load ID were scored from a capture and do not belong to this warehouse.
        scored_df = self.warehouse.scored_rollup.read(since).filter(
            F.col(LOAD_ID).isNotNull()
        )
        (max_load_id,) = scored_df.agg(F.max(LOAD_ID)).first()
        return (
            rollup_df
            if max_load_id is None
            else scored_df.unionByName(rollup_df.filter(F.col(LOAD_ID) > max_load_id))
        )

    def countries(self, since: datetime | None = None) -> DataFrame:
        """Return traffic per batch and country."""
        return self._layer("country", since)

    def hours(self, since: datetime | None = None) -> DataFrame:
        """Return traffic per event hour."""
        return self._layer("hourly", since)

    def tables(self) -> Readers:
        """Return a reader for each table, keyed by name, for ad-hoc queries."""
        side_tables = {name: self.warehouse.table(name).read for name in SIDE_TABLES}
        return (
            side_tables
            | {name: partial(self._layer, name, None) for name in LAYERS}
            | {"rollup": self.segments}
        )

    def _layer(self, name: str, since: datetime | None) -> DataFrame:
        return (
            self.database.read(name, since)
            if self.database
            else self.warehouse.table(name).read(since)
        )


@dataclass(frozen=True)
class CapturedHistory:
    """Reads the tables of a capture. Captures have no country or hourly aggregates, so these are computed per batch."""

    database: ClassVar[None] = None

    spark: SparkSession
    capture: str

    def observations(self, since: datetime | None = None) -> DataFrame:
        """Return the enriched observations."""
        return enrich(
            filter_since(
                OBSERVATIONS.read(self.spark, self.capture), "ingested_at", since
            )
        )

    def segments(self, since: datetime | None = None) -> DataFrame:
        """Return the captured segments."""
        return filter_since(
            SEGMENTS.read(self.spark, self.capture), "last_updated", since
        )

    def countries(self, since: datetime | None = None) -> DataFrame:
        """Return traffic per batch and country."""
        return layers.build_country_snapshot(self.observations(since))

    def hours(self, since: datetime | None = None) -> DataFrame:
        """Return traffic per batch and event hour."""
        observations_df = self.observations()
        if since:
            # Implied by the hour filter below, but this predicate can be pushed down to the scan to skip older rows.
            observations_df = observations_df.filter(
                F.col("event_timestamp") >= int(since.timestamp())
            )
        return filter_since(
            layers.compute_hourly_batch_counts(observations_df), "bucket", since
        )

    def tables(self) -> Readers:
        """Return a reader for each table, keyed by name, for ad-hoc queries."""
        return {
            table.name: partial(table.read, self.spark, self.capture)
            for table in CAPTURED_TABLES
        }


History = StoredHistory | CapturedHistory
