"""JDBC storage for the five layers and the model registry in an external relational database.

Spark's JDBC writer commits per task, so a failure or task retry could leave a load partial or duplicated.
Tasks therefore write to intermediate ``*_incoming`` tables, and a single transaction validates their row counts,
copies the rows into the layers and records the load. Loads are idempotent and atomic across all five layers.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from contrail import schemas
from contrail.operators.filters import filter_since
from contrail.operators.joins import deterministic_row_hash
from contrail.operators.messages import MAX_LENGTHS
from contrail.session import (
    cached,
    checkpoint_aggregate,
    create_literal_df,
    new_work_dir,
    run_concurrently,
)

log = logging.getLogger(__name__)

URL_SETTING = "spark.contrail.database.url"

# Maximum length of each VARCHAR column.
COLUMN_LENGTHS = {
    **MAX_LENGTHS,
    "altitude_level": 32,
    "flight_region": 64,
    "kafka_topic": 128,
}
REGISTRY_LENGTHS = {
    "model_name": 128,
    "model_type": 64,
    "version": 32,
    "metric_name": 64,
}

# Incoming strings are cast to this type on insert. It is wider than every target column to avoid silent truncation.
DEFAULT_VARCHAR_TYPE = "VARCHAR(4000)"


@dataclass(frozen=True)
class LayerSpec:
    """A layer's schema and constraints. Reads are partitioned on its time column, which is always NOT NULL."""

    schema: StructType
    time_column: str
    required: tuple[str, ...]
    has_unique_time: bool = False
    lengths: Mapping[str, int] = field(default_factory=COLUMN_LENGTHS.copy)

    def accepts(self, columns: Iterable[str]) -> Column:
        """Build a predicate for the NOT NULL and length constraints on ``columns``, ignoring any not in the layer."""
        layer_columns = [name for name in columns if name in self.schema.names]
        not_null_checks = [
            F.col(name).isNotNull()
            for name in layer_columns
            if name in (self.time_column, *self.required)
        ]
        length_checks = [
            F.coalesce(F.length(name), F.lit(0)) <= self.lengths[name]
            for name in layer_columns
            if name in self.lengths
        ]
        return reduce(and_, not_null_checks + length_checks, F.lit(True))

    def selection(self) -> str:
        """Return the SELECT list for reading the layer's columns from an incoming table."""
        names = self.schema.names
        return ", ".join(
            (
                f'CAST("{name}" AS {DEFAULT_VARCHAR_TYPE})'
                if name in self.lengths
                else f'"{name}"'
            )
            for name in names
        )


LAYERS = {
    "raw": LayerSpec(schemas.RAW, "received_at", ("event_id", "payload")),
    "staging": LayerSpec(schemas.STAGING, "ingested_at", ("icao24", "is_valid")),
    "rollup": LayerSpec(schemas.ROLLUP, "last_updated", ("icao24",)),
    "country": LayerSpec(
        schemas.COUNTRY, "snapshot_time", ("origin_country", "flight_count")
    ),
    "hourly": LayerSpec(
        schemas.HOURLY, "bucket", ("flight_count",), has_unique_time=True
    ),
}

REGISTRY = LayerSpec(
    schemas.REGISTERED_RUN,
    "trained_at",
    ("run_id", "model_name", "is_active"),
    lengths=REGISTRY_LENGTHS,
)


class IncompleteLoadError(RuntimeError):
    """Raised when an incoming table has an unexpected row count. Nothing was published; retry the load."""


@dataclass(frozen=True)
class Database:
    """Tables named ``<prefix>_<layer>`` at a JDBC ``url``. The JDBC driver must be on Spark's classpath.

    ``properties``, such as user and password, apply to every connection. ``connections`` is the limit per layer.
    """

    spark: SparkSession
    url: str
    prefix: str = "flights"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, layer: str, since: datetime | None = None) -> DataFrame:
        """Read a layer partitioned by time, optionally from ``since``. Filters and projections are pushed down."""
        table = self._table(layer)
        time_column = LAYERS[layer].time_column
        quoted_time = f'"{time_column}"'
        reader = self.spark.read.options(**self.properties, fetchsize=10_000)
        bounds = reader.jdbc(
            self.url,
            f"(SELECT MIN({quoted_time}) AS low, MAX({quoted_time}) AS high FROM {table}) AS span",
        )
        start = F.least(F.greatest("low", F.lit(since)), "high")
        low, high = bounds.select(
            start.cast("string"), F.col("high").cast("string")
        ).first()
        if high is not None:
            reader.options(
                partitionColumn=quoted_time,
                lowerBound=low,
                upperBound=high,
                numPartitions=self.connections,
            )
        return filter_since(reader.jdbc(self.url, table), time_column, since)

    def read_tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each layer, keyed by layer name."""
        return {layer: self.read(layer) for layer in LAYERS}

    def append(self, layer_dfs: Mapping[str, DataFrame], load_id: int) -> None:
        """Append a load to every layer unless it is already committed. Hourly rows are upserted by hour."""
        self._create_tables()
        with self._transaction() as statement:
            if _query_scalar(
                statement,
                f"SELECT COUNT(*) FROM {self._table('loads')} WHERE load_id = {load_id:d}",
            ):
                return
        writes = [
            partial(self._send, name, layer_dfs[name].select(spec.schema.names))
            for name, spec in LAYERS.items()
        ]
        row_counts = run_concurrently(self.spark, writes)
        with self._transaction() as statement:
            for layer, row_count in zip(LAYERS, row_counts, strict=True):
                self._publish(statement, layer, row_count)
            statement.executeUpdate(
                f"INSERT INTO {self._table('loads')} VALUES ({load_id:d})"
            )

    def update_scores(self, segments: DataFrame) -> None:
        """Update matching rollup rows with the scores from ``segments`` in a single transaction."""
        merge_keys = ("segment_id", "last_updated")
        row_count = self._send(
            "scores", segments.select(*merge_keys, *schemas.SCORES.names)
        )
        merge_condition = " AND ".join(
            f'stored."{name}" = scored."{name}"' for name in merge_keys
        )
        assignments = ", ".join(
            f'"{name}" = scored."{name}"' for name in schemas.SCORES.names
        )
        with self._transaction() as statement:
            incoming = self._arrived(statement, "scores", row_count)
            statement.execute(
                f'CREATE INDEX {incoming}_key ON {incoming} ("segment_id")'
            )
            merge_clause = f"{self._table('rollup')} stored USING {incoming} scored ON {merge_condition}"
            statement.executeUpdate(
                f"MERGE INTO {merge_clause} WHEN MATCHED THEN UPDATE SET {assignments}"
            )

    def read_runs(self) -> DataFrame:
        """Return a snapshot of the model registry, creating the table if it does not exist."""
        table = self._table("model_runs")
        if not self._has_table("model_runs"):
            # Derby measures string length in UTF-16 code units, and one character can take two.
            units_per_char = 2 if self.url.startswith("jdbc:derby:") else 1
            lengths = {
                name: units_per_char * size for name, size in REGISTRY_LENGTHS.items()
            }
            self._create_table("model_runs", replace(REGISTRY, lengths=lengths))
            with self._transaction() as statement:
                statement.execute(f'CREATE INDEX {table}_key ON {table} ("run_id")')
        return checkpoint_aggregate(
            self.spark.read.options(**self.properties).jdbc(self.url, table)
        )

    def store_runs(self, runs: DataFrame) -> None:
        """Insert new ``runs`` into the registry and update ``is_active`` on existing ones in a single transaction."""
        table = self._table("model_runs")
        row_count = self._send("model_runs", runs.to(REGISTRY.schema))
        with self._transaction() as statement:
            incoming = self._arrived(statement, "model_runs", row_count)
            # Match runs using the indexes on both tables. NOT IN would scan the registry once per run.
            statement.execute(
                f'CREATE INDEX {incoming}_key ON {incoming} ("run_id", "is_active")'
            )
            is_new = f'NOT EXISTS (SELECT 1 FROM {table} WHERE {table}."run_id" = {incoming}."run_id")'
            statement.execute(
                f"INSERT INTO {table} SELECT {REGISTRY.selection()} FROM {incoming} WHERE {is_new}"
            )
            for flag in ("FALSE", "TRUE"):
                run_ids_sql = (
                    f'SELECT "run_id" FROM {incoming} WHERE "is_active" = {flag}'
                )
                statement.executeUpdate(
                    f'UPDATE {table} SET "is_active" = {flag} WHERE "run_id" IN ({run_ids_sql})'
                )

    def _create_tables(self) -> None:
        """Create the layer tables and constraints. The loads table is created last to mark setup as complete."""
        if self._has_table("loads"):
            return
        for name, spec in LAYERS.items():
            self._create_table(name, spec)
        with self._transaction() as statement:
            for name, spec in LAYERS.items():
                if spec.has_unique_time:
                    statement.execute(
                        f'ALTER TABLE {self._table(name)} ADD UNIQUE ("{spec.time_column}")'
                    )
            statement.execute(
                f"CREATE TABLE {self._table('loads')} (load_id BIGINT NOT NULL PRIMARY KEY)"
            )

    def _has_table(self, name: str) -> bool:
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            table = self._table(name)
            return any(
                metadata.getTables(None, None, pattern, None).next()
                for pattern in (table.lower(), table.upper())
            )

    def _create_table(self, name: str, spec: LayerSpec) -> None:
        required = (spec.time_column, *spec.required)
        fields = [
            StructField(column.name, column.dataType, column.name not in required)
            for column in spec.schema
        ]
        column_types = [
            f"{column} VARCHAR({size})"
            for column, size in spec.lengths.items()
            if column in spec.schema.names
        ]
        writer = self._writer(create_literal_df(self.spark, [], StructType(fields)))
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, self._table(name), mode="ignore")

    def _send(self, name: str, df: DataFrame) -> int:
        """Overwrite an incoming table with ``df`` and return the row count, caching to avoid recomputation."""
        with cached(
            df.repartition(self.connections, deterministic_row_hash(df))
        ) as partitioned_df:
            self._writer(partitioned_df).jdbc(
                self.url, self._table(f"{name}_incoming"), mode="overwrite"
            )
            return partitioned_df.count()

    def _arrived(self, statement, name: str, expected_count: int) -> str:
        """Validate an incoming table's row count and return the table name."""
        incoming = self._table(f"{name}_incoming")
        actual_count = _query_scalar(statement, f"SELECT COUNT(*) FROM {incoming}")
        if actual_count != expected_count:
            raise IncompleteLoadError(
                f"{incoming} holds {actual_count} rows, but {expected_count} were sent."
            )
        return incoming

    def _publish(self, statement, name: str, expected_count: int) -> None:
        spec = LAYERS[name]
        table = self._table(name)
        incoming = self._arrived(statement, name, expected_count)
        if spec.has_unique_time:
            quoted_time = f'"{spec.time_column}"'
            statement.executeUpdate(
                f"DELETE FROM {table} WHERE {quoted_time} IN (SELECT {quoted_time} FROM {incoming})"
            )
        statement.execute(
            f"INSERT INTO {table} SELECT {spec.selection()} FROM {incoming}"
        )

    def _table(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**self.properties, batchsize=10_000)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()


@dataclass(frozen=True)
class DatabaseRegistry:
    """A database-backed model registry that can be used in place of the warehouse's model runs table."""

    database: Database

    def admitted(self, runs: DataFrame) -> DataFrame:
        """Return the ``runs`` that satisfy the table's constraints and log the rejected ones."""
        is_valid = REGISTRY.accepts(runs.columns)
        for (run_id,) in runs.filter(~is_valid).select("run_id").toLocalIterator():
            log.warning(
                "Run %s refused: a required field is missing or a text is too long",
                run_id,
            )
        return runs.filter(is_valid)

    def read(self) -> DataFrame:
        """Return all stored runs."""
        return self.database.read_runs()

    def replace(self, runs: DataFrame) -> DataFrame:
        """Upsert ``runs``, which include the stored runs, and return the updated registry. Runs are never deleted."""
        self.database.store_runs(runs)
        return self.read()


def create_scratch_database(spark: SparkSession) -> Database:
    """Return a database with a unique table prefix, using the configured URL or process-local embedded Derby."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        # Derby would parse a leading "//" as a server address.
        db_path = (
            new_work_dir(spark, "database")
            .removeprefix("file://")
            .removeprefix("file:")
        )
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
        url = f"jdbc:derby:{db_path};create=true"
    return Database(spark, url, prefix=f"flights_{uuid.uuid4().hex[:8]}")


def _query_scalar(statement, query: str) -> int:
    result = statement.executeQuery(query)
    result.next()
    return result.getLong(1)
