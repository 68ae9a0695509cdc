"""Transformations that build the warehouse layers from enriched observations.

A batch is the set of rows that share an ``ingested_at``. Every aggregate here uses map-side partial aggregation and
counts distinct aircraft in two stages, so neither a large batch nor a hot aircraft address causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.times import BATCH_INTERVAL, event_hour, from_epoch, window_end
from contrail.operators.joins import join_lookup
from contrail.operators.ranking import order_key
from contrail.session import checkpoint_aggregate

# Grouping keys that identify a segment within a batch.
SEGMENT_KEYS = (
    "icao24",
    "callsign",
    "origin_country",
    "altitude_level",
    "flight_region",
)

POSITION_COLUMNS = ("longitude", "latitude", "baro_altitude")

# Tie-breakers for messages with the same event time.
MESSAGE_ORDER = ("kafka_partition", "kafka_offset")

# Number of low bits of an observation id that hold the Kafka partition. The high bits hold the offset.
PARTITION_BITS = 16


def build_raw_rows(observations: DataFrame) -> DataFrame:
    """Serialise each message's non-null fields as JSON, with an event id derived from its Kafka coordinates."""
    raw = observations.withColumns(
        {
            "payload": F.to_json(
                F.struct(*schemas.MESSAGE_FIELDS.names), {"ignoreNullFields": "true"}
            ),
            "event_id": F.concat_ws(":", *schemas.KAFKA_COORDINATES.names),
        }
    )
    return raw.select(schemas.RAW.names)


def build_staging_rows(observations: DataFrame) -> DataFrame:
    """Build one typed row per message. ``ingested_at`` is the end of its batch window, so replays are deterministic."""
    audit_columns = {
        "ingested_at": window_end(F.col("received_at"), BATCH_INTERVAL),
        "is_valid": F.lit(True),
    }
    return observations.withColumns(audit_columns).select(schemas.STAGING.names)


def with_observation_id(staging: DataFrame) -> DataFrame:
    """Add an id that is unique within a topic and increases with the offset, so it orders an aircraft's messages."""
    observation_id = F.shiftleft("kafka_offset", PARTITION_BITS).bitwiseOR(
        F.col("kafka_partition")
    )
    return staging.withColumn("observation_id", observation_id)


def compute_batch_bounds(observations: DataFrame) -> DataFrame:
    """Compute the earliest and latest event time of each batch."""
    return observations.groupBy("ingested_at").agg(
        *_event_time_bounds("window_start", "window_end")
    )


def build_aircraft_rollup(
    observations: DataFrame, tie_breakers: Sequence[str], batch: str = "ingested_at"
) -> DataFrame:
    """Build one segment per batch, aircraft, callsign, country, band and region, with the whole batch's time bounds.

    ``tie_breakers`` order rows with equal event times. ``batch`` names the column that identifies a batch; override
    it when several batches share an ingestion time. An initial scan of only the batch and sort columns computes the
    time bounds and the value range of each sort column.
    """
    sort_columns = ["event_timestamp", *tie_breakers]
    batch_ranges = [
        F.array(F.min(name), F.max(name)).alias(name) for name in sort_columns
    ]
    aggregates = [
        *_event_time_bounds("window_start", "window_end"),
        *batch_ranges,
        F.count("*").alias("count"),
    ]
    batch_stats = checkpoint_aggregate(observations.groupBy(batch).agg(*aggregates))
    global_ranges = [
        F.array(F.min(F.col(name)[0]), F.max(F.col(name)[1])).alias(name)
        for name in sort_columns
    ]
    last_position = _last_non_null(
        POSITION_COLUMNS, order_key(batch_stats.agg(*global_ranges).first().asDict())
    )

    grouped = observations.groupBy(
        batch, F.col("ingested_at").alias("last_updated"), *SEGMENT_KEYS
    )
    segments = grouped.agg(*last_position, *_flight_aggregates())
    return join_lookup(
        segments,
        batch_stats.drop(*sort_columns, "count"),
        batch,
        key_counts=batch_stats,
    ).drop("ingested_at")


def to_unscored_segments(rollup: DataFrame, source_id: Column) -> DataFrame:
    """Prepare rollup rows for storage by adding a deterministic ``segment_id`` and null score columns.

    ``source_id``, such as a load number, distinguishes rows from batches that share an ingestion time.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each key.
    segment_id = F.xxhash64(
        "last_updated", source_id, *SEGMENT_KEYS, *map(F.isnull, SEGMENT_KEYS)
    )
    null_scores = {
        field.name: F.lit(None).cast(field.dataType) for field in schemas.SCORES
    }
    return rollup.withColumns({"segment_id": segment_id, **null_scores})


def repartition_by_time_range(segments: DataFrame) -> DataFrame:
    """Range-partition a long segment history by time, so that each task writes few files and reads can skip files."""
    return segments.repartitionByRange("last_updated", "segment_id")


def aggregate_aircraft_state(
    observations: DataFrame, tie_breakers: Sequence[str]
) -> DataFrame:
    """Compute the last known values and cumulative metrics for each aircraft. Also supports streaming input."""
    return observations.groupBy("icao24").agg(
        *_last_non_null(
            ("callsign", "origin_country", *POSITION_COLUMNS),
            F.struct("event_timestamp", *tie_breakers),
        ),
        *_flight_aggregates(),
        *_event_time_bounds("first_seen", "last_seen"),
    )


def build_country_snapshot(observations: DataFrame) -> DataFrame:
    """Compute distinct aircraft, mean altitude and mean speed (km/h) per batch and country, including unknown."""
    snapshots = observations.withColumnRenamed("ingested_at", "snapshot_time")
    return _aggregate_traffic(snapshots, "snapshot_time", "origin_country").select(
        schemas.COUNTRY.names
    )


def with_event_hour(observations: DataFrame) -> DataFrame:
    """Add ``bucket``, the event time truncated to the hour, and drop observations without an event time."""
    return observations.withColumn(
        "bucket", event_hour(F.col("event_timestamp"))
    ).filter(F.col("bucket").isNotNull())


def compute_hourly_batch_counts(observations: DataFrame) -> DataFrame:
    """Compute distinct aircraft, mean speed (km/h) and mean altitude per batch and event hour.

    Late-arriving rows are assigned to the hour of their event time.
    """
    return _aggregate_traffic(with_event_hour(observations), "ingested_at", "bucket")


def _aggregate_traffic(observations: DataFrame, *keys: str) -> DataFrame:
    means = [
        F.avg(source_column).alias(name)
        for name, source_column in schemas.TRAFFIC_MEANS.items()
    ]
    return observations.groupBy(*keys).agg(
        F.count_distinct("icao24").alias("flight_count"), *means
    )


def _event_time_bounds(min_alias: str, max_alias: str) -> list[Column]:
    event_time = from_epoch(F.col("event_timestamp"))
    return [F.min(event_time).alias(min_alias), F.max(event_time).alias(max_alias)]


def _last_non_null(columns: Sequence[str], sort_key: Column) -> list[Column]:
    """Build aggregates that independently select each column's last non-null value, ordered by ``sort_key``."""
    return [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in columns
    ]


def _flight_aggregates() -> list[Column]:
    return [
        F.avg("velocity_kmh").alias("avg_velocity_kmh"),
        F.max("velocity_kmh").alias("max_velocity_kmh"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.max("baro_altitude").alias("max_altitude"),
        F.avg("vertical_rate").alias("avg_vertical_rate"),
        F.count("*").alias("observation_count"),
        F.count_if("on_ground").alias("on_ground_count"),
    ]
