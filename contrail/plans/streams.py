"""Plans that run each streaming job to completion on a captured table and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.times import ACTIVE_PERIOD, MINUTE, window_start
from contrail.jobs import loading
from contrail.operators import layers, messages
from contrail.operators.traffic import compute_summary_metrics
from contrail.plans.inputs import create_warehouse
from contrail.session import new_work_dir
from contrail.sources.capture import MESSAGES, OBSERVATIONS, SEGMENTS, SNAPSHOTS
from contrail.sources.topics import FolderTopic
from contrail.streaming import ingest, publish, traffic

# Fields used to verify published messages.
PUBLISHED_FIELDS = (
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "velocity_kmh",
    "altitude_level",
    "flight_region",
    "event_timestamp",
)


def snapshot_publish(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Publish the feed's state vectors to a topic and read the messages back."""
    published = messages.parse(
        _publish(spark, capture_dir).read(spark), ["event_id", *PUBLISHED_FIELDS]
    )
    return published.select(
        "event_id",
        F.col("msg_key").cast("string"),
        F.size(F.json_object_keys(F.col("msg_value").cast("string"))).alias(
            "field_count"
        ),
        *PUBLISHED_FIELDS,
    )


def feed_to_summary(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Run the pipeline end to end: feed, messages, staging, rollup (one batch per poll) and 10-minute summaries."""
    warehouse = create_warehouse(spark)
    observations = loading.to_staging(_publish(spark, capture_dir).read(spark))
    staging = warehouse.staging.replace(
        observations.withColumn("ingested_at", F.col("received_at"))
    )
    polls = staging.withColumn(
        "snapshot_id", messages.extract_snapshot_id(F.col("event_id"))
    )
    rollup = layers.build_aircraft_rollup(
        polls, layers.MESSAGE_ORDER, batch="snapshot_id"
    )
    segments = warehouse.rollup.replace(
        layers.repartition_by_time_range(
            layers.to_unscored_segments(rollup, F.col("snapshot_id"))
        )
    )
    periods = segments.withColumn(
        "period_start", window_start(F.col("last_updated"), 10 * MINUTE)
    )
    return compute_summary_metrics(periods, "period_start")


def stream_etl(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Run the main ingest job and aggregate the stored segments across batches."""
    warehouse = create_warehouse(spark)
    ingest.start_etl(
        MESSAGES.stream(spark, capture_dir), warehouse, interval=None
    ).awaitTermination()
    return (
        warehouse.rollup.read()
        .groupBy(*layers.SEGMENT_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("observation_count", "on_ground_count")
            ],
            *[F.max(name).alias(name) for name in ("max_velocity_kmh", "max_altitude")],
        )
    )


def stream_land_once(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Write each message to the landing table exactly once and return its metadata with key and value sizes."""
    warehouse = create_warehouse(spark)
    ingest.start_landing(
        MESSAGES.stream(spark, capture_dir), warehouse, interval=None
    ).awaitTermination()
    return warehouse.landing.read().select(
        *schemas.KAFKA_COORDINATES.names,
        "received_at",
        F.octet_length("msg_key").alias("key_bytes"),
        F.octet_length("msg_value").alias("value_bytes"),
    )


def stream_hourly_counts(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Process the message stream and return the hourly counts table."""
    warehouse = create_warehouse(spark)
    traffic.start_hourly_counts(
        MESSAGES.stream(spark, capture_dir), warehouse, interval=None
    ).awaitTermination()
    return warehouse.hourly_counts.read().select(schemas.HOURLY.names)


def stream_country_snapshots(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Process the message stream and return traffic per country and 15-second window."""
    warehouse = create_warehouse(spark)
    traffic.start_country_slots(
        MESSAGES.stream(spark, capture_dir), warehouse, interval=None
    ).awaitTermination()
    return warehouse.country_slots.read().select(schemas.COUNTRY.names)


def stream_aircraft_upsert(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Process the observation stream and return the current state of each aircraft."""
    warehouse = create_warehouse(spark)
    traffic.start_aircraft_state(
        OBSERVATIONS.stream(spark, capture_dir), warehouse, interval=None
    ).awaitTermination()
    return warehouse.aircraft.read()


def stream_active_flights(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Process the segment stream and return the active aircraft count and average speed per sliding window."""
    warehouse = create_warehouse(spark)
    traffic.start_active_periods(
        SEGMENTS.stream(spark, capture_dir), warehouse, interval=None
    ).awaitTermination()
    period_end = F.timestamp_seconds(
        F.unix_seconds("period_start") + ACTIVE_PERIOD.seconds
    )
    return warehouse.active_periods.read().select(
        "period_start",
        period_end.alias("period_end"),
        "active_flights",
        "avg_speed_kmh",
    )


def _publish(spark: SparkSession, capture_dir: str) -> FolderTopic:
    work_dir = new_work_dir(spark, "publisher")
    topic = FolderTopic(f"{work_dir}/topic")
    publish.await_publisher(
        publish.start_publisher(
            SNAPSHOTS.stream(spark, capture_dir), topic, f"{work_dir}/progress"
        )
    )
    return topic
