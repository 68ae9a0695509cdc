"""Ingest plans that parse feed snapshots and Kafka messages into typed observations."""

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs.loading import audit_messages
from contrail.operators import messages, payloads, snapshots
from contrail.plans.inputs import create_warehouse
from contrail.schemas import KAFKA_COORDINATES, MESSAGE_FIELDS
from contrail.session import repartition_for_parallelism
from contrail.sources.capture import MESSAGES, SNAPSHOTS

# Predefined search patterns: a callsign prefix, and the squawk codes for hijack, radio failure and emergency.
CALLSIGN_SEARCH = {"callsign": '%"callsign": "QB_1%'}
EMERGENCY_SEARCH = {"emergency": '"squawk": ?"7[567]00"'}

# JSON fields used to distinguish a relayed squawk code from the aircraft's own.
RELAY_FIELDS = {
    "squawk": ("$.squawk", "string"),
    "velocity": ("$.velocity", "double"),
    "relay_squawk": ("$.relay.squawk", "string"),
    "relay_trace": ("$.relay.trace", "string"),
}


def state_vector_decode(spark: SparkSession, capture: str) -> DataFrame:
    """Decode each valid state vector in the feed into named, typed observation columns."""
    return snapshots.decode(_read_polls(spark, capture)).drop("fetched_at")


def snapshot_ingest_counts(spark: SparkSession, capture: str) -> DataFrame:
    """Count the state vectors seen, published and skipped per poll."""
    return snapshots.ingest_counts(_read_polls(spark, capture))


def message_parse(spark: SparkSession, capture: str) -> DataFrame:
    """Return the topic, partition, offset and parsed fields of every message, including malformed ones."""
    return messages.parse(_read_messages(spark, capture)).select(
        *KAFKA_COORDINATES.names, *MESSAGE_FIELDS.names
    )


def message_enrich(spark: SparkSession, capture: str) -> DataFrame:
    """Drop messages without an ``icao24`` and recompute speed in km/h, altitude band and region."""
    return messages.to_observations(_read_messages(spark, capture)).select(
        *KAFKA_COORDINATES.names, *MESSAGE_FIELDS.names
    )


def message_validate(spark: SparkSession, capture: str) -> DataFrame:
    """Return every message with its constraint violations, and write invalid messages to the warehouse."""
    return audit_messages(create_warehouse(spark), _read_messages(spark, capture))


def batch_ingest_counts(spark: SparkSession, capture: str) -> DataFrame:
    """Count the messages read, kept and dropped per ingest batch."""
    return messages.compute_ingest_counts(_read_messages(spark, capture))


def payload_search(spark: SparkSession, capture: str) -> DataFrame:
    """Return messages whose payload matches a predefined search pattern."""
    matches_df = payloads.search(
        payloads.with_payload(MESSAGES.read(spark, capture)),
        CALLSIGN_SEARCH,
        EMERGENCY_SEARCH,
    )
    return matches_df.select(
        "search_name", *KAFKA_COORDINATES.names, "received_at", "payload"
    )


def payload_field_extract(spark: SparkSession, capture: str) -> DataFrame:
    """Extract the squawk, velocity and relay fields from each message by JSON path."""
    extracted_df = payloads.extract(
        payloads.with_payload(_read_messages(spark, capture)), RELAY_FIELDS
    )
    return extracted_df.select(*KAFKA_COORDINATES.names, *RELAY_FIELDS)


def _read_polls(spark: SparkSession, capture: str) -> DataFrame:
    return snapshots.parse_polls(
        repartition_for_parallelism(SNAPSHOTS.read(spark, capture))
    )


def _read_messages(spark: SparkSession, capture: str) -> DataFrame:
    return repartition_for_parallelism(MESSAGES.read(spark, capture))
