"""Encode observations as broker messages, and parse, enrich and validate incoming messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions import flight
from contrail.functions.parsing import (
    evaluate_once,
    null_if_not_finite,
    parse_json_object,
    utf8_text,
)
from contrail.functions.times import BATCH_INTERVAL, from_epoch, window_end
from contrail.schemas import DOUBLE, MESSAGE_FIELDS

# Message key used when the aircraft address is blank.
FALLBACK_KEY = "unknown"

# Number of low bits of a sequence number that hold the vector index. The high bits hold the snapshot id.
VECTOR_INDEX_BITS = 24

# Warehouse constraints: non-nullable fields and maximum string lengths.
REQUIRED_FIELDS = ("icao24", "origin_country")
MAX_LENGTHS = {"icao24": 16, "callsign": 16, "origin_country": 128, "squawk": 8}


def enrich(observations: DataFrame, include_edges: bool = True) -> DataFrame:
    """Derive speed in km/h, altitude band and region, overwriting any values set by the producer."""
    return observations.withColumns(
        {
            "velocity_kmh": flight.velocity_kmh(F.col("velocity")),
            "altitude_level": flight.altitude_level(F.col("baro_altitude")),
            "flight_region": flight.flight_region(
                F.col("longitude"), F.col("latitude"), include_edges
            ),
        }
    )


def encode(state_vectors: DataFrame) -> DataFrame:
    """Serialise each decoded state vector as a JSON message keyed by aircraft, including null fields.

    The event id and sequence number are derived from the snapshot id and vector index, so they are stable on replay.
    """
    event_id = F.concat_ws(":", "snapshot_id", "vector_index")
    enriched = enrich(state_vectors, include_edges=False).withColumn(
        "event_id", event_id
    )
    key = F.when(F.col("icao24") != "", F.col("icao24")).otherwise(FALLBACK_KEY)
    value = F.to_json(F.struct(*MESSAGE_FIELDS.names), {"ignoreNullFields": "false"})
    return enriched.select(
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        F.shiftleft("snapshot_id", VECTOR_INDEX_BITS)
        .bitwiseOR(F.col("vector_index"))
        .alias("sequence"),
        F.col("fetched_at").alias("sent_at"),
    )


def extract_snapshot_id(event_id: Column) -> Column:
    """Extract the snapshot id from an event id generated by ``encode``."""
    return F.substring_index(event_id, ":", 1).try_cast("long")


def parse(
    messages: DataFrame, fields: Sequence[str] = tuple(MESSAGE_FIELDS.names)
) -> DataFrame:
    """Parse the given message fields into columns. All are null if the message value is not a single JSON object.

    Passing only the fields that a job needs lets the parser skip the others.
    """
    schema = StructType([MESSAGE_FIELDS[name] for name in fields])
    parsed = messages.select(
        "*",
        evaluate_once(parse_json_object(utf8_text(F.col("msg_value")), schema)).alias(
            "parsed"
        ),
    )
    values = {name: F.col(f"parsed.{name}") for name in fields}
    finite_values = {
        field.name: null_if_not_finite(values[field.name])
        for field in schema
        if field.dataType == DOUBLE
    }
    return parsed.withColumns(values | finite_values).drop("parsed")


def drop_null_icao24(parsed: DataFrame) -> DataFrame:
    """Drop messages with a null aircraft address, including malformed messages. Blank addresses are kept."""
    return parsed.filter(F.col("icao24").isNotNull())


def to_observations(messages: DataFrame) -> DataFrame:
    """Convert usable messages to enriched observations, preserving their Kafka coordinates and receipt time."""
    return enrich(drop_null_icao24(parse(messages))).drop("msg_key", "msg_value")


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``validation_note``, which lists each row's constraint violations, and ``is_valid``."""
    violations = []
    for name, max_length in MAX_LENGTHS.items():
        field_label = name.removeprefix("origin_")
        if name in REQUIRED_FIELDS:
            violations.append(F.when(F.col(name).isNull(), f"{field_label}_missing"))
        violations.append(
            F.when(F.length(name) > max_length, f"{field_label}_too_long")
        )
    annotated = parsed.withColumn(
        "validation_note", F.nullif(F.concat_ws(",", *violations), F.lit(""))
    )
    return annotated.withColumn("is_valid", F.col("validation_note").isNull())


def compute_ingest_counts(messages: DataFrame) -> DataFrame:
    """Count the messages read, kept and dropped per ingest batch, with the event time range of those kept."""
    has_icao24 = F.col("icao24").isNotNull()
    event_time = F.when(has_icao24, from_epoch(F.col("event_timestamp")))
    return (
        parse(messages, ["icao24", "event_timestamp"])
        .groupBy(window_end(F.col("received_at"), BATCH_INTERVAL).alias("batch_time"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(has_icao24).alias("kept"),
            F.count_if(~has_icao24).alias("dropped"),
            F.min(event_time).alias("window_start"),
            F.max(event_time).alias("window_end"),
        )
    )
