"""Parsing of polled feed snapshots. Each JSON body contains one positional state vector per aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from contrail.functions.parsing import (
    as_flag,
    as_integer,
    as_number,
    as_text,
    evaluate_once,
    parse_json_object,
)
from contrail.operators.messages import drop_null_icao24
from contrail.schemas import STRING, VARIANT, struct

# State vector elements have mixed types, so they are first read as strings.
BODY_SCHEMA = struct(time=STRING, states=ArrayType(ArrayType(STRING)))

# Fallback schema for bodies where ``states`` contains non-array elements.
VARIANT_BODY_SCHEMA = struct(states=ArrayType(VARIANT))

# Array index and parser for each state vector field. Index 12 (sensors) is unused.
STATE_VECTOR_FIELDS = {
    "icao24": (0, as_text),
    "callsign": (1, as_text),
    "origin_country": (2, as_text),
    "time_position": (3, as_integer),
    "last_contact": (4, as_integer),
    "longitude": (5, as_number),
    "latitude": (6, as_number),
    "baro_altitude": (7, as_number),
    "on_ground": (8, as_flag),
    "velocity": (9, as_number),
    "true_track": (10, as_number),
    "vertical_rate": (11, as_number),
    "geo_altitude": (13, as_number),
    "squawk": (14, as_text),
    "spi": (15, as_flag),
    "position_source": (16, as_integer),
}


def parse_polls(snapshots: DataFrame) -> DataFrame:
    """Parse each snapshot's ``states`` and poll time. ``readable`` is true if the body is one complete JSON object.

    The typed parser returns null for all of ``states`` if any element is not an array. Only those bodies are
    reparsed as variants, which is much slower but nulls only the malformed element.
    """
    variant_states = parse_json_object(F.col("body"), VARIANT_BODY_SCHEMA)["states"]
    fallback_states = F.transform(
        variant_states, lambda element: F.try_variant_get(element, "$", "array<string>")
    )
    return snapshots.select(
        "*",
        evaluate_once(parse_json_object(F.col("body"), BODY_SCHEMA)).alias("parsed"),
    ).select(
        "snapshot_id",
        "fetched_at",
        F.col("parsed").isNotNull().alias("readable"),
        F.coalesce(
            as_integer(F.col("parsed.time")), F.unix_seconds("fetched_at")
        ).alias("event_timestamp"),
        F.coalesce("parsed.states", fallback_states).alias("states"),
    )


def state_vectors(polls: DataFrame) -> DataFrame:
    """Explode ``states`` into one row per vector, with its index and typed fields. Unparseable values become null."""
    exploded_df = polls.select(
        "*", F.posexplode("states").alias("vector_index", "vector")
    )
    raw_fields_df = exploded_df.withColumns(
        {
            name: F.get("vector", index)
            for name, (index, _) in STATE_VECTOR_FIELDS.items()
        }
    )
    typed_fields = [
        parse(F.col(name)).alias(name)
        for name, (_, parse) in STATE_VECTOR_FIELDS.items()
    ]
    return raw_fields_df.select(
        "snapshot_id", "vector_index", *typed_fields, "event_timestamp", "fetched_at"
    )


def decode(polls: DataFrame) -> DataFrame:
    """Return the state vectors with a non-null ``icao24``. Blank addresses are kept."""
    return drop_null_icao24(state_vectors(polls))


def ingest_counts(polls: DataFrame) -> DataFrame:
    """Return each snapshot's ``readable`` flag and its counts of vectors seen, published and skipped."""
    valid_vectors = F.filter("states", lambda vector: F.get(vector, 0).isNotNull())
    seen_count = (
        F.coalesce(F.array_size("states"), F.lit(0)).cast("long").alias("vectors_seen")
    )
    published_count = (
        F.coalesce(F.array_size(valid_vectors), F.lit(0))
        .cast("long")
        .alias("published")
    )
    counts_df = polls.select("snapshot_id", "readable", seen_count, published_count)
    return counts_df.withColumn("skipped", F.col("vectors_seen") - F.col("published"))
