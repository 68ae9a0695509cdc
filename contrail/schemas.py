"""Schemas for all input and stored tables.

Altitudes are in metres, ``velocity`` and vertical rates in m/s, ``*_kmh`` and ``avg_velocity`` in km/h, and angles
in degrees. ``time_position``, ``last_contact`` and ``event_timestamp`` are epoch seconds.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns`` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One raw response from the polled feed.
SNAPSHOT = struct(snapshot_id=LONG, fetched_at=TIMESTAMP, body=STRING)

# Topic, partition and offset uniquely identify a Kafka message, which may be delivered more than once.
KAFKA_COORDINATES = struct(kafka_topic=STRING, kafka_partition=INT, kafka_offset=LONG)
MESSAGE = struct(
    KAFKA_COORDINATES, received_at=TIMESTAMP, msg_key=BINARY, msg_value=BINARY
)

# Fields of a message's JSON payload, which describes one aircraft in one poll.
MESSAGE_FIELDS = struct(
    event_id=STRING,
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    geo_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    velocity_kmh=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=LONG,
    altitude_level=STRING,
    flight_region=STRING,
    event_timestamp=LONG,
)

# One row per aircraft per poll, without derived columns. Rows with the same ``ingested_at`` form a batch.
OBSERVATION = struct(
    observation_id=LONG,
    ingested_at=TIMESTAMP,
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    geo_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=LONG,
    event_timestamp=LONG,
)

# Outputs of the three models for a segment.
SCORES = struct(predicted_velocity=DOUBLE, anomaly_score=DOUBLE, cluster_id=INT)

# One row per aircraft, callsign, country, altitude band and region in each batch.
SEGMENT = struct(
    struct(
        segment_id=LONG,
        last_updated=TIMESTAMP,
        icao24=STRING,
        callsign=STRING,
        origin_country=STRING,
        altitude_level=STRING,
        flight_region=STRING,
        longitude=DOUBLE,
        latitude=DOUBLE,
        baro_altitude=DOUBLE,
        avg_velocity_kmh=DOUBLE,
        max_velocity_kmh=DOUBLE,
        avg_altitude=DOUBLE,
        max_altitude=DOUBLE,
        avg_vertical_rate=DOUBLE,
        observation_count=INT,
        on_ground_count=INT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
    ),
    SCORES,
)

# Warehouse segments use 64-bit counts because a backfill batch can be arbitrarily large.
ROLLUP = struct(
    **{
        field.name: LONG if field.name.endswith("_count") else field.dataType
        for field in SEGMENT
    }
)

RAW = struct(KAFKA_COORDINATES, event_id=STRING, received_at=TIMESTAMP, payload=STRING)
STAGING = struct(
    KAFKA_COORDINATES,
    MESSAGE_FIELDS,
    ingested_at=TIMESTAMP,
    is_valid=BOOLEAN,
    received_at=TIMESTAMP,
)
COUNTRY = struct(
    snapshot_time=TIMESTAMP,
    origin_country=STRING,
    flight_count=LONG,
    avg_altitude=DOUBLE,
    avg_velocity=DOUBLE,
)
HOURLY = struct(
    bucket=TIMESTAMP, flight_count=LONG, avg_velocity=DOUBLE, avg_altitude=DOUBLE
)
REJECTED = struct(MESSAGE, validation_note=STRING)

# Maps each average in the country and hourly tables to its source column.
TRAFFIC_MEANS = {"avg_velocity": "velocity_kmh", "avg_altitude": "baro_altitude"}

# The current state of one aircraft.
AIRCRAFT = struct(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    avg_velocity_kmh=DOUBLE,
    max_velocity_kmh=DOUBLE,
    avg_altitude=DOUBLE,
    max_altitude=DOUBLE,
    avg_vertical_rate=DOUBLE,
    observation_count=LONG,
    on_ground_count=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)

# One row per flight: an aircraft's observations, sessionized by an inactivity gap.
FLIGHT_SESSION = struct(
    struct(icao24=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP),
    **{
        field.name: field.dataType
        for field in AIRCRAFT
        if field.name not in ("icao24", "first_seen", "last_seen")
    },
)

PREDICT_REQUEST = struct(request_id=LONG, received_at=TIMESTAMP, body=STRING)

MODEL_RUN = struct(
    run_id=LONG,
    model_name=STRING,
    model_type=STRING,
    training_rows=INT,
    metric_name=STRING,
    metric_value=DOUBLE,
    artifact_path=STRING,
    trained_at=TIMESTAMP,
)
REGISTERED_RUN = struct(
    run_id=LONG,
    model_name=STRING,
    model_type=STRING,
    version=STRING,
    training_rows=LONG,
    metric_name=STRING,
    metric_value=DOUBLE,
    artifact_path=STRING,
    trained_at=TIMESTAMP,
    is_active=BOOLEAN,
)

SPEED_PREDICTION = struct(
    observation_id=LONG,
    ingested_at=TIMESTAMP,
    baro_altitude=DOUBLE,
    vertical_rate=DOUBLE,
    on_ground_ratio=DOUBLE,
    predicted_velocity=DOUBLE,
)
ANOMALY_FLAG = struct(
    segment_id=LONG,
    last_updated=TIMESTAMP,
    icao24=STRING,
    was_imputed=BOOLEAN,
    anomaly_score=DOUBLE,
    is_anomaly=BOOLEAN,
)

# Partition columns of stored tables: the end of the row's time slice in epoch seconds, and its load ID.
SLICE_END = "slice_end"
LOAD_ID = "load_id"
