"""Live traffic tables. Their final content depends neither on arrival order nor on batch boundaries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.flight import velocity_kmh
from contrail.functions.times import (
    BATCH_INTERVAL,
    REFRESH_INTERVAL,
    window_end,
    window_start,
)
from contrail.operators import layers
from contrail.operators.messages import drop_null_icao24, enrich, parse
from contrail.sources.tables import CommittedLoadStream
from contrail.sources.warehouse import Warehouse
from contrail.streaming.runner import for_each_batch


def start_hourly_counts(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain one row per event hour, for deployments that need hourly metrics without the full ingest job."""
    hourly_df = layers.with_event_hour(_parse_readings(messages, "event_timestamp"))
    return for_each_batch(
        hourly_df,
        warehouse.hourly_counts.append,
        warehouse.progress_folder("hourly_counts"),
        interval,
    )


def start_country_slots(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain one row per country and 15-second window of ``received_at``."""
    snapshot_time = window_end(F.col("received_at"), BATCH_INTERVAL)
    slots_df = _parse_readings(messages, "origin_country").withColumn(
        "snapshot_time", snapshot_time
    )
    return for_each_batch(
        slots_df,
        warehouse.country_slots.append,
        warehouse.progress_folder("country_slots"),
        interval,
    )


def start_active_periods(
    segments: DataFrame | CommittedLoadStream,
    warehouse: Warehouse,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Track the active aircraft and their mean speed over the five minutes before each refresh."""

    def append_batch(batch: DataFrame, load_id: int) -> None:
        start = window_start(F.col("last_updated"), REFRESH_INTERVAL)
        warehouse.active_periods.append(
            batch.select(start.alias("period_start"), "icao24", "avg_velocity_kmh"),
            load_id,
        )

    return for_each_batch(
        segments, append_batch, warehouse.progress_folder("active_periods"), interval
    )


def start_aircraft_state(
    observations: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain one row per aircraft with its current state.

    The running aggregates are held in Spark's streaming state, as one fixed-size row per aircraft. Each micro-batch
    upserts the full state of the aircraft it updated, so replaying a batch is idempotent.
    """
    state_df = layers.aggregate_aircraft_state(enrich(observations), ["observation_id"])
    checkpoint_dir = warehouse.progress_folder("aircraft")
    return for_each_batch(
        state_df,
        lambda updates, _: warehouse.aircraft.upsert(updates),
        checkpoint_dir,
        interval,
    )


def _parse_readings(messages: DataFrame, key_field: str) -> DataFrame:
    """Parse only the ICAO address, speed (km/h), altitude and ``key_field``. Drop messages with a null address."""
    parsed_df = drop_null_icao24(
        parse(messages, ["icao24", "velocity", "baro_altitude", key_field])
    )
    return parsed_df.withColumn("velocity_kmh", velocity_kmh(F.col("velocity"))).drop(
        "msg_key", "msg_value"
    )
