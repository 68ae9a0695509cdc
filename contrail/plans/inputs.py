"""Shared input readers and warehouse setup for the plans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.times import DAY
from contrail.ml.features import training_set
from contrail.operators.messages import enrich
from contrail.operators.observations import filter_recent_observations
from contrail.session import new_work_dir
from contrail.sources.capture import OBSERVATIONS, SEGMENTS
from contrail.sources.warehouse import Warehouse


def read_enriched_observations(spark: SparkSession, capture: str) -> DataFrame:
    """Read all observations in a capture and add speed in km/h, altitude band and region."""
    return enrich(OBSERVATIONS.read(spark, capture))


def read_recent_enriched_observations(
    spark: SparkSession, capture: str, now: datetime, lookback: timedelta
) -> DataFrame:
    """Read the enriched observations ingested within the ``lookback`` window."""
    return filter_recent_observations(
        read_enriched_observations(spark, capture), now, lookback
    )


def training_rows(spark: SparkSession, capture: str, now: datetime) -> DataFrame:
    """Return valid segments from the week before ``now``, with their model features."""
    return training_set(SEGMENTS.read(spark, capture), now)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse on shared cluster storage, partitioned by day because a capture loads in few batches."""
    return Warehouse(spark, new_work_dir(spark, "warehouse"), slice_length=DAY)


def split_by_time(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows at or after it, simulating two incremental loads."""
    is_before_cutoff = df[time_column] < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
