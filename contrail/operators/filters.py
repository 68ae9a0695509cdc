"""Row filters shared by most reports. All of them are pushed down to the Parquet scan."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schemas import SLICE_END


def filter_since(df: DataFrame, time_column: str, start: datetime | None) -> DataFrame:
    """Return rows at or after ``start``, or all rows if it is None. Older partitions of a stored table are pruned."""
    if start is None:
        return df
    if SLICE_END in df.columns:
        df = df.filter(F.col(SLICE_END) > int(start.timestamp()))
    return df.filter(F.col(time_column) >= F.lit(start))


def recent(
    df: DataFrame, time_column: str, now: datetime, span: timedelta
) -> DataFrame:
    """Return rows at or after ``now - span``, with no upper bound."""
    return filter_since(df, time_column, now - span)


def all_not_null(columns: Iterable[str]) -> Column:
    """Build a predicate that is true when all of ``columns`` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(all_not_null(columns))


def located(df: DataFrame) -> DataFrame:
    """Return rows with a non-null longitude and latitude."""
    return drop_incomplete_rows(df, ["longitude", "latitude"])
