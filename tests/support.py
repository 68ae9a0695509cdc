"""Helpers for building test inputs and comparing results. All aircraft, countries and messages are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contrail.functions.times import DAY
from contrail.session import build_session
from contrail.sources.capture import CAPTURE_TIME
from contrail.sources.warehouse import Warehouse

NOW = CAPTURE_TIME
NOW_EPOCH_SECONDS = int(NOW.timestamp())


def build_local_session(base_dir: Path) -> SparkSession:
    settings = {
        # Retry a failed task once, since a cluster would also retry it.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.log.level": "ERROR",
    }
    return build_session("contrail-tests", settings)


def create_warehouse(spark: SparkSession, root: Path | str) -> Warehouse:
    """Create a warehouse with daily partitions, which suit the low data volume of the recorded captures."""
    return Warehouse(spark, root, slice_length=DAY)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def from_epoch_seconds(epoch_seconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(directory: Path, schema: StructType, rows: list[dict]) -> None:
    """Add one Parquet file to ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(directory.iterdir())):03}.parquet"
    # Streaming sources ignore hidden files, so writing to one and renaming it prevents partial reads.
    pq.write_table(make_arrow_table(schema, rows), directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)


def make_kafka_message(
    offset: int,
    value: dict | bytes | None,
    received_at: datetime = NOW,
    partition: int = 0,
) -> dict:
    return {
        "kafka_topic": "states",
        "kafka_partition": partition,
        "kafka_offset": offset,
        "received_at": received_at,
        "msg_key": b"key",
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def run_sql(capture_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(capture_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query)).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    sorted_results = (
        sorted(rows, key=lambda row: _sort_key(row.values(), doubles_last=True))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(values, doubles_last: bool = False) -> list:
    non_null = [
        (position, value) for position, value in enumerate(values) if value is not None
    ]
    if not doubles_last:
        return non_null
    non_float = [
        (position, value)
        for position, value in non_null
        if not isinstance(value, float)
    ]
    return [
        non_float,
        [
            (position, round(value, 6))
            for position, value in non_null
            if isinstance(value, float)
        ],
    ]
