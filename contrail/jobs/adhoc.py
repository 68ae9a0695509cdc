"""Ad-hoc SQL queries."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Maps each table name to a function that reads the table.
Readers = Mapping[str, Callable[[], DataFrame]]


def run_query(
    spark: SparkSession,
    tables: Readers,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``query`` with ``tables`` as temp views. Tables it does not mention are skipped to avoid listing their files.

    ``parameters`` are bound to the ``:name`` markers rather than interpolated, so quotes in them are safe. An invalid
    query raises Spark's error.
    """
    for name, read in tables.items():
        if name in query.lower():
            read().createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
