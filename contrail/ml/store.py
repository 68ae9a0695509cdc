"""Save and load models by name. Each model is serialised as one Parquet row of plain data; no code is stored."""

from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass
from functools import partial, reduce
from operator import and_
from typing import Any

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.ml.anomalies import AnomalyModel
from contrail.ml.clusters import ClusterModel
from contrail.ml.features import Medians
from contrail.ml.fitting import Model
from contrail.ml.speed import SpeedModel
from contrail.operators.filters import drop_incomplete_rows
from contrail.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct
from contrail.session import create_literal_df, run_concurrently
from contrail.sources.tables import Table

# The name under which the training medians are saved, for imputation when scoring streams.
MEDIANS = "feature_medians"

STORED_TYPES = {
    model_class.__name__: model_class
    for model_class in (SpeedModel, ClusterModel, AnomalyModel, Medians)
}

# Absolute tolerance for comparing predictions before and after a save/load round trip.
PREDICTION_TOLERANCE = 1e-9

STATUS_SCHEMA = struct(
    model_name=STRING,
    is_present=BOOLEAN,
    is_loaded=BOOLEAN,
    size_kb=DOUBLE,
    load_error=STRING,
    rows_compared=LONG,
    mismatches=LONG,
)


class ModelUnavailableError(RuntimeError):
    """Raised when a model was never saved or cannot be deserialised."""


class ModelStore:
    """Versioned model storage under ``root``. Each save adds a version, so paths from earlier runs stay valid."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def save(
        self,
        name: str,
        model: Model | Medians,
        metrics: Mapping[str, float] | None = None,
    ) -> str:
        """Save ``model`` and its ``metrics`` as the current version of ``name``, and return its path."""
        columns = {
            "kind": [type(model).__name__],
            "model": [_to_record(model)],
            "metrics": pa.array(
                [dict(metrics or {})], pa.map_(pa.string(), pa.float64())
            ),
        }
        table = self._table(name)
        table.replace(self.spark.createDataFrame(pa.table(columns)))
        return table.location()

    def load(self, name: str) -> Any:
        """Load the current version of the named model."""
        table = self._saved_table(name)
        try:
            (record,) = table.read().select("kind", "model").toArrow().to_pylist()
            return _from_record(STORED_TYPES[record["kind"]], record["model"])
        except (
            PySparkException,
            Py4JJavaError,
            KeyError,
            TypeError,
            ValueError,
        ) as error:
            message = (
                f"The model at {table.location()} is damaged ({type(error).__name__})."
            )
            raise ModelUnavailableError(message) from error

    def metrics(self, name: str) -> dict[str, float]:
        """Return the metrics saved with the model's current version, or an empty dict if it was not evaluated."""
        return self._saved_table(name).read().select("metrics").first().metrics

    def load_all(self, names: Sequence[str]) -> list:
        """Load the current versions of the named models concurrently."""
        return run_concurrently(
            self.spark, [partial(self.load, name) for name in names]
        )

    def status(
        self,
        names: Sequence[str],
        originals: Mapping[str, Model] | None = None,
        df: DataFrame | None = None,
    ) -> DataFrame:
        """Load each model independently and report its status. One load failure does not block the others.

        For models with a pre-save instance in ``originals``, also compare the two instances' predictions on ``df``.
        """

        def check_model(name: str) -> tuple:
            table = self._table(name)
            is_present = table.location() is not None
            size_kb = table.size_in_bytes() / 1024 if is_present else None
            try:
                loaded = self.load(name)
            except ModelUnavailableError as error:
                return name, is_present, False, size_kb, str(error), 0, 0
            comparison = (
                _compare_predictions(originals[name], loaded, df)
                if name in (originals or {})
                else (0, 0)
            )
            return name, is_present, True, size_kb, None, *comparison

        return create_literal_df(
            self.spark,
            run_concurrently(
                self.spark, [partial(check_model, name) for name in names]
            ),
            STATUS_SCHEMA,
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def _saved_table(self, name: str) -> Table:
        table = self._table(name)
        if not table.location():
            raise ModelUnavailableError(
                f"No model named {name} is saved in {self.root}."
            )
        return table


def _compare_predictions(
    original: Model, loaded: Model, df: DataFrame
) -> tuple[int, int]:
    """Return the number of rows compared and the number of mismatches. Rows with null features are skipped."""
    features = original.scaling.features
    expected = original.transform(drop_incomplete_rows(df, features).select(features))
    predictions = loaded.transform(
        expected.withColumnsRenamed(
            {name: f"{name}_before" for name in original.outputs}
        )
    )
    diffs = [
        F.abs(F.col(name).cast("double") - F.col(f"{name}_before").cast("double"))
        for name in original.outputs
    ]
    total, matches = predictions.agg(
        F.count("*"),
        F.count_if(reduce(and_, (diff <= PREDICTION_TOLERANCE for diff in diffs))),
    ).first()
    return total, total - matches


def _to_record(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _to_record(getattr(value, field.name))
            for field in fields(value)
        }
    return value.tolist() if isinstance(value, np.ndarray) else value


def _from_record(target_type: type, record: Any) -> Any:
    if is_dataclass(target_type):
        return target_type(
            **{
                field.name: _from_record(field.type, record[field.name])
                for field in fields(target_type)
            }
        )
    return np.array(record) if target_type is np.ndarray else record
