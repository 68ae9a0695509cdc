"""Interfaces and result type shared by the three trainers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame

from contrail.ml.scaling import Scaling


class Model(Protocol):
    """A fitted model, including its scaling parameters and feature names."""

    outputs: ClassVar[tuple[str, ...]]
    scaling: Scaling

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``outputs`` columns to a batch or streaming DataFrame."""


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its scored data: all complete input rows, including any held out from training."""

    model: Model
    row_count: int
    scored: DataFrame


class Trainer(Protocol):
    """A model's training configuration and the names under which it is stored and registered."""

    name: ClassVar[str]
    model_type: ClassVar[str]
    key_metric: ClassVar[str]
    features: Sequence[str]
    min_rows: int

    def fit(self, df: DataFrame) -> FitResult | None:
        """Fit the model on the complete rows of ``df``. Return None if there are fewer than ``min_rows``."""

    def evaluate(self, fit_result: FitResult) -> dict[str, float]:
        """Compute the model's evaluation metrics, including ``key_metric``."""
