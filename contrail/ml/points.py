"""Conversion of rows to points in standardised feature space."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.ml.scaling import Scaling


def to_points(df: DataFrame, scaling: Scaling, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the standardised features."""
    return df.select(*passthrough_cols, *scaling.columns())


def to_matrix(batch: pa.RecordBatch | pa.Table, features: Sequence[str]) -> np.ndarray:
    """Convert the ``features`` of an Arrow batch to a column-major matrix with one row per point."""
    return np.stack([batch[name].to_numpy() for name in features]).T
