"""Handing texts to Python in slices of bounded size, so that a task's memory does not depend on its partition."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from contrail.llm.arrays import slices_by_size
from contrail.llm.expressions import sanitized_text

SLICE_BYTES = 1 << 20


def slice_columns(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut columns, the first of which holds texts, into runs of rows with about ``slice_bytes`` of whole texts."""
    texts, *others = columns
    for rows in slices_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield [texts[rows].cast(pa.string()), *(column[rows] for column in others)]


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """``in_slices`` over all the batches of a partition."""
    for batch in batches:
        yield from slice_columns(batch.columns, slice_bytes)


def select_text_and_id(docs: DataFrame) -> DataFrame:
    """The two columns that operators work on, in the order that ``text_slices`` needs."""
    return docs.select(sanitized_text().alias("text"), F.col("doc_id").cast("long"))


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast ``model`` together with its code. Each Python worker unpacks it once for all tasks of a stage."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def apply_text_udf(
    method: Callable[..., pa.Array],
    model: Broadcast,
    result_type: DataType | str,
    *more: Column
) -> Column:
    """The column that ``method(model, texts, *more)`` computes, one value for each text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in slice_columns(batch.flatten()):
                yield method(model.value, *columns)

    apply.__name__ = method.__name__
    # The values are repeatable. The mark only stops the optimizer from computing them again for a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.struct(sanitized_text(), *more)
    )


class _PickledByValue:
    """Unpickles as ``model``. A broadcast alone would send only the name of the model's class."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
