"""Batch inference over a column with a user-supplied model, such as an OCR engine or a language model."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Predict = Callable[[list], Sequence]
ModelLoader = Callable[[], Predict]
"""Called once per task on the executor; returns a function from a list of inputs to as many outputs."""


def run_model(
    inputs: Column,
    load_model: ModelLoader,
    output_type: DataType = StringType(),
    batch_size: int = 32,
) -> Column:
    """Return a struct of the model's ``output`` for each input and the ``error`` it raised, if any.

    Null inputs are skipped. When a batch fails, its inputs are retried individually, so a bad
    input affects only its own row. A model that can't be loaded fails the job.
    """
    result_schema = StructType().add("output", output_type).add("error", StringType())
    arrow_type = to_arrow_type(result_schema)

    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        for batch in batches:
            values = batch.to_pylist()
            non_null = [value for value in values if value is not None]
            chunks = (
                non_null[start : start + batch_size]
                for start in range(0, len(non_null), batch_size)
            )
            results = (
                result
                for chunk in chunks
                for result in _predict_with_retry(predict, chunk)
            )
            yield pa.array(
                [(None, None) if value is None else next(results) for value in values],
                arrow_type,
            )

    return arrow_udf(infer, result_schema).asNondeterministic()(inputs)


def _predict_with_retry(predict: Predict, inputs: list) -> list[tuple]:
    try:
        return [
            (output, None) for _, output in zip(inputs, predict(inputs), strict=True)
        ]
    except Exception as error:
        if len(inputs) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
        return [
            result
            for value in inputs
            for result in _predict_with_retry(predict, [value])
        ]
