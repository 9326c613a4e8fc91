"""Helpers for running NumPy code on DataFrame columns in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from playlytics.llm import arrays
from playlytics.session import ship_package

SLICE_BYTES = 2**20
"""Target input size per slice. Intermediate arrays are tens of times larger."""

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Model = TypeVar("Model")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size if it is not already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def build_on_executor(rows: DataFrame, build_fn: Callable[[pa.Table], Model]) -> Model:
    """Build a model from a size-limited DataFrame on one executor and collect only the model."""
    prepare_workers(rows.sparkSession)
    empty_table = to_arrow_schema(rows.schema).empty_table()

    def build_and_pickle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_list = list(batches)
        model = build_fn(
            pa.Table.from_batches(batch_list) if batch_list else empty_table
        )
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    model_rows = (
        rows.repartition(1).mapInArrow(build_and_pickle, "model binary").collect()
    )
    return pickle.loads(model_rows[0].model) if model_rows else build_fn(empty_table)


def sanitize_utf8(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with "" and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``slice_size`` string bytes or list items, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = arrays.lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    for start, end in pairwise(
        [*arrays.run_starts(offsets[:-1] // slice_size).tolist(), len(values)]
    ):
        yield slice(start, end)


def with_computed(
    rows: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column],
    output_schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in the DDL string ``output_schema``, replacing any with the same names.

    ``func`` takes one Arrow array per input column, sliced by the size of the first, and returns
    one array per output column. Only the input columns are sent to Python, and there is no shuffle.
    """
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_size):
                results = zip(
                    func(*(column[row_slice] for column in columns)),
                    fields,
                    strict=True,
                )
                output_arrays = [
                    _as_arrow(values, field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=fields)

    replaced_cols = [
        rows[name] for name in rows.columns if name.lower() in schema.names
    ]
    # Wrap the UDF in a generator expression so a downstream filter on an output cannot rerun it.
    return rows.select("*", inline(array(compute_columns(*input_cols)))).drop(
        *replaced_cols
    )


def _as_arrow(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
