"""Helpers for running Python code in Spark tasks over size-bounded Arrow batches."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from itertools import pairwise
from typing import Any, NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxmill.scratch import get_application_folder
from voxmill.storage import Storage, unique_name

Record = dict[str, Any]
Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending_folders = [(__package__, resources.files(__package__))]
        while pending_folders:
            prefix, folder = pending_folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    pending_folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    zip_path = f"{get_application_folder(spark)}/{unique_name(__package__)}.zip"
    Storage(spark).write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def extend_schema(
    schema: StructType, fields_ddl: str, without: Iterable[str] = ()
) -> StructType:
    """Return a nullable copy of the schema with ``without`` dropped and ``fields_ddl`` (``name type, ...``) appended."""
    retained_fields = [
        field for field in schema.toNullable() if field.name not in without
    ]
    return StructType(retained_fields + StructType.fromDDL(fields_ddl).fields)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition's record iterator. Intended for rows that are expensive to process.

    Fields missing from an output record are null, and keys outside the schema are ignored.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return map_batches(
        df,
        lambda batches: _to_batches(transform(_to_records(batches)), arrow_schema),
        schema,
    )


def flat_map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: StructType | str
) -> DataFrame:
    """Map each row to zero or more output rows, which inherit any input fields they do not set."""
    return map_records(
        df,
        lambda records: (row | output for row in records for output in func(row)),
        schema,
    )


class Step(NamedTuple):
    """A transformation over an iterator of records, with the fields it adds and the columns it drops."""

    transform: Callable[[Iterable[Record]], Iterable[Record]]
    adds: str
    drops: tuple[str, ...] = ()


def apply_steps(df: DataFrame, *steps: Step) -> DataFrame:
    """Chain steps in a single Python worker to avoid serializing intermediate records to the JVM."""
    schema = df.schema
    for step in steps:
        schema = extend_schema(schema, step.adds, step.drops)

    def run_steps(records: Iterable[Record]) -> Iterable[Record]:
        for step in steps:
            records = step.transform(records)
        return records

    return map_records(df, run_steps, schema)


def for_each_record(df: DataFrame, func: Callable[[Record], None]) -> None:
    """Call ``func`` on each row on the executors. It must be idempotent because tasks can be retried."""
    flat_map_records(df, lambda row: func(row) or (), "nothing int").count()


def _is_numeric_list(data_type: pa.DataType) -> bool:
    if not pa.types.is_list(data_type):
        return False
    element_type = data_type.value_type
    return (
        pa.types.is_integer(element_type)
        or pa.types.is_floating(element_type)
        or _is_numeric_list(element_type)
    )


def _get_column_values(column: pa.Array) -> Iterable:
    """Return a column's values, exposing numeric lists and matrices (lists of equal-length lists) as NumPy views.

    Views avoid one Python object per element. A null list becomes an empty view. Binary values are copied lazily.
    """
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return (scalar.as_py() for scalar in column)
    if not _is_numeric_list(column.type):
        return column.to_pylist()
    elements = column.flatten()
    if pa.types.is_list(elements.type):
        widths = pc.unique(pc.list_value_length(elements)).to_pylist()
        if len(widths) > 1:
            raise ValueError(f"the rows of a matrix must be equally long, not {widths}")
        values = elements.flatten().to_numpy().reshape(len(elements), sum(widths))
    else:
        values = elements.to_numpy()
    end_offsets = np.cumsum(
        pc.list_value_length(column).fill_null(0).to_numpy()
    ).tolist()
    return [values[start:end] for start, end in pairwise([0, *end_offsets])]


def _to_records(batches: Batches) -> Iterator[Record]:
    for batch in batches:
        column_names = batch.schema.names
        for values in zip(*map(_get_column_values, batch.columns)):
            yield dict(zip(column_names, values))


def _to_arrow_array(values: tuple, data_type: pa.DataType) -> pa.Array:
    """Build an Arrow array, converting NumPy matrices to nested list arrays without intermediate Python lists."""
    matrices = [
        value for value in values if isinstance(value, np.ndarray) and value.ndim == 2
    ]
    if not matrices:
        return pa.array(values, data_type)
    stacked = np.concatenate(matrices)
    inner_lists = pa.ListArray.from_arrays(
        np.arange(len(stacked) + 1) * stacked.shape[1], stacked.ravel()
    )
    offsets = np.cumsum([0] + [0 if value is None else len(value) for value in values])
    null_mask = pa.array([value is None for value in values])
    return pa.ListArray.from_arrays(offsets, inner_lists, mask=null_mask).cast(
        data_type
    )


def _estimate_payload_bytes(value: Any) -> int:
    """Estimate the memory used by samples, scores or nested lists such as beams. Numeric lists are not traversed."""
    if isinstance(value, np.ndarray):
        return value.nbytes
    if isinstance(value, dict):
        return sys.getsizeof(value) + sum(map(_estimate_payload_bytes, value.values()))
    if isinstance(value, list) and value and not isinstance(value[0], (int, float)):
        return sys.getsizeof(value) + sum(map(_estimate_payload_bytes, value))
    return sys.getsizeof(value)


def _to_batches(records: Iterable[Record], schema: pa.Schema) -> Batches:
    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            list(map(_to_arrow_array, zip(*rows), schema.types)), schema=schema
        )

    column_names = schema.names
    payload_columns = [
        field.name
        for field in schema
        if pa.types.is_binary(field.type) or pa.types.is_list(field.type)
    ]
    buffered_rows, buffered_bytes = [], 0
    for record in records:
        buffered_rows.append(tuple(map(record.get, column_names)))
        buffered_bytes += sum(
            _estimate_payload_bytes(record.get(name)) for name in payload_columns
        )
        if len(buffered_rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield build_batch(buffered_rows)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield build_batch(buffered_rows)
