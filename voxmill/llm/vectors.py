"""Convert vector columns to bounded-size NumPy matrices inside Spark tasks.

A column holds either numeric arrays or *packed* integer vectors. The packed format is one header byte with the
smallest element size that fits every element, followed by the elements in little-endian order. Equal vectors have
identical encodings. Spark hashes, shuffles and stores a packed vector as a single compact value, which avoids the
per-element cost of an array.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.llm.batches import sizes_to_offsets
from voxmill.llm.lattice import from_raw_bytes, to_raw_bytes
from voxmill.tasks import ship_package

_ENTRIES_PER_BATCH = 1 << 17
_ENTRY_SIZES = np.array([1, 2, 4, 8])
_INT64_INFO = np.iinfo(np.int64)


class VectorBlock(NamedTuple):
    """A batch of zero-padded vectors. Incomplete vectors (null, or with a null or non-finite element) are all zeros."""

    matrix: np.ndarray
    lengths: np.ndarray
    is_complete: np.ndarray


def _to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _block_from_lists(
    vectors: pa.Array, lengths: np.ndarray, width: int
) -> VectorBlock:
    elements = vectors.flatten()
    width = max(width, lengths.max())
    values = (
        elements.fill_null(0)
        .to_numpy()
        .astype(np.int64 if pa.types.is_integer(elements.type) else np.float64)
    )
    is_invalid = ~np.isfinite(values) | np.asarray(elements.is_null())
    is_complete = np.asarray(vectors.is_valid()) & ~_to_padded_matrix(
        is_invalid, lengths, width
    ).any(axis=1)
    matrix = _to_padded_matrix(values, lengths, width)
    matrix[~is_complete] = 0
    return VectorBlock(matrix, lengths, is_complete)


def _unpack_block(vectors: pa.Array, n_bytes: np.ndarray, width: int) -> VectorBlock:
    byte_matrix = _to_padded_matrix(
        to_raw_bytes(vectors.fill_null(b""))[0], n_bytes, max(n_bytes.max(), 1)
    )
    item_sizes = byte_matrix[:, 0]
    lengths = np.maximum(n_bytes - 1, 0) // np.maximum(item_sizes, 1)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    for size in np.unique(item_sizes[lengths > 0]).tolist():
        row_indices = np.flatnonzero(item_sizes == size)
        max_length = lengths[row_indices].max()
        matrix[row_indices, :max_length] = byte_matrix[
            row_indices, 1 : 1 + max_length * size
        ].view(f"<i{size}")
    return VectorBlock(matrix, lengths, n_bytes > 0)


def _pack_block(block: VectorBlock) -> pa.Array:
    magnitudes = np.maximum(
        block.matrix.max(axis=1, initial=0), ~block.matrix.min(axis=1, initial=0)
    )
    item_sizes = _ENTRY_SIZES[
        np.searchsorted(1 << 8 * _ENTRY_SIZES[:-1] - 1, magnitudes, "right")
    ]
    byte_matrix = np.zeros(
        (len(item_sizes), 1 + block.matrix.shape[1] * item_sizes.max()), np.uint8
    )
    byte_matrix[:, 0] = item_sizes
    for size in np.unique(item_sizes).tolist():
        payload = block.matrix[item_sizes == size].astype(f"<i{size}").view(np.uint8)
        byte_matrix[item_sizes == size, 1 : 1 + payload.shape[1]] = payload
    n_bytes = (1 + block.lengths * item_sizes) * block.is_complete
    packed = byte_matrix[np.arange(byte_matrix.shape[1]) < n_bytes[:, None]]
    return pc.if_else(
        block.is_complete,
        from_raw_bytes(packed, sizes_to_offsets(n_bytes)).cast(pa.binary()),
        None,
    )


def blocks_of(vectors: pa.Array, width: int = 0) -> Iterator[VectorBlock]:
    """Yield a column's vectors in order as int64 or float64 blocks with at least ``width`` dimensions."""
    is_packed = pa.types.is_binary(vectors.type) or pa.types.is_large_binary(
        vectors.type
    )
    lengths = (
        (pc.binary_length if is_packed else pc.list_value_length)(vectors)
        .fill_null(0)
        .to_numpy()
    )
    # With fewer rows than dimensions, accumulating the per-block matrix products would cost more than computing them.
    n_rows = max(
        _ENTRIES_PER_BATCH // (lengths.max(initial=width) + 1), min(width, 1024), 1
    )
    for start in range(0, len(vectors), n_rows):
        row_slice = slice(start, start + n_rows)
        yield (_unpack_block if is_packed else _block_from_lists)(
            vectors[row_slice], lengths[row_slice], width
        )


def to_list_array(
    matrix: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.ListArray:
    mask = None if is_valid is None else pa.array(~is_valid)
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel(), mask=mask
    )


def _quantize_matrix(matrix: np.ndarray, steps: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        floored = np.floor(matrix * float(steps))
    quantized = np.clip(
        floored, _INT64_INFO.min, np.nextafter(float(_INT64_INFO.max), 0)
    ).astype(np.int64)
    quantized[floored >= float(_INT64_INFO.max)] = _INT64_INFO.max
    return quantized


def pack_quantized(vectors: pa.Array, steps: int) -> pa.Array:
    """Pack each vector as ``floor(steps * element)``, clamped to the int64 range. Incomplete vectors become null."""
    return pa.concat_arrays(
        [
            _pack_block(block._replace(matrix=_quantize_matrix(block.matrix, steps)))
            for block in blocks_of(vectors)
        ]
    )


def with_quantized(
    df: DataFrame, input_col: str, output_col: str, steps: int
) -> DataFrame:
    """Add ``output_col`` with the result of applying ``pack_quantized`` to ``input_col``."""

    def quantize(vectors: pa.Array) -> pa.Array:
        return pack_quantized(vectors, steps)

    ship_package(df.sparkSession)
    return df.withColumn(output_col, F.arrow_udf(quantize, "binary")(input_col))
