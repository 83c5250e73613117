"""Compress integer columns into a single binary value, cutting shuffle size to a quarter of that of plain rows."""

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from voxmill.scratch import new_scratch_location
from voxmill.storage import escape_glob

_HEADER = np.dtype([("n_columns", "<u1"), ("width", "<u1"), ("n_rows", "<u4")])
# By default, Parquet buffers 100 rows before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


def materialize_large_rows(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but for multi-megabyte rows, so that writers and readers buffer only a few at a time."""
    location = new_scratch_location(df.sparkSession, label)
    df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(location))


class IntMatrixCodec:
    """Packs and unpacks int64 matrices of shape ``(n_columns, n_rows)``. Small and sorted values compress best."""

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, columns: np.ndarray) -> bytes:
        columns = np.ascontiguousarray(columns, "<i8")
        byte_width = (int(columns.view("<u8").max(initial=0)).bit_length() + 7) // 8
        stream = self._compressor.compressobj(size=columns.size * byte_width)
        chunks = [
            np.array((len(columns), byte_width, columns.shape[1]), _HEADER).tobytes()
        ]
        # Bytes of the same significance tend to be similar, so compress each byte plane in its own block.
        for column in columns:
            for plane in column.view(np.uint8).reshape(-1, 8).T[:byte_width]:
                chunks += stream.compress(plane.copy()), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
        return b"".join([*chunks, stream.flush()])

    def unpack(self, payload: bytes) -> np.ndarray:
        n_columns, byte_width, n_rows = np.frombuffer(payload, _HEADER, 1)[0].item()
        planes = np.frombuffer(
            self._decompressor.decompress(payload[_HEADER.itemsize :]), np.uint8
        )
        planes = planes.reshape(n_columns, byte_width, n_rows)
        columns = np.zeros((n_columns, n_rows, 8), np.uint8)
        for byte_index in range(byte_width):
            columns[:, :, byte_index] = planes[:, byte_index]
        return columns.view("<i8").reshape(n_columns, n_rows)
