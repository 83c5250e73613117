"""Batch and streaming readers for input tables, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voxmill.schemas import INPUT_TABLES
from voxmill.storage import escape_glob

MAX_BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files matching ``pattern`` in size-limited micro-batches, regardless of age."""
    options = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    return stream_files(
        spark, f"{escape_glob(folder)}/{{{name}.parquet}}", INPUT_TABLES[name]
    )
