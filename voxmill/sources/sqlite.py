"""SQLite table reader for migrating a corpus from a single machine."""

import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from voxmill.schemas import INPUT_TABLES
from voxmill.tasks import Record, flat_map_records

# SQLite stores booleans as integers and timestamps as UTC strings.
_STORAGE_TYPES = {BooleanType(): LongType(), TimestampType(): StringType()}


def read_sqlite_table(
    spark: SparkSession, path: str, name: str, rows_per_task: int = 500_000
) -> DataFrame:
    """Read an input table, partitioned by rowid range. ``path`` must be accessible from every executor."""
    schema = INPUT_TABLES[name]
    uri = f"{Path(path).absolute().as_uri()}?mode=ro"
    with closing(sqlite3.connect(uri, uri=True)) as driver_connection:
        min_rowid, max_rowid, n_rows = driver_connection.execute(
            f"SELECT min(rowid), max(rowid), count(*) FROM {name}"
        ).fetchone()
    n_ranges = math.ceil(n_rows / rows_per_task)

    def read_range(task: Record) -> Iterator[Record]:
        bounds = [
            min_rowid + (max_rowid + 1 - min_rowid) * index // n_ranges
            for index in (task["id"], task["id"] + 1)
        ]
        query = f"SELECT {', '.join(schema.names)} FROM {name} WHERE rowid >= ? AND rowid < ?"
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            yield from (
                dict(zip(schema.names, row))
                for row in connection.execute(query, bounds)
            )

    storage_schema = StructType(
        [
            StructField(field.name, _STORAGE_TYPES.get(field.dataType, field.dataType))
            for field in schema
        ]
    )
    raw_df = flat_map_records(
        spark.range(n_ranges, numPartitions=max(n_ranges, 1)),
        read_range,
        storage_schema,
    )
    utc_columns = {
        field.name: F.concat(field.name, F.lit("Z"))
        for field in schema
        if field.dataType == TimestampType()
    }
    return raw_df.withColumns(utc_columns).select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
