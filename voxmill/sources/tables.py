"""Parquet tables with atomic commits.

Spark writes each change to a hidden staging folder, and a single rename commits it. This requires a file system with
atomic folder renames, as streaming checkpoints do, and a single writer per table. Data is never deleted.
"""

import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from voxmill.sources.inputs import stream_files
from voxmill.storage import (
    REPLACED_FOLDER,
    UNFINISHED_FOLDER,
    Storage,
    escape_glob,
    unique_name,
)

# Placeholder file id for all base files, and the name of the batch that replaces them once any base row changes.
_ADOPTED_LABEL = "adopted"
# Number of versions a stream retains, which gives readers that many batches to finish with one.
RETAINED_VERSIONS = 8
_RETIRED_PER_FOLDER = 10_000


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to a schema by name. Missing columns become null, and unknown columns raise an error."""
    input_columns = df.columns
    if unknown_columns := [name for name in input_columns if name not in schema.names]:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    missing_columns = {
        field.name: F.lit(None) for field in schema if field.name not in input_columns
    }
    return df.withColumns(missing_columns).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(*(f"NULL AS {name}" for name in schema.names))
        .to(schema)
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    spark: SparkSession
    location: str
    schema: StructType
    # Location of existing Parquet data that provides the table's initial rows. It is read in place.
    base: str | None = None

    def _initial_rows(self) -> DataFrame:
        return (
            self._scan(self.base, self.schema)
            if self.base
            else create_empty_df(self.spark, self.schema)
        )

    def _publish(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        staging_folder = f"{self.location}/{UNFINISHED_FOLDER}/{unique_name('write')}"
        df.write.partitionBy(*partition_by).parquet(staging_folder)
        Storage(self.spark).rename(staging_folder, folder)

    def _retire(self, folder: str, sequence_number: int) -> None:
        """Archive an obsolete numbered folder under ``_replaced``, if it still exists."""
        storage = Storage(self.spark)
        archive_folder = f"{self.location}/{REPLACED_FOLDER}/{sequence_number // _RETIRED_PER_FOLDER}"
        if storage.exists(folder):
            storage.rename(folder, f"{archive_folder}/{posixpath.basename(folder)}")

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(escape_glob(folder))


@dataclass(frozen=True)
class AppendTable(Table):
    """A table with batch appends and file-level copy-on-write updates. Any Parquet reader can read it."""

    partition_by: Sequence[str] = ()

    def _batch_folder(self, batch: str | int) -> str:
        return f"{self.location}/batch={batch}"

    @property
    def _file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

    @property
    def _stored_schema(self) -> StructType:
        """The data columns followed by the partition columns."""
        partition_fields = [
            StructField("batch", StringType()),
            *(self.schema[name] for name in self.partition_by),
        ]
        return StructType([*self._file_schema, *partition_fields])

    @property
    def _depth(self) -> int:
        """The number of path segments from the table root to a file. Its id is that relative path, percent-encoded."""
        return len(self.partition_by) + 2

    def _own_columns(self, stored_df: DataFrame, *extra_exprs: str) -> DataFrame:
        # Partition paths cannot represent the empty string, so it is read back as null.
        return stored_df.selectExpr(*self.schema.names, *extra_exprs).fillna(
            "", list(self.partition_by)
        )

    def _rows_by_file(self, folder: str) -> DataFrame:
        file_expr = f"substring_index(_metadata.file_path, '/', -{self._depth}) AS file"
        return self._own_columns(self._scan(folder, self._stored_schema), file_expr)

    def _beside(self, folder: str, name: str) -> str:
        return f"{posixpath.dirname(self.location)}/{folder}/{name}"

    @property
    def _revision(self) -> str:
        """The folder for a committed revision's files until they are moved into place. They take precedence on read."""
        return self._beside("_next", posixpath.basename(self.location))

    def _waiting_files(self) -> list[str]:
        locations = self._scan(self._revision, self._stored_schema).inputFiles()
        return ["/".join(location.split("/")[-self._depth :]) for location in locations]

    def stream(self) -> DataFrame:
        """Stream appended rows from the first batch on. Each row is emitted once, with its values at read time."""
        stream_df = stream_files(
            self.spark, escape_glob(self.location), self._stored_schema
        )
        return self._own_columns(stream_df.where(F.col("batch") != _ADOPTED_LABEL))

    def read_by_file(self) -> DataFrame:
        """Like ``read``, with a ``file`` column that identifies each row's data file."""
        storage, dfs = Storage(self.spark), []
        if storage.exists(self.location):
            dfs.append(self._rows_by_file(self.location))
        if storage.exists(self._revision):
            dfs = [df.where(~F.col("file").isin(self._waiting_files())) for df in dfs]
            dfs.append(self._rows_by_file(self._revision))
        if not dfs or (self.base and not self.has_batch(_ADOPTED_LABEL)):
            dfs.insert(
                0, self._initial_rows().withColumn("file", F.lit(_ADOPTED_LABEL))
            )
        return reduce(DataFrame.unionByName, dfs)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later appends do not affect it, but a revision invalidates it."""
        return self.read_by_file().drop("file")

    def has_batch(self, batch: str | int) -> bool:
        return any(
            Storage(self.spark).exists(f"{folder}/batch={batch}")
            for folder in (self.location, self._revision)
        )

    def read_batch(self, batch: str | int) -> DataFrame:
        return self._own_columns(
            self._scan(self._batch_folder(batch), self._stored_schema)
        )

    def append(self, df: DataFrame, batch: str | int | None = None) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored. Idempotent for a named batch."""
        batch = uuid.uuid4().hex if batch is None else batch
        self.settle()
        if not self.has_batch(batch):
            self._publish(
                conform_to_schema(df, self.schema),
                self._batch_folder(batch),
                self.partition_by,
            )
        return self.read_batch(batch)

    def _write_as_files(self, df: DataFrame, files: list[str], folder: str) -> None:
        """Write each of ``files`` under ``folder`` at its table-relative path, even if it has no rows."""
        storage = Storage(self.spark)
        staging_folder = f"{folder}/{UNFINISHED_FOLDER}"
        empty_parquet = io.BytesIO()
        pq.write_table(to_arrow_schema(self._file_schema).empty_table(), empty_parquet)
        schema = StructType([StructField("key", StringType()), *self._file_schema])
        keyed_df = (
            df.withColumn("key", F.md5("file"))
            .to(schema)
            .repartition(len(files), "key")
        )
        keyed_df.write.option("maxRecordsPerFile", 0).partitionBy("key").parquet(
            staging_folder
        )
        for file in files:
            partition_folder = (
                f"{staging_folder}/key={hashlib.md5(file.encode()).hexdigest()}"
            )
            target = f"{folder}/{unquote(file)}"
            if part_name := storage.last_match(
                f"{escape_glob(partition_folder)}/part-*"
            ):
                storage.rename(f"{partition_folder}/{part_name}", target)
            else:
                storage.write_bytes(target, empty_parquet.getvalue())

    def revise(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the files that contain a row of ``affected_df``, a subset of ``read_by_file``.

        ``transform`` maps the rows of those files to their new rows and must preserve each row's ``file`` and
        partition. Rewritten files keep their names, so streams reading the table do not reprocess them. The update is
        atomic across all files, even if interrupted, and the old files move to ``_replaced``. The base is never
        modified: it is copied into the table in full the first time one of its rows changes.
        """
        if Storage(self.spark).exists(self._revision):
            raise RuntimeError(
                f"an earlier revision of {self.location} was stopped; call settle() first"
            )
        # Safe to collect: this is at most the file list that Spark already built to scan the table.
        affected_files = {
            row.file for row in affected_df.select("file").distinct().collect()
        }
        current_df = self.read_by_file()
        staging_folder = self._beside(UNFINISHED_FOLDER, unique_name("revision"))

        def transform_files(files: list[str]) -> DataFrame:
            is_selected = F.col("file").isin(files)
            return (
                transform(current_df.where(is_selected))
                .where(is_selected)
                .select("file", *self.schema.names)
            )

        if _ADOPTED_LABEL in affected_files:
            base_df = conform_to_schema(
                transform_files([_ADOPTED_LABEL]).drop("file"), self.schema
            )
            base_df.write.partitionBy(*self.partition_by).parquet(
                f"{staging_folder}/batch={_ADOPTED_LABEL}"
            )
        if managed_files := sorted(affected_files - {_ADOPTED_LABEL}):
            self._write_as_files(
                transform_files(managed_files), managed_files, staging_folder
            )
        if affected_files:
            Storage(self.spark).rename(staging_folder, self._revision)
            self.settle()

    def settle(self) -> None:
        """Move the files of a committed revision into place, resuming if a previous attempt was interrupted."""
        storage = Storage(self.spark)
        adopted_folder = f"{self._revision}/batch={_ADOPTED_LABEL}"
        if not storage.exists(self._revision):
            return
        if storage.exists(adopted_folder) and not storage.exists(
            self._batch_folder(_ADOPTED_LABEL)
        ):
            storage.rename(adopted_folder, self._batch_folder(_ADOPTED_LABEL))
        for file in map(unquote, self._waiting_files()):
            if storage.exists(f"{self.location}/{file}"):
                storage.rename(
                    f"{self.location}/{file}", f"{self._revision}/_before/{file}"
                )
            storage.rename(f"{self._revision}/{file}", f"{self.location}/{file}")
        storage.rename(
            self._revision,
            self._beside(
                REPLACED_FOLDER, unique_name(posixpath.basename(self.location))
            ),
        )


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A table that is fully overwritten on each write. Each version has its own folder, and reads use the latest."""

    def _version_folder(self, version: int) -> str:
        return f"{self.location}/version={version:010d}"

    def version(self) -> int:
        """Return the latest version number, which is the number of times the table has been written."""
        latest_folder = Storage(self.spark).last_match(
            f"{escape_glob(self.location)}/version=*"
        )
        return int(latest_folder.rpartition("=")[2]) if latest_folder else 0

    def _read_version(self, version: int) -> DataFrame:
        return (
            self._scan(self._version_folder(version), self.schema)
            if version
            else self._initial_rows()
        )

    def read(self) -> DataFrame:
        return self._read_version(self.version())

    def before(self, batch_id: int) -> DataFrame:
        """Read the previous micro-batch's snapshot without listing versions. Assumes one write per micro-batch."""
        return self._read_version(batch_id)

    def advance(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently write a micro-batch's snapshot and archive the version that falls out of retention."""
        folder = self._version_folder(batch_id + 1)
        expired_version = batch_id + 1 - RETAINED_VERSIONS
        if not Storage(self.spark).exists(folder):
            self._publish(conform_to_schema(df, self.schema), folder)
        if expired_version > 0:
            self._retire(self._version_folder(expired_version), expired_version)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the next version and return it as stored, including any columns not in the table schema."""
        missing_columns = sorted(set(self.schema.names) - set(df.columns))
        if missing_columns:
            raise ValueError(f"the rows have no column {', '.join(missing_columns)}")
        folder = self._version_folder(self.version() + 1)
        self._publish(df, folder)
        return self._scan(folder, df.schema)
