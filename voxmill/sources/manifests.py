"""Readers and writers for manifests: UTF-8 TSV with a header, booleans as 1 or 0 and nulls as empty fields.

Fields containing tabs, quotes or line breaks are quoted, with embedded quotes doubled. A manifest is written as a
folder of part files, each with a header. On overwrite, the previous manifest moves to a sibling ``_replaced`` folder.
"""

import posixpath
import re
from collections.abc import Sequence

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from voxmill.functions.manifest import (
    is_empty_or_header,
    get_record_error,
    split_fields,
    cast_field,
)
from voxmill.operators.rows import range_partition_and_sort, with_columns_once
from voxmill.schemas import MANIFEST
from voxmill.scratch import materialize
from voxmill.sources.records import read_records
from voxmill.sources.text_files import (
    PART_FILE_PATTERN,
    number_lines,
    scan_lines,
    source_file,
)
from voxmill.storage import (
    REPLACED_FOLDER,
    UNFINISHED_FOLDER,
    Storage,
    escape_glob,
    resolve_task_filesystem,
    unique_name,
    write_file_atomically,
)
from voxmill.tasks import Record, for_each_record

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the CSV reader uses NUL as charToEscapeQuoteEscaping, and drops it from quoted fields.
_TSV_READ_OPTIONS = _TSV_OPTIONS | {
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def _get_boolean_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if field.dataType == BooleanType()]


def _create_tsv_writer(rows: DataFrame) -> DataFrameWriter:
    encoded_df = rows.withColumns(
        {
            field.name: F.col(field.name).cast("int")
            for field in _get_boolean_fields(rows.schema)
        }
    )
    return encoded_df.write.format("csv").options(
        emptyValue="", extension="tsv", **_TSV_OPTIONS
    )


def _beside(location: str, folder: str) -> str:
    parent, name = posixpath.split(location)
    return f"{parent}/{folder}/{unique_name(name)}"


def write_manifest(rows: DataFrame, location: str) -> None:
    """Write a DataFrame as a manifest. An existing manifest is replaced only after the new one is fully written."""
    storage = Storage(rows.sparkSession)
    location = storage.qualify(location)
    if not location.endswith(".tsv") and storage.exists(location):
        raise FileExistsError(f"{location} exists and is not named like a manifest")
    staging_location = _beside(location, UNFINISHED_FOLDER)
    _create_tsv_writer(rows).save(staging_location)
    if storage.exists(location):
        storage.rename(location, _beside(location, REPLACED_FOLDER))
    storage.rename(staging_location, location)


def write_manifests(
    records: DataFrame, targets: DataFrame, order_by: str, staging_folder: str
) -> None:
    """Write multiple manifests in one job, partitioning records by ``target`` and sorting them by ``order_by``.

    ``targets`` lists every ``target`` with a ``has_records`` flag; targets without records get a header-only manifest.
    ``staging_folder`` must be on the same file system as the targets.
    """
    run_id = unique_name("manifests")
    staging_location = f"{Storage(records.sparkSession).qualify(staging_folder)}/{UNFINISHED_FOLDER}/{run_id}"
    header = "\t".join(MANIFEST.names).encode() + b"\n"

    def exists(location: str) -> bool:
        filesystem, path = resolve_task_filesystem(location)
        return filesystem.get_file_info(path).type != arrow_fs.FileType.NotFound

    def move(source: str, target: str) -> None:
        filesystem, path = resolve_task_filesystem(target)
        filesystem.create_dir(posixpath.dirname(path))
        filesystem.move(resolve_task_filesystem(source)[1], path)

    def commit_manifest(manifest: Record) -> None:
        staged_partition = f"{staging_location}/key={manifest['key']}"
        target = manifest["target"]
        # The marker file makes task retries idempotent: it shows that this run already committed the manifest.
        if exists(f"{target}/_{run_id}"):
            return
        if not manifest["has_records"]:
            write_file_atomically(f"{staged_partition}/part-00000-empty.tsv", [header])
        write_file_atomically(f"{staged_partition}/_{run_id}", [])
        if exists(target):
            move(target, _beside(target, REPLACED_FOLDER))
        move(staged_partition, target)

    sorted_df = range_partition_and_sort(
        records.withColumn("key", F.md5("target")), "key", order_by
    )
    _create_tsv_writer(sorted_df.select("key", *MANIFEST.names)).partitionBy(
        "key"
    ).save(staging_location)
    for_each_record(
        targets.select("target", "has_records", F.md5("target").alias("key")),
        commit_manifest,
    )


def _are_small_part_files(spark: SparkSession, patterns: Sequence[str]) -> bool:
    """Return whether all matching files are Spark part files no larger than one input split."""
    size_match = re.match(
        r"\s*(\d+)([kmgtp]?)",
        spark.conf.get("spark.sql.files.maxPartitionBytes").lower(),
    )
    is_small = F.col("length") <= int(size_match[1]) * 1024 ** ["", *"kmgtp"].index(
        size_match[2]
    )
    files = spark.read.format("binaryFile").load(list(patterns))
    return files.filter(~(is_small & F.col("path").rlike(PART_FILE_PATTERN))).isEmpty()


def _read_in_splits(
    spark: SparkSession, patterns: Sequence[str], schema: StructType
) -> DataFrame:
    records = read_records(spark, patterns, skip_headers=True).filter(
        F.col("line") != ""
    )
    error = F.raise_error(
        F.format_string("line %d of %s is not a record", "line_no", "file_path")
    )
    field_count_check = F.when(F.array_size("fields") == len(schema), True).otherwise(
        error
    )
    typed_columns = (
        cast_field(F.get("fields", position), field, strict=True)
        for position, field in enumerate(schema)
    )
    return (
        with_columns_once(records, fields=split_fields(F.col("line")))
        .filter(field_count_check)
        .select("file_path", *typed_columns)
    )


def read_manifests(
    spark: SparkSession, patterns: Sequence[str], schema: StructType = MANIFEST
) -> DataFrame:
    """Read well-formed manifests, whose quoted fields may span lines, adding each record's ``file_path``.

    Large files are split across tasks. Small part files are read directly, without scanning for record boundaries.
    """
    if not _are_small_part_files(spark, patterns):
        return _read_in_splits(spark, patterns, schema)
    boolean_fields = _get_boolean_fields(schema)
    read_schema = StructType(
        [
            StructField(field.name, StringType()) if field in boolean_fields else field
            for field in schema
        ]
    )
    raw_df = (
        spark.read.schema(read_schema).options(**_TSV_READ_OPTIONS).csv(list(patterns))
    )
    typed_columns = [
        (
            cast_field(F.col(field.name), field)
            if field in boolean_fields
            else F.col(field.name)
        )
        for field in schema
    ]
    return raw_df.select(source_file().alias("file_path"), *typed_columns)


def read_manifest(
    spark: SparkSession, location: str, schema: StructType = MANIFEST
) -> DataFrame:
    """Read a manifest written by ``write_manifest``. Values round-trip, except that empty strings become null."""
    return read_manifests(spark, [escape_glob(location)], schema).drop("file_path")


def parse_manifest_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, which holds a full record, into ``is_record``, typed fields, ``problem`` and ``detail``.

    Headers and empty lines count as neither records nor errors. The typed fields are null when ``is_record`` is
    false. For malformed rows, ``detail`` holds the raw line.
    """
    fields = F.col("fields")
    split_df = with_columns_once(lines, fields=split_fields(F.col("line")))
    validated_df = with_columns_once(
        split_df, is_skipped=is_empty_or_header(fields), fault=get_record_error(fields)
    )
    is_record = F.col("fault").isNull()
    is_malformed = F.col("fault").isNotNull() & ~F.col("is_skipped")
    return validated_df.select(
        *(name for name in lines.columns if name != "line"),
        is_record.alias("is_record"),
        *(
            cast_field(F.when(is_record, F.get(fields, position)), field)
            for position, field in enumerate(MANIFEST)
        ),
        F.when(is_malformed, F.col("fault")).alias("problem"),
        F.when(is_malformed, F.col("line")).alias("detail"),
    )


def scan_manifests(
    spark: SparkSession, patterns: Sequence[str], by_line: bool = False
) -> DataFrame:
    """Eagerly read and validate manifests with ``parse_manifest_lines``, adding ``file_path`` and ``line_no``.

    Large files are split across tasks. Quoted fields may span lines, as they do in this library's exports. Set
    ``by_line`` to treat each line as one record, so that two unbalanced quotes cannot merge the lines between them.
    """
    if by_line:
        return number_lines(parse_manifest_lines(scan_lines(spark, patterns)))
    return materialize(parse_manifest_lines(read_records(spark, patterns)), "records")
