"""Distributed listing, reading and writing of media directory trees.

Spark's ``binaryFile`` source is unsuitable here. It skips empty files and names that start with ``_``, which video
ids can, and it holds the entire listing on the driver.
"""

import hashlib
import posixpath
from collections.abc import Iterator
from functools import partial

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.functions.text import file_name, parent_dir_name
from voxmill.operators.audio import derive_output_path
from voxmill.operators.media import (
    repartition_files,
    has_content_column,
    repartition_by_column,
)
from voxmill.scratch import materialize, new_scratch_location
from voxmill.storage import (
    Storage,
    read_chunks,
    parse_location,
    resolve_task_filesystem,
    write_file_atomically,
)
from voxmill.tasks import Record, flat_map_records, for_each_record

# The downloader's list of completed downloads, stored in each channel's folder.
ARCHIVE_FILE_NAME = "downloaded.txt"

# Folders down to this depth are distributed across tasks; deeper ones are listed recursively within a task.
_PARALLEL_LISTING_DEPTH = 2
# Folder entries have a null n_bytes.
_ENTRY_FIELDS = "location string, n_bytes bigint, modified_at timestamp"


def _list_folder(entry: Record, recursive: bool) -> Iterator[Record]:
    if entry.get("n_bytes") is not None:
        yield entry
        return
    filesystem, path = resolve_task_filesystem(entry["location"])
    for file_info in filesystem.get_file_info(
        arrow_fs.FileSelector(path, recursive=recursive)
    ):
        location = entry["location"] + file_info.path.removeprefix(path)
        if file_info.is_file:
            yield {
                "location": location,
                "n_bytes": file_info.size,
                "modified_at": file_info.mtime,
            }
        elif file_info.type == arrow_fs.FileType.Directory and not recursive:
            yield {"location": location}


def list_files(spark: SparkSession, folder: str, mount: str | None = None) -> DataFrame:
    """List files recursively, returning a snapshot of their ``path``, ``location``, ``n_bytes`` and ``modified_at``.

    ``path`` is the location without the ``mount`` prefix, which defaults to the folder's scheme and authority.
    """
    folder = Storage(spark).qualify(folder)
    mount = parse_location(folder)[0] if mount is None else mount
    if not folder.startswith(mount):
        raise ValueError(f"{folder} is not beneath {mount}")
    entries = spark.range(1, numPartitions=1).select(F.lit(folder).alias("location"))
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        if depth:
            entries = entries.repartition(
                spark.sparkContext.defaultParallelism, "location"
            )
        entries = flat_map_records(
            entries,
            partial(_list_folder, recursive=depth == _PARALLEL_LISTING_DEPTH),
            _ENTRY_FIELDS,
        )
    return materialize(
        entries.select(F.substr("location", F.lit(len(mount) + 1)).alias("path"), "*"),
        "listing",
    )


def ensure_file_backed(media: DataFrame) -> DataFrame:
    """Return media that supports range reads from any task, writing inline ``content`` to scratch files if needed."""
    if not has_content_column(media):
        return media
    folder = new_scratch_location(media.sparkSession, "files")

    def write_scratch_file(file: Record) -> list[Record]:
        location = derive_output_path(file["path"], folder)
        write_file_atomically(location, [file["content"]])
        return [{"location": location, "n_bytes": len(file["content"])}]

    return materialize(
        flat_map_records(media, write_scratch_file, f"path string, {_ENTRY_FIELDS}"),
        "files",
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return the path, parent folder name, size and MD5 checksum of each listed file."""

    def compute_checksum(file: Record) -> list[Record]:
        digest = hashlib.md5()
        for chunk in read_chunks(file["location"]):
            digest.update(chunk)
        return [{"content_md5": digest.hexdigest()}]

    checksums = flat_map_records(
        repartition_files(files),
        compute_checksum,
        "path string, n_bytes bigint, content_md5 string",
    )
    return checksums.select(
        "path", parent_dir_name("path").alias("folder"), "n_bytes", "content_md5"
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read the download archives in a file listing as (folder, line) rows."""

    def read_line_batches(file: Record) -> Iterator[Record]:
        partial_line = b""
        for chunk in read_chunks(file["location"]):
            *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
            yield {"lines": complete_lines}
        yield {"lines": [partial_line]}

    archives = repartition_files(files.filter(file_name("path") == ARCHIVE_FILE_NAME))
    line_batches = flat_map_records(
        archives, read_line_batches, "path string, lines array<binary>"
    )
    line = F.explode(F.col("lines").cast("array<string>"))
    return line_batches.select(
        parent_dir_name("path").alias("folder"), line.alias("line")
    )


def restore_files(media: DataFrame, mount: str, names_only: bool = False) -> None:
    """Write each (path, content) row to that path under ``mount``. With ``names_only``, create empty files."""

    def restore_file(file: Record) -> None:
        if ".." in file["path"].split("/"):
            raise ValueError(f"{file['path']} leads out of the folder")
        write_file_atomically(
            f"{mount}/{file['path'].lstrip('/')}",
            [] if names_only else [file["content"]],
        )

    Storage(media.sparkSession).make_folder(mount)
    for_each_record(
        media.select("path") if names_only else media.select("path", "content"),
        restore_file,
    )


def move_files(files: DataFrame, root: str, folder: str) -> None:
    """Move each ``location`` under ``root`` to the same relative path under ``folder``, skipping missing files."""

    def move_file(file: Record) -> None:
        relative_path = file["location"].removeprefix(f"{root}/")
        if relative_path == file["location"] or ".." in relative_path.split("/"):
            raise ValueError(f"{file['location']} is not beneath {root}")
        (filesystem, source), (_, target) = resolve_task_filesystem(
            file["location"]
        ), resolve_task_filesystem(f"{folder}/{relative_path}")
        if [
            file_info.is_file
            for file_info in filesystem.get_file_info([source, target])
        ] == [True, False]:
            filesystem.create_dir(posixpath.dirname(target))
            filesystem.move(source, target)

    for_each_record(
        repartition_by_column(files.select("location"), "location"), move_file
    )
