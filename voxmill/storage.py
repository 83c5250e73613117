"""Shared storage access, using Hadoop on the driver and Arrow in Python tasks.

A *location* is a plain path or ``scheme://authority/path``. It is never percent-encoded, so file names
may contain ``%``, ``#`` or spaces.
"""

import mmap
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_LOCATION = re.compile(
    r"(?P<volume>[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?)?(?P<path>.*)", re.DOTALL
)
_CHUNK_BYTES = 1 << 20

# Spark's readers ignore names that start with "_".
UNFINISHED_FOLDER = "_unfinished"
REPLACED_FOLDER = "_replaced"

FAN_OUT_LEVELS = 2


def parse_location(location: str) -> tuple[str, str]:
    """Split a location into ``scheme://authority`` (empty for a plain path) and the path."""
    parts = _LOCATION.fullmatch(location)
    return parts["volume"] or "", parts["path"]


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def fan_out_path(folder: str, name: str, levels: int = FAN_OUT_LEVELS) -> str:
    """Return the sharded path ``folder/ab/cd/abcd...`` of a hash-named file, to stay within per-folder entry limits."""
    return "/".join(
        [folder, *(name[2 * level : 2 * level + 2] for level in range(levels)), name]
    )


def escape_glob(location: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


class Storage:
    """Driver-side file operations for any Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _open(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def qualify(self, location: str) -> str:
        """Return the fully qualified location, including the scheme, so it resolves the same way on every node."""
        filesystem, path = self._open(location)
        return filesystem.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        filesystem, path = self._open(location)
        return filesystem.exists(path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted locations that match a glob pattern. Only suitable for a small number of matches."""
        filesystem, path = self._open(pattern)
        return sorted(
            status.getPath().toString() for status in filesystem.globStatus(path) or ()
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last name, in sorted order, that matches a glob pattern."""
        filesystem, path = self._open(pattern)
        matches = filesystem.globStatus(path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self, location: str) -> None:
        filesystem, path = self._open(location)
        filesystem.mkdirs(path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        filesystem, path = self._open(f"{parent}/{unique_name(prefix)}")
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        return filesystem.makeQualified(path).toString()

    @contextmanager
    def working_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        location = f"{parent}/{unique_name(prefix)}"
        filesystem, path = self._open(location)
        filesystem.mkdirs(path)
        try:
            yield location
        finally:
            filesystem.delete(path, True)

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write a small file, which must not already exist."""
        filesystem, path = self._open(location)
        with closing(filesystem.create(path, False)) as stream:
            stream.write(content)

    def read_bytes(self, location: str) -> bytes:
        filesystem, path = self._open(location)
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        filesystem, path = self._open(target)
        if filesystem.exists(path):
            raise FileExistsError(target)
        filesystem.mkdirs(path.getParent())
        if not filesystem.rename(self._path(source), path):
            raise OSError(f"could not rename {source} to {target}")


@lru_cache(maxsize=32)
def _connect_filesystem(volume: str) -> tuple[arrow_fs.FileSystem, str]:
    if volume in ("", "file:", "file://"):
        return arrow_fs.LocalFileSystem(), ""
    filesystem, root = arrow_fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", volume) + "/"
    )
    return filesystem, root.rstrip("/")


def resolve_task_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a location to an Arrow file system and a path on it."""
    volume, path = parse_location(location)
    filesystem, root = _connect_filesystem(volume)
    return filesystem, root + path


def write_file_atomically(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file from a task. It only becomes visible at ``location`` once it is complete."""
    filesystem, path = resolve_task_filesystem(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/{unique_name('.unfinished')}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)


def iter_chunks(file: BinaryIO) -> Iterator[bytes]:
    while chunk := file.read(_CHUNK_BYTES):
        yield chunk


def spill_to_temp_file(chunks: Iterable[bytes] = ()) -> BinaryIO:
    """Spill data that may not fit in memory to a task-local temp file, returned at offset 0 and deleted on close."""
    file = tempfile.TemporaryFile()
    file.writelines(chunks)
    file.flush()
    file.seek(0)
    return file


def read_chunks(location: str) -> Iterator[bytes]:
    filesystem, path = resolve_task_filesystem(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from iter_chunks(stream)


def read_whole_file(location: str) -> bytes:
    return b"".join(read_chunks(location))


def write_arrays(location: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named one-dimensional arrays from a task to an Arrow IPC file that ``map_arrays`` can read."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    write_file_atomically(location, [sink.getvalue()])


def map_arrays(location: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays in a file, so only the pages that are accessed are read.

    A local or mounted file is mapped in place, and all workers on a node share its pages. A remote file is first
    copied to an anonymous local temp file, which lives as long as the arrays do.
    """
    filesystem, path = resolve_task_filesystem(location)
    is_local = isinstance(filesystem, arrow_fs.LocalFileSystem)
    with (
        open(path, "rb") if is_local else spill_to_temp_file(read_chunks(location))
    ) as file:
        mapped_file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    batch = pa.ipc.open_file(pa.py_buffer(mapped_file)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
