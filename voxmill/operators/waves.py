"""Split media into batches (*waves*) so that a job's scratch storage does not grow with its input.

Each batch is a row predicate. For a stored table it selects whole files, which Spark prunes before the scan, so
each content value is read once across all batches. Only a file larger than a batch is split by row range, and each
of its batches then skips as much data as the file's statistics allow. Planning reads paths but no content.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.aggregates import total
from voxmill.operators.media import has_content_column
from voxmill.scratch import materialize_sequentially
from voxmill.session import BATCH_SETTINGS, default_settings

# About nine hours of native-format audio, which one core processes in 15 minutes with a trained network.
BATCH_BYTES_PER_CORE = 1 << 30
# For input that is already bounded, such as a streaming micro-batch.
SINGLE_BATCH = math.inf


class _InputSplit(NamedTuple):
    """A contiguous range of rows in one of a table's data files."""

    file: str
    rows: range
    least_path: str
    greatest_path: str
    n_bytes: float


def with_source_metadata(media: DataFrame) -> DataFrame:
    """Add the columns used for batch planning: each row's location in its stored table, or else its ``n_bytes``."""
    if not has_content_column(media):
        return media
    try:
        metadata = media.metadataColumn("_metadata")
        has_row_index = "row_index" in media.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return media.withColumn("n_bytes", F.length("content"))
    return media.withColumns(
        {
            "table_file": metadata["file_path"],
            "table_file_bytes": metadata["file_size"],
            "table_split": metadata["file_block_start"] if has_row_index else F.lit(0),
            "table_row": metadata["row_index"] if has_row_index else F.lit(0),
        }
    )


def _list_input_splits(
    files: DataFrame, batch_bytes: float, weight: Column | None
) -> Iterator[_InputSplit]:
    """Yield the input splits containing any of the files, in order. Collects no more than Spark lists for any scan."""
    grouped = files.dropna(subset="table_file").groupBy(
        "table_file", "table_split", "table_file_bytes"
    )
    split_stats = grouped.agg(
        F.array(F.min("table_row"), F.max("table_row") + 1).alias("rows"),
        F.array(F.min("path"), F.max("path")).alias("paths"),
        F.count("*").alias("n_rows"),
        total(F.lit(0) if weight is None else weight).alias("weight"),
    )
    for file, file_splits in groupby(
        sorted(split_stats.collect()), lambda split: split.table_file
    ):
        file_splits = list(file_splits)
        byte_offsets = [
            0,
            *(split.table_split for split in file_splits[1:]),
            file_splits[0].table_file_bytes,
        ]
        for split, (start, end) in zip(file_splits, pairwise(byte_offsets)):
            rows, n_bytes = range(*split.rows), (
                end - start if weight is None else split.weight
            )
            n_parts = max(
                min(math.ceil(n_bytes / batch_bytes), split.n_rows, len(rows)), 1
            )
            for part_start, part_stop in pairwise(
                len(rows) * part // n_parts for part in range(n_parts + 1)
            ):
                yield _InputSplit(
                    file, rows[part_start:part_stop], *split.paths, n_bytes / n_parts
                )


def _group_into_batches(
    splits: Iterable[_InputSplit], batch_bytes: float
) -> Iterator[list[_InputSplit]]:
    batch, n_bytes = [], 0
    for split in splits:
        if batch and n_bytes + split.n_bytes > batch_bytes:
            # Carry this file's earlier splits over to the next batch so that the file is read in a single scan.
            carryover = [s for s in batch if s.file == split.file != batch[0].file]
            n_bytes = sum(s.n_bytes for s in carryover)
            if n_bytes + split.n_bytes > batch_bytes:
                carryover, n_bytes = [], 0
            yield batch[: len(batch) - len(carryover)]
            batch = carryover
        batch.append(split)
        n_bytes += split.n_bytes
    if batch:
        yield batch


def _batch_predicate(wave: list[_InputSplit]) -> Column:
    file = F.col("table_file")
    row = F.col("table_row")
    first = wave[0]
    last = wave[-1]
    return (
        file.isin(sorted({split.file for split in wave}))
        & ((file != first.file) | (row >= first.rows.start))
        & ((file != last.file) | (row < last.rows.stop))
        & F.col("path").between(
            min(split.least_path for split in wave),
            max(split.greatest_path for split in wave),
        )
    )


def plan_batches(
    files: DataFrame, batch_bytes: float | None = None, weight: Column | None = None
) -> list[Column]:
    """Return one or more batch predicates such that each row of ``files`` matches exactly one.

    ``files`` is the output of ``with_source_metadata``, with or without its content; the predicates apply to either.
    Each batch holds about ``batch_bytes`` (default: 1 GiB per core), measured by stored size or by ``weight`` if
    given. Content that is not read from a stored table is recomputed for each batch.
    """
    batch_bytes = (
        batch_bytes
        or BATCH_BYTES_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    if batch_bytes == SINGLE_BATCH:
        return [F.lit(True)]
    if "table_file" not in files.columns:
        n_batches = max(
            math.ceil(
                files.agg(total("n_bytes" if weight is None else weight)).first()[0]
                / batch_bytes
            ),
            1,
        )
        return [
            F.pmod(F.xxhash64("path"), F.lit(n_batches)) == batch_idx
            for batch_idx in range(n_batches)
        ]
    first, *rest = [
        *map(
            _batch_predicate,
            _group_into_batches(
                _list_input_splits(files, batch_bytes, weight), batch_bytes
            ),
        )
    ] or [F.lit(False)]
    return [first | F.isnull("table_file"), *rest]


def run_in_batches(
    media: DataFrame,
    job: Callable[[DataFrame], DataFrame],
    label: str,
    batch_bytes: float | None = None,
) -> DataFrame:
    """Eagerly run a job on each batch of media in turn and return all rows. Scratch data is freed after each batch."""
    media_with_metadata = with_source_metadata(media)
    batches = (
        media_with_metadata.filter(predicate).select(*media.columns)
        for predicate in plan_batches(media_with_metadata, batch_bytes)
    )
    with default_settings(media.sparkSession, BATCH_SETTINGS):
        return materialize_sequentially(
            media.sparkSession, (partial(job, batch) for batch in batches), label
        )
