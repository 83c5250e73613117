"""Parallel reader for tab-separated files whose quoted fields may span multiple lines.

Spark can split a file at any line break. Whether a record starts there depends on all preceding lines, but only through
one piece of state: the line on which the currently open quoted field began, if any. A prefix scan computes that state:

1. Mark each line that contains a quote with its effect on an open field and whether it opens a new one.
2. Reduce each block's marks to a summary: the block's output state for each input state (open or closed).
3. Scan each file's summaries, one row per block, to get the actual input state of each block.
4. Find the multiline records in each block, then shuffle and concatenate only those lines.

A quote that is never closed, or is not closed right before a tab or line end, merges no lines. Only its own line is
malformed.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.functions.manifest import get_quote_transitions
from voxmill.scratch import materialize
from voxmill.sources.text_files import (
    locate_splits,
    scan_raw_lines,
    with_line_numbers,
    strip_carriage_return,
)
from voxmill.tasks import Record, flat_map_records, map_records

BLOCK_LINES = 1 << 16

_LINE_KEY = ["file_path", "line_no"]
_BLOCK_KEY = ["file_path", "block"]
# Sentinel used in block summaries for a quoted field that was opened before the block.
_OPENED_IN_EARLIER_BLOCK = -1


def _track_record_boundaries(
    marks: Iterable[Record], open_since: int | None
) -> tuple[int | None, list[Record]]:
    """Return the quote state after the marked lines and the line range of each multiline record that ends in them."""
    record_ranges = []
    for mark in marks:
        if open_since and mark["closes"]:
            record_ranges.append({"first": open_since, "last": mark["line_no"]})
            open_since = None
        elif not (open_since and mark["stays_open"]):
            open_since = mark["line_no"] if mark["opens"] else None
    return open_since, record_ranges


def _summarize_block(block: Record) -> list[Record]:
    return [
        {
            "if_closed": _track_record_boundaries(block["marks"], None)[0],
            "if_open": _track_record_boundaries(
                block["marks"], _OPENED_IN_EARLIER_BLOCK
            )[0],
        }
    ]


def _propagate_block_state(summaries: Iterator[Record]) -> Iterator[Record]:
    for _, blocks in groupby(summaries, itemgetter("file_path")):
        open_since = None
        for block in blocks:
            yield block | {"open_since": open_since}
            next_state = block["if_open" if open_since else "if_closed"]
            open_since = (
                open_since if next_state == _OPENED_IN_EARLIER_BLOCK else next_state
            )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that belong to multiline records, each with its record's ``first`` line number."""
    marks = F.sort_array(F.collect_list(F.struct("line_no", "mark.*"))).alias("marks")
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    blocks_df = materialize(
        lines_df.filter(F.isnotnull("mark")).groupBy("file_path", block).agg(marks),
        "quote-marks",
    )
    summaries_df = flat_map_records(
        blocks_df,
        _summarize_block,
        "file_path string, block bigint, if_closed bigint, if_open bigint",
    )
    sorted_summaries_df = summaries_df.repartition("file_path").sortWithinPartitions(
        *_BLOCK_KEY
    )
    block_states_df = blocks_df.join(
        map_records(
            sorted_summaries_df,
            _propagate_block_state,
            "file_path string, block bigint, open_since bigint",
        ),
        _BLOCK_KEY,
    )
    record_ranges_df = flat_map_records(
        block_states_df,
        lambda row: _track_record_boundaries(row["marks"], row["open_since"])[1],
        "file_path string, first bigint, last bigint",
    )
    line_no = F.explode(F.sequence("first", "last")).alias("line_no")
    return materialize(
        record_ranges_df.select("file_path", line_no, "first"), "continued-lines"
    )


def read_records(
    spark: SparkSession, patterns: Sequence[str], skip_headers: bool = False
) -> DataFrame:
    """Read one row per record, with its ``file_path``, starting ``line_no`` and full text as ``line``.

    The files are read once, into a scratch table. With ``skip_headers``, the first record of each part file is dropped.
    """
    marked_df = scan_raw_lines(spark, patterns).withColumn(
        "mark", get_quote_transitions(strip_carriage_return("line"))
    )
    materialized_df = materialize(marked_df, "lines")
    records_df = lines_df = with_line_numbers(
        materialized_df, locate_splits(materialized_df)
    )
    if materialized_df.filter("mark.opens").count():
        multiline_df = _find_multiline_record_lines(lines_df)
        record_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
        )
        merged_df = (
            lines_df.join(multiline_df, _LINE_KEY)
            .groupBy("file_path", "first")
            .agg(F.max("starts_part"), record_text)
        )
        records_df = (
            lines_df.join(multiline_df, _LINE_KEY, "left_anti")
            .select(*_LINE_KEY, "starts_part", "line")
            .union(merged_df)
        )
    filtered_df = records_df.filter("NOT starts_part") if skip_headers else records_df
    return filtered_df.select(*_LINE_KEY, strip_carriage_return("line").alias("line"))
