"""Read and write UTF-8 text as numbered lines. A folder of ``part-`` files is treated as one file, in name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxmill.operators.rows import range_partition_and_sort
from voxmill.scratch import materialize

PART_FILE_PATTERN = r"/part-\d+-[^/]*\z"
SPLIT_KEY = ["part", "part_offset"]
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def source_file(uri_col: str = "_metadata.file_path") -> Column:
    """Return the location of a row's source file, or of its parent folder for a part file."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))),
        PART_FILE_PATTERN,
        "",
    )


def strip_carriage_return(line_col: str) -> Column:
    return F.when(
        F.col(line_col).endswith("\r"), F.left(line_col, F.length(line_col) - 1)
    ).otherwise(F.col(line_col))


def scan_raw_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read text files as one row per LF-delimited ``line``. Large files are split across tasks.

    Each row includes its input split and a unique ``row`` id that increases within the split, for ``number_lines``.
    """
    split_columns = (
        F.col(f"_metadata.{field}").alias(name)
        for field, name in zip(("file_path", "file_block_start"), SPLIT_KEY)
    )
    lines_df = spark.read.text(list(patterns), lineSep="\n")
    return lines_df.select(
        *split_columns,
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def scan_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Like ``scan_raw_lines``, but handle both LF and CRLF line endings."""
    return scan_raw_lines(spark, patterns).withColumn(
        "line", strip_carriage_return("line")
    )


def locate_splits(
    materialized_df: DataFrame, line_count_col: str | None = None
) -> DataFrame:
    """Return the row id range, ``file_path`` and first line number of each input split of materialized lines.

    Only per-split line counts are shuffled, so a very large file never ends up in a single task.
    """
    # Part numbers can overflow their zero padding, so sort by name length first.
    file_window = Window.partitionBy("file_path").orderBy(F.length("part"), *SPLIT_KEY)
    return materialize(
        materialized_df.groupBy(*SPLIT_KEY)
        .agg(
            F.min("row").alias("first_row"),
            F.max("row").alias("last_row"),
            F.sum(line_count_col or F.lit(1)).alias("n"),
        )
        .withColumn("file_path", source_file("part"))
        .withColumn("first_line", F.sum("n").over(file_window) - F.col("n") + 1),
        "splits",
    )


def with_line_numbers(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Replace each materialized row's split key and row id with ``file_path``, ``line_no`` and ``starts_part``."""
    row_id = F.col("row")
    data_df = df.drop(*SPLIT_KEY)
    is_same_partition = F.shiftright(row_id, _ROW_BITS) == F.shiftright(
        "first_row", _ROW_BITS
    )
    return data_df.join(
        splits_df,
        is_same_partition & row_id.between(F.col("first_row"), F.col("last_row")),
    ).select(
        "file_path",
        (row_id - F.col("first_row") + F.col("first_line")).alias("line_no"),
        ((F.col("part_offset") == 0) & (row_id == F.col("first_row"))).alias(
            "starts_part"
        ),
        *data_df.drop("row").columns,
    )


def number_lines(scanned_df: DataFrame, line_count_col: str | None = None) -> DataFrame:
    """Add ``file_path`` and a 1-based ``line_no``. Each row represents one line, or the count in ``line_count_col``."""
    materialized_df = materialize(scanned_df, "lines")
    return with_line_numbers(
        materialized_df, locate_splits(materialized_df, line_count_col)
    ).drop("starts_part")


def read_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    return number_lines(scan_lines(spark, patterns))


def write_lines(lines_df: DataFrame, location: str) -> None:
    """Write (line_no, line) rows as one logical text file, filling gaps in the numbering with empty lines."""
    max_line_no = lines_df.agg(F.max("line_no")).first()[0] or 0
    filled_df = (
        lines_df.sparkSession.range(1, max_line_no + 1)
        .toDF("line_no")
        .join(lines_df, "line_no", "left")
        .fillna({"line": ""})
    )
    range_partition_and_sort(filled_df, "line_no").select("line").write.text(location)
