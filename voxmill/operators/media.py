"""Filtering and partitioning of media files.

A *media* DataFrame has a ``path``, a ``modified_at``, and either the file's ``content`` or its ``location``
and ``n_bytes``. Rows with content are large and should not be shuffled. File listing rows are small, so Spark
cannot estimate the processing cost from their size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_PER_TASK = 256 << 20
FILES_PER_TASK = 10_000
MAX_BROADCAST_PATH_BYTES = 64 << 20


def has_content_column(media: DataFrame) -> bool:
    return "content" in media.columns


def broadcast_if_small(df: DataFrame, sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``sizes`` sums to at most ``max_bytes``."""
    n_bytes = sizes.toDF("size").agg(F.sum("size")).first()[0] or 0
    return F.broadcast(df) if n_bytes <= max_bytes else df


def select_files(media: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the media rows whose ``path`` appears in ``requested``.

    Shuffling file content is expensive, so media with content uses a higher broadcast threshold than Spark's default.
    """
    paths = requested.select("path").distinct()
    if has_content_column(media):
        paths = broadcast_if_small(
            paths, requested.select(F.octet_length("path")), MAX_BROADCAST_PATH_BYTES
        )
    return media.join(paths, "path", "left_semi")


def estimate_num_partitions(files: DataFrame) -> int:
    """Estimate a partition count from total file size or existing partitioning, with at least one per core."""
    if has_content_column(files):
        n_partitions = files.rdd.getNumPartitions()
    else:
        n_partitions = (files.agg(F.sum("n_bytes")).first()[0] or 0) // BYTES_PER_TASK
    return max(files.sparkSession.sparkContext.defaultParallelism, n_partitions)


def repartition_files(media: DataFrame) -> DataFrame:
    """Repartition a file listing by path. Media with content is returned unchanged to avoid a shuffle."""
    return (
        media
        if has_content_column(media)
        else media.repartition(estimate_num_partitions(media), "path")
    )


def repartition_by_column(files: DataFrame, column_name: str) -> DataFrame:
    """Repartition materialized rows, one per small file, with a partition count based on the row count."""
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        files.count() // FILES_PER_TASK,
    )
    return files.repartition(n_partitions, column_name)
