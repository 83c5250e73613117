"""Ingest recordings into a corpus: plan downloads and register downloaded files in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.operators.catalog import (
    NAME_SEPARATOR,
    parse_media_paths,
    recordings_from_files,
    upsert_recordings,
)
from voxmill.operators.downloads import (
    Site,
    parse_channel_lines,
    parse_channel_list,
    plan_downloads,
)
from voxmill.session import run_concurrently
from voxmill.sources.corpus import Corpus
from voxmill.sources.text_files import read_lines, scan_lines
from voxmill.storage import escape_glob


def read_channels(spark: SparkSession, path: str, site: Site = Site()) -> DataFrame:
    """Read channels from a text file with one channel per line."""
    return parse_channel_list(read_lines(spark, [escape_glob(path)]), site)


def write_download_plan(
    corpus: Corpus, listings: DataFrame, archive_lines: DataFrame, site: Site = Site()
) -> DataFrame:
    """Write and return the listed videos from the corpus's channels that have not been downloaded yet."""
    channels = parse_channel_lines(
        scan_lines(corpus.spark, [escape_glob(corpus.channel_list)])
    )
    return corpus.download_plan.replace(
        plan_downloads(listings, channels, archive_lines, site)
    )


def quarantine_malformed_names(
    corpus: Corpus, files: DataFrame, site: Site, batch_id: str | None = None
) -> None:
    """Quarantine downloads whose file names do not identify a video. Idempotent per ``batch_id``, if given."""
    validated_paths = parse_media_paths(files, site).select(
        "path",
        F.when(F.col("malformed"), "malformed_name").alias("problem"),
        F.lit(f"the file name has no {NAME_SEPARATOR}").alias("detail"),
    )
    corpus.quarantine.add(validated_paths, "register", batch=batch_id)


def _has_changes(merged: DataFrame, catalog: DataFrame) -> bool:
    """Return whether an upsert changes the catalog. Existing rows are compared only if there are no inserts."""
    inserted, updated = (
        merged.filter(F.col("action") == action).drop("action")
        for action in ("inserted", "updated")
    )
    return not (inserted.isEmpty() and updated.subtract(catalog).isEmpty())


def register_files(corpus: Corpus, files: DataFrame, site: Site = Site()) -> DataFrame:
    """Upsert downloads into the catalog based on their paths, and return the new catalog with each row's ``action``.

    Files with malformed names are quarantined. The catalog is replaced atomically, and the write is skipped if an
    existing catalog would not change.
    """
    catalog = corpus.catalog.read()
    merged, _ = run_concurrently(
        corpus.spark,
        lambda: upsert_recordings(catalog, recordings_from_files(files, site)),
        lambda: quarantine_malformed_names(corpus, files, site),
    )
    if corpus.catalog.version() and not _has_changes(merged, catalog):
        return merged
    return corpus.catalog.replace(merged)
