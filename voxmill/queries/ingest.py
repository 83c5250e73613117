"""Ingest queries for channels, downloads and the recording catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.operators import catalog
from voxmill.operators.downloads import Site
from voxmill.plans.ingest import read_channels, register_files, write_download_plan
from voxmill.queries.common import (
    BASE_MODEL,
    LARGE_MODEL,
    create_empty_corpus,
    read_stored_catalog,
    create_seeded_corpus,
)
from voxmill.scratch import new_scratch_location
from voxmill.sources.inputs import read_table
from voxmill.sources.media_tree import fingerprint_files, list_files, restore_files
from voxmill.sources.text_files import write_lines


def read_channel_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the manually maintained channel list from a text file and return each channel's folder and URL."""
    location = new_scratch_location(spark, "channels")
    write_lines(read_table(spark, sf_dir, "channel_lines"), location)
    return read_channels(spark, location)


def plan_channel_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the download plan: videos of listed channels not yet in their download archives."""
    corpus = create_empty_corpus(spark)
    write_lines(read_table(spark, sf_dir, "channel_lines"), corpus.channel_list)
    return write_download_plan(
        corpus,
        read_table(spark, sf_dir, "channel_videos"),
        read_table(spark, sf_dir, "archive_lines"),
    )


def scan_media_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the media files to a directory tree and return the size and hash of each audio file."""
    mount = new_scratch_location(spark, "mount")
    restore_files(read_table(spark, sf_dir, "media_files"), mount)
    return fingerprint_files(catalog.filter_downloads(list_files(spark, mount, mount)))


def parse_media_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse catalog fields from each download's path, flagging malformed file names."""
    return catalog.parse_media_paths(read_table(spark, sf_dir, "media_files"))


def register_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the downloads into the catalog and return each row marked as inserted, updated or kept."""
    corpus = create_seeded_corpus(spark, sf_dir).create()
    restore_files(
        read_table(spark, sf_dir, "media_files"), corpus.mount, names_only=True
    )
    return register_files(corpus, corpus.list_downloads())


def lookup_recording_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the catalog ID of each listed video, defaulting to 0 for videos not in the catalog."""
    videos = (
        read_table(spark, sf_dir, "channel_videos")
        .select("video_id")
        .dropna()
        .distinct()
    )
    lookup_keys = videos.withColumns(
        {"source_type": F.lit(Site.source_type), "source_id": F.col("video_id")}
    )
    return catalog.lookup_recording_ids(
        lookup_keys, read_stored_catalog(spark, sf_dir)
    ).select("video_id", "audio_id")


def pending_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the recordings that the base model has not transcribed yet."""
    return catalog.get_pending_recordings(
        read_stored_catalog(spark, sf_dir),
        read_table(spark, sf_dir, "clips"),
        BASE_MODEL,
    )


def transcription_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pending recording count and oldest pending date per channel for the base and large models."""
    clips = read_table(spark, sf_dir, "clips")
    return catalog.transcription_backlog(
        read_stored_catalog(spark, sf_dir), clips, [BASE_MODEL, LARGE_MODEL]
    )


def reconcile_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile download archives, files and the catalog to find missing, unregistered or duplicate videos."""
    archive_lines = read_table(spark, sf_dir, "archive_lines")
    files = read_table(spark, sf_dir, "media_files")
    return catalog.reconcile_downloads(
        archive_lines, files, read_stored_catalog(spark, sf_dir)
    )
