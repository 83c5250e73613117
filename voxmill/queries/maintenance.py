"""Maintenance queries that modify a stored corpus in place: channel withdrawal and table repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.catalog import NATURAL_KEY
from voxmill.operators.clips import join_recordings
from voxmill.plans.repair import repair_store
from voxmill.plans.withdrawal import withdraw_unlisted
from voxmill.queries.common import BASE_MODEL, read_stored_catalog, create_seeded_corpus
from voxmill.session import run_concurrently
from voxmill.sources.inputs import read_table
from voxmill.sources.media_tree import restore_files
from voxmill.sources.text_files import write_lines


def withdraw_unlisted_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove channels that are no longer listed and return each original recording's status and clip counts."""
    corpus = create_seeded_corpus(spark, sf_dir)
    run_concurrently(
        spark,
        lambda: write_lines(
            read_table(spark, sf_dir, "channel_lines"), corpus.channel_list
        ),
        lambda: restore_files(
            read_table(spark, sf_dir, "media_files"), corpus.mount, names_only=True
        ),
    )
    withdrawn = withdraw_unlisted(
        corpus, BASE_MODEL, archive_lines=read_table(spark, sf_dir, "archive_lines")
    )

    catalogued = corpus.catalog.read().selectExpr("audio_id", "true AS catalogued")
    downloads = corpus.list_downloads().selectExpr(
        "path AS source_file_path", "true AS has_download"
    )
    clip_counts = (
        corpus.clips.read()
        .groupBy(F.col("audio_source_id").alias("audio_id"))
        .agg(F.count("*").alias("kept_clips"))
    )
    flag_columns = ["catalogued", "has_download"]
    count_columns = ["kept_clips", "removed_clips", "freed_ids"]
    return (
        read_stored_catalog(spark, sf_dir)
        .join(downloads, "source_file_path", "left")
        .join(catalogued, "audio_id", "left")
        .join(clip_counts, "audio_id", "left")
        .join(withdrawn, "audio_id", "left")
        .fillna(False, flag_columns)
        .fillna(0, count_columns)
        .select("audio_id", "source_channel", *flag_columns, *count_columns)
    )


def repair_corpus_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the data quality issues found by the audit and return the clips with their recordings' natural keys."""
    corpus = create_seeded_corpus(spark, sf_dir)
    repair_store(corpus, BASE_MODEL)
    clips = join_recordings(corpus.clips.read(), corpus.catalog.read(), "left")
    return clips.select(*schemas.CLIPS.names, *NATURAL_KEY)
