"""Queries that filter, deduplicate and publish clips, and process published manifests."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators import clips
from voxmill.operators.rows import range_partition_and_sort, with_row_number
from voxmill.plans import importing, publishing
from voxmill.queries.common import (
    BASE_MODEL,
    OLD_MODEL,
    read_base_clips,
    create_scratch_quarantine,
    read_stored_catalog,
    create_seeded_corpus,
)
from voxmill.scratch import materialize, new_scratch_location
from voxmill.session import run_concurrently
from voxmill.sources.inputs import read_table
from voxmill.sources.manifests import (
    parse_manifest_lines,
    read_manifest,
    read_manifests,
)
from voxmill.storage import escape_glob

RECENT_CONFIDENT_CLIPS = """
    SELECT 'clips/' || clip_id AS clip_path, transcript, duration, source_channel, source_url
    FROM clips JOIN audio_files ON audio_source_id = audio_id
    WHERE translate(model_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = :model
      AND language = :language
      AND confidence > :confidence
      AND duration BETWEEN :shortest AND :longest
      AND date_added >= :since
"""


def good_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the base model's English clips that qualify for weakly supervised training, with source metadata."""
    filtered_clips = clips.filter_by_quality(
        read_base_clips(spark, sf_dir), clips.QualityBar(language="en")
    )
    return clips.build_clip_manifest(filtered_clips, read_stored_catalog(spark, sf_dir))


def clips_by_model_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest records of every model whose name matches a wildcard pattern."""
    matching_clips = clips.filter_by_model(
        read_table(spark, sf_dir, "clips"), "lab/asr_b%", pattern=True
    )
    return clips.join_recordings(
        matching_clips, read_stored_catalog(spark, sf_dir)
    ).select("model_name", *schemas.MANIFEST.names)


def deduplicate_audio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the base model's quality-filtered Welsh clips, deduplicated by audio."""
    manifest = clips.build_clip_manifest(
        clips.filter_by_quality(read_base_clips(spark, sf_dir)),
        read_stored_catalog(spark, sf_dir),
    )
    return clips.deduplicate_audio(manifest)


def deduplicate_audio_and_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the base model's quality-filtered Welsh clips, deduplicated by audio and then by transcript."""
    return clips.deduplicate_transcripts(deduplicate_audio(spark, sf_dir))


def export_manifests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the base model's three manifests and return their records, labelled by tier."""
    stored_clips = read_table(spark, sf_dir, "clips")
    output_dir = new_scratch_location(spark, "dataset")
    locations = publishing.export_manifests(
        stored_clips, read_stored_catalog(spark, sf_dir), BASE_MODEL, output_dir
    )
    tier_dfs = [
        read_manifest(spark, locations[tier]).select(F.lit(tier).alias("tier"), "*")
        for tier in locations
    ]
    return reduce(DataFrame.unionByName, tier_dfs)


def custom_manifest_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a manifest from a custom query: high-confidence English clips of 1 to 15 s from recent recordings."""
    parameters = {
        "model": BASE_MODEL,
        "language": "en",
        "confidence": 0.7,
        "shortest": 1.0,
        "longest": 15.0,
        "since": datetime(2023, 7, 1, tzinfo=timezone.utc),
    }
    corpus = create_seeded_corpus(spark, sf_dir)
    return publishing.export_query(
        corpus,
        RECENT_CONFIDENT_CLIPS,
        parameters,
        f"{corpus.dataset_folder}/recent_en.tsv",
    )


def _write_as_files(lines: DataFrame, stem: Column) -> str:
    """Write manifest lines as text files and return their new scratch folder. Long files are split into parts."""
    output_dir = new_scratch_location(lines.sparkSession, "manifests")
    named_lines = lines.withColumn("name", F.concat(stem, F.lit(".tsv")))
    writer = (
        range_partition_and_sort(named_lines, "name", "line_no")
        .select("name", "line")
        .write.partitionBy("name")
    )
    # Use CRLF as the separator so that a line's own trailing carriage return is preserved on read.
    writer.text(output_dir, lineSep="\r\n")
    return output_dir


class _RestoredManifests:
    """Stored manifest lines written as text files, named by a hash of the original path to support arbitrary paths."""

    def __init__(self, spark: SparkSession, sf_dir: str):
        lines = read_table(spark, sf_dir, "manifest_lines")
        paths = (
            lines.select("file_path").distinct().withColumn("hash", F.md5("file_path"))
        )
        self._paths, self.folder = run_concurrently(
            spark,
            lambda: materialize(paths, "paths"),
            lambda: _write_as_files(lines, F.md5("file_path")),
        )
        self.patterns = [escape_glob(self.folder)]

    def with_original_paths(self, df: DataFrame) -> DataFrame:
        with_hash = df.withColumn(
            "hash", F.regexp_extract("file_path", r"name=(\p{XDigit}{32})[^/]*\z", 1)
        )
        return with_hash.drop("file_path").join(self._paths, "hash").select(*df.columns)


def read_manifest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the stored manifest lines into typed records. Malformed lines are quarantined."""
    lines = materialize(
        parse_manifest_lines(read_table(spark, sf_dir, "manifest_lines")), "records"
    )
    valid_lines = create_scratch_quarantine(spark).set_aside(
        lines, "read_manifest", source="file_path", position="line_no"
    )
    return valid_lines.filter("is_record").drop("is_record")


def summarize_manifest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total, Welsh and English clip counts and durations for each manifest file."""
    manifests = _RestoredManifests(spark, sf_dir)
    summary = publishing.summarize_manifests(
        spark, manifests.patterns, create_scratch_quarantine(spark), by_line=True
    )
    return manifests.with_original_paths(summary)


def deduplicate_manifest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each manifest file by clip id, write the result alongside it, and return the written records."""
    manifests = _RestoredManifests(spark, sf_dir)
    publishing.deduplicate_manifests(
        spark,
        manifests.patterns,
        create_scratch_quarantine(spark),
        manifests.folder,
        by_line=True,
    )
    is_output = F.col("file_path").endswith(f"{publishing.DEDUPLICATED_SUFFIX}.tsv")
    deduplicated = manifests.with_original_paths(
        read_manifests(spark, manifests.patterns).filter(is_output)
    )
    return deduplicated.select(
        publishing.deduplicated_path("file_path").alias("output_path"),
        *schemas.MANIFEST.names,
    )


def import_manifests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import an older model's manifests into a seeded corpus and return the added clips with source metadata."""
    corpus = create_seeded_corpus(spark, sf_dir)
    lines = read_table(spark, sf_dir, "manifest_lines")
    # The import keeps the first record of each clip, so file names must sort in the same order as the original paths.
    ranks = materialize(
        with_row_number(
            lines.select("file_path").distinct(), [], ["file_path"], "rank"
        ),
        "ranks",
    )
    manifest_dir = _write_as_files(
        lines.join(ranks, "file_path"), F.format_string("%019d", "rank")
    )
    imported = importing.import_manifests(
        corpus, [escape_glob(manifest_dir)], OLD_MODEL, by_line=True
    )
    with_sources = clips.join_recordings(imported, corpus.catalog.read())
    return with_sources.select("audio_source_id", "model_name", *schemas.MANIFEST.names)
