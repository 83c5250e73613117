"""Publish a corpus as manifests, and summarize or deduplicate published manifests."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.clips import (
    QualityBar,
    build_clip_manifest,
    filter_by_model,
    deduplicate_audio,
    filter_by_quality,
)
from voxmill.operators.reports import (
    REPORT_LANGUAGES,
    corpus_hours,
    summarize_durations,
)
from voxmill.operators.rows import first_per_key
from voxmill.scratch import cached
from voxmill.session import run_concurrently
from voxmill.sources.corpus import Corpus, model_file_stem
from voxmill.sources.manifests import (
    parse_manifest_lines,
    read_manifest,
    scan_manifests,
    write_manifest,
    write_manifests,
)
from voxmill.sources.publications import PublicationLog
from voxmill.sources.quarantine import Quarantine
from voxmill.sources.text_files import SPLIT_KEY, number_lines, scan_lines

DEDUPLICATED_SUFFIX = "_deduplicated_inprogress"


def manifest_locations(folder: str, model_name: str, language: str) -> dict[str, str]:
    """Return the manifest path for each tier of a model's dataset."""
    stem = f"{folder}/{model_file_stem(model_name)}_clips"
    return {
        "all": f"{stem}.tsv",
        "good": f"{stem}_good_{language}.tsv",
        "deduplicated": f"{stem}_good_{language}{DEDUPLICATED_SUFFIX}.tsv",
    }


def _write_tiers(
    manifest: DataFrame, good_clips: DataFrame, paths: dict[str, str]
) -> None:
    tiers = {
        "all": manifest,
        "good": good_clips,
        "deduplicated": deduplicate_audio(good_clips),
    }
    run_concurrently(
        manifest.sparkSession,
        *(partial(write_manifest, tiers[tier], paths[tier]) for tier in tiers),
    )


def export_manifests(
    clips: DataFrame,
    catalog: DataFrame,
    model_name: str,
    folder: str,
    criteria: QualityBar = QualityBar(),
) -> dict[str, str]:
    """Publish a model's manifests in three tiers: all clips, good clips, and good clips deduplicated by audio.

    Overwrites the model's existing manifests. Returns the path of each tier.
    """
    PublicationLog(clips.sparkSession, folder).note(model_name, criteria)
    paths = manifest_locations(folder, model_name, criteria.language)
    manifest = build_clip_manifest(filter_by_model(clips, model_name), catalog)
    with cached(filter_by_quality(manifest, criteria)) as good_clips:
        _write_tiers(manifest, good_clips, paths)
    return paths


def publish(
    corpus: Corpus,
    model_name: str,
    criteria: QualityBar = QualityBar(),
    languages: Sequence[str] = REPORT_LANGUAGES,
) -> DataFrame:
    """Overwrite a model's manifests and hours report from the same snapshot of the corpus. Returns the report."""
    corpus.publications.note(model_name, criteria)
    clips = filter_by_model(corpus.clips.read(), model_name)
    catalog = corpus.catalog.read()
    manifest = build_clip_manifest(clips, catalog)
    with cached(filter_by_quality(manifest, criteria)) as good_clips:
        report, _ = run_concurrently(
            corpus.spark,
            lambda: corpus.hours_report(model_name).replace(
                corpus_hours(clips, catalog, criteria, languages, good_clips)
            ),
            lambda: _write_tiers(
                manifest,
                good_clips,
                manifest_locations(
                    corpus.dataset_folder, model_name, criteria.language
                ),
            ),
        )
    return report


def republish(
    corpus: Corpus, model_name: str, criteria: QualityBar = QualityBar()
) -> DataFrame:
    """Publish the given model and refresh all other published datasets. Use after stored rows have changed."""
    for other_model, other_criteria in corpus.publications.read():
        if (model_file_stem(other_model), other_criteria.language) != (
            model_file_stem(model_name),
            criteria.language,
        ):
            publish(corpus, other_model, other_criteria)
    return publish(corpus, model_name, criteria)


def export_query(
    corpus: Corpus, sql: str, parameters: Mapping[str, Any] | list | None, path: str
) -> DataFrame:
    """Run a user's SQL query on the corpus, write the result as a manifest, and return the manifest as read back."""
    result = corpus.query(sql, parameters)
    write_manifest(result, path)
    return read_manifest(corpus.spark, path, result.schema)


def deduplicated_path(file_path: Column | str) -> Column:
    """Return the path with ``DEDUPLICATED_SUFFIX`` inserted before the file extension."""
    return F.regexp_replace(
        file_path, r"(?s)\A(.*?)(\.[^./]*)?\z", f"$1{DEDUPLICATED_SUFFIX}$2"
    )


def quarantine_invalid_lines(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Quarantine the numbered lines with a non-null ``problem``, and return all lines unfiltered."""
    quarantine.add(lines, "read_manifest", source="file_path", position="line_no")
    return lines


def _aggregate_totals_by_line(
    spark: SparkSession, patterns: Sequence[str]
) -> DataFrame:
    """Aggregate ``n_records`` and ``duration`` per input split and language in one pass, keeping each invalid line."""
    invalid_row = F.when(F.col("problem").isNotNull(), F.col("row"))
    totals = (
        parse_manifest_lines(scan_lines(spark, patterns))
        .groupBy(
            *SPLIT_KEY, "language", "problem", "detail", invalid_row.alias("rejected")
        )
        .agg(
            F.min("row").alias("row"),
            F.count("*").alias("n_rows"),
            F.count_if("is_record").alias("n_records"),
            F.sum("duration").alias("duration"),
        )
    )
    return number_lines(totals.drop("rejected"), "n_rows")


def summarize_manifests(
    spark: SparkSession,
    patterns: Sequence[str],
    quarantine: Quarantine,
    languages: Sequence[str] = REPORT_LANGUAGES,
    by_line: bool = False,
) -> DataFrame:
    """Return each manifest's clip count and duration, in total and per language.

    Manifests are parsed as in ``scan_manifests``, and invalid lines are quarantined.
    """
    if by_line:
        rows = _aggregate_totals_by_line(spark, patterns)
    else:
        rows = scan_manifests(spark, patterns).withColumn(
            "n_records", F.col("is_record").cast("long")
        )
    return summarize_durations(
        quarantine_invalid_lines(rows, quarantine),
        languages,
        by=["file_path"],
        n_clips=F.col("n_records"),
    )


def deduplicate_manifests(
    spark: SparkSession,
    patterns: Sequence[str],
    quarantine: Quarantine,
    staging_folder: str,
    by_line: bool = False,
) -> DataFrame:
    """Write a deduplicated copy next to each manifest, keeping the first record per clip ID in the original order.

    Manifests are parsed as in ``scan_manifests``, and invalid lines are quarantined. Returns each
    manifest's ``file_path`` and its output path, ``target``.
    """
    lines = quarantine_invalid_lines(
        scan_manifests(spark, patterns, by_line), quarantine
    )
    target_path = deduplicated_path("file_path")
    records = lines.filter("is_record").select(
        "file_path", "line_no", *schemas.MANIFEST.names
    )
    deduplicated = first_per_key(
        records, ["file_path", "clip_id"], ["line_no"]
    ).withColumn("target", target_path)
    targets = (
        lines.groupBy("file_path")
        .agg(F.bool_or("is_record").alias("has_records"))
        .withColumn("target", target_path)
    )
    write_manifests(deduplicated, targets, "line_no", staging_folder)
    return targets.select("file_path", "target")
