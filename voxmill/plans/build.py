"""Incremental corpus build, from downloads to published manifests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.models.codecs import Codec, WavCodec
from voxmill.operators.clips import QualityBar
from voxmill.operators.downloads import Site
from voxmill.operators.language import LanguageDetector
from voxmill.operators.recognition import Recognizer
from voxmill.plans.ingest import register_files, write_download_plan
from voxmill.plans.languages import load_or_train_language_detector
from voxmill.plans.publishing import publish
from voxmill.plans.transcription import TranscriptionRun, transcribe_pending
from voxmill.session import run_concurrently
from voxmill.sources.corpus import Corpus
from voxmill.sources.media_tree import read_archives


@dataclass(frozen=True)
class BuildResult:
    """The status of each recording in the catalog, and the corpus's updated hours report."""

    recordings: DataFrame
    hours: DataFrame


def _get_recording_outcomes(run: TranscriptionRun) -> DataFrame:
    """Return each recording's status. Model failures count as ``unreadable``; the quarantine records the cause."""
    status = (
        F.when(F.col("old_clips") > 0, "done")
        .when(F.col("problem") == "missing", "missing")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("new_clips") == 0, "wordless")
        .otherwise("transcribed")
    )
    new_clip_counts = run.clips.groupBy(F.col("audio_source_id").alias("audio_id")).agg(
        F.count("*").alias("new_clips")
    )
    return (
        run.recordings.join(new_clip_counts, "audio_id", "left")
        .join(run.problems, "audio_id", "left")
        .fillna(0, "new_clips")
        .select(
            "audio_id",
            "source_id",
            "source_file_path",
            "old_clips",
            "new_clips",
            status.alias("status"),
        )
    )


def build_corpus(
    corpus: Corpus,
    recognizer: Recognizer,
    listings: DataFrame | None = None,
    archive_lines: DataFrame | None = None,
    site: Site = Site(),
    bar: QualityBar = QualityBar(),
    language_detector: LanguageDetector | None = None,
    clip_codec: Codec = WavCodec(),
    bytes_per_commit: int | None = None,
    media: DataFrame | None = None,
) -> BuildResult:
    """Catalog the downloads, transcribe the model's pending recordings, and publish its manifests and hours report.

    If channel ``listings`` are given, also write the list of videos still to download, based on ``archive_lines``
    or, by default, the archives in the downloads folder. Bad files are quarantined and never fail the run. The
    build is idempotent and can be interrupted and rerun at any point.

    If a ``media`` table is given, recordings are read from it instead of the downloads folder.
    """
    downloads = corpus.create().list_downloads()
    files = downloads if media is None else media

    def plan_downloads() -> None:
        if listings is not None:
            archived = (
                read_archives(downloads) if archive_lines is None else archive_lines
            )
            write_download_plan(corpus, listings, archived, site)

    *_, detector = run_concurrently(
        corpus.spark,
        plan_downloads,
        lambda: register_files(corpus, files, site),
        lambda: language_detector or load_or_train_language_detector(corpus),
    )
    run = transcribe_pending(
        corpus, files, recognizer, detector, clip_codec, bytes_per_commit
    )
    return BuildResult(
        _get_recording_outcomes(run), publish(corpus, recognizer.model.name, bar)
    )
