"""Transcribe media files and store clips for a corpus's pending recordings.

These jobs process media in batches. Recordings copied to scratch storage to be shared across tasks are cleaned up
when their batch completes.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.models.codecs import Codec, WavCodec
from voxmill.models.packages import ModelRegistry
from voxmill.operators.alignment import explode_clips
from voxmill.operators.clips import filter_by_model
from voxmill.operators.language import LanguageDetector
from voxmill.operators.media import has_content_column, select_files
from voxmill.operators.placement import FILE_SEGMENT_KEY, get_range_codec
from voxmill.operators.problems import filter_errors, drop_errors
from voxmill.operators.recognition import Recognizer, recognize, score_speech
from voxmill.operators.waves import run_in_batches, plan_batches, with_source_metadata
from voxmill.plans.languages import load_or_train_language_detector
from voxmill.scratch import materialize, scratch_scope
from voxmill.session import run_concurrently
from voxmill.sources.audio_files import ClipFolder, write_recognized
from voxmill.sources.corpus import Corpus
from voxmill.sources.quarantine import Quarantine

_FILE_VERSION = ["path", "modified_at"]
_FILE = [*_FILE_VERSION, "location", "n_bytes"]


def _filter_error_free_files(df: DataFrame) -> DataFrame:
    """Drop all rows of any file that has at least one error."""
    return drop_errors(
        df.join(filter_errors(df).select("path").distinct(), "path", "left_anti")
    )


def score_files(
    media: DataFrame,
    recognizer: Recognizer,
    quarantine: Quarantine,
    wave_bytes: float | None = None,
) -> DataFrame:
    """Return the model's ``logits`` per speech segment and ``step``. Bad files and failed segments are quarantined."""
    scored = run_in_batches(
        media, lambda files: score_speech(files, recognizer), "emissions", wave_bytes
    )
    valid_ranges = quarantine.set_aside(scored, "score", position="segment_idx")
    steps = valid_ranges.select(
        *FILE_SEGMENT_KEY,
        "first_step",
        F.posexplode("logits").alias("offset", "logits")
    )
    return steps.select(
        *FILE_SEGMENT_KEY,
        (F.col("first_step") + F.col("offset")).alias("step"),
        "logits"
    )


def recognize_files(
    media: DataFrame,
    recognizer: Recognizer,
    quarantine: Quarantine,
    whole: bool = False,
    batch: int | None = None,
    wave_bytes: float | None = None,
) -> DataFrame:
    """Return each file's speech segments with their ``clips``. Bad files and failed segments are quarantined.

    If ``whole`` is true, files with any failed segment are dropped entirely.
    """
    recognized = run_in_batches(
        media,
        lambda files: recognize(files, recognizer).drop("location"),
        "recognized",
        wave_bytes,
    )
    quarantine.add(recognized, "transcribe", position="segment_idx", batch=batch)
    return _filter_error_free_files(recognized) if whole else drop_errors(recognized)


def transcribe_files(
    media: DataFrame, recognizer: Recognizer, quarantine: Quarantine, **options
) -> DataFrame:
    """Run ``recognize_files`` and explode the result to one row per timestamped clip."""
    return explode_clips(
        recognize_files(media, recognizer, quarantine, **options), FILE_SEGMENT_KEY
    )


def transcribe_with_version(
    media: DataFrame,
    registry: str,
    name: str,
    version: str,
    quarantine: Quarantine,
    **settings
) -> DataFrame:
    """Run ``transcribe_files`` with the vocabulary, language model and weights of a registered model version."""
    package = ModelRegistry(media.sparkSession, registry).load(name, version)
    return transcribe_files(media, Recognizer.of(package, **settings), quarantine)


@dataclass(frozen=True)
class TranscriptionRun:
    """The result of a transcription run.

    ``recordings`` holds the catalog rows with the model's existing clip count in ``old_clips``. ``clips`` holds the
    appended clips. ``problems`` holds the ``problem`` of each ``audio_id`` that failed and therefore remains pending.
    """

    recordings: DataFrame
    clips: DataFrame
    problems: DataFrame


def _with_clip_counts(corpus: Corpus, model_name: str) -> DataFrame:
    clips = filter_by_model(corpus.clips.read(), model_name)
    counts = clips.groupBy(F.col("audio_source_id").alias("audio_id")).agg(
        F.count("*").alias("old_clips")
    )
    recordings = corpus.catalog.read().select(
        "audio_id", "source_id", "source_file_path"
    )
    return recordings.join(counts, "audio_id", "left").fillna(0, "old_clips")


def _build_work_list(
    corpus: Corpus, recordings: DataFrame, files: DataFrame, model_name: str
) -> DataFrame:
    """Return the pending recordings with a ``has_file`` flag and file metadata where available.

    Files in which the model recognized no words are skipped until they are modified.
    """
    pending = recordings.filter(F.col("old_clips") == 0).select(
        "audio_id", F.col("source_file_path").alias("path")
    )
    wordless_files = filter_by_model(corpus.wordless_files.read(), model_name)
    pending_files = pending.join(
        files.withColumn("has_file", F.lit(True)), "path", "left"
    ).fillna(False, "has_file")
    return pending_files.join(wordless_files, _FILE_VERSION, "left_anti")


def _transcribe_and_commit(
    corpus: Corpus,
    recordings: DataFrame,
    media: DataFrame,
    recognizer: Recognizer,
    language_detector: LanguageDetector,
    folder: ClipFolder,
) -> tuple[DataFrame, DataFrame]:
    """Transcribe and commit one batch. Return the appended clips and the quarantined rows, both as stored."""
    model_name = recognizer.model.name
    has_file = F.col("has_file")
    available = recordings.filter(has_file)
    files = (
        select_files(media, available)
        if has_content_column(media)
        else available.select(*_FILE).distinct()
    )
    write_clips = partial(
        write_recognized, folder=folder, codec=get_range_codec(recognizer.codec, files)
    )
    recognized = recognize(files, recognizer, write_clips)

    error_columns = F.lit("missing").alias("problem"), F.format_string(
        "recording %d has no file", "audio_id"
    ).alias("detail")
    problems = recognized.unionByName(
        recordings.filter(~has_file).select("path", *error_columns),
        allowMissingColumns=True,
    )
    clips = (
        _filter_error_free_files(recognized)
        .join(recordings.withColumnRenamed("audio_id", "audio_source_id"), "path")
        .select(
            "audio_source_id",
            "clip_id",
            "transcript",
            "start_time",
            "end_time",
            "confidence",
        )
    )
    wordless_files = files.select(*_FILE_VERSION).join(
        recognized.select("path").distinct(), "path", "left_anti"
    )
    appended, quarantined, _ = run_concurrently(
        corpus.spark,
        lambda: corpus.append_clips(language_detector.tag(clips), model_name),
        lambda: corpus.quarantine.add(problems, "transcribe", position="segment_idx"),
        lambda: corpus.wordless_files.append(
            wordless_files.withColumn("model_name", F.lit(model_name))
        ),
    )
    return appended.rows, quarantined


def transcribe_pending(
    corpus: Corpus,
    media: DataFrame,
    recognizer: Recognizer,
    language_detector: LanguageDetector | None = None,
    clip_codec: Codec = WavCodec(),
    bytes_per_commit: int | None = None,
) -> TranscriptionRun:
    """Transcribe every recording that has no clips for the model, and store the clips and their audio.

    Each file is transcribed once, even if several catalog rows reference it. Audio is written before the rows that
    reference it, and a recording's rows are committed atomically, so rerunning resumes an interrupted job.
    Missing files, unreadable files and failed segments are quarantined, and their recordings get no clips at all.

    Each batch of about ``bytes_per_commit`` stored bytes (default: one gigabyte per core) is committed before the
    next batch's audio is read. This bounds both the work lost on interruption and the scratch data, which is freed
    after each commit. If ``media`` has a ``content`` column, its data files with no pending recordings are not read.
    """
    spark, model_name, media = (
        corpus.spark,
        recognizer.model.name,
        with_source_metadata(media),
    )

    def find_pending() -> tuple[DataFrame, DataFrame]:
        clip_counts = materialize(_with_clip_counts(corpus, model_name), "recordings")
        return clip_counts, materialize(
            _build_work_list(corpus, clip_counts, media.drop("content"), model_name),
            "pending",
        )

    detector, (recordings, pending) = run_concurrently(
        spark,
        lambda: language_detector or load_or_train_language_detector(corpus),
        find_pending,
    )
    folder = corpus.clip_folder(clip_codec)
    commits = []
    for batch_filter in plan_batches(pending, bytes_per_commit):
        with scratch_scope(spark):
            batch_inputs = pending.filter(batch_filter), media.filter(batch_filter)
            commits.append(
                _transcribe_and_commit(
                    corpus, *batch_inputs, recognizer, detector, folder
                )
            )

    clips, quarantined = (reduce(DataFrame.union, dfs) for dfs in zip(*commits))
    problems_by_path = quarantined.groupBy(F.col("source").alias("path")).agg(
        F.max("problem").alias("problem")
    )
    problem = (
        F.when(F.col("has_file"), F.col("problem"))
        .otherwise("missing")
        .alias("problem")
    )
    problems = pending.join(problems_by_path, "path", "left").select(
        "audio_id", problem
    )
    return TranscriptionRun(recordings, clips, filter_errors(problems))
