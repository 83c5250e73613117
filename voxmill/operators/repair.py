"""Row-level repair planning for the data quality issues that the audit detects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.functions.text import ascii_lower
from voxmill.operators.audit import clip_quality_checks
from voxmill.operators.catalog import NATURAL_KEY
from voxmill.operators.clips import join_recordings
from voxmill.scratch import materialize


def flag_duplicate_recordings(catalog: DataFrame) -> DataFrame:
    """Add ``kept_id``, the lowest ``audio_id`` of each row's video, and the duplicate flag ``is_repeated``."""
    duplicates = catalog.groupBy(*NATURAL_KEY).agg(
        F.min("audio_id").alias("lowest_id"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(
        duplicates.filter(F.col("n_rows") > 1).drop("n_rows"), "repeated-videos"
    )
    dedup_cols = F.coalesce("lowest_id", "audio_id").alias("kept_id"), F.isnotnull(
        "lowest_id"
    ).alias("is_repeated")
    return catalog.join(duplicates, NATURAL_KEY, "left").select(
        *catalog.columns, *dedup_cols
    )


def _with_row_level_error(clips: DataFrame, recordings: DataFrame) -> DataFrame:
    checks = clip_quality_checks()
    error_code = F.when(F.isnull("kept_id"), "orphan")
    for name in ("blank_transcript", "empty_span"):
        error_code = error_code.when(checks[name], name)
    duration = F.when(
        checks["wrong_duration"], F.col("end_time") - F.col("start_time")
    ).otherwise(F.col("duration"))
    return join_recordings(
        clips, recordings.select("audio_id", "kept_id", "is_repeated"), "left"
    ).select(
        "file",
        F.struct(*schemas.CLIPS.names).alias("clip"),
        F.struct(
            "kept_id",
            F.when(F.col("is_repeated"), ascii_lower("model_name")).alias("model"),
        ).alias("work"),
        "is_repeated",
        duration.alias("duration"),
        error_code.alias("problem"),
    )


def plan_clip_repairs(clips: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the repaired row (``mended``, if kept), ``n_removed`` and reason per distinct ``file`` and ``clip``.

    ``recordings`` is the output of ``flag_duplicate_recordings``. Orphan, blank and empty clips are removed. For a
    video with duplicate catalog entries, each model keeps the clips of the first recording for which it has any valid
    clips, and the rest are ``superseded``. Rows are deduplicated after their id and duration are corrected.
    """
    validated = _with_row_level_error(clips, recordings)
    error_code = F.col("problem")
    candidates = validated.filter(F.col("is_repeated") & error_code.isNull())
    sources = materialize(
        candidates.groupBy("work").agg(F.min("clip.audio_source_id").alias("source")),
        "clip-sources",
    )
    superseded = F.when(F.col("clip.audio_source_id") != F.col("source"), "superseded")
    clip_counts = (
        validated.join(sources, "work", "left")
        .groupBy(
            "file",
            "clip",
            "work.kept_id",
            "duration",
            F.coalesce(error_code, superseded).alias("problem"),
        )
        .count()
    )
    repaired = (
        F.col("clip")
        .withField("audio_source_id", F.col("kept_id"))
        .withField("duration", F.col("duration"))
    )
    # Duplicates were aggregated above, so a window partition has about one row per file, however often a clip repeats.
    dedup_window = Window.partitionBy("mended", "problem").orderBy("file", "clip")
    is_kept = error_code.isNull() & (F.row_number().over(dedup_window) == 1)
    return clip_counts.withColumn("mended", repaired).select(
        "file",
        "clip",
        F.when(is_kept, F.col("mended")).alias("mended"),
        (F.col("count") - is_kept.cast("int")).alias("n_removed"),
        F.coalesce(error_code, F.lit("repeated_row")).alias("problem"),
    )
