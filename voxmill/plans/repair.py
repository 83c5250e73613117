"""Repair a corpus's stored tables without rerunning transcription."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.clips import QualityBar
from voxmill.operators.repair import plan_clip_repairs, flag_duplicate_recordings
from voxmill.plans.publishing import republish
from voxmill.scratch import materialize
from voxmill.session import run_concurrently
from voxmill.sources.corpus import Corpus

_COPIES_AT_ONCE = 10_000


def _repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times, exploding in two stages to keep the intermediate arrays small."""
    chunk_start = F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(_COPIES_AT_ONCE)))
    copy_index = F.explode(
        F.sequence(
            "first_copy", F.least(F.col("first_copy") + _COPIES_AT_ONCE, n_copies) - 1
        )
    )
    return (
        df.filter(n_copies > 0)
        .withColumn("first_copy", chunk_start)
        .withColumn("copy", copy_index)
        .select(*df.columns)
    )


def repair_store(
    corpus: Corpus, model_name: str, bar: QualityBar = QualityBar()
) -> DataFrame:
    """Deduplicate the catalog, apply the clip repairs from ``plan_clip_repairs``, and republish.

    Every removed row is first quarantined in full, with its reason. Only the affected files of the clips table are
    rewritten. The clips are updated before the catalog, so a restarted run can still use the catalog to identify
    duplicate recordings. Returns the number of removed rows per ``problem``.
    """
    corpus.clips.settle()
    recordings = flag_duplicate_recordings(corpus.catalog.read())
    repair_plan = materialize(
        plan_clip_repairs(corpus.clips.read_by_file(), recordings), "clip-verdicts"
    )

    is_canonical = F.col("audio_id") == F.col("kept_id")
    removed_recordings = recordings.filter(~is_canonical).select(
        "audio_id",
        F.lit("repeated_source").alias("problem"),
        F.to_json(F.struct(*schemas.AUDIO_FILES.names, "kept_id")).alias("detail"),
    )
    removed_clips = _repeat_rows(repair_plan, F.col("n_removed")).select(
        F.col("clip.audio_source_id").alias("audio_id"),
        "problem",
        F.to_json("clip").alias("detail"),
        "file",
    )
    has_duplicates, _ = run_concurrently(
        corpus.spark,
        lambda: corpus.quarantine.add_once(
            removed_recordings, "repair_catalog", source="audio_id"
        ),
        lambda: corpus.quarantine.add_once(
            removed_clips, "repair_clips", source="audio_id"
        ),
    )

    changed_clips = repair_plan.filter(
        (F.col("n_removed") > 0) | (F.col("clip") != F.col("mended"))
    )
    corpus.clips.revise(
        changed_clips,
        lambda _: repair_plan.filter(F.isnotnull("mended")).select("mended.*", "file"),
    )
    if has_duplicates:
        corpus.catalog.replace(
            recordings.filter(is_canonical).select(*schemas.AUDIO_FILES.names)
        )
    republish(corpus, model_name, bar)
    problems = removed_recordings.select("problem").union(
        removed_clips.select("problem")
    )
    return problems.groupBy("problem").agg(F.count("*").alias("n_rows"))
