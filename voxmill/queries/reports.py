"""Reports on the stored catalog and clips."""

from pyspark.sql import DataFrame, SparkSession

from voxmill.operators import comparison, estimates, reports, timelines
from voxmill.operators.audit import audit_store
from voxmill.operators.clips import filter_by_model
from voxmill.queries.common import (
    BASE_MODEL,
    LARGE_MODEL,
    read_base_clips,
    read_stored_catalog,
)
from voxmill.sources.inputs import read_table


def corpus_hours_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report speech hours per tier (all, good, deduplicated), in total and for Welsh and English."""
    return reports.corpus_hours(
        read_base_clips(spark, sf_dir), read_stored_catalog(spark, sf_dir)
    )


def corpus_progress_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report running totals of clips and duration for the three dataset tiers, ordered by recording."""
    return reports.corpus_progress(
        read_base_clips(spark, sf_dir), read_stored_catalog(spark, sf_dir)
    )


def channel_hours_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report total and quality-filtered speech duration per channel and language."""
    return reports.channel_hours(
        read_base_clips(spark, sf_dir), read_stored_catalog(spark, sf_dir)
    )


def quality_filter_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the clips remaining after each stage of the quality filter, per language."""
    return reports.quality_funnel(
        read_base_clips(spark, sf_dir), read_stored_catalog(spark, sf_dir)
    )


def confidence_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the Welsh and English clips retained at confidence thresholds from 0 to 95%, for threshold tuning."""
    return reports.confidence_sweep(
        read_base_clips(spark, sf_dir), read_stored_catalog(spark, sf_dir)
    )


def repeated_audio_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate audio, such as jingles and re-uploads, that deduplication would collapse."""
    return reports.repeated_audio(
        read_base_clips(spark, sf_dir), read_stored_catalog(spark, sf_dir)
    )


def audit_clip_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored rows that fail each data quality check."""
    return audit_store(
        read_table(spark, sf_dir, "clips"), read_stored_catalog(spark, sf_dir)
    )


def compare_model_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the yield of the base and large models on the recordings that both transcribed."""
    return comparison.compare_yield(
        read_table(spark, sf_dir, "clips"), {"base": BASE_MODEL, "large": LARGE_MODEL}
    )


def compare_model_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each base-model clip to the large-model clip with the greatest time overlap."""
    large_model_clips = filter_by_model(read_table(spark, sf_dir, "clips"), LARGE_MODEL)
    return comparison.compare_transcripts(
        read_base_clips(spark, sf_dir), large_model_clips
    )


def recording_speech_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duration covered by clips and the longest untranscribed gap for each recording."""
    return timelines.speech_coverage(read_base_clips(spark, sf_dir))


def recording_language_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the runs of consecutive same-language clips in each recording."""
    return timelines.language_runs(read_base_clips(spark, sf_dir))


def approx_distinct_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of audio and text per model and language."""
    return estimates.estimate_distinct_counts(read_table(spark, sf_dir, "clips"))


def approx_clip_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quantiles of clip duration and confidence per language."""
    return estimates.estimate_quantiles(read_base_clips(spark, sf_dir))
