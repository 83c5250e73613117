"""Per-recording timeline statistics derived from clips. Very long recordings are processed in slices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.operators.rows import OrderedRows

_RECORDING_KEY = ["audio_source_id"]
_SPAN_COLUMNS = ["start_time", "end_time"]


def with_running_max_end(spans: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum end time of the recording's preceding spans. The spans must be distinct."""
    return (
        OrderedRows.of(spans, _RECORDING_KEY, _SPAN_COLUMNS)
        .maxima_before(reach=F.col("end_time"))
        .rows
    )


def speech_coverage(clips: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent clips into intervals and return each recording's coverage and longest gap."""
    start = F.col("start_time")
    end = F.col("end_time")
    prev_max_end = F.col("reach")
    spans = clips.filter(end > start).select(*_RECORDING_KEY, *_SPAN_COLUMNS).distinct()
    gap = F.when(start > prev_max_end, start - prev_max_end)
    added_coverage = F.greatest(end - F.greatest(start, prev_max_end), F.lit(0.0))
    return (
        with_running_max_end(spans)
        .groupBy(*_RECORDING_KEY)
        .agg(
            (F.count(gap) + 1).alias("n_stretches"),
            # Cap the sum, since floating-point error over many small durations can push it past the overall span.
            F.least(F.sum(added_coverage), F.max(end) - F.min(start)).alias(
                "covered_seconds"
            ),
            F.min(start).alias("first_start"),
            F.max(end).alias("last_end"),
            F.max(gap).alias("longest_gap"),
        )
    )


def language_runs(clips: DataFrame) -> DataFrame:
    """Group consecutive, reliably tagged clips with the same language into runs, numbered per recording."""
    order_cols = [*_SPAN_COLUMNS, "language"]
    tagged_clips = clips.filter(
        F.col("language").isNotNull() & F.col("language_isreliable")
    )
    language_changed = F.coalesce(
        F.col("previous.language") != F.col("language"), F.lit(False)
    )
    numbered = (
        OrderedRows.of(
            tagged_clips.select(*_RECORDING_KEY, *order_cols).distinct(),
            _RECORDING_KEY,
            order_cols,
        )
        .maxima_before(previous=F.struct(*order_cols))
        .running_sums(run_idx=language_changed.cast("long"))
    )
    return numbered.rows.groupBy(*_RECORDING_KEY, "run_idx", "language").agg(
        F.count("*").alias("n_clips"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    )
