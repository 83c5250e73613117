"""Data quality checks for constraints that a build maintains but Parquet tables cannot enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.aggregates import total
from voxmill.functions.text import has_text
from voxmill.operators.catalog import NATURAL_KEY
from voxmill.operators.clips import join_recordings

_DURATION_TOLERANCE = 0.001
_SCORE_COLUMNS = (
    "confidence",
    "language",
    "language_isreliable",
    "language_probability",
)


def clip_quality_checks(max_seconds: float = 15.0) -> dict[str, Column]:
    """Return the row-level clip checks as a mapping from problem name to failure condition."""
    duration = F.col("duration")
    expected_duration = F.col("end_time") - F.col("start_time")
    return {
        "blank_transcript": ~has_text("transcript"),
        "too_long": duration > max_seconds,
        "empty_span": F.col("end_time") <= F.col("start_time"),
        "wrong_duration": duration.isNull()
        | (F.abs(duration - expected_duration) > _DURATION_TOLERANCE),
        "unscored": F.greatest(*map(F.isnull, _SCORE_COLUMNS)),
    }


def audit_store(
    clips: DataFrame, catalog: DataFrame, max_seconds: float = 15.0
) -> DataFrame:
    """Return one row per problem type, with the number of affected rows and recordings."""
    checks = clip_quality_checks(max_seconds)
    per_recording = (
        clips.groupBy(*clips.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("audio_source_id")
        .agg(
            total("copies").alias("n_clips"),
            total(F.col("copies") - 1).alias("repeated_row"),
            *(
                total("copies", is_invalid).alias(problem)
                for problem, is_invalid in checks.items()
            ),
        )
    )
    findings = [
        F.struct(
            F.lit(problem).alias("problem"),
            total(problem).alias("n_rows"),
            F.count_if(F.col(problem) > 0).alias("n_recordings"),
        )
        for problem in ("orphan", "repeated_row", *checks)
    ]
    clip_findings = (
        join_recordings(
            per_recording,
            catalog.select("audio_id", F.lit(True).alias("known")),
            "left",
        )
        .withColumn("orphan", F.when(F.col("known").isNull(), F.col("n_clips")))
        .agg(F.array(*findings).alias("findings"))
        .select(F.inline("findings"))
    )
    n_duplicates = total(F.col("count") - 1)
    catalog_findings = (
        catalog.groupBy(*NATURAL_KEY)
        .count()
        .agg(
            F.lit("repeated_source").alias("problem"),
            n_duplicates.alias("n_rows"),
            n_duplicates.alias("n_recordings"),
        )
    )
    return clip_findings.unionByName(catalog_findings)
