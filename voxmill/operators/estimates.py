"""Single-pass approximate statistics for the clips table, using sketches that are merged before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.text import ascii_lower

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _distinct_sketch(column_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)), _SKETCH_BITS
    )


def estimate_distinct_counts(clips: DataFrame) -> DataFrame:
    """Return the clip count and approximate distinct audio and transcript counts per model and language."""
    return clips.groupBy(ascii_lower("model_name").alias("model_name"), "language").agg(
        F.count("*").alias("n_clips"),
        F.hll_sketch_estimate(_distinct_sketch("clip_id")).alias("approx_audio"),
        F.hll_sketch_estimate(_distinct_sketch("transcript")).alias(
            "approx_transcripts"
        ),
    )


def estimate_quantiles(
    clips: DataFrame,
    measures: Sequence[str] = ("duration", "confidence"),
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Return the non-null count and approximate percentiles per language and measure."""
    fractions = [percentile / 100 for percentile in percentiles]
    measure_stats = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias("quantiles"),
        )
        for name in measures
    ]
    quantile_cols = [
        F.get("quantiles", i).alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        clips.groupBy("language")
        .agg(F.array(*measure_stats).alias("spreads"))
        .select("language", F.inline("spreads"))
        .select("language", "measure", "n_values", *quantile_cols)
    )
