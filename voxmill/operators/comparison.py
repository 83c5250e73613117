"""Compare two models on the recordings that both have transcribed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.aggregates import total
from voxmill.functions.text import equals_ignoring_ascii_case
from voxmill.operators.clips import QualityBar, filter_by_models
from voxmill.operators.timelines import with_running_max_end
from voxmill.scratch import materialize

# Spans are matched with a binned range join. This is both the finest bin width in seconds and the factor
# by which the width grows at each coarser scale.
_BIN_SECONDS = 32.0

_RECORDING_KEY = "audio_source_id"
_SPAN_COLUMNS = ["start_time", "end_time"]


def compare_yield(
    clips: DataFrame, models: dict[str, str], criteria: QualityBar = QualityBar()
) -> DataFrame:
    """Return each model's clip count, mean confidence and seconds meeting the quality criteria, per recording.

    ``models`` maps a column prefix to a model name. Only recordings with clips from every model are included.
    """
    model_filters = {
        prefix: equals_ignoring_ascii_case("model_name", name)
        for prefix, name in models.items()
    }
    metrics = {
        "clips": F.count_if,
        "confidence": lambda is_model: F.avg(F.when(is_model, F.col("confidence"))),
        "good_seconds": lambda is_model: total(
            "duration", is_model & criteria.passes()
        ),
    }
    totals = (
        filter_by_models(clips, models.values())
        .groupBy(_RECORDING_KEY)
        .agg(
            *(
                agg_fn(model_filters[prefix]).alias(f"{prefix}_{name}")
                for name, agg_fn in metrics.items()
                for prefix in models
            )
        )
    )
    for prefix in models:
        totals = totals.filter(F.col(f"{prefix}_clips") > 0)
    return totals


def _span_bin_scale() -> Column:
    """Return the finest scale whose bins are at least as long as the span, so that it touches at most two bins."""
    length = F.greatest(F.col("end_time") - F.col("start_time"), F.lit(_BIN_SECONDS))
    return F.ceil(F.log(_BIN_SECONDS, length)).cast("int")


def _collect_bin_scales(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the bin scales used by the ``left`` and ``right`` spans of each recording present on both sides."""
    scales = left.select(_RECORDING_KEY, _span_bin_scale().alias("left")).unionByName(
        right.select(_RECORDING_KEY, _span_bin_scale().alias("right")),
        allowMissingColumns=True,
    )
    scale_sets = (
        scales.distinct()
        .groupBy(_RECORDING_KEY)
        .agg(*(F.collect_set(side).alias(side) for side in ("left", "right")))
    )
    return materialize(
        scale_sets.filter((F.size("left") > 0) & (F.size("right") > 0)), "scales"
    )


def _explode_to_bins(
    spans: DataFrame, scales: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Explode each span into one row per bin in which it may overlap a span from the other side.

    Each pair of scales is joined separately, using bins of the coarser scale. Usually only the finest
    scale is present, but even a span that lasts for days produces only a couple of rows.
    """
    bin_width = F.pow(F.lit(_BIN_SECONDS), F.greatest("left_scale", "right_scale"))
    bins = F.sequence(
        F.floor(F.col("start_time") / bin_width),
        F.floor(F.greatest(*_SPAN_COLUMNS) / bin_width),
    )
    return (
        spans.join(scales, _RECORDING_KEY)
        .withColumn(f"{side}_scale", _span_bin_scale())
        .withColumn(f"{other_side}_scale", F.explode(other_side))
        .withColumn("cell", F.explode(bins))
    )


def compare_transcripts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match each distinct left clip to the right clip in the same recording that overlaps it most.

    Ties are broken by earliest span, then by transcript sort order. Only clips that share a time bin are
    compared, so the cost scales with the number of clips rather than quadratically with recording length.
    """
    clip_columns = [_RECORDING_KEY, *_SPAN_COLUMNS, "transcript"]
    spans = right.filter(F.col("end_time") > F.col("start_time")).groupBy(
        _RECORDING_KEY, *_SPAN_COLUMNS
    )
    # Prune spans contained in an earlier span: they never have a larger overlap, and they lose ties.
    candidates = with_running_max_end(
        spans.agg(F.min("transcript").alias("transcript"))
    ).filter(F.col("reach").isNull() | (F.col("end_time") > F.col("reach")))
    scales = _collect_bin_scales(left, right)
    join_keys = [_RECORDING_KEY, "left_scale", "right_scale", "cell"]
    binned_candidates = _explode_to_bins(candidates, scales, "right", "left").select(
        F.struct(*join_keys).alias("partner_cell"),
        F.struct(*_SPAN_COLUMNS, "transcript").alias("partner"),
    )
    overlap = F.least("end_time", "partner.end_time") - F.greatest(
        "start_time", "partner.start_time"
    )
    sort_key = F.when(
        F.col("partner").isNotNull(), F.struct((-overlap).alias("shortfall"), "partner")
    )
    return (
        _explode_to_bins(left.select(*clip_columns).distinct(), scales, "left", "right")
        .join(
            binned_candidates,
            [F.col(name) == F.col("partner_cell")[name] for name in join_keys]
            + [overlap > 0],
            "left",
        )
        .groupBy(*clip_columns)
        .agg(F.min(sort_key).alias("best"))
        .select(
            *clip_columns,
            F.col("best.partner.start_time").alias("partner_start"),
            F.col("best.partner.transcript").alias("partner_transcript"),
            (-F.col("best.shortfall")).alias("overlap_seconds"),
            (F.col("transcript") == F.col("best.partner.transcript")).alias(
                "same_text"
            ),
        )
    )
