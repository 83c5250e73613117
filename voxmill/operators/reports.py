"""Reports on corpus size before and after quality filtering and deduplication.

The reports expect the clips of a single model. Where possible, they pre-aggregate clips per recording before
joining the catalog, so very long recordings do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxmill.functions.aggregates import total
from voxmill.functions.text import ascii_lower, format_duration
from voxmill.operators.clips import (
    QualityBar,
    drop_orphans,
    deduplicate_audio,
    filter_by_quality,
    join_recordings,
)
from voxmill.operators.rows import OrderedRows, first_per_key
from voxmill.scratch import materialize

REPORT_LANGUAGES = ("cy", "en")


def _count_and_duration_aggs(
    count_alias: str, seconds_alias: str, condition: Column | None = None
) -> list[Column]:
    """Build aggregates for the count and total duration of the clips that match an optional condition."""
    count = F.count("*") if condition is None else F.count_if(condition)
    return [count.alias(count_alias), total("duration", condition).alias(seconds_alias)]


def _total_and_language_aggs(
    n_clips: Column | str, seconds_col: str, languages: Sequence[str], **labels: str
) -> list[Column]:
    """Build aggregates for a ``total`` row and one row per language, emitted even if no input rows match."""
    scopes = [("total", None)] + [
        (language, F.col("language") == language) for language in languages
    ]
    return [
        F.struct(
            *(F.lit(label).alias(name) for name, label in labels.items()),
            F.lit(scope).alias("scope"),
            total(n_clips, condition).alias("n_clips"),
            total(seconds_col, condition).alias("seconds"),
        )
        for scope, condition in scopes
    ]


def _build_report(
    df: DataFrame, aggs: list[Column], by: Sequence[str] = ()
) -> DataFrame:
    totals = df.groupBy(*by).agg(F.array(*aggs).alias("lines"))
    return totals.select(*by, F.inline("lines")).withColumn(
        "hms", format_duration("seconds")
    )


def summarize_durations(
    clips: DataFrame,
    languages: Sequence[str] = REPORT_LANGUAGES,
    by: Sequence[str] = (),
    n_clips: Column | None = None,
) -> DataFrame:
    """Return the clip count and duration of each group, overall and per language.

    Each row counts as one clip, or as ``n_clips`` if given. Groups whose rows count as zero clips still appear.
    """
    n_clips = F.lit(1) if n_clips is None else n_clips
    return _build_report(
        clips, _total_and_language_aggs(n_clips, "duration", languages), by
    )


def corpus_hours(
    clips: DataFrame,
    catalog: DataFrame,
    bar: QualityBar = QualityBar(),
    languages: Sequence[str] = REPORT_LANGUAGES,
    good: DataFrame | None = None,
) -> DataFrame:
    """Summarize durations for each dataset tier: all, good and deduplicated clips.

    Pass an existing manifest of quality-filtered clips as ``good`` to save a scan.
    """
    per_recording = clips.groupBy("audio_source_id", "language").agg(
        *_count_and_duration_aggs("all_clips", "all_seconds"),
        *_count_and_duration_aggs("good_clips", "good_seconds", bar.passes()),
    )
    all_and_good = _build_report(
        drop_orphans(per_recording, catalog),
        _total_and_language_aggs("all_clips", "all_seconds", languages, tier="all")
        + _total_and_language_aggs(
            "good_clips", "good_seconds", languages, tier="good"
        ),
    )
    good = (
        join_recordings(filter_by_quality(clips, bar), catalog)
        if good is None
        else good
    )
    deduplicated = deduplicate_audio(
        good.select(
            "clip_id", "source_type", "source_id", "start_time", "duration", "language"
        )
    )
    return all_and_good.unionByName(
        summarize_durations(deduplicated, languages).withColumn(
            "tier", F.lit("deduplicated")
        )
    )


def corpus_progress(
    clips: DataFrame, catalog: DataFrame, bar: QualityBar = QualityBar()
) -> DataFrame:
    """Return the cumulative size of the three tiers at each recording, in ``audio_id`` order."""
    recordings = catalog.select(F.col("audio_id").alias("audio_source_id"))
    per_recording = clips.groupBy("audio_source_id").agg(
        *_count_and_duration_aggs("all_clips", "all_seconds"),
        *_count_and_duration_aggs("good_clips", "good_seconds", bar.passes()),
    )
    order_cols = ["audio_source_id", "start_time", "duration"]
    good = drop_orphans(filter_by_quality(clips, bar), catalog).select(
        "clip_id", *order_cols
    )
    unique_per_recording = (
        first_per_key(good, ["clip_id"], order_cols)
        .groupBy("audio_source_id")
        .agg(*_count_and_duration_aggs("unique_clips", "unique_seconds"))
    )
    increments = (
        recordings.join(per_recording, "audio_source_id", "left")
        .join(unique_per_recording, "audio_source_id", "left")
        .withColumnRenamed("audio_source_id", "audio_id")
        .fillna(0)
    )
    # Sum as decimals so that rounding errors cannot make a running total decrease at a partition boundary.
    measures = {
        name: F.col(name).cast("decimal(28, 12)") for name in increments.columns[1:]
    }
    cumulative = OrderedRows.of(increments, [], ["audio_id"]).running_sums(**measures)
    return cumulative.rows.select(
        *(F.col(field.name).cast(field.dataType) for field in increments.schema)
    )


def channel_hours(
    clips: DataFrame, catalog: DataFrame, bar: QualityBar = QualityBar()
) -> DataFrame:
    """Return clip counts and durations per channel and language, before and after quality filtering."""
    per_recording = clips.groupBy("audio_source_id", "language").agg(
        *_count_and_duration_aggs("n_clips", "seconds"),
        *_count_and_duration_aggs(
            "good_clips", "good_seconds", bar.passes_in_any_language()
        ),
    )
    return (
        join_recordings(per_recording, catalog)
        .groupBy("source_channel", "language")
        .agg(
            F.count("*").alias("n_recordings"),
            total("n_clips").alias("n_clips"),
            total("seconds").alias("seconds"),
            format_duration(total("seconds")).alias("hms"),
            total("good_clips").alias("good_clips"),
            total("good_seconds").alias("good_seconds"),
        )
    )


def aggregate_language_totals(
    clips: DataFrame, catalog: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate catalogued clip counts and durations per model and language, adding ``previous_totals`` if given.

    Durations are summed as decimals so that the totals do not depend on order or batching. Only values that
    overflow the decimal type are summed as doubles.
    """
    decimal_duration = F.col("duration").try_cast("decimal(26, 12)")
    per_recording = clips.groupBy("audio_source_id", "model_name", "language").agg(
        F.count("*").alias("n_clips"),
        total(decimal_duration).alias("exact_seconds"),
        total("duration", decimal_duration.isNull()).alias("vast_seconds"),
    )
    subtotals = drop_orphans(per_recording, catalog).drop("audio_source_id")
    subtotals = (
        subtotals if previous_totals is None else subtotals.unionByName(previous_totals)
    )
    sums = (
        total(name).alias(name) for name in ("n_clips", "exact_seconds", "vast_seconds")
    )
    return subtotals.groupBy(
        ascii_lower("model_name").alias("model_name"), "language"
    ).agg(*sums)


def build_language_hours_report(totals: DataFrame) -> DataFrame:
    """Format the output of ``aggregate_language_totals`` as a report."""
    seconds = F.col("exact_seconds").cast("double") + F.col("vast_seconds")
    measure_cols = (
        "n_clips",
        seconds.alias("seconds"),
        format_duration(seconds).alias("hms"),
    )
    return totals.select("model_name", "language", *measure_cols)


def quality_funnel(
    clips: DataFrame, catalog: DataFrame, bar: QualityBar = QualityBar()
) -> DataFrame:
    """Count the clips remaining per language after each quality filter stage and after deduplication."""
    stages = {
        "n_catalogued": F.lit(True),
        "n_confident": bar.is_confident(),
        "n_reliable": bar.is_confident() & F.col("language_isreliable"),
        "n_certain": bar.passes_in_any_language(),
    }
    passing_clip_id = F.when(bar.passes_in_any_language(), F.col("clip_id")).alias(
        "surviving_id"
    )
    counts = clips.groupBy("audio_source_id", "language", passing_clip_id).agg(
        F.count("*").alias("n_clips"),
        *(F.count_if(condition).alias(name) for name, condition in stages.items()),
    )
    in_catalog = F.col("known").isNotNull()
    return (
        join_recordings(
            counts, catalog.select("audio_id", F.lit(True).alias("known")), "left"
        )
        .groupBy("language")
        .agg(
            total("n_clips").alias("n_clips"),
            *(total(name, in_catalog).alias(name) for name in stages),
            F.count_distinct(F.when(in_catalog, F.col("surviving_id"))).alias(
                "n_unique"
            ),
        )
    )


def confidence_sweep(
    clips: DataFrame,
    catalog: DataFrame,
    languages: Sequence[str] = REPORT_LANGUAGES,
    percents: Sequence[int] = range(0, 100, 5),
    bar: QualityBar = QualityBar(),
) -> DataFrame:
    """Report what each confidence threshold would retain of the clips that pass the language checks.

    Each clip is counted once, at the highest threshold it passes. Counts then accumulate from high to low thresholds.
    """
    highest_threshold = F.greatest(
        F.lit(None),
        *(F.when(F.col("confidence") > percent / 100, percent) for percent in percents),
    )
    candidates = (
        clips.filter(bar.has_sure_language() & F.col("language").isin(*languages))
        .filter(F.col("confidence") > min(percents) / 100)
        .select(
            "audio_source_id",
            "language",
            "clip_id",
            "duration",
            highest_threshold.alias("bar_percent"),
        )
    )
    # Each window partition has at most one row per threshold, however often the audio is duplicated.
    is_best_copy = F.col("bar_percent") == F.max("bar_percent").over(
        Window.partitionBy("language", "clip_id")
    )
    counts = (
        drop_orphans(candidates, catalog)
        .groupBy("language", "clip_id", "bar_percent")
        .agg(*_count_and_duration_aggs("n_clips", "seconds"))
        .withColumn("n_unique", is_best_copy.cast("long"))
    )
    grid = (
        clips.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(languages))).alias("language"))
        .withColumn("bar_percent", F.explode(F.lit(list(percents))))
    )
    measures = ["n_clips", "n_unique", "seconds"]
    cumulative_window = Window.partitionBy("language").orderBy(F.desc("bar_percent"))
    return (
        counts.unionByName(grid, allowMissingColumns=True)
        .groupBy("language", "bar_percent")
        .agg(*(total(name).alias(name) for name in measures))
        .select(
            "language",
            "bar_percent",
            *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
        )
    )


def repeated_audio(clips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report duplicated audio with its occurrence counts and most frequent transcript."""
    # Most audio is unique, so find the duplicates first using only the id column.
    duplicate_ids = materialize(
        clips.groupBy("clip_id").count().filter("count > 1").drop("count"),
        "repeated-ids",
    )
    duplicates = join_recordings(
        clips.join(duplicate_ids, "clip_id", "left_semi"), catalog
    )
    dimensions = ["audio_source_id", "source_channel", "transcript"]
    per_value = duplicates.groupingSets(
        [["clip_id", dim] for dim in dimensions], "clip_id", *dimensions
    ).agg(*_count_and_duration_aggs("n_rows", "seconds"))
    is_recording = F.col("audio_source_id").isNotNull()
    frequency_sort_key = F.when(
        F.col("transcript").isNotNull(), F.struct(-F.col("n_rows"), "transcript")
    )
    return (
        per_value.groupBy("clip_id")
        .agg(
            total("n_rows", is_recording).alias("n_rows"),
            F.count("audio_source_id").alias("n_recordings"),
            F.count("source_channel").alias("n_channels"),
            F.count("transcript").alias("n_transcripts"),
            F.min(frequency_sort_key)["transcript"].alias("transcript"),
            total("seconds", is_recording).alias("seconds"),
        )
        .filter(F.col("n_rows") > 1)
    )
