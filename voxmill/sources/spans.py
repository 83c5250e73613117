"""Join time spans to their source audio. Only the spans are shuffled or broadcast, never the audio."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.kernels.wav import PcmReader
from voxmill.models.codecs import Codec
from voxmill.operators.audio import read_audio
from voxmill.operators.media import (
    broadcast_if_small,
    has_content_column,
    select_files,
    estimate_num_partitions,
)
from voxmill.operators.rows import range_partition_and_sort
from voxmill.operators.waves import plan_batches, with_source_metadata
from voxmill.scratch import materialize, materialize_sequentially
from voxmill.sources.media_tree import ensure_file_backed
from voxmill.tasks import Record


@dataclass(frozen=True)
class SpanRouting:
    """Tuning options for joining spans to their audio. None of them affects the result.

    File-backed audio uses range reads, with one task per bundle of ``per_bundle`` adjacent spans. Audio stored inline
    in a table is sliced by the task that scans it, and the spans are broadcast in batches of ``broadcast_bytes``.
    Inline audio is copied to a scratch file only if it has more than ``per_task`` spans, so many tasks can share it.
    """

    per_bundle: int = 500
    per_task: int = 100_000
    broadcast_bytes: int = 128 << 20


def read_spans(
    spans_df: DataFrame,
    media_df: DataFrame,
    read_fn: Callable[[PcmReader, list[Record]], Iterable[Record]],
    fields: str,
    codec: Codec,
    routing: SpanRouting = SpanRouting(),
) -> DataFrame:
    """Eagerly apply ``read_fn`` to each file's samples and each bundle of spans with the same ``path``.

    Spans must have a ``start_time`` and may have any other columns. Spans with no matching file produce no rows.
    """
    span = F.struct(*spans_df.drop("path").columns)
    bundle = F.collect_list(span).alias("bundle")
    matched_spans_df = materialize(
        spans_df.join(media_df.select("path"), "path", "left_semi"), "spans"
    )

    def read_by_range(selected_spans_df: DataFrame, files_df: DataFrame) -> DataFrame:
        bundle_no = F.floor(F.monotonically_increasing_id() / routing.per_bundle)
        numbered_df = range_partition_and_sort(
            selected_spans_df, "path", "start_time", span
        ).withColumn("bundle_no", bundle_no)
        bundles_df = materialize(
            numbered_df.groupBy("path", "bundle_no").agg(bundle), "bundles"
        )
        files_df = ensure_file_backed(select_files(files_df, bundles_df))
        joined_df = bundles_df.join(files_df, "path").repartition(
            estimate_num_partitions(files_df), "path", "bundle_no"
        )
        return read_audio(joined_df, read_fn, fields, codec, arguments=("bundle",))

    if not has_content_column(media_df):
        return materialize(read_by_range(matched_spans_df, media_df), "cuts")

    source_df = with_source_metadata(media_df)
    size_aggs = F.count("*").alias("n_spans"), F.sum(
        F.octet_length(F.to_json(span))
    ).alias("span_bytes")
    span_stats_df = materialize(
        matched_spans_df.groupBy("path")
        .agg(*size_aggs)
        .join(source_df.drop("content"), "path"),
        "span-loads",
    )
    is_skewed = F.col("n_spans") > routing.per_task
    n_bytes = F.col("span_bytes") + F.octet_length("path")
    non_skewed_df = span_stats_df.filter(~is_skewed)
    skewed_df = span_stats_df.filter(is_skewed)

    def read_inline(batch_filter: Column) -> DataFrame:
        bundles_df = (
            matched_spans_df.join(
                non_skewed_df.filter(batch_filter), "path", "left_semi"
            )
            .groupBy("path")
            .agg(bundle)
        )
        broadcast_df = broadcast_if_small(
            bundles_df,
            non_skewed_df.filter(batch_filter).select(n_bytes),
            routing.broadcast_bytes,
        )
        return read_audio(
            source_df.filter(batch_filter).join(broadcast_df, "path"),
            read_fn,
            fields,
            codec,
            arguments=("bundle",),
        )

    def read_from_scratch_files(batch_filter: Column) -> DataFrame:
        return read_by_range(
            matched_spans_df.join(skewed_df.filter(batch_filter), "path", "left_semi"),
            source_df.filter(batch_filter),
        )

    batch_readers = [
        partial(read_inline, batch_filter)
        for batch_filter in plan_batches(
            non_skewed_df, routing.broadcast_bytes, n_bytes
        )
    ]
    if not skewed_df.isEmpty():
        batch_readers += [
            partial(read_from_scratch_files, batch_filter)
            for batch_filter in plan_batches(skewed_df)
        ]
    return materialize_sequentially(media_df.sparkSession, batch_readers, "cuts")
