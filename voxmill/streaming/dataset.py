"""Streaming jobs that incrementally update the dataset and its totals as clips are appended.

Both jobs take a function that reads the catalog and call it for every micro-batch. A recording is
cataloged before its clips are stored, so the clips of new recordings are not mistaken for orphans.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voxmill import schemas
from voxmill.operators.clips import (
    QualityBar,
    build_clip_manifest,
    filter_by_model,
    deduplicate_audio,
    filter_by_quality,
)
from voxmill.operators.reports import (
    build_language_hours_report,
    aggregate_language_totals,
)
from voxmill.sources.tables import AppendTable, SnapshotTable
from voxmill.streaming.job import StreamingJob, evaluated, with_new_key_markers


class LanguageHoursJob(StreamingJob):
    """Publishes running totals of hours per model and language, updated after each micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: str, read_catalog: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.read_catalog = read_catalog
        self.totals = SnapshotTable(spark, f"{folder}/totals", schemas.LANGUAGE_TOTALS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("audio_source_id", "model_name", "language", "duration")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.advance(
            aggregate_language_totals(
                batch, self.read_catalog(), self.totals.before(batch_id)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return build_language_hours_report(self.totals.read())


class GoodClipsJob(StreamingJob):
    """Publishes clips that meet the quality criteria, deduplicated by clip id on first arrival.

    The state store identifies new ids, so a micro-batch never scans previously published data. The few ids seen
    only on orphan clips so far stay in a separate pending table until a cataloged clip with that id arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_catalog: Callable[[], DataFrame],
        model_name: str,
        bar: QualityBar = QualityBar(),
    ):
        super().__init__(spark, folder)
        self.read_catalog = read_catalog
        self.model_name = model_name
        self.bar = bar
        self.dataset = AppendTable(spark, f"{folder}/dataset", schemas.MANIFEST)
        self.waiting = SnapshotTable(spark, f"{folder}/waiting", schemas.CLIP_IDS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_new_key_markers(
            filter_by_quality(filter_by_model(stream_df, self.model_name), self.bar),
            "clip_id",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with evaluated(batch):
            pending_ids_df = (
                batch.filter("is_new_key")
                .select("clip_id")
                .union(self.waiting.before(batch_id))
            )
            manifest_df = deduplicate_audio(
                build_clip_manifest(batch, self.read_catalog())
            )
            published_df = self.dataset.append(
                manifest_df.join(pending_ids_df, "clip_id", "left_semi"), batch_id
            )
            self.waiting.advance(
                pending_ids_df.join(published_df, "clip_id", "left_anti"), batch_id
            )

    def result(self) -> DataFrame:
        return self.dataset.read()
