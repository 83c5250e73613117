"""Streaming jobs that build clips from audio files or decoder output and monitor decoder throughput."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.functions.aggregates import total
from voxmill.functions.tokens import ClipLimits
from voxmill.models.vocabulary import Vocabulary
from voxmill.operators.alignment import select_best_hypotheses, pack_clips
from voxmill.operators.decoding import SEGMENT_KEY
from voxmill.operators.recognition import Recognizer
from voxmill.operators.waves import SINGLE_BATCH
from voxmill.plans.transcription import transcribe_files
from voxmill.sources.quarantine import Quarantine
from voxmill.sources.tables import AppendTable, SnapshotTable
from voxmill.streaming.job import StreamingJob, evaluated, deduplicate_stream


class MediaTranscriptionJob(StreamingJob):
    """Transcribes incoming audio files. Each file either yields all its clips or is quarantined with a reason."""

    def __init__(self, spark: SparkSession, folder: str, recognizer: Recognizer):
        super().__init__(spark, folder)
        self.recognizer = recognizer
        self.clips = AppendTable(spark, f"{folder}/clips", schemas.FILE_CLIPS)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("path").endswith(self.recognizer.codec.extension))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.clips.has_batch(batch_id):
            return
        options = {"whole": True, "batch": batch_id, "wave_bytes": SINGLE_BATCH}
        clips_df = transcribe_files(
            batch_df, self.recognizer, self.quarantine, **options
        )
        # The file size limit bounds the size of each window partition.
        file_window = Window.partitionBy("path").orderBy("segment_idx", "clip_idx")
        numbered_df = clips_df.withColumn(
            "clip_no", F.row_number().over(file_window) - 1
        )
        self.clips.append(numbered_df.select(*schemas.FILE_CLIPS.names), batch_id)

    def result(self) -> DataFrame:
        return self.clips.read()


class DecodedClipsJob(StreamingJob):
    """Deduplicates incoming decoded segments and packs them into clips. Segments without beams are quarantined."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: Vocabulary,
        limits: ClipLimits = ClipLimits(),
    ):
        super().__init__(spark, folder)
        self.vocabulary, self.limits = vocabulary, limits
        self.clips = AppendTable(spark, f"{folder}/clips", schemas.SEGMENT_CLIPS)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hypotheses_df = select_best_hypotheses(stream_df).select(
            *SEGMENT_KEY, "tokens", "times", "step_seconds", "confidence"
        )
        return deduplicate_stream(hypotheses_df, SEGMENT_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        failure_reason = F.when(F.col("tokens").isNull(), "no_beams")
        checked_df = batch_df.withColumns(
            {
                "problem": failure_reason,
                "detail": F.lit("the decoder gave no hypothesis"),
            }
        )
        with evaluated(batch_df):
            self.quarantine.add(
                checked_df,
                "pack",
                source="audio_id",
                position="segment_idx",
                batch=batch_id,
            )
            self.clips.append(
                pack_clips(batch_df, self.vocabulary, self.limits), batch_id
            )

    def result(self) -> DataFrame:
        return self.clips.read()


class DecodingThroughputJob(StreamingJob):
    """Counts decoded and failed segments per UTC hour. Late segments are counted in their event-time hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = SnapshotTable(
            spark, f"{folder}/totals", schemas.HOURLY_THROUGHPUT
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_failed = F.zeroifnull(F.array_size("beams")) == 0
        segments_df = stream_df.select(
            *SEGMENT_KEY,
            F.timestamp_seconds(
                F.floor(F.unix_seconds("decoded_at") / 3600) * 3600
            ).alias("hour_start"),
            F.lit(1).alias("n_segments"),
            is_failed.cast("int").alias("n_failed"),
            F.when(~is_failed, F.col("end_ms") - F.col("start_ms")).alias("audio_ms"),
        )
        return deduplicate_stream(segments_df, SEGMENT_KEY).drop(*SEGMENT_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            total(name).alias(name) for name in ("n_segments", "n_failed", "audio_ms")
        ]
        with evaluated(batch_df):
            totals_df = (
                batch_df.unionByName(self.totals.before(batch_id))
                .groupBy("hour_start")
                .agg(*agg_exprs)
            )
            self.totals.advance(totals_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
