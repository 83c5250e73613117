"""Speech segmentation over streams of voice activity flags with late, duplicate or missing frames.

A late frame can change every subsequent segment, so all frames must be retained. The job stores the flags as
bit masks in a table, because per-recording streaming state would grow without bound on a continuous feed.
It also writes a changelog of the segments that each batch adds and retracts.

The split rule resets after each closed segment, so a batch normally needs only the recent tail of each feed,
which the previous batch saved in a small snapshot table. The history is read only for late frames that fall
outside that tail, and then only from the buckets of the affected recordings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.kernels.hysteresis import SplitRule
from voxmill.operators.segmentation import (
    BLOCK_WORDS,
    FIRST_FRAME,
    WORD_FRAMES,
    pack_frames,
    segment_time_columns,
    find_segments_from_offsets,
    frame_word_index,
)
from voxmill.scratch import materialize
from voxmill.sources.history import RecordingHistory
from voxmill.sources.tables import SnapshotTable
from voxmill.streaming.job import StreamingJob, evaluated, with_new_key_markers

_VOICE_WORD_COLUMNS = schemas.VOICE_WORDS.names
_SEGMENT_COLUMNS = ["audio_id", "start_frame", "end_frame", "n_frames"]


def _compute_net_changes(changes_df: DataFrame) -> DataFrame:
    """Sum additions (1) and retractions (-1) per segment, dropping segments whose net change is zero."""
    repartitioned_df = changes_df.repartition(*_SEGMENT_COLUMNS)
    return (
        repartitioned_df.groupBy(*_SEGMENT_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


class SpeechSegmentationJob(StreamingJob):
    """Maintains the closed segments of each recording. Open segments are excluded because more frames may arrive.

    The last ``recent_frames`` of a feed stay in the snapshot until the feed has been idle for ``idle_batches``.
    Both settings only control how often the history is read and do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: SplitRule = SplitRule(),
        block_words: int = BLOCK_WORDS,
        recent_frames: int = 20_000,
        idle_batches: int = 10,
    ):
        super().__init__(spark, folder)
        self.rule, self.block_words = rule, block_words
        self.recent_frames = recent_frames
        self.idle_batches = idle_batches
        self.words = RecordingHistory(spark, f"{folder}/flags", schemas.VOICE_WORDS)
        self.changes = RecordingHistory(
            spark, f"{folder}/segment_changes", schemas.SEGMENT_CHANGES
        )
        self.recent = SnapshotTable(spark, f"{folder}/recent", schemas.RECENT_SPEECH)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_new_key_markers(
            stream_df.select("audio_id", "frame_idx", f"voiced_{self.rule.level}"),
            "audio_id",
        )

    def _touched(
        self, new_words_df: DataFrame, new_ids_df: DataFrame, recent_df: DataFrame
    ) -> DataFrame:
        """Return the start frame of each recording in the batch, with ``is_recent`` set if it needs no history read."""
        offsets_df = new_ids_df.withColumn("track_start", F.lit(FIRST_FRAME)).union(
            recent_df.select("audio_id", "track_start")
        )
        is_recent = (F.min("word") * WORD_FRAMES >= F.max("track_start")).eqNullSafe(
            True
        )
        by_recording = new_words_df.unionByName(
            offsets_df, allowMissingColumns=True
        ).groupBy("audio_id")
        affected_df = by_recording.agg(
            is_recent.alias("is_recent"),
            F.when(is_recent, F.max("track_start"))
            .otherwise(FIRST_FRAME)
            .alias("track_start"),
            (F.max("word") * WORD_FRAMES - self.recent_frames).alias("settled_before"),
        )
        return materialize(
            affected_df.filter(F.col("settled_before").isNotNull()), "touched"
        )

    def _recent_ends(
        self, words_df: DataFrame, segments_df: DataFrame, affected_df: DataFrame
    ) -> DataFrame:
        """Return each recording's tail: the words and segments after the last segment ending before the cutoff."""
        expired_df = segments_df.join(affected_df, "audio_id").filter(
            F.col("end_frame") < F.col("settled_before")
        )
        offsets_df = affected_df.select("audio_id", "track_start").union(
            expired_df.select("audio_id", F.col("end_frame") + 1)
        )
        offsets_df = materialize(
            offsets_df.groupBy("audio_id").agg(
                F.max("track_start").alias("track_start")
            ),
            "starts",
        )
        is_in_tail = (F.col("word") >= frame_word_index("track_start")) | (
            F.col("start_frame") >= F.col("track_start")
        )
        tails_df = (
            words_df.unionByName(segments_df, allowMissingColumns=True)
            .join(offsets_df, "audio_id")
            .filter(is_in_tail)
        )
        return tails_df.unionByName(offsets_df, allowMissingColumns=True).distinct()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        level = self.rule.level
        recent_df = self.recent.before(batch_id)
        with evaluated(batch_df):
            packed_df = pack_frames(
                batch_df.filter("NOT is_new_key"), [level]
            ).withColumnRenamed(f"voiced_{level}", "voiced")
            new_words_df = materialize(packed_df, "words")
            affected_df = self._touched(
                new_words_df,
                batch_df.filter("is_new_key").select("audio_id"),
                recent_df,
            )
        self.words.append(new_words_df, batch_id)

        snapshot_df = recent_df.join(
            affected_df.filter("is_recent"), "audio_id", "left_semi"
        )
        reprocess_df = affected_df.filter("NOT is_recent")
        words_df = new_words_df.union(snapshot_df.select(*_VOICE_WORD_COLUMNS).dropna())
        existing_segments_df = snapshot_df.select(*_SEGMENT_COLUMNS).dropna()
        if not reprocess_df.isEmpty():
            words_df = words_df.union(self.words.before(batch_id, reprocess_df))
            existing_segments_df = existing_segments_df.union(
                _compute_net_changes(
                    self.changes.before(batch_id, reprocess_df)
                ).select(*_SEGMENT_COLUMNS)
            )

        segments_df = find_segments_from_offsets(
            words_df,
            affected_df.select("audio_id", "track_start"),
            self.rule,
            self.block_words,
        )
        closed_segments_df = materialize(
            segments_df.filter("closed").select(*_SEGMENT_COLUMNS), "segments"
        )
        changes_df = closed_segments_df.withColumn("change", F.lit(1)).union(
            existing_segments_df.withColumn("change", F.lit(-1))
        )
        self.changes.append(_compute_net_changes(changes_df), batch_id)

        is_recently_active = F.col("last_batch") > batch_id - self.idle_batches
        unchanged_tails_df = recent_df.filter(is_recently_active).join(
            affected_df, "audio_id", "left_anti"
        )
        updated_tails_df = self._recent_ends(
            words_df, closed_segments_df, affected_df
        ).withColumn("last_batch", F.lit(batch_id))
        self.recent.advance(updated_tails_df.unionByName(unchanged_tails_df), batch_id)

    def result(self) -> DataFrame:
        return _compute_net_changes(self.changes.read()).select(
            "audio_id", *segment_time_columns(self.rule)
        )
