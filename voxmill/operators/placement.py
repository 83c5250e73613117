"""Assignment of speech segments to tasks, so that audio is never shuffled and rarely copied.

A listed file that supports range reads is *distributed*: only its segment timestamps are shuffled, and each task reads
just the samples it needs. Content stored in a table, or a file that must be decoded in full, is read by a single task,
which processes it *locally* up to a budget. A recording that would exceed the budget, such as a day-long live stream,
is written to scratch storage as native audio and distributed instead, to avoid straggler tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxmill.kernels.hysteresis import SplitRule
from voxmill.kernels.wav import PcmReader
from voxmill.models.codecs import ANY_WAV_CODEC, Codec
from voxmill.models.voice import VoiceDetector
from voxmill.operators.audio import (
    INLINE_AUDIO_FIELDS,
    SEGMENT_FIELDS,
    read_inline_audio,
    read_audio_file,
    detect_speech_segments,
    write_native_wav,
)
from voxmill.operators.media import has_content_column, estimate_num_partitions
from voxmill.operators.problems import ERROR_FIELDS
from voxmill.scratch import materialize, new_scratch_location
from voxmill.session import BATCH_SETTINGS, default_settings
from voxmill.tasks import Record, Step, apply_steps

FILE_SEGMENT_KEY = ["path", "segment_idx"]

# More speech than a typical input split contains, and about ten minutes of inference on one core with a trained network.
MAX_LOCAL_SECONDS = 6 * 3600
# Locally processed segments store their samples inline. This limit keeps each one below 20 MB.
_MAX_INLINE_AUDIO_MS = 600_000
# Sentinel ``problem`` value that makes a segment skip the remaining steps of its task. It never appears in the output.
_OFFLOADED = "handed_over"
_LOCATED_FIELDS = f"{SEGMENT_FIELDS}, location string, {ERROR_FIELDS}"


def _supports_range_reads(codec: Codec, media: DataFrame) -> bool:
    return codec.reads_ranges and not has_content_column(media)


def get_range_codec(codec: Codec, media: DataFrame) -> Codec:
    """Return the codec for reading distributed segments from their ``location``."""
    return codec if _supports_range_reads(codec, media) else ANY_WAV_CODEC


def _occupies_most_cores(media: DataFrame) -> bool:
    n_readers = (
        media.rdd.getNumPartitions() if has_content_column(media) else media.count()
    )
    return 2 * n_readers > media.sparkSession.sparkContext.defaultParallelism


@dataclass(frozen=True)
class SegmentScheduler:
    """Detects speech segments in media and processes each one locally or in another task.

    A task processes at most ``in_place_seconds`` of speech locally. The default is six hours, or zero if so few tasks
    read the media that half of the cores would be idle. This setting does not affect the results.
    """

    detector: VoiceDetector
    rule: SplitRule
    codec: Codec
    convert: bool
    in_place_seconds: float | None = None

    def _budget_ms(self, media: DataFrame) -> float:
        if _supports_range_reads(self.codec, media):
            return 0
        if self.in_place_seconds is None:
            return 1000 * MAX_LOCAL_SECONDS if _occupies_most_cores(media) else 0
        return 1000 * self.in_place_seconds

    def _extent(self, segment: Record) -> tuple[int, int]:
        """Return the time range in milliseconds that covers a segment's model input and any of its clips."""
        start = segment["start_ms"]
        return start, max(
            segment["end_ms"], start + segment["n_frames"] * self.rule.frame_ms
        )

    def _locate(
        self, files: Iterable[Record], scratch_dir: str | None, budget_ms: float
    ) -> Iterator[Record]:
        """Yield the segments of one task's files, each with inline samples or the ``location`` of its audio."""
        remaining_ms, offload_marker = budget_ms, (
            {"problem": _OFFLOADED} if budget_ms else {}
        )

        def assign_segments(reader: PcmReader, file: Record) -> Iterator[Record]:
            nonlocal remaining_ms
            segments = list(
                detect_speech_segments(reader, self.detector, self.rule, self.convert)
            )
            durations_ms = [end - start for start, end in map(self._extent, segments)]
            if (
                budget_ms
                and sum(durations_ms) <= remaining_ms
                and max(durations_ms, default=0) <= _MAX_INLINE_AUDIO_MS
            ):
                remaining_ms -= sum(durations_ms)
                yield from (
                    segment | read_inline_audio(reader, *self._extent(segment))
                    for segment in segments
                )
            elif segments:
                location = (
                    write_native_wav(reader, file["path"], scratch_dir)
                    if scratch_dir
                    else file["location"]
                )
                yield from (
                    segment | offload_marker | {"location": location}
                    for segment in segments
                )

        for file in files:
            for record in read_audio_file(file, self.codec, assign_segments, file):
                yield {"path": file["path"], "problem": None} | record

    def hear(
        self,
        media: DataFrame,
        steps: Sequence[Step],
        postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
        with_audio: bool = False,
    ) -> DataFrame:
        """Apply ``steps`` and then ``postprocess`` to one row per speech segment and one per invalid file.

        Steps can read a segment's samples with ``open_audio``. With ``with_audio``, so can ``postprocess``, which
        should then avoid shuffling. Both must pass through error rows and their segment columns. Locally processed
        segments are computed eagerly.
        """
        n_partitions = estimate_num_partitions(media)
        budget_ms = self._budget_ms(media)
        scratch_dir = (
            None
            if _supports_range_reads(self.codec, media)
            else new_scratch_location(media.sparkSession, "speech")
        )
        if has_content_column(media):
            files = media.select("path", "content")
        else:
            files = media.select("path", "location").repartition(n_partitions, "path")
        fields = (
            f"{_LOCATED_FIELDS}, {INLINE_AUDIO_FIELDS}"
            if with_audio and budget_ms
            else _LOCATED_FIELDS
        )
        locate_step = Step(
            lambda rows: self._locate(rows, scratch_dir, budget_ms),
            fields,
            drops=("content", "location"),
        )

        def process_distributed(segments: DataFrame) -> DataFrame:
            return postprocess(
                apply_steps(
                    segments.repartition(n_partitions, *FILE_SEGMENT_KEY), *steps
                )
            )

        with default_settings(media.sparkSession, BATCH_SETTINGS):
            if not budget_ms:
                return process_distributed(apply_steps(files, locate_step))
            local_df = materialize(
                postprocess(apply_steps(files, locate_step, *steps)), "heard"
            )
        is_offloaded = F.col("problem").eqNullSafe(_OFFLOADED)
        offloaded_df = local_df.filter(is_offloaded).select(
            "path", *StructType.fromDDL(_LOCATED_FIELDS).names
        )
        if offloaded_df.isEmpty():
            return local_df
        return local_df.filter(~is_offloaded).unionByName(
            process_distributed(offloaded_df.replace(_OFFLOADED, None, "problem"))
        )
