"""Executor-side writers for normalized recordings and content-addressed clips.

Writes are atomic and idempotent, so tasks can be retried and jobs rerun. The writers are eager:
each returns only after its files have been written.
"""

import hashlib
import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.kernels.hysteresis import SplitRule
from voxmill.kernels.resampling import iter_resampled_blocks, get_resampled_length
from voxmill.kernels.wav import NATIVE_FORMAT, PcmReader, UnusableAudioError
from voxmill.models.codecs import ANY_WAV_CODEC, Codec, WavCodec
from voxmill.models.voice import VoiceDetector
from voxmill.operators.audio import (
    SAMPLES_PER_MS,
    SEGMENT_FIELDS,
    open_audio,
    read_audio,
    read_audio_file,
    detect_speech_segments,
    write_native_wav,
)
from voxmill.operators.media import repartition_files, repartition_by_column
from voxmill.operators.problems import ERROR_FIELDS
from voxmill.scratch import materialize
from voxmill.sources.spans import SpanRouting, read_spans
from voxmill.storage import (
    FAN_OUT_LEVELS,
    fan_out_path,
    resolve_task_filesystem,
    write_file_atomically,
)
from voxmill.tasks import Record, flat_map_records, extend_schema

# Ids come from the clips table. To prevent path traversal, only plain file names are resolved to paths.
_SAFE_NAME_PATTERN = r"\A(?!.*\.\.)[\w-][\w.-]{0,200}\z"
# Longer clips are read twice, once to hash and once to write, instead of being buffered in memory.
_MAX_BUFFERED_SAMPLES = 60 * NATIVE_FORMAT.rate


def seconds_to_sample_index(seconds: float) -> int:
    return math.floor(min(NATIVE_FORMAT.rate * seconds, sys.maxsize))


@dataclass(frozen=True)
class ClipFolder:
    """Content-addressed clip store. Clips are named by the MD5 of their raw samples, which deduplicates them.

    Each clip is nested ``levels`` folders deep, with each folder named after the next two characters of its id.
    """

    location: str
    codec: Codec = ANY_WAV_CODEC
    levels: int = FAN_OUT_LEVELS

    def location_of(self, clip_id: str) -> str:
        return fan_out_path(self.location, clip_id, self.levels)

    def store(
        self, reader: PcmReader, start: int, stop: int, only_as: str | None = None
    ) -> Record:
        """Write a sample range of a recording as a clip and return its ``clip_id`` and ``n_samples``.

        The write is skipped if the clip already exists, or if ``only_as`` is set and does not match the computed id.
        """
        n_samples = max(min(stop, get_resampled_length(reader)) - max(start, 0), 0)
        buffered_blocks = (
            list(iter_resampled_blocks(reader, start, stop))
            if n_samples <= _MAX_BUFFERED_SAMPLES
            else []
        )
        digest = hashlib.md5()
        for block in buffered_blocks or iter_resampled_blocks(reader, start, stop):
            digest.update(block)
        clip_id = digest.hexdigest() + self.codec.extension
        filesystem, path = resolve_task_filesystem(self.location_of(clip_id))
        if only_as in (None, clip_id) and not filesystem.get_file_info(path).is_file:
            blocks = buffered_blocks or iter_resampled_blocks(reader, start, stop)
            write_file_atomically(
                self.location_of(clip_id), self.codec.encode(blocks, n_samples)
            )
        return {"clip_id": clip_id, "n_samples": n_samples}

    def store_span(
        self, reader: PcmReader, span: Record, only_as: str | None = None
    ) -> Record:
        """Store the audio from ``start_time`` to ``end_time``. An empty span yields no file and a null ``clip_id``."""
        start = max(seconds_to_sample_index(span["start_time"]), 0)
        stop = seconds_to_sample_index(span["end_time"])
        if start >= min(stop, get_resampled_length(reader)):
            return {"clip_id": None, "n_samples": 0}
        return self.store(reader, start, stop, only_as)

    def locate(self, clips: DataFrame) -> DataFrame:
        """Return the expected ``location`` of each ``clip_id``, skipping ids that are not safe file names."""
        prefix_folders = (
            F.substring("clip_id", 2 * level + 1, 2) for level in range(self.levels)
        )
        location = F.concat_ws("/", F.lit(self.location), *prefix_folders, "clip_id")
        return clips.filter(F.col("clip_id").rlike(_SAFE_NAME_PATTERN)).select(
            location.alias("location")
        )

    def _verify_file(self, reader: PcmReader, file: Record) -> list[Record]:
        is_at_expected_location = file["location"] == self.location_of(file["clip_id"])
        if self.codec.is_lossless:
            if reader.format != NATIVE_FORMAT:
                raise UnusableAudioError(
                    "the clip is not 16 kHz, mono and 16-bit", "not_native"
                )
            # As a side effect, a valid but misplaced file is also written to its expected location.
            actual_id = self.store(
                reader, 0, reader.n_samples, only_as=file["clip_id"]
            )["clip_id"]
            if actual_id != file["clip_id"]:
                raise UnusableAudioError(
                    f"the samples are those of {actual_id}", "wrong_samples"
                )
        elif not is_at_expected_location:
            raise UnusableAudioError("the file lies in the wrong folder", "misplaced")
        error_fields = (
            {}
            if is_at_expected_location
            else {"problem": "misplaced", "detail": "the clip is now in its own folder"}
        )
        return [{"n_samples": reader.n_samples} | error_fields]

    def verify(self, files: DataFrame) -> DataFrame:
        """Validate listed files against their ``clip_id``, adding ``n_samples`` for valid files and any error details.

        A file is valid if its sample hash matches its name or, for a lossy codec, if it can be decoded. Files with
        ``is_used`` false are flagged ``stray``, and files with another codec's extension are skipped. Neither is opened.
        """

        def validate_file(file: Record) -> Iterable[Record]:
            if not file["is_used"]:
                return [{"problem": "stray", "detail": "no clip has this name"}]
            matches_codec = file["clip_id"].endswith(self.codec.extension)
            return (
                read_audio_file(file, self.codec, self._verify_file, file)
                if matches_codec
                else [{}]
            )

        schema = extend_schema(files.schema, f"n_samples bigint, {ERROR_FIELDS}")
        return flat_map_records(
            repartition_by_column(materialize(files, "clip-files"), "location"),
            validate_file,
            schema,
        )

    def with_lengths(self, clips: DataFrame) -> DataFrame:
        """Add ``n_samples``, read from the stored file of each ``clip_id``. Reads are distributed across tasks."""

        def read_sample_count(clip: Record) -> list[Record]:
            with open_audio(
                {"location": self.location_of(clip["clip_id"])}, self.codec
            ) as reader:
                return [{"n_samples": reader.n_samples}]

        return flat_map_records(
            repartition_by_column(clips, "clip_id"),
            read_sample_count,
            extend_schema(clips.schema, "n_samples bigint"),
        )


def _compute_audio_stats(location: str) -> Record:
    digest, energy = hashlib.md5(), 0
    with open_audio({"location": location}, ANY_WAV_CODEC) as reader:
        for block in iter_resampled_blocks(reader, 0, reader.n_samples):
            digest.update(block)
            energy += int(np.square(np.frombuffer(block, "<i2"), dtype=np.int64).sum())
    rms = math.sqrt(energy / max(reader.n_samples, 1))
    return {"n_samples": reader.n_samples, "rms": rms, "pcm_md5": digest.hexdigest()}


def write_normalized(
    media: DataFrame, folder: str, codec: Codec = WavCodec()
) -> DataFrame:
    """Write every recording as a 16 kHz mono 16-bit WAV file and return statistics for each output file."""

    def normalize_recording(reader: PcmReader, path: str) -> list[Record]:
        target = write_native_wav(reader, path, folder)
        return [
            {
                "written_to": target,
                "converted": reader.format != NATIVE_FORMAT,
                **_compute_audio_stats(target),
            }
        ]

    fields = "written_to string, converted boolean, n_samples bigint, rms double, pcm_md5 string"
    return materialize(
        read_audio(
            repartition_files(media),
            normalize_recording,
            fields,
            codec,
            arguments=("path",),
        ),
        "normalized",
    )


def write_spans(
    spans: DataFrame,
    media: DataFrame,
    folder: ClipFolder,
    codec: Codec = WavCodec(),
    convert: bool = False,
    routing: SpanRouting = SpanRouting(),
) -> DataFrame:
    """Extract distinct (path, audio_source_id, start_time, end_time) spans from their files and store them as clips.

    Files not in the native format are skipped unless ``convert`` is set. An empty span yields a null ``content_id``
    and no file.
    """

    def store_spans(reader: PcmReader, span_batch: list[Record]) -> Iterator[Record]:
        if convert or reader.format == NATIVE_FORMAT:
            for span in span_batch:
                clip = folder.store_span(reader, span)
                yield span | {
                    "n_samples": clip["n_samples"],
                    "content_id": clip["clip_id"],
                }

    fields = "audio_source_id bigint, start_time double, end_time double, n_samples bigint, content_id string"
    requested_spans = spans.select("path", "audio_source_id", "start_time", "end_time")
    return read_spans(requested_spans, media, store_spans, fields, codec, routing)


def write_speech(
    media: DataFrame,
    folder: ClipFolder,
    detector: VoiceDetector,
    rule: SplitRule,
    codec: Codec,
    convert: bool,
) -> DataFrame:
    """Detect speech segments, store each in full as a clip within the same task, and return their ``clip_id`` values."""

    def store_segments(reader: PcmReader) -> Iterator[Record]:
        for segment in detect_speech_segments(reader, detector, rule, convert):
            start = segment["start_ms"] * SAMPLES_PER_MS
            stop = segment["end_ms"] * SAMPLES_PER_MS
            yield segment | folder.store(reader, start, stop)

    return materialize(
        read_audio(
            repartition_files(media),
            store_segments,
            "start_ms bigint, clip_id string",
            codec,
        ),
        "segments",
    )


def write_recognized(
    recognized: DataFrame, folder: ClipFolder, codec: Codec = WavCodec()
) -> DataFrame:
    """Extract and store the clips of each recognized segment, from its inline samples or its source file.

    Returns one row per clip and one per error, each with the columns of its segment.
    """

    def store_clips(reader: PcmReader, clips: list[Record]) -> Iterator[Record]:
        for clip in clips:
            yield clip | folder.store(
                reader,
                seconds_to_sample_index(clip["start_time"]),
                seconds_to_sample_index(clip["end_time"]),
            )

    def process_segment(segment: Record) -> Iterable[Record]:
        return (
            [{}]
            if segment["problem"]
            else read_audio_file(segment, codec, store_clips, segment["clips"])
        )

    clips = F.transform("clips", lambda clip: clip.dropFields("words"))
    segments = recognized.withColumn("clips", clips).filter(
        F.isnotnull("problem") | (F.size("clips") > 0)
    )
    fields = (
        f"path string, {SEGMENT_FIELDS}, location string, clip_id string, transcript string, start_time double, "
        f"end_time double, confidence double, {ERROR_FIELDS}"
    )
    return materialize(
        flat_map_records(segments, process_segment, fields), "recognized"
    )
