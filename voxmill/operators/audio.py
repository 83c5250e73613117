"""Read audio on the executors to extract formats, frames, voice activity flags and speech segments.

Files are read in blocks. An unusable file yields an error row with ``problem`` set.

Each file is streamed by a single task in bounded memory. This is cheap compared with acoustic model
inference, which is parallelized by segment.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.kernels.hysteresis import (
    VAD_LEVELS,
    SplitRule,
    validate_vad_settings,
    find_short_segments,
)
from voxmill.kernels.resampling import (
    iter_resampled_blocks,
    get_resampled_length,
    read_resampled_samples,
)
from voxmill.kernels.wav import NATIVE_FORMAT, PcmReader, UnusableAudioError
from voxmill.models.codecs import Codec, WavCodec
from voxmill.models.voice import LoudnessDetector, VoiceDetector, frame_energy
from voxmill.operators.media import has_content_column
from voxmill.operators.problems import ERROR_FIELDS
from voxmill.storage import fan_out_path, resolve_task_filesystem, write_file_atomically
from voxmill.tasks import Record, flat_map_records

SAMPLES_PER_MS = NATIVE_FORMAT.rate // 1000

# Sample rates supported by the voice detectors.
DETECTOR_RATES = (8000, 16000, 32000, 48000)
_BLOCK_FRAMES = 1000

SEGMENT_FIELDS = (
    "segment_idx bigint, start_ms bigint, end_ms bigint, n_frames bigint, level int"
)
INLINE_AUDIO_FIELDS = "first_sample bigint, pcm binary"


def _open(file: Record) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = resolve_task_filesystem(file["location"])
    try:
        return filesystem.open_input_file(path)
    except FileNotFoundError as error:
        raise UnusableAudioError("the file is gone", "missing") from error


@contextmanager
def open_audio(file: Record, codec: Codec = WavCodec()) -> Iterator[PcmReader]:
    """Open a row's inline PCM (see ``read_inline_audio``), its ``content``, or the file at its ``location``."""
    if (pcm := file.get("pcm")) is not None:
        start = file["first_sample"]
        yield PcmReader(
            io.BytesIO(pcm),
            NATIVE_FORMAT,
            -start * NATIVE_FORMAT.stride,
            start + len(pcm) // NATIVE_FORMAT.stride,
        )
    else:
        with _open(file) as stream:
            yield codec.open(stream)


def read_inline_audio(reader: PcmReader, start_ms: int, end_ms: int) -> Record:
    """Read a time range into inline row fields, which ``open_audio`` exposes at the original sample indices."""
    # Pad by 1 ms, because a timestamp in seconds may round to just outside the range.
    start = max(start_ms - 1, 0) * SAMPLES_PER_MS
    stop = (end_ms + 1) * SAMPLES_PER_MS
    return {
        "first_sample": start,
        "pcm": b"".join(iter_resampled_blocks(reader, start, stop)),
    }


def read_audio_file(
    file: Record, codec: Codec, read_fn: Callable[..., Iterable[Record]], *arguments
) -> Iterator[Record]:
    """Yield the rows that ``read_fn`` produces for a file, or an error row if the audio is unusable."""
    try:
        with open_audio(file, codec) as reader:
            yield from read_fn(reader, *arguments)
    except UnusableAudioError as error:
        yield {"problem": error.problem, "detail": str(error)}


def derive_output_path(path: str, folder: str, extension: str = "") -> str:
    """Return a unique output path under ``folder``, based on a hash of the source path."""
    return fan_out_path(folder, hashlib.md5(path.encode()).hexdigest() + extension)


def write_native_wav(reader: PcmReader, path: str, folder: str) -> str:
    """Write a full recording as a native-format WAV file under ``folder`` and return its location."""
    location = derive_output_path(path, folder, WavCodec.extension)
    n_samples = get_resampled_length(reader)
    write_file_atomically(
        location,
        WavCodec().encode(iter_resampled_blocks(reader, 0, n_samples), n_samples),
    )
    return location


def read_audio(
    media: DataFrame,
    read_fn: Callable[..., Iterable[Record]],
    fields: str,
    codec: Codec = WavCodec(),
    arguments: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``read_fn`` to every audio file and return the resulting rows with the file's path.

    ``read_fn`` receives a ``PcmReader`` followed by the values of the ``arguments`` columns.
    """
    files = media.select(
        *dict.fromkeys(
            ["path", "content" if has_content_column(media) else "location", *arguments]
        )
    )
    schema = f"path string, {fields}, {ERROR_FIELDS}"
    return flat_map_records(
        files,
        lambda file: read_audio_file(file, codec, read_fn, *map(file.get, arguments)),
        schema,
    )


def probe_audio(media: DataFrame, codec: Codec = WavCodec()) -> DataFrame:
    """Return each file's format and length, and the first reason, if any, that a voice detector would reject it."""

    def read_metadata(reader: PcmReader) -> list[Record]:
        rate, channels, width = reader.format
        return [
            {
                "sample_rate": rate,
                "n_channels": channels,
                "sample_width": width,
                "n_samples": reader.n_samples,
            }
        ]

    problem = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("n_channels") != NATIVE_FORMAT.channels, "not_mono")
        .when(F.col("sample_width") != NATIVE_FORMAT.width, "not_16_bit")
        .when(~F.col("sample_rate").isin(*DETECTOR_RATES), "bad_rate")
    )
    formats = read_audio(
        media,
        read_metadata,
        "sample_rate int, n_channels int, sample_width int, n_samples bigint",
        codec,
    )
    return formats.select(
        "path",
        "sample_rate",
        "n_channels",
        "sample_width",
        "n_samples",
        (F.col("n_samples") / F.col("sample_rate")).alias("seconds"),
        problem.alias("problem"),
    )


def frame_audio(
    media: DataFrame,
    frame_ms: int = 30,
    keep_remainder: bool = False,
    codec: Codec = WavCodec(),
) -> DataFrame:
    """Split each file, unconverted, into consecutive frames. Drop a partial last frame unless ``keep_remainder`` is set."""
    if frame_ms < 1:
        raise ValueError("frames must last at least 1 ms")

    def iter_frame_blocks(reader: PcmReader) -> Iterator[Record]:
        frame_size = reader.format.rate * frame_ms // 1000
        if frame_size == 0:
            raise UnusableAudioError(
                f"{frame_ms} ms hold no sample at {reader.format.rate} Hz", "bad_rate"
            )
        n_samples = (
            reader.n_samples
            if keep_remainder
            else reader.n_samples // frame_size * frame_size
        )
        frame_bytes = frame_size * reader.format.stride
        for start in range(0, n_samples, frame_size * _BLOCK_FRAMES):
            pcm = reader.read(start, min(start + frame_size * _BLOCK_FRAMES, n_samples))
            yield {
                "first": start // frame_size,
                "frames": [
                    pcm[i : i + frame_bytes] for i in range(0, len(pcm), frame_bytes)
                ],
            }

    frame_idx = F.col("first") + F.col("offset")
    return (
        read_audio(
            media, iter_frame_blocks, "first bigint, frames array<binary>", codec
        )
        .select(
            "path",
            "first",
            "problem",
            "detail",
            F.posexplode_outer("frames").alias("offset", "pcm"),
        )
        .withColumns({"frame_idx": frame_idx, "start_ms": frame_idx * frame_ms})
        .select("path", "frame_idx", "start_ms", "pcm", "problem", "detail")
    )


def iter_native_frames(
    reader: PcmReader, frame_ms: int, convert: bool
) -> Iterator[np.ndarray]:
    """Yield a recording's complete frames in order, in blocks of shape (frames, samples)."""
    if reader.format != NATIVE_FORMAT and not convert:
        rate, channels, width = reader.format
        raise UnusableAudioError(
            f"{rate} Hz, {channels} channels, {8 * width} bits", "not_native"
        )
    frame_size = frame_ms * SAMPLES_PER_MS
    n_samples = get_resampled_length(reader) // frame_size * frame_size
    for start in range(0, n_samples, frame_size * _BLOCK_FRAMES):
        yield read_resampled_samples(
            reader, start, min(start + frame_size * _BLOCK_FRAMES, n_samples)
        ).reshape(-1, frame_size)


def flag_speech(
    media: DataFrame,
    detector: VoiceDetector = LoudnessDetector(),
    levels: tuple[int, ...] = VAD_LEVELS,
    frame_ms: int = 30,
    codec: Codec = WavCodec(),
    convert: bool = False,
) -> DataFrame:
    """Return each frame's ``energy`` and a ``voiced_<level>`` flag for each VAD level.

    Audio that is not in the native format yields an error row unless ``convert`` is set.
    """
    validate_vad_settings(levels, frame_ms)

    def iter_flag_blocks(reader: PcmReader) -> Iterator[Record]:
        classify, start_frame = detector.listen(), 0
        for frames in iter_native_frames(reader, frame_ms, convert):
            yield {
                "first": start_frame,
                "energies": frame_energy(frames),
                "flags": classify(frames),
            }
            start_frame += len(frames)

    return (
        read_audio(
            media,
            iter_flag_blocks,
            "first bigint, energies array<bigint>, flags array<array<boolean>>",
            codec,
        )
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip("energies", "flags")).alias(
                "offset", "frame"
            ),
        )
        .select(
            "path",
            (F.col("first") + F.col("offset")).alias("frame_idx"),
            F.col("frame.energies").alias("energy"),
            *(F.col("frame.flags")[level].alias(f"voiced_{level}") for level in levels),
            "problem",
            "detail",
        )
    )


def detect_speech_segments(
    reader: PcmReader, detector: VoiceDetector, rule: SplitRule, convert: bool
) -> Iterator[Record]:
    """Yield the speech segments of a single recording, in order."""
    flag_blocks = map(
        detector.listen(), iter_native_frames(reader, rule.frame_ms, convert)
    )
    flags = np.concatenate([np.empty((0, len(VAD_LEVELS)), bool), *flag_blocks])
    for segment_idx, (segment, level) in enumerate(
        find_short_segments(np.arange(len(flags)), flags, rule, rule.level)
    ):
        yield {
            "segment_idx": segment_idx,
            "start_ms": segment.start_frame * rule.frame_ms,
            "end_ms": segment.end_frame * rule.frame_ms,
            "n_frames": segment.n_frames,
            "level": level,
        }


def split_recordings(
    media: DataFrame,
    detector: VoiceDetector = LoudnessDetector(),
    rule: SplitRule = SplitRule(),
    codec: Codec = WavCodec(),
    convert: bool = False,
) -> DataFrame:
    """Split each file into speech segments, re-splitting long ones at stricter VAD levels. Requires no shuffle.

    Audio that is not in the native format yields an error row unless ``convert`` is set.
    """
    return read_audio(
        media,
        lambda reader: detect_speech_segments(reader, detector, rule, convert),
        SEGMENT_FIELDS,
        codec,
    )
