"""Read integer PCM from RIFF/WAVE files by sample range, without loading whole recordings into memory."""

import io
import struct
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

_CHUNK_HEADER = struct.Struct("<4sI")
# Format tag, channels, sample rate, byte rate, block align, bits per sample.
_FORMAT_CHUNK = struct.Struct("<HHIIHH")
_WAVE_FORMAT_PCM = 1
# Larger files use RF64, whose leading ds64 chunk holds the file size, data size and sample count.
_MAX_RIFF_BYTES = 2**32
_DS64_CHUNK = struct.Struct("<QQQI")
_RF64_SIZE_SENTINEL = 2**32 - 1


class UnusableAudioError(Exception):
    """Raised for a file that a job must reject. ``problem`` is a short error code; the message has the details."""

    def __init__(self, detail: str, problem: str = "unreadable"):
        super().__init__(detail)
        self.problem = problem


class AudioFormat(NamedTuple):
    rate: int
    channels: int
    width: int

    @property
    def stride(self) -> int:
        """The number of bytes between consecutive samples of a channel (block align)."""
        return self.channels * self.width


# The input format for VAD and acoustic models: 16 kHz, mono, 16-bit.
NATIVE_FORMAT = AudioFormat(rate=16000, channels=1, width=2)


@dataclass(frozen=True)
class PcmReader:
    """Reader for interleaved little-endian samples starting at ``offset`` in a seekable file."""

    file: BinaryIO
    format: AudioFormat
    offset: int
    n_samples: int

    def read(self, start: int, stop: int) -> bytes:
        """Return the raw bytes of samples ``[start, stop)``, clamped to the recording."""
        start = max(start, 0)
        stop = min(stop, self.n_samples)
        if stop <= start:
            return b""
        self.file.seek(self.offset + start * self.format.stride)
        return self.file.read((stop - start) * self.format.stride)


def _parse_format(chunk: bytes) -> AudioFormat:
    if len(chunk) < _FORMAT_CHUNK.size:
        raise UnusableAudioError("the format chunk is cut short")
    tag, channels, rate, _, _, bits = _FORMAT_CHUNK.unpack(chunk)
    if tag != _WAVE_FORMAT_PCM:
        raise UnusableAudioError(f"format {tag} is not integer PCM")
    if not (channels and 0 < rate < 2**31 and 0 < bits <= 32):
        raise UnusableAudioError(
            f"impossible format: {rate} Hz, {channels} channels, {bits} bits"
        )
    return AudioFormat(rate, channels, (bits + 7) // 8)


def open_wav(file: BinaryIO, rf64: bool = False) -> PcmReader:
    """Open a RIFF file, also accepting RF64 if ``rf64`` is set. A truncated file keeps its complete samples."""
    file.seek(0, io.SEEK_END)
    file_size = file.tell()
    file.seek(0)
    header = file.read(12)
    is_rf64 = rf64 and header[:4] == b"RF64"
    if not (header[:4] == b"RIFF" or is_rf64) or header[8:] != b"WAVE":
        detail = {
            b"": "the file is empty",
            b"RF64": "an RF64 file, which this codec is not set to read",
        }
        raise UnusableAudioError(
            "not a WAVE file"
            if is_rf64
            else detail.get(header[:4], "not a RIFF/WAVE file")
        )
    position = len(header)
    audio_format = None
    rf64_data_size = 0
    while position + _CHUNK_HEADER.size <= file_size:
        file.seek(position)
        chunk_id, chunk_size = _CHUNK_HEADER.unpack(file.read(_CHUNK_HEADER.size))
        position += _CHUNK_HEADER.size
        if chunk_id == b"fmt ":
            audio_format = _parse_format(file.read(min(chunk_size, _FORMAT_CHUNK.size)))
        elif chunk_id == b"ds64" and is_rf64:
            rf64_data_size = int.from_bytes(file.read(16)[8:], "little")
        elif chunk_id == b"data":
            chunk_size = rf64_data_size or chunk_size
            if audio_format is None:
                raise UnusableAudioError("no format chunk precedes the samples")
            return PcmReader(
                file,
                audio_format,
                position,
                min(chunk_size, file_size - position) // audio_format.stride,
            )
        position += chunk_size + chunk_size % 2
    raise UnusableAudioError("the file ends before its samples start")


def build_wav_header(n_samples: int) -> bytes:
    """Build a native-format WAV header for ``n_samples``, using RF64 if the file exceeds the RIFF size limit."""
    n_bytes = n_samples * NATIVE_FORMAT.stride
    fields = (
        _WAVE_FORMAT_PCM,
        NATIVE_FORMAT.channels,
        NATIVE_FORMAT.rate,
        NATIVE_FORMAT.rate * NATIVE_FORMAT.stride,
        NATIVE_FORMAT.stride,
        8 * NATIVE_FORMAT.width,
    )
    chunks = _CHUNK_HEADER.pack(b"fmt ", _FORMAT_CHUNK.size) + _FORMAT_CHUNK.pack(
        *fields
    )
    magic = b"RIFF"
    size = len(b"WAVE") + len(chunks) + _CHUNK_HEADER.size + n_bytes
    if size >= _MAX_RIFF_BYTES:
        ds64 = _DS64_CHUNK.pack(
            size + _CHUNK_HEADER.size + _DS64_CHUNK.size, n_bytes, n_samples, 0
        )
        chunks = _CHUNK_HEADER.pack(b"ds64", len(ds64)) + ds64 + chunks
        magic = b"RF64"
        size = _RF64_SIZE_SENTINEL
        n_bytes = _RF64_SIZE_SENTINEL
    return (
        _CHUNK_HEADER.pack(magic, size)
        + b"WAVE"
        + chunks
        + _CHUNK_HEADER.pack(b"data", n_bytes)
    )
