"""Audio file formats. Jobs take a codec for the downloads that they read and for the clips that they write."""

import io
import subprocess
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO, Protocol

from voxmill.kernels.wav import (
    NATIVE_FORMAT,
    PcmReader,
    UnusableAudioError,
    open_wav,
    build_wav_header,
)
from voxmill.storage import iter_chunks, spill_to_temp_file


class Codec(Protocol):
    extension: str
    # Whether part of a file can be read without decoding all of it.
    reads_ranges: bool
    # Whether a file gives back exactly the samples that it was made of.
    is_lossless: bool

    def open(self, file: BinaryIO) -> PcmReader:
        """The file's samples, in any integer format. Raises ``UnusableAudio`` for a bad file."""

    def encode(self, blocks: Iterable[bytes], n_samples: int) -> Iterator[bytes]:
        """The chunks of a file that holds these blocks of native samples."""


@dataclass(frozen=True)
class WavCodec:
    """Reads RIFF/WAVE, and with ``rf64`` also the form for large files, which it writes from 4 GiB on."""

    extension: str = ".wav"
    reads_ranges: bool = True
    is_lossless: bool = True
    rf64: bool = False

    def open(self, file: BinaryIO) -> PcmReader:
        return open_wav(file, self.rf64)

    def encode(self, blocks: Iterable[bytes], n_samples: int) -> Iterator[bytes]:
        yield build_wav_header(n_samples)
        yield from blocks


# Reads back every file that ``WavCodec`` writes.
ANY_WAV_CODEC = WavCodec(rf64=True)


@dataclass(frozen=True)
class Mp3Codec:
    """MP3 through ffmpeg, which must be installed on every executor. It writes mono files."""

    rate: int = 32_000
    kilobits: int = 48
    executable: str = "ffmpeg"
    extension: str = ".mp3"
    reads_ranges: bool = False
    is_lossless: bool = False

    def _convert(
        self, chunks: Iterable[bytes], source: list[str], target: list[str]
    ) -> BinaryIO:
        """Input and output are spilled, so a recording of any length is never in memory."""
        command = [
            self.executable,
            "-v",
            "error",
            *source,
            "-i",
            "pipe:0",
            *target,
            "pipe:1",
        ]
        output = spill_to_temp_file()
        with spill_to_temp_file(chunks) as content:
            subprocess.run(
                command,
                stdin=content,
                stdout=output,
                stderr=subprocess.PIPE,
                check=True,
            )
        return output

    @staticmethod
    def _mono(container: str, rate: int) -> list[str]:
        return ["-f", container, "-ac", "1", "-ar", str(rate)]

    def open(self, file: BinaryIO) -> PcmReader:
        try:
            samples = self._convert(
                iter_chunks(file),
                ["-f", "mp3"],
                self._mono("s16le", NATIVE_FORMAT.rate),
            )
        except subprocess.CalledProcessError as error:
            # A decoder that was killed says nothing about the file, so the task fails and is tried again.
            if error.returncode < 0:
                raise
            raise UnusableAudioError(
                error.stderr.decode(errors="replace").strip()
            ) from error
        return PcmReader(
            samples,
            NATIVE_FORMAT,
            0,
            samples.seek(0, io.SEEK_END) // NATIVE_FORMAT.stride,
        )

    def encode(self, blocks: Iterable[bytes], n_samples: int) -> Iterator[bytes]:
        target = [*self._mono("mp3", self.rate), "-b:a", f"{self.kilobits}k"]
        with self._convert(
            blocks, self._mono("s16le", NATIVE_FORMAT.rate), target
        ) as encoded:
            encoded.seek(0)
            yield from iter_chunks(encoded)
