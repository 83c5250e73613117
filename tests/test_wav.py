"""Tests for reading and resampling WAV files. The corrupt files are synthetic."""

import io
import itertools
import struct
from contextlib import suppress

import numpy as np
import pytest

from tests.support import generate_tone, wav, read_wav_samples
from voxmill.kernels.resampling import get_resampled_length, read_resampled_samples
from voxmill.kernels.wav import UnusableAudioError, open_wav
from voxmill.models.codecs import ANY_WAV_CODEC, WavCodec

WAV_BYTES = wav([1, -2, 3, -4])


def converted(content: bytes) -> np.ndarray:
    reader = open_wav(io.BytesIO(content))
    return read_resampled_samples(reader, 0, get_resampled_length(reader))


def amplitude_at(samples: np.ndarray, hz: float) -> float:
    window = samples[4000:12000]
    return 2 * abs(
        np.mean(window * np.exp(-2j * np.pi * hz * np.arange(len(window)) / 16000))
    )


def test_skips_non_audio_chunks():
    odd_sized_chunk = b"LIST" + struct.pack("<I", 5) + b"data!\0"
    assert converted(
        WAV_BYTES[:36] + odd_sized_chunk + WAV_BYTES[36:] + odd_sized_chunk
    ).tolist() == [1, -2, 3, -4]


def test_truncated_file_keeps_complete_samples():
    assert converted(WAV_BYTES[:-1]).tolist() == [1, -2, 3]
    assert converted(wav([[2, 4], [6, 8]])[:-2]).tolist() == [3]
    assert converted(WAV_BYTES[:44]).tolist() == []


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>not found</html>",
        WAV_BYTES[:30],
        WAV_BYTES[:43],
        WAV_BYTES[:12] + WAV_BYTES[36:],
        WAV_BYTES[:20] + struct.pack("<H", 3) + WAV_BYTES[22:],
        WAV_BYTES[:22] + struct.pack("<H", 0) + WAV_BYTES[24:],
        WAV_BYTES[:24] + struct.pack("<I", 0) + WAV_BYTES[28:],
    ],
    ids=[
        "empty",
        "text",
        "cut format",
        "cut header",
        "no format",
        "float",
        "no channel",
        "no rate",
    ],
)
def test_rejects_invalid_files_with_error_message(content):
    with pytest.raises(UnusableAudioError, match=r"\w+"):
        converted(content)


def test_corrupt_header_byte_raises_only_unusable_audio_error():
    content = wav(generate_tone(400, 0.05))
    for offset, value in itertools.product(range(44), [0, 1, 11, 129, 255]):
        with suppress(UnusableAudioError):
            corrupted = content[:offset] + bytes([value]) + content[offset + 1 :]
            assert len(converted(corrupted)) == get_resampled_length(
                open_wav(io.BytesIO(corrupted))
            )


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_scales_all_sample_widths_to_16_bits(width):
    samples = [-32768, -256, 0, 256, 32512]
    assert converted(wav(samples, width=width)).tolist() == samples


@pytest.mark.parametrize(
    "rate", [8000, 11025, 22050, 32000, 44100, 48000, 15999, 100_003, 1_000_000]
)
@pytest.mark.parametrize("hz", [300, 3500])
def test_resampling_preserves_amplitude_and_phase_in_speech_band(rate, hz):
    samples = converted(wav(generate_tone(hz, 1.0, rate, 10000), rate))
    assert len(samples) == 16000
    assert (
        np.abs(samples - generate_tone(hz, 1.0, amplitude=10000))[200:-200].max() < 20
    )


@pytest.mark.parametrize(
    ("rate", "hz", "ghost_hz"),
    [
        (8000, 3500, 4500),
        (48000, 9000, 7000),
        (44100, 13000, 3000),
        (100_003, 13000, 3000),
    ],
)
def test_resampling_attenuates_images_and_aliases_by_60_db(rate, hz, ghost_hz):
    assert (
        amplitude_at(
            converted(wav(generate_tone(hz, 1.0, rate, 20000), rate)), ghost_hz
        )
        < 20
    )


@pytest.mark.parametrize("rate", [800, 8000, 16000, 44100, 100_003])
def test_range_read_matches_slice_of_full_read(rate):
    content = wav(
        np.random.default_rng(0).uniform(-32768, 32767, (rate // 4, 2)), rate, width=3
    )
    all_samples = converted(content)
    reader = open_wav(io.BytesIO(content))
    for start, stop in [
        (0, 1),
        (-5, 77),
        (1234, 1235),
        (999, 3001),
        (3900, 10**12),
        (50, 40),
        (10**12, 10**13),
    ]:
        assert np.array_equal(
            read_resampled_samples(reader, start, stop),
            all_samples[max(start, 0) : stop],
        )


def test_encoded_files_are_compatible_with_other_readers():
    samples = np.arange(-500, 500, dtype="<i2")
    assert np.array_equal(
        read_wav_samples(b"".join(WavCodec().encode([samples.tobytes()], 1000))),
        samples,
    )


def test_resamples_extreme_sample_rates():
    upsampled = converted(wav(generate_tone(100, 1.0, 800, 10000), 800))
    assert (
        np.abs(upsampled - generate_tone(100, 1.0, amplitude=10000))[1000:-1000].max()
        < 20
    )
    # At this rate, one output sample needs more filter taps than are held in memory at once.
    assert converted(wav(np.full(500_000, 1000), 2**30))[3] == pytest.approx(
        1000, abs=80
    )


def test_audio_over_riff_size_limit_round_trips_as_rf64(monkeypatch):
    samples = np.arange(-500, 500, dtype="<i2")
    monkeypatch.setattr("voxmill.kernels.wav._MAX_RIFF_BYTES", 2000)
    content = b"".join(WavCodec().encode([samples.tobytes()], 1000))
    assert content[:4] + content[8:16] == b"RF64WAVEds64"
    assert struct.unpack("<QQQ", content[20:44]) == (len(content) - 8, 2000, 1000)
    monkeypatch.undo()
    for file_bytes, expected in (content + b"LIST\0\0\0\0", samples), (
        content[:-1001],
        samples[:499],
    ):
        assert (
            ANY_WAV_CODEC.open(io.BytesIO(file_bytes)).read(0, 10**6)
            == expected.tobytes()
        )
        with pytest.raises(UnusableAudioError, match="RF64"):
            WavCodec().open(io.BytesIO(file_bytes))
