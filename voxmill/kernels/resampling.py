"""Resample audio of any sample rate to the native format with a windowed-sinc filter, in bounded memory.

Samples and filter taps are integers, so their float64 sums are exact. The output is therefore bit-identical
regardless of the requested range, which keeps the clip ids hashed from it deterministic.
"""

from collections.abc import Iterator
from functools import cache, lru_cache
from math import ceil, gcd

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from voxmill.kernels.wav import NATIVE_FORMAT, PcmReader

_ZERO_CROSSINGS = 32
_KAISER_BETA = 7.0
_TAP_SCALE = 2**18
_POINTS_PER_CROSSING = 4096
# Maximum number of input samples or filter taps held in memory at once.
_MAX_BATCH_VALUES = 2**21
_BLOCK_SAMPLES = 30 * NATIVE_FORMAT.rate


def _reach(up: int, down: int) -> int:
    """Return the filter half-width: the number of input samples on each side that affect an output sample."""
    return ceil(_ZERO_CROSSINGS / min(1.0, up / down))


@lru_cache(maxsize=8)
def _build_filter_bank(up: int, down: int) -> np.ndarray:
    """Build a polyphase filter bank with one row of taps for each of the ``up`` phases."""
    cutoff = min(1.0, up / down)
    half_width = _reach(up, down)
    distance = np.arange(1 - half_width, half_width + 1) - np.arange(up)[:, None] / up
    taps = np.sinc(cutoff * distance) * np.i0(
        _KAISER_BETA * np.sqrt(1 - (distance / half_width) ** 2)
    )
    return np.rint(taps * (_TAP_SCALE / taps.sum(axis=1, keepdims=True)))


@cache
def _build_filter_kernel() -> np.ndarray:
    """Build an oversampled lookup table for one half of the symmetric filter. The last entry is zero."""
    crossings = (
        np.arange(_ZERO_CROSSINGS * _POINTS_PER_CROSSING + 1) / _POINTS_PER_CROSSING
    )
    window = np.i0(
        _KAISER_BETA * np.sqrt(1 - (crossings / _ZERO_CROSSINGS) ** 2)
    ) / np.i0(_KAISER_BETA)
    return np.rint(np.sinc(crossings) * window * _TAP_SCALE)


def _sum_channels(reader: PcmReader, first: int, stop: int) -> np.ndarray:
    """Sum the channels of each sample in ``[first, stop)``, zero-padding outside the recording."""
    raw, (_, channels, width) = reader.read(first, stop), reader.format
    if width == 1:
        values = np.frombuffer(raw, np.uint8).astype(np.int16) - 128
    elif width == 3:
        padded = np.zeros((len(raw) // 3, 4), np.uint8)
        padded[:, 1:] = np.frombuffer(raw, np.uint8).reshape(-1, 3)
        values = padded.view("<i4").ravel() >> 8
    else:
        values = np.frombuffer(raw, f"<i{width}")
    sums = np.zeros(stop - first)
    in_bounds = sums[max(-first, 0) :][: len(values) // channels]
    for channel in range(channels):
        in_bounds += values[channel::channels]
    return sums


def _resample_with_filter_bank(
    reader: PcmReader, first: int, stop: int, up: int, down: int
) -> np.ndarray:
    bank = _build_filter_bank(up, down)
    input_start = first * down // up
    half_width = _reach(up, down)
    source = _sum_channels(
        reader, input_start + 1 - half_width, (stop - 1) * down // up + half_width + 1
    )
    windows = sliding_window_view(source, 2 * half_width)
    sums = np.empty(stop - first)
    for offset in range(min(up, stop - first)):
        input_index, phase = divmod((first + offset) * down, up)
        outputs = sums[offset::up]
        outputs[:] = np.einsum(
            "ij,j->i",
            windows[input_index - input_start :: down][: len(outputs)],
            bank[phase],
        )
    return sums / _TAP_SCALE


def _resample_with_kernel(
    reader: PcmReader, first: int, stop: int, up: int, down: int
) -> np.ndarray:
    """Resample by looking up taps in the kernel table in batches, for rates whose filter bank would be too large."""
    (input_indices, phase), half_width = np.divmod(
        np.arange(first, stop) * down, up
    ), _reach(up, down)
    sums = np.zeros(stop - first)
    gains = np.zeros(stop - first)
    for start in range(1 - half_width, half_width + 1, _MAX_BATCH_VALUES):
        offsets = np.arange(start, min(start + _MAX_BATCH_VALUES, half_width + 1))
        kernel_positions = np.abs(offsets - phase[:, None] / up) * (
            min(1.0, up / down) * _POINTS_PER_CROSSING
        )
        taps = _build_filter_kernel().take(
            np.rint(kernel_positions).astype(np.int64), mode="clip"
        )
        source = _sum_channels(
            reader,
            int(input_indices[0]) + start,
            int(input_indices[-1] + offsets[-1]) + 1,
        )
        sums += (
            sliding_window_view(source, len(offsets))[input_indices - input_indices[0]]
            * taps
        ).sum(axis=1)
        gains += taps.sum(axis=1)
    return sums / gains


def get_resampled_length(reader: PcmReader) -> int:
    """Return the number of samples in the recording after resampling."""
    return reader.n_samples * NATIVE_FORMAT.rate // reader.format.rate


def iter_resampled_blocks(reader: PcmReader, first: int, stop: int) -> Iterator[bytes]:
    """Yield blocks of native-format PCM for output samples ``[first, stop)``, clamped to the recording."""
    (rate, channels, width), stop = reader.format, min(
        stop, get_resampled_length(reader)
    )
    up = NATIVE_FORMAT.rate // gcd(rate, NATIVE_FORMAT.rate)
    down = rate // gcd(rate, NATIVE_FORMAT.rate)
    n_taps = 2 * _reach(up, down)
    use_bank = up * n_taps <= _MAX_BATCH_VALUES
    block_size = min(
        _BLOCK_SAMPLES,
        _MAX_BATCH_VALUES // (channels * (ceil(down / up) if use_bank else n_taps)) + 1,
    )
    for start in range(max(first, 0), stop, block_size):
        end = min(start + block_size, stop)
        if reader.format == NATIVE_FORMAT:
            yield reader.read(start, end)
            continue
        if rate == NATIVE_FORMAT.rate:
            sums = _sum_channels(reader, start, end)
        else:
            sums = (_resample_with_filter_bank if use_bank else _resample_with_kernel)(
                reader, start, end, up, down
            )
        scaled = np.rint(sums / (channels * 256.0 ** (width - NATIVE_FORMAT.width)))
        yield np.clip(scaled, -32768, 32767).astype("<i2").tobytes()


def read_resampled_samples(reader: PcmReader, first: int, stop: int) -> np.ndarray:
    """Return the output of ``iter_resampled_blocks`` as a single array."""
    return np.frombuffer(b"".join(iter_resampled_blocks(reader, first, stop)), "<i2")
