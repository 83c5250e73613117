"""Voice activity detectors (VAD) that classify audio frames as speech at four aggressiveness levels."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Protocol

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from voxmill.kernels.hysteresis import VAD_LEVELS
from voxmill.kernels.wav import NATIVE_FORMAT
from voxmill.storage import Storage

FrameClassifier = Callable[[np.ndarray], np.ndarray]


class VoiceDetector(Protocol):
    def listen(self) -> FrameClassifier:
        """Create a frame classifier for a new recording.

        The classifier receives the recording's frames in order, in batches of shape (frames, samples), and
        may keep state between calls. It returns a boolean array of shape (frames, levels).
        """


def frame_energy(frames: np.ndarray) -> np.ndarray:
    """Return the exact sum of squared samples for each frame."""
    float_frames = frames.astype(np.float64)
    return np.einsum("ij,ij->i", float_frames, float_frames).astype(np.int64)


@dataclass(frozen=True)
class LoudnessDetector:
    """Classifies a frame as voiced when its RMS amplitude reaches the level's threshold in ``bars``."""

    bars: tuple[int, int, int, int] = (100, 200, 400, 800)

    def listen(self) -> FrameClassifier:
        return lambda frames: frame_energy(frames)[:, None] >= frames.shape[
            1
        ] * np.square(self.bars)


class NoiseTracker:
    """Computes frame features relative to the recording's noise floor.

    The noise floor of a frequency band is its minimum power over the recent frames (minimum
    statistics; Martin, 2001). This cancels out stationary hum and hiss, however loud they are.
    """

    BAND_EDGES_HZ = range(250, 3751, 250)
    MEMORY_FRAMES = 50

    def __init__(self):
        self._recent = np.full(
            (self.MEMORY_FRAMES - 1, len(self.BAND_EDGES_HZ) - 1), np.inf
        )

    def features(self, frames: np.ndarray) -> np.ndarray:
        """Return each frame's maximum, mean and median signal-to-noise ratio across bands, in bels."""
        frame_size = frames.shape[1]
        power = np.abs(np.fft.rfft(frames * np.hanning(frame_size))) ** 2
        bands = np.log10(
            1
            + np.add.reduceat(
                power,
                np.array(self.BAND_EDGES_HZ) * frame_size // NATIVE_FORMAT.rate,
                axis=1,
            )[:, :-1]
        )
        history = np.concatenate([self._recent, bands])
        self._recent = history[len(bands) :]
        snr = bands - sliding_window_view(history, self.MEMORY_FRAMES, axis=0).min(
            axis=2
        )
        return np.stack(
            [snr.max(axis=1), snr.mean(axis=1), np.median(snr, axis=1)], axis=1
        )


@dataclass(frozen=True)
class AdaptiveDetector:
    """A trained logistic regression over ``NoiseTracker`` features, with per-level log-odds thresholds in ``bars``."""

    weights: tuple[float, float, float]
    bias: float
    bars: tuple[float, float, float, float] = (0.0, 1.0, 2.0, 3.0)

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the detector to a new JSON file."""
        Storage(spark).write_bytes(location, json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "AdaptiveDetector":
        params = json.loads(Storage(spark).read_bytes(location))
        return cls(tuple(params["weights"]), params["bias"], tuple(params["bars"]))

    def listen(self) -> FrameClassifier:
        noise_tracker = NoiseTracker()
        return (
            lambda frames: (noise_tracker.features(frames) @ self.weights + self.bias)[
                :, None
            ]
            >= self.bars
        )


class WebRtcDetector:
    """WebRTC's pretrained adaptive VAD. Requires the ``webrtcvad`` package on the executors."""

    def listen(self) -> FrameClassifier:
        try:
            import webrtcvad
        except ImportError as error:
            raise RuntimeError(
                "WebRtcDetector needs the webrtcvad package on every executor"
            ) from error
        detectors = [webrtcvad.Vad(level) for level in VAD_LEVELS]
        return lambda frames: np.array(
            [
                [
                    detector.is_speech(frame.tobytes(), NATIVE_FORMAT.rate)
                    for detector in detectors
                ]
                for frame in frames
            ]
        )
