"""Acoustic models that map the samples of a speech segment to logits per time step and token."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple, Protocol, runtime_checkable

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from voxmill.kernels.wav import NATIVE_FORMAT
from voxmill.models.vocabulary import Vocabulary, collect_tokens
from voxmill.storage import read_whole_file

_FULL_SCALE = 32768
_VARIANCE_FLOOR = 1e-7
_PROBE_STEPS = 16


class SignalStats(NamedTuple):
    """Mean and variance of samples scaled to the range [-1, 1]."""

    mean: float
    variance: float


def compute_signal_stats(blocks: Iterable[bytes | np.ndarray]) -> SignalStats:
    """Compute the mean and variance of native-format samples. Sums are exact, so block boundaries have no effect."""
    n = total = energy = 0
    for block in blocks:
        samples = np.frombuffer(block, "<i2").astype(np.int64)
        n = n + len(samples)
        total = total + int(samples.sum())
        energy = energy + int(samples @ samples)
    scale = max(n, 1) * _FULL_SCALE
    return SignalStats(total / scale, (n * energy - total**2) / scale**2)


class Excerpt(NamedTuple):
    """Native-format samples from part or all of a segment, with a callable returning the full segment's statistics."""

    samples: np.ndarray
    level: Callable[[], SignalStats]

    @classmethod
    def whole(cls, samples: np.ndarray) -> "Excerpt":
        return cls(
            samples,
            lambda: compute_signal_stats([np.ascontiguousarray(samples, "<i2")]),
        )


Scorer = Callable[[np.ndarray], np.ndarray]
BatchScorer = Callable[[Sequence[Excerpt]], Sequence[np.ndarray]]


class AcousticModel(Protocol):
    """A lightweight, picklable model specification. Weights are loaded lazily where inference runs."""

    name: str
    vocabulary: Vocabulary
    # Hop length: the number of samples between consecutive time steps.
    step_samples: int

    def load(self) -> Scorer:
        """Return a function that maps native-format samples to logits of shape (steps, tokens). Called once per task."""


@runtime_checkable
class BatchingModel(Protocol):
    """Optional interface for acoustic models that benefit from batched inference or need segment statistics."""

    def load_batched(self) -> BatchScorer:
        """Return a function that maps excerpts to logits. Each result must be independent of the rest of the batch."""


def load_batched(model: AcousticModel) -> BatchScorer:
    if isinstance(model, BatchingModel):
        return model.load_batched()
    score = model.load()
    return lambda excerpts: [score(excerpt.samples) for excerpt in excerpts]


@dataclass(frozen=True)
class ToneModel:
    """Acoustic model for tone-coded speech, in which each token is encoded as a distinct pitch.

    It needs no weights, so a build can be run and tested end to end without a trained network.
    """

    name: str
    vocabulary: Vocabulary
    pitches_hz: tuple[int | None, ...]
    step_samples: int = 320
    noise_floor: float = 10.0
    blank_logit: float = 10.0

    @classmethod
    def from_table(cls, name: str, tokens_df: DataFrame) -> "ToneModel":
        rows = collect_tokens(tokens_df)
        return cls(
            name,
            Vocabulary(tuple(row.token for row in rows)),
            tuple(row.tone_hz for row in rows),
        )

    def load(self) -> Scorer:
        frame_size = self.step_samples
        tone_ids = [
            token_id
            for token_id, pitch in enumerate(self.pitches_hz)
            if pitch is not None
        ]
        angles = np.outer(
            np.arange(frame_size), [self.pitches_hz[token_id] for token_id in tone_ids]
        ) * (2 * np.pi / NATIVE_FORMAT.rate)
        cosines = np.cos(angles) / (frame_size / 2)
        sines = np.sin(angles) / (frame_size / 2)

        def score(samples: np.ndarray) -> np.ndarray:
            frames = (
                samples[: len(samples) // frame_size * frame_size]
                .reshape(-1, frame_size)
                .astype(np.float64)
            )
            logits = np.zeros((len(frames), len(self.pitches_hz)))
            logits[:, tone_ids] = np.log(
                self.noise_floor + (frames @ cosines) ** 2 + (frames @ sines) ** 2
            )
            logits[:, self.vocabulary.blank] = self.blank_logit
            return logits

        return score


@lru_cache(maxsize=1)
def _get_inference_session(location: str, gpu: str, threads: int):
    """Return the ONNX Runtime session, cached for the lifetime of the Python worker."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = threads
    providers = ["CPUExecutionProvider"]
    if "CUDAExecutionProvider" in onnxruntime.get_available_providers():
        providers.insert(0, ("CUDAExecutionProvider", {"device_id": gpu}))
    return onnxruntime.InferenceSession(
        read_whole_file(location), options, providers=providers
    )


class _OnnxRunner:
    """Runs an ONNX session on variable-length waveforms, batching them only when that does not affect the results."""

    def __init__(self, session, step_samples: int):
        self._session = session
        self._step_samples = step_samples
        self._missing_steps = {}
        audio_input, *other_inputs = session.get_inputs()
        self._input = audio_input.name
        self._takes_one_row = list(audio_input.shape[:1]) == [1]
        mask_types = (
            np.int32 if "int32" in spec.type else np.int64
            for spec in other_inputs
            if spec.name == "attention_mask"
        )
        self._mask_type = next(mask_types, None)

    def _run(self, waveforms: Sequence[np.ndarray]) -> list[np.ndarray]:
        lengths = np.array(list(map(len, waveforms)))
        mask = np.arange(lengths.max()) < lengths[:, None]
        inputs = {self._input: np.zeros(mask.shape, np.float32)}
        inputs[self._input][mask] = np.concatenate(waveforms)
        if self._mask_type:
            inputs["attention_mask"] = mask.astype(self._mask_type)
        padded_outputs = zip(self._session.run(None, inputs)[0], lengths.tolist())
        return [
            logits if length == mask.shape[1] else logits[: self._n_steps(length)]
            for logits, length in padded_outputs
        ]

    def _n_steps(self, n_samples: int) -> int:
        """Return the output length for an unpadded input. Steps lost at the edges are measured by probing with silence."""
        n_full_steps, remainder = divmod(n_samples, self._step_samples)
        if remainder not in self._missing_steps:
            [logits] = self._run(
                [np.zeros(_PROBE_STEPS * self._step_samples + remainder, np.float32)]
            )
            self._missing_steps[remainder] = _PROBE_STEPS - len(logits)
        return max(n_full_steps - self._missing_steps[remainder], 0)

    def __call__(self, waveforms: Sequence[np.ndarray]) -> list[np.ndarray]:
        if self._takes_one_row:
            batches = [[waveform] for waveform in waveforms]
        else:
            batches = (
                [waveforms]
                if self._mask_type
                else [list(group) for _, group in groupby(waveforms, len)]
            )
        return [logits for batch in batches for logits in self._run(batch)]


@dataclass(frozen=True)
class OnnxModel:
    """A pretrained CTC network in ONNX format, run on the task's GPU when one is available.

    The network takes float samples of shape (batch, samples) and returns logits of shape (batch, steps, tokens). If it
    also accepts an ``attention_mask``, inputs are padded to a common length; otherwise only inputs of equal length are
    batched. With ``standardize``, samples are normalized so that their full segment has zero mean and unit variance.
    """

    name: str
    vocabulary: Vocabulary
    location: str
    standardize: bool = True
    step_samples: int = 320

    def _scaled(self, excerpt: Excerpt) -> np.ndarray:
        waveform = excerpt.samples.astype(np.float32) / _FULL_SCALE
        if not self.standardize:
            return waveform
        mean, variance = excerpt.level()
        return (waveform - mean) / (variance + _VARIANCE_FLOOR) ** 0.5

    def load_batched(self) -> BatchScorer:
        task = TaskContext.get()
        gpus = task.resources().get("gpu") if task else None
        session = _get_inference_session(
            self.location,
            gpus.addresses[0] if gpus else "0",
            task.cpus() if task else 1,
        )
        runner = _OnnxRunner(session, self.step_samples)
        n_tokens = len(self.vocabulary.tokens)
        return lambda excerpts: [
            logits[:, :n_tokens] for logits in runner(list(map(self._scaled, excerpts)))
        ]

    def load(self) -> Scorer:
        score_batch = self.load_batched()
        return lambda samples: score_batch([Excerpt.whole(samples)])[0]
