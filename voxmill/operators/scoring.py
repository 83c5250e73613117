"""Acoustic model inference over a task's speech segments.

Short segments are buffered and batched by similar length, which keeps GPU utilization high and minimizes padding.
Long segments are scored in chunks. Neither affects sample normalization, because the model receives the signal
statistics of the whole segment.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from voxmill.kernels.resampling import iter_resampled_blocks, read_resampled_samples
from voxmill.kernels.wav import PcmReader, UnusableAudioError
from voxmill.models.acoustic import (
    AcousticModel,
    BatchingModel,
    BatchScorer,
    Excerpt,
    compute_signal_stats,
    load_batched,
)
from voxmill.models.codecs import Codec
from voxmill.operators.audio import SAMPLES_PER_MS, read_audio_file
from voxmill.storage import spill_to_temp_file
from voxmill.tasks import Record

# Buffer enough segments for this many batches before sorting them by length.
_POOLED_BATCHES = 8


def batch_by_length(
    lengths: Sequence[int], max_padded_size: int
) -> Iterator[list[int]]:
    """Yield batches of indices into ``lengths``, shortest first.

    Padded to its longest item, a batch fits in ``max_padded_size`` unless a single item exceeds it.
    """
    batch = []
    for idx in sorted(range(len(lengths)), key=lengths.__getitem__):
        if batch and (len(batch) + 1) * lengths[idx] > max_padded_size:
            yield batch
            batch = []
        batch.append(idx)
    if batch:
        yield batch


@dataclass(frozen=True)
class SegmentScorer:
    """Adds ``logits`` or error details to each segment with a resolved audio file. See ``Recognizer`` for settings."""

    model: AcousticModel
    codec: Codec
    frame_ms: int
    range_steps: int
    context_steps: int
    batch_steps: int
    attempts: int

    @cached_property
    def _loaded(self) -> BatchScorer:
        return load_batched(self.model)

    @cached_property
    def _batch_samples(self) -> int:
        return (
            self.batch_steps * self.model.step_samples
            if isinstance(self.model, BatchingModel)
            else 0
        )

    def _score(self, excerpts: Sequence[Excerpt], attempts: int) -> list[np.ndarray]:
        score_fn = self._loaded
        n_tokens = len(self.model.vocabulary.tokens)
        for _ in range(attempts):
            try:
                batch_logits = [
                    np.asarray(logits, np.float64)
                    for _, logits in zip(excerpts, score_fn(excerpts), strict=True)
                ]
                if not all(
                    logits.shape[1:] == (n_tokens,) and np.isfinite(logits).all()
                    for logits in batch_logits
                ):
                    raise ValueError(f"expected {n_tokens} finite logits per step")
                return batch_logits
            except Exception as error:
                detail = f"{type(error).__name__}: {error}"
        raise UnusableAudioError(detail, "failed")

    def _score_ranges(
        self, reader: PcmReader, start: int, stop: int
    ) -> Iterator[np.ndarray]:
        step = self.model.step_samples
        get_stats = cache(
            lambda: compute_signal_stats(iter_resampled_blocks(reader, start, stop))
        )
        for chunk_start in range(start, stop, self.range_steps * step):
            left_context = min(self.context_steps, (chunk_start - start) // step)
            end = min(
                chunk_start + (self.range_steps + self.context_steps) * step, stop
            )
            [logits] = self._score(
                [
                    Excerpt(
                        read_resampled_samples(
                            reader, chunk_start - left_context * step, end
                        ),
                        get_stats,
                    )
                ],
                self.attempts,
            )
            yield logits[left_context : left_context + self.range_steps]

    def _read(self, reader: PcmReader, segment: Record) -> list[Record]:
        """Return a short segment's ``excerpt``, or a long segment's ``logits``, spilled to disk and memory-mapped."""
        start = segment["start_ms"] * SAMPLES_PER_MS
        stop = start + segment["n_frames"] * self.frame_ms * SAMPLES_PER_MS
        if stop - start <= self.range_steps * self.model.step_samples:
            return [
                {"excerpt": Excerpt.whole(read_resampled_samples(reader, start, stop))}
            ]
        with spill_to_temp_file(
            logits.tobytes() for logits in self._score_ranges(reader, start, stop)
        ) as file:
            return [
                {
                    "logits": np.memmap(file, np.float64, "r").reshape(
                        -1, len(self.model.vocabulary.tokens)
                    )
                }
            ]

    def _score_alone(self, excerpt: Excerpt) -> Record:
        try:
            return {"logits": self._score([excerpt], self.attempts)[0]}
        except UnusableAudioError as error:
            return {"problem": error.problem, "detail": str(error)}

    def _score_batch(self, excerpts: list[Excerpt]) -> list[Record]:
        """Score a batch. If it fails (e.g. out of memory), score each excerpt separately to isolate the failure."""
        if len(excerpts) > 1:
            with suppress(UnusableAudioError):
                return [
                    {"logits": logits} for logits in self._score(excerpts, attempts=1)
                ]
        return list(map(self._score_alone, excerpts))

    def _score_pool(self, buffer: list[Record]) -> Iterator[Record]:
        for indices in batch_by_length(
            [len(segment["excerpt"].samples) for segment in buffer], self._batch_samples
        ):
            results = self._score_batch([buffer[idx].pop("excerpt") for idx in indices])
            yield from (buffer[idx] | result for idx, result in zip(indices, results))

    def __call__(self, segments: Iterable[Record]) -> Iterator[Record]:
        buffer, n_samples = [], 0
        for segment in segments:
            for result in (
                ()
                if segment["problem"]
                else read_audio_file(segment, self.codec, self._read, segment)
            ):
                segment.update(result)
            if "excerpt" not in segment:
                yield segment
                continue
            buffer.append(segment)
            n_samples += len(segment["excerpt"].samples)
            if n_samples >= _POOLED_BATCHES * self._batch_samples:
                yield from self._score_pool(buffer)
                buffer, n_samples = [], 0
        yield from self._score_pool(buffer)
