"""End-to-end speech recognition: segment, score, decode, align and pack into clips.

Audio is never shuffled. ``placement`` either processes a recording in the task that reads it, or distributes its
segments across tasks by timestamp. Segments of any length are scored in chunks of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voxmill.functions.tokens import ClipLimits
from voxmill.kernels.hysteresis import SplitRule
from voxmill.models.acoustic import AcousticModel
from voxmill.models.codecs import Codec, WavCodec
from voxmill.models.packages import ModelPackage
from voxmill.models.voice import LoudnessDetector, VoiceDetector
from voxmill.operators.alignment import select_best_hypotheses, with_clips
from voxmill.operators.decoding import BeamSearchConfig, searching
from voxmill.operators.placement import SegmentScheduler, get_range_codec
from voxmill.operators.scoring import SegmentScorer
from voxmill.tasks import Record, Step


@dataclass(frozen=True)
class Recognizer:
    """The model and settings that determine which clips are extracted from a file.

    If ``convert`` is false, only native audio is accepted. The model scores ``range_steps`` time steps of a segment at
    once, with ``context_steps`` of context on each side. If it supports batching, shorter segments are scored together,
    padded to at most ``batch_steps`` in total. A segment is tried individually up to ``attempts`` times before it gets
    the error code ``failed``. A model that cannot be loaded fails the job instead. See ``SegmentScheduler`` for
    ``in_place_seconds``.
    """

    model: AcousticModel
    detector: VoiceDetector = LoudnessDetector()
    rule: SplitRule = SplitRule()
    search: BeamSearchConfig = BeamSearchConfig()
    limits: ClipLimits = ClipLimits()
    codec: Codec = WavCodec()
    convert: bool = True
    range_steps: int = 3000
    context_steps: int = 100
    attempts: int = 3
    batch_steps: int = 3000
    in_place_seconds: float | None = None

    def __post_init__(self):
        if min(self.range_steps, self.attempts) < 1 or self.context_steps < 0:
            raise ValueError(
                "range_steps and attempts must be positive, and context_steps not negative"
            )

    @classmethod
    def of(
        cls, package: ModelPackage, use_language_model: bool = True, **settings
    ) -> "Recognizer":
        """Create a recognizer from a model package, using its decoding weights and, by default, its language model."""
        language_model = package.language_model if use_language_model else None
        return cls(
            package.model,
            search=BeamSearchConfig(
                language_model=language_model, weights=package.weights
            ),
            **settings
        )

    def scorer(self, codec: Codec) -> SegmentScorer:
        sizes = self.range_steps, self.context_steps, self.batch_steps
        return SegmentScorer(
            self.model, codec, self.rule.frame_ms, *sizes, self.attempts
        )

    @property
    def placement(self) -> SegmentScheduler:
        return SegmentScheduler(
            self.detector, self.rule, self.codec, self.convert, self.in_place_seconds
        )


def _make_scoring_step(
    media: DataFrame, recognizer: Recognizer, keep_audio: bool = False
) -> Step:
    """Build the step that adds ``logits``. Inline samples, which are even larger, are dropped unless ``keep_audio``."""
    scorer = recognizer.scorer(get_range_codec(recognizer.codec, media))

    def score_and_drop_audio(segments: Iterable[Record]) -> Iterator[Record]:
        return (segment | {"pcm": None} for segment in scorer(segments))

    return Step(
        scorer if keep_audio else score_and_drop_audio, "logits array<array<double>>"
    )


def score_speech(media: DataFrame, recognizer: Recognizer) -> DataFrame:
    """Return one row per chunk of each speech segment, with ``first_step`` and ``logits``, plus one row per error."""
    chunk_size = recognizer.range_steps

    def split_into_chunks(segments: Iterable[Record]) -> Iterator[Record]:
        for segment in segments:
            if segment["problem"]:
                yield segment
            for start in range(0, len(segment.get("logits", ())), chunk_size):
                yield segment | {
                    "first_step": start,
                    "logits": segment["logits"][start : start + chunk_size],
                }

    chunk_step = Step(split_into_chunks, "first_step int")
    return recognizer.placement.hear(
        media, [_make_scoring_step(media, recognizer), chunk_step]
    ).drop("location")


def recognize(
    media: DataFrame,
    recognizer: Recognizer,
    extract_clips: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per speech segment, with ``clips`` and ``confidence``, plus one row per invalid file.

    Distributed segments include the ``location`` of their audio. If given, ``extract_clips`` transforms the rows
    while each segment's audio is still available.
    """
    vocabulary = recognizer.model.vocabulary
    with_audio = extract_clips is not None

    def postprocess(decoded: DataFrame) -> DataFrame:
        segments = with_clips(
            select_best_hypotheses(decoded), vocabulary, recognizer.limits
        )
        return extract_clips(segments) if extract_clips else segments

    steps = _make_scoring_step(media, recognizer, with_audio), searching(
        vocabulary, recognizer.search
    )
    return recognizer.placement.hear(media, steps, postprocess, with_audio)
