"""Decode CTC logits into hypotheses."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.functions.tokens import greedy_ctc_path, collapse_ctc_path, tokens_to_text
from voxmill.kernels.beam_search import Hypothesis, search
from voxmill.kernels.forced_alignment import peak_steps
from voxmill.models.ngrams import LanguageModelWeights, NgramModel, NgramScorer
from voxmill.models.vocabulary import Vocabulary
from voxmill.tasks import Record, Step, apply_steps

SEGMENT_KEY = ["audio_id", "segment_idx"]

# Beam search runs on batches of segments. A batch is flushed when it reaches either of these limits.
_LOCKSTEP_SEGMENTS = 256
_MAX_BATCH_LOGITS = 4_000_000


@dataclass(frozen=True)
class BeamSearchConfig:
    """Beam search settings: beam ``width``, ``top_tokens`` tried per step, and an optional n-gram language model."""

    width: int = 10
    top_tokens: int = 40
    language_model: NgramModel | None = None
    weights: LanguageModelWeights = LanguageModelWeights()

    def __post_init__(self):
        if self.width < 1 or self.top_tokens < 1:
            raise ValueError("width and top_tokens must be positive")


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep one row per segment, for tables where a segment may be delivered more than once."""
    return segments.dropDuplicates(SEGMENT_KEY)


def _batch_segments(segments: Iterable[Record]) -> Iterator[list[Record]]:
    batch, n_logits = [], 0
    for segment in segments:
        batch.append(segment)
        n_logits += np.size(segment.get("logits", ()))
        if len(batch) >= _LOCKSTEP_SEGMENTS or n_logits >= _MAX_BATCH_LOGITS:
            yield batch
            batch, n_logits = [], 0
    if batch:
        yield batch


def searching(
    vocabulary: Vocabulary,
    config: BeamSearchConfig = BeamSearchConfig(),
    timed: bool = True,
) -> Step:
    """Build a beam search step that replaces ``logits`` with ``n_steps`` and ``beams``, best (lowest score) first.

    Null or empty logits produce no beams. If ``timed`` is set, the best beam includes each token's peak time step.
    """

    def to_beam_record(hypothesis: Hypothesis) -> Record:
        return {
            "score": hypothesis.score,
            "n_tokens": len(hypothesis.tokens),
            "tokens": hypothesis.tokens,
        }

    def add_beams(batch: list[Record], scorer: NgramScorer | None) -> None:
        non_empty_segments = [
            segment for segment in batch if len(segment.get("logits", ()))
        ]
        batch_logits = [segment["logits"] for segment in non_empty_segments]
        results = search(
            batch_logits, vocabulary.blank, config.width, config.top_tokens, scorer
        )
        for segment, logits, hypotheses in zip(
            non_empty_segments, batch_logits, results
        ):
            segment.update(
                n_steps=len(logits),
                beams=[to_beam_record(hypothesis) for hypothesis in hypotheses],
            )
            if timed:
                segment["beams"][0]["steps"] = peak_steps(
                    logits, hypotheses[0].tokens, vocabulary.blank
                )

    def decode(segments: Iterable[Record]) -> Iterator[Record]:
        scorer = config.language_model and NgramScorer(
            config.language_model, config.weights, vocabulary
        )
        for batch in _batch_segments(segments):
            add_beams(batch, scorer)
            yield from batch
            # Release the logits and samples now, or they would stay in memory until the next batch is full.
            batch.clear()

    return Step(
        decode,
        f"n_steps int, beams array<{schemas.BEAM.simpleString()}>",
        drops=("logits",),
    )


def decode_beams(
    emissions: DataFrame,
    vocabulary: Vocabulary,
    config: BeamSearchConfig = BeamSearchConfig(),
    timed: bool = True,
) -> DataFrame:
    """Run beam search on each row's ``logits``. See ``searching`` for the output columns."""
    return apply_steps(emissions, searching(vocabulary, config, timed))


def decode_distinct_segments(
    emissions: DataFrame,
    vocabulary: Vocabulary,
    config: BeamSearchConfig = BeamSearchConfig(),
    timed: bool = True,
) -> DataFrame:
    """Run ``decode_beams`` on a stored table, returning one row per segment.

    Segments are deduplicated first. Beam search costs far more than shuffling the logits, and the shuffle also
    spreads the search over more tasks than the table has input splits.
    """
    return decode_beams(deduplicate_segments(emissions), vocabulary, config, timed)


def decode_greedy(emissions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each segment's trimmed transcript using greedy decoding. Only tokens are shuffled, not logits."""
    decoded = emissions.select(
        *SEGMENT_KEY,
        collapse_ctc_path(greedy_ctc_path("logits"), vocabulary).alias("tokens"),
    )
    return deduplicate_segments(decoded).select(
        *SEGMENT_KEY,
        F.trim(tokens_to_text(F.col("tokens"), vocabulary)).alias("transcript"),
        F.array_size("tokens").alias("n_tokens"),
    )
