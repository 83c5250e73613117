"""Derive transcripts, confidence scores, character and word alignments, and clips from decoded segments.

A decoded segment has ``start_ms``, ``end_ms``, ``n_steps`` and ``beams``. ``select_best_hypotheses`` keeps only
what alignment needs, a fraction of the original size, so its output is the best place to deduplicate segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.tokens import (
    ClipLimits,
    beam_confidence,
    unpadded_beam_entries,
    pack_words_into_clips,
    extract_timed_words,
    token_symbol,
    tokens_to_text,
)
from voxmill.models.vocabulary import Vocabulary
from voxmill.operators.decoding import SEGMENT_KEY
from voxmill.operators.rows import with_columns_once

CLIP_COLUMNS = ["transcript", "n_words", "start_time", "end_time"]


def with_beam_transcripts(
    decoded: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Reduce each segment's ``beams`` to their score and untrimmed transcript, without reading ``steps``."""
    pruned_beams = F.arrays_zip(
        *(F.col("beams")[name].alias(name) for name in ("score", "n_tokens", "tokens"))
    )

    def to_scored_transcript(beam: Column) -> Column:
        text = tokens_to_text(unpadded_beam_entries(beam, "tokens"), vocabulary)
        return F.struct(beam["score"].alias("score"), text.alias("transcript"))

    return decoded.select(
        *keys, F.transform(pruned_beams, to_scored_transcript).alias("beams")
    )


def explode_beams(segments: DataFrame, keys: Sequence[str] = SEGMENT_KEY) -> DataFrame:
    """Explode ``beams`` into one row per beam, with its zero-based rank."""
    return segments.select(
        *keys, F.posexplode("beams").alias("beam_rank", "beam")
    ).select(*keys, "beam_rank", "beam.*")


def explode_beam_transcripts(
    decoded: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Return one row per hypothesis, with its rank, score and untrimmed transcript."""
    return explode_beams(with_beam_transcripts(decoded, vocabulary, keys), keys)


def segment_confidence(
    decoded: DataFrame, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Return each segment's beam count and the best beam's relative confidence. Reads only the beam scores."""
    scores = F.col("beams.score")
    return decoded.select(
        *keys,
        F.zeroifnull(F.array_size(scores)).alias("n_beams"),
        beam_confidence(scores).alias("confidence"),
    )


def select_best_hypotheses(decoded: DataFrame) -> DataFrame:
    """Replace ``beams`` with the best beam's ``tokens``, their ``times`` in the recording, and its ``confidence``."""
    best_beam = F.get("beams", 0)
    step_seconds = (F.col("end_ms") - F.col("start_ms")) / 1000 / F.col("n_steps")
    times = F.transform(
        unpadded_beam_entries(best_beam, "steps"),
        lambda step: F.col("start_ms") / 1000 + step * step_seconds,
    )
    return with_columns_once(
        decoded,
        tokens=unpadded_beam_entries(best_beam, "tokens"),
        times=times,
        step_seconds=step_seconds,
        confidence=beam_confidence(F.col("beams.score")),
    ).drop("beams", "n_steps")


def align_characters(
    hypotheses: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Return one row per token of each best hypothesis, including word separators."""
    timed_tokens = hypotheses.select(
        *keys, F.posexplode(F.arrays_zip("tokens", "times")).alias("pos", "timed")
    )
    symbol = token_symbol(F.col("timed.tokens"), vocabulary)
    return timed_tokens.select(
        *keys, "pos", symbol.alias("symbol"), F.col("timed.times").alias("start_time")
    )


def _with_words(hypotheses: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    words = extract_timed_words(
        F.col("tokens"), F.col("times"), F.col("step_seconds"), vocabulary
    )
    return with_columns_once(hypotheses, words=words).drop(
        "tokens", "times", "step_seconds"
    )


def align_words(
    hypotheses: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Return one row per word of each best hypothesis, with its start and end times in the recording."""
    words = _with_words(hypotheses, vocabulary).select(
        *keys, F.posexplode("words").alias("word_idx", "timed")
    )
    return words.select(*keys, "word_idx", "timed.*")


def with_clips(
    hypotheses: DataFrame, vocabulary: Vocabulary, limits: ClipLimits = ClipLimits()
) -> DataFrame:
    """Pack the words of each best hypothesis into a ``clips`` array, replacing the token columns."""
    return with_columns_once(
        _with_words(hypotheses, vocabulary),
        clips=pack_words_into_clips(F.col("words"), limits),
    ).drop("words")


def explode_clips(segments: DataFrame, keys: Sequence[str] = SEGMENT_KEY) -> DataFrame:
    """Explode ``clips`` into one row per clip. Each clip inherits its segment's confidence."""
    clips = segments.select(
        *keys, "confidence", F.posexplode("clips").alias("clip_idx", "clip")
    )
    return clips.select(
        *keys, "clip_idx", *(f"clip.{name}" for name in CLIP_COLUMNS), "confidence"
    )


def explode_clip_words(
    segments: DataFrame, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Explode ``clips`` into one row per word, with offsets relative to the start of the clip's audio."""
    clips = segments.select(*keys, F.posexplode("clips").alias("clip_idx", "clip"))
    clip_start = F.col("clip.start_time").alias("clip_start")
    return clips.select(
        *keys,
        "clip_idx",
        clip_start,
        F.posexplode("clip.words").alias("word_idx", "timed"),
    ).select(
        *keys,
        "clip_idx",
        "word_idx",
        "timed.word",
        (F.col("timed.start_time") - F.col("clip_start")).alias("start_offset"),
        (F.col("timed.end_time") - F.col("clip_start")).alias("end_offset"),
    )


def pack_clips(
    hypotheses: DataFrame,
    vocabulary: Vocabulary,
    limits: ClipLimits = ClipLimits(),
    keys: Sequence[str] = SEGMENT_KEY,
) -> DataFrame:
    """Return one row per clip of each best hypothesis. Every word belongs to exactly one clip."""
    return explode_clips(with_clips(hypotheses, vocabulary, limits), keys)
