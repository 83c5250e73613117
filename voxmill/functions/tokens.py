"""Expressions for decoder output: token lists, hypotheses, words and clips.

Each operates on the arrays of a single speech segment, so none requires a shuffle.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxmill.models.vocabulary import Vocabulary


@dataclass(frozen=True)
class ClipLimits:
    """Limit a clip to ``max_words`` words, each starting within ``max_seconds`` of the clip's start."""

    max_words: int = 15
    max_seconds: float = 15.0

    def __post_init__(self):
        if self.max_words < 1 or self.max_seconds < 0:
            raise ValueError("a clip must have room for one word")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def token_symbol(token: Column, vocabulary: Vocabulary) -> Column:
    # One JSON literal, which Spark folds into a constant array, is cheaper to plan than a literal per token.
    return F.get(
        F.from_json(F.lit(json.dumps(vocabulary.symbols)), "array<string>"), token
    )


def tokens_to_text(tokens: Column, vocabulary: Vocabulary) -> Column:
    """Concatenate the tokens' symbols, rendering each word separator as a space."""
    return F.array_join(
        F.transform(tokens, lambda token: token_symbol(token, vocabulary)), ""
    )


def greedy_ctc_path(logits: Column | str) -> Column:
    """Return the argmax token at each time step, breaking ties by lowest token index."""
    return F.transform(
        logits, lambda step: (F.array_position(step, F.array_max(step)) - 1).cast("int")
    )


def collapse_ctc_path(path: Column, vocabulary: Vocabulary) -> Column:
    """Collapse a CTC path into tokens by merging consecutive duplicates, then dropping blanks."""

    def collapse(steps: Column) -> Column:
        return F.filter(
            steps,
            lambda token, i: (token != vocabulary.blank)
            & ~token.eqNullSafe(F.get(steps, i - 1)),
        )

    return _let(path, collapse)


def unpadded_beam_entries(beam: Column, field: str) -> Column:
    """Return a beam's ``tokens`` or ``steps`` without the padding after the first ``n_tokens`` entries."""
    return F.slice(beam[field], 1, beam["n_tokens"])


def beam_confidence(scores: Column) -> Column:
    """Return the first hypothesis's softmax probability over the absolute scores.

    The result is rounded to three decimals, and is null if there are no scores.
    """

    def softmax_first(abs_scores: Column) -> Column:
        max_score = F.array_max(abs_scores)
        exp_sum = F.aggregate(
            abs_scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        )
        return F.exp(abs_scores[0] - max_score) / exp_sum

    return F.when(
        F.size(scores) > 0,
        F.rint(_let(F.transform(scores, F.abs), softmax_first) * 1000) / 1000,
    )


def extract_timed_words(
    tokens: Column, times: Column, step_seconds: Column, vocabulary: Vocabulary
) -> Column:
    """Extract (word, start_time, end_time) structs from a hypothesis, given each token's timestamp.

    A word ends at the following separator. If there is none, it ends at its last token, or one step later for a
    single-token word.
    """

    def find_word_boundaries(offset: int) -> Column:
        """Return the indices of the tokens that start (``offset=-1``) or end (``offset=1``) a word."""

        def index_if_boundary(token: Column, i: Column) -> Column:
            neighbour = F.coalesce(
                F.get(tokens, i + offset), F.lit(vocabulary.separator)
            )
            return F.when(
                (token != vocabulary.separator) & (neighbour == vocabulary.separator), i
            )

        return F.array_compact(F.transform(tokens, index_if_boundary))

    def build_word(first: Column, last: Column) -> Column:
        text = tokens_to_text(F.slice(tokens, first + 1, last - first + 1), vocabulary)
        fallback_end = F.when(first == last, times[last] + step_seconds).otherwise(
            times[last]
        )
        end = F.coalesce(F.get(times, last + 1), fallback_end)
        return F.struct(
            text.alias("word"), times[first].alias("start_time"), end.alias("end_time")
        )

    return F.zip_with(find_word_boundaries(-1), find_word_boundaries(1), build_word)


def pack_words_into_clips(words: Column, limits: ClipLimits) -> Column:
    """Greedily pack timed words into clips of (transcript, n_words, start_time, end_time, words)."""

    def update_clip_starts(clip_starts: Column, i: Column) -> Column:
        current_start = F.try_element_at(clip_starts, F.lit(-1))
        fits = (i - current_start < limits.max_words) & (
            words[i]["start_time"]
            <= F.get(words, current_start)["start_time"] + limits.max_seconds
        )
        return F.when(fits, clip_starts).otherwise(F.array_append(clip_starts, i))

    def build_clip(clip_words: Column) -> Column:
        return F.struct(
            F.array_join(clip_words["word"], " ").alias("transcript"),
            F.size(clip_words).alias("n_words"),
            clip_words[0]["start_time"].alias("start_time"),
            F.element_at(clip_words, -1)["end_time"].alias("end_time"),
            clip_words.alias("words"),
        )

    def build_clips(clip_starts: Column) -> Column:
        def slice_words(start: Column, clip_index: Column) -> Column:
            return F.slice(
                words,
                start + 1,
                F.coalesce(F.get(clip_starts, clip_index + 1), F.size(words)) - start,
            )

        return F.transform(F.transform(clip_starts, slice_words), build_clip)

    word_indices = F.transform(words, lambda _, i: i)
    return _let(
        F.aggregate(word_indices, F.array().cast("array<int>"), update_clip_starts),
        build_clips,
    )
