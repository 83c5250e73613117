"""Rescoring of stored hypotheses with a back-off n-gram language model.

Every lookup is an equi-join, so the model can be any size: Spark broadcasts a small model, and otherwise
splits the skewed partitions of very common words at runtime.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxmill.functions.aggregates import total
from voxmill.models.ngrams import SENTENCE_START, UNKNOWN_WORD, LanguageModelWeights
from voxmill.models.vocabulary import Vocabulary
from voxmill.operators.alignment import explode_beams, with_beam_transcripts
from voxmill.operators.decoding import SEGMENT_KEY, deduplicate_segments
from voxmill.operators.rows import first_per_key, with_columns_once

# Hypotheses whose new scores are within this tolerance are tied, and the lowest beam rank breaks the tie.
_SCORE_TOLERANCE = 1e-6


def _look_up(
    df: DataFrame, ngrams: DataFrame, words: list[Column], output_col: str
) -> DataFrame:
    """Add the n-gram entry for ``words`` as the struct ``output_col``, null if there is no match or a word is null."""
    ngram = F.concat(*[part for word in words for part in (F.lit(" "), word)][1:])
    same_order_ngrams = ngrams.filter(F.col("n_words") == len(words))
    entries = same_order_ngrams.select(
        F.col("ngram").alias("_ngram"),
        F.struct("log10_prob", "log10_backoff").alias(output_col),
    )
    return df.join(entries, ngram == F.col("_ngram"), "left").drop("_ngram")


def with_word_probability(
    df: DataFrame, ngrams: DataFrame, word_columns: list[str]
) -> DataFrame:
    """Add ``log10_prob`` for the last word column given the preceding ones. Missing history words are null."""
    words = []
    for name in word_columns:
        df = _look_up(df, ngrams, [F.col(name)], f"{name}_entry")
        is_oov = F.col(f"{name}_entry").isNull() & (F.col(name) != SENTENCE_START)
        words.append(F.when(is_oov, UNKNOWN_WORD).otherwise(F.col(name)))
    unknown_log_prob = (
        ngrams.filter(F.col("ngram") == UNKNOWN_WORD).select("log10_prob").scalar()
    )
    log_prob = F.coalesce(
        f"{word_columns[-1]}_entry.log10_prob",
        F.when(words[-1].isNotNull(), unknown_log_prob),
    )
    for length in range(2, len(words) + 1):
        df = _look_up(df, ngrams, words[-length:], f"ngram_{length}")
        df = _look_up(df, ngrams, words[-length:-1], f"history_{length}")
        backoff_log_prob = F.zeroifnull(f"history_{length}.log10_backoff") + log_prob
        log_prob = F.coalesce(f"ngram_{length}.log10_prob", backoff_log_prob)
    return df.withColumn("log10_prob", log_prob)


def rescore_beams(
    decoded: DataFrame,
    vocabulary: Vocabulary,
    ngrams: DataFrame,
    weights: LanguageModelWeights = LanguageModelWeights(),
    order: int = 3,
) -> DataFrame:
    """Return the best (lowest-scoring) beam after language model rescoring for each distinct segment with beams."""

    def get_previous_word(offset: int) -> Column:
        index = F.col("word_idx") - offset
        return F.when(index == -1, SENTENCE_START).otherwise(F.get("words", index))

    segments = deduplicate_segments(with_beam_transcripts(decoded, vocabulary))
    history = {
        f"word_{offset}_back": get_previous_word(offset)
        for offset in range(order - 1, 0, -1)
    }
    words = (
        with_columns_once(
            explode_beams(segments),
            words=F.array_remove(F.split("transcript", " "), ""),
        )
        .select("*", F.posexplode_outer("words").alias("word_idx", "word"))
        .withColumns(history)
    )
    lm_score = weights.alpha * math.log(10) * F.col("lm_log10") + weights.beta * F.col(
        "n_words"
    )
    best_beams = (
        with_word_probability(words, ngrams, [*history, "word"])
        .groupBy(*SEGMENT_KEY, "beam_rank", "score")
        .agg(total("log10_prob").alias("lm_log10"), F.count("word").alias("n_words"))
        .withColumn("new_score", F.col("score") - lm_score)
        .withColumn("lowest", F.min("new_score").over(Window.partitionBy(*SEGMENT_KEY)))
        .filter(F.col("new_score") <= F.col("lowest") + _SCORE_TOLERANCE)
        .transform(first_per_key, SEGMENT_KEY, ["beam_rank"])
    )
    transcript = F.trim(
        F.regexp_replace(F.get("beams", "beam_rank")["transcript"], " +", " ")
    ).alias("transcript")
    return best_beams.join(segments, SEGMENT_KEY).select(
        *SEGMENT_KEY, "beam_rank", transcript, "lm_log10", "new_score"
    )
