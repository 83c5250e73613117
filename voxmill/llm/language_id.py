"""Language identification with unigram models marginalized over segmentations.

Each language has its own distribution over the pieces of a shared, fixed vocabulary, learned by expectation
maximization. The likelihood of a text is the sum over all its segmentations, computed with the forward algorithm. No
piece spans two words, so the sum factorizes over words and each distinct word is scored once.

Letter case and words without letters carry little information about the language, so they are ignored.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.llm.batches import (
    SLICE_BYTES,
    WordCache,
    map_text_batches,
    apply_text_udf,
    segment_sums,
    split_words,
    slice_texts_by_bytes,
    valid_utf8_text,
)
from voxmill.llm.documents import wrap_in_struct, document_id, is_sampled
from voxmill.llm.lattice import (
    Lattice,
    LongWordLattice,
    PieceVocabulary,
    from_raw_bytes,
    to_raw_bytes,
    extract_long_words,
)
from voxmill.scratch import materialize
from voxmill.tasks import Batches, map_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly over the vocabulary.
_SMOOTHING = 0.01
# Expected fraction of words that belong to no language, such as names and codes.
_FOREIGN_FRACTION = 0.05


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)


def _lattice(
    vocabulary: PieceVocabulary, words: pa.Array
) -> tuple[Lattice, dict[int, bytes], np.ndarray]:
    """Split words at their cut points and return the segment lattice, the oversized segments and each word's bounds."""
    content, bounds = to_raw_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    cut_points = vocabulary.cut_points(content, bounds)
    segments, long_segments = extract_long_words(from_raw_bytes(content, cut_points))
    return (
        Lattice(vocabulary, segments),
        long_segments,
        np.searchsorted(cut_points, bounds),
    )


def _slice_by_language(batches: Batches, column: str):
    """Yield ``(language, rows)`` pairs, each a size-bounded slice containing a single language."""
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            rows = batch.filter(pc.equal(batch["language"], language))
            yield from (
                (language, rows[row_slice])
                for row_slice in slice_texts_by_bytes(rows[column])
            )


def _count_words(batches: Batches) -> Batches:
    for language, rows in _slice_by_language(batches, "text"):
        words = split_words(pc.utf8_lower(rows["text"]))
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        word_counts = pa.record_batch(
            {
                "language": np.full(len(counts), language),
                "word": words.distinct,
                "n": counts,
            }
        )
        yield word_counts.filter(_has_letter(words.distinct))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Unigram language classifier. ``log_probs`` has one row per vocabulary piece and one column per language."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_probs: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        vocabulary: PieceVocabulary,
        docs_per_language: int = 2500,
        iterations: int = 3,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and non-null ``lang``, sampling up to roughly ``docs_per_language`` rows per language.

        Expected counts are aggregated in Spark. Only the model, one value per piece and language, is collected.
        """
        label = F.col("lang").cast("string")
        labeled = docs.filter(label.isNotNull())
        doc_counts = dict(
            labeled.groupBy(label).count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = sorted(doc_counts)
        model = cls(
            vocabulary,
            languages,
            np.full((len(vocabulary), len(doc_counts)), -np.log(len(vocabulary))),
        )
        if not languages:
            return model

        language_index = F.array_position(F.lit(languages), label) - 1
        fraction = F.get(
            F.lit([docs_per_language / doc_counts[name] for name in languages]),
            language_index.cast("int"),
        )
        sample = labeled.filter(is_sampled(fraction)).select(
            language_index.alias("language"), valid_utf8_text()
        )
        partial_counts = map_text_batches(
            sample, _count_words, "language long, word string, n long"
        )
        word_counts = partial_counts.groupBy("language", "word").agg(
            F.sum("n").alias("n")
        )
        word_counts = materialize(
            word_counts.sortWithinPartitions("language", "word"), "language-words"
        )
        for _ in range(iterations):
            model = model._reestimate(word_counts)
        return model

    def _expected_counts(self, batches: Batches) -> Batches:
        counts = np.zeros(self.log_probs.shape)
        for language, rows in _slice_by_language(batches, "word"):
            lattice, long_segments, bounds = _lattice(self.vocabulary, rows["word"])
            log_probs = self.log_probs[:, language].copy()
            occurrences = np.repeat(rows["n"], np.diff(bounds))
            counts[:, language] += lattice.expected_counts(log_probs, occurrences)
            for index, segment in long_segments.items():
                counts[:, language] += (
                    occurrences[index]
                    * LongWordLattice(
                        self.vocabulary, segment, log_probs
                    ).expected_counts()
                )
        piece, language = np.nonzero(counts)
        yield pa.record_batch(
            {"piece": piece, "language": language, "n": counts[piece, language]}
        )

    def _reestimate(self, word_counts: DataFrame) -> "LanguageIdentifier":
        partial_counts = map_batches(
            word_counts, self._expected_counts, "piece long, language long, n double"
        )
        totals = (
            partial_counts.groupBy("piece", "language")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros(self.log_probs.shape)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        counts += (_SMOOTHING * counts.sum(0) + 1) / len(counts)
        return replace(
            self, log_probs=np.log(counts / counts.sum(0)).astype(np.float32)
        )

    def word_evidence(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of each word under each language, relative to a uniform piece distribution."""
        uniform = np.full(
            (len(self.vocabulary), 1), -np.log(len(self.vocabulary)), np.float32
        )
        (lattice, long_segments, bounds), log_weights = _lattice(
            self.vocabulary, words
        ), np.hstack([self.log_probs, uniform])
        segment_scores = lattice.forward(log_weights)[lattice.ends]
        for index, segment in long_segments.items():
            segment_scores[index] = LongWordLattice(
                self.vocabulary, segment, log_weights
            ).total()
        totals = segment_sums(segment_scores, bounds)
        return np.logaddexp(
            totals[:, :-1] - totals[:, -1:] + np.log1p(-_FOREIGN_FRACTION),
            np.log(_FOREIGN_FRACTION),
        )

    def _word_votes(self, words: pa.Array) -> pa.Array:
        """Return each word's per-language evidence followed by a count of 1, or all zeros if the word has no letters."""
        has_letter = _has_letter(words)
        evidence = self.word_evidence(
            pc.if_else(has_letter, words, pa.scalar("", words.type))
        )
        scores = np.hstack([evidence, np.ones((len(words), 1))]) * has_letter[:, None]
        return pa.FixedSizeListArray.from_arrays(
            scores.astype(np.float32).ravel(), scores.shape[1]
        )

    def _verdict(self, spark: SparkSession) -> Column:
        score_cache = WordCache(self._word_votes)
        width = len(self.languages) + 1

        def predict(texts: pa.Array) -> pa.Array:
            words = split_words(pc.utf8_lower(texts))
            scores = (
                score_cache(words.distinct)
                .flatten()
                .to_numpy()
                .reshape(-1, width)
                .astype(np.float64)
            )
            totals = segment_sums(scores.take(words.codes, 0), words.bounds)
            evidence = totals[:, :-1]
            has_letter = totals[:, -1] > 0
            best_index = np.where(
                has_letter,
                evidence.argmax(1) if self.languages else 0,
                len(self.languages),
            )
            posterior = np.exp(
                evidence.max(1, initial=-np.inf)
                - np.logaddexp.reduce(evidence, 1, initial=0)
            )
            fields = (
                pa.array([*self.languages, UNDETERMINED]).take(best_index),
                posterior * has_letter,
                has_letter,
            )
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "has_letter"]
            )

        result_type = "lang_pred string, score double, has_letter boolean"
        return apply_text_udf(
            spark, predict, result_type, SLICE_BYTES // (width // 8 + 1)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior probability ``score``.

        A uniform piece distribution acts as a background class, so gibberish and unknown scripts score low. Ties go to
        the alphabetically first language. A text without letters, or any text if the model has no languages, gets
        ``und`` with score 0. No shuffle is needed. A long word with no cut points, such as one repeated letter, is
        scored in blocks: it uses no more memory than other text, but takes about ten seconds per megabyte.
        """
        predictions = docs.select(
            document_id(), self._verdict(docs.sparkSession).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.lang_pred", "verdict.score")

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.3, wanted: list[str] | None = None
    ) -> DataFrame:
        """Return the rows predicted to be in a ``wanted`` language with a score of at least ``min_score``, unchanged.

        ``wanted`` defaults to all trained languages. A model with no languages drops only the texts without letters.
        """
        condition = F.col("verdict.has_letter")
        if self.languages:
            is_wanted = F.col("verdict.lang_pred").isin(
                self.languages if wanted is None else wanted
            )
            condition &= is_wanted & (F.col("verdict.score") >= min_score)
        return (
            wrap_in_struct(docs, self._verdict(docs.sparkSession).alias("verdict"))
            .filter(condition)
            .select("row.*")
        )
