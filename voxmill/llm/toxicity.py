"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick against normalized, deobfuscated text.

Match weights are summed, excluding matches inside exception phrases, and normalized by text length. A logistic curve
maps this density to a score. Labelled documents can be used to extend the lexicon and calibrate the curve.
"""

import math
import re
import string
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.llm.batches import apply_text_udf
from voxmill.llm.documents import document_id
from voxmill.scratch import materialize

# Common English insults. A trailing "*" is a wildcard that matches any suffix.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "clowns",
    "cretin*",
    "disgusting",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "loser",
    "losers",
    "moron*",
    "pathetic",
    "scum",
    "scumbag*",
    "shut up",
    "stupid*",
    "trash",
    "worthless",
)

# Harmless phrases that contain a term from INSULTS.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiotype*",
    "losers bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)

# Cyrillic, Greek and phonetic homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Leetspeak digits and the letters they replace. "1" can mean "i" or "l", so all three normalize to "i".
_DIGITS, _DIGIT_LETTERS = "01345789l", "oieastbgi"
_SYMBOL_LETTERS = {"@": "a", "$": "s", "!": "i"}

_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_SEPARATORS = "".join(
    sorted(set(map(chr, range(128))) - set(string.ascii_letters + string.digits))
)
_FOLD_ASCII = bytes.maketrans(
    (_DIGITS + _SEPARATORS).encode(), (_DIGIT_LETTERS + " " * len(_SEPARATORS)).encode()
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_SYMBOL_AS_LETTER = re.compile(r"[@$!](?<!\W!)(?=\$?[^\W\d_])")
_CLAUSE_END = re.compile("[.,;:!?]")

# The weight sum is divided by the square root of the word count, so that padding does not hide an abusive passage.
# This pivot is added to the word count, so that one match in a short text does not outweigh many in a long one.
_LENGTH_PIVOT = 100
_SATURATION_DENSITY = 5.0
_MIN_WEIGHT = 0.5
_STEM_LENGTHS = range(4, 9)
_MIN_WORDS_PER_STEM = 3
# Additive smoothing: the number of pseudo-documents at the base rate added to each word or stem.
_WORD_DOUBT, _STEM_DOUBT = 3, 8
# Standard deviations of the Gaussian prior on the intercept and the slope.
_CURVE_SPREAD = np.array([2.0, 20.0])


def _normalize_character(match: re.Match) -> str:
    category = unicodedata.category(match[0])
    if category in ("Cf", "Mn"):
        return ""
    if category[0] in "LMN":
        return _TO_LATIN.get(match[0], match[0])
    return "." if category == "Po" else " "


def _deobfuscate(text: str) -> str:
    text = _NON_LATIN_PATTERN.sub(
        _normalize_character, unicodedata.normalize("NFKC", text)
    ).lower()
    return _SYMBOL_AS_LETTER.sub(lambda match: _SYMBOL_LETTERS[match[0]], text)


def _normalize_words(text: str) -> str:
    return b" ".join(text.encode().translate(_FOLD_ASCII).split()).decode()


def fold(text: str) -> str:
    """Normalize to lowercase, single-spaced words, mapping look-alikes to Latin and removing invisible characters."""
    return _normalize_words(_deobfuscate(text))


def _normalize_by_clause(text: str) -> str:
    """Normalize like ``fold``, but separate clauses with a newline instead of a space."""
    return "\n".join(
        filter(None, map(_normalize_words, _CLAUSE_END.split(_deobfuscate(text))))
    )


def _to_search_key(term: str) -> str:
    return f" {fold(term)}" + ("" if term.endswith("*") else " ")


def _normalize_examples(texts: pa.Array) -> pa.Array:
    """Return each normalized text with its ``family``, a word-trigram MinHash that near-duplicates tend to share."""

    def compute_minhash(text: str) -> int:
        words = text.encode().split()
        return (
            min(
                map(
                    xxhash.xxh64_intdigest,
                    [*map(b" ".join, zip(words, words[1:], words[2:])), text.encode()],
                )
            )
            >> 1
        )

    normalized = list(map(fold, texts.to_pylist()))
    return pa.StructArray.from_arrays(
        [normalized, list(map(compute_minhash, normalized))], ["text", "family"]
    )


def _learn_terms(examples: DataFrame) -> dict[str, float]:
    """Learn word and stem weights from how far the toxic rate of their documents exceeds the base rate."""
    word = F.col("term")
    count_aggs = (F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    distinct_words = F.explode(F.array_distinct(F.split("text", " "))).alias("term")
    words = examples.select(
        distinct_words, F.lit(1).alias("n"), F.col("toxic").alias("n_toxic")
    )
    words = materialize(
        words.filter(word != "").groupBy("term").agg(*count_aggs), "labelled-words"
    )
    n, n_toxic = words.agg(*count_aggs).first()
    if not n or n_toxic in (0, n):
        return {}

    prefixes = F.array(
        [
            F.when(F.length(word) >= length, F.left(word, F.lit(length)))
            for length in _STEM_LENGTHS
        ]
    )
    stems = (
        words.select(F.explode(F.array_compact(prefixes)).alias("term"), "n", "n_toxic")
        .groupBy("term")
        .agg(*count_aggs, F.count("*").alias("n_words"))
        .filter(F.col("n_words") >= _MIN_WORDS_PER_STEM)
        .select(
            F.concat(word, F.lit("*")).alias("term"),
            "n",
            "n_toxic",
            F.lit(_STEM_DOUBT).alias("doubt"),
        )
    )
    base_rate = n_toxic / n
    weight = (
        (F.col("n_toxic") - base_rate * F.col("n"))
        / (F.col("n") + F.col("doubt"))
        / (1 - base_rate)
    )
    term_weights = (
        words.withColumn("doubt", F.lit(_WORD_DOUBT))
        .union(stems)
        .select("term", F.round(weight, 4).alias("w"))
    )
    return dict(
        term_weights.filter(F.col("w") >= _MIN_WEIGHT).orderBy("term").collect()
    )


@dataclass(frozen=True)
class ToxicityLexicon:
    """Weighted words and phrases, exception phrases, and the logistic curve that maps match density to a score."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -5.0
    slope: float = 50.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(self.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if (search_key := _to_search_key(term)).strip():
                automaton.add_word(search_key, (len(search_key), weight))
        automaton.make_automaton()
        return automaton

    def measure(self, text: str) -> tuple[int, float]:
        """Return the match count and density. Among matches starting at the same word, only the highest weight counts.

        An exception phrase is ignored if it contains clause-ending punctuation in the text.
        """
        normalized, clauses = f" {fold(text)} ", None
        max_weights, excluded_offsets = {}, set()
        for end, (length, weight) in (
            self._automaton.iter(normalized) if len(self._automaton) else ()
        ):
            start = end + 1 - length
            if weight is None:
                clauses = clauses or f" {_normalize_by_clause(text)} "
                excluded_offsets.update(
                    () if "\n" in clauses[start + 1 : end] else range(start, end)
                )
            else:
                max_weights[start] = max(weight, max_weights.get(start, 0.0))
        match_weights = [
            weight
            for start, weight in max_weights.items()
            if start not in excluded_offsets
        ]
        return len(match_weights), sum(match_weights) / math.sqrt(
            normalized.count(" ") - 1 + _LENGTH_PIVOT
        )

    def _measured(self, docs: DataFrame, passthrough_col: str) -> DataFrame:
        def measure_batch(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                zip(*map(self.measure, texts.to_pylist())), ["n_matches", "density"]
            )

        metrics = apply_text_udf(
            docs.sparkSession, measure_batch, "n_matches long, density double"
        )
        return docs.select(passthrough_col, metrics.alias("measures")).select(
            passthrough_col, "measures.*"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``n_matches`` and ``density`` for each row, without a shuffle.

        The score depends only on the text. Texts without matches, including null and empty ones, get the lowest score.
        """
        score = 1 / (1 + F.exp(-self.intercept - self.slope * F.col("density")))
        metrics_df = self._measured(docs.select(document_id(), "text"), "doc_id")
        return metrics_df.select("doc_id", score.alias("score"), "n_matches", "density")

    def trained(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
    ) -> "ToxicityLexicon":
        """Return a copy extended with predictive terms learned from ``labels`` (``doc_id, toxic``) and recalibrated.

        At most ``max_examples`` labelled ids are used, which bounds the broadcast size and the number of terms.
        Duplicates and near-duplicates count approximately once. Null labels are ignored, an id with conflicting
        labels is treated as toxic, and the lexicon is unchanged if there are no labels.
        """
        valid_labels = labels.select(
            document_id(), (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
        ).dropna()
        unique_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        labelled_docs = docs.select(document_id(), "text").join(
            F.broadcast(unique_labels.limit(max_examples)), "doc_id"
        )
        normalized = apply_text_udf(
            docs.sparkSession, _normalize_examples, "text string, family long"
        ).alias("folded")
        examples = labelled_docs.select("toxic", normalized).groupBy(
            "toxic", "folded.family"
        )
        examples = materialize(
            examples.agg(F.min("folded.text").alias("text")), "labelled-texts"
        )
        return replace(
            self, weights=_learn_terms(examples) | dict(self.weights)
        )._calibrated(examples)

    def _calibrated(self, examples: DataFrame) -> "ToxicityLexicon":
        """Fit a logistic regression to a histogram of the densities, using the current coefficients as the prior."""
        density_bin = F.round(F.least("density", F.lit(_SATURATION_DENSITY)), 3)
        bins = (
            self._measured(examples, "toxic")
            .groupBy(density_bin, "toxic")
            .count()
            .collect()
        )
        densities, labels, counts = np.array(sorted(bins), np.float64).reshape(-1, 3).T
        features = np.stack([np.ones_like(densities), densities], 1)
        coefficients = prior = np.array([self.intercept, self.slope])
        for _ in range(500):
            # The Jaakkola-Jordan bound on the curvature guarantees that every iteration improves the objective.
            margin = np.abs(features @ coefficients) + 1e-9
            curvature = (
                features.T * (counts * np.tanh(margin / 2) / (2 * margin))
            ) @ features + np.diag(_CURVE_SPREAD**-2)
            coefficients = np.linalg.solve(
                curvature,
                features.T @ (counts * (labels - 0.5)) + prior / _CURVE_SPREAD**2,
            )
        return replace(
            self,
            intercept=float(coefficients[0]),
            slope=max(float(coefficients[1]), 0.0),
        )
