"""Transcript language detection using naive Bayes over hashed words and character trigrams.

Training takes two aggregations. The model is a table of counts with at most ``NUM_HASH_BUCKETS`` rows per
language, regardless of corpus size, so inference needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.text import has_text
from voxmill.tasks import Batches, extend_schema, map_batches

NUM_HASH_BUCKETS = 1 << 16
MAX_LANGUAGES = 512
UNDETERMINED = "und"

PREDICTION_COLUMNS = ["language", "language_isreliable", "language_probability"]
# Pseudo-counts added to each language, distributed by the feature frequencies across all languages.
_SMOOTHING = 1000.0
# Each character appears in three trigrams and one word, so weights are scaled down to count it once.
_FEATURE_OVERLAP = 4.0


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"(?U)\S+"), 0)


def _buckets(words: Column) -> Column:
    """Return the hash buckets of each space-padded word and its character trigrams."""
    padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    whole_words = F.regexp_extract_all(padded, F.lit("(?=( [^ ]++ ))"))
    trigrams = F.regexp_extract_all(padded, F.lit("(?s)(?=(.[^ ].))."))
    return F.transform(
        F.concat(whole_words, trigrams),
        lambda feature: F.pmod(F.hash(feature), F.lit(NUM_HASH_BUCKETS)),
    )


def build_language_examples(clips: DataFrame) -> DataFrame:
    """Return the distinct, reliably tagged (transcript, language) pairs with a ``held_out`` flag.

    About 20% are held out. Splitting on a hash of the text prevents leakage between the training and holdout sets.
    """
    tagged = clips.filter(
        F.col("language_isreliable")
        & F.col("language").isNotNull()
        & has_text("transcript")
    )
    return (
        tagged.select("transcript", "language")
        .distinct()
        .withColumn("held_out", F.md5("transcript") < "3")
    )


def count_features(examples: DataFrame) -> DataFrame:
    """Count hashed features per language in the training set. Trigrams are extracted once per distinct word."""
    words = examples.filter(~F.col("held_out")).select(
        "language", F.explode(_words("transcript")).alias("word")
    )
    return (
        words.groupBy("language", "word")
        .count()
        .select(
            "language", F.explode(_buckets(F.array("word"))).alias("bucket"), "count"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class LanguageDetector:
    """Naive Bayes language classifier.

    A prediction is reliable if its probability is at least ``reliable_from``. An untrained detector tags every
    text as undetermined.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    weights: Broadcast
    reliable_from: float = 0.7

    @classmethod
    def from_counts(cls, feature_counts: DataFrame) -> "LanguageDetector":
        """Build a detector from the output of ``count_features``.

        The weight matrix is at most ``MAX_LANGUAGES`` by ``NUM_HASH_BUCKETS``.
        """
        per_language = feature_counts.groupBy("language").agg(
            F.collect_list(F.struct("bucket", "count")).alias("seen")
        )
        table = per_language.orderBy("language").limit(MAX_LANGUAGES + 1).toArrow()
        if len(table) > MAX_LANGUAGES:
            raise ValueError(
                f"a detector can tell at most {MAX_LANGUAGES} languages apart"
            )
        counts = np.zeros((len(table), NUM_HASH_BUCKETS))
        for row, bucket_counts in zip(counts, table["seen"]):
            row[bucket_counts.values.field("bucket").to_numpy()] = (
                bucket_counts.values.field("count").to_numpy()
            )
        totals = counts.sum(axis=1, keepdims=True)
        global_freq = counts.sum(axis=0) / max(totals.sum(), 1)
        lift = np.divide(
            counts + _SMOOTHING * global_freq,
            (totals + _SMOOTHING) * global_freq,
            out=np.ones_like(counts),
            where=global_freq > 0,
        )
        weights = feature_counts.sparkSession.sparkContext.broadcast(
            (np.log(lift) / _FEATURE_OVERLAP).astype(np.float32)
        )
        return cls(tuple(table["language"].to_pylist()), np.log(totals), weights)

    def _verdicts(self, buckets: pa.ListArray) -> list[pa.Array]:
        row_indices = pc.list_parent_indices(buckets).to_numpy()
        features = buckets.flatten().to_numpy()
        log_likelihoods = [
            np.bincount(row_indices, weights[features], len(buckets))
            for weights in self.weights.value
        ]
        scores = self.log_priors + np.array(log_likelihoods)
        # Round to float32 so that near-certain probabilities become exactly 1, as the quality filter requires.
        probability = (
            (1 / np.exp(scores - scores.max(axis=0)).sum(axis=0))
            .astype(np.float32)
            .astype(np.float64)
        )
        language = pa.array(self.languages, pa.string()).take(scores.argmax(axis=0))
        return [
            language,
            pa.array(probability >= self.reliable_from),
            pa.array(probability),
        ]

    def tag(self, df: DataFrame) -> DataFrame:
        """Set ``language``, ``language_isreliable`` and ``language_probability`` from each ``transcript``."""
        if not self.languages:
            undetermined = dict(
                zip(PREDICTION_COLUMNS, map(F.lit, (UNDETERMINED, False, 0.0)))
            )
            return df.drop(*PREDICTION_COLUMNS).withColumns(undetermined)
        features_df = df.drop(*PREDICTION_COLUMNS).withColumn(
            "_buckets", _buckets(_words("transcript"))
        )
        fields = (
            "language string, language_isreliable boolean, language_probability double"
        )
        schema = extend_schema(features_df.schema, fields, without=["_buckets"])

        def predict_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield pa.record_batch(
                    batch.columns[:-1] + self._verdicts(batch["_buckets"]),
                    names=schema.names,
                )

        return map_batches(features_df, predict_batches, schema)


def needs_language_tag(undetermined: bool = False) -> Column:
    """Return a predicate for clips with text whose language is null or, optionally, undetermined."""
    language = (
        F.nullif("language", F.lit(UNDETERMINED)) if undetermined else F.col("language")
    )
    return language.isNull() & has_text("transcript")


def tag_missing_languages(
    clips: DataFrame, detector: LanguageDetector, undetermined: bool = False
) -> DataFrame:
    """Return all clips, with a prediction and ``newly_tagged`` set on those matching ``needs_language_tag``."""
    is_untagged = needs_language_tag(undetermined)
    tagged = detector.tag(clips.filter(is_untagged)).withColumn(
        "newly_tagged", F.lit(True)
    )
    return (
        clips.filter(~is_untagged)
        .withColumn("newly_tagged", F.lit(False))
        .unionByName(tagged)
    )
