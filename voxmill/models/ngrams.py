"""A word-level back-off n-gram model optimized for fast decoder lookups inside Spark tasks.

A Spark job hash-partitions the n-grams into bounded-size shards on shared storage. Tasks memory-map the shards,
so nothing is collected or broadcast, and lookup cost is roughly independent of model size.
"""

import json
import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.models.vocabulary import Vocabulary
from voxmill.scratch import new_scratch_location
from voxmill.storage import Storage, map_arrays, write_arrays
from voxmill.tasks import ship_package

SENTENCE_START = "<s>"
UNKNOWN_WORD = "<unk>"

_METADATA_FILE = "model.json"
# Each shard is a hash table stored as flat arrays: bucket offsets, text offsets, text bytes and the values.
_SHARD_ARRAY_NAMES = (
    "first_entries",
    "text_bounds",
    "texts",
    "log10_probs",
    "log10_backoffs",
)

# An n-gram's log10 probability and log10 back-off weight.
NgramEntry = tuple[float, float]


@dataclass(frozen=True)
class LanguageModelWeights:
    """Shallow fusion weights. Each word adds ``alpha * ln(probability) + beta`` to the score."""

    alpha: float = 0.5
    beta: float = 1.0


def _write_shard(location: str, entries: pa.Table) -> None:
    buckets = entries["code"].to_numpy() % (len(entries) + 1)
    order = np.argsort(buckets, kind="stable")
    texts = entries["ngram"].cast(pa.large_binary()).combine_chunks().take(order)
    _, offsets_buffer, data_buffer = texts.buffers()
    arrays = (
        np.searchsorted(buckets[order], np.arange(len(entries) + 2)).astype(np.int32),
        np.frombuffer(offsets_buffer, np.int64, len(texts) + 1),
        np.frombuffer(data_buffer, np.uint8),
        entries["log10_prob"].to_numpy()[order],
        entries["log10_backoff"].to_numpy()[order],
    )
    write_arrays(location, dict(zip(_SHARD_ARRAY_NAMES, arrays)))


@lru_cache(maxsize=2)
def _get_shard_loader(location: str) -> Callable[[int], tuple[memoryview, ...]]:
    """Return a function that loads a shard by id. Each shard is memory-mapped on first use and then cached."""
    return cache(
        lambda shard_id: tuple(
            map(memoryview, map_arrays(f"{location}/{shard_id}.arrow").values())
        )
    )


def _look_up(location: str, n_shards: int, ngram: str) -> NgramEntry | None:
    key = ngram.encode()
    hash_code, shard_id = divmod(zlib.crc32(key), n_shards)
    bucket_offsets, text_offsets, texts, log10_probs, log10_backoffs = (
        _get_shard_loader(location)(shard_id)
    )
    bucket = hash_code % len(text_offsets)
    for i in range(bucket_offsets[bucket], bucket_offsets[bucket + 1]):
        if texts[text_offsets[i] : text_offsets[i + 1]] == key:
            return log10_probs[i], log10_backoffs[i]
    return None


@dataclass(frozen=True)
class NgramModel:
    order: int
    lookup: Callable[[str], NgramEntry | None]

    @classmethod
    def from_table(
        cls,
        ngrams_df: DataFrame,
        location: str | None = None,
        shard_entries: int = 1 << 20,
    ) -> "NgramModel":
        """Build a model by writing the n-grams as shards to a new directory, by default under the scratch directory."""
        spark = ngrams_df.sparkSession
        storage = Storage(ngrams_df.sparkSession)
        has_unknown_expr = F.bool_or(F.col("ngram") == UNKNOWN_WORD)
        order, n_entries, has_unknown = ngrams_df.agg(
            F.max("n_words"), F.count("*"), has_unknown_expr
        ).first()
        if not has_unknown:
            raise ValueError(f"the n-gram model has no entry for {UNKNOWN_WORD}")
        location = (
            storage.qualify(location)
            if location
            else new_scratch_location(spark, "ngrams")
        )
        if storage.exists(location):
            raise FileExistsError(location)
        n_shards = math.ceil(n_entries / shard_entries)
        ngram_hash = F.crc32(F.col("ngram").cast("binary"))

        def write_group(key: tuple[pa.Scalar], entries: pa.Table) -> pa.Table:
            _write_shard(f"{location}/{key[0].as_py()}.arrow", entries.drop_null())
            return entries.select(["shard"])[:0]

        entries_df = ngrams_df.select(
            (ngram_hash % n_shards).alias("shard"),
            F.floor(ngram_hash / n_shards).alias("code"),
            "ngram",
            "log10_prob",
            F.zeroifnull("log10_backoff").alias("log10_backoff"),
        )
        ship_package(spark)
        all_shards_df = entries_df.unionByName(
            spark.range(n_shards, numPartitions=1).toDF("shard"), True
        )
        all_shards_df.groupBy("shard").applyInArrow(
            write_group, "shard bigint"
        ).collect()
        storage.write_bytes(
            f"{location}/{_METADATA_FILE}",
            json.dumps({"order": order, "n_shards": n_shards}).encode(),
        )
        return cls(order, partial(_look_up, location, n_shards))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "NgramModel":
        """Load a model written by ``from_table``."""
        metadata = json.loads(Storage(spark).read_bytes(f"{location}/{_METADATA_FILE}"))
        return cls(
            metadata["order"],
            partial(_look_up, Storage(spark).qualify(location), metadata["n_shards"]),
        )

    def log10_probability(self, history: tuple[str, ...], word: str) -> float:
        """Return the log10 probability of an in-vocabulary word, backing off to shorter histories as needed."""
        entry = self.lookup(" ".join((*history, word)))
        if entry:
            return entry[0]
        _, backoff = self.lookup(" ".join(history)) or (0.0, 0.0)
        return backoff + self.log10_probability(history[1:], word)


class NgramScorer:
    """Scores the words of a prefix incrementally. A context is the recent word history and the current partial word."""

    def __init__(
        self, model: NgramModel, weights: LanguageModelWeights, vocabulary: Vocabulary
    ):
        self._model = model
        self._weights = weights
        self._tokens = vocabulary.tokens
        self.separator = vocabulary.separator
        self.start = (self._recent((SENTENCE_START,)), "")
        self.advance = lru_cache(maxsize=1 << 17)(self._advance)
        self._cached_reward = lru_cache(maxsize=1 << 17)(self._reward)
        self._cached_lookup = lru_cache(maxsize=1 << 17)(model.lookup)

    def _recent(self, words: tuple[str, ...]) -> tuple[str, ...]:
        return words[max(len(words) - self._model.order + 1, 0) :]

    def _listed(self, word: str) -> str:
        return word if self._cached_lookup(word) else UNKNOWN_WORD

    def _reward(self, history: tuple[str, ...], word: str) -> float:
        return (
            self._weights.alpha
            * math.log(10)
            * self._model.log10_probability(history, word)
            + self._weights.beta
        )

    def _advance(
        self, context: tuple[tuple[str, ...], str], token_id: int
    ) -> tuple[tuple, float]:
        history, word = context
        if token_id == self.separator:
            return (
                self._recent((*history, self._listed(word))) if word else history,
                "",
            ), 0.0
        word += self._tokens[token_id]
        return (history, word), self._cached_reward(history, self._listed(word))
