"""Score texts with a word trigram model stored as Elias-Fano tries in memory-mapped shards.

For consecutive tokens ``u v w``, with the end token also used as padding before each text:

    P(w)       = (c(w) + 0.1) / (N + 0.1 * (V + 1))
    P(w | v)   = (c(v w) + a * P(w)) / (c(v) + a)             a = prior(c(v))
    P(w | u v) = (c(u v w) + b * P(w | v)) / (c(u v) + b)     b = prior(c(u) * c(v) / N)

The first token of a text uses only the bigram context. Trie paths are ordered ``v, w, u``. Each n-gram node stores
its smoothed log probability as a quantised delta from the back-off estimate. A bigram node also includes the
back-off penalty of the next token (Heafield, Koehn and Lavie, "Language model rest costs and space-efficient
storage"). A text's score is therefore a plain sum with one trie lookup per token, and each lookup reads only one
shard. Tokens are shuffled to the shards, so no task has to load the whole trie or the whole vocabulary.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voxmill.functions.aggregates import total
from voxmill.llm.batches import segment_sums, valid_utf8_text
from voxmill.llm.documents import document_id, document_key
from voxmill.llm.elias_fano import LevelNodes, Trie, build_tree_levels
from voxmill.llm.parcels import IntMatrixCodec, materialize_large_rows
from voxmill.llm.word_index import (
    MAX_COMMON_WORDS,
    UNKNOWN_ID,
    EncodedBatch,
    WordIndex,
    count_tokens,
    lookup_sorted,
    group_indices_by_value,
    small_table,
    stable_argsort,
    write_small_table,
)
from voxmill.scratch import releasing_shuffles, new_scratch_location
from voxmill.storage import Storage, map_arrays, write_arrays
from voxmill.tasks import Batches, map_batches

PSEUDOCOUNT = 0.1
# Trie values are rounded to multiples of this step, in log10 units.
QUANTIZATION_STEP = 1 / 64

_METADATA_FILE = "model.json"
_RECORDS_AT_ONCE = 1 << 19
_COPIES_AT_ONCE = 1 << 16
_PAIR_BASE = 1 << 32
_SUMMARY_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "n_tokens", "n_known"), pa.int64())
    | dict.fromkeys(("base_score", "back_off"), pa.float64())
)
_MESSAGE_SCHEMA = pa.schema({"shard": pa.int64(), "parcel": pa.binary()})
_AMOUNT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "content": pa.int64(),
        "summary": _SUMMARY_TYPE,
        "amount": pa.int64(),
    }
)
_REQUEST_SCHEMA = pa.schema(
    [
        ("address", pa.int64()),
        ("parcel", pa.binary()),
        ("keys", pa.binary()),
        *_AMOUNT_SCHEMA,
    ]
)


def prior_weight(context_count: np.ndarray) -> np.ndarray:
    """Return the weight of the lower-order model. It scales with the number of distinct successors (Heaps' law)."""
    return 5 * (1.0 + context_count) ** 0.75


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = (values.view(np.uint64) + 1) * 0x9E3779B97F4A7C15
    return ((mixed ^ (mixed >> 32)) * 0xD6E8FEB86659FD93 >> 16).view(np.int64)


def _encode_pair(middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Pack two frequent word ids into one integer key. They fit because frequent words have the smallest ids."""
    return middle * _PAIR_BASE + last


def _quantize(log10_values: np.ndarray) -> np.ndarray:
    return np.rint(log10_values / QUANTIZATION_STEP).astype(np.int64)


def _make_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch, filling omitted columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema,
    )


def _extract_trigrams(tokens: EncodedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's ``v, w, u`` codes, sorted so that duplicates are adjacent, and its original position."""
    ids = tokens.ids
    previous = np.roll(tokens.codes, 1)
    end_code = len(tokens.ids) - 1
    paths = np.stack(
        [
            previous,
            tokens.codes,
            np.where(previous == end_code, end_code, np.roll(previous, 1)),
        ]
    )
    ranks = np.argsort(np.argsort(ids))
    order = np.argsort(
        (ranks[paths[0]] * len(ids) + ranks[paths[1]]) * len(ids) + ranks[paths[2]]
    )
    return paths.take(order, 1), order


def _levels_to_records(levels: list[LevelNodes], counts: np.ndarray) -> np.ndarray:
    unigrams, bigrams, trigrams = levels
    parents = trigrams.parents
    return np.stack(
        [
            unigrams.labels[bigrams.parents][parents],
            bigrams.labels[parents],
            trigrams.labels,
            counts,
        ]
    )


def _aggregate_records(
    records: list[np.ndarray],
) -> tuple[list[LevelNodes], np.ndarray]:
    def concat_column(index: int) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0, np.int64), *(chunk[index] for chunk in records)]
        )

    levels = list(build_tree_levels(map(concat_column, range(3))))
    return levels, np.bincount(levels[-1].of_path, concat_column(3)).astype(np.int64)


def _deserialize_payloads(batches: Batches) -> Iterator[np.ndarray]:
    return map(
        IntMatrixCodec().unpack,
        (blob for batch in batches for blob in batch["parcel"].drop_null().to_pylist()),
    )


def _merge_trigram_counts(
    batches: Batches, *extra_records: np.ndarray
) -> tuple[list[LevelNodes], np.ndarray]:
    """Merge payloads and extra records into trie levels and counts. Memory scales with the distinct trigrams."""
    buffer = list(extra_records)
    remaining_capacity = 3 * _RECORDS_AT_ONCE
    for records in _deserialize_payloads(batches):
        buffer.append(records)
        remaining_capacity -= records.shape[1]
        if remaining_capacity < 0:
            buffer = [_levels_to_records(*_aggregate_records(buffer))]
            remaining_capacity = max(buffer[0].shape[1] // 2, _RECORDS_AT_ONCE)
    return _aggregate_records(buffer)


def _shuffle_messages(messages_df: DataFrame) -> DataFrame:
    """Rebalance and sort by ``address``. Any task can serve any address, so Spark may split skewed partitions."""
    return messages_df.hint("rebalance", "address").sortWithinPartitions("address")


def _sum_by_key(responses: list[np.ndarray]) -> np.ndarray:
    combined = np.hstack(responses)
    ids, content_keys, scores = combined.take(np.lexsort(combined[:2]), 1)
    group_starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (content_keys[1:] != content_keys[:-1]))
    )
    return np.stack(
        [
            ids[group_starts],
            content_keys[group_starts],
            np.add.reduceat(scores, group_starts),
        ]
    )


def _aggregate_responses(batches: Batches) -> Batches:
    """Pre-aggregate responses per document in a bounded buffer, and pass summary rows through."""

    def to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
        return _make_record_batch(
            _AMOUNT_SCHEMA, id=sums[0], content=sums[1], amount=sums[2]
        )

    codec, buffer, n_buffered = IntMatrixCodec(), [], 0
    for batch in batches:
        yield batch.select(_AMOUNT_SCHEMA.names).drop_null()
        for payload in batch["parcel"].drop_null().to_pylist():
            buffer.append(codec.unpack(payload))
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= 2 * _RECORDS_AT_ONCE:
                buffer = [_sum_by_key(buffer)]
                if buffer[0].shape[1] >= _RECORDS_AT_ONCE:
                    yield to_record_batch(buffer.pop())
                n_buffered = sum(sums.shape[1] for sums in buffer)
    if buffer:
        yield to_record_batch(_sum_by_key(buffer))


@dataclass(frozen=True)
class TrigramModel:
    """A handle to a model directory on shared storage, with the parameters that map n-grams to shards.

    A word is *frequent* if its count exceeds ``tokens_per_shard``. Only a pair of frequent words can exceed a shard's
    capacity, so these pairs get dedicated shards, and their trigrams are pre-aggregated in balanced groups. A pair
    that does exceed it is a hot key, called *crowded* here: its trigrams are salted by their first word across as
    many shards as it would fill, and its bigram node is replicated to each. Workers memory-map the counts of the hot
    pairs, of which there are fewer than shards.
    """

    location: str
    words: WordIndex
    tokens_per_shard: int
    n_shards: int
    n_frequent_shards: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        location: str | None = None,
        tokens_per_shard: int = 1 << 20,
        max_common_words: int = MAX_COMMON_WORDS,
    ) -> "TrigramModel":
        """Count all n-grams and write the model to a new directory, by default under the scratch directory.

        ``tokens_per_shard`` and ``max_common_words`` limit how much of the trie and the vocabulary a task holds in
        memory. They do not affect scores.
        """
        spark = docs.sparkSession
        storage = Storage(docs.sparkSession)
        location = (
            storage.qualify(location)
            if location
            else new_scratch_location(spark, "trigram-model")
        )
        if storage.exists(location):
            raise FileExistsError(location)
        with releasing_shuffles(spark):
            counts_df = count_tokens(docs)
            words = WordIndex.build(counts_df, f"{location}/words", max_common_words)
            n_frequent_tokens = counts_df.agg(
                total("n", F.col("n") > tokens_per_shard)
            ).first()[0]
            shard_counts = (
                n // tokens_per_shard + 1 for n in (words.n_tokens, n_frequent_tokens)
            )
            model = cls(location, words, tokens_per_shard, *shard_counts)
            model._write_shards(docs)
        storage.write_bytes(
            f"{location}/{_METADATA_FILE}", json.dumps(asdict(model)).encode()
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "TrigramModel":
        location = Storage(spark).qualify(location)
        metadata = json.loads(Storage(spark).read_bytes(f"{location}/{_METADATA_FILE}"))
        words = WordIndex(**metadata["words"] | {"location": f"{location}/words"})
        return cls(**metadata | {"location": location, "words": words})

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + PSEUDOCOUNT) / (
            self.words.n_tokens + PSEUDOCOUNT * (self.words.n_distinct + 1)
        )

    def _shard_file(self, shard: int) -> str:
        return f"{self.location}/trie/{shard // 1000}/{shard}.arrow"

    @property
    def _crowded_file(self) -> str:
        return f"{self.location}/crowded-pairs.arrow"

    def _crowded_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Return the count of each frequent pair that is a hot key, and 0 for the others."""
        hot_pairs = small_table(self._crowded_file)
        return lookup_sorted(hot_pairs["pair"], hot_pairs["n"], pairs, 0)

    def _frequent_shard(
        self, pairs: np.ndarray, salts: np.ndarray | int = 0
    ) -> np.ndarray:
        return self.n_shards + (_mix_hashes(pairs) + salts) % self.n_frequent_shards

    def _place_frequent(self, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
        n_salts = self._crowded_counts(pairs) // self.tokens_per_shard + 1
        return self._frequent_shard(pairs, _mix_hashes(first) % n_salts)

    def _group_frequent(self, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
        return -self._frequent_shard(pairs, _mix_hashes(first))

    def _shards(
        self,
        ids: np.ndarray,
        counts: np.ndarray,
        paths: np.ndarray,
        route_frequent: Callable,
    ) -> np.ndarray:
        """Assign each code path to a shard. A rare word's pairs share one shard; a common word's span many."""
        (middle, last, first), fanout, hashes = (
            paths,
            16 * counts // self.tokens_per_shard + 1,
            _mix_hashes(ids),
        )
        shards = (hashes[middle] + hashes[last] % fanout[middle]) % self.n_shards
        is_frequent = counts > self.tokens_per_shard
        indices = np.flatnonzero(is_frequent[middle] & is_frequent[last])
        shards[indices] = route_frequent(
            _encode_pair(ids[middle[indices]], ids[last[indices]]), ids[first[indices]]
        )
        return shards

    def _send_counts(self, records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
        codec = IntMatrixCodec()
        indices_by_shard = dict(group_indices_by_value(shards))
        payloads = [
            codec.pack(records.take(indices, 1))
            for indices in indices_by_shard.values()
        ]
        return _make_record_batch(
            _MESSAGE_SCHEMA, shard=list(indices_by_shard), parcel=payloads
        )

    def _count_trigrams(self, encoded_batches: Iterator[EncodedBatch]) -> Batches:
        """Count each batch's distinct trigrams. Negative shard ids denote pre-aggregation groups for frequent pairs."""
        for tokens in encoded_batches:
            (paths, _), ids = _extract_trigrams(tokens), tokens.ids
            group_starts = np.flatnonzero(
                np.append(True, (paths[:, 1:] != paths[:, :-1]).any(0))
            )
            paths = paths.take(group_starts, 1)
            records = np.vstack(
                [ids[paths], np.diff(group_starts, append=len(tokens.codes))]
            )
            yield self._send_counts(
                records,
                self._shards(ids, self.words.counts(ids), paths, self._group_frequent),
            )

    def _count_pairs(self, batches: Batches) -> Batches:
        """Count the frequent pairs in each group, emitting them as trigram records with the first word set to 0."""
        for records in _deserialize_payloads(batches):
            records[2] = 0
            records = _levels_to_records(*_aggregate_records([records]))
            yield self._send_counts(
                records, self._frequent_shard(_encode_pair(*records[:2]))
            )

    def _crowded_nodes(self, shard: int) -> np.ndarray:
        """Return zero-count placeholder records that give a shard a node for each hot pair salted into it."""
        hot_pairs = small_table(self._crowded_file)
        salts = (
            shard - self._frequent_shard(hot_pairs["pair"])
        ) % self.n_frequent_shards
        middle, last = np.divmod(
            hot_pairs["pair"][salts <= hot_pairs["n"] // self.tokens_per_shard],
            _PAIR_BASE,
        )
        return np.stack(
            [
                middle,
                last,
                np.full_like(last, self.words.unused_id),
                np.zeros_like(last),
            ]
        )

    def _smooth(
        self, shard: int, levels: list[LevelNodes], counts: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the smoothed, quantised node values for each level of a shard's trie."""
        (unigrams, bigrams, trigrams), end_id, n_tokens = (
            levels,
            self.words.end_id,
            max(self.words.n_tokens, 1),
        )
        n_middle = self.words.counts(unigrams.labels)[bigrams.parents] * 1.0
        n_last = self.words.counts(bigrams.labels)
        n_pair = np.bincount(trigrams.parents, counts)
        weight = prior_weight(n_middle)
        if shard >= self.n_shards:
            n_pair = np.maximum(
                n_pair,
                self._crowded_counts(
                    _encode_pair(unigrams.labels[bigrams.parents], bigrams.labels)
                ),
            )
        n_prior = weight * self._unigram(n_last)
        next_back_off = np.log10(
            1 + n_pair / prior_weight(n_middle * n_last / n_tokens)
        ) * (bigrams.labels != end_id)
        bigram_values = _quantize(np.log10(1 + n_pair / n_prior) - next_back_off)

        p_bigram = (n_pair + n_prior) / (n_middle + weight)
        parents = trigrams.parents
        n_prior = (
            prior_weight(
                self.words.counts(trigrams.labels) * n_middle[parents] / n_tokens
            )
            * p_bigram[parents]
        )
        has_trigram_context = (unigrams.labels != end_id)[bigrams.parents][parents]
        trigram_values = _quantize(np.log10(1 + counts / n_prior) * has_trigram_context)
        return [np.zeros_like(unigrams.labels), bigram_values, trigram_values]

    def _deal_frequent(self, batches: Batches) -> Batches:
        for records in _deserialize_payloads(batches):
            yield self._send_counts(
                records, self._place_frequent(_encode_pair(*records[:2]), records[2])
            )

    def _write_shards(self, docs: DataFrame) -> None:
        schema = from_arrow_schema(_MESSAGE_SCHEMA)

        def write_or_merge(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard = key[0].as_py()
            levels, counts = _merge_trigram_counts(
                batches,
                *([self._crowded_nodes(shard)] if shard >= self.n_shards else []),
            )
            if shard >= 0:
                write_arrays(
                    self._shard_file(shard),
                    Trie.encode(zip(levels, self._smooth(shard, levels, counts))),
                )
            else:
                yield _make_record_batch(
                    _MESSAGE_SCHEMA,
                    shard=[shard],
                    parcel=[IntMatrixCodec().pack(_levels_to_records(levels, counts))],
                )

        def find_hot_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            middle, last, _, counts = _levels_to_records(
                *_merge_trigram_counts(batches)
            )
            yield pa.record_batch(
                {"pair": _encode_pair(middle, last), "n": counts}
            ).filter(counts > self.tokens_per_shard)

        def reduce_by_shard(
            messages_df: DataFrame, first: int, n_shards: int
        ) -> DataFrame:
            # Write empty shards too, so that a missing file always indicates a corrupt model.
            all_shards_df = docs.sparkSession.range(first, first + n_shards).toDF(
                "shard"
            )
            grouped = messages_df.unionByName(
                all_shards_df, allowMissingColumns=True
            ).groupBy("shard")
            return grouped.applyInArrow(write_or_merge, schema)

        def sort_by_pair(hot_pairs: pa.Table) -> dict[str, np.ndarray]:
            return {
                name: column.to_numpy()
                for name, column in zip(
                    hot_pairs.column_names, hot_pairs.sort_by("pair")
                )
            }

        counts_df = self.words.map_encoded(
            docs.select(valid_utf8_text()), self._count_trigrams, schema
        )
        frequent_df = materialize_large_rows(
            reduce_by_shard(counts_df, 0, self.n_shards), "frequent-trigrams"
        )
        grouped_pairs = map_batches(frequent_df, self._count_pairs, schema).groupBy(
            "shard"
        )
        write_small_table(
            grouped_pairs.applyInArrow(find_hot_pairs, "pair long, n long"),
            self._crowded_file,
            sort_by_pair,
        )
        reduce_by_shard(
            map_batches(frequent_df, self._deal_frequent, schema),
            self.n_shards,
            self.n_frequent_shards,
        ).collect()

    def _summaries(
        self, docs: pa.RecordBatch, tokens: EncodedBatch, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one summary row per document with the statistics that depend only on unigram counts."""
        token_stats = (
            (counts > 0) * 1,
            np.log10(self._unigram(counts)),
            -np.log10(1 + counts / prior_weight(counts)),
        )
        sums = (
            segment_sums(values[tokens.codes], tokens.bounds) for values in token_stats
        )
        summary = pa.StructArray.from_arrays(
            [docs["doc_id"], np.diff(tokens.bounds), *sums], fields=_SUMMARY_TYPE
        )
        key_columns = {"id": docs["id"], "content": docs["content"]}
        ones = np.ones(len(docs), np.int64)
        return _make_record_batch(
            _REQUEST_SCHEMA,
            address=docs["content"],
            **key_columns,
            summary=summary,
            amount=ones,
        )

    def _ask(
        self, shards_per_volume: int, encoded_batches: Iterator[EncodedBatch]
    ) -> Batches:
        """Yield summary rows and one lookup request per batch and volume.

        A request lists trie paths, each with its shard and the index of its document in ``keys``.
        """
        codec = IntMatrixCodec()
        for tokens in encoded_batches:
            docs = tokens.docs
            ids = tokens.ids
            counts = self.words.counts(tokens.ids)
            yield self._summaries(docs, tokens, counts)

            paths, positions = _extract_trigrams(tokens)
            shards = self._shards(ids, counts, paths, self._place_frequent)
            candidates = np.flatnonzero((counts > 0)[paths[:2]].all(0))
            candidates = candidates[stable_argsort(shards[candidates])]
            doc_indices = np.repeat(np.arange(len(docs)), np.diff(tokens.bounds))[
                positions
            ]
            keys = np.stack([docs["id"], docs["content"]])
            columns = {"address": [], "parcel": [], "keys": []}
            # Offset the ids before serialising, so that an unknown first word is also a small integer.
            paths = (ids - UNKNOWN_ID)[paths]
            for volume, indices in group_indices_by_value(
                shards[candidates] // shards_per_volume
            ):
                selected = candidates[indices]
                has_request = (
                    np.bincount(doc_indices[selected], minlength=len(docs)) > 0
                )
                key_indices = (np.cumsum(has_request) - 1)[doc_indices[selected]]
                columns["address"].append(volume)
                columns["parcel"].append(
                    codec.pack(
                        np.vstack(
                            [paths.take(selected, 1), shards[selected], key_indices]
                        )
                    )
                )
                columns["keys"].append(codec.pack(keys[:, has_request]))
            yield _make_record_batch(_REQUEST_SCHEMA, **columns)

    def _look_up(
        self,
        load_trie: Callable[[int], Trie],
        requests: np.ndarray,
        keys: np.ndarray,
        n_buckets: int,
    ) -> pa.RecordBatch:
        """Look up the requested paths and sum their quantised scores per document, with one payload per bucket."""
        paths, (shards, key_indices), scores = (
            requests[:3],
            requests[3:],
            np.zeros(requests.shape[1]),
        )
        paths += UNKNOWN_ID
        paths[2, paths[2] == UNKNOWN_ID] = self.words.unused_id
        for shard, indices in group_indices_by_value(shards):
            scores[indices] = load_trie(shard).path_sums(paths.take(indices, 1))
        sums = np.vstack([keys, np.bincount(key_indices, scores).astype(np.int64)])
        codec = IntMatrixCodec()
        buckets = dict(group_indices_by_value(keys[1] % n_buckets))
        return _make_record_batch(
            _REQUEST_SCHEMA,
            address=list(buckets),
            parcel=[codec.pack(sums[:, idx]) for idx in buckets.values()],
        )

    def _answer(
        self, shards_per_volume: int, n_buckets: int, batches: Batches
    ) -> Batches:
        """Process lookup requests in bounded chunks, and pass summary rows through."""
        # Requests are sorted by volume, so caching one volume's shards ensures that no shard is opened twice.
        load_trie = lru_cache(shards_per_volume)(
            lambda shard: Trie(map_arrays(self._shard_file(shard)))
        )
        codec = IntMatrixCodec()
        requests = []
        keys = []
        n_requests = 0
        n_keys = 0
        for batch in batches:
            yield batch.filter(batch["summary"].is_valid())
            for row in np.flatnonzero(batch["parcel"].is_valid()):
                requests.append(codec.unpack(batch["parcel"][row].as_py()))
                keys.append(codec.unpack(batch["keys"][row].as_py()))
                requests[-1][-1] += n_keys
                n_requests = n_requests + requests[-1].shape[1]
                n_keys = n_keys + keys[-1].shape[1]
                if n_requests >= _RECORDS_AT_ONCE:
                    yield self._look_up(
                        load_trie, np.hstack(requests), np.hstack(keys), n_buckets
                    )
                    requests, keys, n_requests, n_keys = [], [], 0, 0
        if requests:
            yield self._look_up(
                load_trie, np.hstack(requests), np.hstack(keys), n_buckets
            )

    def score(self, docs: DataFrame, shards_per_volume: int = 32) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known``, the unigram ``base_score`` and the trigram ``score`` for each row.

        Scores are log10 probabilities of the whole text, including the end token. The quantisation error in ``score``
        is at most one ``QUANTIZATION_STEP`` per token. A null or empty text is scored as just the end token. A model
        trained on no texts scores everything as 0.

        Each task serves a *volume* of consecutive shards and returns one partial sum per requesting document. For a
        large model this approaches one sum per token, so the sums are also shuffled as packed payloads and are only
        expanded into rows after pre-aggregation.
        """
        keyed_df = docs.select(document_id(), valid_utf8_text(), document_key()).select(
            "doc_id", "text", "key.*"
        )
        requests_df = self.words.map_encoded(
            keyed_df,
            partial(self._ask, shards_per_volume),
            from_arrow_schema(_REQUEST_SCHEMA),
        )
        n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        handle_requests = partial(self._answer, shards_per_volume, n_buckets)
        responses_df = map_batches(
            _shuffle_messages(requests_df),
            handle_requests,
            from_arrow_schema(_REQUEST_SCHEMA),
        )
        amounts_df = map_batches(
            _shuffle_messages(responses_df),
            _aggregate_responses,
            from_arrow_schema(_AMOUNT_SCHEMA),
        )

        # Summary amounts add up to the number of duplicate rows per key. Each duplicate sent identical requests.
        is_summary = F.col("summary").isNotNull()
        n_rows = F.col("n_rows")
        totals = total("amount", is_summary).alias("n_rows"), total(
            "amount", ~is_summary
        ).alias("quanta")
        summed_df = amounts_df.groupBy("id", "content", "summary").agg(
            F.sum("amount").alias("amount")
        )
        scored_df = summed_df.groupBy("id", "content").agg(
            F.max("summary").alias("summary"), *totals
        )
        score = (
            F.col("summary.base_score")
            + F.col("summary.back_off")
            + F.col("quanta") / n_rows * QUANTIZATION_STEP
        )
        chunks_df = scored_df.withColumn(
            "first", F.explode(F.sequence(F.lit(1), n_rows, F.lit(_COPIES_AT_ONCE)))
        )
        copy_indices = F.sequence(
            "first", F.least(F.col("first") + _COPIES_AT_ONCE - 1, n_rows)
        )
        exploded_df = chunks_df.withColumn("copy", F.explode(copy_indices))
        return exploded_df.select("summary.*", score.alias("score")).drop("back_off")
