"""SimHash near-duplicate detection using a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` have equal bytes in at least ``8 - d`` positions. The index maps
each (position, byte) to a posting list of fingerprints. Pairs that co-occur in enough posting lists become
candidates, and their Hamming distance is then verified.

With a single corpus-wide index, every posting list would hold 1/256 of the corpus. The index is therefore sharded by
bytes that a linked pair must share: by the pigeonhole principle, two of ``d + 2`` groups of positions match exactly.
Those bytes are included in the match count, and the posting lists cover the other positions. A shard that is
oversized because of a large near-duplicate cluster is split recursively in the same way: one of ``d + 1`` groups of
its remaining bits matches exactly. Fingerprints are deduplicated before indexing.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.aggregates import nulls_last_sort_key
from voxmill.llm.batches import slice_by_budget, apply_text_udf, concat_ranges
from voxmill.llm.bloom import join_decisions
from voxmill.llm.components import connected_components
from voxmill.llm.documents import document_id, document_key
from voxmill.llm.salting import salted_join
from voxmill.scratch import materialize
from voxmill.tasks import Batches, map_batches

_POSITIONS = 8
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20


def _bitmask(bits) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << 63) if bit == 63 else 1 << int(bit) for bit in bits)


def _min_id_row() -> Column:
    """Return an aggregate that selects the ``first`` struct with the smallest id in each group."""
    return F.min_by("first", nulls_last_sort_key("first.doc_id", "first.key")).alias(
        "first"
    )


@dataclass(frozen=True)
class SimHash:
    """Fingerprints texts and links fingerprints within Hamming distance ``max_distance``.

    Shards are split until none exceeds ``max_shard`` fingerprints, which bounds the work per task without losing links.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_shard: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 3:
            raise ValueError(
                "shingles need at least one word, and the distance must be 0 to 3 bits"
            )
        if self.max_shard < 2**self.max_distance:
            raise ValueError(
                "a shard must have room for fingerprints that all link to each other"
            )

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes, including duplicates.

        Text is split on ASCII whitespace and only A to Z are lowercased. A text with too few words forms a single
        shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(self.seed))
        bit_votes = np.zeros(64, np.int64)
        while chunk := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(0, dtype=np.uint16).astype(np.int64) - len(bits)
        return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.fingerprint, texts.cast(pa.binary()).to_pylist()), pa.int64()
        )

    @property
    def _shard_masks(self) -> np.ndarray:
        groups = np.array_split(
            np.arange(64).reshape(_POSITIONS, 8), self.max_distance + 2
        )
        return np.array(
            [
                _bitmask(np.concatenate(pair).ravel())
                for pair in combinations(groups, 2)
            ],
            np.int64,
        )

    def _link_within(self, shards: pa.RecordBatch) -> pa.RecordBatch:
        values = shards["members"].flatten().to_numpy()
        shard_idx = np.repeat(
            np.arange(len(shards)), pc.list_value_length(shards["members"])
        )
        mask = shards["mask"].to_numpy()[shard_idx]
        # Index enough positions that every linked pair co-occurs in at least one posting list.
        is_shared = mask.view(np.uint8).reshape(-1, _POSITIONS) == 255
        is_indexed = ~is_shared | (
            is_shared.cumsum(1) >= _POSITIONS - self.max_distance
        )

        member_idx, position = np.nonzero(is_indexed)
        posting_keys = (
            shard_idx[member_idx] * _POSITIONS + position
        ) * 256 + values.view(np.uint8)[member_idx * _POSITIONS + position]
        order = np.argsort(posting_keys, kind="stable")
        posting_keys = posting_keys[order]
        member_idx = member_idx[order]

        next_idx = np.arange(1, len(posting_keys) + 1)
        n_pairs = np.searchsorted(posting_keys, posting_keys, "right") - next_idx
        pair_keys = (
            np.repeat(member_idx, n_pairs) * len(values)
            + member_idx[concat_ranges(next_idx, n_pairs)]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        n_shared = match_counts + (~is_indexed).sum(1)[pairs // len(values)]
        left, right = np.divmod(
            pairs[n_shared >= _POSITIONS - self.max_distance], len(values)
        )

        diff_bits = values[left] ^ values[right]
        masks = self._shard_masks
        # A pair can occur in several shards. Emit it only from the first one, or from that shard's sub-shards.
        is_first = (
            masks[((diff_bits[:, None] & masks) == 0).argmax(1)] & ~mask[left] == 0
        )
        is_link = is_first & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= self.max_distance
        )
        return pa.record_batch(
            {"left": values[left[is_link]], "right": values[right[is_link]]}
        )

    def _link_shards(self, batches: Batches) -> Batches:
        for shards in batches:
            sizes = pc.list_value_length(shards["members"]).to_numpy().astype(np.int64)
            yield from (
                self._link_within(shards[chunk])
                for chunk in slice_by_budget(sizes**2, _PAIRS_PER_BATCH)
            )

    def _finer_masks(self, mask: int) -> np.ndarray:
        unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
        return np.array(
            [
                mask | _bitmask(group)
                for group in np.array_split(unmasked_bits, self.max_distance + 1)
            ]
        )

    def _link_placed(self, assignments: DataFrame) -> list[DataFrame]:
        """Find links within the shards defined by each ``fingerprint`` and ``mask``, one DataFrame per split level."""
        assignments = assignments.withColumn(
            "shard", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = materialize(
            assignments.groupBy("mask", "shard").count().filter(F.col("count") > 1),
            "shard-sizes",
        )
        is_oversized = F.col("count") > self.max_shard

        def get_members(shard_keys: DataFrame) -> DataFrame:
            return assignments.join(shard_keys, ["mask", "shard"], "left_semi")

        sorted_members = F.sort_array(F.collect_list("fingerprint")).alias("members")
        shards = (
            get_members(sizes.filter(~is_oversized))
            .groupBy("mask", "shard")
            .agg(sorted_members)
        )
        links = map_batches(shards, self._link_shards, "left long, right long")
        # Safe to collect: the number of possible masks depends only on max_distance.
        masks = [
            row.mask
            for row in sizes.filter(is_oversized).select("mask").distinct().collect()
        ]
        if not masks:
            return [links]
        finer_masks = F.map_from_arrays(
            F.lit(np.array(masks)),
            F.array([F.lit(self._finer_masks(mask)) for mask in masks]),
        )
        subshards = get_members(sizes.filter(is_oversized)).select(
            "fingerprint", F.explode(finer_masks[F.col("mask")]).alias("mask")
        )
        return [
            links,
            *self._link_placed(materialize(subshards.distinct(), "split-shards")),
        ]

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return each linked pair once, as ``left < right``, from a materialized table of distinct ``fingerprint`` values."""
        assignments = fingerprints.select(
            "fingerprint", F.explode(F.lit(self._shard_masks)).alias("mask")
        )
        links_by_level = self._link_placed(assignments)
        return (
            reduce(DataFrame.union, links_by_level).distinct()
            if len(links_by_level) > 1
            else links_by_level[0]
        )

    def _shared_components(self, distinct_df: DataFrame) -> DataFrame:
        """Return ``n_rows`` and the component's first row and size for each duplicated or linked fingerprint."""
        leaves = connected_components(self.links(distinct_df)).toDF(
            "fingerprint", "root"
        )
        linked_df = leaves.union(
            leaves.select(F.col("root").alias("fingerprint"), "root").distinct()
        )
        with_roots = distinct_df.join(linked_df, "fingerprint", "left").filter(
            F.col("root").isNotNull() | (F.col("n_rows") > 1)
        )
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
        )

        size_aggs = F.sum("n_rows").alias("component_size"), F.count("*").alias(
            "n_fingerprints"
        )
        components = materialize(
            with_roots.groupBy("root").agg(_min_id_row(), *size_aggs), "components"
        )
        members = salted_join(
            with_roots.drop("first"), components, "root", "n_fingerprints"
        )
        return materialize(members.drop("root"), "members")

    def _group(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, key, fingerprint`` for each row, with its component's ``first`` row and size."""
        fingerprint = apply_text_udf(
            docs.sparkSession, self._fingerprints, "long"
        ).alias("fingerprint")
        rows = materialize(
            docs.select(document_id(), document_key(), fingerprint), "fingerprints"
        )
        row_id = F.struct("doc_id", "key")
        by_fingerprint = rows.withColumn("first", row_id).groupBy("fingerprint")
        distinct_df = materialize(
            by_fingerprint.agg(_min_id_row(), F.count("*").alias("n_rows")),
            "distinct-fingerprints",
        )

        singleton_defaults = {
            "first": F.coalesce("first", row_id),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
        return salted_join(
            rows, self._shared_components(distinct_df), "fingerprint", "n_rows", "left"
        ).withColumns(singleton_defaults)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, hexadecimal ``fingerprint``, ``component_id`` and ``component_size`` for each row.

        ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all of its ids are null.
        Null and empty texts have fingerprint zero, which is linked like any other fingerprint.
        """
        return self._group(docs).select(
            "doc_id",
            F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            F.col("first.doc_id").alias("component_id"),
            "component_size",
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each component, preserving all columns."""
        duplicates = self._group(docs).filter(F.col("component_size") > 1)
        decisions = duplicates.select(
            "key", (F.col("key") == F.col("first.key")).alias("stays")
        ).distinct()
        candidate_df, passthrough_df = join_decisions(
            docs, materialize(decisions, "near-duplicates")
        )
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        return passthrough_df.union(
            candidate_df.filter(F.coalesce("stays", F.lit(True)))
            .groupBy("key")
            .agg(canonical_row)
            .select("row.*")
        )
