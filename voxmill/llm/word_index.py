"""Token ids and counts for a corpus. Common tokens are memory-mapped and rare tokens are stored in a Parquet table.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each text. Tokens are
identified by a 64-bit hash, so a few collisions are expected among ten billion distinct words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from voxmill.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    split_words,
    slice_texts_by_bytes,
    valid_utf8_text,
)
from voxmill.llm.parcels import IntMatrixCodec, materialize_large_rows
from voxmill.operators.rows import with_row_number
from voxmill.scratch import materialize
from voxmill.storage import escape_glob, map_arrays, write_arrays
from voxmill.tasks import Batches, extend_schema, map_batches

UNKNOWN_ID = -1
# Each common word takes 12 bytes, for up to 48 MB per worker.
MAX_COMMON_WORDS = 1 << 22

_END_TOKEN = b" "
_SLICE_BYTES = 4 << 20


def _hashes(tokens) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64).view(np.int64)


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded token hashes.

    Text ``i`` is ``hashes[codes[bounds[i]:bounds[i + 1]]]``. The last hash belongs to the end token.
    """

    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def tokenize(batches: Batches) -> Iterator[tuple[pa.RecordBatch, TokenizedBatch]]:
    """Split document batches into bounded-size slices and yield each slice with its tokens."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
            words = split_words(pc.ascii_lower(batch["text"][row_slice]))
            hashes = _hashes(
                [
                    *words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
                    _END_TOKEN,
                ]
            )
            codes = np.insert(
                words.codes.astype(np.int64), words.bounds[1:], len(hashes) - 1
            )
            yield batch[row_slice], TokenizedBatch(
                hashes, codes, words.bounds + np.arange(len(words.bounds))
            )


def count_tokens(docs_df: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with the ``hash`` and count ``n`` of each distinct token."""

    def count_partition(batches: Batches) -> Batches:
        for _, tokens in tokenize(batches):
            counts = np.bincount(tokens.codes)
            yield pa.record_batch(
                {"hash": tokens.hashes[counts > 0], "n": counts[counts > 0]}
            )

    partial_df = map_text_batches(
        docs_df.select(valid_utf8_text()), count_partition, "hash long, n long"
    )
    return materialize(
        partial_df.groupBy("hash").agg(F.sum("n").alias("n")), "token-counts"
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of the values. Runs in linear time when they span a small range."""
    shifted = values - values.min(initial=0)
    return np.argsort(
        shifted.astype(np.min_scalar_type(shifted.max(initial=0))), kind="stable"
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs, both in ascending order."""
    if len(values):
        order = stable_argsort(values)
        for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
            yield int(values[indices[0]]), indices


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is missing. ``keys`` must be sorted."""
    result = np.full(len(query_keys), default)
    order = np.argsort(query_keys)
    if len(keys):
        positions = np.searchsorted(keys[:-1], query_keys[order])
        result[order] = np.where(
            keys[positions] == query_keys[order], values[positions], default
        )
    return result


def write_small_table(
    df: DataFrame, location: str, to_arrays: Callable[[pa.Table], dict[str, np.ndarray]]
) -> None:
    """Convert a small DataFrame with ``to_arrays`` and write the result from a single task, even for empty input."""

    def write_partition(batches: Batches) -> Batches:
        write_arrays(location, to_arrays(pa.Table.from_batches(batches).drop_null()))
        return iter(())

    non_empty_df = df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    map_batches(non_empty_df.repartition(1), write_partition, "nothing int").collect()


@lru_cache(maxsize=4)
def small_table(location: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays written by ``write_small_table``. The result is cached per worker."""
    return map_arrays(location)


class EncodedBatch(NamedTuple):
    """Documents with their dictionary-encoded token ids.

    The text of row ``i`` of ``docs`` is ``ids[codes[bounds[i]:bounds[i + 1]]]``. The last id belongs to the end token.
    """

    docs: pa.RecordBatch
    ids: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def _unpack_slices(batches: Batches) -> Iterator[EncodedBatch]:
    """Deserialize packed slices and fill in their rare-word ids from the ``found`` column."""
    codec = IntMatrixCodec()
    for row in (row for batch in batches for row in batch.to_struct_array()):
        [ids], [codes] = codec.unpack(row["ids"].as_py()) + UNKNOWN_ID, codec.unpack(
            row["codes"].as_py()
        )
        if row["found"].is_valid:
            rare_indices, rare_ids = row["found"].values.flatten()
            ids[rare_indices.to_numpy()] = rare_ids.to_numpy()
        docs = pa.RecordBatch.from_struct_array(row["docs"].values)
        yield EncodedBatch(
            docs, ids, codes, sizes_to_offsets(docs["n_tokens"].to_numpy())
        )


@dataclass(frozen=True)
class WordIndex:
    """Maps tokens to ids ranked by descending count, so the count of every id fits in a run-length encoded table.

    That table has fewer than ``sqrt(2 * n_tokens)`` rows. Workers memory-map only that table and the ``n_common``
    most frequent words. The remaining words stay in a Parquet table that is joined to the text slices containing them.
    """

    location: str
    n_common: int
    n_distinct: int
    n_tokens: int
    end_id: int

    @classmethod
    def build(
        cls, counts_df: DataFrame, location: str, max_common: int = MAX_COMMON_WORDS
    ) -> "WordIndex":
        """Build an index from the output of ``count_tokens``. ``max_common`` affects where a word is stored, not its id."""
        [end_hash] = _hashes([_END_TOKEN]).tolist()
        agg_exprs = (
            F.count("*"),
            F.count_if(F.col("hash") < end_hash),
            F.count_if(F.col("hash") == end_hash),
        )
        runs = (
            counts_df.groupBy("n")
            .agg(*agg_exprs)
            .toArrow()
            .sort_by([("n", "descending")])
        )
        frequencies, n_words, n_before_end, n_end_tokens = (
            column.to_numpy() for column in runs.columns
        )
        first_ids = sizes_to_offsets(n_words)
        n_common_runs = np.searchsorted(first_ids, max_common, "right") - 1
        end_id = (first_ids[:-1] + n_before_end)[n_end_tokens > 0].max(
            initial=UNKNOWN_ID
        )
        index = cls(
            location,
            *map(
                int,
                (
                    first_ids[n_common_runs],
                    first_ids[-1],
                    frequencies @ n_words,
                    end_id,
                ),
            ),
        )

        def build_lookup_arrays(words: pa.Table) -> dict[str, np.ndarray]:
            words, ids = words.sort_by("hash"), np.empty(len(words), np.int32)
            ids[np.argsort(-words["n"].to_numpy(), kind="stable")] = np.arange(
                len(words)
            )
            count_arrays = {
                "first_ids": np.append(UNKNOWN_ID, first_ids),
                "counts": np.pad(frequencies, 1),
            }
            return {"hashes": words["hash"].to_numpy(), "ids": ids} | count_arrays

        is_rare = F.col("n") <= int(frequencies[n_common_runs:].max(initial=0))
        write_small_table(
            counts_df.filter(~is_rare), index._common_file, build_lookup_arrays
        )
        if index.n_common < index.n_distinct:
            rare_df = counts_df.filter(is_rare).select(
                "hash", (-F.col("n")).alias("rarity")
            )
            ranked_df = with_row_number(rare_df, [], ["rarity", "hash"], "rank")
            ranked_df.select(
                "hash", (F.col("rank") + (index.n_common - 1)).alias("id")
            ).write.parquet(index._rare_folder)
        return index

    @property
    def _common_file(self) -> str:
        return f"{self.location}/common.arrow"

    @property
    def _rare_folder(self) -> str:
        return f"{self.location}/rare"

    @property
    def unused_id(self) -> int:
        return self.n_distinct

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each id, or 0 for ``UNKNOWN_ID`` and ``unused_id``."""
        table = small_table(self._common_file)
        return table["counts"][np.searchsorted(table["first_ids"], ids, "right") - 1]

    def _common_ids(self, hashes: np.ndarray) -> np.ndarray:
        table = small_table(self._common_file)
        return lookup_sorted(table["hashes"], table["ids"], hashes, UNKNOWN_ID)

    def _encode_in_place(self, batches: Batches) -> Iterator[EncodedBatch]:
        for docs, tokens in tokenize(batches):
            yield EncodedBatch(
                docs, self._common_ids(tokens.hashes), tokens.codes, tokens.bounds
            )

    def _pack_slices(self, batches: Batches) -> Batches:
        """Serialize each slice to one row with its packed tokens and, in ``wanted``, its distinct unresolved words."""
        codec = IntMatrixCodec()

        def to_nested_array(batch: pa.RecordBatch) -> pa.ListArray:
            return pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())

        for docs, tokens in tokenize(batches):
            ids = self._common_ids(tokens.hashes)
            unresolved = np.flatnonzero(ids == UNKNOWN_ID)
            yield pa.record_batch(
                {
                    "ids": [codec.pack([ids - UNKNOWN_ID])],
                    "codes": [codec.pack([tokens.codes])],
                    "wanted": to_nested_array(
                        pa.record_batch(
                            {"place": unresolved, "hash": tokens.hashes[unresolved]}
                        )
                    ),
                    "docs": to_nested_array(
                        docs.append_column(
                            "n_tokens", np.diff(tokens.bounds)
                        ).drop_columns("text")
                    ),
                }
            )

    def map_encoded(
        self,
        docs_df: DataFrame,
        transform: Callable[[Iterator[EncodedBatch]], Batches],
        schema: StructType,
    ) -> DataFrame:
        """Encode the ``text`` column as token ids and apply ``transform`` to the slices. The input is scanned once.

        If the index has rare words, the packed slices are materialized eagerly and shuffled once to join their ids.
        """
        if self.n_common == self.n_distinct:
            return map_text_batches(
                docs_df,
                lambda batches: transform(self._encode_in_place(batches)),
                schema,
            )
        slice_schema = StructType.fromDDL(
            "ids binary, codes binary, wanted array<struct<place: long, hash: long>>"
        )
        slice_schema = slice_schema.add(
            "docs",
            ArrayType(extend_schema(docs_df.schema, "n_tokens long", without=["text"])),
        )
        slices_df = map_text_batches(
            docs_df, self._pack_slices, slice_schema
        ).withColumn("slice", F.monotonically_increasing_id())
        slices_df = materialize_large_rows(slices_df, "token-slices")
        rare_df = docs_df.sparkSession.read.schema("hash long, id long").parquet(
            escape_glob(self._rare_folder)
        )
        matched_df = slices_df.select("slice", F.inline("wanted")).join(rare_df, "hash")
        rare_ids_df = matched_df.groupBy("slice").agg(
            F.collect_list(F.struct("place", "id")).alias("found")
        )
        resolved_df = slices_df.drop("wanted").join(rare_ids_df, "slice", "left")
        return map_text_batches(
            resolved_df, lambda batches: transform(_unpack_slices(batches)), schema
        )
