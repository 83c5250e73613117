"""Pack tokenized documents into training sequences, splitting only documents longer than one sequence.

Packing is global. The plan is computed from the length histogram, which has at most one row per possible length,
and each piece is assigned a position based on its rank among pieces of the same length.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voxmill.llm.batches import (
    WordCache,
    sizes_to_offsets,
    map_text_batches,
    concat_ranges,
    split_words,
    slice_texts_by_bytes,
    valid_utf8_text,
)
from voxmill.llm.bin_packing import best_fit_decreasing, reduce_by_dominance
from voxmill.llm.documents import wrap_in_struct, document_id
from voxmill.llm.tokenizer_files import read_tokenizer_file
from voxmill.operators.rows import with_row_number
from voxmill.scratch import materialize
from voxmill.tasks import Batches

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_ID_TYPE = np.dtype("<u4")
_MAX_TEXTS_PER_BATCH = 4096
_SLICE_BYTES = 4 << 20
_SLOT_INT_FIELDS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_SLOT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _SLOT_INT_FIELDS), ("dominant", pa.bool_())]
)


class _CachingEncoder:
    """Encodes text to token IDs, caching the result per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = WordCache(self._encode_each)
        probe = " One  two,\tthree.\r\n4\v5\f's "
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(texts)).flatten()
            for texts in ([probe], probe.split())
        )
        self._ignores_white_space = full_text_ids.equals(per_word_ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = (
            texts[start : start + _MAX_TEXTS_PER_BATCH].to_pylist()
            for start in range(0, len(texts), _MAX_TEXTS_PER_BATCH)
        )
        encoded_chunks = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return pa.array(
            [encoding.ids for chunk in encoded_chunks for encoding in chunk],
            pa.list_(pa.uint32()),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._ignores_white_space:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = split_words(texts)
        ids = self._word_ids(words.distinct).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: bytes) -> _CachingEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * _ID_TYPE.itemsize),
        pa.py_buffer(np.asarray(token_ids, _ID_TYPE)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )


def tokenize_pieces(
    docs_df: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split long texts into ``max_tokens`` pieces plus a remainder.

    Returns ``doc_id, piece, start, length, ids``, with ``ids`` encoded as little-endian uint32 values. A null or
    empty text yields one piece containing only the EOS token. Duplicate rows yield duplicate pieces.
    """
    definition = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)

    def tokenize(batches: Batches) -> Batches:
        encoder = _get_worker_encoder(definition)
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        docs_df.select(document_id(), valid_utf8_text()), tokenize, schema
    )


def _plan_slots(histogram: dict[int, int], capacity: int) -> Iterator[dict]:
    """Yield slots, each mapping a rank range of one length to an offset in a group of identically packed sequences.

    There are at most a few groups per length, each with fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    fixed_bins, remainder = reduce_by_dominance(histogram, capacity)
    next_rank = dict.fromkeys(histogram, 1)
    first_sequence = 0
    for index, bins in enumerate(fixed_bins + best_fit_decreasing(remainder, capacity)):
        offset = 0
        for length, per_sequence in bins.content:
            slot = (
                length,
                next_rank[length],
                per_sequence * bins.count,
                per_sequence,
                first_sequence,
                offset,
                index < len(fixed_bins),
            )
            yield dict(zip(_SLOT_SCHEMA.names, slot))
            next_rank[length] += per_sequence * bins.count
            offset += per_sequence * length
        first_sequence += bins.count


def pack_pieces(pieces_df: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack pieces (``doc_id, piece, length`` and any other columns), heuristically minimizing the sequence count.

    Adds ``sequence_id``, the ``offset`` within that sequence (pieces are contiguous), and ``dominant``, which is true
    if the sequence came from dominance reduction rather than best-fit decreasing. Pieces of equal length are assigned
    in ``doc_id``, ``piece`` order.
    """
    numbered_df = wrap_in_struct(
        pieces_df, F.monotonically_increasing_id().alias("number")
    )
    materialized_df = materialize(numbered_df, "pieces", "zstd")
    lengths_df = materialized_df.select(
        "row.length", "row.doc_id", "row.piece", "number"
    )
    is_valid = F.col("length").between(1, max_tokens)
    histogram = dict(
        lengths_df.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {max_tokens} tokens long"
        )

    slots_df = pieces_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_plan_slots(histogram, max_tokens)), _SLOT_SCHEMA)
    )
    ranked_df = with_row_number(
        lengths_df, ["length"], ["doc_id", "piece", "number"], "rank"
    )
    index_in_slot = F.col("rank") - F.col("first_rank")
    placement_cols = {
        "sequence_id": F.col("first_sequence")
        + F.call_function("div", index_in_slot, F.col("per_sequence")),
        "offset": F.col("first_offset")
        + index_in_slot % F.col("per_sequence") * F.col("length"),
        "dominant": F.col("dominant"),
    }
    matched_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        (index_in_slot >= 0) & (index_in_slot < F.col("n_pieces"))
    )
    placements_df = matched_df.withColumns(placement_cols).select(
        "number", *placement_cols
    )
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in pieces_df.columns
        if name not in placement_cols
    )
    return materialized_df.join(placements_df, "number").select(
        *passthrough_cols, *placement_cols
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = (
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
