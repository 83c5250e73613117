import os
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import queries
from voxmill.llm.batches import WordCache
from voxmill.llm.bin_packing import best_fit_decreasing, reduce_by_dominance
from voxmill.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, max_tokens, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            piece_tokens = ids[start : start + max_tokens]
            yield doc_id, piece, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def collect_sequences(packed_rows, max_tokens):
    ordered = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        sequence_id: list(rows)
        for sequence_id, rows in groupby(ordered, lambda row: row.sequence_id)
    }
    for rows in sequences.values():
        ends = [row.offset + row.length for row in rows]
        assert [row.offset for row in rows] == [0, *ends[:-1]] and ends[
            -1
        ] <= max_tokens
    return sequences


def test_query_packs_all_tokens_with_little_padding(spark, tables):
    packed_rows = queries.packed_pieces(spark, tables).collect()
    expected = expected_pieces(
        ((doc["doc_id"], doc["text"]) for doc in read_parquet_rows(tables)),
        2048,
        get_tokenizer_path(),
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert (
        len(collect_sequences(packed_rows, 2048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2048 + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_edge_case_rows_match_reference_tokenizer(spark, as_if_large, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 60_000)),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, "ΟΔΟΣ İt's <|endoftext|>x ́y"),
    ]
    pieces_df = tokenize_pieces(
        create_documents_df(spark, rows, clashing=True),
        64,
        tokenizer_path=get_tokenizer_path(name),
    )
    packed_df = pack_pieces(pieces_df, 64)
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        expected_pieces(rows, 64, get_tokenizer_path(name))
    )
    expected_sequences = {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in collect_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 11), (2, 0, 10)], "doc_id long, piece int, length long"
            ),
            10,
        )


def expand_bins(groups):
    return [
        [size for size, n in group.content for _ in range(n)]
        for group in groups
        for _ in range(group.count)
    ]


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    placements = [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(remaining)))
        for remaining in placements
        if min(remaining) >= 0
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remainder = reduce_by_dominance(Counter(sizes), 30)
    bins = expand_bins(fixed)
    assert sum(map(Counter, bins), remainder) == Counter(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert len(bins) + fewest_bins(tuple(remainder.elements()), 30) == fewest_bins(
        tuple(sizes), 30
    )


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed, remainder = reduce_by_dominance(
        {100: 10**12, 70: 5, 30: 5, 50: 1, 26: 1, 24: 1, 18: 9}, 100
    )
    contents = {group.content: group.count for group in fixed}
    assert contents == {
        ((100, 1),): 10**12,
        ((70, 1), (30, 1)): 5,
        ((50, 1), (26, 1), (24, 1)): 1,
    }
    assert remainder == {18: 9}


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(Counter(sizes), 30)))
    ) == sorted(loads)


def test_word_cache_stays_correct_after_eviction():
    word_cache = WordCache(pc.utf8_upper, max_bytes=2000)
    for seed in range(20):
        words = pa.array(
            sorted(set(generate_text(seed, 5 * seed).split())), pa.string()
        )
        assert word_cache(words).equals(pc.utf8_upper(words))
