import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import queries
from voxmill.llm.decontamination import BenchmarkIndex, _TokenizedTexts


def tokenize_words(text) -> tuple:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_matches(rows, items, size=10) -> list[tuple]:
    """Return each document's id, word count, matched word positions and item ids by looking up every window."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            item_ids_by_window[words[start : start + size]].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    ids |= matched_ids
        results.append(
            (doc_id, len(words), frozenset(hit_positions), tuple(sorted(ids)))
        )
    return results


def build_index(spark, items, **settings) -> BenchmarkIndex:
    items_df = spark.createDataFrame(items, "item_id long, text string")
    return BenchmarkIndex.of(
        items_df.selectExpr("*", "1 AS window", "1 AS length").repartition(2),
        **settings,
    )


def find_index_matches(index, docs) -> list[tuple]:
    results = []
    for row in index.find(docs).collect():
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (
            hit_positions == sorted(set(hit_positions))
            and len(hit_positions) == row.n_hit
        )
        results.append(
            (row.doc_id, row.n_words, frozenset(hit_positions), tuple(row.item_ids))
        )
    return results


QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, "As before: " + QUESTION),
    (10, "a second text, under ONE id"),
    (3, "the very SAME row"),
    (3, "the very SAME row"),
    (None, "漢字"),
    (4, None),
    (5, " ... "),
    (6, "la " * 12),
    (7, "abcdefgh-x abcdefghMIDDLEabcdefgh"),
]
DOCS = [
    *EDGE_CASE_ROWS,
    (
        1,
        f"{generate_text(2, 40)} {QUESTION.upper().replace(' ', ' ,_')} {generate_text(3, 5)}",
    ),
    (2, " ".join(QUESTION.split()[4:13])),
    (3, " ".join(QUESTION.split()[13:23])),
    (4, "la " * 9 + "di " + "la " * 500),
    (5, "abcdefgh x abcdefghcentreabcdefgh"),
    (6, f"{generate_text(4, 150_000)} {QUESTION} " * 2),
    (7, f"{QUESTION} " * 3000),
]


def test_edge_case_documents_and_items_match_brute_force(spark):
    index = build_index(spark, BENCHMARK_ITEMS)
    docs = create_documents_df(spark, DOCS, clashing=True)
    expected = brute_force_matches(DOCS, BENCHMARK_ITEMS)
    assert to_multiset(find_index_matches(index, docs)) == to_multiset(expected)
    clean_df = index.drop_contaminated(docs)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [row for row, result in zip(DOCS, expected) if not result[2]]
    )


@pytest.mark.parametrize("size, max_filter_bytes", [(10, 1 << 20), (5, 8)])
def test_repetitive_texts_match_brute_force_even_with_saturated_filter(
    spark, as_if_large, size, max_filter_bytes
):
    rng = random.Random(size)
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(4, 25)))) for i in range(40)]
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 300)))) for i in range(60)]
    index = build_index(
        spark, items, window_words=size, max_filter_bytes=max_filter_bytes
    )
    assert to_multiset(
        find_index_matches(index, create_documents_df(spark, rows))
    ) == to_multiset(brute_force_matches(rows, items, size))


def test_winnowing_keeps_under_a_third_of_hashes_and_covers_every_window():
    fingerprints, _, n_windows = _TokenizedTexts(
        pa.array([generate_text(5, 5000), "too short", generate_text(6, 10)])
    ).winnow(10)
    assert n_windows.sum() == 4991 + 1 and len(fingerprints) < 5000 / 3


def test_empty_tables(spark):
    assert to_multiset(
        find_index_matches(
            build_index(spark, []), create_documents_df(spark, EDGE_CASE_ROWS)
        )
    ) == to_multiset(brute_force_matches(EDGE_CASE_ROWS, []))
    assert (
        find_index_matches(
            build_index(spark, BENCHMARK_ITEMS), create_documents_df(spark, [])
        )
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, tables):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(tables)]
    items = [
        (row["item_id"], row["text"]) for row in read_parquet_rows(tables, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, ids in brute_force_matches(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, tables)) == to_multiset(
        expected
    )
