import base64
import math
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import queries
from voxmill.llm.lattice import (
    DEFAULT_VOCABULARY,
    Lattice,
    PieceVocabulary,
    from_raw_bytes,
    to_raw_bytes,
)
from voxmill.llm.piece_sampling import (
    _sample_slice,
    decode_pieces,
    sample_segmentations,
    zipf_log_probs,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def enumerate_segmentations(processor, escaped_text):
    if not escaped_text:
        return [()]
    prefixes = [
        ((processor.piece_to_id(escaped_text[:end]),), end)
        for end in range(1, len(escaped_text) + 1)
    ]
    prefixes = [prefix for prefix in prefixes if prefix[0] != (processor.unk_id(),)]
    prefixes = prefixes or [
        (
            tuple(
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in escaped_text[0].encode()
            ),
            1,
        )
    ]
    return [
        ids + rest
        for ids, end in prefixes
        for rest in enumerate_segmentations(processor, escaped_text[end:])
    ]


def compute_segmentation_weights(processor, log_weights, text):
    return {
        ids: math.exp(log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(processor, text.replace(" ", "▁"))
    }


def test_forward_scores_and_expected_counts_match_brute_force(vocabulary, library):
    words = [" there", " the", "", " then", "   é𓀀x", "\n", " the"]
    log_weights = -np.random.default_rng(0).random(len(vocabulary)) * 3
    lattice = Lattice(vocabulary, pa.array(words))
    counts = np.zeros(len(vocabulary))
    for n, (word, log_total) in enumerate(
        zip(words, lattice.forward(log_weights)[lattice.ends])
    ):
        weights = compute_segmentation_weights(library, log_weights, word)
        assert math.exp(log_total) == pytest.approx(sum(weights.values()))
        for ids, weight in weights.items():
            np.add.at(counts, list(ids), n * weight / sum(weights.values()))
    assert np.allclose(
        lattice.expected_counts(log_weights, np.arange(len(words))), counts
    )


def test_cut_points_split_unspaced_text_and_preserve_all_segmentations(vocabulary):
    rng = np.random.default_rng(0)
    texts = pa.array(
        [
            "漢字没有空格。" * 100,
            base64.b64encode(rng.bytes(1500)).decode(),
            "",
            "  wait...   what?!",
        ]
    )
    log_weights = -rng.random(len(vocabulary)) * 3
    content, offsets = to_raw_bytes(texts)
    cut_points = vocabulary.cut_points(content, offsets)
    full_lattice = Lattice(vocabulary, texts)
    split_lattice = Lattice(vocabulary, from_raw_bytes(content, cut_points))
    full_total, split_total = (
        lattice.forward(log_weights)[lattice.ends].sum()
        for lattice in (full_lattice, split_lattice)
    )
    assert np.diff(cut_points).max() < 40 and split_total == pytest.approx(
        full_total, rel=1e-12
    )


def test_query_returns_distinct_encodings_decodable_by_sentencepiece(
    spark, tables, library
):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_parquet_rows(tables)}
    samples = defaultdict(set)
    for row in queries.sampled_segmentations(spark, tables).toArrow().to_pylist():
        assert row["round_trip"] and library.decode(row["ids"]) == texts[row["doc_id"]]
        samples[row["doc_id"]].add(tuple(row["ids"]))
    assert samples.keys() == texts.keys()
    assert all(
        len(samples[doc_id]) == 3 for doc_id, text in texts.items() if len(text) > 5
    )


def test_returns_all_segmentations_when_k_exceeds_their_count(
    spark, vocabulary, library
):
    weights = compute_segmentation_weights(
        library, 0.5 * zipf_log_probs(vocabulary), " an  ode"
    )
    rows = sample_segmentations(
        create_documents_df(spark, [(1, "an  ode")]), vocabulary, k=1000
    ).collect()
    assert len(rows) == len(weights) > 20 and all(
        row.log_inclusion == 0 for row in rows
    )
    actual = {
        tuple(row.ids): math.exp(row.log_prob) * sum(weights.values()) for row in rows
    }
    assert actual == pytest.approx(weights, rel=1e-9, abs=0)
    assert [row.perturbed_score for row in rows] == sorted(
        (row.perturbed_score for row in rows), reverse=True
    )


def test_samples_without_replacement_with_unbiased_importance_weights(
    spark, vocabulary, library
):
    n = 20_000
    weights = compute_segmentation_weights(
        library, 0.1 * zipf_log_probs(vocabulary), " to be"
    )
    probs = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    docs = spark.range(n).selectExpr("id AS doc_id", "'to be' AS text")
    frequencies, estimates = Counter(), Counter()
    for row in sample_segmentations(docs, vocabulary, k=2, alpha=0.1).collect():
        frequencies[row.sample, tuple(row.ids)] += 1 / n
        estimates[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion) / n
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert (
            frequencies[1, ids],
            frequencies[2, ids],
            estimates[ids],
        ) == pytest.approx((prob, second_prob, prob), abs=0.012)


def test_edge_case_rows_round_trip_independently_of_batching(
    spark, vocabulary, configure
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 170_000)),
        (2, "a" * 5000),
        (3, " leading and trailing  "),
        (4, "   "),
    ]
    docs = create_documents_df(spark, rows, clashing=True)

    def sample_and_decode(df):
        decoded_df = decode_pieces(
            sample_segmentations(df, vocabulary, seed=5), vocabulary
        )
        return decoded_df.selectExpr(
            "doc_id", "text", "sample", "xxhash64(ids)", "log_inclusion", "round_trip"
        ).collect()

    batched_rows = sample_and_decode(docs.coalesce(1))
    assert to_multiset(
        row[:2] for row in batched_rows if row.sample == 1
    ) == to_multiset((doc_id, text or "") for doc_id, text in rows)
    assert all(
        row.round_trip and -math.inf < row.log_inclusion <= 0 for row in batched_rows
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert to_multiset(sample_and_decode(docs)) == to_multiset(batched_rows)


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, vocabulary, library):
    id_lists = [
        library.encode(" Zwölf 🦉\n"),
        None,
        [],
        [1, None, -4, 10**6, *library.encode("x"), 2],
        [3 + 0xFF],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(list(zip(id_lists)), "ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == [
        " Zwölf 🦉\n",
        None,
        "",
        "x",
        "�",
    ]


def sampled(vocabulary, texts: list[str], k: int) -> pa.RecordBatch:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": texts, "seed": range(len(texts))}
    )
    return _sample_slice(batch, vocabulary, 0.5 * zipf_log_probs(vocabulary), k)


@pytest.mark.parametrize("block_bytes", [1, 7, 100])
def test_block_size_does_not_change_samples_of_repeated_characters(
    vocabulary, monkeypatch, block_bytes
):
    texts = [
        "-" * 700,
        f"{generate_text(1, 30)} {'=' * 300}",
        "",
        f"{'=' * 300} end",
        " " * 200,
        "a" * 150 + "-" * 150,
        "the",
    ]
    expected = sampled(vocabulary, texts, 8)
    monkeypatch.setattr("voxmill.llm.lattice.BLOCK_BYTES", block_bytes)
    assert sampled(vocabulary, texts, 8).to_pylist() == expected.to_pylist()


def test_peak_memory_for_long_character_run_is_under_100x_input_size(vocabulary):
    tracemalloc.start()
    samples = sampled(vocabulary, ["-" * 200_000], 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        samples["round_trip"].to_pylist() == [True] * 3 and peak_bytes < 100 * 200_000
    )
