import math
import tracemalloc
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import queries
from voxmill.llm.language_id import LanguageIdentifier
from voxmill.llm.lattice import PieceVocabulary

LANGUAGES = ["de", "en", "fr"]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(60)
    ]
    rows += [(doc_id, text, "en") for doc_id, text in EDGE_CASE_ROWS] + [
        (70, generate_text(70, 80, "de"), None)
    ]
    return LanguageIdentifier.train(
        create_documents_df(spark, rows, clashing=True), PieceVocabulary.load()
    )


def test_query_is_accurate_on_held_out_documents(spark, tables):
    docs = {doc["doc_id"]: doc for doc in read_parquet_rows(tables)}
    rows = queries.predicted_languages(spark, tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in docs
    )
    eval_rows = [
        row
        for row in rows
        if row.held_out and docs[row.doc_id]["lang"] and docs[row.doc_id]["text"]
    ]
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows
    ) >= 0.99 * len(eval_rows)


def test_edge_case_rows_have_well_defined_predictions(spark, identifier, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(101, 200_000, "fr")),
        (2, generate_text(102, 5, "de").upper()),
        (3, "schung" * 2000),
    ]
    predictions = identifier.identify(
        create_documents_df(spark, rows, clashing=True)
    ).collect()
    by_doc_id = {row.doc_id: row[1:] for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        by_doc_id[900]
        == by_doc_id[901]
        == by_doc_id[902]
        == by_doc_id[2**62]
        == ("und", 0.0)
    )
    assert [by_doc_id[n] for n in (1, 2, 3)] == [
        (language, pytest.approx(1)) for language in ("fr", "de", "de")
    ]


def test_drops_unknown_scripts_gibberish_and_unwanted_languages(spark, identifier):
    rows = [
        (1, generate_text(201, 30, "en") + " Qzxv 17"),
        (2, generate_text(202, 30, "de")),
        (3, "совсем другой язык и письмо"),
    ]
    docs = create_documents_df(
        spark,
        [*rows, (4, "xkq zzvv jjqx wvxk"), (5, None), (6, "1 2 3")],
        clashing=True,
    )
    identified_df = identifier.keep_identified(docs)
    assert get_executed_plan(identified_df).count("by_slices(") == 1
    assert to_multiset(identified_df) == to_multiset(docs.filter("doc_id <= 2"))
    assert [
        row.doc_id for row in identifier.keep_identified(docs, wanted=["de"]).collect()
    ] == [2]


def test_unlabeled_training_identifies_nothing_and_drops_only_texts_without_letters(
    spark,
):
    docs = create_documents_df(spark, [(1, "some text"), (2, "42")])
    identifier = LanguageIdentifier.train(docs, PieceVocabulary.load())
    assert to_multiset(identifier.identify(docs)) == to_multiset(
        [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [row.doc_id for row in identifier.keep_identified(docs).collect()] == [1]


def test_query_matches_brute_force_training_and_scoring(spark, tmp_path):
    vocabulary = PieceVocabulary.load()
    ids = {
        vocabulary.surfaces[piece_id].as_py().decode(): piece_id
        for piece_id in vocabulary.ordinary_ids
    }
    vocab_size = len(vocabulary)

    def segment_word(word: str) -> list[list[int]]:
        prefix_ends = [end for end in range(1, len(word) + 1) if word[:end] in ids]
        return (
            [
                [ids[word[:end]], *rest]
                for end in prefix_ends
                for rest in segment_word(word[end:])
            ]
            if word
            else [[]]
        )

    def segment_text(text: str) -> list[list[list[int]]]:
        return [
            segment_word(f" {word}")
            for word in text.lower().split()
            if any(map(str.isalpha, word))
        ]

    def train_unigram_model(text: str) -> np.ndarray:
        probabilities = np.full(vocab_size, 1 / vocab_size)
        for _ in range(3):
            counts = np.zeros(vocab_size)
            for segmentations in segment_text(text):
                weights = [probabilities[pieces].prod() for pieces in segmentations]
                for pieces, weight in zip(segmentations, weights):
                    np.add.at(counts, pieces, weight / sum(weights))
            counts += (0.01 * counts.sum() + 1) / vocab_size
            probabilities = counts / counts.sum()
        return probabilities

    def compute_likelihood_ratio(text: str, probabilities: np.ndarray) -> float:
        return math.prod(
            0.05
            + 0.95
            * sum(probabilities[pieces].prod() for pieces in segmentations)
            / sum(vocab_size ** -len(pieces) for pieces in segmentations)
            for segmentations in segment_text(text)
        )

    words = {
        n: [word[:6] for word in generate_text(n, 1 + n % 4, LANGUAGES[n % 3]).split()]
        for n in range(90)
    }
    rows = [(n, " ".join([*words[n], "42"]).title(), LANGUAGES[n % 3]) for n in words]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5]
    models = {
        name: train_unigram_model(
            " ".join(text for _, text, lang in train_rows if lang == name)
        )
        for name in LANGUAGES
    }
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        queries.predicted_languages(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    for row, (_, text, _) in zip(predictions, rows, strict=True):
        ratios = {
            name: compute_likelihood_ratio(text, model)
            for name, model in models.items()
        }
        best = max(ratios, key=ratios.get)
        assert row[2:] == (
            best,
            pytest.approx(ratios[best] / (1 + sum(ratios.values())), rel=1e-4),
        )


def test_ties_are_broken_by_language_name(spark, identifier):
    tied_identifier = replace(identifier, log_probs=identifier.log_probs[:, [0, 2, 2]])
    assert to_multiset(
        tied_identifier.identify(
            create_documents_df(spark, [(1, generate_text(5, 40, "fr"))])
        ).select("lang_pred")
    ) == to_multiset([["en"]])


def test_block_size_does_not_affect_evidence_or_counts(identifier, monkeypatch):
    words = pa.array(["a" * 500, "x" + "-" * 300, "short", "schung" * 40])
    batch = pa.record_batch({"language": [1] * 4, "word": words, "n": [1, 2, 3, 4]})

    def compute_evidence_and_counts() -> np.ndarray:
        [counts] = identifier._expected_counts([batch])
        return np.concatenate(
            [identifier.word_evidence(words).ravel(), counts["piece"], counts["n"]]
        )

    expected = compute_evidence_and_counts()
    monkeypatch.setattr("voxmill.llm.lattice.BLOCK_BYTES", 7)
    assert compute_evidence_and_counts() == pytest.approx(expected, rel=1e-9)


def test_scoring_long_word_uses_bounded_memory(identifier):
    tracemalloc.start()
    identifier.word_evidence(pa.array(["x" + "-" * 200_000]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
