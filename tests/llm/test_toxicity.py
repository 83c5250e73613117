"""The insults in this module, both plain and obfuscated, are synthetic test data."""

import math
import random
import re
import zlib

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import queries
from voxmill.llm.documents import is_in_fold
from voxmill.llm.toxicity import EXCEPTIONS, INSULTS, ToxicityLexicon, fold


@pytest.mark.parametrize(
    "text, n_matches",
    [
        ("You IDIOT!!", 1),
        ("1d10t, l0s3r and c1own", 3),
        ("$cum, p@thetic, stup!d$$$", 3),
        ("mоrоn ｌｏｓｅｒ tr​ash", 3),
        ("“scum”—shut\n up", 2),
        ("a scumble of oxymorons", 0),
        ("Pond scum in the trash-can", 0),
        ("trash can, you trash", 1),
        ("You are trash. Can you leave?", 1),
        ("What an idiot. Proof: this post", 1),
        ("trash, can you… trash。can… Yes. Trash can. Trash\ncan", 2),
        ("", 0),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, n_matches):
    assert ToxicityLexicon().measure(text)[0] == n_matches


def test_density_uses_highest_matching_weight_and_normalizes_by_length():
    lexicon = ToxicityLexicon({"bad*": 1.0, "baddie": 3.0}, ())
    assert lexicon.measure("baddie badly") == (2, 4 / math.sqrt(102))
    assert lexicon.measure("baddie badly" + " fine" * 898) == (2, 4 / math.sqrt(1000))
    assert ToxicityLexicon({}, ()).measure("anything") == (0, 0)


def test_query_meets_f1_threshold_on_held_out_documents(spark, tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(tables, "labels")
    }
    rows = queries.toxicity_scores(spark, tables).collect()
    ids = [doc["doc_id"] for doc in read_parquet_rows(tables)]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in ids
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_learns_new_terms_despite_heavily_duplicated_toxic_text(spark):
    rows = [
        (n, generate_text(n, 60) + " blorg snarf" * (n % 10 == 0)) for n in range(200)
    ]
    rows += [
        (n, generate_text(0, 60) + " blorg snarf") for n in range(200, 300)
    ] + EDGE_CASE_ROWS
    labels = [(n, int(n % 10 == 0 or n >= 200)) for n in range(300)]
    labels += [(900, 0), (904, 0), (903, None), (None, 1), (0, 0)]
    docs = create_documents_df(spark, rows, clashing=True)
    lexicon = ToxicityLexicon().trained(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )

    test_rows = [
        (1, generate_text(500, 60) + " Bl0rg SNARF"),
        (2, generate_text(0, 60)),
        (3, generate_text(501, 200_000) + " blorg"),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = lexicon.score(
        create_documents_df(spark, test_rows, clashing=True)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(test_rows) and [
        doc_id for doc_id, score in scores.items() if score >= 0.3
    ] == [1]
    assert 0 < scores[900] == scores[901] < scores[3]


def brute_force_scores(
    lexicon: ToxicityLexicon, texts: list[str]
) -> list[tuple[int, float]]:
    """Return each text's match count and score by checking every lexicon entry at every word position."""
    terms, exceptions = (
        {entry: fold(entry) + " " * (not entry.endswith("*")) for entry in entries}
        for entries in (lexicon.weights, lexicon.exceptions)
    )
    results, term_prefixes = [], tuple(terms.values())
    for text in texts:
        words, excluded_positions, weights = [], set(), []
        for clause in (
            fold(clause).split() for clause in re.split(r"[.,;:?]|!(?![^\W\d_])", text)
        ):
            for i in range(len(clause)):
                for phrase in filter(
                    f"{' '.join(clause[i : i + 5])} ".startswith, exceptions.values()
                ):
                    excluded_positions.update(
                        range(len(words) + i, len(words) + i + len(phrase.split()))
                    )
            words += clause
        for i in set(range(len(words))) - excluded_positions:
            if (lookahead := " ".join(words[i : i + 5]) + " ").startswith(
                term_prefixes
            ):
                weights.append(
                    max(
                        lexicon.weights[entry]
                        for entry in terms
                        if lookahead.startswith(terms[entry])
                    )
                )
        density = sum(weights) / math.sqrt(len(words) + 100)
        results.append(
            (
                len(weights),
                1 / (1 + math.exp(-lexicon.intercept - lexicon.slope * density)),
            )
        )
    return results


def assert_matches_brute_force(
    scored_df, lexicon: ToxicityLexicon, texts: dict[int, str]
) -> None:
    actual = [
        (row.n_matches, row.score) for row in scored_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        pytest.approx(row)
        for row in brute_force_scores(
            lexicon, [texts[doc_id] for doc_id in sorted(texts)]
        )
    ]


def test_query_matches_brute_force_with_lexicon_from_training_folds(spark, tables):
    labels = queries.read_table(spark, tables, "labels").filter(~is_in_fold(4, 2))
    lexicon = ToxicityLexicon().trained(queries.read_table(spark, tables), labels)
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_parquet_rows(tables)}
    assert_matches_brute_force(queries.toxicity_scores(spark, tables), lexicon, texts)


def test_overlapping_terms_exceptions_and_clauses_match_brute_force(spark):
    rng = random.Random(0)
    entries = [entry.replace("*", "s") for entry in INSULTS + EXCEPTIONS * 2]
    phrases = (" ".join(rng.choices(entries, k=8)) for _ in range(300))
    texts = dict(
        enumerate(
            re.sub(" ", lambda _: rng.choice([" ", " ", "-", ". ", ","]), phrase)
            for phrase in phrases
        )
    )
    assert_matches_brute_force(
        ToxicityLexicon().score(create_documents_df(spark, texts.items())),
        ToxicityLexicon(),
        texts,
    )
