"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import queries
from voxmill.llm.lstm_crf import Network
from voxmill.llm.pii import PiiTagger, label_by_patterns
from voxmill.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        reversed_digits = extract_digits(match)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            14 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = (
    "a|@|.|_|-| |+1|(0)|0255.|1.2.|256|7|4111111111111111|555 0100|😀|b.c".split("|")
)


@settings(max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_optimized_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_pattern_spans("a" * 10**6 + " @ " + "9" * 10**5 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(matrix.astype(np.float64) for matrix in Network.random(5, 3, 2, 3))
    )
    batch = rng.integers(0, 5, (6, 4)), rng.integers(0, 3, (6, 4))
    for name, gradient in network.gradients(*batch)[1]._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        loss_plus, loss_minus = (model.gradients(*batch)[0] for model in perturbed)
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_viterbi_finds_highest_scoring_tag_sequence():
    rng = np.random.default_rng(1)
    network = Network.random(5, 3, 2, 3)._replace(transitions=rng.normal(size=(3, 3)))
    emissions = rng.normal(size=(5, 3, 60)) + [[2], [0], [0]]
    for window, tags in enumerate(network.decode(emissions).T):
        scores = {
            path: emissions[range(5), path, window].sum()
            + sum(network.transitions[tag_pair] for tag_pair in pairwise(path))
            for path in product(range(3), repeat=5)
        }
        assert tuple(tags) == max(scores, key=scores.get)


def generate_fake_pii(kind, seed):
    rng = random.Random(seed)
    templates = {
        "email": f"{generate_text(seed, 1)}.##@{generate_text(seed + 1, 1)}#.example.org",
        "ip": "1##.##.#.1##",
    }
    templates |= {"card": "#" * 16, "phone": "+1 (###) 555-####"}
    return re.sub("#", lambda _: str(rng.randint(0, 9)), templates[kind])


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {generate_fake_pii(PII_KINDS[n % 4], n)} {generate_text(n + 1, 9)}. {generate_text(n + 2, 50)}.",
        )
        for n in range(600)
    ]
    return PiiTagger.train(
        label_by_patterns(
            create_documents_df(spark, rows + EDGE_CASE_ROWS, clashing=True)
        )
    )


def test_network_finds_unseen_spans_across_window_boundaries(tagger):
    cases = [
        (PII_KINDS[n % 4], generate_fake_pii(PII_KINDS[n % 4], 1000 + n), n)
        for n in range(200, 560)
    ]
    texts = [
        f"{generate_text(start, 200)[: start - 1]} {value} {generate_text(start + 1, 50)}"
        for _, value, start in cases
    ]
    expected = [[Span(kind, start, start + len(value))] for kind, value, start in cases]
    assert sum(
        spans == expected_spans
        for spans, expected_spans in zip(tagger.network_spans(texts), expected)
    ) >= 0.97 * len(cases)


def test_network_detects_other_formats_and_leaves_clean_text_unchanged(
    spark, tagger, as_if_large
):
    long_text = generate_text(7, 150_000)
    add_context = (generate_text(8, 20) + " {} " + generate_text(9, 20)).format
    rows = [
        (1, add_context("(212) 555-0187")),
        (2, add_context("1234 5678 9012 3456")),
        (3, add_context("2019-04-12")),
        *EDGE_CASE_ROWS,
    ]
    docs = create_documents_df(
        spark, [*rows, (4, f"{long_text} 10.0.0.1")], clashing=True
    )
    actual = {
        row.doc_id: [(span.kind, span.by_pattern) for span in row.spans]
        for row in tagger.find(docs).collect()
    }
    expected = {1: [("phone", False)], 2: [("card", False)], 4: [("ip", True)]}
    assert {doc_id: spans for doc_id, spans in actual.items() if spans} == expected
    redacted = [
        (1, add_context("[PERSONAL]")),
        (2, add_context("[PERSONAL]")),
        *rows[2:],
        (4, f"{long_text} [PERSONAL]"),
    ]
    assert to_multiset(tagger.redact(docs).select("doc_id", "text")) == to_multiset(
        redacted
    )


def test_query_keeps_all_pattern_spans_and_ignores_text_without_digits_or_at_signs(
    spark, tables
):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_parquet_rows(tables)}
    rows = queries.personal_data(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans


def test_learns_to_detect_short_names_from_labels(spark):
    def make_example(seed: int) -> tuple[str, list[Span]]:
        prefix = f"{generate_text(seed, 40)} dr. "
        name = "".join(random.Random(seed).choices("bdjkmvxz", k=3 + seed % 3))
        return f"{prefix}{name} {generate_text(seed + 1, 40)}", [
            Span("name", len(prefix), len(prefix) + len(name))
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = PiiTagger.train(
        spark.createDataFrame(list(map(make_example, range(300))), schema)
    )
    texts, expected = zip(*map(make_example, range(300, 400)))
    assert (
        sum(
            spans == expected_spans
            for spans, expected_spans in zip(tagger.network_spans(texts), expected)
        )
        >= 95
    )


def test_windowed_decoding_matches_full_text_viterbi():
    class ContextFreeNetwork(Network):
        """Scores each character independently, so emissions are the same for a window and for the full text."""

        def emissions(self, symbols, tape=None):
            scores = np.tile([0.0, -9.0, -9.0], (256, 1))
            scores[list(b"ab-")] = (
                [0.0, 1.7, -0.4],
                [0.0, -0.3, 1.9],
                [0.0, -0.21, -0.23],
            )
            return np.moveaxis(scores[symbols], 2, 1)

    transitions = np.array(
        [[0.0, -2.03, -2.11], [-0.07, 0.0, -3.01], [-0.05, -3.13, 0.0]]
    )
    network = ContextFreeNetwork(None, None, None, transitions)
    rng = random.Random(0)
    words = ["".join(rng.choices("ab-", k=rng.randint(1, 25))) for _ in range(500)] + [
        "a" * 700
    ]
    texts = [
        " ".join(["", *rng.choices(words, k=rng.randint(1, 80)), ""])
        for _ in range(100)
    ]
    for text, spans in zip(texts, PiiTagger(["1", "2"], network).network_spans(texts)):
        tags = "".join(
            map(
                str,
                network.decode(
                    network.emissions(np.array(list(text.encode()))[:, None])
                )[:, 0],
            )
        )
        assert spans == [
            (match[0][0], *match.span()) for match in re.finditer("1+|2+", tags)
        ]
