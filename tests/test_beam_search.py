import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import VOCABULARY
from voxmill import schemas
from voxmill.kernels import forced_alignment
from voxmill.kernels.beam_search import search
from voxmill.models.ngrams import LanguageModelWeights, NgramModel, NgramScorer

TOKENS = list(VOCABULARY.tokens)
BLANK = VOCABULARY.blank
NGRAMS = [
    dict(zip(schemas.LM_NGRAMS.names, row)) for row in EDGE_CASE_TABLES["lm_ngrams"]
]
NGRAM_MODEL = NgramModel(
    3,
    {
        row["ngram"]: (row["log10_prob"], row["log10_backoff"] or 0.0) for row in NGRAMS
    }.get,
)


def random_segments(seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    return [
        rng.normal(0, 2.5, (length, len(TOKENS))) for length in rng.integers(1, 40, 25)
    ]


def assert_same_beams(actual, expected) -> None:
    assert [tuple(tokens) for _, tokens in actual] == [tokens for _, tokens in expected]
    assert [score for score, _ in actual] == pytest.approx(
        [score for score, _ in expected]
    )


def test_wide_beam_matches_sum_over_all_paths():
    logits = np.random.default_rng(0).normal(0, 1, (5, 3))
    weights = defaultdict(float)
    for path in itertools.product(range(3), repeat=5):
        labels = tuple(token for token, _ in itertools.groupby(path) if token != 1)
        weights[labels] += math.exp(
            sum(logits[step, token] for step, token in enumerate(path))
        )
    [beams] = search([logits], blank=1, width=100, top_tokens=40)
    assert_same_beams(
        beams, sorted((-math.log(weight), labels) for labels, weight in weights.items())
    )


def test_summed_path_probability_outranks_best_single_path():
    [beams] = search(
        [np.log([[0.6, 0.4], [0.6, 0.4]])], blank=0, width=10, top_tokens=40
    )
    assert_same_beams(beams, [(-math.log(0.64), (1,)), (-math.log(0.36), ())])


@pytest.mark.parametrize("width", [1, 3, 10])
@pytest.mark.parametrize("stretch", [7, 4096])
def test_batched_chunked_search_matches_per_segment_brute_force(
    monkeypatch, width, stretch
):
    monkeypatch.setattr("voxmill.kernels.beam_search._STEPS_AT_ONCE", stretch)
    segments = random_segments(width)
    for logits, beams in zip(segments, search(segments, BLANK, width, top_tokens=40)):
        assert_same_beams(beams, brute_force.beam_search(logits, TOKENS, width=width))


def test_pruning_breaks_ties_by_smaller_token_sequence():
    [beams] = search([np.zeros((1, len(TOKENS)))], BLANK, width=3, top_tokens=40)
    assert [tokens for _, tokens in beams] == [[], [0], [1]]


def test_search_expands_only_top_tokens_per_step():
    [beams] = search(
        [np.array([[0.0, 3.0, 2.0, 2.0]])], blank=0, width=10, top_tokens=2
    )
    assert [tokens for _, tokens in beams] == [[1], [2]]


def test_long_segments_with_large_logits_do_not_overflow():
    [beams] = search(
        [np.tile([[900.0, 0.0], [0.0, 900.0]], (600, 1))],
        blank=0,
        width=10,
        top_tokens=40,
    )
    assert beams[0] == (pytest.approx(-900 * 1200), [1] * 600)


@pytest.mark.parametrize(
    "weights",
    [
        LanguageModelWeights(),
        LanguageModelWeights(0.1, 4.0),
        LanguageModelWeights(0.0, 0.0),
    ],
)
def test_language_model_scoring_matches_brute_force(weights):
    segments = random_segments(7)
    scorer = brute_force.WordRewardScorer(NGRAMS, TOKENS, weights.alpha, weights.beta)
    for logits, beams in zip(
        segments,
        search(segments, BLANK, 10, 40, NgramScorer(NGRAM_MODEL, weights, VOCABULARY)),
    ):
        assert_same_beams(beams, brute_force.beam_search(logits, TOKENS, scorer))


@pytest.mark.parametrize("stretch", [4, 1024])
@pytest.mark.parametrize("budgets", [(0.1, 1.0, 3.0, 16.0, np.inf), (np.inf,)])
def test_peak_steps_follow_highest_scoring_path(monkeypatch, stretch, budgets):
    monkeypatch.setattr(forced_alignment, "_STRETCH", stretch)
    monkeypatch.setattr(forced_alignment, "_BUDGETS", budgets)
    segments = random_segments(3)
    for logits, beams in zip(segments, search(segments, BLANK, 4, 40)):
        for _, tokens in beams:
            assert forced_alignment.peak_steps(
                logits, tokens, BLANK
            ) == brute_force.find_peak_steps(logits, tokens, BLANK)


def test_earliest_peak_wins_within_rounding_error():
    logits = np.array([[9.0, 0.0], [0.0, 5.0], [0.0, 7.0], [0.0, 7.0 + 4e-15]])
    assert forced_alignment.peak_steps(logits, [1], blank=0) == [2]


def test_token_aligns_to_first_step_when_logits_are_constant():
    logits = np.tile([10.0, 4.3], (300, 1))
    logits[200, 1] += 4e-15
    assert (
        forced_alignment.peak_steps(logits, [1], blank=0)
        == brute_force.find_peak_steps(logits, (1,), blank=0)
        == [0]
    )


def test_tied_paths_prefer_earlier_peak_over_greedy_path():
    logits = np.array([[20, 0, 21], *[[0, 20, 0]] * 20, [20, 21, 21]], np.float32)
    assert forced_alignment.peak_steps(logits, [1], blank=2) == [1]


def test_paths_tie_within_float32_rounding_error():
    logits = np.array([[10.3, 10.1], [20.3, 20.1]], np.float32)
    assert logits[0, 0] - logits[0, 1] > logits[1, 0] - logits[1, 1]
    assert forced_alignment.peak_steps(logits, [1], blank=0) == [0]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(*[st.integers(0, 2)] * 3), min_size=1, max_size=7),
    st.integers(0, 2),
    st.integers(2, 8),
)
def test_peak_steps_match_exhaustive_search_on_tied_logits(logits, blank, chunk_size):
    best = {}
    for path in itertools.product(range(3), repeat=len(logits)):
        runs = [
            (token, list(run))
            for token, run in itertools.groupby(range(len(path)), path.__getitem__)
        ]
        peaks = [
            max(steps, key=lambda step: logits[step][token])
            for token, steps in runs
            if token != blank
        ]
        labels = tuple(token for token, _ in runs if token != blank)
        score = sum(map(tuple.__getitem__, logits, path))
        best[labels] = min((-score, peaks), best.get(labels, (math.inf,)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forced_alignment, "_STRETCH", chunk_size)
        patch.setattr(forced_alignment, "_BUDGETS", (1.0, 3.0, np.inf))
        for labels, (_, peaks) in best.items():
            assert (
                forced_alignment.peak_steps(
                    np.array(logits, float), list(labels), blank
                )
                == peaks
            )
            assert brute_force.find_peak_steps(logits, labels, blank) == peaks


def test_long_fully_tied_segment_aligns_without_enumerating_paths():
    assert forced_alignment.peak_steps(
        np.zeros((10_000, 3)), [1, 2] * 1000, blank=0
    ) == list(range(2000))
