"""CTC prefix beam search (Hannun et al., 2014), vectorized over a batch of segments.

Each prefix is encoded as a string with one character per token index, so prefixes compare like their token
sequences. All weights are in natural log space.
"""

from collections.abc import Hashable, Sequence
from typing import NamedTuple, Protocol

import numpy as np

_STEPS_AT_ONCE = 4096


class WordScorer(Protocol):
    """Adds a reward to a prefix's score for each completed word."""

    separator: int
    start: Hashable

    def advance(self, context: Hashable, token: int) -> tuple[Hashable, float]:
        """Consume a token and return the new context and the reward if the current word were to end there."""


class Hypothesis(NamedTuple):
    score: float
    tokens: list[int]


class _BeamState:
    """Beam search state for a batch of segments. State arrays have one row per segment and one column per beam."""

    def __init__(
        self,
        n_segments: int,
        width: int,
        n_tokens: int,
        blank: int,
        scorer: WordScorer | None,
    ):
        shape = (n_segments, width)
        self.blank, self.scorer = blank, scorer
        self.suffixes = np.array(
            ["" if token == blank else chr(token) for token in range(n_tokens)], object
        )
        # Track paths ending in a blank separately from those ending in the last token, as they extend differently.
        self.ends_blank = np.full(shape, -np.inf)
        self.ends_token = np.full(shape, -np.inf)
        self.ends_blank[:, 0] = 0.0
        self.prefix = np.full(shape, "", object)
        self.parent = np.full(shape, None, object)
        self.last = np.full(shape, blank)
        self.earned = np.zeros(shape)
        self.pending = np.zeros(shape)
        self.context = np.empty(shape, object)
        self.context.fill(scorer.start if scorer else None)

    def advance(self, logits: np.ndarray) -> None:
        """Advance the first ``len(logits)`` segments by one time step."""
        n, n_tokens = logits.shape
        rows = np.arange(n)[:, None]
        beam_indices = np.arange(self.last.shape[1])
        prefix, last = self.prefix[:n], self.last[:n]
        weight = np.logaddexp(self.ends_blank[:n], self.ends_token[:n])
        last_logits = logits[rows, last]

        candidates = weight[:, :, None] + logits[:, None, :]
        blank_weight = candidates[:, :, self.blank].copy()
        non_blank_weight = self.ends_token[:n] + last_logits
        candidates[rows, beam_indices, last] = self.ends_blank[:n] + last_logits

        # If an extension duplicates an existing beam's prefix, merge its weight into that beam.
        is_child = (self.parent[:n, :, None] == prefix[:, None, :]) & (
            weight > -np.inf
        )[:, None, :]
        row, child, parent = np.nonzero(is_child & (weight > -np.inf)[:, :, None])
        duplicates = (row, parent, last[row, child])
        non_blank_weight[row, child] = np.logaddexp(
            non_blank_weight[row, child], candidates[duplicates]
        )
        candidates[duplicates] = -np.inf
        candidates[:, :, self.blank] = np.logaddexp(blank_weight, non_blank_weight)

        scores = candidates
        if self.scorer:
            scores = candidates + self.earned[:n, :, None]
            scores[:, :, self.scorer.separator] += self.pending[:n]
        source_beam, token = np.divmod(self._best(scores.reshape(n, -1)), n_tokens)

        selected = (rows, source_beam)
        is_unchanged = token == self.blank
        self.ends_blank[:n] = np.where(is_unchanged, blank_weight[selected], -np.inf)
        self.ends_token[:n] = np.where(
            is_unchanged,
            non_blank_weight[selected],
            candidates[rows, source_beam, token],
        )
        self.parent[:n] = np.where(
            is_unchanged, self.parent[selected], prefix[selected]
        )
        self.last[:n] = np.where(is_unchanged, last[selected], token)
        self.prefix[:n] = prefix[selected] + self.suffixes[token]
        if self.scorer:
            self._reward(selected, token)

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the column indices of each row's top candidates. Ties at the cutoff go to the smaller prefix."""
        width = self.last.shape[1]
        top_columns = np.argpartition(scores, -width - 1, axis=1)[:, -width - 1 :]
        top_scores = scores[np.arange(len(scores))[:, None], top_columns]
        best = top_columns[:, 1:]
        cutoff = top_scores[:, 1:].min(axis=1)
        for row in np.flatnonzero((cutoff == top_scores[:, 0]) & (cutoff > -np.inf)):
            candidates = np.flatnonzero(scores[row] >= cutoff[row])
            source_beam, token = np.divmod(candidates, len(self.suffixes))
            prefixes = self.prefix[row, source_beam] + self.suffixes[token]
            ranked = sorted(
                zip((-scores[row, candidates]).tolist(), prefixes, candidates)
            )
            best[row] = [column for _, _, column in ranked[:width]]
        return best

    def _reward(
        self, selected: tuple[np.ndarray, np.ndarray], token: np.ndarray
    ) -> None:
        context = self.context[selected]
        pending = self.pending[selected]
        extended = token != self.blank
        self.earned[: len(token)] = self.earned[selected] + np.where(
            token == self.scorer.separator, pending, 0.0
        )
        context[extended], pending[extended] = np.frompyfunc(self.scorer.advance, 2, 2)(
            context[extended], token[extended]
        )
        self.context[: len(token)], self.pending[: len(token)] = context, pending

    def hypotheses(self, row: int) -> list[Hypothesis]:
        scores = (
            np.logaddexp(self.ends_blank[row], self.ends_token[row])
            + self.earned[row]
            + self.pending[row]
        )
        ranked = sorted(zip((-scores).tolist(), self.prefix[row]))
        return [
            Hypothesis(score, list(map(ord, prefix)))
            for score, prefix in ranked
            if score < np.inf
        ]


def search(
    segments: Sequence[np.ndarray],
    blank: int,
    width: int,
    top_tokens: int,
    scorer: WordScorer | None = None,
) -> list[list[Hypothesis]]:
    """Decode each (steps, tokens) logit matrix and return its hypotheses, lowest (best) score first.

    Time steps are processed in chunks with the beam state carried over, so a matrix can be a memory-mapped file of
    any length.
    """
    if not segments:
        return []
    longest_first = np.argsort([-len(logits) for logits in segments])
    sorted_segments = [segments[index] for index in longest_first]
    beams = _BeamState(len(segments), width, sorted_segments[0].shape[1], blank, scorer)
    for chunk_start in range(0, len(sorted_segments[0]), _STEPS_AT_ONCE):
        chunks = [
            logits[chunk_start : chunk_start + _STEPS_AT_ONCE]
            for logits in sorted_segments
        ]
        lengths = np.array([len(chunk) for chunk in chunks])
        offsets = np.cumsum(lengths) - lengths
        steps = np.concatenate(chunks, dtype=np.float64)
        if steps.shape[1] > top_tokens:
            np.put_along_axis(
                steps,
                np.argsort(-steps, axis=1, kind="stable")[:, top_tokens:],
                -np.inf,
                axis=1,
            )
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            beams.advance(steps[offsets[:n_active] + step])
    return [beams.hypotheses(row) for row in np.argsort(longest_first)]
