"""CTC forced alignment: find the time step of each token in a hypothesis from its Viterbi (highest-scoring) path.

State ``2i + 1`` of a path is token ``i``, and the even states are the blanks around the tokens. A backward pass records
backpointers for every transition on an optimal path. A forward pass then follows all optimal paths at once, pruning a
path as soon as another is guaranteed to have earlier peaks.
"""

from collections.abc import Iterable, Iterator
from math import inf
from typing import NamedTuple

import numpy as np

# Stationary audio gives logits that differ only by rounding error. Quantizing makes them tie and sum exactly.
_LOGIT_RESOLUTION = 2.0**-30
# Chunk size in time steps. Backpointers are stored per chunk to limit memory use on very long segments.
_STRETCH = 1024
# Pruning thresholds, tried in order: how far the alignment may score below the unconstrained best path.
_BUDGETS = (16.0, 128.0, 1024.0, 8192.0, np.inf)

# A step's highest reachable state, and a mask of the optimal transitions (+0, +1, +2) from it and each lower state.
_Backpointers = tuple[int, np.ndarray]


def _quantize_logits(logits: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.asarray(logits, np.float64) / _LOGIT_RESOLUTION) * _LOGIT_RESOLUTION
    )


def _tie_tolerance(logits: np.ndarray) -> float:
    """Return the largest score difference at which two paths are considered tied."""
    return 2 * max(
        _LOGIT_RESOLUTION, float(np.spacing(max(logits.max(), -logits.min())))
    )


def _compute_losses(logits: np.ndarray, start: int) -> np.ndarray:
    chunk = _quantize_logits(logits[start : start + _STRETCH])
    return chunk.max(axis=1, keepdims=True) - chunk


def _find_greedy_peaks(
    logits: np.ndarray, tokens: np.ndarray, blank: int, tolerance: float
) -> list[int] | None:
    """Return the greedy path's peaks if it is unique and collapses to ``tokens`` (the common case), else None."""
    path = []
    for start in range(0, len(logits), _STRETCH):
        is_best = _compute_losses(logits, start) <= tolerance
        if np.count_nonzero(is_best) > len(is_best):
            return None
        path.append(is_best.argmax(axis=1))
    path = np.concatenate(path)
    is_token_start = (path != blank) & (np.diff(path, prepend=blank) != 0)
    if not np.array_equal(path[is_token_start], tokens):
        return None
    steps = np.flatnonzero(path != blank)
    token_indices = np.cumsum(is_token_start)[steps] - 1
    sort_order = np.lexsort(
        (-_quantize_logits(logits[steps, path[steps]]), token_indices)
    )
    return steps[sort_order][
        np.searchsorted(token_indices, np.arange(len(tokens)))
    ].tolist()


def _find_best_paths(
    logits: np.ndarray, labels: np.ndarray, tolerance: float, max_loss: float
) -> tuple[list[int], Iterator[_Backpointers]] | None:
    """Return the optimal paths' initial states and per-step backpointers, or None if their loss exceeds ``max_loss``.

    Loss is measured against the best token at each step and never decreases along a path, so pruning states above
    ``max_loss`` cannot discard a path within the limit. Pruning leaves a narrow band of states at each step, which
    makes the runtime roughly linear in the segment length.
    """
    logits, labels, last_state = logits[::-1], labels[::-1], len(labels) - 1
    skip_loss = np.full(len(labels), np.inf)
    skip_loss[2:][labels[2:] != labels[:-2]] = 0.0

    def process_chunk(
        low: int, band: np.ndarray, start: int
    ) -> tuple[int, np.ndarray, list[_Backpointers]]:
        backpointers = []
        for step_losses in _compute_losses(logits, start):
            reachable = slice(low, min(low + len(band) + 2, len(labels)))
            transitions = np.full((3, len(band) + 2), np.inf)
            transitions[0, :-2] = transitions[1, 1:-1] = transitions[2, 2:] = band
            transitions = transitions[:, : reachable.stop - low]
            transitions[2] += skip_loss[reachable]
            min_losses = transitions.min(axis=0)
            backpointers.append(
                (last_state - low, (transitions <= min_losses + tolerance).T)
            )
            band = min_losses + step_losses[labels[reachable]]
            active = np.flatnonzero(band <= max_loss + tolerance)
            if len(active) == 0:
                return 0, band[:0], backpointers
            low = low + int(active[0])
            band = band[active[0] : active[-1] + 1]
        return low, band, backpointers

    checkpoints, low, band = [], 0, np.zeros(1)
    for start in range(0, len(logits), _STRETCH):
        checkpoints.append((low, band, start))
        low, band, earliest_backpointers = process_chunk(*checkpoints[-1])
    losses = {
        state: band[last_state - state - low]
        for state in (0, 1)
        if low <= last_state - state < low + len(band)
    }
    if not losses or min(losses.values()) > max_loss:
        return None

    def iter_backpointers() -> Iterator[_Backpointers]:
        yield from reversed(earliest_backpointers)
        for checkpoint in reversed(checkpoints[:-1]):
            yield from reversed(process_chunk(*checkpoint)[2])

    return [
        state
        for state, loss in losses.items()
        if loss <= min(losses.values()) + tolerance
    ], iter_backpointers()


class _AlignmentPath(NamedTuple):
    """A partial alignment: the completed tokens' ``peaks``, and the current token's entry step, peak step and logit.

    Of two paths in the same state, the one that sorts first ends with peaks at least as early for any continuation.
    """

    peaks: tuple[int, ...]
    entered: int
    peak: int
    height: float = -inf


def _find_earliest_peaks(
    logits: np.ndarray,
    labels: list[int],
    initial_states: list[int],
    marks: Iterable[_Backpointers],
) -> list[int]:
    finalized_peaks, paths = [], {
        state: _AlignmentPath((), 0, 0) for state in initial_states
    }
    for step, (max_state, is_optimal) in enumerate(marks):
        next_paths, candidate_peaks = {}, []
        for state, path in paths.items():
            if state % 2 == 0:
                path = _AlignmentPath(path.peaks, step + 1, step + 1)
            elif (
                logit := round(float(logits[step, labels[state]]) / _LOGIT_RESOLUTION)
            ) > path.height:
                path = _AlignmentPath(path.peaks, path.entered, step, logit)
            advanced_path = (
                _AlignmentPath((*path.peaks, path.peak), step + 1, step + 1)
                if state % 2
                else path
            )
            candidate_peaks.append(advanced_path.peaks)
            for offset in is_optimal[max_state - state].nonzero()[0].tolist():
                next_path = advanced_path if offset else path
                next_paths[state + offset] = min(
                    next_path, next_paths.get(state + offset, next_path)
                )
        if step == len(logits) - 1:
            break

        # A peak can only move to a later step, so a path's current peaks are a lower bound on its final peaks.
        upper_bound = min((*path.peaks, inf) for path in next_paths.values())
        paths = {
            state: path
            for state, path in next_paths.items()
            if (*path.peaks, path.peak, step + 1) < upper_bound
        }
        if n_common := min(len(path.peaks) for path in paths.values()):
            finalized_peaks += upper_bound[:n_common]
            paths = {
                state: _AlignmentPath(path.peaks[n_common:], *path[1:])
                for state, path in paths.items()
            }
    return [*finalized_peaks, *min(candidate_peaks)]


def peak_steps(logits: np.ndarray, tokens: list[int], blank: int) -> list[int]:
    """Return each token's peak: the earliest step with its highest logit among the steps aligned to it.

    If several paths tie within rounding tolerance, the one with the lexicographically earliest peaks is used.
    """
    if not tokens:
        return []
    tolerance = _tie_tolerance(logits)
    labels = np.full(2 * len(tokens) + 1, blank)
    labels[1::2] = tokens
    if peaks := _find_greedy_peaks(logits, labels[1::2], blank, tolerance):
        return peaks
    paths = next(
        filter(
            None,
            (
                _find_best_paths(logits, labels, tolerance, max_loss)
                for max_loss in _BUDGETS
            ),
        )
    )
    return _find_earliest_peaks(logits, labels.tolist(), *paths)
