"""Hysteresis-based speech segmentation from voice activity (VAD) flags, within and across runs of frames.

The state machine toggles between *outside* and *inside* a segment at the end of a *burst*: ``needed`` frames
that disagree with the current state within ``window`` consecutive frames, all after the previous transition.
Burst detection is vectorized over the whole run, so each transition costs one binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

VAD_LEVELS = (0, 1, 2, 3)
FRAME_LENGTHS_MS = (10, 20, 30)


def validate_vad_settings(levels: tuple[int, ...], frame_ms: int) -> None:
    """Raise ``ValueError`` for unsupported VAD aggressiveness levels or frame lengths."""
    if not levels or any(level not in VAD_LEVELS for level in levels):
        raise ValueError(f"levels must be among {VAD_LEVELS}, not {levels}")
    if frame_ms not in FRAME_LENGTHS_MS:
        raise ValueError(
            f"frames must last one of {FRAME_LENGTHS_MS} ms, not {frame_ms}"
        )


@dataclass(frozen=True)
class SplitRule:
    """Settings for splitting speech on silence.

    A segment opens when more than a ``threshold`` fraction of ``window`` frames are voiced at ``level``, and
    closes when the same fraction are unvoiced. Segments longer than ``max_ms`` are split again at the next level.
    """

    frame_ms: int = 30
    window: int = 10
    threshold: float = 0.5
    level: int = 0
    max_ms: int = 15_000

    def __post_init__(self):
        validate_vad_settings((self.level,), self.frame_ms)
        if self.window < 1 or not 0 <= self.threshold < 1:
            raise ValueError(
                "window must be positive, and threshold at least 0 and below 1"
            )

    @property
    def needed(self) -> int:
        return int(self.threshold * self.window) + 1


class Segment(NamedTuple):
    """A speech segment. It ends at the start of its last frame if closed, or at the end of that frame if open."""

    start_frame: int
    end_frame: int
    n_frames: int
    closed: bool


class _TransitionFinder:
    def __init__(self, voiced: np.ndarray, rule: SplitRule):
        self._contrary_to = {
            False: self._find(voiced, rule),
            True: self._find(~voiced, rule),
        }

    @staticmethod
    def _find(mask: np.ndarray, rule: SplitRule) -> tuple[memoryview, memoryview]:
        """Return burst start and end positions as memoryviews, which give ``bisect`` plain ints, unlike arrays."""
        positions = np.flatnonzero(mask)
        ends = positions[rule.needed - 1 :]
        starts = positions[: len(ends)]
        within_window = ends - starts < rule.window
        return starts[within_window].data, ends[within_window].data

    def switches(self, position: int, inside: bool) -> Iterator[int]:
        """Yield the position just after each transition, starting at ``position`` with an empty window."""
        while True:
            starts, ends = self._contrary_to[inside]
            burst_index = bisect_left(starts, position)
            if burst_index == len(starts):
                return
            position = ends[burst_index] + 1
            inside = not inside
            yield position


class RunSummary(NamedTuple):
    """A fixed-size summary of a run, sufficient to propagate any incoming state across it.

    The last two fields are indexed by ``inside * window + position``. For a start with an empty window at that
    position in the run, they hold the number of transitions that follow and the position just after the last one.
    """

    length: int
    head_voiced: list[bool]
    tail_frames: list[int]
    tail_voiced: list[bool]
    switch_counts: list[int]
    last_switches: list[int]


def summarize_run(
    frames: np.ndarray, voiced: np.ndarray, rule: SplitRule
) -> RunSummary:
    finder = _TransitionFinder(voiced, rule)
    memo: dict[tuple[int, bool], tuple[int, int]] = {}
    start_states = [
        (position, inside)
        for inside in (False, True)
        for position in range(rule.window)
    ]
    for start in start_states:
        # Different start states quickly converge on a common transition, whose result is already memoized.
        path = [start]
        for position in finder.switches(*start):
            if path[-1] in memo:
                break
            path.append((position, not path[-1][1]))
        count, last_switch = memo.get(path[-1], (0, path[-1][0]))
        memo.update(
            {
                state: (count + distance, last_switch)
                for distance, state in enumerate(reversed(path))
            }
        )
    counts, last_switches = zip(*(memo[start] for start in start_states))
    n_boundary = min(rule.window - 1, len(frames))
    tail = slice(len(frames) - n_boundary, None)
    return RunSummary(
        len(frames),
        voiced[:n_boundary].tolist(),
        frames[tail].tolist(),
        voiced[tail].tolist(),
        list(counts),
        list(last_switches),
    )


class Carry(NamedTuple):
    """State carried between runs: the transition count and the most recent frames since the last transition."""

    n_switches: int = 0
    held_frames: tuple[int, ...] = ()
    held_voiced: tuple[bool, ...] = ()

    @property
    def inside(self) -> bool:
        return self.n_switches % 2 == 1

    def across(self, run: RunSummary, rule: SplitRule) -> "Carry":
        """Return the state after ``run``. Buffered frames only affect its head; the summary covers the rest."""
        head = np.array([*self.held_voiced, *run.head_voiced], bool)
        head_switches = list(_TransitionFinder(head, rule).switches(0, self.inside))
        n_switches = self.n_switches + len(head_switches)
        last_switch = max(head_switches, default=0) - len(self.held_voiced)
        index = n_switches % 2 * rule.window + max(last_switch, 0)
        if run.switch_counts[index]:
            n_switches = n_switches + int(run.switch_counts[index])
            last_switch = int(run.last_switches[index])
        frames = (*self.held_frames, *run.tail_frames)
        voiced = (*self.held_voiced, *run.tail_voiced)
        n_dropped = len(frames) - min(rule.window - 1, run.length - last_switch)
        return Carry(n_switches, frames[n_dropped:], voiced[n_dropped:])


def find_segments(
    frames: np.ndarray, voiced: np.ndarray, rule: SplitRule, carry: Carry = Carry()
) -> Iterator[Segment]:
    """Yield the segments in a run of frames. If ``carry`` is inside a segment, the first is its continuation."""
    frames = np.concatenate([np.array(carry.held_frames, np.int64), frames])
    voiced = np.concatenate([np.array(carry.held_voiced, bool), voiced])
    inside = carry.inside
    start = len(carry.held_frames)
    last_switch = 0
    for position in _TransitionFinder(voiced, rule).switches(0, inside):
        if inside:
            yield Segment(
                int(frames[start]),
                int(frames[position - 1]),
                position - start,
                closed=True,
            )
        else:
            start = max(last_switch, position - rule.window)
        inside, last_switch = not inside, position
    if inside:
        yield Segment(
            int(frames[start]), int(frames[-1]) + 1, len(frames) - start, closed=False
        )


def find_short_segments(
    frames: np.ndarray, flags: np.ndarray, rule: SplitRule, level: int
) -> Iterator[tuple[Segment, int]]:
    """Yield ``(segment, level)``, re-splitting long segments at stricter levels. ``flags`` has a column per level."""
    for segment in find_segments(frames, flags[:, level], rule):
        if (
            segment.end_frame - segment.start_frame
        ) * rule.frame_ms > rule.max_ms and level < VAD_LEVELS[-1]:
            span = slice(
                *np.searchsorted(frames, [segment.start_frame, segment.end_frame])
            )
            yield from find_short_segments(frames[span], flags[span], rule, level + 1)
        else:
            yield segment, level
