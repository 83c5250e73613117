import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from voxmill.kernels.hysteresis import (
    Carry,
    SplitRule,
    find_segments,
    find_short_segments,
    summarize_run,
)


def find_segments_ms(pattern: str) -> list[tuple[int, int, int]]:
    voiced = np.array([flag == "1" for flag in pattern], bool)
    segments = find_segments(np.arange(len(voiced)), voiced, SplitRule())
    return [(30 * start, 30 * end, n_frames) for start, end, n_frames, _ in segments]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("", []),
        ("0" * 20, []),
        ("1" * 5 + "0" * 15, []),
        ("1" * 6, [(0, 180, 6)]),
        ("0" * 10 + "1" * 10 + "0" * 10, [(180, 750, 20)]),
        ("1" * 6 + "0" * 6 + "1" * 6, [(0, 330, 12), (360, 540, 6)]),
        ("1111100001001111", [(0, 480, 16)]),
    ],
)
def test_finds_segments_in_known_patterns(pattern, expected):
    assert find_segments_ms(pattern) == expected


@pytest.mark.parametrize(
    ("n_frames", "voiced_levels", "expected"),
    [(500, 4, [(0, 500, 0)]), (501, 4, [(0, 501, 3)]), (600, 1, [])],
)
def test_only_segments_over_max_length_are_resplit(n_frames, voiced_levels, expected):
    flags = np.tile(np.arange(4) < voiced_levels, (n_frames, 1))
    segments = find_short_segments(np.arange(n_frames), flags, SplitRule(), level=0)
    assert [
        (segment.start_frame, segment.end_frame, level) for segment, level in segments
    ] == expected


@settings(max_examples=600, deadline=None, database=None)
@given(
    runs=st.lists(st.lists(st.booleans(), max_size=40), max_size=12),
    window=st.sampled_from([1, 2, 3, 10, 10, 10]),
    threshold=st.sampled_from([0.0, 0.3, 0.5, 0.5, 0.9]),
)
def test_incremental_segmentation_matches_single_pass(runs, window, threshold):
    rule = SplitRule(window=window, threshold=threshold)
    carry = Carry()
    merged = {}
    frames = []
    for run in runs:
        indexes = 3 * np.arange(len(frames), len(frames) + len(run))
        voiced = np.array(run, bool)
        frames += zip(indexes.tolist(), run)
        partial_segments = find_segments(indexes, voiced, rule, carry) if run else []
        for segment_idx, segment in enumerate(partial_segments, carry.n_switches // 2):
            start, _, n_frames, _ = merged.get(
                segment_idx, (30 * segment.start_frame, None, 0, None)
            )
            merged[segment_idx] = (
                start,
                30 * segment.end_frame,
                n_frames + segment.n_frames,
                segment.closed,
            )
        carry = carry.across(summarize_run(indexes, voiced, rule), rule)
    assert merged == dict(enumerate(brute_force.segments(frames, window, rule.needed)))


@pytest.mark.parametrize(
    "bad",
    [
        dict(level=4),
        dict(level=-1),
        dict(frame_ms=25),
        dict(window=0),
        dict(threshold=1.0),
    ],
)
def test_invalid_split_rules_are_rejected(bad):
    with pytest.raises(ValueError):
        SplitRule(**bad)
