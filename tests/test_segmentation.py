"""Test that block-wise segmentation, using very small blocks, matches a single pass over each recording."""

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, tuples, voice_frames
from voxmill import schemas
from voxmill.kernels.hysteresis import SplitRule
from voxmill.operators.segmentation import (
    compare_levels,
    refine_segments,
    find_speech_segments,
)

VOICE_FRAME_ROWS = voice_frames()
RECORDINGS = brute_force.group_flags_by_recording(VOICE_FRAME_ROWS)


@pytest.fixture(scope="module")
def frames(spark):
    return create_df(spark, VOICE_FRAME_ROWS, schemas.VOICE_FRAMES)


@pytest.mark.parametrize(("block_words", "level"), [(1, 0), (5, 2)])
def test_speech_segments_are_independent_of_block_size(
    frames, as_if_large, block_words, level
):
    expected = [
        (audio_id, segment_idx, *segment[:3])
        for audio_id, frame_flags in RECORDINGS.items()
        for segment_idx, segment in enumerate(
            brute_force.segments(
                [(index, flags[level]) for index, flags in frame_flags]
            )
        )
    ]
    assert tuples(
        find_speech_segments(frames, SplitRule(level=level), block_words)
    ) == sorted(expected)


@pytest.mark.parametrize("block_words", [2, 2048])
def test_refined_segments_are_independent_of_block_size(frames, block_words):
    expected = [
        dict(audio_id=audio_id) | segment
        for audio_id, frame_flags in RECORDINGS.items()
        for segment in brute_force.refined(frame_flags, max_ms=1500)
    ]
    assert {segment["level"] for segment in expected} == {0, 1, 2, 3}
    assert_same_rows(
        refine_segments(frames, SplitRule(max_ms=1500), block_words), expected
    )


def test_compare_levels_returns_one_row_per_level_without_speech(spark):
    no_speech_df = create_df(
        spark, [(1, 7, None, False, True, None)] * 2, schemas.VOICE_FRAMES
    )
    assert tuples(compare_levels(no_speech_df)) == [
        (1, level, 1, int(level == 2), 0, 0, 0, None) for level in range(4)
    ]


def test_empty_input_produces_no_segments(spark):
    assert refine_segments(create_df(spark, [], schemas.VOICE_FRAMES)).isEmpty()
