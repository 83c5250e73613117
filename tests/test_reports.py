"""Test the reports on a small synthetic store against hand-computed results."""

import pytest

from tests.support import clip, create_df, make_recording, tuples
from voxmill import schemas
from voxmill.operators import reports
from voxmill.operators.comparison import compare_yield


@pytest.fixture(scope="module")
def store(spark):
    clips = [
        clip(1, 0.0, 10.0, clip_id="jingle", transcript="croeso"),
        clip(1, 10.0, 3610.5),
        clip(1, 4000.0, 4004.0, confidence=0.5),
        clip(2, 0.0, 10.0, clip_id="jingle", transcript="croeso", confidence=0.6),
        clip(2, 10.0, 70.0, language="en"),
        clip(2, 70.0, 71.0, language_isreliable=False),
        clip(2, 80.0, 82.0, language_probability=0.99),
        clip(2, 90.0, 95.0, language=None, duration=None),
        clip(99, 0.0, 1000.0),
    ]
    catalog = [
        make_recording(1),
        make_recording(2, source_channel="sport"),
        make_recording(3),
    ]
    return create_df(spark, clips, schemas.CLIPS), create_df(
        spark, catalog, schemas.AUDIO_FILES
    )


def test_corpus_hours(store):
    assert tuples(reports.corpus_hours(*store)) == [
        ("all", "cy", 6, 3627.5, "1:00:27"),
        ("all", "en", 1, 60.0, "0:01:00"),
        ("all", "total", 8, 3687.5, "1:01:27"),
        ("deduplicated", "cy", 2, 3610.5, "1:00:10"),
        ("deduplicated", "en", 0, 0.0, "0:00:00"),
        ("deduplicated", "total", 2, 3610.5, "1:00:10"),
        ("good", "cy", 3, 3620.5, "1:00:20"),
        ("good", "en", 0, 0.0, "0:00:00"),
        ("good", "total", 3, 3620.5, "1:00:20"),
    ]


def test_corpus_progress(store):
    assert tuples(reports.corpus_progress(*store)) == [
        (1, 3, 3614.5, 2, 3610.5, 2, 3610.5),
        (2, 8, 3687.5, 3, 3620.5, 2, 3610.5),
        (3, 8, 3687.5, 3, 3620.5, 2, 3610.5),
    ]


def test_channel_hours(store):
    assert tuples(reports.channel_hours(*store)) == [
        ("news", "cy", 1, 3, 3614.5, "1:00:14", 2, 3610.5),
        ("sport", None, 1, 1, 0.0, "0:00:00", 1, 0.0),
        ("sport", "cy", 1, 3, 13.0, "0:00:13", 1, 10.0),
        ("sport", "en", 1, 1, 60.0, "0:01:00", 1, 60.0),
    ]


def test_quality_funnel(store):
    assert tuples(reports.quality_funnel(*store)) == [
        (None, 1, 1, 1, 1, 1, 1),
        ("cy", 7, 6, 5, 4, 3, 2),
        ("en", 1, 1, 1, 1, 1, 1),
    ]


def test_confidence_sweep(store):
    actual = tuples(
        reports.confidence_sweep(*store, languages=["cy"], percents=[45, 50, 60, 90])
    )
    assert [row[1:] for row in actual] == [
        (45, 4, 3, 3624.5),
        (50, 3, 2, 3620.5),
        (60, 2, 2, 3610.5),
        (90, 0, 0, 0.0),
    ]


def test_repeated_audio(store):
    assert [row[:4] for row in tuples(reports.repeated_audio(*store))] == [
        ("jingle", 2, 2, 2)
    ]


def test_model_yield(spark, store):
    other_model_clips = [clip(1, 0.0, 7.0, model_name="LARGE", confidence=0.75)]
    other_model_clips += [clip(3, model_name="large"), clip(2, model_name="x")]
    all_clips_df = store[0].union(create_df(spark, other_model_clips, schemas.CLIPS))
    [row] = tuples(
        compare_yield(all_clips_df, {"base": "lab/asr-base", "large": "large"})
    )
    assert row == pytest.approx((1, 3, 1, 2.3 / 3, 0.75, 3610.5, 7.0))
