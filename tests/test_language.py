"""Tests for the language detector, using synthetic sentences."""

import pytest

from tests.support import clip, create_df, tuples
from voxmill import schemas
from voxmill.operators import language
from voxmill.operators.language import (
    LanguageDetector,
    count_features,
    build_language_examples,
    tag_missing_languages,
)

TEXTS = {
    "cy": "mae'r tŷ yn llawn dŵr heddiw ",
    "en": "the house is full of water today ",
}


@pytest.fixture(scope="module")
def counts(spark):
    examples = [(text * 200, label, False) for label, text in TEXTS.items()] + [
        ("the water " * 9999, "de", True)
    ]
    return count_features(
        create_df(
            spark, examples, "transcript string, language string, held_out boolean"
        )
    )


@pytest.fixture(scope="module")
def detector(counts):
    return LanguageDetector.from_counts(counts)


def detect_languages(
    spark, detector: LanguageDetector, *texts: str | None
) -> list[tuple]:
    tagged_df = detector.tag(
        create_df(spark, list(enumerate(texts)), "number int, transcript string")
    )
    return [
        row[1:] for row in tuples(tagged_df, "number", *language.PREDICTION_COLUMNS)
    ]


def test_held_out_examples_are_excluded_from_training(detector):
    assert detector.languages == ("cy", "en")


def test_examples_are_distinct_reliable_and_not_blank(spark):
    rows = [
        clip(1, transcript="a"),
        clip(2, transcript="a"),
        clip(1, transcript="b"),
        clip(1, transcript=" "),
    ]
    rows += [
        clip(1, language=None),
        clip(1, language_isreliable=False),
        clip(1, language_isreliable=None),
    ]
    assert tuples(build_language_examples(create_df(spark, rows, schemas.CLIPS))) == [
        ("a", "cy", True),
        ("b", "cy", False),
    ]


def test_unambiguous_text_is_reliable_and_unseen_words_use_character_features(
    spark, detector
):
    welsh, unseen_word, unseen_script, null_text = detect_languages(
        spark, detector, TEXTS["cy"] * 3, "waterhouses", "北京", None
    )
    assert welsh == ("cy", True, 1.0)
    assert unseen_word[:2] == ("en", True)
    assert not unseen_script[1] and not null_text[1]


def test_detection_ignores_case_and_whitespace(spark, detector, as_if_large):
    assert (
        len(
            set(
                detect_languages(
                    spark, detector, "tŷ of", "TŶ OF", " Tŷ \tof\n", "tŷ of"
                )
            )
        )
        == 1
    )


def test_long_text_is_not_truncated(spark, detector):
    assert (
        detect_languages(spark, detector, TEXTS["en"] * 300 + TEXTS["cy"] * 900)[0][0]
        == "cy"
    )


def test_untrained_detector_returns_undetermined(spark, counts):
    assert detect_languages(
        spark, LanguageDetector.from_counts(counts.limit(0)), "today"
    ) == [("und", False, 0.0)]


def test_broadcast_model_size_limit_is_enforced(counts, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        LanguageDetector.from_counts(counts)


def test_tagging_updates_only_clips_with_text_and_null_language(spark, detector):
    null_language = dict(
        language=None, language_isreliable=None, language_probability=None
    )
    unchanged = [
        clip(1, transcript=TEXTS["en"]),
        clip(2, transcript=" ", **null_language),
        clip(3, transcript=None, **null_language),
    ]
    clips_df = create_df(
        spark,
        unchanged + [clip(4, transcript=TEXTS["cy"] * 3, **null_language)] * 2,
        schemas.CLIPS,
    )
    expected_df = create_df(
        spark, unchanged + [clip(4, transcript=TEXTS["cy"] * 3)] * 2, schemas.CLIPS
    )
    assert tuples(
        tag_missing_languages(clips_df, detector).drop("newly_tagged")
    ) == tuples(expected_df)
