import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    VOCABULARY,
    assert_same_rows,
    beam,
    decoded,
    create_df,
    records,
    tuples,
)
from voxmill import schemas
from voxmill.functions.tokens import ClipLimits
from voxmill.models import ngrams
from voxmill.models.vocabulary import Vocabulary
from voxmill.operators.alignment import (
    align_words,
    explode_beam_transcripts,
    select_best_hypotheses,
    pack_clips,
    segment_confidence,
)
from voxmill.operators.decoding import (
    BeamSearchConfig,
    decode_beams,
    decode_distinct_segments,
    decode_greedy,
)
from voxmill.operators.rescoring import rescore_beams
from voxmill.sources.arpa import read_arpa


def hypotheses(spark, *segments):
    return select_best_hypotheses(
        create_df(spark, list(segments), schemas.DECODER_BEAMS)
    )


def round_to_centiseconds(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(round(value, 2) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.fixture
def ngram_table(spark):
    return create_df(spark, EDGE_CASE_TABLES["lm_ngrams"], schemas.LM_NGRAMS)


def test_greedy_decoding_merges_repeats_then_drops_blanks(spark):
    emissions_df = create_df(spark, EDGE_CASE_TABLES["emissions"], schemas.EMISSIONS)
    assert tuples(decode_greedy(emissions_df, VOCABULARY)) == [
        (1, 0, "aa b", 4),
        (1, 1, "[UNK]  a", 6),
        (2, 0, "", 0),
        (3, 0, "", 0),
        (4, 0, None, None),
    ]


@pytest.mark.parametrize("partitions_per_core", [0, 1])
def test_duplicate_failed_and_empty_segments_add_no_clips(
    spark, as_if_large, partitions_per_core
):
    n_partitions = max(partitions_per_core * spark.sparkContext.defaultParallelism, 1)
    emissions_df = create_df(
        spark, EDGE_CASE_TABLES["emissions"], schemas.EMISSIONS
    ).repartition(n_partitions)
    clips_df = pack_clips(
        select_best_hypotheses(decode_distinct_segments(emissions_df, VOCABULARY)),
        VOCABULARY,
    )
    assert tuples(clips_df, "audio_id", "segment_idx", "transcript") == [
        (1, 0, "aa b"),
        (1, 1, "[UNK]"),
    ]


def test_confidence_is_softmax_probability_of_best_beam(spark):
    segment_scores = [
        (-10.0, -9.0, -8.0),
        (-5.0, -5.0),
        (-4000.0,),
        (-4000.0, -2000.0),
        (1.0, 2.0, 3.0),
        (),
    ]
    rows = [
        decoded(i, [beam("a", score) for score in scores])
        for i, scores in enumerate(segment_scores)
    ]
    actual = tuples(segment_confidence(create_df(spark, rows, schemas.DECODER_BEAMS)))
    assert [row[2:] for row in actual] == [
        (3, 0.665),
        (2, 0.5),
        (1, 1.0),
        (2, 1.0),
        (3, 0.09),
        (0, None),
    ]


def test_words_end_at_next_separator_or_last_token(spark):
    hypotheses_df = hypotheses(
        spark,
        decoded(1, [beam("ab c?", steps=[0, 2, 5, 10, 13])], start_ms=1000),
        decoded(2, [beam(" a  b", steps=[0, 5, 7, 8, 15])], start_ms=5000),
    )
    assert round_to_centiseconds(
        tuples(align_words(hypotheses_df, VOCABULARY).drop("segment_idx"))
    ) == [
        (1, 0, "ab", 1.0, 1.1),
        (1, 1, "c[UNK]", 1.2, 1.26),
        (2, 0, "a", 5.1, 5.14),
        (2, 1, "b", 5.3, 5.32),
    ]


def test_word_and_duration_limits_reset_at_each_clip_boundary(spark):
    hypotheses_df = hypotheses(
        spark,
        decoded(1, [beam("a " * 31)]),
        decoded(2, [beam("a b c ", steps=[0, 50, 750, 799, 800, 850])], n_steps=1000),
        decoded(
            3, [beam("a b c ", steps=[0, 50, 1000, 1050, 1700, 1750])], n_steps=2000
        ),
    )
    clips = tuples(
        pack_clips(hypotheses_df, VOCABULARY),
        "audio_id",
        "clip_idx",
        "n_words",
        "start_time",
        "end_time",
    )
    assert round_to_centiseconds(clips) == [
        (1, 0, 15, 0.0, 0.58),
        (1, 1, 15, 0.6, 1.18),
        (1, 2, 1, 1.2, 1.22),
        (2, 0, 2, 0.0, 15.98),
        (2, 1, 1, 16.0, 17.0),
        (3, 0, 1, 0.0, 1.0),
        (3, 1, 2, 20.0, 35.0),
    ]


def test_clip_limits_are_configurable(spark):
    clips_df = pack_clips(
        hypotheses(spark, decoded(1, [beam("a b c d ab")])),
        VOCABULARY,
        ClipLimits(max_words=2),
    )
    assert tuples(clips_df, "clip_idx", "transcript") == [
        (0, "a b"),
        (1, "c d"),
        (2, "ab"),
    ]


def test_long_hypothesis_is_packed_without_truncation(spark):
    clips_df = pack_clips(
        hypotheses(spark, decoded(1, [beam("abc " * 30_000)], n_steps=120_000)),
        VOCABULARY,
    )
    assert tuples(clips_df, "clip_idx", "n_words") == [
        (clip_idx, 15) for clip_idx in range(2000)
    ]


@pytest.mark.parametrize(("n_unused", "shard_entries"), [(0, 1), (50_000, 20_000)])
def test_decoding_is_independent_of_sharding_and_does_not_broadcast(
    spark, ngram_table, monkeypatch, n_unused, shard_entries
):
    rng = np.random.default_rng(5)
    tokens = list(VOCABULARY.tokens)
    matrices = [
        rng.normal(0, 3, (12, len(tokens))).astype(np.float32).tolist()
        for _ in range(20)
    ]
    emissions_df = create_df(
        spark,
        [(i, 0, 0, 240, logits) for i, logits in enumerate(matrices)],
        schemas.EMISSIONS,
    )
    padded_df = ngram_table.union(
        spark.range(n_unused).selectExpr("concat('x', id)", "1", "-1D", "-1D")
    )
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    config = BeamSearchConfig(
        language_model=ngrams.NgramModel.from_table(
            padded_df, shard_entries=shard_entries
        )
    )
    scorer = brute_force.WordRewardScorer(records(ngram_table), tokens)
    expected = [
        dict(audio_id=i, beam_rank=rank, score=score)
        for i, logits in enumerate(matrices)
        for rank, (score, _) in enumerate(
            brute_force.beam_search(logits, tokens, scorer)
        )
    ]
    actual_df = explode_beam_transcripts(
        decode_beams(emissions_df, VOCABULARY, config), VOCABULARY
    )
    assert_same_rows(actual_df.select("audio_id", "beam_rank", "score"), expected)


def test_rescoring_can_change_best_beam(spark, ngram_table, as_if_large):
    beams_df = create_df(
        spark,
        [decoded(1, [beam("ab dc", -10.0), beam(" ab  cd", -9.0)])],
        schemas.DECODER_BEAMS,
    )
    [best] = records(rescore_beams(beams_df, VOCABULARY, ngram_table))
    assert (best["beam_rank"], best["transcript"], best["lm_log10"]) == (
        1,
        "ab cd",
        pytest.approx(-0.45),
    )


def test_read_arpa_returns_ngram_table(spark, tmp_path):
    # Synthetic language model.
    (tmp_path / "lm.arpa").write_text(
        "\\data\\\nngram 1=2\nngram 2=1\n\n"
        "\\1-grams:\n-7\t<unk>\n-1.5\tab\t-0.25\n\n"
        "\\2-grams:\n-0.5\tab ab\n\n\\end\\\n"
    )
    expected = [
        ("<unk>", 1, -7.0, None),
        ("ab", 1, -1.5, -0.25),
        ("ab ab", 2, -0.5, None),
    ]
    assert tuples(read_arpa(spark, str(tmp_path / "lm.arpa"))) == expected


@pytest.mark.parametrize(
    "rows",
    [
        [(0, "|", None), (2, "[PAD]", None)],
        [(0, "|", None)],
        [(0, "|", None), (1, "[PAD]", None), (2, "a b", 1)],
    ],
)
def test_invalid_vocabularies_are_rejected(spark, rows):
    with pytest.raises(ValueError):
        Vocabulary.from_table(create_df(spark, rows, schemas.MODEL_TOKENS))
