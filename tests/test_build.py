"""End-to-end build tests on a small corpus of synthetic, tone-coded recordings."""

import hashlib
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    MODEL,
    NOON,
    assert_same_rows,
    clip,
    list_clip_files,
    create_corpus_with_history,
    file_states,
    create_df,
    media,
    make_model_with_hook,
    make_recording,
    records,
    generate_speech,
    generate_tone,
    tuples,
    wav,
    read_wav_samples,
    write_files,
)
from voxmill import schemas
from voxmill.operators.clips import QualityBar
from voxmill.operators.recognition import Recognizer, score_speech
from voxmill.plans.build import build_corpus
from voxmill.plans.languages import retag_corpus, train_language_detector
from voxmill.plans.transcription import transcribe_files, transcribe_pending
from voxmill.sources.corpus import Corpus
from voxmill.sources.manifests import read_manifest

RECOGNIZER = Recognizer(MODEL)
DOWNLOADS = {
    "news/_a__Talk.wav": wav(generate_speech("ab ab ab", "cd cd cd")),
    "news/older/b__Again.wav": wav(generate_speech("ab ab ab")),
    "news/c__Wide.wav": wav(
        np.stack([generate_speech("dŵ cab", rate=44100)] * 2, axis=1), 44100
    ),
    "news/d__Hum.wav": wav(generate_tone(100, 1.0)),
    "news/e__Broken.wav": b"RIFF",
    "news/nameless.wav": wav(generate_speech("ab ab")),
    "news/f__Partial.wav.part": b"",
    "news/downloaded.txt": b"video _a\r\nvideo b",
}


def assert_clips_match_audio(corpus: Corpus, root: Path) -> None:
    for row in records(corpus.clips.read().filter("model_name <> 'earlier'")):
        samples = read_wav_samples(
            list_clip_files(root / "dataset" / "clips")[row["clip_id"]].read_bytes()
        )
        assert hashlib.md5(samples).hexdigest() + ".wav" == row["clip_id"]
        assert len(samples) == math.floor(16000 * row["end_time"]) - math.floor(
            16000 * row["start_time"]
        )


def test_build_publishes_all_outputs_and_is_idempotent(spark, tmp_path):
    corpus = create_corpus_with_history(
        spark, tmp_path, [make_recording(1, source_file_path="/gone.wav")]
    )
    write_files(tmp_path / "downloads", DOWNLOADS)
    (tmp_path / "channels.txt").write_text("# wanted\nnews\n")
    listings_df = create_df(
        spark,
        [("news", video_id, "Title", NOON) for video_id in ("_a", "b", "new")],
        schemas.CHANNEL_VIDEOS,
    )

    result = build_corpus(corpus, RECOGNIZER, listings_df)
    assert tuples(
        result.recordings, "audio_id", "source_id", "new_clips", "status"
    ) == [
        (1, "v1", 0, "missing"),
        (2, "_a", 2, "transcribed"),
        (3, "b", 1, "transcribed"),
        (4, "c", 1, "transcribed"),
        (5, "d", 0, "wordless"),
        (6, "e", 0, "unreadable"),
    ]
    assert tuples(corpus.download_plan.read(), "video_id") == [("new",)]
    assert tuples(corpus.quarantine.read(), "problem") == [
        ("malformed_name",),
        ("missing",),
        ("unreadable",),
    ]
    assert ("all", "total", 4) in tuples(result.hours, "tier", "scope", "n_clips")
    manifest_df = read_manifest(
        spark, str(tmp_path / "dataset" / "test_tones_clips.tsv")
    )
    assert tuples(
        manifest_df.filter("source_id <> 'c'"), "source_id", "transcript", "language"
    ) == [
        ("_a", "ab ab ab", "cy"),
        ("_a", "cd cd cd", "en"),
        ("b", "ab ab ab", "cy"),
    ]
    assert tuples(manifest_df.filter("source_id = 'c'"), "transcript") == [("dŵ cab",)]
    assert_clips_match_audio(corpus, tmp_path)

    def take_snapshot() -> tuple:
        published_df = read_manifest(
            spark, str(tmp_path / "dataset" / "test_tones_clips.tsv")
        )
        tables = corpus.catalog.read(), corpus.clips.read(), published_df
        return *map(tuples, tables), file_states(tmp_path / "dataset" / "clips")

    def fail_if_called(samples):
        raise AssertionError(
            "nothing is left to transcribe, the wordless file included"
        )

    before = take_snapshot()
    assert len(before[-1]) == 3
    rerun = build_corpus(
        Corpus(spark, str(tmp_path)), Recognizer(make_model_with_hook(fail_if_called))
    )
    statuses = [status for _, status in tuples(rerun.recordings, "audio_id", "status")]
    assert statuses == ["missing", "done", "done", "done", "wordless", "unreadable"]
    assert take_snapshot() == before

    redownloaded_files = {
        "news/d__Hum.wav": wav(generate_speech("ba ba")),
        "news/e__Broken.wav": wav(generate_speech("dc dc")),
    }
    write_files(tmp_path / "downloads", redownloaded_files)
    retry_result = transcribe_pending(corpus, corpus.list_downloads(), RECOGNIZER)
    assert tuples(retry_result.clips, "audio_source_id", "transcript") == [
        (5, "ba ba"),
        (6, "dc dc"),
    ]


def test_build_on_empty_folder_creates_empty_corpus(spark, tmp_path):
    result = build_corpus(Corpus(spark, str(tmp_path / "new")), RECOGNIZER)
    assert result.recordings.isEmpty()
    assert (
        tuples(result.hours, "n_clips", "seconds", "hms") == [(0, 0.0, "0:00:00")] * 9
    )
    assert len(list((tmp_path / "new" / "dataset").glob("*.tsv"))) == 3


def test_interrupted_run_resumes_without_reprocessing_committed_recordings(
    spark, tmp_path, monkeypatch
):
    texts = {audio_id: "ab " * audio_id + "cd" for audio_id in range(1, 7)}
    files_df = media(
        spark,
        {
            f"/{audio_id}.wav": wav(generate_speech(text, text))
            for audio_id, text in texts.items()
        },
    )
    corpus = create_corpus_with_history(
        spark,
        tmp_path,
        [make_recording(n, source_file_path=f"/{n}.wav") for n in texts],
    )
    allowed_commits = [corpus.append_clips]
    monkeypatch.setattr(
        corpus, "append_clips", lambda *args: allowed_commits.pop()(*args)
    )
    with pytest.raises(IndexError):
        transcribe_pending(corpus, files_df, RECOGNIZER, bytes_per_commit=400_000)

    def read_stored_clips() -> list[tuple]:
        return tuples(
            corpus.clips.read().filter("model_name <> 'earlier'"),
            "audio_source_id",
            "transcript",
        )

    committed_ids = {audio_id for audio_id, _ in read_stored_clips()}
    assert 0 < len(committed_ids) < len(texts)
    assert read_stored_clips() == sorted(
        [(audio_id, texts[audio_id]) for audio_id in committed_ids] * 2
    )
    assert len(list_clip_files(tmp_path / "dataset" / "clips")) > len(committed_ids)

    model_calls = spark.sparkContext.accumulator(0)
    transcribe_pending(
        Corpus(spark, str(tmp_path)),
        files_df,
        Recognizer(make_model_with_hook(lambda samples: model_calls.add(1))),
    )
    assert model_calls.value == 2 * (len(texts) - len(committed_ids))
    assert read_stored_clips() == sorted([*texts.items()] * 2)
    assert_clips_match_audio(corpus, tmp_path)


def test_failed_segment_is_quarantined_and_recording_stays_pending(spark, tmp_path):
    def raise_oom_on_long_segment(samples):
        if len(samples) > 20_000:
            raise MemoryError("the segment is too long")

    files_df = media(
        spark,
        {
            "/mixed.wav": wav(generate_speech("ab ab", "cd " * 10)),
            "/short.wav": wav(generate_speech("ab ab")),
        },
    )
    paths = ["/mixed.wav", "/short.wav", "/short.wav"]
    recordings = [
        make_recording(audio_id, source_file_path=path)
        for audio_id, path in enumerate(paths, 1)
    ]
    corpus = create_corpus_with_history(spark, tmp_path, recordings)
    failing_recognizer = replace(
        RECOGNIZER, model=make_model_with_hook(raise_oom_on_long_segment)
    )

    assert tuples(
        transcribe_files(files_df, failing_recognizer, corpus.quarantine), "path"
    ) == [("/mixed.wav",), ("/short.wav",)]
    assert tuples(
        corpus.quarantine.read(), "source", "position", "problem", "detail"
    ) == [("/mixed.wav", 1, "failed", "MemoryError: the segment is too long")]
    result = transcribe_pending(corpus, files_df, failing_recognizer)
    assert tuples(result.problems) == [(1, "failed")]
    [(_, *first), (_, *second)] = tuples(result.clips)
    assert first == second
    assert tuples(
        transcribe_pending(corpus, files_df, RECOGNIZER).clips, "audio_source_id"
    ) == [(1,), (1,)]


def test_rebuild_after_segment_failure_matches_clean_build(spark, tmp_path):
    def fail_on_long_segment(samples):
        if len(samples) > 20_000:
            raise OSError("the device is gone")

    write_files(
        tmp_path / "downloads",
        {"news/a__Talk.wav": wav(generate_speech("ab ab", "cd " * 10))},
    )
    corpus = create_corpus_with_history(spark, tmp_path, [])
    failed_build = build_corpus(
        corpus, Recognizer(make_model_with_hook(fail_on_long_segment))
    )
    assert tuples(failed_build.recordings, "new_clips", "status") == [(0, "unreadable")]
    assert tuples(corpus.quarantine.read(), "problem", "detail") == [
        ("failed", "OSError: the device is gone")
    ]
    assert tuples(
        build_corpus(corpus, RECOGNIZER).recordings, "new_clips", "status"
    ) == [(2, "transcribed")]
    transcripts = tuples(
        corpus.clips.read().filter("model_name <> 'earlier'"), "transcript"
    )
    assert transcripts == [("ab ab",), (" ".join(["cd"] * 10),)]


def test_segment_is_retried_on_transient_failure(spark, tmp_path):
    calls = []

    def fail_twice(samples):
        calls.append(len(samples))
        if len(calls) <= 2:
            raise MemoryError("not now")

    quarantine = Corpus(spark, str(tmp_path)).quarantine
    clips_df = transcribe_files(
        media(spark, {"a": wav(generate_speech("ab ab"))}),
        Recognizer(make_model_with_hook(fail_twice)),
        quarantine,
    )
    assert (
        tuples(clips_df, "transcript") == [("ab ab",)] and quarantine.read().isEmpty()
    )


def test_chunked_inference_matches_unchunked_logits_and_clips(spark, tmp_path):
    def assert_at_most_eleven_steps(samples):
        assert len(samples) <= 11 * MODEL.step_samples

    files_df = media(
        spark, {"/long.wav": wav(generate_speech("ab cd dŵ " * 130, rate=8000), 8000)}
    )
    unchunked = replace(RECOGNIZER, range_steps=10**6)
    chunked = Recognizer(
        make_model_with_hook(assert_at_most_eleven_steps),
        range_steps=7,
        context_steps=2,
    )

    def compute_logits(recognizer: Recognizer) -> np.ndarray:
        return np.concatenate(
            [
                logits
                for _, logits in tuples(
                    score_speech(files_df, recognizer), "first_step", "logits"
                )
            ]
        )

    def build_clips(name: str, recognizer: Recognizer):
        corpus = create_corpus_with_history(
            spark, tmp_path / name, [make_recording(1, source_file_path="/long.wav")]
        )
        return transcribe_pending(corpus, files_df, recognizer).clips

    assert len(compute_logits(unchunked)) > RECOGNIZER.range_steps and np.allclose(
        compute_logits(chunked), compute_logits(unchunked)
    )
    expected_df = build_clips("whole", unchunked)
    assert expected_df.count() == 26
    assert_same_rows(build_clips("ranged", chunked), expected_df, tolerance=0.02)


def test_existing_flat_clip_layout_is_preserved(spark, tmp_path):
    (tmp_path / "old" / "dataset" / "clips").mkdir(parents=True)
    for _ in range(2):
        assert [
            Corpus(spark, str(tmp_path / name)).create().clip_folder().levels
            for name in ("old", "new")
        ] == [0, 2]


def test_retag_promotes_clips_built_before_language_training_to_good_tier(
    spark, tmp_path
):
    write_files(
        tmp_path / "downloads", {"news/a__Talk.wav": wav(generate_speech("ab " * 15))}
    )
    corpus = Corpus(spark, str(tmp_path))
    criteria = QualityBar(confidence_above=0.0)
    assert ("good", "cy", 0) in tuples(
        build_corpus(corpus, RECOGNIZER, bar=criteria).hours, "tier", "scope", "n_clips"
    )
    clips_before = tuples(corpus.clips.read(), *schemas.CLIPS.names[:8])

    examples = [
        clip(0, transcript="ab " * 5000),
        clip(0, transcript="cd " * 5000, language="en"),
    ]
    train_language_detector(
        create_df(spark, examples, schemas.CLIPS), corpus.language_model
    )
    assert ("good", "cy", 1) in tuples(
        retag_corpus(corpus, MODEL.name, criteria), "tier", "scope", "n_clips"
    )
    assert tuples(corpus.clips.read(), *schemas.CLIPS.names[:8]) == clips_before
    files_before = file_states(tmp_path / "tables" / "clips")
    retag_corpus(corpus, MODEL.name, criteria)
    assert file_states(tmp_path / "tables" / "clips") == files_before
