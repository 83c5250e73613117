import hashlib

import numpy as np
import pytest

from tests.support import (
    clip,
    list_clip_files,
    file_states,
    create_df,
    media,
    make_recording,
    records,
    generate_speech,
    tuples,
    wav,
    read_wav_samples,
)
from voxmill import schemas
from voxmill.models.voice import AdaptiveDetector, LoudnessDetector
from voxmill.operators.audio import flag_speech, frame_audio, probe_audio
from voxmill.operators.problems import drop_errors
from voxmill.plans.audio_exports import (
    export_clip_audio,
    export_speech,
    flag_speech_in_files,
    split_files,
)
from voxmill.sources.audio_files import ClipFolder, write_normalized, write_spans
from voxmill.sources.quarantine import Quarantine
from voxmill.sources.spans import SpanRouting
from voxmill.storage import write_file_atomically

RAMP_SAMPLES = np.arange(32000) - 16000


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


def assert_named_by_content_hash(folder) -> None:
    for file in list_clip_files(folder).values():
        assert (
            file.name
            == hashlib.md5(read_wav_samples(file.read_bytes())).hexdigest() + ".wav"
        )


def test_probe_audio_reports_first_error(spark, as_if_large):
    files = {
        "fine": wav(np.zeros(4000), 8000),
        "stereo": wav(np.zeros((441, 2)), 44100, width=1),
        "wide": wav(np.zeros(441), 44100, width=3),
        "fast": wav([], 44100),
        "empty": b"",
    }
    assert tuples(probe_audio(media(spark, files))) == [
        ("empty", None, None, None, None, None, "unreadable"),
        ("fast", 44100, 1, 2, 0, 0.0, "bad_rate"),
        ("fine", 8000, 1, 2, 4000, 0.5, None),
        ("stereo", 44100, 2, 1, 441, 0.01, "not_mono"),
        ("wide", 44100, 1, 3, 441, 0.01, "not_16_bit"),
    ]


@pytest.mark.parametrize(
    ("keep_remainder", "n_samples"), [(False, 2500 * 480), (True, 2500 * 480 + 40)]
)
def test_concatenated_frames_match_original_samples(spark, keep_remainder, n_samples):
    samples = (
        np.random.default_rng(0).integers(-9999, 9999, 2500 * 480 + 40).astype("<i2")
    )
    frames_df = frame_audio(
        media(spark, {"long": wav(samples), "bad": b""}), keep_remainder=keep_remainder
    )
    indexes, pcm_chunks = zip(*tuples(drop_errors(frames_df), "frame_idx", "pcm"))
    assert indexes == tuple(range(2500 + keep_remainder))
    assert b"".join(pcm_chunks) == samples[:n_samples].tobytes()


def test_voicing_threshold_is_inclusive(spark):
    files_df = media(spark, {"steps": wav(np.repeat([99, 100, 399, 400, -32768], 160))})
    flags_df = drop_errors(flag_speech(files_df, levels=(0, 2), frame_ms=10))
    assert tuples(flags_df.drop("path")) == [
        (0, 160 * 99**2, False, False),
        (1, 160 * 100**2, True, False),
        (2, 160 * 399**2, True, False),
        (3, 160 * 400**2, True, True),
        (4, 160 * 32768**2, True, True),
    ]


@pytest.mark.parametrize(
    "bad", [dict(levels=(0, 4)), dict(levels=(-1,)), dict(frame_ms=15)]
)
def test_flag_speech_rejects_unsupported_levels_and_frame_sizes(spark, bad):
    with pytest.raises(ValueError):
        flag_speech(media(spark, {}), **bad)


def test_split_files_quarantines_non_native_and_unreadable_files(spark, quarantine):
    files_df = media(
        spark,
        {
            "ok": wav(generate_speech("abab", "cdcd")),
            "slow": wav(generate_speech("abab", rate=8000), 8000),
            "bad": b"",
        },
    )
    assert tuples(split_files(files_df, quarantine), "path", "segment_idx") == [
        ("ok", 0),
        ("ok", 1),
    ]
    assert tuples(quarantine.read(), "source", "problem", "detail") == [
        ("bad", "unreadable", "the file is empty"),
        ("slow", "not_native", "8000 Hz, 1 channels, 16 bits"),
    ]
    assert split_files(
        files_df, quarantine, LoudnessDetector(bars=(9000,) * 4)
    ).isEmpty()


def test_saved_detector_flags_readable_files_and_quarantines_unreadable_files(
    spark, tmp_path, quarantine
):
    detector = AdaptiveDetector(weights=(1.0, 0.0, 0.0), bias=-3.5)
    model_path = str(tmp_path / "voice.json")
    detector.save(spark, model_path)
    assert AdaptiveDetector.load(spark, model_path) == detector
    flags_df = flag_speech_in_files(
        media(
            spark, {"slow": wav(generate_speech("abab", rate=8000), 8000), "bad": b""}
        ),
        quarantine,
        detector,
    )
    voiced = dict(tuples(flags_df, "frame_idx", "voiced_0"))
    assert (len(voiced), voiced[10], voiced[24], voiced[40]) == (48, False, True, False)
    assert tuples(quarantine.read(), "source", "problem") == [("bad", "unreadable")]


def test_write_normalized_outputs_native_format(spark, tmp_path):
    files_df = media(
        spark,
        {
            "native": wav(RAMP_SAMPLES),
            "stereo": wav(np.stack([RAMP_SAMPLES - 7, RAMP_SAMPLES + 7], axis=1)),
        },
    )
    for row in records(write_normalized(files_df, str(tmp_path))):
        with open(row["written_to"], "rb") as output_file:
            assert np.array_equal(read_wav_samples(output_file.read()), RAMP_SAMPLES)
        assert (row["converted"], row["n_samples"]) == (
            row["path"] == "stereo",
            len(RAMP_SAMPLES),
        )


def test_export_speech_deduplicates_clips_and_is_idempotent(
    spark, tmp_path, quarantine
):
    files_df = media(
        spark,
        {
            "b": wav(generate_speech("abab", "cdcd", "abab")),
            "a": wav(generate_speech("cdcd")),
            "bad": b"",
        },
    )
    folder = ClipFolder(str(tmp_path / "clips"))
    listing_path = str(tmp_path / "clips.tsv")
    first_run = tuples(
        export_speech(files_df, folder, listing_path, quarantine),
        "path",
        "n_segments",
        "clip_id",
    )
    assert [row[:2] for row in first_run] == [("a", 2), ("b", 2)]
    assert sorted(list_clip_files(tmp_path / "clips")) == sorted(
        row[2] for row in first_run
    )
    assert_named_by_content_hash(tmp_path / "clips")

    before = file_states(tmp_path / "clips")
    assert (
        tuples(
            export_speech(files_df, folder, listing_path, quarantine),
            "path",
            "n_segments",
            "clip_id",
        )
        == first_run
    )
    assert file_states(tmp_path / "clips") == before


def test_export_clip_audio_clamps_spans_to_available_samples(
    spark, tmp_path, quarantine
):
    paths = ["ramp", "ramp", "slow", "gone", None]
    recordings = [
        make_recording(audio_id, source_file_path=path)
        for audio_id, path in enumerate(paths, 1)
    ]
    catalog_df = create_df(spark, recordings, schemas.AUDIO_FILES)
    spans = [
        clip(1, 0.5, 1.0),
        clip(1, 0.5, 1.0),
        clip(1, 1.5, 1e308),
        clip(1, 1.0, 0.5),
        clip(1, 5.0, 6.0),
    ]
    clips_df = create_df(
        spark,
        spans + [clip(audio_id, 0.5, 1.0) for audio_id in range(2, 7)],
        schemas.CLIPS,
    )
    files_df = media(
        spark, {"ramp": wav(RAMP_SAMPLES), "slow": wav(RAMP_SAMPLES, 8000)}
    )
    exported = tuples(
        export_clip_audio(
            clips_df,
            catalog_df,
            files_df,
            ClipFolder(str(tmp_path / "clips")),
            quarantine,
        )
    )
    middle_id, end_id = (
        hashlib.md5(samples.astype("<i2")).hexdigest() + ".wav"
        for samples in (RAMP_SAMPLES[8000:16000], RAMP_SAMPLES[24000:])
    )
    assert exported == [
        (1, 0.5, 1.0, 8000, middle_id),
        (1, 1.0, 0.5, 0, None),
        (1, 1.5, 1e308, 8000, end_id),
        (1, 5.0, 6.0, 0, None),
        (2, 0.5, 1.0, 8000, middle_id),
    ]
    assert list_clip_files(tmp_path / "clips").keys() == {middle_id, end_id}
    assert_named_by_content_hash(tmp_path / "clips")


def test_write_spans_writes_every_span_across_multiple_batches(
    spark, tmp_path, as_if_large
):
    rows = [("ramp", 1, i / 64, (i + 1) / 64) for i in range(100)]
    spans_df = create_df(
        spark,
        rows,
        "path string, audio_source_id bigint, start_time double, end_time double",
    )
    routing = SpanRouting(per_bundle=4, per_task=50)
    written_df = write_spans(
        spans_df,
        media(spark, {"ramp": wav(RAMP_SAMPLES)}),
        ClipFolder(str(tmp_path)),
        routing=routing,
    )
    assert tuples(written_df, "start_time", "n_samples") == [
        (row[2], 250) for row in rows
    ]
    assert len(list_clip_files(tmp_path)) == 100


def test_interrupted_write_leaves_no_partial_file_at_target_path(tmp_path):
    def interrupted_chunks():
        yield b"the first half"
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        write_file_atomically(str(tmp_path / "clip.wav"), interrupted_chunks())
    assert not (tmp_path / "clip.wav").exists()
