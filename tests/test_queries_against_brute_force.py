"""Test queries that have no SQL equivalent against brute-force reference implementations on the sample tables."""

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cached_property, partial

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, records, run_sql, read_parquet_rows
from voxmill.queries import (
    audio,
    decoding,
    ingest_sql,
    language,
    reports,
    streams,
    transcription,
)

# Two prefixes at the beam pruning cutoff can differ by only a rounding error. Which one is kept slightly
# changes the confidence.
NATIVE_TOLERANCES = {"start_time": 1e-9, "end_time": 1e-9, "confidence": 0.02}


def md5_hex(content) -> str:
    return hashlib.md5(content).hexdigest()


def drop_words_field(clip: dict) -> dict:
    return {name: value for name, value in clip.items() if name != "words"}


class SampleDataset:
    """In-memory sample tables and the reference results computed from them."""

    def __init__(self, tables: str):
        self.rows = lambda name: read_parquet_rows(tables, name)
        self.model_tokens = sorted(
            self.rows("model_tokens"), key=lambda row: row["token_index"]
        )
        self.tokens = [row["token"] for row in self.model_tokens]
        self.reward = brute_force.WordRewardScorer(self.rows("lm_ngrams"), self.tokens)
        self.files = {row["path"]: row["content"] for row in self.rows("media_files")}
        self.wavs = {
            path: content
            for path, content in self.files.items()
            if path.endswith(".wav")
        }
        native_samples = {
            path: brute_force.read_native_samples(content)
            for path, content in self.wavs.items()
        }
        self.natives = {
            path: samples
            for path, samples in native_samples.items()
            if samples is not None
        }
        resampled = {
            path: brute_force.resample_with_fft(content)
            for path, content in self.files.items()
        }
        self.converted = {
            path: samples for path, samples in resampled.items() if samples is not None
        }
        self.flags = brute_force.group_flags_by_recording(self.rows("voice_frames"))
        emissions = {
            (row["audio_id"], row["segment_idx"]): row
            for row in self.rows("emissions")
            if row["logits"]
        }
        self.emissions = list(emissions.values())

    def text(self, tokens: tuple) -> str:
        return "".join(self.tokens[token] for token in tokens).replace("|", " ")

    def decoded(self, decode_fn, *arg_lists: list, **kwargs) -> zip:
        """Pair each emissions row with the result of applying ``decode_fn`` to its logits."""
        logits = [row["logits"] for row in self.emissions]
        results = brute_force.parallel_map(
            partial(decode_fn, tokens=self.tokens, **kwargs), logits, *arg_lists
        )
        return zip(self.emissions, results)

    @cached_property
    def clips(self) -> dict[str, list[dict]]:
        return brute_force.transcribe(self.converted, self.model_tokens)

    def assert_clips_of_file(self, actual: list[dict], path: str | None) -> None:
        """Assert that a file's clips match the reference clips.

        Converted files get wider tolerances because real resampling can shift timestamps and confidences
        slightly from the ideal reference.
        """
        expected = self.clips.get(path, [])
        actual = sorted(actual, key=lambda clip: clip["clip_no"])
        assert [(clip["clip_no"], clip["transcript"]) for clip in actual] == [
            (clip_no, clip["transcript"]) for clip_no, clip in enumerate(expected)
        ]
        for clip, expected_clip in zip(actual, expected):
            for column, resampled_tolerance in (
                ("start_time", 0.15),
                ("end_time", 0.15),
                ("confidence", 0.1),
            ):
                tolerance = (
                    NATIVE_TOLERANCES[column]
                    if path in self.natives
                    else resampled_tolerance
                )
                assert clip[column] == pytest.approx(
                    expected_clip[column], abs=tolerance
                )


@pytest.fixture(scope="module")
def sample(tables):
    return SampleDataset(tables)


def assert_same_clips(actual, clips_by_path: dict[str, list[dict]]) -> None:
    """Assert that the clips of native-format files match the expected clips for each path."""
    actual = records(actual)
    expected = [
        dict(path=path) | drop_words_field(clip)
        for path in clips_by_path
        for clip in clips_by_path[path]
    ]
    assert_same_rows(actual, expected, NATIVE_TOLERANCES["confidence"])
    assert_same_rows(
        *([row | {"confidence": None} for row in rows] for rows in (actual, expected))
    )


def group_rows_by(rows, column: str) -> dict:
    groups = defaultdict(list)
    for row in records(rows):
        groups[row[column]].append(row)
    return groups


def test_probe_audio(spark, tables, sample):
    def probe_wav(content: bytes) -> tuple:
        if not (parsed := brute_force.parse_wav(content)):
            return None, None, None, None, None, "unreadable"
        rate, channels, width, data = parsed
        errors = dict(
            not_mono=channels != 1,
            not_16_bit=width != 2,
            bad_rate=rate not in (8000, 16000, 32000, 48000),
        )
        n_samples = len(data) // (channels * width)
        return (
            rate,
            channels,
            width,
            n_samples,
            n_samples / rate,
            next(filter(errors.get, errors), None),
        )

    actual_df = audio.probe_audio(spark, tables)
    expected = [
        dict(zip(actual_df.columns, (path, *probe_wav(content))))
        for path, content in sample.wavs.items()
    ]
    assert_same_rows(actual_df, expected)


def test_normalize_audio(spark, tables, sample):
    actual = records(audio.normalize_audio(spark, tables))
    assert sorted(row["path"] for row in actual) == sorted(
        sample.converted.keys() & sample.wavs.keys()
    )
    for row in actual:
        expected_samples = sample.converted[row["path"]]
        rms = math.sqrt(
            np.square(expected_samples, dtype=float).sum()
            / max(len(expected_samples), 1)
        )
        assert (row["converted"], row["n_samples"]) == (
            row["path"] not in sample.natives,
            len(expected_samples),
        )
        assert abs(row["rms"] - rms) <= 0.01 * rms + 1
        assert row["converted"] or row["pcm_md5"] == md5_hex(expected_samples)


def test_frame_audio(spark, tables, sample):
    expected = []
    for path in sample.wavs.keys() & sample.converted.keys():
        rate, channels, width, data = brute_force.parse_wav(sample.wavs[path])
        size = rate * 30 // 1000 * channels * width
        expected += [
            dict(
                path=path,
                frame_idx=i,
                start_ms=30 * i,
                n_bytes=size,
                pcm_md5=md5_hex(data[i * size : (i + 1) * size]),
            )
            for i in range(len(data) // size)
        ]
    assert_same_rows(audio.frame_audio(spark, tables), expected)


def test_flag_speech_frames(spark, tables, sample):
    expected = [
        dict(path=path, frame_idx=index, energy=energy)
        | {
            f"voiced_{level}": flag
            for level, flag in enumerate(brute_force.compute_loudness_flags(energy))
        }
        for path, samples in sample.natives.items()
        for index, energy in enumerate(brute_force.compute_frame_energies(samples))
    ]
    assert_same_rows(audio.flag_speech_frames(spark, tables), expected)


def test_speech_segments_batch_and_streaming(spark, tables, sample):
    all_segments, closed_segments = [], []
    for audio_id, frames in sample.flags.items():
        for segment_idx, segment in enumerate(
            brute_force.segments([(index, flags[0]) for index, flags in frames])
        ):
            times = dict(zip(["start_ms", "end_ms", "n_frames"], segment))
            all_segments.append(
                dict(audio_id=audio_id, segment_idx=segment_idx) | times
            )
            closed_segments += [dict(audio_id=audio_id) | times] * segment[3]
    assert_same_rows(audio.speech_segments(spark, tables), all_segments)
    assert_same_rows(streams.stream_speech_segments(spark, tables), closed_segments)


def test_refine_long_segments(spark, tables, sample):
    expected = [
        dict(audio_id=audio_id) | segment
        for audio_id, frames in sample.flags.items()
        for segment in brute_force.refined(frames)
    ]
    assert_same_rows(audio.refine_long_segments(spark, tables), expected)


def test_compare_detector_levels(spark, tables, sample):
    expected = []
    for audio_id, frames in sample.flags.items():
        for level in range(4):
            level_flags = [(index, flags[level]) for index, flags in frames]
            durations = [
                end - start for start, end, _, _ in brute_force.segments(level_flags)
            ]
            expected.append(
                dict(audio_id=audio_id, level=level, n_frames=len(frames))
                | dict(voiced_frames=sum(flag for _, flag in level_flags))
                | dict(
                    n_segments=len(durations),
                    speech_ms=sum(durations),
                    n_long=sum(ms > 15000 for ms in durations),
                )
                | dict(longest_ms=max(durations, default=None))
            )
    assert_same_rows(audio.compare_detector_levels(spark, tables), expected)


def test_split_recordings(spark, tables, sample):
    expected = [
        dict(path=path) | segment
        for path, samples in sample.natives.items()
        for segment in brute_force.split(samples)
    ]
    assert_same_rows(audio.split_recordings(spark, tables), expected)


def test_export_pretraining_audio(spark, tables, sample):
    expected = {}
    for path, samples in sorted(sample.natives.items()):
        for segment in brute_force.split(samples):
            clip_samples = samples[16 * segment["start_ms"] : 16 * segment["end_ms"]]
            clip = dict(
                clip_id=md5_hex(clip_samples) + ".wav",
                n_samples=len(clip_samples),
                n_segments=0,
            )
            clip |= dict(path=path, start_ms=segment["start_ms"])
            expected.setdefault(clip["clip_id"], clip)["n_segments"] += 1
    assert_same_rows(audio.export_pretraining_audio(spark, tables), expected.values())


def test_cut_clip_audio(spark, tables, sample):
    samples_by_id = {
        row["audio_id"]: brute_force.read_native_samples(
            sample.files.get(row["source_file_path"], b"")
        )
        for row in sample.rows("audio_files")
    }
    expected = []
    for span in run_sql(
        "SELECT DISTINCT audio_source_id, start_time, end_time FROM clips", tables
    ):
        if (samples := samples_by_id.get(span["audio_source_id"])) is not None:
            pcm = samples[
                math.floor(16000 * span["start_time"]) : math.floor(
                    16000 * span["end_time"]
                )
            ]
            expected.append(
                span
                | dict(
                    n_samples=len(pcm),
                    content_id=md5_hex(pcm) + ".wav" if len(pcm) else None,
                )
            )
    assert_same_rows(audio.cut_clip_audio(spark, tables), expected)


def test_acoustic_emissions(spark, tables, sample):
    expected = [
        dict(path=path, segment_idx=segment["segment_idx"], step=step, logits=logits)
        for path, samples in sample.natives.items()
        for segment in brute_force.split(samples)
        for step, logits in enumerate(
            brute_force.compute_tone_logits(
                samples, segment, sample.model_tokens
            ).tolist()
        )
    ]
    assert_same_rows(transcription.acoustic_emissions(spark, tables), expected)


def test_beam_search(spark, tables, sample):
    expected = [
        dict(
            audio_id=row["audio_id"],
            segment_idx=row["segment_idx"],
            transcript=sample.text(tokens),
            score=score,
        )
        for row, beams in sample.decoded(brute_force.beam_search)
        for score, tokens in beams
    ]
    actual = sorted(
        records(decoding.beam_transcripts(spark, tables)),
        key=lambda row: (row["score"], row["beam_rank"]),
    )
    next_rank = Counter()
    for row in actual:
        assert row.pop("beam_rank") == next_rank[row["audio_id"], row["segment_idx"]]
        next_rank[row["audio_id"], row["segment_idx"]] += 1
    assert_same_rows(actual, expected)


def test_beam_search_with_language_model(spark, tables, sample):
    expected = [
        dict(
            audio_id=row["audio_id"],
            segment_idx=row["segment_idx"],
            transcript=sample.text(tokens),
            score=score,
        )
        for row, beams in sample.decoded(brute_force.beam_search, reward=sample.reward)
        for score, tokens in beams[:1]
    ]
    assert_same_rows(decoding.lm_transcripts(spark, tables), expected)


def test_emissions_to_clips(spark, tables, sample):
    expected = [
        dict(audio_id=row["audio_id"]) | drop_words_field(clip)
        for row, clips in sample.decoded(brute_force.clips, sample.emissions)
        for clip in clips
    ]
    assert_same_rows(decoding.emissions_to_clips(spark, tables), expected)


def test_transcribe_recordings(spark, tables, sample):
    expected = {path: sample.clips[path] for path in sample.natives}
    assert_same_clips(transcription.transcribe_recordings(spark, tables), expected)


def test_transcribe_recordings_with_language_model(spark, tables, sample):
    expected = brute_force.transcribe(
        sample.natives, sample.model_tokens, reward=sample.reward
    )
    assert_same_clips(
        transcription.transcribe_recordings_with_lm(spark, tables), expected
    )


def test_transcribe_with_packaged_model_versions(spark, tables, sample):
    reward_scorer = brute_force.WordRewardScorer(
        sample.rows("lm_ngrams"), sample.tokens, 0.8, 2.0
    )
    expected_by_version = {
        "1": {path: sample.clips[path] for path in sample.natives},
        "2": brute_force.transcribe(
            sample.natives, sample.model_tokens, reward=reward_scorer
        ),
    }
    actual_df = transcription.transcribe_with_packaged_model(spark, tables)
    for version, expected in expected_by_version.items():
        assert_same_clips(
            actual_df.filter(actual_df.model_version == version).drop("model_version"),
            expected,
        )


def test_clip_word_timings(spark, tables, sample):
    actual = records(transcription.clip_word_timings(spark, tables))
    expected = [
        dict(
            path=path,
            segment_idx=clip["segment_idx"],
            clip_idx=clip["clip_idx"],
            word_idx=word_idx,
            word=word,
        )
        | dict(
            start_offset=start - clip["start_time"], end_offset=end - clip["start_time"]
        )
        for path in sample.wavs.keys() & sample.converted.keys()
        for clip in sample.clips[path]
        for word_idx, (word, start, end) in enumerate(clip["words"])
    ]
    assert_same_rows(actual, expected, tolerance=0.1)


def test_stream_transcribe_media(spark, tables, sample):
    clips_by_path = group_rows_by(
        streams.stream_transcribe_media(spark, tables), "path"
    )
    assert clips_by_path.keys() <= sample.wavs.keys()
    for path in sample.wavs:
        sample.assert_clips_of_file(clips_by_path[path], path)


def test_transcribe_pending_recordings(spark, tables, sample):
    clips_by_audio_id = group_rows_by(
        transcription.transcribe_pending_recordings(spark, tables), "audio_source_id"
    )
    pending = {
        row["audio_id"]: row["source_file_path"]
        for row in run_sql(ingest_sql.PENDING_RECORDINGS, tables)
    }
    assert clips_by_audio_id.keys() <= pending.keys()
    for audio_id, path in pending.items():
        sample.assert_clips_of_file(clips_by_audio_id[audio_id], path)
        for clip in clips_by_audio_id[audio_id]:
            assert None not in clip.values()
            assert (clip["model_name"], clip["duration"]) == (
                "lab/asr-base",
                clip["end_time"] - clip["start_time"],
            )
            if path in sample.natives:
                start = math.floor(16000 * clip["start_time"])
                stop = math.floor(16000 * clip["end_time"])
                clip_samples = sample.natives[path][start:stop]
                assert clip["clip_id"] == md5_hex(clip_samples) + ".wav"


def test_retranscribe_with_new_model(spark, tables, sample):
    existing_sql = """
        SELECT model_name, count(DISTINCT audio_source_id) AS n_recordings, count(*) AS n_clips,
               coalesce(sum(length(transcript)), 0)::BIGINT AS n_chars
        FROM clips GROUP BY model_name
    """
    clip_lists = [
        clips
        for row in sample.rows("audio_files")
        if (clips := sample.clips.get(row["source_file_path"]))
    ]
    texts = [clip["transcript"] for clips in clip_lists for clip in clips]
    new_row = dict(
        model_name="lab/asr-next",
        n_recordings=len(clip_lists),
        n_clips=len(texts),
        n_chars=len("".join(texts)),
    )
    assert_same_rows(
        transcription.retranscribe_with_new_model(spark, tables),
        [*run_sql(existing_sql, tables), new_row],
    )


def test_build_corpus(spark, tables, sample):
    old_counts = Counter(
        row["audio_source_id"]
        for row in sample.rows("clips")
        if row["model_name"].lower() == "lab/asr-base"
    )
    expected = []
    for row in run_sql(
        f"SELECT audio_id, source_id, source_file_path FROM ({ingest_sql.MERGED_CATALOG})",
        tables,
    ):
        path = row["source_file_path"]
        n_old = old_counts[row["audio_id"]]
        n_new = 0 if n_old else len(sample.clips.get(path, []))
        conditions = dict(
            done=n_old,
            missing=path not in sample.files,
            unreadable=path not in sample.clips,
        )
        status = next(
            filter(conditions.get, conditions), "transcribed" if n_new else "wordless"
        )
        expected.append(row | dict(old_clips=n_old, new_clips=n_new, status=status))
    assert_same_rows(transcription.build_corpus(spark, tables), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts_sql = """
        SELECT lower(model_name) AS model_name, language, count(*) AS n_clips,
               count(DISTINCT clip_id) AS approx_audio, count(DISTINCT transcript) AS approx_transcripts
        FROM clips GROUP BY 1, 2
    """
    expected = {
        (row["model_name"], row["language"]): row
        for row in run_sql(exact_counts_sql, tables)
    }
    for row in records(reports.approx_distinct_clips(spark, tables)):
        expected_row = expected.pop((row["model_name"], row["language"]))
        assert row["n_clips"] == expected_row["n_clips"]
        for column in ("approx_audio", "approx_transcripts"):
            assert row[column] == pytest.approx(expected_row[column], rel=0.05)
    assert not expected


def test_approx_quantiles_are_within_one_percent_rank_error(spark, tables, sample):
    clips = [
        row
        for row in sample.rows("clips")
        if row["model_name"].lower() == "lab/asr-base"
    ]
    by_language = group_rows_by(clips, "language")
    actual = records(reports.approx_clip_quantiles(spark, tables))
    assert len(actual) == 2 * len(by_language)
    for row in actual:
        values = sorted(
            value
            for clip in by_language[row["language"]]
            if (value := clip[row["measure"]]) is not None
        )
        assert row["n_values"] == len(values)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            rank = percentile / 100 * len(values)
            margin = 0.01 * len(values) + 1
            if values:
                assert (
                    bisect_left(values, estimate) + 1 - margin
                    <= rank
                    <= bisect_right(values, estimate) + margin
                )
            assert estimate in (values or [None])


def test_language_detector_is_accurate_on_held_out_text(spark, tables, sample):
    predictions = records(language.train_language_detector(spark, tables))
    reliable = {
        (row["transcript"], row["language"])
        for row in sample.rows("clips")
        if row["language_isreliable"]
    }
    examples = [
        (text, label) for text, label in reliable if label and (text or "").strip()
    ]
    held_out = [
        (text, label) for text, label in examples if md5_hex(text.encode())[0] in "012"
    ]
    assert sorted(
        (row["transcript"], row["language"]) for row in predictions
    ) == sorted(held_out)
    for row in predictions:
        assert 0 <= row["probability"] == float(np.float32(row["probability"])) <= 1
        assert row["is_reliable"] == (row["probability"] >= 0.7)
    matches = [
        row["predicted"] == row["language"]
        for row in predictions
        if len(row["transcript"].split()) >= 5
    ]
    assert sum(matches) >= 0.9 * len(matches)


def assert_languages_match_word_votes(
    tagged_rows: list[dict], sample: SampleDataset
) -> None:
    clips = sample.rows("clips")
    counts_by_word = defaultdict(Counter)
    for row in clips:
        for word in (
            (row["transcript"] or "").lower().split()
            if row["language_isreliable"] and row["language"]
            else []
        ):
            counts_by_word[word][row["language"]] += 1
    top_languages = {
        word: counts.most_common(2) + [(None, 0)]
        for word, counts in counts_by_word.items()
    }
    word_lang = {
        word: top[0][0] for word, top in top_languages.items() if top[0][1] > top[1][1]
    }

    row_votes = [
        [
            word_lang[word]
            for word in row["transcript"].lower().split()
            if word in word_lang
        ]
        for row in tagged_rows
    ]
    matches = [
        row["language"] == votes[0]
        for row, votes in zip(tagged_rows, row_votes)
        if len(votes) >= 5 and len(set(votes)) == 1
    ]
    assert sum(matches) >= 0.95 * len(matches)


def test_tag_missing_languages(spark, tables, sample):
    actual = records(language.tag_missing_languages(spark, tables))
    clips = sample.rows("clips")
    untagged = [
        row["transcript"]
        for row in clips
        if row["language"] is None and (row["transcript"] or "").strip()
    ]
    assert sorted(row["transcript"] for row in actual) == sorted(untagged)
    assert all(None not in row.values() for row in actual)
    assert_languages_match_word_votes(actual, sample)


def test_retag_corpus_updates_only_language_columns_of_untagged_clips(
    spark, tables, sample
):
    def is_untagged(row: dict) -> bool:
        return row["language"] in (None, "und") and bool(
            (row["transcript"] or "").strip()
        )

    clips = sample.rows("clips")
    actual = Counter(
        tuple(row.items())
        for row in records(language.retag_corpus_languages(spark, tables))
    )
    unchanged = Counter(tuple(row.items()) for row in clips if not is_untagged(row))
    tagged = list((actual - unchanged).elements())
    assert unchanged <= actual and all(
        value is not None for row in tagged for _, value in row[-3:]
    )
    assert Counter(row[:-3] for row in tagged) == Counter(
        tuple(row.items())[:-3] for row in filter(is_untagged, clips)
    )
    assert_languages_match_word_votes(list(map(dict, tagged)), sample)
