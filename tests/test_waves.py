"""Tests for file pruning, scratch copies and commit order in jobs that read tables of synthetic recordings."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.support import (
    MODEL,
    NOON,
    create_arrow_table,
    assert_same_rows,
    list_clip_files,
    create_corpus_with_history,
    create_df,
    media,
    make_model_with_hook,
    make_recording,
    generate_speech,
    tuples,
    wav,
    write_files,
)
from voxmill import schemas
from voxmill.models.codecs import WavCodec
from voxmill.operators.recognition import Recognizer
from voxmill.operators.waves import run_in_batches, plan_batches, with_source_metadata
from voxmill.plans.build import build_corpus
from voxmill.plans.transcription import (
    score_files,
    transcribe_files,
    transcribe_pending,
)
from voxmill.scratch import CHECKPOINT_SETTING
from voxmill.sources.audio_files import ClipFolder, write_spans
from voxmill.sources.media_tree import list_files
from voxmill.sources.quarantine import Quarantine
from voxmill.sources.spans import SpanRouting

TEXTS = ["ab ab", "cd cd", "ba ba", "dc dc", "ac ac", "bd bd"]
RECORDINGS = {
    f"/news/v{index}__Talk.wav": wav(generate_speech(text))
    for index, text in enumerate(TEXTS)
}


class MediaTable:
    """A Parquet table of the recordings, split into equally sized files with one row group per recording."""

    def __init__(self, spark, folder: Path, n_files: int):
        folder.mkdir()
        rows = [(path, NOON, content) for path, content in RECORDINGS.items()]
        rows_per_file = len(RECORDINGS) // n_files
        self.files = [folder / f"part {index}.parquet" for index in range(n_files)]
        for index, file in enumerate(self.files):
            table = create_arrow_table(
                rows[index * rows_per_file : (index + 1) * rows_per_file],
                schemas.MEDIA_FILES,
            )
            pq.write_table(table, file, row_group_size=1, compression="none")
        self._sound = [file.read_bytes() for file in self.files]
        self.file_bytes = max(map(len, self._sound))
        self.rows = spark.read.schema(schemas.MEDIA_FILES).parquet(str(folder))

    def allow_only(self, *file_indices: int) -> None:
        """Restore the given files and corrupt the ``content`` column of all others so that scanning it fails.

        The ``path`` column stays readable in every file.
        """
        for index, (file, original_bytes) in enumerate(zip(self.files, self._sound)):
            content = bytearray(original_bytes)
            footer = pq.read_metadata(file)
            for row_group in range(
                0 if index in file_indices else footer.num_row_groups
            ):
                start = footer.row_group(row_group).column(2).dictionary_page_offset
                content[start : start + 64] = b"\xff" * 64
            file.write_bytes(content)


@pytest.fixture
def scratch(tmp_path, configure) -> Path:
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: f"{tmp_path}/scratch",
        }
    )
    return tmp_path / "scratch"


def make_audio_file_counter(scratch_dir: Path, marker_dir: Path):
    """Return a task hook that records the number of scratch audio files, and a function that returns the peak count."""

    def record_count(*_) -> None:
        n_files = sum(
            1
            for prefix in ("speech", "files")
            for _ in scratch_dir.glob(f"*/*/{prefix}-*/??/??/[0-9a-f]*")
        )
        (marker_dir / f"held-{n_files}").touch()

    return record_count, lambda: max(
        int(file.name.removeprefix("held-")) for file in marker_dir.glob("held-*")
    )


def list_audio_files(scratch_dir: Path) -> list[Path]:
    return [
        file
        for file in scratch_dir.rglob("*")
        if file.is_file() and file.read_bytes()[:4] == b"RIFF"
    ]


@pytest.mark.parametrize(
    "n_files, share, n_waves",
    [(3, 1, 3), (6, 2.5, 3), (1, 0.4, 3), (2, 1.5, 2), (2, 0.01, 6)],
)
def test_each_row_is_in_exactly_one_batch_regardless_of_input_splits(
    spark, tmp_path, configure, n_files, share, n_waves
):
    table = MediaTable(spark, tmp_path / "media", n_files)
    media_df = with_source_metadata(table.rows)
    configure({"spark.sql.files.maxPartitionBytes": "25000"})
    predicates = plan_batches(media_df, share * table.file_bytes)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    assert n_waves <= len(predicates) <= n_waves + (share < 1)
    assert [
        path
        for predicate in predicates
        for path, in tuples(media_df.filter(predicate), "path")
    ] == list(RECORDINGS)


def test_each_batch_reads_only_its_own_files(spark, tmp_path):
    table = MediaTable(spark, tmp_path / "media", 3)
    pending_indices = [0, 1, 2]
    table.allow_only()
    with pytest.raises(Exception, match="part"):
        table.rows.collect()

    def get_content_sizes(batch_df):
        table.allow_only(pending_indices.pop(0))
        return batch_df.selectExpr("path", "length(content) AS n_bytes")

    sizes_df = run_in_batches(table.rows, get_content_sizes, "sizes", table.file_bytes)
    assert (
        tuples(sizes_df)
        == [(path, len(content)) for path, content in RECORDINGS.items()]
        and not pending_indices
    )


def test_batching_supports_binary_file_and_in_memory_sources(spark, tmp_path):
    write_files(tmp_path, {f"{index}.wav": bytes(100) for index in range(4)})
    source_dfs = spark.read.format("binaryFile").load(str(tmp_path)), media(
        spark, dict.fromkeys("abcd", bytes(100))
    )
    for source_df in source_dfs:
        counts = tuples(
            run_in_batches(
                source_df, lambda batch_df: batch_df.groupBy().count(), "counts", 200
            )
        )
        assert len(counts) == 2 and sum(count for count, in counts) == 4


def test_scratch_audio_never_exceeds_one_batch(spark, tmp_path, scratch):
    table = MediaTable(spark, tmp_path / "media", 3)
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    record_count, get_peak_count = make_audio_file_counter(scratch, tmp_path)
    clips_df = transcribe_files(
        table.rows,
        Recognizer(make_model_with_hook(record_count)),
        quarantine,
        wave_bytes=table.file_bytes,
    )
    assert tuples(clips_df, "path", "transcript") == list(zip(RECORDINGS, TEXTS))
    assert get_peak_count() == 2 and not list_audio_files(scratch)
    assert_same_rows(
        clips_df, transcribe_files(table.rows, Recognizer(MODEL), quarantine)
    )


@pytest.mark.parametrize("job", [transcribe_files, score_files])
def test_audio_is_processed_in_scan_task_until_in_place_budget_is_exhausted(
    spark, tmp_path, scratch, job
):
    table = MediaTable(spark, tmp_path / "media", 1)
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    record_count, get_peak_count = make_audio_file_counter(scratch, tmp_path)
    expected_df = job(table.rows, Recognizer(MODEL, in_place_seconds=0), quarantine)
    assert_same_rows(
        job(
            table.rows,
            Recognizer(make_model_with_hook(record_count), in_place_seconds=60),
            quarantine,
        ),
        expected_df,
        0,
    )
    assert get_peak_count() == 0
    assert_same_rows(
        job(
            table.rows,
            Recognizer(make_model_with_hook(record_count), in_place_seconds=2),
            quarantine,
        ),
        expected_df,
        0,
    )
    assert 0 < get_peak_count() < len(RECORDINGS) and not list_audio_files(scratch)


def test_fully_parallel_scan_makes_no_scratch_copies_by_default(
    spark, tmp_path, scratch
):
    media_df = media(spark, RECORDINGS).repartition(
        spark.sparkContext.defaultParallelism
    )
    record_count, get_peak_count = make_audio_file_counter(scratch, tmp_path)
    clips_df = transcribe_files(
        media_df,
        Recognizer(make_model_with_hook(record_count)),
        Quarantine(spark, str(tmp_path / "bad")),
    )
    assert (
        tuples(clips_df, "path", "transcript") == list(zip(RECORDINGS, TEXTS))
        and get_peak_count() == 0
    )


@pytest.mark.parametrize(
    "is_listed", [False, True], ids=["table", "files that are decoded whole"]
)
def test_in_place_build_produces_same_clips_and_copies_only_long_recording(
    spark, tmp_path, scratch, is_listed
):
    files = RECORDINGS | {
        "/news/live.wav": wav(generate_speech(*["ab cd"] * 30)),
        "/news/resampled.wav": wav(
            generate_speech("ab cd", "d", "dc ba", rate=44100)[26000:-26000], 44100
        ),
        "/news/silent.wav": wav(np.zeros(9000)),
        "/news/broken.wav": b"RIFF",
    }
    write_files(
        tmp_path / "downloads", {path[1:]: content for path, content in files.items()}
    )
    listing_df = list_files(
        spark, f"{tmp_path}/downloads", mount=f"file:{tmp_path}/downloads"
    )
    catalog = [
        make_recording(audio_id, source_file_path=path)
        for audio_id, path in enumerate(files, 1)
    ]
    record_count, get_peak_count = make_audio_file_counter(scratch, tmp_path)

    def run_build(model, in_place_seconds):
        corpus = create_corpus_with_history(
            spark, tmp_path / f"corpus-{in_place_seconds}", catalog
        )
        recognizer = Recognizer(
            model, codec=WavCodec(reads_ranges=False), in_place_seconds=in_place_seconds
        )
        result = transcribe_pending(
            corpus, listing_df if is_listed else media(spark, files), recognizer
        )
        audio = {
            file.name: file.read_bytes()
            for file in (tmp_path / f"corpus-{in_place_seconds}").rglob("*.wav")
        }
        return (
            tuples(result.clips),
            tuples(result.problems),
            tuples(corpus.wordless_files.read(), "path"),
            audio,
        )

    clips, problems, no_speech_paths, audio = run_build(
        make_model_with_hook(record_count), 10
    )
    assert (
        (clips, problems, no_speech_paths, audio) == run_build(MODEL, 0)
        and len(clips) > 36
        and audio
    )
    assert (problems, no_speech_paths, get_peak_count()) == (
        [(10, "unreadable")],
        [("/news/silent.wav",)],
        1,
    )


def test_task_retry_during_in_place_recognition_and_staging_creates_no_duplicates(
    spark, tmp_path
):
    table = MediaTable(spark, tmp_path / "media", 1)
    last_recording = list(RECORDINGS.values())[-1]

    class FailOnceCodec(WavCodec):
        def open(self, file):
            if file.read() == last_recording and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "failed").touch()
                raise OSError("the task is lost")
            return WavCodec().open(file)

    recognizer = Recognizer(MODEL, codec=FailOnceCodec(), in_place_seconds=2)
    clips_df = transcribe_files(
        table.rows, recognizer, Quarantine(spark, str(tmp_path / "bad"))
    )
    assert (
        tuples(clips_df, "path", "transcript") == list(zip(RECORDINGS, TEXTS))
        and (tmp_path / "failed").exists()
    )


def test_build_commits_each_batch_before_reading_the_next(
    spark, tmp_path, scratch, monkeypatch
):
    table = MediaTable(spark, tmp_path / "media", 3)
    corpus = create_corpus_with_history(
        spark,
        tmp_path / "corpus",
        [make_recording(1, source_id="gone", source_file_path="/gone")],
    )
    (record_count, get_peak_count), original_append, commits = (
        make_audio_file_counter(scratch, tmp_path),
        corpus.append_clips,
        [],
    )

    def append_and_allow_next_file(*args):
        appended = original_append(*args)
        commits.append(
            [text for _, text in tuples(appended.rows, "audio_source_id", "transcript")]
        )
        table.allow_only(len(commits))
        return appended

    table.allow_only(0)
    monkeypatch.setattr(corpus, "append_clips", append_and_allow_next_file)
    result = build_corpus(
        corpus,
        Recognizer(make_model_with_hook(record_count)),
        bytes_per_commit=table.file_bytes,
        media=table.rows,
    )
    assert commits == [TEXTS[:2], TEXTS[2:4], TEXTS[4:]]
    assert (
        tuples(result.recordings, "status") == [("missing",)] + [("transcribed",)] * 6
    )
    assert get_peak_count() == 2 and not list_audio_files(scratch)


def test_prunes_table_files_without_pending_recordings(spark, tmp_path):
    table = MediaTable(spark, tmp_path / "media", 3)
    paths = list(RECORDINGS)
    corpus = create_corpus_with_history(
        spark,
        tmp_path / "corpus",
        [make_recording(n, source_file_path=paths[n]) for n in (1, 4)],
    )
    table.allow_only(0, 2)
    result = transcribe_pending(corpus, table.rows, Recognizer(MODEL))
    assert tuples(result.clips, "audio_source_id", "transcript") == [
        (1, TEXTS[1]),
        (4, TEXTS[4]),
    ]


@pytest.mark.parametrize(
    "routing, n_copies",
    [
        (SpanRouting(), 0),
        (SpanRouting(broadcast_bytes=700), 0),
        (SpanRouting(per_bundle=4, per_task=10), 1),
    ],
    ids=["one wave", "several waves", "crowded"],
)
def test_spans_are_broadcast_and_only_skewed_recordings_are_copied(
    spark, tmp_path, scratch, routing, n_copies
):
    table, (record_count, get_peak_count) = MediaTable(
        spark, tmp_path / "media", 3
    ), make_audio_file_counter(scratch, tmp_path)
    rows = [
        (path, audio_id, 0.625 + span_idx / 128, 0.75 + span_idx / 64)
        for audio_id, path in enumerate([*RECORDINGS, "/gone"])
        for span_idx in range(40 if audio_id == 3 else 3)
    ]

    class SpyCodec(WavCodec):
        def open(self, file):
            return record_count() or WavCodec().open(file)

    spans_df = create_df(
        spark,
        rows,
        "path string, audio_source_id bigint, start_time double, end_time double",
    )
    clips_df = write_spans(
        spans_df,
        table.rows,
        ClipFolder(str(tmp_path / "clips")),
        SpyCodec(),
        routing=routing,
    )
    actual_rows = tuples(clips_df, *spans_df.columns, "content_id")
    clip_files = list_clip_files(tmp_path / "clips")
    assert [row[:4] for row in actual_rows] == rows[:-3]
    for path, _, start, end, content_id in actual_rows:
        samples = np.frombuffer(RECORDINGS[path][44:], "<i2")[
            int(16000 * start) : int(16000 * end)
        ]
        assert clip_files[content_id].read_bytes()[44:] == samples.tobytes()
    assert get_peak_count() == n_copies and not list_audio_files(scratch)
