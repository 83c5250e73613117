"""Tests for streaming jobs, covering incremental input, restarts and batch replay after a crash."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    MODEL,
    NOON,
    VOCABULARY,
    create_arrow_table,
    beam,
    clip,
    create_corpus_with_history,
    decoded,
    file_states,
    create_df,
    make_recording,
    generate_speech,
    tuples,
    voice_frames,
    wav,
)
from voxmill import schemas
from voxmill.operators.recognition import Recognizer
from voxmill.plans.languages import retag_corpus
from voxmill.sources.corpus import Corpus
from voxmill.sources.history import RecordingHistory
from voxmill.sources.inputs import stream_files
from voxmill.sources.tables import RETAINED_VERSIONS, SnapshotTable, Table
from voxmill.streaming.dataset import GoodClipsJob, LanguageHoursJob
from voxmill.streaming.ingest import CatalogUpdateJob, DownloadQueueJob
from voxmill.streaming.recognition import (
    DecodedClipsJob,
    DecodingThroughputJob,
    MediaTranscriptionJob,
)
from voxmill.streaming.segmentation import SpeechSegmentationJob

LAST_YEAR = NOON - timedelta(days=365)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def catalog(spark):
    return lambda: create_df(
        spark, [make_recording(1), make_recording(2)], schemas.AUDIO_FILES
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and runs the job on all available input.

    With ``crash``, the job first fails between writing the batch and committing it, which forces a replay.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, schema, rows, crash=False):
        pq.write_table(
            create_arrow_table(rows, schema),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        stream_df = stream_files(spark, str(input_dir), schema)
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was recorded")

        if crash:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                patch.setattr(job, "store", store_then_fail)
                job.catch_up(stream_df)
        return job.catch_up(stream_df)

    return run


def test_download_queue_deduplicates_videos(spark, folder, deliver):
    channels_df = create_df(spark, [("news/streams",)], "channel_name string")
    job = DownloadQueueJob(
        spark,
        folder,
        channels_df,
        create_df(spark, [("news_streams", "video had")], schemas.ARCHIVE_LINES),
    )
    first_batch = [
        ("news/streams", video_id, "Title", NOON)
        for video_id in ("a", "a", "had", None)
    ]
    deliver(job, schemas.CHANNEL_VIDEOS, [*first_batch, ("other", "c", "Title", NOON)])
    queue_df = deliver(
        job,
        schemas.CHANNEL_VIDEOS,
        [*first_batch, ("news/streams", "b", None, LAST_YEAR)],
        crash=True,
    )
    assert tuples(queue_df, "video_id", "folder") == [
        ("a", "news_streams"),
        ("b", "news_streams"),
    ]


def test_catalog_upsert_keeps_max_path_and_stable_ids_in_any_arrival_order(
    spark, tmp_path, deliver
):
    existing_df = create_df(
        spark,
        [make_recording(7, source_id="old", source_file_path="/z/old__Z.wav")],
        schemas.AUDIO_FILES,
    )
    corpus = Corpus(spark, str(tmp_path / "corpus")).import_tables(existing_df)

    def ingest_paths(*paths: str, crash: bool = False):
        return deliver(
            CatalogUpdateJob(corpus),
            schemas.MEDIA_FILES,
            [(path, NOON, b"") for path in paths],
            crash,
        )

    initial_rows = tuples(
        ingest_paths("/m/y__M.wav", "/m/z__M.wav", "/a/old__A.wav"),
        "audio_id",
        "source_id",
        "date_added",
    )
    updated_df = ingest_paths(
        "/a/y__A.wav", "/z/z__Z.wav", "/a/b__B.wav", "/a/nameless.wav", crash=True
    )
    assert tuples(updated_df, "audio_id", "source_id", "date_added")[:3] == initial_rows
    assert tuples(updated_df, "audio_id", "source_file_path") == [
        (7, "/a/old__A.wav"),
        (8, "/m/y__M.wav"),
        (9, "/z/z__Z.wav"),
        (10, "/a/b__B.wav"),
    ]
    assert tuples(corpus.quarantine.read(), "source", "problem") == [
        ("/a/nameless.wav", "malformed_name")
    ]


def test_each_file_is_transcribed_once(spark, folder, deliver):
    job = MediaTranscriptionJob(spark, folder, Recognizer(MODEL))
    wav_bytes = wav(generate_speech("ab ab", "cd cd", rate=8000), 8000)
    deliver(
        job,
        schemas.MEDIA_FILES,
        [("first.wav", NOON, wav_bytes), ("first.wav.part", NOON, wav_bytes)],
    )
    clips_df = deliver(
        job,
        schemas.MEDIA_FILES,
        [("late.wav", LAST_YEAR, wav_bytes), ("empty.wav", NOON, b"")],
        crash=True,
    )
    assert tuples(clips_df, "path", "clip_no", "transcript") == [
        (path, *indexed_text)
        for path in ("first.wav", "late.wav")
        for indexed_text in enumerate(["ab ab", "cd cd"])
    ]
    assert tuples(job.quarantine.read(), "source", "problem") == [
        ("empty.wav", "unreadable")
    ]


@pytest.mark.parametrize(
    "memory", [{}, {"recent_frames": 0, "idle_batches": 1}], ids=["recent", "history"]
)
def test_late_frames_retract_segments_and_on_time_frames_only_append(
    spark, folder, deliver, memory
):
    job = SpeechSegmentationJob(spark, folder, block_words=2, **memory)
    rows = voice_frames()
    job.words, job.changes = (
        replace(history, fan_in=2) for history in (job.words, job.changes)
    )
    late_rows = rows[: len(rows) // 10]
    on_time_rows = rows[len(rows) // 10 :]
    batches = [
        [row for row in on_time_rows if (row["frame_idx"] < 1500) == is_early]
        for is_early in (True, False)
    ]
    ingested_rows = []
    for batch in [*batches, late_rows]:
        assert job.changes.read().filter("change < 0").isEmpty()
        ingested_rows += batch
        expected = [
            (audio_id, *segment[:3])
            for audio_id, frames in brute_force.group_flags_by_recording(
                ingested_rows
            ).items()
            for segment in brute_force.segments(
                [(index, flags[0]) for index, flags in frames]
            )
            if segment[3]
        ]
        assert tuples(
            deliver(job, schemas.VOICE_FRAMES, batch, crash=batch is late_rows)
        ) == sorted(expected)
    assert not job.changes.read().filter("change < 0").isEmpty()


def test_duplicate_segments_add_no_clips(spark, folder, deliver):
    job = DecodedClipsJob(spark, folder, VOCABULARY)
    first_batch = [decoded(1, [beam("ab")]), decoded(2, None)]
    second_batch = [
        decoded(3, [beam("cd")], decoded_at=LAST_YEAR),
        decoded(4, []),
        decoded(5, [beam(" ")]),
    ]
    deliver(job, schemas.DECODER_BEAMS, first_batch * 50)
    deliver(job, schemas.DECODER_BEAMS, first_batch + second_batch, crash=True)
    clips_df = deliver(job, schemas.DECODER_BEAMS, first_batch + second_batch)
    assert tuples(clips_df, "audio_id", "transcript") == [(1, "ab"), (3, "cd")]
    assert tuples(job.quarantine.read(), "source", "problem") == [
        ("2", "no_beams"),
        ("4", "no_beams"),
    ]


def test_late_segments_are_counted_once_in_their_utc_hour_window(
    spark, folder, deliver, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    job = DecodingThroughputJob(spark, folder)
    first_batch = [decoded(1, [beam("ab")], decoded_at=NOON + timedelta(minutes=59))]
    second_batch = [decoded(2, None), decoded(3, [], decoded_at=LAST_YEAR)]
    deliver(job, schemas.DECODER_BEAMS, first_batch * 2)
    deliver(job, schemas.DECODER_BEAMS, first_batch + second_batch, crash=True)
    assert tuples(deliver(job, schemas.DECODER_BEAMS, second_batch)) == [
        (LAST_YEAR, 1, 1, 0),
        (NOON, 2, 1, 2000),
    ]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, folder, tmp_path
):
    pq.write_table(
        create_arrow_table([decoded(1, None)], schemas.DECODER_BEAMS),
        tmp_path / "a.parquet",
    )
    stream_df = stream_files(spark, f"{tmp_path}/*.parquet", schemas.DECODER_BEAMS)
    query = DecodingThroughputJob(spark, folder).start(stream_df, interval="1 second")
    try:
        query.processAllAvailable()
        assert any(
            name.startswith("rocksdb")
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_language_hours_count_duplicate_rows_but_not_replayed_batches(
    spark, folder, deliver, catalog
):
    job = LanguageHoursJob(spark, folder, catalog)
    assert tuples(deliver(job, schemas.CLIPS, [clip(1), clip(99)])) == [
        ("lab/asr-base", "cy", 1, 2.0, "0:00:02")
    ]
    second_batch = [
        clip(1),
        clip(2, model_name="Lab/ASR-Base"),
        clip(2, language=None, duration=None),
    ]
    assert tuples(deliver(job, schemas.CLIPS, second_batch, crash=True)) == [
        ("lab/asr-base", None, 1, 0.0, "0:00:00"),
        ("lab/asr-base", "cy", 3, 6.0, "0:00:06"),
    ]


def test_good_clips_keep_first_valid_record_per_clip_id(
    spark, folder, deliver, catalog
):
    job = GoodClipsJob(spark, folder, catalog, "lab/asr-base")
    first_batch = [
        clip(2, clip_id="jingle"),
        clip(1, clip_id="b", confidence=0.5),
        clip(99, clip_id="c"),
    ]
    deliver(job, schemas.CLIPS, first_batch)
    second_batch = [
        clip(1, clip_id="jingle"),
        clip(2, clip_id="b"),
        clip(2, clip_id="c"),
        clip(2, clip_id="c"),
    ]
    result_df = deliver(job, schemas.CLIPS, second_batch, crash=True)
    assert tuples(result_df, "clip_id", "source_id") == [
        ("b", "v2"),
        ("c", "v2"),
        ("jingle", "v2"),
    ]


def test_corpus_clips_can_be_read_as_a_stream(spark, folder, tmp_path, catalog):
    corpus = Corpus(spark, str(tmp_path / "corpus")).create()
    job = LanguageHoursJob(spark, folder, catalog)
    query = job.start(corpus.clips.stream(), interval="1 second")
    try:
        for n_clips in (1, 2):
            corpus.clips.append(create_df(spark, [clip(1)], schemas.CLIPS))
            query.processAllAvailable()
            assert tuples(job.result(), "model_name", "language", "n_clips") == [
                ("lab/asr-base", "cy", n_clips)
            ]
    finally:
        query.stop()


def test_file_with_failed_segment_produces_no_clips(spark, folder, deliver):
    score = MODEL.load()
    failing_model = SimpleNamespace(
        **vars(MODEL), load=lambda: lambda pcm: score(pcm) if len(pcm) < 20_000 else []
    )
    files = [
        ("mixed.wav", NOON, wav(generate_speech("ab ab", "cd " * 10))),
        ("short.wav", NOON, wav(generate_speech("ab ab"))),
    ]
    job = MediaTranscriptionJob(spark, folder, Recognizer(failing_model))
    assert tuples(deliver(job, schemas.MEDIA_FILES, files), "path") == [("short.wav",)]
    assert tuples(job.quarantine.read(), "source", "position", "problem") == [
        ("mixed.wav", 1, "failed")
    ]


@pytest.mark.parametrize("sizes", [[10], [3, 7]])
def test_language_hours_do_not_depend_on_batching(
    spark, folder, deliver, catalog, sizes
):
    job = LanguageHoursJob(spark, folder, catalog)
    for size in sizes:
        deliver(job, schemas.CLIPS, [clip(1, duration=0.1)] * size)
    assert tuples(job.result(), "seconds", "hms") == [(1.0, "0:00:01")]


@pytest.mark.parametrize("name", ["queue", "catalog", "good clips", "segments"])
def test_scan_cost_per_batch_stays_constant_as_history_grows(
    spark, folder, tmp_path, catalog, monkeypatch, name
):
    """Every micro-batch contains the same number of new videos, clips or frames."""
    channels_df = create_df(spark, [("news",)], "channel_name string")
    archive_df = create_df(spark, [], schemas.ARCHIVE_LINES)
    queue_job = DownloadQueueJob(spark, folder, channels_df, archive_df)
    segmentation_job = SpeechSegmentationJob(spark, folder, recent_frames=64)
    job, schema, make_row = {
        "queue": (queue_job, schemas.CHANNEL_VIDEOS, lambda n: ("news", f"v{n}")),
        "catalog": (
            CatalogUpdateJob(Corpus(spark, folder)),
            schemas.MEDIA_FILES,
            lambda n: (f"/a/v{n}__T.wav",),
        ),
        "good clips": (
            GoodClipsJob(spark, folder, catalog, "lab/asr-base"),
            schemas.CLIPS,
            lambda n: clip(1, n, n + 1),
        ),
        "segments": (
            segmentation_job,
            schemas.VOICE_FRAMES,
            lambda n: (1, n, n % 64 < 32),
        ),
    }[name]
    (tmp_path / "inbox").mkdir()
    for batch_id in range(6):
        rows = list(map(make_row, range(128 * batch_id, 128 * (batch_id + 1))))
        pq.write_table(
            create_arrow_table(rows, schema), tmp_path / "inbox" / f"{batch_id}.parquet"
        )
        os.utime(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            (NOON.timestamp() + batch_id,) * 2,
        )

    original_store = job.store
    original_scan = Table._scan
    files_per_batch = []

    def spy_scan(table, location, columns):
        files_per_batch[-1] += Path(location.removeprefix("file:")).rglob(
            "part-*.parquet"
        )
        return original_scan(table, location, columns)

    with monkeypatch.context() as patch:
        patch.setattr(
            job,
            "store",
            lambda *args: files_per_batch.append([]) or original_store(*args),
        )
        patch.setattr(Table, "_scan", spy_scan)
        patch.delattr(RecordingHistory, "before")
        stream_df = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "inbox"))
        )
        job.start(stream_df, interval=None).awaitTermination()

    scan_costs = [
        (
            len({file.parent for file in files}),
            sum(pq.read_metadata(file).num_rows for file in files),
        )
        for files in files_per_batch
    ]
    assert len(scan_costs) == 6 and len(set(scan_costs[2:])) == 1
    assert job.result().count() == (12 if name == "segments" else 6 * 128)


def test_catalog_compaction_preserves_rows(spark, tmp_path, deliver):
    corpus, rows = Corpus(spark, str(tmp_path / "corpus")), []
    for batch_id, source_ids in enumerate(["ab", "bc", "ad"]):
        files = [
            (f"/{batch_id}/{source_id}__T.wav", NOON, b"") for source_id in source_ids
        ]
        catalog_df = deliver(
            CatalogUpdateJob(corpus, compact_every=2),
            schemas.MEDIA_FILES,
            files,
            crash=batch_id == 1,
        )
        previous_rows, rows = rows, tuples(
            catalog_df, "audio_id", "source_id", "date_added"
        )
        assert rows[: len(previous_rows)] == previous_rows
    assert tuples(catalog_df, "source_id", "source_channel") == [
        ("a", "2"),
        ("b", "1"),
        ("c", "1"),
        ("d", "2"),
    ]
    assert len({row[0] for row in rows}) == 4 and corpus.catalog.version() > 0


def test_retagging_rewrites_only_affected_files_and_streams_do_not_double_count(
    spark, tmp_path
):
    corpus = create_corpus_with_history(spark, tmp_path / "corpus", [make_recording(1)])

    def append_clip(language: str | None, batch_name: str) -> None:
        corpus.clips.append(
            create_df(
                spark, [clip(1, transcript="cd cd", language=language)], schemas.CLIPS
            ),
            batch_name,
        )

    def count_clips_by_language(job_name: str) -> list[tuple]:
        job = LanguageHoursJob(spark, str(tmp_path / job_name), corpus.catalog.read)
        return tuples(job.catch_up(corpus.clips.stream()), "language", "n_clips")

    append_clip("en", "tagged")
    append_clip(None, "seen")
    assert count_clips_by_language("follower") == [(None, 1), ("en", 1)]
    append_clip(None, "unseen")
    before = file_states(tmp_path / "corpus/tables/clips")
    retag_corpus(corpus, "lab/asr-base")

    after = file_states(tmp_path / "corpus/tables/clips")
    assert after.keys() == before.keys()
    assert {
        file.parent.parent.name for file in after if after[file] != before[file]
    } == {"batch=seen", "batch=unseen"}
    assert count_clips_by_language("follower") == [(None, 1), ("en", 2)]
    assert count_clips_by_language("newcomer") == [("en", 3)]


def test_history_is_compacted_and_lookup_reads_one_bucket(spark, tmp_path):
    history = RecordingHistory(
        spark, str(tmp_path), schemas.VOICE_WORDS, n_buckets=4, fan_in=3
    )
    rows, run_dir_counts = [], []
    for batch_id in range(12):
        batch = [(audio_id, batch_id, 1, 1) for audio_id in range(10)] * (batch_id != 4)
        for _ in range(2):
            history.append(create_df(spark, batch, schemas.VOICE_WORDS), batch_id)
        rows += batch
        run_dir_counts.append(len(list(tmp_path.glob("run-*"))))
    assert run_dir_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4]
    assert tuples(history.read()) == sorted(rows)

    for batch_id in 11, 12:
        history_df = history.before(
            batch_id, create_df(spark, [(7,)], "audio_id bigint")
        )
        assert tuples(history_df) == [
            row for row in rows if row[0] == 7 and row[1] < batch_id
        ]
        assert len({Path(file).parent.name for file in history_df.inputFiles()}) == 1


def test_snapshot_table_expires_old_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), schemas.CLIP_IDS)
    for batch_id in [*range(RETAINED_VERSIONS + 3), RETAINED_VERSIONS + 2]:
        table.advance(create_df(spark, [(str(batch_id),)], schemas.CLIP_IDS), batch_id)
    assert len(list(tmp_path.glob("version=*"))) == RETAINED_VERSIONS
    assert tuples(table.read()) == [(str(RETAINED_VERSIONS + 2),)]
