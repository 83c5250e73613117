"""Test what the jobs need to scale on a large cluster: query plans, skew handling, task retries and scratch data."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    MODEL,
    list_clip_files,
    create_df,
    media,
    records,
    generate_speech,
    tuples,
    wav,
    write_files,
)
from voxmill.models.codecs import WavCodec
from voxmill.operators.comparison import compare_transcripts
from voxmill.operators.media import select_files
from voxmill.operators.recognition import Recognizer, recognize
from voxmill.operators.reports import repeated_audio
from voxmill.operators.rows import OrderedRows
from voxmill.operators.timelines import language_runs, speech_coverage
from voxmill.plans.audio_exports import export_speech
from voxmill.queries import audio, dataset, decoding, ingest, reports
from voxmill.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_location,
    scratch_scope,
)
from voxmill.session import run_concurrently
from voxmill.sources.audio_files import ClipFolder, write_normalized, write_recognized
from voxmill.sources.media_tree import list_files
from voxmill.sources.quarantine import Quarantine

SPAN_SCHEMA = (
    "audio_source_id bigint, start_time double, end_time double, transcript string"
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        ingest.pending_recordings,
        ingest.transcription_backlog,
        dataset.deduplicate_audio_and_transcripts,
        reports.corpus_hours_report,
        reports.confidence_threshold_sweep,
        reports.repeated_audio_report,
        reports.audit_clip_store,
        decoding.pack_clips,
        decoding.rescore_beams_with_lm,
    ],
)
def test_table_jobs_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, tables, as_if_large, capsys, query
):
    assert not re.search(
        "Python|MapInArrow|Cartesian|NestedLoop|Broadcast",
        get_query_plan(query(spark, tables), capsys),
    )


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (ingest.reconcile_downloads, "content"),
        (reports.corpus_hours_report, "transcript"),
        (decoding.beam_confidence, "tokens"),
        (decoding.beam_texts, "steps"),
        (audio.speech_segments, "voiced_1"),
    ],
)
def test_scans_prune_unused_columns(spark, tables, capsys, query, unneeded):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_query_plan(query(spark, tables), capsys)
    )
    assert read_schemas and all(unneeded not in schema for schema in read_schemas)


def test_quality_and_model_filters_are_pushed_down(spark, tables, capsys):
    plan = get_query_plan(dataset.good_clips(spark, tables), capsys)
    assert re.search(
        r"PushedFilters: .*EqualTo\(language,en\).*GreaterThan\(confidence,0.5\)", plan
    )
    assert re.search(
        r"PushedFilters: .*\(model_name,LAB/ASR-BASE\), LessThanOrEqual\(model_name,lab/asr-base\)",
        plan,
    )


@pytest.mark.parametrize("hot_key", [50, None])
def test_running_sums_spread_hot_key_across_partitions(spark, as_if_large, hot_key):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 100).otherwise(hot_key)
    )
    totals_df = (
        OrderedRows.of(skewed_df, ["key"], ["id"]).running_sums(total=F.col("id")).rows
    )
    actual = tuples(
        totals_df.withColumn("task", F.spark_partition_id()),
        "key",
        "id",
        "total",
        "task",
    )
    for key in {hot_key, *range(100)}:
        _, ids, totals, _ = zip(*(row for row in actual if row[0] == key))
        assert list(totals) == np.cumsum(ids).tolist()
    assert np.bincount([row[3] for row in actual]).max() < 9000 / 4


@pytest.mark.parametrize(
    "job", [repeated_audio, lambda clips, catalog: compare_transcripts(clips, clips)]
)
def test_hot_key_joins_use_skew_join_optimization(
    spark, as_if_large, configure, capsys, job
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id"))
    clips_df = spark.range(20_000, numPartitions=8).select(
        skewed_key.alias("audio_source_id"),
        skewed_key.cast("string").alias("clip_id"),
        F.hex("id").alias("transcript"),
        (F.col("id") * 3.0).alias("start_time"),
        (F.col("id") * 3.0 + 2).alias("end_time"),
        F.lit(2.0).alias("duration"),
    )
    result_df = job(
        clips_df,
        spark.range(20_000).selectExpr("id AS audio_id", "'news' AS source_channel"),
    )
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin(skew=true)") >= 2


def test_speech_spans_and_language_runs_merge_across_partitions(spark, as_if_large):
    short_clips = [
        (1, 10.0 * i, 10.0 * i + 1, "cy" if 20 <= i < 170 else "en") for i in range(200)
    ]
    clips_df = create_df(
        spark,
        [(1, 0.5, 1500.0, "en"), *short_clips],
        SPAN_SCHEMA.replace("transcript", "language"),
    )
    assert tuples(speech_coverage(clips_df)) == [(1, 50, 1501.0 + 49, 0.0, 1991.0, 9.0)]
    assert tuples(
        language_runs(clips_df.withColumn("language_isreliable", F.lit(True)))
    ) == [
        (1, 0, "en", 21, 0.0, 1500.0),
        (1, 1, "cy", 150, 200.0, 1691.0),
        (1, 2, "en", 30, 1700.0, 1991.0),
    ]


def test_binned_range_join_matches_all_pairs_comparison(spark, as_if_large):
    rng = np.random.default_rng(2)

    def generate_spans() -> list[tuple]:
        starts = rng.integers(0, 6000, 400)
        lengths = rng.choice([-3, 0, 2, 5, 8, 31, 32, 33, 1500], 400)
        return [
            (n % 20, float(starts[n]), float(starts[n] + lengths[n]), str(n))
            for n in range(400)
        ]

    left = generate_spans()
    right = generate_spans()
    expected = []
    for left_id, start, end, text in left:
        candidates = [
            (max(start, a) - min(end, b), a, b, other)
            for right_id, a, b, other in right
            if right_id == left_id
        ]
        gap, _, _, matched_text = min(candidates)
        expected.append((text, matched_text, -gap) if gap < 0 else (text, None, None))
    actual_df = compare_transcripts(
        create_df(spark, left, SPAN_SCHEMA), create_df(spark, right, SPAN_SCHEMA)
    )
    assert tuples(
        actual_df, "transcript", "partner_transcript", "overlap_seconds"
    ) == sorted(expected)


def test_long_recording_is_decoded_by_multiple_tasks(spark, as_if_large):
    segments_df = recognize(
        media(spark, {"live": wav(generate_speech(*["ab cd"] * 40))}), Recognizer(MODEL)
    )
    actual = tuples(
        segments_df.select("segment_idx", F.spark_partition_id().alias("task"))
    )
    assert [segment_idx for segment_idx, _ in actual] == list(range(40))
    assert len({task for _, task in actual}) > 4


def test_path_and_binary_inputs_produce_same_clips_without_shuffling_audio(
    spark, tmp_path, capsys
):
    files = {
        "a.wav": wav(generate_speech("ab cd", "dc ba", rate=44100), 44100),
        "bad.wav": b"",
    }
    write_files(tmp_path, files)
    range_read_df = recognize(list_files(spark, str(tmp_path)), Recognizer(MODEL))
    full_read_df = recognize(
        list_files(spark, str(tmp_path)),
        Recognizer(MODEL, codec=WavCodec(reads_ranges=False)),
    )
    columns = ["segment_idx", "clips", "problem"]
    for segments_df in (
        range_read_df,
        full_read_df,
        recognize(media(spark, files), Recognizer(MODEL)),
    ):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput (.*)", get_query_plan(segments_df, capsys)
        )
        assert shuffle_inputs and not re.search(
            "pcm|content|logits", str(shuffle_inputs)
        )
        assert tuples(segments_df, *columns) == tuples(range_read_df, *columns)


def test_file_conversion_and_clip_read_back_use_multiple_tasks(spark, tmp_path):
    def open_and_record_task(file):
        task = TaskContext.get()
        (tmp_path / f"opened-{task.stageId()}-{task.partitionId()}").touch()
        return WavCodec().open(file)

    def count_stage_tasks() -> list[int]:
        return list(
            Counter(
                marker.name.split("-")[1] for marker in tmp_path.glob("opened-*")
            ).values()
        )

    write_files(
        tmp_path / "in",
        {f"{n}.wav": wav(generate_speech("ab " * n)) for n in range(2, 30)},
    )
    files_df = list_files(spark, str(tmp_path / "in")).coalesce(1)
    spy_codec = SimpleNamespace(
        extension=".wav", open=open_and_record_task, encode=WavCodec().encode
    )
    write_normalized(files_df, str(tmp_path / "native"), spy_codec)
    folder = ClipFolder(str(tmp_path / "clips"), spy_codec)
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    export_speech(files_df, folder, str(tmp_path / "clips.tsv"), quarantine)
    assert len(count_stage_tasks()) == 2 and min(count_stage_tasks()) >= min(
        spark.sparkContext.defaultParallelism, 2
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_selected_paths_are_broadcast_only_within_size_limit(
    spark, as_if_large, capsys, monkeypatch, limit
):
    monkeypatch.setattr("voxmill.operators.media.MAX_BROADCAST_PATH_BYTES", limit)
    selected_df = select_files(
        media(spark, {"a": b"", "b": b""}),
        create_df(spark, [("b",), ("b",), (None,)], "path string"),
    )
    assert ("Broadcast" in get_query_plan(selected_df, capsys)) == (limit > 0)
    assert tuples(selected_df, "path") == [("b",)]


def test_task_retry_after_partial_clip_write_is_idempotent(spark, tmp_path):
    def flaky_encode(blocks, n_samples):
        if TaskContext.get().attemptNumber() == 0 and list(tmp_path.rglob("*.wav")):
            (tmp_path / "died").touch()
            raise ConnectionError("the executor is lost")
        return WavCodec().encode(blocks, n_samples)

    texts = ["ab ab", "cd cd", "ba ba"]
    segments_df = recognize(
        media(spark, {"talk": wav(generate_speech(*texts))}), Recognizer(MODEL)
    ).coalesce(1)
    clips_df = write_recognized(
        segments_df,
        ClipFolder(
            str(tmp_path), SimpleNamespace(extension=".wav", encode=flaky_encode)
        ),
    )
    assert tuples(clips_df, "segment_idx", "transcript") == list(enumerate(texts))
    assert (tmp_path / "died").exists() and list_clip_files(tmp_path).keys() == {
        row["clip_id"] for row in records(clips_df)
    }


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    (tmp_path / "theirs").write_text("another job's file")
    unscoped_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing")
        )
        files = [Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()]
        assert all(file.exists() and file.is_relative_to(tmp_path) for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3 and (tmp_path / "theirs").exists()


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_location(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
