"""Tests for corpus table storage."""

import sqlite3
from contextlib import closing, suppress
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    clip,
    file_states,
    create_df,
    make_recording,
    records,
    tuples,
)
from voxmill import schemas
from voxmill.operators.clips import filter_by_model
from voxmill.plans.ingest import register_files
from voxmill.plans.publishing import export_query
from voxmill.sources.corpus import Corpus
from voxmill.sources.sqlite import read_sqlite_table
from voxmill.sources.tables import AppendTable
from voxmill.storage import Storage


@pytest.fixture
def corpus(spark, tmp_path):
    return Corpus(spark, str(tmp_path / "a corpus [1] 100%"))


def paths(spark, *file_paths: str):
    return create_df(spark, [(path,) for path in file_paths], "path string")


def fail_on_last_row(df, column: str):
    """Return a DataFrame whose last row raises an error, to simulate a failure partway through a write."""
    value = F.when(F.col(column) < 9, F.col(column)).otherwise(F.raise_error("stop"))
    return df.repartition(4).withColumn(column, value)


@pytest.mark.parametrize("created", [False, True])
def test_tables_without_rows_read_as_empty(corpus, created):
    if created:
        corpus.create()
    assert corpus.catalog.read().schema == schemas.AUDIO_FILES
    assert corpus.clips.read().columns == schemas.CLIPS.names
    assert corpus.query(
        "SELECT * FROM clips JOIN audio_files ON audio_source_id = audio_id"
    ).isEmpty()


def test_filter_by_model_prunes_other_partitions(spark, corpus):
    corpus.clips.append(
        create_df(
            spark,
            [clip(1, model_name="Lab/A"), clip(2, model_name="other")],
            schemas.CLIPS,
        )
    )
    # Deliberately corrupt the other partition so that any scan of its files fails.
    for file in Path(corpus.root.removeprefix("file:")).rglob(
        "model_name=other/*.parquet"
    ):
        file.write_bytes(b"not Parquet")
    assert tuples(filter_by_model(corpus.clips.read(), "lab/a"), "audio_source_id") == [
        (1,)
    ]
    with pytest.raises(Exception, match="model_name=other"):
        corpus.clips.read().collect()


def test_append_resolves_columns_by_name_and_drops_blank_transcripts(spark, corpus):
    rows = [
        (" a ", 3.0, 1.0, 7),
        (" a ", 3.0, 1.0, 7),
        (" \t", 0.0, 1.0, 7),
        (None, 0.0, 1.0, 7),
    ]
    batch_df = create_df(
        spark,
        rows,
        "transcript string, start_time double, end_time double, audio_source_id int",
    )
    assert [corpus.append_clips(batch_df, "lab/x=1").n_rows for _ in range(2)] == [2, 2]
    assert (
        tuples(corpus.clips.read())
        == [(7, None, " a ", 3.0, 1.0, -2.0, "lab/x=1", None, None, None, None)] * 4
    )
    with pytest.raises(ValueError, match="speaker"):
        corpus.append_clips(batch_df.withColumn("speaker", F.lit(1)), "lab/x=1")


def test_failed_write_leaves_both_tables_unchanged(spark, corpus):
    catalog_df = create_df(
        spark,
        [make_recording(audio_id) for audio_id in range(1, 10)],
        schemas.AUDIO_FILES,
    )
    clips_df = create_df(
        spark, [clip(audio_id) for audio_id in range(1, 10)], schemas.CLIPS
    )
    corpus.import_tables(catalog_df, clips_df).import_tables(
        catalog_df.limit(1), clips_df
    )
    with pytest.raises(PySparkException):
        corpus.catalog.replace(fail_on_last_row(catalog_df, "audio_id"))
    with pytest.raises(PySparkException):
        corpus.clips.append(fail_on_last_row(clips_df, "audio_source_id"))
    assert tuples(corpus.catalog.read()) == tuples(catalog_df)
    assert tuples(corpus.clips.read()) == tuples(clips_df)


def test_adopted_tables_are_extended_without_modifying_source_files(
    spark, corpus, tmp_path
):
    external_dir = tmp_path / "earlier"
    create_df(spark, [make_recording(1)], schemas.AUDIO_FILES).write.parquet(
        f"{external_dir}/audio_files.parquet"
    )
    create_df(spark, [clip(1)], schemas.CLIPS).write.parquet(
        f"{external_dir}/clips.parquet"
    )
    states_before = file_states(external_dir)
    register_files(
        corpus.adopt_tables(str(external_dir)), paths(spark, "/a/v2__New.wav")
    )
    corpus.append_clips(create_df(spark, [clip(2)], schemas.CLIPS), "next")

    reopened = Corpus(spark, corpus.root)
    assert tuples(reopened.catalog.read(), "audio_id", "source_id") == [
        (1, "v1"),
        (2, "v2"),
    ]
    assert tuples(reopened.clips.read(), "audio_source_id", "model_name") == [
        (1, "lab/asr-base"),
        (2, "next"),
    ]
    assert file_states(external_dir) == states_before
    with pytest.raises(ValueError, match="has a catalog already"):
        reopened.adopt_tables(str(external_dir))
    with pytest.raises(ValueError, match="has a catalog already"):
        reopened.import_tables(clips=create_df(spark, [clip(2)], schemas.CLIPS))


def test_register_files_preserves_ids_and_dates_and_is_idempotent(spark, corpus):
    duplicate_recordings = [
        make_recording(5, source_id="old"),
        make_recording(9, source_id="old"),
    ]
    corpus.import_tables(create_df(spark, duplicate_recordings, schemas.AUDIO_FILES))
    files_df = paths(
        spark,
        "/a/old__First.wav",
        "/b/old__Moved.wav",
        "/a/z__Z.wav",
        "/a/Y__Y.wav",
        "/a/nameless.wav",
    )
    merged_df = register_files(corpus, files_df)
    assert tuples(
        merged_df, "audio_id", "source_id", "source_name", "source_file_path", "action"
    ) == [
        (5, "old", "Moved", "/b/old__Moved.wav", "updated"),
        (9, "old", "Talk", None, "kept"),
        (10, "Y", "Y", "/a/Y__Y.wav", "inserted"),
        (11, "z", "Z", "/a/z__Z.wav", "inserted"),
    ]
    assert all(
        (row["date_added"] == NOON) == (row["action"] != "inserted")
        for row in records(merged_df)
    )
    assert tuples(corpus.quarantine.read(), "source", "problem") == [
        ("/a/nameless.wav", "malformed_name")
    ]
    assert tuples(register_files(corpus, files_df).drop("action")) == tuples(
        merged_df.drop("action")
    )


def test_catalog_is_rewritten_only_when_changed(spark, corpus):
    def register(*file_paths):
        return (
            tuples(register_files(corpus, paths(spark, *file_paths)), "action"),
            corpus.catalog.version(),
        )

    assert register("/a/v1__Talk.wav") == ([("inserted",)], 1)
    assert register("/a/v1__Talk.wav") == ([("updated",)], 1)
    assert register("/b/v1__Talk.wav") == ([("updated",)], 2)
    assert tuples(corpus.catalog.read(), "audio_id", "source_channel") == [(1, "b")]


def test_new_ids_are_consecutive_across_partitions(spark, corpus, as_if_large):
    merged_df = register_files(
        corpus, paths(spark, *(f"/a/{i:03d}__x.wav" for i in reversed(range(200))))
    )
    assert tuples(merged_df, "audio_id", "source_id") == [
        (i + 1, f"{i:03d}") for i in range(200)
    ]


def test_query_parameters_prevent_sql_injection(spark, corpus):
    # Synthetic SQL injection payload that would change the query if it were interpolated.
    payload = "x' OR '1' = '1 {clips} \\"
    corpus.import_tables(
        clips=create_df(spark, [clip(1, transcript=payload), clip(2)], schemas.CLIPS)
    )
    sql = "SELECT audio_source_id, '{a}' AS mark, language_isreliable FROM clips WHERE transcript = :text -- mine\n;"
    exported_df = export_query(
        corpus, sql, {"text": payload}, f"{corpus.dataset_folder}/mine.tsv"
    )
    assert tuples(exported_df) == [(1, "{a}", True)]
    assert tuples(
        corpus.query(
            "WITH own AS (SELECT * FROM clips) SELECT count(*) + ? FROM own", [1]
        )
    ) == [(3,)]
    assert not spark.catalog.tableExists("clips")
    with pytest.raises(ParseException):
        corpus.query("CREATE TEMPORARY VIEW anything AS SELECT 1")


def test_sqlite_tables_are_read_in_rowid_ranges_with_schema_types(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "old?.db")) as connection, connection:
        connection.execute(
            f"CREATE TABLE audio_files ({', '.join(schemas.AUDIO_FILES.names)})"
        )
        connection.execute(
            f"CREATE TABLE clips ({', '.join(reversed(schemas.CLIPS.names))})"
        )
        connection.execute("CREATE TABLE archive_lines (folder, line)")
        connection.execute(
            "INSERT INTO audio_files (audio_id, date_added) VALUES (3, '2024-05-01 12:00:00')"
        )
        rows = [(i * i, i, i % 2, 2) for i in range(50)]
        columns = "rowid, audio_source_id, language_isreliable, duration"
        connection.executemany(
            f"INSERT INTO clips ({columns}) VALUES (?, ?, ?, ?)", rows
        )
    read_table = partial(
        read_sqlite_table, spark, str(tmp_path / "old?.db"), rows_per_task=100
    )
    assert tuples(read_table("audio_files"), "audio_id", "source_id", "date_added") == [
        (3, None, NOON)
    ]
    clips = tuples(
        read_table("clips"), "audio_source_id", "language_isreliable", "duration"
    )
    assert clips == [(i, i % 2 == 1, 2.0) for i in range(50)]
    assert read_table("archive_lines").isEmpty()


@pytest.mark.parametrize("n_renames", range(9))
def test_revise_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, n_renames
):
    create_df(spark, [clip(1)], schemas.CLIPS).write.parquet(str(tmp_path / "base"))
    table = AppendTable(
        spark,
        str(tmp_path / "clips"),
        schemas.CLIPS,
        str(tmp_path / "base"),
        ["model_name"],
    )
    table.append(
        create_df(spark, [clip(2), clip(9, model_name="100% [odd] a+b")], schemas.CLIPS)
    )
    allowed_renames = [Storage.rename] * n_renames
    with monkeypatch.context() as patch, suppress(IndexError):
        patch.setattr(Storage, "rename", lambda *args: allowed_renames.pop()(*args))
        updates = {"language": F.lit("en")}
        table.revise(
            table.read_by_file(),
            lambda df: df.filter("audio_source_id < 9").withColumns(updates),
        )
        assert n_renames == 8

    expected = (
        [(1, "en"), (2, "en")] if n_renames >= 2 else [(1, "cy"), (2, "cy"), (9, "cy")]
    )
    assert tuples(table.read(), "audio_source_id", "language") == expected
    table.append(create_df(spark, [clip(10)], schemas.CLIPS))
    assert tuples(table.read(), "audio_source_id", "language") == [
        *expected,
        (10, "cy"),
    ]
