"""Tests for channel withdrawal, table repair and clip restoration, using synthetic recordings and corruption."""

import hashlib
import json
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    clip,
    list_clip_files,
    file_states,
    create_df,
    make_recording,
    records,
    tuples,
    wav,
    write_files,
)
from voxmill import schemas
from voxmill.cli import main
from voxmill.operators.audit import audit_store
from voxmill.operators.clips import QualityBar
from voxmill.plans import repair, withdrawal
from voxmill.plans.publishing import publish
from voxmill.plans.restoration import restore_clip_files
from voxmill.sources.catalog_table import CatalogTable
from voxmill.sources.corpus import Corpus
from voxmill.sources.manifests import read_manifest

MODEL_NAME = "lab/asr-base"


def create_corpus(spark, root: Path, catalog: list[dict], clips: list[dict]) -> Corpus:
    tables = create_df(spark, catalog, schemas.AUDIO_FILES), create_df(
        spark, clips, schemas.CLIPS
    ).coalesce(2)
    return Corpus(spark, str(root)).create().import_tables(*tables)


def get_clip_path(clip_id: str) -> str:
    return f"dataset/clips/{clip_id[:2]}/{clip_id[2:4]}/{clip_id}"


def list_relative_paths(folder: Path) -> set[str]:
    return {str(file.relative_to(folder)) for file in file_states(folder)}


def set_aside(root: Path) -> set[str]:
    return {path.partition("/")[2] for path in list_relative_paths(root / "_set_aside")}


def run_until_crash(monkeypatch, target, attr_name: str, job) -> None:
    """Run a job and simulate an application crash at its first call to the patched function."""
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(target, attr_name, lambda *_: 1 / 0)
        job()


def test_withdrawal_recovers_from_two_crashes_and_keeps_only_listed_channels(
    spark, tmp_path, monkeypatch
):
    catalog = [
        make_recording(1),
        make_recording(2, source_channel="gone"),
        make_recording(
            3,
            source_channel="deep",
            source_file_path=f"{tmp_path}/downloads/gone/deep/_c__C.wav",
        ),
        make_recording(
            4,
            source_channel="Gone",
            source_file_path=f"{tmp_path}/downloads/gone2/d__D.wav",
        ),
        make_recording(5, source_channel=None),
        make_recording(6, source_channel="older"),
    ]
    retained_clips = [
        clip(1, clip_id="shared.wav"),
        clip(99, clip_id="held.wav"),
        *[clip(4), clip(5, model_name="other")] * 2,
    ]
    withdrawn_clips = [
        clip(2, clip_id=clip_id)
        for clip_id in ("shared.wav", "held.wav", "freed.wav", "../../../channels.txt")
    ]
    corpus = create_corpus(
        spark,
        tmp_path,
        catalog,
        [*retained_clips, *withdrawn_clips, clip(3, model_name="other")],
    )
    retained_paths = [
        "downloads/news/downloaded.txt",
        "downloads/gone2/d__D.wav",
        get_clip_path("shared.wav"),
        get_clip_path("held.wav"),
    ]
    retained_paths += ["downloads/news/older/downloaded.txt"]
    moved_paths = [
        "downloads/gone/downloaded.txt",
        "downloads/gone/deep/_c__C.wav",
        get_clip_path("freed.wav"),
    ]
    write_files(
        tmp_path,
        dict.fromkeys(retained_paths + moved_paths, b"")
        | {"channels.txt": b" news \n# gone\n"},
    )
    publish(corpus, "other", QualityBar(confidence_above=0.1))

    for target, attr_name in (CatalogTable, "replace"), (withdrawal, "republish"):
        run_until_crash(
            monkeypatch,
            target,
            attr_name,
            lambda: withdrawal.withdraw_unlisted(corpus, MODEL_NAME),
        )
    main(["withdraw", str(tmp_path), "--model", MODEL_NAME])

    assert tuples(corpus.catalog.read(), "audio_id") == [(1,), (4,), (5,), (6,)]
    assert tuples(corpus.clips.read()) == tuples(
        create_df(spark, retained_clips, schemas.CLIPS)
    )
    assert list_relative_paths(tmp_path) & {*retained_paths, *moved_paths} == set(
        retained_paths
    ) and set_aside(tmp_path) == set(moved_paths)
    assert (
        tuples(
            read_manifest(spark, f"{tmp_path}/dataset/other_clips_good_cy.tsv"),
            "source_id",
        )
        == [("v5",)] * 2
    )
    assert set(corpus.publications.read()) == {
        ("other", QualityBar(confidence_above=0.1)),
        (MODEL_NAME, QualityBar()),
    }

    folders = [
        tmp_path / name
        for name in ("downloads", "dataset/clips", "tables/clips", "tables/audio_files")
    ]
    states_before = list(map(file_states, folders))
    assert (
        withdrawal.withdraw_unlisted(corpus, MODEL_NAME).isEmpty()
        and list(map(file_states, folders)) == states_before
    )


def test_interrupted_repair_keeps_or_quarantines_each_row_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(repair, "_COPIES_AT_ONCE", 2)
    catalog = [
        make_recording(1),
        make_recording(2, source_id="v1"),
        make_recording(3, source_id="v1"),
        make_recording(4),
    ]
    removed_by_problem = {
        "orphan": [clip(99, transcript="")],
        "blank_transcript": [clip(1, transcript=" \t", model_name="other")],
        "empty_span": [clip(4, 3.0, 3.0)],
        "superseded": [clip(2, model_name="LAB/asr-base"), clip(3, model_name="other")],
        "repeated_row": [clip(4)] * 5 + [clip(4, duration=7.0)],
    }
    retained_clips = [
        clip(1, duration=2.0005),
        clip(2, model_name="other", duration=None),
        clip(4),
    ]
    corpus = create_corpus(
        spark,
        tmp_path,
        catalog,
        [row for rows in removed_by_problem.values() for row in rows] + retained_clips,
    )
    corpus.clips.append(create_df(spark, [clip(4, 5.0, 25.0)], schemas.CLIPS), "sound")
    valid_batch_states = file_states(tmp_path / "tables/clips/batch=sound")

    for target, attr_name in (type(corpus.clips), "revise"), (CatalogTable, "replace"):
        run_until_crash(
            monkeypatch,
            target,
            attr_name,
            lambda: repair.repair_store(corpus, MODEL_NAME),
        )
    assert tuples(repair.repair_store(corpus, MODEL_NAME)) == [("repeated_source", 2)]

    expected_clips = [
        retained_clips[0],
        retained_clips[1] | {"audio_source_id": 1, "duration": 2.0},
        clip(4),
        clip(4, 5.0, 25.0),
    ]
    assert tuples(corpus.clips.read()) == tuples(
        create_df(spark, expected_clips, schemas.CLIPS)
    )
    assert tuples(corpus.catalog.read()) == tuples(
        create_df(spark, [catalog[0], catalog[3]], schemas.AUDIO_FILES)
    )
    assert tuples(
        audit_store(corpus.clips.read(), corpus.catalog.read()).filter("n_rows > 0")
    ) == [("too_long", 1, 1)]
    quarantined = [
        (row["problem"], json.loads(row["detail"]))
        for row in records(corpus.quarantine.read())
    ]
    assert sorted(
        row["audio_id"] for problem, row in quarantined if problem == "repeated_source"
    ) == [2, 3]
    for problem, rows in removed_by_problem.items():
        actual = [
            sorted(row.items()) for reason, row in quarantined if reason == problem
        ]
        assert sorted(actual) == sorted(sorted(row.items()) for row in rows)
    assert file_states(tmp_path / "tables/clips/batch=sound") == valid_batch_states

    folders = [
        tmp_path / "tables" / name for name in ("clips", "audio_files", "quarantine")
    ]
    states_before = list(map(file_states, folders))
    main(["repair", str(tmp_path), "--model", MODEL_NAME])
    assert list(map(file_states, folders)) == states_before
    assert (
        read_manifest(spark, f"{tmp_path}/dataset/lab_asr-base_clips.tsv").count() == 3
    )


def test_restore_replaces_or_quarantines_invalid_files_and_leaves_valid_files_unchanged(
    spark, tmp_path
):
    ramp = (np.arange(64000) - 32000).astype("<i2")
    clip_samples = [ramp[8000 * i : 8000 * (i + 1)] for i in range(8)]
    clip_ids = [hashlib.md5(samples).hexdigest() + ".wav" for samples in clip_samples]
    catalog = [
        make_recording(n, source_file_path=f"{tmp_path}/downloads/{name}.wav")
        for n, name in enumerate("abc", 1)
    ]
    clips = [clip(1, i / 2, (i + 1) / 2, clip_id=clip_ids[i]) for i in range(5)]
    clips += [
        clip(3, clip_id=clip_ids[1]),
        clip(99, clip_id=clip_ids[5]),
        clip(1, clip_id=clip_ids[6]),
        clip(2, clip_id="../x"),
    ]
    corpus = create_corpus(
        spark, tmp_path, catalog, [*clips, clip(1, clip_id="lossy.mp3")]
    )
    write_files(tmp_path, {get_clip_path("lossy.mp3"): b"ID3"})
    invalid_files = {
        get_clip_path(clip_ids[2]): b"",
        get_clip_path(clip_ids[3]): wav(clip_samples[3])[:-2],
        get_clip_path(clip_ids[4]): wav(clip_samples[4], 8000),
        f"dataset/clips/{clip_ids[5]}": wav(clip_samples[5]),
        get_clip_path(clip_ids[6]): wav(clip_samples[0]),
        get_clip_path(clip_ids[7]): wav(clip_samples[7]),
    }
    write_files(
        tmp_path,
        invalid_files
        | {
            get_clip_path(clip_ids[0]): wav(clip_samples[0]),
            "downloads/a.wav": wav(ramp),
            "downloads/b.wav": b"",
        },
    )
    valid_file_states = file_states(tmp_path / "dataset/clips" / clip_ids[0][:2])
    table_states = file_states(tmp_path / "tables/clips")

    outcomes = [
        (1, "sound", 8000),
        (2, "restored", 8000),
        *[(1, "restored", 8000)] * 3,
        (1, "sound", 8000),
    ]
    outcomes += [
        (1, "lost", None),
        (0, "stray", None),
        (1, "lost", None),
        (1, "other_format", None),
    ]
    names = [*clip_ids, "../x", "lossy.mp3"]
    assert tuples(restore_clip_files(corpus)) == sorted(
        (name, *outcome) for name, outcome in zip(names, outcomes)
    )
    files = list_clip_files(tmp_path / "dataset/clips")
    assert {name: file.read_bytes() for name, file in files.items()} == dict(
        zip(clip_ids[:6], map(wav, clip_samples))
    )
    assert set_aside(tmp_path) == invalid_files.keys()
    reasons = dict(tuples(corpus.quarantine.read(), "source", "problem"))
    assert [reasons.pop(f"file:{tmp_path}/{path}") for path in invalid_files] == [
        *(
            "unreadable",
            "wrong_samples",
            "not_native",
            "misplaced",
            "wrong_samples",
            "stray",
        )
    ]
    assert reasons == {f"{tmp_path}/downloads/b.wav": "unreadable"}

    states_before = file_states(tmp_path)
    assert (
        valid_file_states.items() <= states_before.items()
        and file_states(tmp_path / "tables/clips") == table_states
    )
    main(["restore-clips", str(tmp_path)])
    assert file_states(tmp_path) == states_before
