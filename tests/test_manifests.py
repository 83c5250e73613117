"""Tests for reading and writing manifest files. The malformed lines are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from tests.odd_tables import EDGE_CASE_TEXTS, MANIFEST_HEADER, make_manifest_line
from tests.support import NOON, clip, file_states, create_df, make_recording, tuples
from voxmill import schemas
from voxmill.plans.importing import import_manifests
from voxmill.plans.publishing import (
    deduplicate_manifests,
    export_manifests,
    summarize_manifests,
)
from voxmill.sources.corpus import Corpus
from voxmill.sources.manifests import read_manifest, write_manifest
from voxmill.sources.quarantine import Quarantine
from voxmill.sources.records import read_records
from voxmill.sources.text_files import read_lines, scan_lines


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def read_manifest_records(manifest_dir: Path) -> list[list[str]]:
    """Read the records from a manifest's part files in order, using Python's csv module."""
    all_rows = []
    for part in sorted(manifest_dir.glob("part-*.tsv")):
        with part.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, delimiter="\t")
        assert header == schemas.MANIFEST.names
        all_rows += rows
    assert list(manifest_dir.glob("part-*.tsv"))
    return all_rows


def run_export(
    spark, folder: Path, clips: list[dict], model_name: str = "lab/asr-base"
) -> dict[str, str]:
    catalog_df = create_df(spark, [make_recording(1)], schemas.AUDIO_FILES)
    return export_manifests(
        create_df(spark, clips, schemas.CLIPS), catalog_df, model_name, str(folder)
    )


def test_edge_case_text_round_trips_through_csv_reader(spark, tmp_path):
    run_export(
        spark,
        tmp_path,
        [clip(1, transcript=text, confidence=None) for text in EDGE_CASE_TEXTS],
    )
    rows = read_manifest_records(tmp_path / "lab_asr-base_clips.tsv")
    assert sorted(row[1] for row in rows) == sorted(EDGE_CASE_TEXTS)
    assert {(row[6], row[7]) for row in rows} == {("", "1")}
    assert read_manifest_records(tmp_path / "lab_asr-base_clips_good_cy.tsv") == []
    assert (
        read_manifest_records(
            tmp_path / "lab_asr-base_clips_good_cy_deduplicated_inprogress.tsv"
        )
        == []
    )


def test_export_replaces_only_target_model_manifests_and_keeps_backups(spark, tmp_path):
    run_export(spark, tmp_path, [clip(1, model_name="other")], "other")
    other_model_states = file_states(tmp_path)
    run_export(spark, tmp_path, [clip(1, transcript="first")])
    locations = run_export(spark, tmp_path, [clip(1, transcript="second")])
    for location in locations.values():
        assert tuples(read_manifest(spark, location), "transcript") == [("second",)]
    assert [
        read_manifest_records(backup)[0][1]
        for backup in (tmp_path / "_replaced").iterdir()
    ] == ["first"] * 3
    assert other_model_states.items() <= file_states(tmp_path).items()


def test_write_manifest_does_not_overwrite_non_manifest_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_manifest(spark.range(1), str(tmp_path))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, small_splits):
    lines = [f"line {line_no} ŵ" * (line_no % 4) for line_no in range(1, 400)]
    (tmp_path / "a b+c%41.txt").write_text("\r\n".join(lines), encoding="utf-8")
    expected = [
        (f"file:{tmp_path}/a b+c%41.txt", line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]
    assert (
        tuples(read_lines(spark, [str(tmp_path)]), "file_path", "line_no", "line")
        == expected
    )


def test_invalid_lines_are_quarantined_with_line_number_and_reason(
    spark, tmp_path, quarantine
):
    invalid_lines = {
        "bad_quotes": make_manifest_line(transcript='"open'),
        "wrong_field_count": "cut.wav\tshort",
        "bad_duration": make_manifest_line(duration="1,5"),
        "bad_language_isreliable": make_manifest_line(language_isreliable="yes"),
    }
    (tmp_path / "m.tsv").write_text(
        "\n".join(
            [
                MANIFEST_HEADER,
                "",
                *invalid_lines.values(),
                make_manifest_line(duration="3600.9"),
                MANIFEST_HEADER,
            ]
        )
    )
    summary_df = summarize_manifests(
        spark, [str(tmp_path / "m.tsv")], quarantine, by_line=True
    )
    expected = [("cy", 1, "1:00:00"), ("en", 0, "0:00:00"), ("total", 1, "1:00:00")]
    assert tuples(summary_df, "scope", "n_clips", "hms") == expected
    assert tuples(quarantine.read(), "source", "position", "problem", "detail") == [
        (f"file:{tmp_path}/m.tsv", line_no, *error)
        for line_no, error in enumerate(invalid_lines.items(), 3)
    ]


def test_deduplication_preserves_order_and_is_idempotent(
    spark, tmp_path, quarantine, small_splits, as_if_large
):
    clip_ids = [f"{i * 37 % 101}.wav" for i in range(250)]
    lines = [
        make_manifest_line(clip_id=clip_id, transcript=str(i))
        for i, clip_id in enumerate(clip_ids)
    ]
    (tmp_path / "long.tsv").write_text("\n".join([MANIFEST_HEADER, *lines]))
    (tmp_path / "bare.tsv").write_text(MANIFEST_HEADER + "\n")
    for _ in range(2):
        deduplicate_manifests(
            spark,
            [f"{tmp_path}/{{long,bare}}.tsv"],
            quarantine,
            str(tmp_path),
            by_line=True,
        )
    deduped_path = tmp_path / "long_deduplicated_inprogress.tsv"
    assert [row[:2] for row in read_manifest_records(deduped_path)] == [
        [clip_ids[i], str(i)] for i in range(101)
    ]
    assert len(list(deduped_path.glob("part-*"))) > 1
    assert read_manifest_records(tmp_path / "bare_deduplicated_inprogress.tsv") == []

    deduplicate_manifests(spark, [str(deduped_path)], quarantine, str(tmp_path))
    assert read_manifest_records(
        deduped_path.with_stem(deduped_path.stem + "_deduplicated_inprogress")
    ) == read_manifest_records(deduped_path)


def test_summarize_deduplicate_and_import_lose_no_exported_records(
    spark, tmp_path, quarantine
):
    texts = [*EDGE_CASE_TEXTS, "two\nlines", 'ends "open\r\n']
    clips = [
        clip(1, float(i), i + 2.0, transcript=text) for i, text in enumerate(texts)
    ]
    export_path = run_export(spark, tmp_path, clips * 2)["all"]
    empty_export_path = run_export(spark, tmp_path, [], "none")["all"]
    totals_df = summarize_manifests(
        spark, [export_path, empty_export_path], quarantine
    ).filter("scope = 'total'")
    assert tuples(totals_df, "n_clips", "seconds") == [
        (0, 0.0),
        (2 * len(texts), 4.0 * len(texts)),
    ]

    [(_, deduped_path)] = tuples(
        deduplicate_manifests(spark, [export_path], quarantine, str(tmp_path))
    )
    assert tuples(read_manifest(spark, deduped_path)) == tuples(
        read_manifest(spark, export_path).distinct()
    )
    imported_df = import_manifests(
        Corpus(spark, str(tmp_path / "corpus")), [export_path], "lab/asr-base"
    )
    expected = [row | {"transcript": row["transcript"] or None} for row in clips]
    assert tuples(imported_df) == tuples(create_df(spark, expected, schemas.CLIPS))
    assert quarantine.read().isEmpty()


def test_malformed_records_are_quarantined_in_multiline_mode(
    spark, tmp_path, quarantine
):
    lines = [
        MANIFEST_HEADER,
        make_manifest_line(transcript='"a\nb"'),
        "cut.wav\tshort",
        make_manifest_line(duration="1,5"),
    ]
    (tmp_path / "m.tsv").write_text("\n".join(lines))
    assert ("total", 1) in tuples(
        summarize_manifests(spark, [str(tmp_path / "m.tsv")], quarantine),
        "scope",
        "n_clips",
    )
    assert tuples(quarantine.read(), "position", "problem") == [
        (4, "wrong_field_count"),
        (5, "bad_duration"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_quoted_newlines_is_read_in_parallel(
    spark, tmp_path, quarantine, configure, monkeypatch, line_end
):
    monkeypatch.setattr("voxmill.sources.records.BLOCK_LINES", 8)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # One field value spans entire splits and blocks, and its lines look like headers and records.
    rng = random.Random(0)
    embedded_manifest = "\n".join([MANIFEST_HEADER, *[make_manifest_line()] * 200, ""])
    texts = [
        *EDGE_CASE_TEXTS,
        embedded_manifest,
        *("".join(rng.choices('ab"\t\n\r', k=9)) for _ in range(300)),
    ]
    rows = [
        [f"{n % 250}.wav", text, "", "", "1.5", "cy", *[""] * 7, text]
        for n, text in enumerate(texts)
    ]
    with (tmp_path / "m.tsv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter="\t", lineterminator=line_end).writerows(
            [schemas.MANIFEST.names, *rows]
        )
    location = str(tmp_path / "m.tsv")

    assert scan_lines(spark, [location]).select("part_offset").distinct().count() > 10
    expected = sorted((row[0], row[1], row[-1]) for row in rows)
    assert (
        tuples(read_manifest(spark, location), "clip_id", "transcript", "source_url")
        == expected
    )
    totals_df = summarize_manifests(spark, [location], quarantine).filter(
        "scope = 'total'"
    )
    assert tuples(totals_df, "n_clips", "seconds") == [(len(rows), 1.5 * len(rows))]
    deduplicate_manifests(spark, [location], quarantine, str(tmp_path))
    assert (
        read_manifest_records(tmp_path / "m_deduplicated_inprogress.tsv") == rows[:250]
    )
    assert quarantine.read().isEmpty()


def test_manifest_round_trips_regardless_of_split_size(spark, tmp_path, configure):
    rows = [
        (text, i / 7, i % 2 == 0, NOON, i)
        for i, text in enumerate([*EDGE_CASE_TEXTS, None] * 9)
    ]
    df = create_df(
        spark,
        rows,
        "text string, seconds double, flag boolean, added timestamp, n bigint",
    )
    write_manifest(df.coalesce(2), str(tmp_path / "m.tsv"))
    for split_bytes in "1m", "700":
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        assert tuples(
            read_manifest(spark, str(tmp_path / "m.tsv"), df.schema)
        ) == tuples(df)


@pytest.mark.parametrize(
    "damaged, error",
    [("cut", "line 52 of .*m.tsv"), (make_manifest_line(duration="soon"), "'soon'")],
)
def test_malformed_manifest_raises_when_read_in_splits(
    spark, tmp_path, small_splits, damaged, error
):
    (tmp_path / "m.tsv").write_text(
        "\n".join([MANIFEST_HEADER, *[make_manifest_line()] * 50, damaged])
    )
    with pytest.raises(Exception, match=error):
        read_manifest(spark, str(tmp_path / "m.tsv")).collect()


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("voxmill.sources.records.BLOCK_LINES", 2)
    texts = ['a\t"stray', "b", 'c\t""', 'd\t"two\nlines"\t"and\n\nmore"']
    texts += ['5" disk', '"stray', 'e\t"whole"', '"last', "f"]
    (tmp_path / "m.tsv").write_text("\n".join(texts))
    actual = tuples(read_records(spark, [str(tmp_path / "m.tsv")]), "line_no", "line")
    assert actual == list(zip([1, 2, 3, 4, 8, 9, 10, 11, 12], texts))


def test_import_registers_new_recordings_and_deduplicates_clips(spark, tmp_path):
    existing_recordings = [
        make_recording(5, source_id="old"),
        make_recording(9, source_id="old"),
    ]
    existing_clips = [clip(5, 0.0, 2.0, clip_id="had.wav", model_name="Lab/Old")]
    corpus = Corpus(spark, str(tmp_path / "corpus"))
    corpus.import_tables(
        create_df(spark, existing_recordings, schemas.AUDIO_FILES),
        create_df(spark, existing_clips, schemas.CLIPS),
    )

    def make_line(source_id: str, clip_id: str, transcript: str) -> str:
        fields = dict(
            source_id=source_id,
            clip_id=clip_id,
            transcript=transcript,
            source_name=transcript,
        )
        return make_manifest_line(
            source_type="video", start_time="0", end_time="2", **fields
        )

    (tmp_path / "a.tsv").write_text(
        "\n".join(
            [
                MANIFEST_HEADER,
                make_line("z", "x.wav", "first"),
                make_line("z", "", "nameless"),
            ]
        )
    )
    second_file_lines = [
        make_line("z", "x.wav", "second"),
        make_line("old", "had.wav", "again"),
    ]
    second_file_lines += [make_line("old", "y.wav", ""), make_line("m", "x.wav", "m")]
    (tmp_path / "b.tsv").write_text("\n".join(second_file_lines))
    imported_df = import_manifests(
        corpus, [f"{tmp_path}/*.tsv"], "lab/old", by_line=True
    )
    assert tuples(imported_df, "audio_source_id", "transcript") == [
        (5, None),
        (10, "m"),
        (11, "first"),
    ]
    new_recordings = tuples(
        corpus.catalog.read().filter("audio_id > 9"),
        "audio_id",
        "source_name",
        "source_file_path",
    )
    assert new_recordings == [(10, "m", None), (11, "first", None)]
    assert tuples(corpus.quarantine.read(), "position", "detail") == [
        (3, "the record has no clip_id")
    ]

    version = corpus.catalog.version()
    assert (
        import_manifests(corpus, [f"{tmp_path}/*.tsv"], "lab/old").isEmpty()
        and corpus.catalog.version() == version
    )
