"""End-to-end tests that run the CLI commands in sequence on a corpus of synthetic recordings."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import MANIFEST_HEADER, EDGE_CASE_TABLES, make_manifest_line
from tests.support import (
    NOON,
    create_arrow_table,
    clip,
    list_clip_files,
    make_recording,
    generate_speech,
    wav,
    write_files,
)
from voxmill import schemas
from voxmill.cli import STREAM_INPUTS, main


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Import tables, train the language detector and build a corpus. Return the working directory."""
    folder = tmp_path_factory.mktemp("cli")
    examples = pa.table(
        {"transcript": ["ab " * 5000, "cd " * 5000], "language": ["cy", "en"]}
    )
    pq.write_table(examples, folder / "examples")
    pq.write_table(
        create_arrow_table(EDGE_CASE_TABLES["model_tokens"], schemas.MODEL_TOKENS),
        folder / "tokens",
    )
    pq.write_table(
        create_arrow_table([make_recording(1)], schemas.AUDIO_FILES),
        folder / "audio_files.parquet",
    )
    pq.write_table(
        create_arrow_table([clip(1, 0.0, 3600.0)] * 2, schemas.CLIPS),
        folder / "clips.parquet",
    )
    write_files(
        folder / "corpus" / "downloads",
        {"news/new__Talk.wav": wav(generate_speech("cd cd cd", rate=8000), 8000)},
    )
    run(f"import-tables {folder}/corpus {folder}")
    run(f"learn-languages {folder}/corpus --examples {folder}/examples")
    run(f"build {folder}/corpus --model lab/asr-base --tone-tokens {folder}/tokens")
    return folder


def run(command: str, *extra_args: str) -> None:
    main([*command.split(), *extra_args])


def read_printed_rows(capsys) -> list[list[str]]:
    return [
        line.replace("|", " ").split() for line in capsys.readouterr().out.splitlines()
    ]


def read_manifest_lines(manifest_dir) -> list[str]:
    return [
        line
        for part in sorted(manifest_dir.glob("part-*"))
        for line in part.read_text().splitlines()[1:]
    ]


def test_publish_and_report(folder, capsys):
    run(f"publish {folder}/corpus --model lab/asr-base")
    printed_rows = read_printed_rows(capsys)
    assert ["good", "cy", "2", "7200.0", "2:00:00"] in printed_rows
    assert ["deduplicated", "cy", "1", "3600.0", "1:00:00"] in printed_rows
    run(
        f"report {folder}/corpus audit --model lab/asr-base --output {folder}/audit.tsv"
    )
    assert "repeated_row\t1\t1" in read_manifest_lines(folder / "audit.tsv")


def test_query(folder):
    sql = "SELECT transcript, language FROM clips WHERE audio_source_id > :after AND model_name = :model"
    run(
        f"query {folder}/corpus --parameter after=1 --parameter model=lab/asr-base --output {folder}/own.tsv",
        sql,
    )
    assert read_manifest_lines(folder / "own.tsv") == ["cd cd cd\ten"]


def test_deduplicate_and_summarize(folder, capsys):
    stem = f"{folder}/corpus/dataset/lab_asr-base_clips"
    run(f"deduplicate {stem}.tsv --quarantine {folder}/bad")
    for quarantine_option in ("", f"--quarantine {folder}/bad"):
        run(f"summarize {stem}_deduplicated_inprogress.tsv {quarantine_option}")
        assert [
            f"file:{stem}_deduplicated_inprogress.tsv",
            "cy",
            "1",
            "3600.0",
            "1:00:00",
        ] in read_printed_rows(capsys)


def test_summarize_writes_all_rows_for_many_manifests(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"in/{i}.tsv": f"{MANIFEST_HEADER}\n{make_manifest_line()}".encode()
            for i in range(70)
        },
    )
    run(f"summarize {tmp_path}/in --output {tmp_path}/summary.tsv")
    assert len(read_manifest_lines(tmp_path / "summary.tsv")) == 210


def test_import_manifests_and_retag(folder, tmp_path, capsys):
    run(
        f"import-manifests {tmp_path} {folder}/corpus/dataset/lab_asr-base_clips.tsv --model theirs"
    )
    assert ["New", "clips:", "2"] in read_printed_rows(capsys)
    run(f"retag {tmp_path} --model theirs")
    assert ["good", "cy", "1", "3600.0", "1:00:00"] in read_printed_rows(capsys)


def test_transcribe_and_split_any_folder(folder):
    (folder / "lm.arpa").write_text("\\1-grams:\n-7\t<unk>\n-1\tcd\n")
    options = f"--model any --tone-tokens {folder}/tokens --arpa {folder}/lm.arpa --max-words 2"
    run(f"transcribe {folder}/corpus/downloads {folder}/out {options}")
    assert [
        line.split("\t")[3]
        for line in read_manifest_lines(folder / "out" / "transcripts.tsv")
    ] == ["cd cd", "cd"]
    assert [
        line.split("\t")[4]
        for line in read_manifest_lines(folder / "out" / "words.tsv")
    ] == ["cd"] * 3
    run(f"split {folder}/corpus/downloads {folder}/out")
    [clip_line] = read_manifest_lines(folder / "out" / "clips.tsv")
    assert list(list_clip_files(folder / "out" / "clips")) == clip_line.split("\t")[:1]
    run(f"split {folder}/corpus/downloads {folder}/bare --intervals-only")
    assert (
        len(read_manifest_lines(folder / "bare" / "intervals.tsv")) == 1
        and not (folder / "bare" / "clips").exists()
    )


def test_no_ngrams_flag_disables_ngram_model(folder):
    (folder / "silent.arpa").write_text("\\1-grams:\n-900\t<unk>\n")
    options = f"--model any --tone-tokens {folder}/tokens --arpa {folder}/silent.arpa"
    for name, flag in ("guided", ""), ("plain", "--no-ngrams"):
        run(f"transcribe {folder}/corpus/downloads {folder}/{name} {options} {flag}")
        texts = [
            line.split("\t")[3]
            for line in read_manifest_lines(folder / name / "transcripts.tsv")
        ]
        assert (texts == ["cd cd cd"]) == (name == "plain")


def test_build_from_media_table(folder, tmp_path):
    files = [("/news/a__Talk.wav", NOON, wav(generate_speech("cd cd")))]
    pq.write_table(create_arrow_table(files, schemas.MEDIA_FILES), tmp_path / "media")
    run(
        f"build {tmp_path}/corpus --model any --tone-tokens {folder}/tokens --media-table {tmp_path}/media"
    )
    assert [
        line.split("\t")[1]
        for line in read_manifest_lines(
            tmp_path / "corpus" / "dataset" / "any_clips.tsv"
        )
    ] == ["cd cd"]


def test_stream(folder, capsys):
    run(f"stream {folder}/corpus hours {folder}/clips.* --model lab/asr-base")
    assert ["lab/asr-base", "cy", "2", "7200.0", "2:00:00"] in read_printed_rows(capsys)


@pytest.mark.parametrize("job", STREAM_INPUTS)
def test_stream_starts_with_empty_input(folder, tmp_path, capsys, job):
    write_files(tmp_path, {"corpus/channels.txt": b"news", "inbox/_nothing": b""})
    run(
        f"stream {tmp_path}/corpus {job} {tmp_path}/inbox --model any --tone-tokens {folder}/tokens"
    )
    assert (
        len(
            [
                line
                for line in read_printed_rows(capsys)
                if line and not line[0].startswith("+")
            ]
        )
        == 1
    )
