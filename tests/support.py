"""Assertion helpers and builders for small test inputs. All data is synthetic."""

import io
import math
import wave
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxmill import schemas
from voxmill.models.acoustic import ToneModel
from voxmill.models.vocabulary import Vocabulary
from voxmill.sources.corpus import Corpus

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
PITCHES = {
    "a": 400,
    "b": 800,
    "|": 1200,
    "c": 1600,
    "d": 2000,
    "ŵ": 2400,
    "[UNK]": None,
    "[PAD]": None,
}
VOCABULARY = Vocabulary(tuple(PITCHES))
MODEL = ToneModel("test/tones", VOCABULARY, tuple(PITCHES.values()))


def records(rows) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = [
        tuple(row.values())
        for row in records(rows.select(*columns) if columns else rows)
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=1e-9, atol=tolerance
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows and column order match, ignoring row order. Floats are compared within a tolerance."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected)
    approx_cols = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def sort_key(row: dict) -> list:
        exact = [value for name, value in row.items() if name not in approx_cols]
        floats = [
            value
            for name, value in row.items()
            if name in approx_cols and not isinstance(value, list)
        ]
        rounded = [value and round(value, 5) for value in floats]
        return [(value is not None, value) for value in exact + rounded]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ), (actual_row, expected_row)


def run_sql(sql: str, tables_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql)).to_pylist()


def read_parquet_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def create_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Dicts may omit columns."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(spark, rows: list, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def media(spark, files: dict[str, bytes]) -> DataFrame:
    return create_df(
        spark,
        [(path, NOON, content) for path, content in files.items()],
        schemas.MEDIA_FILES,
    )


def make_recording(audio_id: int, **overrides) -> dict:
    source_id = overrides.get("source_id", f"v{audio_id}")
    row = dict(
        audio_id=audio_id,
        source_type="video",
        source_id=source_id,
        source_channel="news",
        source_name="Talk",
    )
    return (
        row
        | dict(
            source_url=f"https://video.example/{source_id}",
            source_file_path=None,
            date_added=NOON,
        )
        | overrides
    )


def clip(
    audio_source_id: int, start_time: float = 0.0, end_time: float = 2.0, **overrides
) -> dict:
    """Build a clip row. Defaults to a Welsh clip from the base model that meets the quality criteria."""
    row = dict(
        audio_source_id=audio_source_id,
        clip_id=f"{audio_source_id}-{start_time}.wav",
        transcript="bore da",
    )
    row |= dict(
        start_time=start_time, end_time=end_time, duration=abs(end_time - start_time)
    )
    row |= dict(model_name="lab/asr-base")
    return (
        row
        | dict(
            confidence=0.9,
            language="cy",
            language_isreliable=True,
            language_probability=1.0,
        )
        | overrides
    )


def beam(text: str, score: float = -1.0, steps: list[int] | None = None) -> dict:
    """Build a hypothesis with one token per character, followed by padding. ``?`` maps to the unknown token."""
    tokens = [
        VOCABULARY.tokens.index({" ": "|", "?": "[UNK]"}.get(character, character))
        for character in text
    ]
    steps = list(range(len(tokens))) if steps is None else steps
    return dict(
        score=score,
        n_tokens=len(tokens),
        tokens=tokens + [999, -7],
        steps=steps + [0, 10**6],
    )


def decoded(
    audio_id: int,
    beams: list | None,
    n_steps: int = 100,
    start_ms: int = 0,
    **overrides,
) -> dict:
    """Build a decoded segment row with 20 ms steps."""
    row = dict(
        audio_id=audio_id,
        segment_idx=0,
        start_ms=start_ms,
        end_ms=start_ms + 20 * n_steps,
        n_steps=n_steps,
    )
    return row | dict(beams=beams, decoded_at=NOON) | overrides


def generate_tone(
    hz: float, seconds: float, rate: int = 16000, amplitude: float = 3000
) -> np.ndarray:
    return amplitude * np.sin(2 * np.pi * hz * np.arange(round(seconds * rate)) / rate)


def generate_speech(*phrases: str, rate: int = 16000) -> np.ndarray:
    """Generate tone-coded phrases surrounded by pauses. A phrase must not contain the same letter twice in a row."""
    pause = np.zeros(round(0.6 * rate))
    utterances = [
        [
            generate_tone(PITCHES[token], 0.06, rate)
            for token in phrase.replace(" ", "|")
        ]
        + [pause]
        for phrase in phrases
    ]
    return np.concatenate(
        [pause, *(chunk for utterance in utterances for chunk in utterance)]
    )


def wav(samples, rate: int = 16000, width: int = 2) -> bytes:
    """Encode samples in the 16-bit range as a WAV file. Multichannel input has one column per channel."""
    samples = np.asarray(samples, float)
    scaled = np.rint(samples * 256.0 ** (width - 2)).astype("<i4") + (
        128 if width == 1 else 0
    )
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as file:
        file.setparams(
            (samples.shape[1] if samples.ndim > 1 else 1, width, rate, 0, "NONE", "")
        )
        file.writeframes(scaled.reshape(-1, 1).view(np.uint8)[:, :width].tobytes())
    return buffer.getvalue()


def read_wav_samples(content: bytes) -> np.ndarray:
    """Return the samples of a WAV file, asserting that it is complete and native (16 kHz, mono, 16-bit)."""
    with wave.open(io.BytesIO(content)) as file:
        assert (file.getframerate(), file.getnchannels(), file.getsampwidth()) == (
            16000,
            1,
            2,
        )
        samples = np.frombuffer(file.readframes(file.getnframes()), "<i2")
        assert len(samples) == file.getnframes()
        return samples


def voice_frames() -> list[dict]:
    """Generate shuffled voice activity flags with duplicates and nulls.

    The recordings cover normal speech, rapidly toggling flags, continuous voicing and sparse frame indexes.
    """
    rng = np.random.default_rng(1)
    speech_levels = np.repeat(rng.integers(0, 5, 60), rng.integers(3, 90, 60))
    loudness = {
        1: (
            np.arange(len(speech_levels)),
            speech_levels + rng.normal(0, 0.6, len(speech_levels)),
        ),
        2: (np.arange(1000, 2500), rng.uniform(-3, 4, 1500)),
        3: (np.arange(700), np.full(700, 9.0)),
        4: (
            np.cumsum(rng.choice([1, 20, 70, 5000], 300, p=[0.4, 0.3, 0.28, 0.02])),
            rng.uniform(-2, 5, 300),
        ),
        5: (np.arange(2**40, 2**40 + 3), np.full(3, 9.0)),
    }
    rows = [
        dict(audio_id=audio_id, frame_idx=int(index))
        | {
            f"voiced_{level}": (
                None if rng.random() < 0.02 else bool(value > level + 0.5)
            )
            for level in range(4)
        }
        for audio_id, (indexes, values) in loudness.items()
        for index, value in zip(indexes, values)
    ]
    rows += rows[::17]
    return [rows[position] for position in rng.permutation(len(rows))]


def file_states(folder: Path) -> dict[Path, tuple[int, int]]:
    """Map every file under a folder to its inode and modification time, to detect rewrites."""
    return {
        file: (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in folder.rglob("*")
        if file.is_file()
    }


def list_clip_files(folder: Path) -> dict[str, Path]:
    """Return the WAV files in a clip folder by name, asserting that each is sharded by its name prefix."""
    files = {file.name: file for file in folder.rglob("*.wav")}
    assert all(
        file == folder / name[:2] / name[2:4] / name for name, file in files.items()
    )
    return files


def write_files(folder: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def create_corpus_with_history(spark, root: Path, catalog: list[dict]) -> Corpus:
    """Create a corpus seeded with language training clips from an earlier model: ``ab`` is Welsh, ``cd`` English."""
    examples = [
        clip(99, transcript=f"{word} " * 5000, language=language, model_name="earlier")
        for word, language in (("ab", "cy"), ("cd", "en"))
    ]
    return Corpus(spark, str(root)).import_tables(
        create_df(spark, catalog, schemas.AUDIO_FILES),
        create_df(spark, examples, schemas.CLIPS),
    )


def make_model_with_hook(hook) -> SimpleNamespace:
    """Wrap the tone model so that ``hook`` is called with each segment's samples before scoring."""
    score = MODEL.load()
    return SimpleNamespace(
        **vars(MODEL), load=lambda: lambda samples: hook(samples) or score(samples)
    )
