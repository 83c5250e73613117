"""Tests that Python worker memory stays bounded regardless of how much audio a task processes. The data is synthetic."""

import tracemalloc
import weakref
from collections import deque

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tests.support import MODEL, VOCABULARY, beam, media, generate_speech, tuples, wav
from voxmill import schemas
from voxmill.operators.decoding import searching
from voxmill.operators.recognition import Recognizer, recognize
from voxmill.operators.waves import run_in_batches
from voxmill.tasks import _to_batches, _to_records, map_batches

MB = 1 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_peak_memory(iterator) -> int:
    tracemalloc.start()
    try:
        deque(iterator, maxlen=0)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_beams_are_flushed_in_bounded_batches():
    schema = pa.schema({"beams": pa.list_(to_arrow_type(schemas.BEAM))})
    long_beam = beam("ab" * 100)

    def generate_rows():
        for score in range(2000):
            yield {
                "beams": [
                    long_beam | {"score": score, "tokens": long_beam["tokens"].copy()}
                    for _ in range(10)
                ]
            }

    scores = [
        batch["beams"].flatten().field("score")
        for batch in _to_batches(generate_rows(), schema)
    ]
    assert np.array_equal(np.concatenate(scores), np.arange(2000).repeat(10))
    assert measure_peak_memory(_to_batches(generate_rows(), schema)) < 12 * MB


@pytest.mark.parametrize("data_type", [pa.binary(), pa.large_binary()])
def test_binary_values_are_copied_from_arrow_batch_one_at_a_time(data_type):
    contents = [None, b"", *(bytes([value]) * MB for value in range(20))]
    batch = pa.record_batch({"content": pa.array(contents, data_type)})
    assert measure_peak_memory(_to_records([batch])) < 5 * MB
    assert [row["content"] for row in _to_records([batch])] == contents


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 8), ("12m", 12)])
def test_run_in_batches_uses_small_arrow_batches_unless_size_is_configured(
    spark, configure, chosen, most_rows
):
    configure({MAX_BATCH_BYTES_KEY: "12m"})
    if not chosen:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
    content_col = F.rpad(F.col("id").cast("string"), MB, "x").cast("binary")
    media_df = spark.range(30, numPartitions=1).select(
        F.col("id").cast("string").alias("path"), content_col.alias("content")
    )

    def count_rows(df):
        return map_batches(
            df,
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )

    batch_sizes = [n for (n,) in tuples(run_in_batches(media_df, count_rows, "sizes"))]
    assert (sum(batch_sizes), max(batch_sizes)) == (30, most_rows)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == chosen


def test_beam_search_frees_decoded_batch_while_buffering_the_next(monkeypatch):
    monkeypatch.setattr("voxmill.operators.decoding._LOCKSTEP_SEGMENTS", 10)
    logits_refs, live_counts = [], []

    def generate_segments():
        for _ in range(30):
            logits = np.eye(len(VOCABULARY.tokens)) * 9
            logits_refs.append(weakref.ref(logits))
            live_counts.append(sum(ref() is not None for ref in logits_refs))
            yield {"logits": logits}

    assert (
        sum(
            "beams" in segment
            for segment in searching(VOCABULARY).transform(generate_segments())
        )
        == 30
    )
    assert max(live_counts) <= 11


@pytest.mark.parametrize("cuts", [False, True])
def test_samples_are_retained_during_beam_search_only_when_extracting_clips(
    spark, monkeypatch, cuts
):
    def spy_searching(*args):
        step = searching(*args)
        return step._replace(
            transform=lambda segments: step.transform(
                segment | {"has_samples": bool(segment["pcm"])} for segment in segments
            ),
            adds=f"{step.adds}, has_samples boolean",
        )

    monkeypatch.setattr("voxmill.operators.recognition.searching", spy_searching)
    media_df = media(spark, {"talk": wav(generate_speech("ab cd", "dc ba"))})
    extract_clips = (lambda rows: rows) if cuts else None
    segments_df = recognize(
        media_df, Recognizer(MODEL, in_place_seconds=3600), extract_clips
    )
    assert tuples(segments_df, "segment_idx", "has_samples") == [(0, cuts), (1, cuts)]
