"""Test batched and chunked inference by running small synthetic models in ONNX Runtime."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pytest

from tests.support import MODEL, VOCABULARY, media, generate_speech, tuples, wav
from voxmill.models.acoustic import OnnxModel
from voxmill.models.codecs import WavCodec
from voxmill.operators.recognition import Recognizer, score_speech
from voxmill.operators.scoring import batch_by_length

# Amplitude and DC offset increase over time, so each part of the recording has a different mean and variance.
AUDIO_SAMPLES = (
    np.random.default_rng(0).normal(0.3, 1, 480_000) * np.linspace(100, 5000, 480_000)
).astype("<i2")
SEGMENTS = [
    (30 * start, n_frames)
    for start, n_frames in enumerate([7, 40, 8, 41, 7, 100, 12, 39, 99, 7])
]


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_field(number: int, *values: int | str | bytes) -> bytes:
    """Encode the protobuf field with the given field number, repeated once per value."""
    payloads = (value.encode() if isinstance(value, str) else value for value in values)
    return b"".join(
        (
            _encode_varint(number << 3) + _encode_varint(x)
            if isinstance(x, int)
            else _encode_varint(number << 3 | 2) + _encode_varint(len(x)) + x
        )
        for x in payloads
    )


def network(folder, masked: bool, batch_size: int | None = None) -> OnnxModel:
    """Build a convolutional model (kernel size 400, stride 320) that adds each input row's mean to all its logits."""

    def make_node(
        op_type: str, inputs: str, output: str, **attributes: int | list[int]
    ) -> bytes:
        encoded_attributes = (
            _encode_field(1, name)
            + (
                _encode_field(3, value) + _encode_field(20, 2)
                if isinstance(value, int)
                else _encode_field(8, *value) + _encode_field(20, 7)
            )
            for name, value in attributes.items()
        )
        return (
            _encode_field(1, *inputs.split())
            + _encode_field(2, output)
            + _encode_field(4, op_type)
            + _encode_field(5, *encoded_attributes)
        )

    def make_value_info(name: str, element_type: int, *dims: int | None) -> bytes:
        shape = _encode_field(
            1, *(_encode_field(1, dim) if dim else b"" for dim in dims)
        )
        return _encode_field(1, name) + _encode_field(
            2,
            _encode_field(
                1,
                _encode_field(1, element_type)
                + (_encode_field(2, shape) if dims else b""),
            ),
        )

    masked_mean = [
        make_node("Cast", "attention_mask", "weights", to=1),
        make_node("ReduceSum", "input_values", "sum", axes=[1]),
        make_node("ReduceSum", "weights", "length", axes=[1]),
        make_node("Div", "sum length", "mean"),
    ]
    nodes = [
        *(
            masked_mean
            if masked
            else [make_node("ReduceMean", "input_values", "mean", axes=[1])]
        ),
        make_node("Unsqueeze", "mean", "offset", axes=[1]),
        make_node("Unsqueeze", "input_values", "channel", axes=[1]),
        make_node("Conv", "channel filters", "features", strides=[320]),
        make_node("Add", "features offset", "scores"),
        make_node("Transpose", "scores", "logits", perm=[0, 2, 1]),
    ]
    weights = (
        np.random.default_rng(1)
        .normal(0, 0.05, (len(VOCABULARY.tokens), 1, 400))
        .astype("<f4")
    )
    filters = (
        _encode_field(1, *weights.shape)
        + _encode_field(2, 1)
        + _encode_field(8, "filters")
        + _encode_field(9, weights.tobytes())
    )
    inputs = [
        make_value_info("input_values", 1, batch_size, None),
        make_value_info("attention_mask", 7, batch_size, None),
    ][: 1 + masked]
    graph = (
        _encode_field(1, *nodes)
        + _encode_field(2, "test")
        + _encode_field(5, filters)
        + _encode_field(11, *inputs)
    )
    model_bytes = (
        _encode_field(1, 7)
        + _encode_field(7, graph + _encode_field(12, make_value_info("logits", 1)))
        + _encode_field(8, _encode_field(2, 11))
    )
    (folder / "model.onnx").write_bytes(model_bytes)
    return OnnxModel(
        "test/network", VOCABULARY, str(folder / "model.onnx"), standardize=False
    )


def score_segments(recognizer: Recognizer, segments) -> list:
    segment_rows = [
        dict(
            content=wav(AUDIO_SAMPLES),
            problem=None,
            number=index,
            start_ms=start_ms,
            n_frames=n_frames,
        )
        for index, (start_ms, n_frames) in enumerate(segments)
    ]
    scored_rows = sorted(
        recognizer.scorer(WavCodec())(segment_rows),
        key=lambda segment: segment["number"],
    )
    return [segment["problem"] or segment["logits"] for segment in scored_rows]


def score_individually(model, segments) -> list[np.ndarray]:
    return [
        model.load()(AUDIO_SAMPLES[16 * start_ms :][: 480 * n_frames])
        for start_ms, n_frames in segments
    ]


@pytest.fixture
def runs(monkeypatch) -> list[tuple[int, int]]:
    """Record the shape of ``input_values`` for each ONNX Runtime inference call."""
    shapes = []
    original_run = onnxruntime.InferenceSession.run

    def spy_run(session, outputs, inputs):
        shapes.append(inputs["input_values"].shape)
        return original_run(session, outputs, inputs)

    monkeypatch.setattr(onnxruntime.InferenceSession, "run", spy_run)
    return shapes


def test_batch_by_length_groups_similar_lengths_within_size_limit():
    assert list(batch_by_length([9, 2, 30, 3, 10, 2], 20)) == [[1, 5, 3], [0, 4], [2]]


@pytest.mark.parametrize("standardize", [False, True])
@pytest.mark.parametrize(
    "masked, n_rows, most_rows", [(True, None, 5), (False, None, 3), (True, 1, 1)]
)
def test_batched_logits_match_unbatched_logits(
    tmp_path, runs, masked, n_rows, most_rows, standardize
):
    model = replace(network(tmp_path, masked, n_rows), standardize=standardize)
    actual = score_segments(Recognizer(model, batch_steps=300), SEGMENTS)
    assert (
        max(rows for rows, _ in runs) == most_rows
        and max(rows * length for rows, length in runs) <= 300 * 320
    )
    for logits, expected in zip(
        actual, score_individually(model, SEGMENTS), strict=True
    ):
        assert logits == pytest.approx(expected, abs=1e-4)


def test_long_segment_chunks_are_standardized_with_full_segment_statistics(
    tmp_path, runs
):
    model = replace(network(tmp_path, masked=True), standardize=True)
    [chunked_logits] = score_segments(
        Recognizer(model, range_steps=100, context_steps=3), [(300, 901)]
    )
    assert len(runs) == 14
    [full_logits] = score_individually(model, [(300, 901)])
    # The model's offset depends on its entire input but is the same for every token, so subtraction cancels it.
    assert chunked_logits - chunked_logits[:, :1] == pytest.approx(
        full_logits - full_logits[:, :1], abs=1e-4
    )


def test_failing_segment_does_not_fail_rest_of_batch():
    def score_batch(excerpts):
        if any(len(excerpt.samples) == 480 * 8 for excerpt in excerpts):
            raise MemoryError("the device is full")
        return [MODEL.load()(excerpt.samples) for excerpt in excerpts]

    actual = score_segments(
        Recognizer(SimpleNamespace(**vars(MODEL), load_batched=lambda: score_batch)),
        SEGMENTS,
    )
    assert actual.pop(2) == "failed"
    assert all(
        map(
            np.array_equal,
            actual,
            score_individually(MODEL, SEGMENTS[:2] + SEGMENTS[3:]),
        )
    )


def test_score_speech_returns_same_logits_with_and_without_batching(spark, tmp_path):
    model = network(tmp_path, masked=True)
    files_df = media(
        spark,
        {"talk": wav(generate_speech(*("ab " * (2 + n % 7) for n in range(40))) + 50)},
    )
    batched, unbatched = (
        tuples(
            score_speech(files_df, Recognizer(model, batch_steps=n)),
            "segment_idx",
            "logits",
        )
        for n in (3000, 0)
    )
    assert len(batched) == 40 and all(
        np.allclose(a[1], b[1], atol=1e-4) for a, b in zip(batched, unbatched)
    )
