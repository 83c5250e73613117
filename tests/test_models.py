"""Tests for the external tool adapters (using stubs for the tools) and the adaptive voice activity detector."""

import io
import json
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import MODEL, create_df, generate_speech, generate_tone
from voxmill import schemas
from voxmill.kernels.wav import NATIVE_FORMAT, UnusableAudioError
from voxmill.models.codecs import Mp3Codec
from voxmill.models.ngrams import LanguageModelWeights
from voxmill.models.packages import ModelRegistry
from voxmill.models.voice import AdaptiveDetector, WebRtcDetector


def make_codec_with_script(tmp_path, script: str) -> Mp3Codec:
    executable = tmp_path / "ffmpeg"
    executable.write_text(f'#!/bin/sh\necho "$@" > "{tmp_path}/arguments"\n{script}\n')
    executable.chmod(0o755)
    return Mp3Codec(executable=str(executable))


def test_mp3_encodes_to_mono_32_khz_48_kbps_and_decodes_to_native_format(tmp_path):
    codec = make_codec_with_script(tmp_path, "cat")
    assert b"".join(codec.encode([b"\1\0", b"\2\0"], 2)) == b"\1\0\2\0"
    expected = "-v error -f s16le -ac 1 -ar 16000 -i pipe:0 -f mp3 -ac 1 -ar 32000 -b:a 48k pipe:1\n"
    assert (tmp_path / "arguments").read_text() == expected

    reader = codec.open(io.BytesIO(b"\1\0\2\0"))
    assert (reader.format, reader.n_samples, reader.read(1, 9)) == (
        NATIVE_FORMAT,
        2,
        b"\2\0",
    )
    assert (
        tmp_path / "arguments"
    ).read_text() == "-v error -f mp3 -i pipe:0 -f s16le -ac 1 -ar 16000 pipe:1\n"


def test_only_decode_failures_raise_unusable_audio_error(tmp_path):
    with pytest.raises(UnusableAudioError, match="no frame"):
        make_codec_with_script(tmp_path, "echo no frame >&2; exit 1").open(
            io.BytesIO(b"")
        )
    with pytest.raises(subprocess.CalledProcessError):
        make_codec_with_script(tmp_path, "kill $$").open(io.BytesIO(b""))
    with pytest.raises(FileNotFoundError):
        Mp3Codec(executable=str(tmp_path / "absent")).open(io.BytesIO(b""))


@pytest.mark.parametrize("has_gpu", [False, True])
def test_onnx_models_are_loaded_by_name_and_version_and_cached(
    spark, tmp_path, monkeypatch, has_gpu
):
    model_dir = tmp_path / "lab" / "net" / "v2"
    model_dir.mkdir(parents=True)
    (model_dir / "model.onnx").write_bytes(b"weights")
    (model_dir / "vocab.json").write_text(json.dumps({"|": 1, "a": 2, "<pad>": 0}))
    sessions = []

    class FakeSession:
        def __init__(self, content, options, providers):
            sessions.append((content, providers))

        def get_inputs(self):
            types = {"input_values": "tensor(float)", "attention_mask": "tensor(int32)"}
            return [
                SimpleNamespace(name=name, type=types[name], shape=["rows", "samples"])
                for name in types
            ]

        def run(self, outputs, inputs):
            return [
                (inputs["input_values"] * inputs["attention_mask"]).reshape(1, -1, 4)
            ]

    available_providers = ["CUDAExecutionProvider"] * has_gpu + ["CPUExecutionProvider"]
    fake_runtime = SimpleNamespace(
        SessionOptions=SimpleNamespace, InferenceSession=FakeSession
    )
    fake_runtime.get_available_providers = lambda: available_providers
    monkeypatch.setitem(sys.modules, "onnxruntime", fake_runtime)

    model = ModelRegistry(spark, str(tmp_path)).load("lab/net", "v2").model
    assert (model.name, model.vocabulary.tokens, model.vocabulary.blank) == (
        "lab/net",
        ("<pad>", "|", "a"),
        0,
    )
    for _ in range(2):
        logits = model.load()(np.array([1000, 9000] * 4, "<i2"))
        assert logits == pytest.approx(np.array([[-1, 1, -1]] * 2), abs=1e-3)
    assert sessions == [
        (
            b"weights",
            [("CUDAExecutionProvider", {"device_id": "0"})] * has_gpu
            + available_providers[-1:],
        )
    ]


def test_each_version_has_its_own_language_model_and_weights(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    weights = LanguageModelWeights(0.8, 2.0)
    registry.save(MODEL, "1")
    ngrams_df = create_df(
        spark, [("<unk>", 1, -7.0, None), ("ab", 1, -1.0, -0.5)], schemas.LM_NGRAMS
    )
    registry.save(MODEL, "2", ngrams_df, weights)
    package_v2 = registry.load(MODEL.name, "2")
    assert (
        package_v2.model,
        package_v2.language_model.lookup("ab"),
        package_v2.weights,
    ) == (MODEL, (-1.0, -0.5), weights)
    assert registry.load(MODEL.name, "1") == (MODEL, None, LanguageModelWeights())

    (tmp_path / MODEL.name / "1" / "lm.arpa").write_text("-7\t<unk>\n-2\tcd\n")
    assert registry.load(MODEL.name, "1").language_model.lookup("cd") == (-2.0, 0.0)
    with pytest.raises(FileExistsError):
        registry.save(MODEL, "1")
    with pytest.raises(FileNotFoundError):
        registry.load(MODEL.name, "3")


def test_webrtc_creates_one_vad_per_level_and_recording(monkeypatch):
    class FakeVad:
        def __init__(self, level):
            self.frames_until_speech = level

        def is_speech(self, frame, rate):
            assert (len(frame), rate) == (960, 16000)
            self.frames_until_speech -= 1
            return self.frames_until_speech < 0

    monkeypatch.setitem(sys.modules, "webrtcvad", SimpleNamespace(Vad=FakeVad))
    for _ in range(2):
        detect_voice = WebRtcDetector().listen()
        assert [detect_voice(np.zeros((1, 480), "<i2")).sum() for _ in range(4)] == [
            1,
            2,
            3,
            4,
        ]


def test_adaptive_detector_learns_to_ignore_stationary_noise():
    speech = np.concatenate([np.zeros(48000), generate_speech("abcdabcd")])
    tonal_noise = np.where(
        np.arange(len(speech)) < 4800, 0, generate_tone(3100, len(speech) / 16000)
    )
    frames = (
        (speech + tonal_noise + np.random.default_rng(0).normal(0, 10, len(speech)))
        .astype("<i2")
        .reshape(-1, 480)
    )
    detector = AdaptiveDetector(weights=(1.0, 0.0, 0.0), bias=-3.5)
    flags = detector.listen()(frames)
    assert np.flatnonzero(flags[:, 0]).tolist() == [*range(10, 59), *range(120, 136)]

    detect_voice = detector.listen()
    assert np.array_equal(
        np.concatenate([detect_voice(block) for block in np.array_split(frames, 9)]),
        flags,
    )
