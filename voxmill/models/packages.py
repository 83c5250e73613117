"""A registry of self-contained model packages, identified by name and version, with everything needed for decoding.

Each version is a directory ``<registry>/<name>/<version>`` that must be readable from every executor::

    vocab.json                   token-to-index mapping
    model.onnx or tones.json     the ONNX network, or the tone model config
    preprocessor_config.json     optional; ``do_normalize`` sets whether input samples are standardized
    language_model/ or lm.arpa   optional; an n-gram model, as prebuilt shards or ARPA text
    decoder.json                 optional; the language model weight ``alpha`` and word insertion bonus ``beta``
"""

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from voxmill.models.acoustic import AcousticModel, OnnxModel, ToneModel
from voxmill.models.ngrams import LanguageModelWeights, NgramModel
from voxmill.models.vocabulary import Vocabulary
from voxmill.sources.arpa import read_arpa
from voxmill.storage import UNFINISHED_FOLDER, Storage, unique_name


class ModelPackage(NamedTuple):
    model: AcousticModel
    language_model: NgramModel | None = None
    weights: LanguageModelWeights = LanguageModelWeights()


class ModelRegistry:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._storage = spark, Storage(spark)
        self.folder = self._storage.qualify(folder)

    def save(
        self,
        model: ToneModel | OnnxModel,
        version: str,
        ngrams_df: DataFrame | None = None,
        weights: LanguageModelWeights = LanguageModelWeights(),
    ) -> None:
        """Publish a new model version atomically. Existing versions are never overwritten."""
        staging_dir = f"{self.folder}/{UNFINISHED_FOLDER}/{unique_name('model')}"
        json_files = {
            "vocab.json": {
                token: index for index, token in enumerate(model.vocabulary.tokens)
            }
        }
        if isinstance(model, ToneModel):
            json_files["tones.json"] = {
                key: value
                for key, value in vars(model).items()
                if key not in ("name", "vocabulary")
            }
        else:
            json_files["preprocessor_config.json"] = {"do_normalize": model.standardize}
            self._storage.write_bytes(
                f"{staging_dir}/model.onnx", self._storage.read_bytes(model.location)
            )
        if ngrams_df is not None:
            json_files["decoder.json"] = asdict(weights)
            NgramModel.from_table(ngrams_df, f"{staging_dir}/language_model")
        for filename, content in json_files.items():
            self._storage.write_bytes(
                f"{staging_dir}/{filename}", json.dumps(content).encode()
            )
        self._storage.rename(staging_dir, f"{self.folder}/{model.name}/{version}")

    def load(self, name: str, version: str) -> ModelPackage:
        storage = self._storage
        folder = f"{self.folder}/{name}/{version}"

        def read_config(filename: str) -> dict:
            return (
                json.loads(storage.read_bytes(f"{folder}/{filename}"))
                if storage.exists(f"{folder}/{filename}")
                else {}
            )

        if not (token_to_id := read_config("vocab.json")):
            raise FileNotFoundError(f"{folder} holds no model")
        vocabulary = Vocabulary(
            tuple(sorted(token_to_id, key=token_to_id.get)),
            "[PAD]" if "[PAD]" in token_to_id else "<pad>",
        )
        if tone_config := read_config("tones.json"):
            model = ToneModel(
                name,
                vocabulary,
                **tone_config | {"pitches_hz": tuple(tone_config["pitches_hz"])},
            )
        else:
            standardize = read_config("preprocessor_config.json").get(
                "do_normalize", True
            )
            model = OnnxModel(name, vocabulary, f"{folder}/model.onnx", standardize)

        language_model = None
        if storage.exists(f"{folder}/language_model"):
            language_model = NgramModel.load(self._spark, f"{folder}/language_model")
        elif storage.exists(f"{folder}/lm.arpa"):
            language_model = NgramModel.from_table(
                read_arpa(self._spark, f"{folder}/lm.arpa")
            )
        return ModelPackage(
            model, language_model, LanguageModelWeights(**read_config("decoder.json"))
        )
