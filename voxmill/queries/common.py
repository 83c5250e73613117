"""Models, table readers and scratch corpora shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from voxmill.models.acoustic import ToneModel
from voxmill.models.vocabulary import Vocabulary
from voxmill.operators.catalog import filter_downloads
from voxmill.operators.clips import filter_by_model
from voxmill.scratch import new_scratch_location
from voxmill.sources.corpus import Corpus
from voxmill.sources.inputs import read_table
from voxmill.sources.quarantine import Quarantine

BASE_MODEL = "lab/asr-base"
LARGE_MODEL = "lab/asr-large"
NEXT_MODEL = "lab/asr-next"
OLD_MODEL = "lab/asr-old"


def read_base_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_by_model(read_table(spark, sf_dir, "clips"), BASE_MODEL)


def read_stored_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "audio_files")


def read_wav_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_downloads(read_table(spark, sf_dir, "media_files"))


def load_stored_vocabulary(spark: SparkSession, sf_dir: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, sf_dir, "model_tokens"))


def load_tone_model(
    spark: SparkSession, sf_dir: str, name: str = BASE_MODEL
) -> ToneModel:
    return ToneModel.from_table(name, read_table(spark, sf_dir, "model_tokens"))


def create_scratch_quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(spark, new_scratch_location(spark, "quarantine"))


def create_empty_corpus(spark: SparkSession) -> Corpus:
    """Create a corpus at ``/corpus`` under a scratch mount, matching the paths in the input tables."""
    mount = new_scratch_location(spark, "mount")
    return Corpus(spark, f"{mount}/corpus", mount)


def create_seeded_corpus(spark: SparkSession, sf_dir: str) -> Corpus:
    """Create a scratch corpus seeded with the stored catalog and clips."""
    return create_empty_corpus(spark).adopt_tables(sf_dir)
