"""Queries that train and apply the language detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators import language
from voxmill.plans import languages
from voxmill.queries.common import BASE_MODEL, create_seeded_corpus
from voxmill.scratch import new_scratch_location
from voxmill.sources.inputs import read_table
from voxmill.sources.tables import SnapshotTable


def _train_detector(clips: DataFrame) -> language.LanguageDetector:
    spark = clips.sparkSession
    model_table = SnapshotTable(
        spark,
        new_scratch_location(spark, "language-detector"),
        schemas.LANGUAGE_FEATURES,
    )
    return languages.train_language_detector(clips, model_table)


def train_language_detector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload the detector, then return its predictions on the held-out examples."""
    clips = read_table(spark, sf_dir, "clips")
    held_out = (
        language.build_language_examples(clips)
        .filter("held_out")
        .select("transcript", F.col("language").alias("label"))
    )
    return (
        _train_detector(clips)
        .tag(held_out)
        .select(
            "transcript",
            F.col("label").alias("language"),
            F.col("language").alias("predicted"),
            F.col("language_probability").alias("probability"),
            F.col("language_isreliable").alias("is_reliable"),
        )
    )


def tag_missing_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing languages, write the clips table and return the newly tagged clips."""
    clips = read_table(spark, sf_dir, "clips")
    table = SnapshotTable(spark, new_scratch_location(spark, "clips"), schemas.CLIPS)
    written_clips = table.replace(
        language.tag_missing_languages(clips, _train_detector(clips))
    )
    return written_clips.filter("newly_tagged").select(
        "audio_source_id",
        "clip_id",
        "model_name",
        "transcript",
        *language.PREDICTION_COLUMNS
    )


def retag_corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag clips with a missing or undetermined language, republish the corpus and return its clips table."""
    corpus = create_seeded_corpus(spark, sf_dir)
    languages.retag_corpus(corpus, BASE_MODEL)
    return corpus.clips.read()
