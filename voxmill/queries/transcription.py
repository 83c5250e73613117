"""Transcription queries, from acoustic scoring to a full corpus build, using the tone model as the acoustic model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.functions.aggregates import total
from voxmill.models.ngrams import LanguageModelWeights, NgramModel
from voxmill.models.packages import ModelRegistry
from voxmill.operators.alignment import explode_clip_words
from voxmill.operators.decoding import BeamSearchConfig
from voxmill.operators.placement import FILE_SEGMENT_KEY
from voxmill.operators.recognition import Recognizer
from voxmill.plans import build, publishing
from voxmill.plans.transcription import (
    recognize_files,
    score_files,
    transcribe_files,
    transcribe_pending,
    transcribe_with_version,
)
from voxmill.queries.common import (
    BASE_MODEL,
    NEXT_MODEL,
    create_scratch_quarantine,
    create_seeded_corpus,
    load_tone_model,
    read_wav_files,
)
from voxmill.scratch import new_scratch_location
from voxmill.session import run_concurrently
from voxmill.sources.inputs import read_table
from voxmill.sources.media_tree import restore_files
from voxmill.sources.text_files import write_lines


def acoustic_emissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token logits at each time step for every speech segment of the native-format recordings."""
    recognizer = Recognizer(load_tone_model(spark, sf_dir), convert=False)
    return score_files(
        read_wav_files(spark, sf_dir), recognizer, create_scratch_quarantine(spark)
    )


def transcribe_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcribe the native-format recordings into short timestamped clips with confidence scores."""
    recognizer = Recognizer(load_tone_model(spark, sf_dir), convert=False)
    return transcribe_files(
        read_wav_files(spark, sf_dir), recognizer, create_scratch_quarantine(spark)
    )


def transcribe_recordings_with_lm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcribe the native-format recordings into timestamped clips, decoding with the n-gram language model."""
    search_config = BeamSearchConfig(
        language_model=NgramModel.from_table(read_table(spark, sf_dir, "lm_ngrams"))
    )
    recognizer = Recognizer(
        load_tone_model(spark, sf_dir), search=search_config, convert=False
    )
    return transcribe_files(
        read_wav_files(spark, sf_dir), recognizer, create_scratch_quarantine(spark)
    )


def transcribe_with_packaged_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcribe the native-format recordings with two saved model versions; the second bundles an n-gram model."""
    registry = ModelRegistry(spark, new_scratch_location(spark, "models"))
    model = load_tone_model(spark, sf_dir)
    registry.save(model, "1")
    registry.save(
        model,
        "2",
        read_table(spark, sf_dir, "lm_ngrams"),
        LanguageModelWeights(alpha=0.8, beta=2.0),
    )
    media = read_wav_files(spark, sf_dir)
    quarantine = create_scratch_quarantine(spark)

    def transcribe(version: str) -> DataFrame:
        clips = transcribe_with_version(
            media, registry.folder, BASE_MODEL, version, quarantine, convert=False
        )
        return clips.select(F.lit(version).alias("model_version"), "*")

    return transcribe("1").union(transcribe("2"))


def clip_word_timings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return word timings within each clip of every readable recording, for use as aligned training labels."""
    recognizer = Recognizer(load_tone_model(spark, sf_dir))
    segments = recognize_files(
        read_wav_files(spark, sf_dir), recognizer, create_scratch_quarantine(spark)
    )
    return explode_clip_words(segments, FILE_SEGMENT_KEY)


def transcribe_pending_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcribe the base model's pending recordings and return the newly stored clips."""
    media = read_table(spark, sf_dir, "media_files")
    result = transcribe_pending(
        create_seeded_corpus(spark, sf_dir),
        media,
        Recognizer(load_tone_model(spark, sf_dir)),
    )
    # Each recording's clips come from a single file, so the file size limit bounds each window partition.
    clip_no = (
        F.row_number().over(Window.partitionBy("audio_source_id").orderBy("start_time"))
        - 1
    )
    return result.clips.select(
        "audio_source_id",
        clip_no.cast("long").alias("clip_no"),
        *schemas.CLIPS.names[1:]
    )


def retranscribe_with_new_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcribe and publish the whole corpus with a new model, then summarize the stored clips per model."""
    corpus = create_seeded_corpus(spark, sf_dir)
    media = read_table(spark, sf_dir, "media_files")
    transcribe_pending(
        corpus, media, Recognizer(load_tone_model(spark, sf_dir, NEXT_MODEL))
    )
    clips = corpus.clips.read()
    publishing.export_manifests(
        clips, corpus.catalog.read(), NEXT_MODEL, corpus.dataset_folder
    )
    return clips.groupBy("model_name").agg(
        F.count_distinct("audio_source_id").alias("n_recordings"),
        F.count("*").alias("n_clips"),
        total(F.length("transcript")).alias("n_chars"),
    )


def build_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore a corpus directory from the input tables, run the build and return each recording's outcome."""
    corpus = create_seeded_corpus(spark, sf_dir)
    run_concurrently(
        spark,
        lambda: write_lines(
            read_table(spark, sf_dir, "channel_lines"), corpus.channel_list
        ),
        lambda: restore_files(read_table(spark, sf_dir, "media_files"), corpus.mount),
    )
    listings = read_table(spark, sf_dir, "channel_videos")
    archive_lines = read_table(spark, sf_dir, "archive_lines")
    return build.build_corpus(
        corpus, Recognizer(load_tone_model(spark, sf_dir)), listings, archive_lines
    ).recordings
