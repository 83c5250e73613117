"""Streaming queries. Each reads an input table as a stream and runs until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.downloads import parse_channel_lines
from voxmill.operators.recognition import Recognizer
from voxmill.queries.common import (
    BASE_MODEL,
    read_stored_catalog,
    create_seeded_corpus,
    load_stored_vocabulary,
    load_tone_model,
)
from voxmill.scratch import new_scratch_location
from voxmill.sources.inputs import read_table, stream_table
from voxmill.streaming.dataset import GoodClipsJob, LanguageHoursJob
from voxmill.streaming.ingest import CatalogUpdateJob, DownloadQueueJob
from voxmill.streaming.recognition import (
    DecodedClipsJob,
    DecodingThroughputJob,
    MediaTranscriptionJob,
)
from voxmill.streaming.segmentation import SpeechSegmentationJob


def stream_download_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the queue of listed channels' pending downloads from a stream of video listings."""
    channels = parse_channel_lines(read_table(spark, sf_dir, "channel_lines"))
    job = DownloadQueueJob(
        spark,
        new_scratch_location(spark, "queue"),
        channels,
        read_table(spark, sf_dir, "archive_lines"),
    )
    return job.catch_up(stream_table(spark, sf_dir, "channel_videos"))


def stream_register_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a stream of files into the catalog and return the result. ``stored_id`` is null for new rows."""
    updated_catalog = CatalogUpdateJob(create_seeded_corpus(spark, sf_dir)).catch_up(
        stream_table(spark, sf_dir, "media_files")
    )
    stored_ids = read_stored_catalog(spark, sf_dir).select(
        "audio_id", F.col("audio_id").alias("stored_id")
    )
    return updated_catalog.join(stored_ids, "audio_id", "left").select(
        "stored_id", *schemas.AUDIO_FILES.names
    )


def stream_transcribe_media(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcribe a stream of audio files into clips."""
    job = MediaTranscriptionJob(
        spark,
        new_scratch_location(spark, "transcripts"),
        Recognizer(load_tone_model(spark, sf_dir)),
    )
    return job.catch_up(stream_table(spark, sf_dir, "media_files"))


def stream_speech_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect closed speech segments in a stream of voice activity flags, revising them for late-arriving frames."""
    job = SpeechSegmentationJob(spark, new_scratch_location(spark, "segments"))
    return job.catch_up(stream_table(spark, sf_dir, "voice_frames"))


def stream_decoded_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build timestamped clips from a stream of decoder output, deduplicated by segment."""
    job = DecodedClipsJob(
        spark,
        new_scratch_location(spark, "clips"),
        load_stored_vocabulary(spark, sf_dir),
    )
    return job.catch_up(stream_table(spark, sf_dir, "decoder_beams"))


def stream_decoding_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly decoder throughput: segment count, failed segment count and decoded audio duration."""
    job = DecodingThroughputJob(spark, new_scratch_location(spark, "throughput"))
    return job.catch_up(stream_table(spark, sf_dir, "decoder_beams"))


def stream_language_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate speech hours per model and language as clips are appended."""
    job = LanguageHoursJob(
        spark,
        new_scratch_location(spark, "hours"),
        lambda: read_stored_catalog(spark, sf_dir),
    )
    return job.catch_up(stream_table(spark, sf_dir, "clips"))


def stream_good_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the base model's quality-filtered Welsh clips, deduplicating audio by first arrival."""
    job = GoodClipsJob(
        spark,
        new_scratch_location(spark, "dataset"),
        lambda: read_stored_catalog(spark, sf_dir),
        BASE_MODEL,
    )
    return job.catch_up(stream_table(spark, sf_dir, "clips"))
