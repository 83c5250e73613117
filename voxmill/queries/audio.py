"""Queries for audio formats, frames, voice activity detection (VAD), speech segments and audio exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.operators import audio, segmentation
from voxmill.operators.problems import drop_errors
from voxmill.plans.audio_exports import export_clip_audio, export_speech, split_files
from voxmill.queries.common import (
    create_scratch_quarantine,
    read_stored_catalog,
    read_wav_files,
)
from voxmill.scratch import new_scratch_location
from voxmill.sources.audio_files import ClipFolder, write_normalized
from voxmill.sources.inputs import read_table


def probe_audio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each audio file's format and length, and the reason VAD would reject it, if any."""
    return audio.probe_audio(read_wav_files(spark, sf_dir))


def normalize_audio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every readable recording as 16 kHz mono 16-bit audio, and return the output metadata."""
    normalized = write_normalized(
        read_wav_files(spark, sf_dir), new_scratch_location(spark, "audio")
    )
    return (
        create_scratch_quarantine(spark)
        .set_aside(normalized, "normalize")
        .drop("written_to")
    )


def frame_audio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and hash of each 30 ms frame of every readable recording, in its original format."""
    frames = drop_errors(audio.frame_audio(read_wav_files(spark, sf_dir)))
    return frames.withColumns(
        {"n_bytes": F.length("pcm"), "pcm_md5": F.md5("pcm")}
    ).drop("pcm")


def flag_speech_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the voiced 30 ms frames of every native-format recording at four VAD aggressiveness levels."""
    return drop_errors(audio.flag_speech(read_wav_files(spark, sf_dir)))


def speech_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find speech segments from stored VAD flags, smoothing over short pauses and noisy flags."""
    return segmentation.find_speech_segments(read_table(spark, sf_dir, "voice_frames"))


def refine_long_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find speech segments from stored VAD flags, re-splitting those over 15 s at increasing aggressiveness."""
    return segmentation.refine_segments(read_table(spark, sf_dir, "voice_frames"))


def compare_detector_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amount of speech and the number of overlong segments per recording and VAD aggressiveness level."""
    return segmentation.compare_levels(read_table(spark, sf_dir, "voice_frames"))


def split_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the speech intervals of every native-format recording without a model. Other files are quarantined."""
    return split_files(read_wav_files(spark, sf_dir), create_scratch_quarantine(spark))


def export_pretraining_audio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each distinct speech segment as an audio file, and return the list of those files."""
    output_dir = new_scratch_location(spark, "pretraining")
    clip_folder = ClipFolder(f"{output_dir}/clips")
    return export_speech(
        read_wav_files(spark, sf_dir),
        clip_folder,
        f"{output_dir}/clips.tsv",
        create_scratch_quarantine(spark),
    )


def cut_clip_audio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the stored clips from their native-format recordings, writing identical audio only once."""
    clips = read_table(spark, sf_dir, "clips")
    media = read_table(spark, sf_dir, "media_files")
    clip_folder = ClipFolder(new_scratch_location(spark, "clips"))
    return export_clip_audio(
        clips,
        read_stored_catalog(spark, sf_dir),
        media,
        clip_folder,
        create_scratch_quarantine(spark),
    )
