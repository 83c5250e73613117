"""Jobs that need no acoustic model: segmenting files and exporting audio for detected speech or stored clips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.kernels.hysteresis import SplitRule
from voxmill.models.codecs import Codec, WavCodec
from voxmill.models.voice import LoudnessDetector, VoiceDetector
from voxmill.operators.audio import flag_speech, split_recordings
from voxmill.operators.clips import join_recordings
from voxmill.operators.media import repartition_files
from voxmill.scratch import materialize
from voxmill.sources.audio_files import ClipFolder, write_spans, write_speech
from voxmill.sources.manifests import read_manifest, write_manifest
from voxmill.sources.quarantine import Quarantine


def flag_speech_in_files(
    media: DataFrame,
    quarantine: Quarantine,
    detector: VoiceDetector,
    codec: Codec = WavCodec(),
) -> DataFrame:
    """Return per-frame voice activity flags for each recording, converting it if needed. Bad files are quarantined."""
    flags = flag_speech(repartition_files(media), detector, codec=codec, convert=True)
    return quarantine.set_aside(materialize(flags, "flags"), "flag")


def split_files(
    media: DataFrame,
    quarantine: Quarantine,
    detector: VoiceDetector = LoudnessDetector(),
    rule: SplitRule = SplitRule(),
    codec: Codec = WavCodec(),
    convert: bool = False,
) -> DataFrame:
    """Split media files into speech segments. Files that cannot be split are quarantined."""
    segments = split_recordings(
        repartition_files(media), detector, rule, codec, convert
    )
    return quarantine.set_aside(materialize(segments, "segments"), "split")


def export_speech(
    media: DataFrame,
    folder: ClipFolder,
    manifest_path: str,
    quarantine: Quarantine,
    detector: VoiceDetector = LoudnessDetector(),
    rule: SplitRule = SplitRule(),
    codec: Codec = WavCodec(),
    convert: bool = False,
) -> DataFrame:
    """Export all detected speech without transcripts, for pre-training, and list the files in a manifest.

    The manifest has each file's length, the number of segments with identical audio and the location of the first.
    Audio is written by the task that detects it and is never shuffled.
    """
    written_segments = quarantine.set_aside(
        write_speech(media, folder, detector, rule, codec, convert), "split"
    )
    clip_sources = written_segments.groupBy("clip_id").agg(
        F.count("*").alias("n_segments"),
        F.min(F.struct("path", "start_ms")).alias("first"),
    )
    clips_with_lengths = folder.with_lengths(materialize(clip_sources, "origins"))
    manifest = clips_with_lengths.select(
        "clip_id", "n_samples", "n_segments", "first.*"
    )
    write_manifest(manifest, manifest_path)
    return read_manifest(media.sparkSession, manifest_path, manifest.schema)


def export_clip_audio(
    clips: DataFrame,
    catalog: DataFrame,
    media: DataFrame,
    folder: ClipFolder,
    quarantine: Quarantine,
    codec: Codec = WavCodec(),
    convert: bool = False,
) -> DataFrame:
    """Extract and write the audio for each distinct span of the stored clips from the available recordings."""
    spans = clips.select("audio_source_id", "start_time", "end_time").distinct()
    spans_with_paths = join_recordings(
        spans, catalog.select("audio_id", F.col("source_file_path").alias("path"))
    )
    return quarantine.set_aside(
        write_spans(spans_with_paths, media, folder, codec, convert), "cut"
    ).drop("path")
