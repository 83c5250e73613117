"""Reconcile a corpus's clip folder with its clips table and regenerate missing audio."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.functions.aggregates import total
from voxmill.functions.text import file_name
from voxmill.kernels.wav import PcmReader
from voxmill.models.codecs import ANY_WAV_CODEC, Codec, WavCodec
from voxmill.operators.clips import join_recordings
from voxmill.operators.problems import filter_errors, drop_errors
from voxmill.scratch import materialize
from voxmill.sources.audio_files import ClipFolder
from voxmill.sources.corpus import Corpus
from voxmill.sources.media_tree import list_files, move_files
from voxmill.sources.spans import read_spans
from voxmill.tasks import Record


def _quarantine_bad_files(
    corpus: Corpus, folder: ClipFolder, ref_counts: DataFrame
) -> DataFrame:
    """Quarantine invalid and orphaned files. Return every file with its ``clip_id`` and ``problem``, if any."""
    listing = list_files(corpus.spark, folder.location).withColumn(
        "clip_id", file_name("location")
    )
    files = (
        listing.join(ref_counts, "clip_id", "left")
        .withColumn("is_used", F.isnotnull("n_clips"))
        .drop("path", "n_clips")
    )
    checked_files = materialize(folder.verify(files), "checked-files")
    corpus.quarantine.add_once(checked_files, "restore", source="location")
    move_files(
        filter_errors(checked_files), corpus.root, corpus.set_aside_folder("clip-files")
    )
    return checked_files


def _regenerate_clip_audio(
    corpus: Corpus, folder: ClipFolder, clips: DataFrame, media: DataFrame, codec: Codec
) -> DataFrame:
    """Re-extract clips from their recordings and return the distinct ids whose audio still matches its ``clip_id``."""

    def restore_spans(reader: PcmReader, span_batch: list[Record]) -> Iterator[Record]:
        for span in span_batch:
            if (
                folder.store_span(reader, span, only_as=span["clip_id"])["clip_id"]
                == span["clip_id"]
            ):
                yield span

    paths = corpus.catalog.read().select(
        "audio_id", F.col("source_file_path").alias("path")
    )
    spans = (
        join_recordings(clips, paths)
        .select("path", "clip_id", "start_time", "end_time")
        .distinct()
    )
    results = read_spans(spans, media, restore_spans, "clip_id string", codec)
    corpus.quarantine.add_once(results.distinct(), "restore")
    return drop_errors(results).select("clip_id").distinct()


def restore_clip_files(
    corpus: Corpus,
    media: DataFrame | None = None,
    codec: Codec = WavCodec(),
    clip_codec: Codec = ANY_WAV_CODEC,
) -> DataFrame:
    """Quarantine invalid and orphaned clip files, then restore as many missing files as possible.

    A file is valid if the hash of its samples matches its name. Valid, referenced files are left untouched. Invalid
    and orphaned files move to the corpus's ``_set_aside`` folder, with the reason recorded in the quarantine. Missing
    audio is then re-extracted from ``media``, which defaults to the downloads. No corpus table is modified, and a
    second run changes no files.

    Returns one row per ``clip_id`` found in the table or the folder, with its ``n_clips``, its file's current
    ``n_samples``, and a ``status`` of ``stray`` (orphaned), ``sound`` (valid), ``restored`` or ``lost``. A referenced
    file whose extension does not match ``clip_codec`` is left unchanged, with the status ``other_format``.
    """
    folder = corpus.create().clip_folder(clip_codec)
    clips = corpus.clips.read().dropna(subset="clip_id")
    ref_counts = materialize(
        clips.groupBy("clip_id").agg(F.count("*").alias("n_clips")), "clip-uses"
    )
    checked_files = _quarantine_bad_files(corpus, folder, ref_counts)
    missing_clips = clips.join(drop_errors(checked_files), "clip_id", "left_anti")
    restored_ids = _regenerate_clip_audio(
        corpus,
        folder,
        missing_clips,
        corpus.list_downloads() if media is None else media,
        codec,
    )
    restored = folder.with_lengths(
        materialize(restored_ids, "restored-ids")
    ).withColumnRenamed("n_samples", "n_restored")

    combined = ref_counts.unionByName(
        checked_files, allowMissingColumns=True
    ).unionByName(restored, allowMissingColumns=True)
    n_clips = total("n_clips")
    n_valid = F.max("n_samples")
    n_restored = F.max("n_restored")
    status = (
        F.when(n_clips == 0, "stray")
        .when(n_valid.isNotNull(), "sound")
        .when(n_restored.isNotNull(), "restored")
    )
    status = status.when(
        F.bool_or(F.col("is_used") & F.isnull("problem")), "other_format"
    )
    report_columns = status.otherwise("lost").alias("status"), F.coalesce(
        n_valid, n_restored
    ).alias("n_samples")
    report = combined.groupBy("clip_id").agg(n_clips.alias("n_clips"), *report_columns)
    return materialize(report, "clip-files")
