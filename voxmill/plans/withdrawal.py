"""Remove channels from a corpus when they are no longer on the licence-checked list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.text import file_name
from voxmill.operators.clips import QualityBar, join_recordings
from voxmill.operators.downloads import parse_channel_lines, channel_folder
from voxmill.plans.publishing import republish
from voxmill.scratch import materialize
from voxmill.sources.corpus import Corpus
from voxmill.sources.media_tree import ARCHIVE_FILE_NAME, move_files, read_archives
from voxmill.sources.text_files import scan_lines
from voxmill.storage import escape_glob


def _ancestor_folders(corpus: Corpus, path: str) -> Column:
    """Return ``[a, a/b]`` for ``<downloads>/a/b/c.wav``, or an empty array for a path outside the downloads folder."""
    downloads_prefix = corpus.downloads_folder.removeprefix(corpus.mount) + "/"
    path_parts = F.split(F.substr(path, F.lit(len(downloads_prefix) + 1)), "/")
    parents = F.slice(path_parts, 1, F.size(path_parts) - 1)
    folders = F.transform(
        parents, lambda _, i: F.array_join(F.slice(path_parts, 1, i + 1), "/")
    )
    return F.when(F.col(path).startswith(downloads_prefix), folders).otherwise(
        F.array()
    )


def _find_unlisted_folders(archive_lines: DataFrame, channel_list: str) -> DataFrame:
    channels = parse_channel_lines(
        scan_lines(archive_lines.sparkSession, [escape_glob(channel_list)])
    )
    listed_folders = channels.select(channel_folder("channel_name").alias("folder"))
    return materialize(
        archive_lines.select("folder")
        .distinct()
        .join(listed_folders, "folder", "left_anti"),
        "unlisted",
    )


def _find_recordings_by_folder(
    corpus: Corpus, catalog: DataFrame, folders: DataFrame
) -> DataFrame:
    candidate_folders = F.array_append(
        _ancestor_folders(corpus, "source_file_path"), F.col("source_channel")
    )
    matches = catalog.select(
        "audio_id", F.explode(candidate_folders).alias("folder")
    ).join(folders, "folder", "left_semi")
    return materialize(
        matches.groupBy("audio_id").agg(F.min("folder").alias("folder")),
        "withdrawn-recordings",
    )


def _count_withdrawn_clip_refs(clips: DataFrame, recordings: DataFrame) -> DataFrame:
    """Count clips per withdrawn recording and ``clip_id``, flagging ids that no remaining recording references."""
    clip_refs = join_recordings(
        clips.select("audio_source_id", "clip_id"), recordings, "left"
    )
    is_withdrawn = F.isnotnull("folder")
    freed_ids = (
        clip_refs.groupBy("clip_id")
        .agg(F.bool_and(is_withdrawn).alias("is_freed"))
        .filter("is_freed")
    )
    ref_counts = (
        clip_refs.filter(is_withdrawn)
        .groupBy(F.col("audio_source_id").alias("audio_id"), "clip_id")
        .count()
    )
    return materialize(
        ref_counts.join(materialize(freed_ids, "freed-ids"), "clip_id", "left"),
        "withdrawn-clips",
    )


def withdraw_unlisted(
    corpus: Corpus,
    model_name: str,
    channel_list: str | None = None,
    archive_lines: DataFrame | None = None,
    bar: QualityBar = QualityBar(),
) -> DataFrame:
    """Withdraw every folder that has a download archive but is not in ``channel_list`` (default: the corpus's list).

    The folder's recordings, matched by path or channel, are removed from the catalog, and their clips for all models
    are removed from the clips table. Every previously published model is republished. The folder's downloads, and
    audio that no remaining clip references, move to the corpus's ``_set_aside`` folder. They are not deleted, because
    a single mistake in the list would otherwise destroy a channel. Names are matched exactly.

    Each step preserves the state that later steps depend on, and the archives are moved last, so rerunning resumes
    an interrupted job. Returns each withdrawn recording with its ``removed_clips`` and ``freed_ids`` counts.
    """
    corpus.create().clips.settle()
    files = corpus.list_downloads()
    catalog = corpus.catalog.read()
    clips = corpus.clips.read_by_file()
    channel_files = files.filter(F.size(_ancestor_folders(corpus, "path")) == 1)
    archive_entries = (
        read_archives(channel_files) if archive_lines is None else archive_lines
    )
    unlisted_folders = _find_unlisted_folders(
        archive_entries, channel_list or corpus.channel_list
    )
    recordings = _find_recordings_by_folder(corpus, catalog, unlisted_folders)
    ref_counts = _count_withdrawn_clip_refs(clips, recordings)
    withdrawn_dir = corpus.set_aside_folder("withdrawn")

    if not recordings.isEmpty():
        move_files(
            corpus.clip_folder().locate(
                ref_counts.filter("is_freed").select("clip_id").distinct()
            ),
            corpus.root,
            withdrawn_dir,
        )
        affected_clips = join_recordings(clips, recordings, "left_semi")
        corpus.clips.revise(
            affected_clips, lambda df: join_recordings(df, recordings, "left_anti")
        )
        corpus.catalog.replace(catalog.join(recordings, "audio_id", "left_anti"))
    republish(corpus, model_name, bar)

    file_folders = files.select(
        "location", F.explode(_ancestor_folders(corpus, "path")).alias("folder")
    )
    downloads = materialize(
        file_folders.join(unlisted_folders, "folder", "left_semi")
        .select("location")
        .distinct(),
        "downloads",
    )
    is_archive = file_name("location") == ARCHIVE_FILE_NAME
    for condition in (~is_archive, is_archive):
        move_files(downloads.filter(condition), corpus.root, withdrawn_dir)

    counts = ref_counts.groupBy("audio_id").agg(
        F.sum("count").alias("removed_clips"), F.count("is_freed").alias("freed_ids")
    )
    return recordings.join(counts, "audio_id", "left").fillna(
        0, ["removed_clips", "freed_ids"]
    )
