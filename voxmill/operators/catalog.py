"""Maintain the recording catalog: register downloads, assign ids and find recordings pending transcription."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.functions.text import (
    equals_ignoring_ascii_case,
    file_name,
    parent_dir_name,
)
from voxmill.operators.clips import filter_by_model, filter_by_models
from voxmill.operators.downloads import Site, parse_download_archive
from voxmill.operators.rows import with_row_number
from voxmill.scratch import materialize

# Download paths have the form <channel folder>/<id>__<title><extension>.
NAME_SEPARATOR = "__"

NATURAL_KEY = ["source_type", "source_id"]
_FILE_COLUMNS = ["source_channel", "source_name", "source_url", "source_file_path"]


def filter_downloads(files: DataFrame, site: Site = Site()) -> DataFrame:
    """Keep files with exactly the site's extension, which excludes partial downloads and notes."""
    return files.filter(F.col("path").endswith(site.extension))


def parse_media_paths(files: DataFrame, site: Site = Site()) -> DataFrame:
    """Parse the source columns from each download's path. They are null if the path is ``malformed``."""
    name_parts = F.split(file_name("path"), NAME_SEPARATOR)
    is_well_formed = F.size(name_parts) > 1
    source_columns = {
        "source_type": F.lit(site.source_type),
        "source_id": F.get(name_parts, 0),
        "source_channel": parent_dir_name("path"),
        "source_name": F.replace(F.get(name_parts, 1), F.lit(site.extension)),
        "source_url": site.video_url(F.get(name_parts, 0)),
    }
    return filter_downloads(files, site).select(
        "path",
        (~is_well_formed).alias("malformed"),
        *(
            F.when(is_well_formed, value).alias(name)
            for name, value in source_columns.items()
        ),
    )


def recordings_from_files(files: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one recording per video from the well-formed download paths, keeping the maximum path among duplicates."""
    valid_files = parse_media_paths(files, site).filter(~F.col("malformed"))
    deduplicated = valid_files.groupBy("source_id").agg(F.max("path").alias("path"))
    return (
        parse_media_paths(deduplicated, site)
        .withColumnRenamed("path", "source_file_path")
        .drop("malformed")
    )


def lookup_recording_ids(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the lowest ``audio_id`` stored for each row's (source_type, source_id), or 0 if there is none."""
    ids = catalog.groupBy(*NATURAL_KEY).agg(F.min("audio_id").alias("audio_id"))
    return keys.join(ids, NATURAL_KEY, "left").fillna({"audio_id": 0})


def assign_new_ids(
    recordings: DataFrame, catalog: DataFrame, order_by: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Return catalog rows with consecutive ids after the current maximum. ``order_by`` must be a unique sort key."""
    max_id = catalog.select(F.zeroifnull(F.max("audio_id"))).scalar()
    numbered = with_row_number(recordings, [], order_by, "number")
    return numbered.withColumn("audio_id", max_id + F.col("number")).select(
        *schemas.AUDIO_FILES.names
    )


def _apply_catalog_updates(catalog: DataFrame, matched: DataFrame) -> DataFrame:
    """Update the file columns of matched catalog rows and label every row with its ``action``."""
    updates = matched.filter(F.col("audio_id") != 0).select(
        "audio_id", F.struct(*_FILE_COLUMNS).alias("new")
    )
    is_updated = F.col("new").isNotNull()
    return (
        catalog.join(updates, "audio_id", "left")
        .withColumns(
            {
                name: F.when(is_updated, F.col("new")[name]).otherwise(F.col(name))
                for name in _FILE_COLUMNS
            }
        )
        .select(
            *schemas.AUDIO_FILES.names,
            F.when(is_updated, "updated").otherwise("kept").alias("action"),
        )
    )


def upsert_recordings(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert recordings, which must be unique by natural key, and label every catalog row with its ``action``.

    Existing recordings take the incoming channel, name, URL and path, and keep their id and date. New ones
    get consecutive ids after the current maximum, in key order. No rows are deleted.
    """
    matched = materialize(lookup_recording_ids(incoming, catalog), "matched")
    inserts = matched.filter(F.col("audio_id") == 0).withColumn(
        "date_added", F.current_timestamp()
    )
    return _apply_catalog_updates(catalog, matched).unionByName(
        assign_new_ids(inserts, catalog).withColumn("action", F.lit("inserted"))
    )


def upsert_batches(catalog: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert multiple batches at once, with the same result as applying them in ``arrival`` order."""
    merged = batches.groupBy(*NATURAL_KEY).agg(
        F.min("arrival").alias("arrival"),
        F.min_by("date_added", "arrival").alias("date_added"),
        F.max_by(F.struct(*_FILE_COLUMNS), "arrival").alias("latest"),
    )
    matched = materialize(
        lookup_recording_ids(merged.select("*", "latest.*").drop("latest"), catalog),
        "matched",
    )
    inserts = assign_new_ids(
        matched.filter(F.col("audio_id") == 0), catalog, ["arrival", *NATURAL_KEY]
    )
    return _apply_catalog_updates(catalog, matched).drop("action").unionByName(inserts)


def get_pending_recordings(
    catalog: DataFrame, clips: DataFrame, model_name: str
) -> DataFrame:
    """Return the catalog rows that have no clips from the given model."""
    transcribed = (
        filter_by_model(clips, model_name)
        .select(F.col("audio_source_id").alias("audio_id"))
        .distinct()
    )
    return catalog.join(transcribed, "audio_id", "left_anti")


def transcription_backlog(
    catalog: DataFrame, clips: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return the number of pending recordings and their earliest ``date_added`` per model and channel."""
    model_by_flag = {f"done_{i}": name for i, name in enumerate(model_names)}
    transcribed = (
        filter_by_models(clips, model_names)
        .groupBy(F.col("audio_source_id").alias("audio_id"))
        .agg(
            *(
                F.bool_or(equals_ignoring_ascii_case("model_name", name)).alias(flag)
                for flag, name in model_by_flag.items()
            )
        )
    )
    backlogs = []
    for flag, name in model_by_flag.items():
        is_pending = ~F.col(flag).eqNullSafe(True)
        backlogs.append(
            F.struct(
                F.lit(name).alias("model_name"),
                F.count_if(is_pending).alias("n_pending"),
                F.min(F.when(is_pending, F.col("date_added"))).alias("oldest_pending"),
            )
        )
    return (
        catalog.join(transcribed, "audio_id", "left")
        .groupBy("source_channel")
        .agg(F.count("*").alias("n_recordings"), F.array(*backlogs).alias("backlogs"))
        .select("source_channel", "n_recordings", F.inline("backlogs"))
        .select(
            "model_name",
            "source_channel",
            "n_recordings",
            "n_pending",
            "oldest_pending",
        )
    )


def reconcile_downloads(
    archive_lines: DataFrame, files: DataFrame, catalog: DataFrame, site: Site = Site()
) -> DataFrame:
    """Return each video id's download archive status, file count and catalog row count."""
    in_archive = parse_download_archive(archive_lines, site).select(
        F.col("video_id").alias("source_id"), F.lit(True).alias("in_archive")
    )
    on_disk = (
        parse_media_paths(files, site)
        .filter(~F.col("malformed"))
        .select("source_id", F.lit(True).alias("on_disk"))
    )
    in_catalog = catalog.filter(F.col("source_type") == site.source_type).select(
        "source_id", "audio_id"
    )
    return (
        in_archive.unionByName(on_disk, allowMissingColumns=True)
        .unionByName(in_catalog, allowMissingColumns=True)
        .groupBy("source_id")
        .agg(
            (F.count("in_archive") > 0).alias("archived"),
            F.count("on_disk").alias("n_files"),
            F.count("audio_id").alias("n_catalog_rows"),
            F.min("audio_id").alias("audio_id"),
        )
    )
