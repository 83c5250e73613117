"""Storage layout of a corpus.

::

    channels.txt             manually maintained list of channels to collect
    downloads/<channel>/     recordings named <id>__<title>, and the channel's download archive
    settings.json            nesting depth of the clip folders
    dataset/clips/ab/cd/     one audio file per distinct clip, sharded by id prefix
    dataset/*.tsv            the manifests of each model
    dataset/_publications/   log of published models and their quality criteria
    tables/                  the catalog, clips, wordless files, quarantine, download plan and reports
    models/language/         the language detection model
    _set_aside/              withdrawn downloads and audio, and orphaned or corrupt clip files
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from voxmill import schemas
from voxmill.models.codecs import ANY_WAV_CODEC, Codec
from voxmill.operators.clips import to_clip_records
from voxmill.sources.audio_files import ClipFolder
from voxmill.sources.catalog_table import CatalogTable
from voxmill.sources.media_tree import list_files
from voxmill.sources.publications import PublicationLog
from voxmill.sources.quarantine import Quarantine
from voxmill.sources.tables import AppendTable, SnapshotTable
from voxmill.storage import (
    FAN_OUT_LEVELS,
    UNFINISHED_FOLDER,
    Storage,
    parse_location,
    unique_name,
)

logger = logging.getLogger(__name__)

_IMPORTED_BATCH = "imported"


class Appended(NamedTuple):
    """The rows written by an append, and their count."""

    rows: DataFrame
    n_rows: int


def model_file_stem(model_name: str) -> str:
    return model_name.replace("/", "_")


class Corpus:
    """A corpus stored at ``root``. Tables that do not exist yet are read as empty.

    The catalog stores file paths relative to ``mount``, so that they stay valid when the storage is
    mounted elsewhere. ``mount`` defaults to the scheme and authority of ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, mount: str | None = None):
        storage = Storage(spark)
        self.spark = spark
        self.root = storage.qualify(root)
        self.mount = (
            parse_location(self.root)[0] if mount is None else storage.qualify(mount)
        )
        self.channel_list = f"{self.root}/channels.txt"
        self.downloads_folder = f"{self.root}/downloads"
        self.dataset_folder = f"{self.root}/dataset"
        self._clip_location = f"{self.dataset_folder}/clips"
        tables_folder = f"{self.root}/tables"
        self.catalog = CatalogTable(
            spark, f"{tables_folder}/audio_files", schemas.AUDIO_FILES
        )
        self.clips = AppendTable(
            spark, f"{tables_folder}/clips", schemas.CLIPS, partition_by=["model_name"]
        )
        self.wordless_files = AppendTable(
            spark, f"{tables_folder}/wordless_files", schemas.WORDLESS_FILES
        )
        self.download_plan = SnapshotTable(
            spark, f"{tables_folder}/download_plan", schemas.DOWNLOAD_PLAN
        )
        self.quarantine = Quarantine(spark, f"{tables_folder}/quarantine")
        self.language_model = SnapshotTable(
            spark, f"{self.root}/models/language", schemas.LANGUAGE_FEATURES
        )
        self.publications = PublicationLog(spark, self.dataset_folder)
        self._adoption_note = f"{tables_folder}/adopted_from.txt"
        if storage.exists(self._adoption_note):
            self._build_on(storage.read_bytes(self._adoption_note).decode())

    def _build_on(self, folder: str) -> None:
        self.catalog = replace(self.catalog, base=f"{folder}/audio_files.parquet")
        self.clips = replace(self.clips, base=f"{folder}/clips.parquet")

    def hours_report(self, model_name: str) -> SnapshotTable:
        location = f"{self.root}/tables/hours_report/{model_file_stem(model_name)}"
        return SnapshotTable(self.spark, location, schemas.HOURS_REPORT)

    def clip_folder(self, codec: Codec = ANY_WAV_CODEC) -> ClipFolder:
        """Return the clip store. Its layout is persisted on first use, so that clip paths never change."""
        storage = Storage(self.spark)
        settings_location = f"{self.root}/settings.json"
        if not storage.exists(settings_location):
            # Clips written before this setting was introduced use a flat layout.
            levels = 0 if storage.exists(self._clip_location) else FAN_OUT_LEVELS
            staging_location = (
                f"{self.root}/{UNFINISHED_FOLDER}/{unique_name('settings')}"
            )
            storage.write_bytes(
                staging_location, json.dumps({"clip_folder_levels": levels}).encode()
            )
            storage.rename(staging_location, settings_location)
        return ClipFolder(
            self._clip_location,
            codec,
            json.loads(storage.read_bytes(settings_location))["clip_folder_levels"],
        )

    def set_aside_folder(self, reason: str) -> str:
        """Return a unique location for files removed from the corpus. They are retained until cleaned up manually."""
        return f"{self.root}/_set_aside/{unique_name(reason)}"

    def create(self) -> "Corpus":
        """Create any missing folders and tables."""
        storage = Storage(self.spark)
        for folder in (
            self.downloads_folder,
            self.clip_folder().location,
            self.catalog.location,
            self.clips.location,
        ):
            storage.make_folder(folder)
        return self

    def adopt_tables(self, folder: str) -> "Corpus":
        """Start from ``audio_files.parquet`` and ``clips.parquet`` in a folder, without copying or changing them."""
        if not self.catalog.is_unused():
            raise ValueError(f"{self.root} has a catalog already")
        storage = Storage(self.spark)
        folder = storage.qualify(folder)
        storage.write_bytes(self._adoption_note, folder.encode())
        self._build_on(folder)
        return self

    def import_tables(
        self, catalog: DataFrame | None = None, clips: DataFrame | None = None
    ) -> "Corpus":
        """Initialize the corpus with a copy of these tables. Rerunning only completes an interrupted import."""
        has_catalog = not self.catalog.is_unused()
        if has_catalog and not self.clips.has_batch(_IMPORTED_BATCH):
            raise ValueError(
                f"{self.root} has a catalog already, whose ids the imported rows would clash with"
            )
        if clips is not None:
            self.clips.append(clips, _IMPORTED_BATCH)
        if catalog is not None and not has_catalog:
            self.catalog.replace(catalog)
        return self

    def list_downloads(self) -> DataFrame:
        """Recursively list the files in the downloads folder as a media DataFrame."""
        return list_files(self.spark, self.downloads_folder, self.mount)

    def append_clips(self, transcriptions: DataFrame, model_name: str) -> Appended:
        """Atomically append a model's new transcriptions, dropping blank ones."""
        appended_df = self.clips.append(to_clip_records(transcriptions, model_name))
        result = Appended(appended_df, appended_df.count())
        logger.info("Appended %d clips of %s", result.n_rows, model_name)
        return result

    def query(
        self, sql: str, parameters: Mapping[str, Any] | list | None = None
    ) -> DataFrame:
        """Run a SQL query against ``audio_files`` and ``clips`` without affecting the session's existing views.

        Parameters are bound to ``:name`` or ``?`` markers as values, never interpolated into the SQL text.
        """
        escaped_sql = (
            sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        ctes = "WITH audio_files AS (SELECT * FROM {catalog}), clips AS (SELECT * FROM {clips})"
        return self.spark.sql(
            f"{ctes} SELECT * FROM (\n{escaped_sql}\n)",
            parameters,
            catalog=self.catalog.read(),
            clips=self.clips.read(),
        )
