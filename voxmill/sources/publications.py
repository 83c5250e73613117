"""Log of the manifests published to a folder, so that all of them can be regenerated when stored rows change."""

import hashlib
import json
import posixpath
from dataclasses import asdict

from pyspark.sql import SparkSession

from voxmill.operators.clips import QualityBar
from voxmill.storage import UNFINISHED_FOLDER, Storage, escape_glob, unique_name


class PublicationLog:
    """One folder of JSON log entries per model and language. The latest entry holds the current quality criteria."""

    def __init__(self, spark: SparkSession, dataset_folder: str):
        self._storage = Storage(spark)
        self._location = f"{dataset_folder}/_publications"

    def note(self, model_name: str, criteria: QualityBar) -> None:
        content = json.dumps(
            {"model_name": model_name, "bar": asdict(criteria)}
        ).encode()
        folder = f"{self._location}/{hashlib.md5(json.dumps([model_name, criteria.language]).encode()).hexdigest()}"
        existing_locations = self._storage.matches(f"{escape_glob(folder)}/*.json")
        if (
            not existing_locations
            or self._storage.read_bytes(existing_locations[-1]) != content
        ):
            staging_location = (
                f"{self._location}/{UNFINISHED_FOLDER}/{unique_name('note')}"
            )
            self._storage.write_bytes(staging_location, content)
            self._storage.rename(
                staging_location, f"{folder}/{len(existing_locations):06d}.json"
            )

    def read(self) -> list[tuple[str, QualityBar]]:
        locations = self._storage.matches(f"{escape_glob(self._location)}/*/*.json")
        latest_by_folder = {
            posixpath.dirname(location): location for location in locations
        }
        entries = (
            json.loads(self._storage.read_bytes(location))
            for location in latest_by_folder.values()
        )
        return [(entry["model_name"], QualityBar(**entry["bar"])) for entry in entries]
