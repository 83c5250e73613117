"""Catalog storage: versioned snapshots, plus incremental upserts on top of the latest snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.catalog import upsert_batches
from voxmill.sources.tables import AppendTable, SnapshotTable
from voxmill.storage import Storage, escape_glob


@dataclass(frozen=True)
class CatalogTable(SnapshotTable):
    """Merge-on-read table. A stream appends new recordings without reading or rewriting the snapshot."""

    def _arrivals(self, version: int) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.location}/_arrivals/{version}", schemas.CATALOG_ARRIVALS
        )

    def is_unused(self) -> bool:
        return not (
            self.base
            or self.version()
            or Storage(self.spark).exists(self._arrivals(0).location)
        )

    def read(self) -> DataFrame:
        version = self.version()
        snapshot = self._read_version(version)
        arrivals = self._arrivals(version)
        return (
            upsert_batches(snapshot, arrivals.read())
            if Storage(self.spark).exists(arrivals.location)
            else snapshot
        )

    def add_arrivals(self, recordings: DataFrame, compact_every: int) -> None:
        """Upsert recordings idempotently, compacting into a new snapshot every ``compact_every`` calls."""
        arrivals = self._arrivals(self.version())
        latest_batch = Storage(self.spark).last_match(
            f"{escape_glob(arrivals.location)}/batch=*"
        )
        batch_number = int(latest_batch.rpartition("=")[2]) + 1 if latest_batch else 1
        batch_df = recordings.withColumns(
            {"arrival": F.lit(batch_number), "date_added": F.current_timestamp()}
        )
        arrivals.append(batch_df, f"{batch_number:010d}")
        if batch_number >= compact_every:
            self.replace(self.read())
