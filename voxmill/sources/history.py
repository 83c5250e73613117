"""Per-recording history of a stream, bucketed and compacted so that lookups stay cheap as it grows."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.operators.rows import range_partition_and_sort
from voxmill.sources.tables import Table, conform_to_schema, create_empty_df
from voxmill.storage import Storage, escape_glob


@dataclass(frozen=True)
class RecordingHistory(Table):
    """Append-only table, written in batches and hash-bucketed by ``audio_id``, with size-tiered compaction.

    Each folder holds a *run* of batches. Whenever ``fan_in`` runs have the same batch count, they are merged into one.
    The number of live runs and the write amplification therefore grow logarithmically with the number of batches,
    and the live runs can be derived from it without listing files. Do not change ``n_buckets`` or ``fan_in`` once in use.
    """

    n_buckets: int = 32
    fan_in: int = 8

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("audio_id"), F.lit(self.n_buckets)).alias("bucket")

    def _runs(self, n_batches: int) -> set[int]:
        """Return the ids of the runs covering the first ``n_batches``. A run's id is the batch count at its end."""
        run_ids, run_length = set(), 1
        while n_batches > 0:
            if n_batches % (run_length * self.fan_in):
                run_ids.add(n_batches)
                n_batches -= run_length
            else:
                run_length *= self.fan_in
        return run_ids

    def _merged_into(self, run_id: int) -> set[int]:
        return self._runs(run_id - 1) - self._runs(run_id)

    def _folder(self, run_id: int) -> str:
        return f"{self.location}/run-{run_id:010d}"

    def _read_runs(self, run_ids: set[int], bucket_glob: str = "*") -> DataFrame:
        pattern = f"{escape_glob(self.location)}/run-{{{','.join(f'{run_id:010d}' for run_id in run_ids)}}}/bucket={bucket_glob}"
        if not (run_ids and Storage(self.spark).last_match(pattern)):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(pattern)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. ``df`` is evaluated twice, so it should be cheap to compute.

        Runs compacted by this batch are retained until the next one, because this batch may still be replayed.
        """
        run_id = batch_id + 1
        for compacted_run_id in self._merged_into(batch_id):
            self._retire(self._folder(compacted_run_id), compacted_run_id)
        if not Storage(self.spark).exists(self._folder(run_id)):
            merged_df = conform_to_schema(df, self.schema).union(
                self._read_runs(self._merged_into(run_id))
            )
            bucketed_df = range_partition_and_sort(
                merged_df.select("*", self._bucket()), "bucket", *self.schema.names
            )
            self._publish(bucketed_df, self._folder(run_id), ["bucket"])

    def before(self, batch_id: int, recordings: DataFrame) -> DataFrame:
        """Return the rows written before ``batch_id`` for the given recordings.

        Only matching buckets are read. Buckets are sorted by id, so predicate pushdown skips most other recordings.
        """
        id_ranges = (
            recordings.groupBy(self._bucket())
            .agg(F.min("audio_id"), F.max("audio_id"))
            .collect()
        )
        history_df = self._read_runs(
            self._runs(batch_id),
            f"{{{','.join(str(bucket) for bucket, *_ in id_ranges)}}}",
        )
        is_in_range = reduce(
            or_,
            (F.col("audio_id").between(*bounds) for _, *bounds in id_ranges),
            F.lit(False),
        )
        return history_df.filter(is_in_range).join(recordings, "audio_id", "left_semi")

    def read(self) -> DataFrame:
        """Read all rows. If the stream is running, consume the result before it completes two more batches."""
        latest_run = Storage(self.spark).last_match(
            f"{escape_glob(self.location)}/run-*"
        )
        return self._read_runs(
            self._runs(int(latest_run.removeprefix("run-")) if latest_run else 0)
        )
