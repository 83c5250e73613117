"""Base class and helpers for streaming jobs, covering the checkpoint and output folder and query startup."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxmill.scratch import cached, scratch_scope
from voxmill.session import SKEW_SETTINGS, default_settings
from voxmill.tasks import Batches, map_batches, ship_package

_STREAM_SETTINGS = SKEW_SETTINGS | {
    # Duplicates can arrive arbitrarily late, so keys never expire and state has to be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming config. State partitions are fixed and never coalesced, so local mode uses one per core."""
    context = spark.sparkContext
    local_settings = {"spark.sql.shuffle.partitions": str(context.defaultParallelism)}
    return (
        _STREAM_SETTINGS | local_settings
        if context.master.startswith("local")
        else _STREAM_SETTINGS
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late duplicates arrive.

    Streaming deduplication shuffles every row, so duplicates within each Arrow batch are dropped first.
    This prevents a hot key from overloading the task that holds its state.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_position", pa.array(np.arange(len(batch)))
            )
            first_positions = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_position", "min")]
            )
            yield batch.take(first_positions["_position_min"].combine_chunks())

    return map_batches(stream_df, deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def with_new_key_markers(stream_df: DataFrame, key: str) -> DataFrame:
    """Return all rows plus one marker row per newly seen key, with only the key and ``is_new_key`` set.

    Keys come from a second scan of just the key column and are partially aggregated within each task. The state holds
    the timestamps of each key's first and latest micro-batch, which are equal only in the first.
    """
    grouped_by_key = stream_df.select(
        key, F.current_timestamp().alias("batch_time")
    ).groupBy(key)
    new_keys_df = grouped_by_key.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new_key")
    ).filter("is_new_key")
    return stream_df.withColumn("is_new_key", F.lit(False)).unionByName(
        new_keys_df, allowMissingColumns=True
    )


@contextmanager
def evaluated(batch: DataFrame) -> Iterator[None]:
    """Fully evaluate a micro-batch of a stateful query and cache it for the duration of the context.

    State only advances when the batch is evaluated, so this must happen even if its output is already written.
    """
    with cached(batch):
        batch.count()
        yield


class StreamingJob(ABC):
    """A streaming job that can be stopped at any time and restarted from the same ``folder``.

    Spark replays a micro-batch if it stopped before committing it, so ``store`` must be idempotent
    for a given batch id.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the job's streaming plan. Only projections and filters applied here are pushed down to the source."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch, batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is ``None``, process the available input and stop."""
        # Ship the package up front: if shipped from inside a micro-batch, it would reach only this stream's tasks.
        ship_package(self.spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        with _start_lock, default_settings(
            self.spark, _get_stream_settings(self.spark)
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the job's current output."""
        self.start(stream_df, interval=None).awaitTermination()
        return self.result()
