"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from voxmill.storage import Storage, escape_glob, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's temporary folder on shared storage, which is deleted when the application exits."""
    shared_folder = _get_shared_folder(spark)
    folders = _application_folders.setdefault(spark.sparkContext, {})
    if shared_folder not in folders:
        folders[shared_folder] = Storage(spark).make_temporary_folder(
            shared_folder, "voxmill"
        )
    return folders[shared_folder]


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or get_application_folder(spark)


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique location on shared storage, valid until the application or enclosing ``scratch_scope`` ends."""
    return f"{_get_current_folder(spark)}/{unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running jobs."""
    with Storage(spark).working_folder(_get_current_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Use this when the DataFrame has multiple consumers, is non-deterministic, or comes from tasks with side effects.

    Also use it for an aggregate that is joined on its grouping key to skewed data. Spark splits skewed
    partitions only if both sides of a join come directly from a shuffle. The table also has a known
    size, so Spark can broadcast a small one without shuffling the other side.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark, label)
    rows.write.parquet(location, compression=compression)
    return spark.read.schema(rows.schema).parquet(escape_glob(location))


def materialize_sequentially(
    spark: SparkSession, part_builders: Iterable[Callable[[], DataFrame]], label: str
) -> DataFrame:
    """Materialize one or more parts in sequence, each in its own ``scratch_scope``, and return their union."""
    location = new_scratch_location(spark, label)
    for index, build_part in enumerate(part_builders):
        with scratch_scope(spark):
            part_df = build_part()
            part_df.write.parquet(f"{location}/{index}")
    return spark.read.schema(part_df.schema).parquet(
        escape_glob(location), recursiveFileLookup=True
    )
