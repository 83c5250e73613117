"""Spark session configuration for audio workloads, and concurrent job execution."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

# A single live stream or jingle can account for a large share of all clips. Spark splits skewed join partitions
# by default; this setting makes it do so even when that requires an extra shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# A Python worker holds two input batches in memory, and audio data fills each to Spark's default limit of 64 MB.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

RECOMMENDED_SETTINGS = SKEW_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Audio rows are large, so use smaller batches for Parquet reads and Arrow transfers to Python.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    **BATCH_SETTINGS,
    # Capturing the call site of every column expression costs more than query planning for most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "voxmill", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` extend and override the recommended settings."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list((RECOMMENDED_SETTINGS | (settings or {})).items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
