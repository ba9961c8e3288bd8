"""Spark session creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

# Tuned for many small jobs on one machine, where compilation and allocation overhead dominates.
SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

_SETTINGS_LOCK = threading.Lock()
_SETTING_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    app_name: str = "shelfmark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, applying defaults only to keys the cluster and caller leave unset.

    The Spark UI is disabled unless enabled in ``settings``.
    """
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block.

    Overrides from multiple threads may overlap; the last one to exit restores the original value.
    """
    with _SETTINGS_LOCK:
        values = _SETTING_OVERRIDES.setdefault(
            (spark, key), [spark.conf.get(key, None)]
        )
        values.append(value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            del values[values.index(value, 1)]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _SETTING_OVERRIDES[spark, key]


def separate_union_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each input of a union runs in its own tasks.

    Otherwise Spark combines the matching partitions of co-partitioned inputs into a single task.
    """
    return temporary_setting(spark, "spark.sql.unionOutputPartitioning", "false")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs use idle executors."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap the job per item: each thread needs its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
