"""Start checkpointed streaming queries that can be stopped and resumed at any time."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmark.session import temporary_setting
from shelfmark.sources.filesystem import join_path

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that polls for new files every ``trigger_interval`` (e.g. "5 minutes").

    Without an interval, the query processes all available data and stops.

    The checkpoint is stored under ``output_path`` so that it always stays with the data. These
    streams have no watermark, so their state is unbounded and is kept in RocksDB, off the heap.
    """
    writer = writer.option("checkpointLocation", join_path(output_path, "_checkpoint"))
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with (
        temporary_setting(
            spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        temporary_setting(
            spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return writer.start()
