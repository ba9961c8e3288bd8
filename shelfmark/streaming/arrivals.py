"""Streaming file sources. Files must be added to the source folder atomically."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfmark.operators.staging import get_checkpoint_dir
from shelfmark.sources.filesystem import Location, join_path
from shelfmark.sources.schemas import WORKS_SCHEMA
from shelfmark.sources.snapshot import (
    DATA_FILE_OPTIONS,
    is_not_blank,
    copy_hidden_files,
    with_file_metadata,
)


def read_line_stream(
    spark: SparkSession,
    folder: str,
    batch_files: int | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Stream records from the gzipped files under ``folder`` as relative ``path`` and ``line``.

    Hidden files that Spark skips are read from ``copies``, which must not change across restarts.
    Only existing hidden files are copied; use ``watch_mirror`` to also copy later arrivals.
    """
    if copies is None:
        path_hash = hashlib.sha256(str(Location(spark, folder)).encode()).hexdigest()
        copies = join_path(get_checkpoint_dir(spark), f"revealed-{path_hash}")
    Location(spark, copies).make_folder()
    copy_hidden_files(spark, folder, copies)
    reader = _stream_reader(spark, batch_files).options(**DATA_FILE_OPTIONS)
    hidden_lines_df = with_file_metadata(reader.text(copies), copies, holds_copies=True)
    lines_df = with_file_metadata(reader.text(folder), folder).union(hidden_lines_df)
    return lines_df.select("path", "line").filter(is_not_blank())


@contextmanager
def watch_mirror(
    spark: SparkSession,
    folder: str,
    copies: str,
    batch_files: int | None = None,
    pause: float = 60,
) -> Iterator[DataFrame]:
    """Yield a ``read_line_stream`` stream while polling for hidden files every ``pause`` seconds."""
    lines_df = read_line_stream(spark, folder, batch_files, copies)
    stop_event = threading.Event()

    def poll_hidden_files() -> None:
        while not stop_event.wait(pause):
            copy_hidden_files(spark, folder, copies)

    threading.Thread(target=poll_hidden_files, daemon=True).start()
    try:
        yield lines_df
    finally:
        stop_event.set()


def read_works_stream(
    spark: SparkSession,
    folder: str,
    batch_files: int | None = None,
    schema: StructType = WORKS_SCHEMA,
) -> DataFrame:
    """Stream work versions from Parquet files, such as the output of ``convert_arrivals``."""
    return _stream_reader(spark, batch_files).schema(schema).parquet(folder)


def _stream_reader(spark: SparkSession, batch_files: int | None) -> DataStreamReader:
    # Mirrors preserve upstream timestamps, and by default Spark skips late files over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", batch_files) if batch_files else reader
