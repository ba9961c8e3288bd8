"""Readers for the raw snapshot: one folder per entity, with gzipped JSON Lines files at any depth.

A record is a non-blank line in a ``*.gz`` file. Spark skips files and folders whose names start
with ``.`` or ``_``, so these hidden data files are read from renamed copies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.errors import EmptySourceError
from shelfmark.operators.literals import literal_table
from shelfmark.operators.staging import scratch_path
from shelfmark.session import temporary_setting
from shelfmark.sources.filesystem import Location, escape_glob, join_path
from shelfmark.sources.tables import union_all

DATA_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.gz"}
NUMBERED_LINE_SCHEMA = "folder string, file_name string, line_no bigint, line string"
# Files up to this size are never worth splitting into chunks.
SMALL_FILE_BYTES = 16 << 20

_LINES_PER_CHUNK = 10_000
_HIDDEN_PATH_PATTERN = re.compile(
    r"(^|/)(\.|_[^/=]*$|_(?!metadata|common_metadata)[^/=]*/)"
)
# Prepended to each path component when copying a hidden file.
_VISIBLE_COPY_PREFIX = "shown-"


@contextmanager
def gzip_partition_sizing(spark: SparkSession) -> Iterator[None]:
    """Temporarily size input partitions for gzip files, which are much larger once decompressed.

    With Spark's defaults, the largest of many small files all end up in the first task.
    """
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "32m"),
        temporary_setting(spark, "spark.sql.files.openCostInBytes", "128k"),
    ):
        yield


def list_entity_folders(spark: SparkSession, source_root: str) -> list[str]:
    """List the folder names in a snapshot. Raise ``EmptySourceError`` if there are none."""
    root = Location(spark, source_root)
    if not root.exists():
        raise EmptySourceError(f"The snapshot {source_root} does not exist")
    folders = root.folder_names()
    if not folders:
        raise EmptySourceError(f"The snapshot {source_root} holds no entity folder")
    return folders


def is_not_blank() -> Column:
    return F.btrim("line", F.lit(" \t")) != ""


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Filter numbered lines (see ``read_numbered_lines``) to non-blank lines from ``.gz`` files."""
    return lines_df.filter(F.col("file_name").endswith(".gz") & is_not_blank())


def read_lines(
    spark: SparkSession, source: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read an entity's raw records into a single ``line`` column."""
    lines_df = _read_in_chunks(spark, source, small_bytes, lambda df: df.select("line"))
    return lines_df.filter(is_not_blank())


def read_numbered_lines(
    spark: SparkSession, source: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read every line of an entity's data files as ``folder, file_name, line_no, line``."""

    def add_line_numbers(text_df: DataFrame) -> DataFrame:
        return text_df.mapInArrow(
            _number_lines, "path string, line string, line_no bigint"
        )

    lines_df = _read_in_chunks(spark, source, small_bytes, add_line_numbers)
    return lines_df.select(*_split_path("path"), "line_no", "line")


def list_hidden_data_files(spark: SparkSession, source: str) -> list[str]:
    """List the relative paths of data files that Spark's readers skip as hidden."""
    root = Location(spark, source)
    paths = root.files_below() if root.exists() else []
    return [
        path
        for path in paths
        if path.endswith(".gz") and _HIDDEN_PATH_PATTERN.search(path)
    ]


def copy_hidden_files(spark: SparkSession, source: str, copies_dir: str) -> bool:
    """Copy hidden data files not yet in ``copies_dir``. Return whether any hidden files exist."""
    hidden_paths = list_hidden_data_files(spark, source)
    for path in hidden_paths:
        target = Location(
            spark,
            join_path(
                copies_dir, *(_VISIBLE_COPY_PREFIX + name for name in path.split("/"))
            ),
        )
        if not target.exists():
            (Location(spark, source) / path).copy_to(target)
    return bool(hidden_paths)


def with_file_metadata(
    text_df: DataFrame, folder: str, holds_copies: bool = False
) -> DataFrame:
    """Return the relative ``path``, ``line`` and ``file_bytes`` for text read from ``folder``."""
    # The path is URL-encoded but its plus signs are literal, so escape them before decoding.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    path = _relative_path(text_df.sparkSession, folder, path)
    if holds_copies:
        path = F.regexp_replace(path, f"(^|/){_VISIBLE_COPY_PREFIX}", "$1")
    return text_df.select(path, "value", "_metadata.file_size").toDF(
        "path", "line", "file_bytes"
    )


def read_snapshot_lines(spark: SparkSession, source_root: str) -> DataFrame:
    """Union ``read_numbered_lines`` across snapshot folders, with the folder name as ``entity``."""
    return union_all(
        read_numbered_lines(spark, join_path(source_root, name)).select(
            F.lit(name).alias("entity"), "*"
        )
        for name in list_entity_folders(spark, source_root)
    )


def list_data_files(spark: SparkSession, source_root: str) -> DataFrame:
    """List a snapshot's data files as ``entity, folder, file_name, bytes`` without opening them."""
    root = Location(spark, source_root)
    hidden_files = [
        (path, (root / path).usage().size)
        for path in list_hidden_data_files(spark, source_root)
    ]
    return (
        spark.read.format("binaryFile")
        .options(**DATA_FILE_OPTIONS)
        .load(escape_glob(source_root))
        .select(
            _relative_path(spark, source_root, F.col("path")).alias("path"), "length"
        )
        .union(literal_table(spark, hidden_files, "path string, length bigint"))
        .select(F.split("path", "/", 2).alias("parts"), F.col("length").alias("bytes"))
        .filter(F.array_size("parts") == 2)
        .select(
            F.get("parts", 0).alias("entity"), *_split_path(F.get("parts", 1)), "bytes"
        )
    )


def _read_in_chunks(
    spark: SparkSession,
    source: str,
    small_bytes: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read files as ``path, line``, apply ``transform`` and split oversized files into chunks.

    Gzip is not splittable, so a single task must decompress each file. Files larger than twice the
    entity's bytes per core are therefore staged as chunks in the shared scratch directory, so that
    the much more expensive schema inference and parsing can run in parallel.
    """
    reader = spark.read.options(**DATA_FILE_OPTIONS)
    copies_dir = scratch_path(spark, "revealed")
    text_df = with_file_metadata(reader.text(escape_glob(source)), source)
    if copy_hidden_files(spark, source, copies_dir):
        text_df = text_df.union(
            with_file_metadata(reader.text(copies_dir), copies_dir, holds_copies=True)
        )

    total_bytes = Location(spark, source).usage().size
    threshold_bytes = max(
        small_bytes, 2 * total_bytes // spark.sparkContext.defaultParallelism
    )
    is_oversized = F.col("file_bytes") > threshold_bytes
    if total_bytes <= threshold_bytes or text_df.filter(is_oversized).isEmpty():
        return transform(text_df.drop("file_bytes"))
    large_files_df, small_files_df = (
        transform(text_df.filter(condition).drop("file_bytes"))
        for condition in (is_oversized, ~is_oversized)
    )
    chunks_dir = scratch_path(spark, "pieces")
    large_files_df.write.option("maxRecordsPerFile", _LINES_PER_CHUNK).parquet(
        chunks_dir
    )
    return small_files_df.union(
        spark.read.schema(large_files_df.schema).parquet(chunks_dir)
    )


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_path, lines_read = None, 0
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        line_numbers = np.empty(batch.num_rows, np.int64)
        start = 0
        for path, end in zip(
            path_runs.values.to_pylist(), path_runs.run_ends.to_pylist(), strict=True
        ):
            offset = lines_read if path == current_path else 0
            current_path = path
            lines_read = offset + end - start
            line_numbers[start:end] = np.arange(offset, lines_read) + 1
            start = end
        yield batch.append_column("line_no", pa.array(line_numbers))


def _relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    return F.substr(path, F.lit(len(join_path(Location(spark, root), "")) + 1))


def _split_path(path: Column | str) -> list[Column]:
    return [
        F.regexp_extract(path, r"^(.*)/", 1).alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
    ]
