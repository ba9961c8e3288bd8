"""Write Snappy-compressed Parquet with efficient file sizes."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from shelfmark.session import temporary_setting
from shelfmark.sources.filesystem import Location, join_path

YEAR = "publication_year"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet output is one to two thirds the size of the shuffle data, so a shuffle partition of this
# size produces a file of 128 to 256 MB.
_SHUFFLED_BYTES_PER_FILE = 384 << 20

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*\.(parquet|csv)|_SUCCESS|_WITHDRAWN|_temporary|spark-staging-.*)(\.crc)?"
)


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``rows`` without repartitioning, overwriting any previous output at ``path``."""
    require_safe_overwrite(rows, path, partition_by)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by, compression="snappy"
    )


def write_partitioned(rows: DataFrame, path: str, partition_by: str = YEAR) -> None:
    """Write Parquet partitioned by a column.

    Rebalancing writes one file for each small partition and splits large ones across several.
    """
    with target_large_files(rows):
        write_parquet(rows.hint("rebalance", partition_by), path, partition_by)


def target_large_files(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager in which rebalanced writes of ``rows`` target 128-256 MB files."""
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return temporary_setting(
        rows.sparkSession, config_key, str(_SHUFFLED_BYTES_PER_FILE)
    )


def sort_for_storage(works: DataFrame) -> DataFrame:
    """Sort works by year and citation count within each partition before writing.

    A year-partitioned write already sorts by year. Also sorting by citation count lets queries for
    highly cited works skip Parquet pages using min/max statistics.
    """
    return works.sortWithinPartitions(YEAR, "cited_by_count")


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema of ``rows``, so that even empty output keeps its columns."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def partition_folder(column: str, value: object) -> str:
    """Return the partition directory name for a number, null or string that needs no escaping."""
    return f"{column}={NULL_PARTITION if value is None else value}"


def require_safe_overwrite(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Raise if ``path`` contains anything other than previous, possibly partial, Spark output.

    Also raise if it contains input files of ``rows``, which Spark would delete before reading.
    """
    output_dir = Location(rows.sparkSession, path)
    if not output_dir.exists():
        return
    for name in output_dir.names():
        if not (
            _SPARK_OUTPUT_PATTERN.fullmatch(name)
            or name.startswith(f"{partition_by or YEAR}=")
        ):
            raise ValueError(
                f"The output {path} holds {name}, which no earlier run has written"
            )
    output_uri = urlsplit(join_path(output_dir, ""), allow_fragments=False)
    for input_uri in map(urlsplit, rows.inputFiles()):
        if input_uri[:2] == output_uri[:2] and join_path(
            unquote(input_uri.path), ""
        ).startswith(output_uri.path):
            raise ValueError(f"The output {path} holds files that it is made from")
