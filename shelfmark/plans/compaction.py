"""Compaction of small files, such as streaming output, in a table partitioned by year."""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table
from shelfmark.session import separate_union_tasks
from shelfmark.sources.filesystem import Location, DiskUsage, require_disjoint_paths
from shelfmark.sources.parquet import NULL_PARTITION, YEAR, read_back, write_parquet
from shelfmark.sources.schemas import WORKS_SCHEMA
from shelfmark.sources.tables import read_with_merged_schema, union_all

MAX_FILE_BYTES = 256 << 20
# A year partition above this fraction of the maximum file size justifies its own scan and task.
_SMALL_YEAR_SHARE = 1 / 64


def compact_years(
    spark: SparkSession, source: str, output: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Copy works to ``output`` in as few files per year as ``max_file_bytes`` allows.

    The source is not modified, so an interrupted compaction loses no data; point the table at the
    output once this returns. Each output file is written by its own task, without a shuffle. Only
    very small year partitions are shuffled, so that they can share tasks.

    Returns ``rows``, ``distinct_ids``, ``files_before`` and ``files_after`` for each year.
    """
    require_disjoint_paths(spark, source, output)
    usage_before = _get_disk_usage_by_year(spark, source)
    works = (
        read_with_merged_schema(spark, source)
        if usage_before
        else spark.createDataFrame([], WORKS_SCHEMA)
    )

    threshold_bytes = max_file_bytes * _SMALL_YEAR_SHARE
    small_year_sizes = {
        year: usage.size
        for year, usage in usage_before.items()
        if usage.size <= threshold_bytes
    }
    large_year_dfs = []
    for year, usage in sorted(usage_before.items(), key=lambda entry: -entry[1].size):
        if year not in small_year_sizes:
            file_counts = min(usage.files, math.ceil(usage.size / max_file_bytes))
            large_year_dfs.append(
                works.filter(F.col(YEAR).eqNullSafe(year)).coalesce(file_counts)
            )
    with separate_union_tasks(spark):
        write_parquet(
            union_all(
                [
                    *large_year_dfs,
                    _repartition_by_year_size(works, small_year_sizes, threshold_bytes),
                ]
            ),
            output,
            YEAR,
        )

    usage_after = _get_disk_usage_by_year(spark, output)
    file_counts = literal_table(
        spark,
        [
            (year, usage_before[year].files, usage.files)
            for year, usage in usage_after.items()
        ],
        "year int, files_before bigint, files_after bigint",
    )
    return (
        read_back(works, output)
        .groupBy(YEAR)
        .agg(F.count("*").alias("rows"), F.count_distinct("id").alias("distinct_ids"))
        .join(file_counts, F.col(YEAR).eqNullSafe(F.col("year")))
        .drop("year")
    )


def _repartition_by_year_size(
    works: DataFrame, year_sizes: dict[int | None, int], bytes_per_task: float
) -> DataFrame:
    """Filter to ``year_sizes`` and assign whole years to tasks round-robin, largest first."""
    spark = works.sparkSession
    parallelism = min(len(year_sizes), spark.sparkContext.defaultParallelism)
    num_tasks = max(
        1, parallelism, math.ceil(sum(year_sizes.values()) / bytes_per_task)
    )
    task_assignments = zip(
        sorted(year_sizes, key=year_sizes.get, reverse=True), cycle(range(num_tasks))
    )
    year_filter = F.col(YEAR).isin([year for year in year_sizes if year is not None])
    return (
        works.filter(
            year_filter | F.col(YEAR).isNull() if None in year_sizes else year_filter
        )
        .join(
            F.broadcast(literal_table(spark, task_assignments, "_year int, _task int")),
            F.col(YEAR).eqNullSafe(F.col("_year")),
        )
        .repartitionById(num_tasks, "_task")
        .drop("_year", "_task")
    )


def _get_disk_usage_by_year(
    spark: SparkSession, path: str
) -> dict[int | None, DiskUsage]:
    table_dir = Location(spark, path)
    if not table_dir.exists():
        raise FileNotFoundError(path)
    usage = {}
    for folder in table_dir.folder_names():
        column, _, value = folder.partition("=")
        if column == YEAR:
            usage[None if value == NULL_PARTITION else int(value)] = (
                table_dir / folder
            ).usage()
    return usage
