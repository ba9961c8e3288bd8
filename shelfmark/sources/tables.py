"""Helpers for reading stored tables by path."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table
from shelfmark.session import run_concurrently
from shelfmark.sources.filesystem import Location, join_path
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.releases import get_released_folders
from shelfmark.sources.versioned import VersionedTable


def resolve_table_path(spark: SparkSession, root: str, name: str) -> str:
    """Resolve a table under ``root``: try ``<name>.parquet``, its latest release, then ``<name>``."""
    parquet_path = join_path(root, f"{name}.parquet")
    if Location(spark, parquet_path).exists():
        return parquet_path
    return get_released_folders(spark, root).get(name, join_path(root, name))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, or the latest version of a versioned table."""
    table = VersionedTable(spark, path)
    return (
        table.read() if table.exists() else _cast_year_column(spark.read.parquet(path))
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_path(spark, resolve_table_path(spark, root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, listing their files concurrently."""
    return run_concurrently(spark, lambda name: read_table(spark, root, name), names)


def read_named_tables(
    spark: SparkSession, root: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, root, *names), strict=True))


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with schema merging, filling missing columns with nulls.

    By default, Spark takes the schema from one file and silently drops any other columns.
    """
    return _cast_year_column(spark.read.option("mergeSchema", "true").parquet(path))


def read_line_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read a snapshot from raw line tables as ``entity, folder, file_name, line_no, line``."""
    works_df, authors_df, lookups_df = read_tables(
        spark, root, "raw_works", "raw_authors", "raw_lookups"
    )
    return union_all(
        [
            lookups_df,
            works_df.withColumn("entity", F.lit("works")),
            authors_df.withColumn("entity", F.lit("authors")),
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def count_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Count rows per table in one job as ``table_name, rows``. Missing tables get a null count."""
    initial_counts = [(name, None if df is None else 0) for name, df in tables.items()]
    increment_dfs = [
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("rows"))
        for name, df in tables.items()
        if df is not None
    ]
    return (
        union_all(
            [
                literal_table(spark, initial_counts, "table_name string, rows bigint"),
                *increment_dfs,
            ]
        )
        .groupBy("table_name")
        .agg(F.sum("rows").alias("rows"))
    )


def _cast_year_column(df: DataFrame) -> DataFrame:
    """Cast the year partition column to int if it is all null, as Spark cannot infer its type."""
    is_void_type = (YEAR, "void") in df.dtypes
    return df.withColumn(YEAR, F.col(YEAR).cast("int")) if is_void_type else df
