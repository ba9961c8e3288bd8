"""Assign consecutive row numbers without moving all rows to a single partition."""

import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage_with_count

_TASK_AND_FILE = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def with_row_numbers(parquet_df: DataFrame, output_column: str) -> DataFrame:
    """Add 1-based row numbers to the output of a single Parquet write, in write order.

    A row's number is its position in its file plus the row count of all earlier files. Only one
    count per file is collected to the driver, which is no larger than Spark's own file listing.
    """
    indexed = parquet_df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    row_counts = dict(indexed.groupBy("_file").count().collect())
    files = sorted(
        row_counts,
        key=lambda file: tuple(map(int, _TASK_AND_FILE.match(file).groups())),
    )
    file_offsets = zip(
        files, accumulate((row_counts[file] for file in files), initial=1), strict=False
    )
    return (
        indexed.join(
            literal_table(
                parquet_df.sparkSession, file_offsets, "_file string, _first bigint"
            ),
            "_file",
        )
        .withColumn(output_column, F.col("_first") + F.col("_index"))
        .drop("_file", "_first", "_index")
    )


def with_group_row_numbers(
    df: DataFrame, group_key: str, *order_by: Column | str
) -> DataFrame:
    """Add ``place``, the 1-based row number within each non-null ``group_key``, and ``group_size``.

    Unlike a window function, this distributes the sort of a large group across many tasks.
    """
    ordered, count = stage_with_count(df.orderBy(group_key, *order_by))
    numbered = with_row_numbers(ordered, "place")
    group_stats = numbered.groupBy(group_key).agg(
        (F.min("place") - 1).alias("_earlier"), F.count("*").alias("group_size")
    )
    joined = salted_join(numbered, group_stats, group_key, at_most=count)
    return joined.withColumn("place", F.col("place") - F.col("_earlier")).drop(
        "_earlier"
    )
