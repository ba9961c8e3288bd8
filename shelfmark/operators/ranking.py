"""Ranking within groups without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage_with_count

# Largest rank limit that Spark applies within each task before the shuffle.
_MAX_TOP_ROWS = 1_000


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based row number in ``place``.

    Each task shuffles at most ``count`` rows per group, regardless of group size.
    """
    if count > _MAX_TOP_ROWS:
        raise ValueError(f"At most {_MAX_TOP_ROWS} rows per group can be kept this way")
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def with_rank_stats(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add per-group rank statistics for a non-null count column. Null keys also form a group.

    The ``standing`` struct holds the number of rows ``below`` and ``above`` each row, and the
    group's ``size`` and ``mean``. The window runs over each group's distinct values rather than
    its rows; counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    rows, count = stage_with_count(rows)
    join_key = F.struct(*group_cols, value_col)
    window = Window.partitionBy(*group_cols)
    size = F.sum("count").over(window)
    cumulative_count = F.sum("count").over(window.orderBy(value_col))
    rank_stats = F.struct(
        (cumulative_count - F.col("count")).alias("below"),
        (size - cumulative_count).alias("above"),
        size.alias("size"),
        (
            F.sum(F.col("count") * F.col(value_col).cast("double")).over(window) / size
        ).alias("mean"),
    )
    histogram = rows.groupBy(*group_cols, value_col).count()
    stats_by_key = histogram.select(
        join_key.alias("_key"), rank_stats.alias("standing")
    )
    keyed = rows.withColumn("_key", join_key)
    return salted_join(keyed, stats_by_key, "_key", at_most=count).drop("_key")
