"""Global lag and lead with one shuffle and no single-partition window.

A pass over just the keys splits the sort order into ranges of roughly equal size. The few rows
near a boundary are replicated to the adjacent partition, so a per-partition window gives the same
result as a global one. Only three keys per boundary are collected to the driver.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmark.session import get_shuffle_partitions

# The bits of monotonically_increasing_id that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_neighbours(
    df: DataFrame, key: str, value: Column, radius: int = 1
) -> DataFrame:
    """Add the ``value`` of the ``radius`` rows ``before`` and ``after`` each row, nearest first.

    Both columns are arrays, padded with nulls at the ends of the table. Rows are ordered by
    ``key``, which must not be null; ties are ordered arbitrarily.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    boundaries = _range_boundaries(
        df.select(F.col(key).alias("key")), n_partitions, radius
    )
    row_key = F.col(key)

    def count_boundaries(predicate: Callable[[Column], Column]) -> Column:
        """Count the leading boundaries that satisfy ``predicate``, using binary search."""
        steps = F.lit([1 << bit for bit in reversed(range(n_partitions.bit_length()))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                predicate(F.get(boundaries, acc + step - 1)), acc + step
            ).otherwise(acc),
        )

    target_partitions = F.sequence(
        count_boundaries(lambda bound: row_key > bound["last"]),
        count_boundaries(lambda bound: row_key >= bound["first"]),
    )
    window = Window.partitionBy("_stretch").orderBy(key)
    offsets = range(1, radius + 1)
    return (
        df.withColumn("_stretch", F.explode(target_partitions))
        .repartitionById(n_partitions, "_stretch")
        .withColumns(
            {
                "before": F.array(
                    *[F.lag(value, offset).over(window) for offset in offsets]
                ),
                "after": F.array(
                    *[F.lead(value, offset).over(window) for offset in offsets]
                ),
            }
        )
        .filter(
            F.col("_stretch")
            == count_boundaries(lambda bound: row_key >= bound["middle"])
        )
        .drop("_stretch")
    )


def _range_boundaries(keys: DataFrame, n_partitions: int, radius: int) -> Column:
    """Return the sorted range partition boundaries.

    Each boundary falls just before ``middle``. Keys from ``first`` to ``last`` are replicated to
    the partitions on both sides.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    boundary_keys = F.col("keys")
    boundaries = (
        keys.repartitionByRange(n_partitions, "key")
        .distinct()
        .sortWithinPartitions("key")
        .withColumns({"stretch": F.spark_partition_id(), "place": row_index})
        .filter((F.col("stretch") > 0) & (F.col("place") < 2 * radius))
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .filter(F.array_size(boundary_keys) == 2 * radius)
        .select(
            boundary_keys[0].alias("first"),
            boundary_keys[radius].alias("middle"),
            boundary_keys[2 * radius - 1].alias("last"),
        )
    )
    # Serialising to JSON turns thousands of boundaries into a literal in a single call.
    [[boundaries_json]] = boundaries.select(
        F.to_json(F.sort_array(F.collect_list(F.struct("*"))))
    ).collect()
    return F.from_json(F.lit(boundaries_json), ArrayType(boundaries.schema))
