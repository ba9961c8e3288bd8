"""Tests for looking up neighbouring rows across the range partitions of a sorted table."""

import pytest
from pyspark.sql import functions as F

from shelfmark.llm.neighbours import with_neighbours
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(("size", "reach"), [(0, 1), (1, 2), (30, 2), (500, 3)])
def test_neighbours_match_unpartitioned_window(spark, size, reach):
    df = (
        spark.range(size)
        .repartition(3)
        .withColumn("key", F.struct(F.lit("hot").alias("a"), "id"))
    )

    def get_neighbour_ids(row_id, direction):
        neighbour_ids = [row_id + direction * offset for offset in range(1, reach + 1)]
        return [
            neighbour_id if 0 <= neighbour_id < size else None
            for neighbour_id in neighbour_ids
        ]

    result = with_neighbours(df, "key", F.col("id"), reach).drop("key")
    assert_rows_equal(
        result,
        [(i, get_neighbour_ids(i, -1), get_neighbour_ids(i, 1)) for i in range(size)],
    )
