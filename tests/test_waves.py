"""Tests for how graph frontiers are partitioned across tasks."""

from pyspark.sql import functions as F

from shelfmark.operators.waves import expand_frontiers
from shelfmark.session import temporary_setting
from tests.comparing import assert_rows_equal


def test_each_task_writes_a_single_frontier(spark):
    def advance(frontier):
        messages = frontier.select(((F.col("node") + 1) % 100).alias("node"), "mass")
        return messages.groupBy("node").agg((2 * F.sum("mass")).alias("mass"))

    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        frontiers = expand_frontiers(
            spark.range(100).selectExpr("id AS node", "1L AS mass"), advance, 5
        )
    assert_rows_equal(
        frontiers, [(node, 2**step, step) for node in range(100) for step in range(6)]
    )
    by_file = spark.read.parquet(*frontiers.inputFiles()).groupBy("_metadata.file_name")
    assert {count for _, count in by_file.agg(F.count_distinct("wave")).collect()} == {
        1
    }
