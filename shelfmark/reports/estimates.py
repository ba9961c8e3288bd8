"""Approximate aggregations with known error bounds, shuffling sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import author_ids, topic_ids
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table

# 2^13 HyperLogLog registers have a standard error of about 1.15%.
_HLL_LOG_REGISTERS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch that tracks m ids has a count error below 3.5 / m of the total count.
_COUNTER_CAPACITY_FACTOR = 8
# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def authors_per_topic(works: DataFrame) -> DataFrame:
    """Estimate the distinct author count per topic over all rows, typically within 2%."""
    sketch = F.hll_sketch_agg(F.xxhash64("author_id"), _HLL_LOG_REGISTERS)
    return (
        works.select(
            F.explode(topic_ids()).alias("topic_id"), author_ids().alias("authors")
        )
        .select("topic_id", F.explode("authors").alias("author_id"))
        .groupBy("topic_id")
        .agg(F.hll_sketch_estimate(sketch).alias("authors"))
    )


def citation_quantiles(works: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "cited_by_count", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        works.filter(F.col("cited_by_count").isNotNull())
        .groupBy(YEAR)
        .agg(
            F.count("*").alias("rows"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def most_referenced(works: DataFrame, inverse_support: int = 5_000) -> DataFrame:
    """Estimate counts for ids that make up at least ``1 / inverse_support`` of all references.

    There are no false negatives. The count error is less than half the support threshold, so ids
    below half the threshold are never reported.
    """
    capacity = _COUNTER_CAPACITY_FACTOR * inverse_support
    merge_aggs = [
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("seen").alias("seen"),
    ]
    return (
        works.select(F.explode("referenced_works").alias("cited"))
        .dropna()
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(cited, {capacity})").alias("sketch"),
            F.count("*").alias("seen"),
        )
        .groupBy(F.lit("all"))
        .agg(*merge_aggs)
        .select(
            "seen",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
        )
        .filter(F.col("count") * inverse_support >= F.col("seen"))
        .select(
            F.col("item").alias("cited_work_id"),
            F.col("count").alias("estimated_count"),
        )
    )


def run_authors_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Estimate how many distinct authors publish on each topic."""
    return authors_per_topic(read_table(spark, root, "works"))


def run_citation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each year's 50th, 90th and 99th percentile citation counts."""
    return citation_quantiles(read_table(spark, root, "works"))


def run_most_referenced(spark: SparkSession, root: str) -> DataFrame:
    """Estimate which works are referenced most frequently."""
    return most_referenced(read_table(spark, root, "works"))
