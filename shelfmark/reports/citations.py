"""Citation reports on current works: yearly trends, flows between fields and normalized impact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.works import cited_ids
from shelfmark.operators.ranking import with_rank_stats
from shelfmark.operators.relations import (
    count_citations_received,
    get_latest_citations,
    get_latest_with_field,
    find_citation_hot_keys,
)
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table, read_tables


def citations_by_year(works: DataFrame) -> DataFrame:
    """Count each work's citations per citing year, with its ``age`` that year and a running total."""
    yearly_counts = count_citations_received(
        get_latest_citations(works, YEAR).dropna(), YEAR
    )
    running_total = F.sum("citations").over(
        Window.partitionBy("work_id").orderBy("citing_year")
    )
    return (
        yearly_counts.toDF("work_id", "citing_year", "citations")
        .join(select_latest(works, YEAR).withColumnRenamed("id", "work_id"), "work_id")
        .select(
            "work_id",
            "citing_year",
            F.try_subtract("citing_year", YEAR).alias("age"),
            "citations",
            running_total.alias("cumulative_citations"),
        )
    )


def field_citation_flows(works: DataFrame, topics: DataFrame) -> DataFrame:
    """Count citations between each pair of fields, with the exact median age of the cited works.

    Citations are pre-aggregated by cited work, citing field and year before the join, and the
    median is computed from counts per age, to avoid skew from highly cited works and large fields.
    """
    has_field = F.col("field_id").isNotNull()
    citation_counts = (
        get_latest_with_field(works, topics, YEAR, cited=cited_ids())
        .filter(has_field)
        .select(F.explode("cited"), "field_id", YEAR)
        .toDF("cited", "citing_field_id", "citing_year")
        .transform(count_citations_received, "citing_field_id", "citing_year")
        .withColumnRenamed("cited", "id")
    )
    age = F.col("citing_year").cast("bigint") - F.col(YEAR)
    share = F.col("citations") / F.sum("citations").over(
        Window.partitionBy("citing_field_id")
    )
    return (
        citation_counts.join(
            get_latest_with_field(works, topics, YEAR).filter(has_field), "id"
        )
        .groupBy(
            "citing_field_id",
            F.col("field_id").alias("cited_field_id"),
            age.alias("age"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("citing_field_id", "cited_field_id")
        .agg(
            F.sum("count").alias("citations"),
            F.percentile("age", 0.5, F.col("count")).alias("median_age"),
        )
        .withColumn("share", share)
        .select("citing_field_id", "cited_field_id", "citations", "share", "median_age")
    )


def normalized_citation_impact(works: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute each work's mean-normalized citations and percentile by field, year and type."""
    peer_keys = ["field_id", YEAR, "type"]
    eligible_works = get_latest_with_field(
        works, topics, YEAR, "type", "cited_by_count"
    ).dropna()
    return with_rank_stats(eligible_works, peer_keys, "cited_by_count").select(
        F.col("id").alias("work_id"),
        *peer_keys,
        F.col("standing.size").alias("peers"),
        F.try_divide("cited_by_count", "standing.mean").alias("relative_impact"),
        (F.col("standing.below") / F.col("standing.size")).alias("percentile"),
    )


def retracted_work_citers(works: DataFrame) -> DataFrame:
    """Find non-retracted works that cite retracted ones.

    Each row lists the retracted ids and their share of the work's references.
    """
    retracted = (
        select_latest(works, "is_retracted")
        .filter("is_retracted")
        .select("id")
        .toDF("cited")
    )
    references = (
        select_latest(works, "is_retracted", YEAR, cited=cited_ids())
        .filter(~F.col("is_retracted").eqNullSafe(True))
        .select(
            F.col("id").alias("work_id"),
            YEAR,
            F.array_size("cited").cast("bigint").alias("n_references"),
            F.explode("cited").alias("cited"),
        )
    )
    return (
        find_citation_hot_keys(works)
        .join(references, retracted, "cited", "left_semi")
        .groupBy("work_id", YEAR, "n_references")
        .agg(F.sort_array(F.collect_list("cited")).alias("retracted_ids"))
        .withColumn(
            "retracted_share", F.array_size("retracted_ids") / F.col("n_references")
        )
    )


def run_citations_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Count each work's yearly and cumulative citations."""
    return citations_by_year(read_table(spark, root, "works"))


def run_field_citation_flows(spark: SparkSession, root: str) -> DataFrame:
    """Count citations between fields, with the median age of the cited works."""
    return field_citation_flows(*read_tables(spark, root, "works", "topics"))


def run_normalized_citation_impact(spark: SparkSession, root: str) -> DataFrame:
    """Normalize each work's citation count by field, year and type."""
    return normalized_citation_impact(*read_tables(spark, root, "works", "topics"))


def run_retracted_work_citers(spark: SparkSession, root: str) -> DataFrame:
    """Flag the works that cite retracted works."""
    return retracted_work_citers(read_table(spark, root, "works"))
