"""Post-load sanity checks: row counts, distribution by year and most cited works."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import reported_citation_count
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table, read_tables


def totals(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Return a single row with the row counts of ``works`` and ``authors``."""
    author_count = authors.select(F.count("*")).scalar()
    return works.select(F.count("*").alias("works")).withColumn("authors", author_count)


def preview(works: DataFrame, rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary rows with all columns. The scan stops at the limit."""
    return works.limit(rows)


def works_by_year(works: DataFrame, years: int = 20) -> DataFrame:
    """Return the row ``count`` for each of the latest publication years, with nulls last."""
    return works.groupBy(YEAR).count().orderBy(F.desc_nulls_last(YEAR)).limit(years)


def year_totals(works: DataFrame) -> DataFrame:
    """Return the row count, non-null id count and total citations per publication year."""
    return works.groupBy(YEAR).agg(
        F.count("*").alias("rows"),
        F.count("id").alias("with_id"),
        F.sum(reported_citation_count()).alias("citations"),
    )


def works_of_year(works: DataFrame, year: int) -> DataFrame:
    """Filter to one publication year. Partition pruning applies to tables partitioned by year."""
    return works.filter(F.col(YEAR) == year).select(
        "id", "title", YEAR, "cited_by_count"
    )


def top_cited_works(works: DataFrame, above: int = 1000, rows: int = 100) -> DataFrame:
    """Return the most cited rows with more than ``above`` citations, breaking ties by title."""
    return (
        works.filter(F.col("cited_by_count") > above)
        .select("title", "cited_by_count", YEAR)
        .orderBy(
            F.desc("cited_by_count"), F.asc_nulls_last("title"), F.asc_nulls_last(YEAR)
        )
        .limit(rows)
    )


def run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count all works and authors as a post-load sanity check."""
    return totals(*read_tables(spark, root, "works", "authors"))


def run_preview(spark: SparkSession, root: str) -> DataFrame:
    """Show five works with all their columns."""
    return preview(read_table(spark, root, "works"))


def run_works_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Count works for each of the 20 latest publication years."""
    return works_by_year(read_table(spark, root, "works"))


def run_top_cited_works(spark: SparkSession, root: str) -> DataFrame:
    """List the 100 most cited works among those with over 1,000 citations."""
    return top_cited_works(read_table(spark, root, "works"))
