"""Reports on open access, journal impact and publisher market share."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.works import main_source_id
from shelfmark.operators.hierarchy import find_root_owners
from shelfmark.operators.relations import count_citations_received, get_latest_citations
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_tables


def open_access_by_year(works: DataFrame, sources: DataFrame) -> DataFrame:
    """Count open access works per year: in total, with an open PDF, and repository-only."""
    locations = F.arrays_zip(
        F.col("locations.is_oa").alias("is_oa"),
        F.col("locations.source.id").alias("source_id"),
        F.col("locations.pdf_url").alias("pdf_url"),
    )
    oa_locations = F.filter(locations, lambda location: location["is_oa"])
    repositories = sources.filter(F.col("type") == "repository").select(
        F.col("id").alias("source_id"), F.lit(True).alias("is_repository")
    )
    work_flags = (
        select_latest(
            works,
            YEAR,
            hosts=oa_locations["source_id"],
            has_pdf=F.exists(oa_locations["pdf_url"], lambda url: url != ""),
        )
        .withColumn("is_open", F.array_size("hosts") > 0)
        .withColumn("source_id", F.explode_outer("hosts"))
        .join(repositories, "source_id", "left")
        .groupBy("id", YEAR, "is_open", "has_pdf")
        .agg(F.bool_and(F.col("is_repository").isNotNull()).alias("repository_only"))
    )
    return (
        work_flags.groupBy(YEAR)
        .agg(
            F.count("*").alias("works"),
            F.count_if("is_open").alias("oa_works"),
            F.count_if("has_pdf").alias("pdf_works"),
            F.count_if("repository_only").alias("repository_only_works"),
        )
        .withColumn("oa_share", F.col("oa_works") / F.col("works"))
    )


def source_two_year_impact(works: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's yearly mean citations to its works from the previous two years."""
    citation_counts = count_citations_received(get_latest_citations(works, YEAR), YEAR)
    following_years = F.array(F.try_add(YEAR, F.lit(1)), F.try_add(YEAR, F.lit(2)))
    return (
        select_latest(works, YEAR, source_id=main_source_id())
        .select("id", "source_id", F.explode(following_years).alias("year"))
        .dropna()
        .join(citation_counts.toDF("id", "year", "count"), ["id", "year"], "left")
        .groupBy("source_id", "year")
        .agg(
            F.count("*").alias("items"),
            F.sum(F.coalesce("count", F.lit(0))).alias("citations"),
        )
        .join(
            sources.select(F.col("id").alias("source_id"), "display_name"),
            "source_id",
            "left",
        )
        .select(
            "source_id",
            "year",
            F.col("display_name").alias("source_name"),
            "items",
            "citations",
            (F.col("citations") / F.col("items")).alias("impact"),
        )
    )


def publisher_group_shares(
    works: DataFrame, sources: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Compute each publishing group's yearly share of works, rolling imprints up to their owner."""
    owners = find_root_owners(
        publishers.select("id", "parent_id").toDF("node", "parent")
    )
    share = F.col("works") / F.sum("works").over(Window.partitionBy(YEAR))
    return (
        select_latest(works, YEAR, source_id=main_source_id())
        .groupBy("source_id", YEAR)
        .count()
        .join(
            sources.select(F.col("id").alias("source_id"), "publisher_id"), "source_id"
        )
        .join(owners.toDF("publisher_id", "group_id"), "publisher_id")
        .groupBy("group_id", YEAR)
        .agg(F.sum("count").alias("works"))
        .join(
            publishers.select("id", "display_name").toDF("group_id", "group_name"),
            "group_id",
        )
        .select("group_id", YEAR, "group_name", "works", share.alias("share"))
    )


def run_open_access_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Compute the share of open access works per year."""
    return open_access_by_year(*read_tables(spark, root, "works", "sources"))


def run_source_two_year_impact(spark: SparkSession, root: str) -> DataFrame:
    """Compute the two-year impact factor per source and year."""
    return source_two_year_impact(*read_tables(spark, root, "works", "sources"))


def run_publisher_group_shares(spark: SparkSession, root: str) -> DataFrame:
    """Measure the yearly market share of each publishing group."""
    return publisher_group_shares(
        *read_tables(spark, root, "works", "sources", "publishers")
    )
