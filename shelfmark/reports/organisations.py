"""Research output reports by institution, country and funder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import (
    affiliations,
    distinct_ids,
    institution_ids,
    is_open_access,
    reported_citation_count,
)
from shelfmark.operators.hierarchy import find_ancestors
from shelfmark.operators.ranking import with_rank_stats
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_tables


def institution_output(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Compute full and fractional work counts, citations and rank per institution and year."""
    yearly_totals = (
        select_latest(
            works, YEAR, citations=reported_citation_count(), partners=institution_ids()
        )
        .withColumn("institution_id", F.explode("partners"))
        .groupBy("institution_id", YEAR)
        .agg(
            F.count("*").alias("works"),
            F.sum(1 / F.array_size("partners")).alias("fractional_works"),
            F.sum("citations").alias("citations"),
        )
    )
    names = institutions.select(
        F.col("id").alias("institution_id"), "display_name", "country_code"
    )
    return (
        with_rank_stats(yearly_totals, [YEAR], "works")
        .join(names, "institution_id", "left")
        .select(
            "institution_id",
            YEAR,
            F.col("display_name").alias("institution_name"),
            "country_code",
            "works",
            "fractional_works",
            "citations",
            (F.col("standing.above") + 1).cast("int").alias("year_rank"),
        )
    )


def institution_family_output(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Roll up distinct works, authors and citations over each institution and its descendants."""
    ancestors = find_ancestors(
        institutions.select("id", "parent_id").toDF("node", "parent")
    )
    ancestors = ancestors.toDF("institution_id", "head")
    work_totals = (
        select_latest(
            works, citations=reported_citation_count(), partners=institution_ids()
        )
        .select("id", "citations", F.explode("partners").alias("institution_id"))
        .join(ancestors, "institution_id")
        .select("head", "id", "citations")
        .distinct()
        .groupBy("head")
        .agg(F.count("*").alias("works"), F.sum("citations").alias("citations"))
    )
    author_counts = (
        select_latest(works, affiliations=affiliations())
        .select(F.inline("affiliations"))
        .join(ancestors, "institution_id")
        .groupBy("head")
        .agg(F.count_distinct("author_id").alias("authors"))
    )
    return (
        ancestors.groupBy("head")
        .agg(F.count("*").alias("family_size"))
        .join(work_totals, "head", "left")
        .join(author_counts, "head", "left")
        .withColumnRenamed("head", "institution_id")
        .select("institution_id", "family_size", "works", "authors", "citations")
        .fillna(0)
    )


def country_collaboration(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Count co-authored works per country pair, with their cosine similarity as ``strength``.

    Works are pre-aggregated by distinct country set before pairs are generated. Each set is bounded
    by the number of country codes, and every generated pair appears in the result.
    """
    countries = institutions.select(
        F.col("id").alias("institution_id"), "country_code"
    ).dropna()
    country_sets = (
        select_latest(works, partners=institution_ids())
        .select("id", F.explode("partners").alias("institution_id"))
        .join(countries, "institution_id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("country_code")).alias("team"))
        .groupBy("team")
        .count()
        .select("*", F.posexplode("team").alias("place", "country_b"))
    )
    totals = country_sets.groupBy("country_b").agg(
        F.sum("count").cast("double").alias("size_b")
    )
    strength = F.col("works") / F.sqrt(F.col("size_a") * F.col("size_b"))
    return (
        country_sets.withColumn(
            "country_a", F.explode(F.slice("team", 1, F.col("place")))
        )
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("works"))
        .join(totals.toDF("country_a", "size_a"), "country_a")
        .join(totals, "country_b")
        .select("country_a", "country_b", "works", strength.alias("strength"))
    )


def funder_portfolio(works: DataFrame, funders: DataFrame) -> DataFrame:
    """Count works, distinct awards, citations, open access works and co-funded works per funder."""
    grants = F.arrays_zip(
        F.col("grants.funder").alias("funder_id"), F.col("grants.award_id")
    )
    latest = select_latest(
        works,
        citations=reported_citation_count(),
        is_open=is_open_access(),
        grants=grants,
    )
    work_totals = (
        latest.withColumn("funders", distinct_ids("grants.funder_id"))
        .withColumn("funder_id", F.explode("funders"))
        .groupBy("funder_id")
        .agg(
            F.count("*").alias("works"),
            F.sum("citations").alias("citations"),
            F.count_if("is_open").alias("oa_works"),
            F.count_if(F.array_size("funders") > 1).alias("cofunded_works"),
        )
    )
    award_id = F.nullif(F.trim(F.lower("award_id")), F.lit(""))
    awards = (
        latest.select(F.inline("grants"))
        .groupBy("funder_id")
        .agg(F.count_distinct(award_id))
    )
    names = funders.select("id", "display_name").toDF("funder_id", "funder_name")
    return (
        work_totals.join(awards.toDF("funder_id", "awards"), "funder_id")
        .join(names, "funder_id", "left")
        .select(
            "funder_id",
            "funder_name",
            "works",
            "awards",
            "citations",
            "oa_works",
            "cofunded_works",
        )
    )


def run_institution_output(spark: SparkSession, root: str) -> DataFrame:
    """Rank institutions by works per year, reporting full and fractional counts."""
    return institution_output(*read_tables(spark, root, "works", "institutions"))


def run_institution_family_output(spark: SparkSession, root: str) -> DataFrame:
    """Roll up work and author counts through the institution hierarchy."""
    return institution_family_output(*read_tables(spark, root, "works", "institutions"))


def run_country_collaboration(spark: SparkSession, root: str) -> DataFrame:
    """Count co-authored works for each pair of countries."""
    return country_collaboration(*read_tables(spark, root, "works", "institutions"))


def run_funder_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the research output of each funder's grants."""
    return funder_portfolio(*read_tables(spark, root, "works", "funders"))
