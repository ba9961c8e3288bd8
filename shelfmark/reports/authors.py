"""Author reports: publication output, co-authorship, affiliations and citation impact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.works import affiliations, author_ids, reported_citation_count
from shelfmark.operators.pairs import frequent_pairs
from shelfmark.operators.relations import (
    count_citations_received,
    get_latest_citations,
    find_citation_hot_keys,
)
from shelfmark.operators.staging import stage
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table, read_tables


def author_output_by_year(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Count each author's distinct works and first-author works per year, across all versions."""
    authorships = F.arrays_zip(
        F.col("authorships.author.id").alias("author_id"),
        F.col("authorships.author_position").alias("position"),
    )
    author_names = select_latest(authors, "display_name").toDF(
        "author_id", "author_name"
    )
    return (
        works.select("id", YEAR, F.inline(authorships))
        .dropna(subset=["id", "author_id"])
        .groupBy("author_id", YEAR, "id")
        .agg(F.bool_or(F.col("position") == "first").alias("is_first"))
        .groupBy("author_id", YEAR)
        .agg(
            F.count("*").alias("works"),
            F.count_if("is_first").alias("first_author_works"),
        )
        .join(author_names, "author_id", "left")
        .select("author_id", YEAR, "author_name", "works", "first_author_works")
    )


def author_impact(works: DataFrame) -> DataFrame:
    """Compute each author's current work count, citations, h-index, i10-index and active years.

    The h-index is derived from a histogram of citation counts, which avoids sorting all of a
    prolific author's works in a single task.
    """
    histogram = (
        select_latest(
            works, YEAR, count=reported_citation_count(), authors=author_ids()
        )
        .select(F.explode("authors").alias("author_id"), "count", YEAR)
        .groupBy("author_id", "count")
        .agg(
            F.count("*").alias("works"),
            F.min(YEAR).alias("first"),
            F.max(YEAR).alias("last"),
        )
    )
    cumulative_works = F.sum("works").over(
        Window.partitionBy("author_id").orderBy(F.desc("count"))
    )
    return (
        histogram.withColumn("at_least", cumulative_works)
        .groupBy("author_id")
        .agg(
            F.sum("works").alias("works"),
            F.sum(F.col("works") * F.col("count")).alias("citations"),
            F.greatest(F.max(F.least("count", "at_least")), F.lit(0)).alias("h_index"),
            F.sum(F.when(F.col("count") >= 10, F.col("works")).otherwise(0)).alias(
                "i10_index"
            ),
            F.min("first").alias("first_year"),
            F.max("last").alias("last_year"),
        )
    )


def coauthor_pairs(works: DataFrame, min_works: int = 2) -> DataFrame:
    """Return the author pairs that share at least ``min_works`` works.

    A work with n authors adds 1/(n-1) to the ``strength`` of each of its pairs.
    """
    coauthored = select_latest(works, YEAR, authors=author_ids()).filter(
        F.array_size("authors") > 1
    )
    authorships = coauthored.select(
        F.col("id").alias("group"),
        F.explode("authors").alias("item"),
        F.try_divide(F.lit(1), F.array_size("authors") - 1).alias("strength"),
        F.col(YEAR).alias("first_year"),
        F.col(YEAR).alias("last_year"),
    )
    aggregations = {"strength": F.sum, "first_year": F.min, "last_year": F.max}
    pairs = frequent_pairs(stage(authorships), min_works, **aggregations)
    return pairs.drop("groups_a", "groups_b").withColumnsRenamed(
        {"item_a": "author_a", "item_b": "author_b", "shared": "works"}
    )


def author_self_citations(works: DataFrame) -> DataFrame:
    """Compute each author's total citations, self-citations and self-citation rate.

    Each citation needs one intersection of two author lists, and citations are aggregated per work
    before being attributed to its authors, so runtime is linear in the length of the author lists.
    """
    citations = get_latest_citations(works, citing_authors=author_ids())
    # Never broadcast: Spark's size estimate for the citations ignores the rows added by explode.
    cited_authors = (
        select_latest(works, authors=author_ids())
        .toDF("cited", "authors")
        .hint("merge")
    )
    shared_authors = F.array_intersect("authors", "citing_authors")
    self_citations = find_citation_hot_keys(works).join(
        citations, cited_authors, "cited", by="id"
    )
    self_citations = self_citations.select(
        F.explode(shared_authors).alias("author_id"),
        F.lit(0).alias("count"),
        F.lit(1).alias("own"),
    )
    totals = count_citations_received(get_latest_citations(works)).join(
        cited_authors, "cited"
    )
    return (
        self_citations.union(totals.select(F.explode("authors"), "count", F.lit(0)))
        .groupBy("author_id")
        .agg(F.sum("count").alias("citations"), F.sum("own").alias("self_citations"))
        .withColumn("self_share", F.col("self_citations") / F.col("citations"))
    )


def author_moves(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Find the years in which an author's primary institution differs from their last known one.

    The primary institution is the one listed on the most works by that author in that year. Ties
    go to the smallest id.
    """
    primary_institutions = (
        select_latest(works, year=F.col(YEAR), affiliations=affiliations())
        .filter(F.col("year").isNotNull())
        .select("year", F.inline("affiliations"))
        .groupBy("author_id", "year", "institution_id")
        .count()
        .groupBy("author_id", "year")
        .agg(
            F.min_by(
                "institution_id", F.struct(-F.col("count"), "institution_id")
            ).alias("home")
        )
    )
    author_window = Window.partitionBy("author_id").orderBy("year")
    moves = primary_institutions.select(
        "author_id",
        "year",
        F.lag("year").over(author_window).alias("previous_year"),
        F.lag("home").over(author_window).alias("from_institution_id"),
        F.col("home").alias("to_institution_id"),
    ).filter(F.col("from_institution_id") != F.col("to_institution_id"))
    countries = institutions.select("id", "country_code")
    return (
        moves.join(
            countries.toDF("from_institution_id", "left"), "from_institution_id", "left"
        )
        .join(
            countries.toDF("to_institution_id", "entered"), "to_institution_id", "left"
        )
        .select(
            *moves.columns, (F.col("left") != F.col("entered")).alias("crosses_border")
        )
    )


def run_author_output_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Count each author's works per year, in total and as first author."""
    return author_output_by_year(*read_tables(spark, root, "works", "authors"))


def run_author_impact(spark: SparkSession, root: str) -> DataFrame:
    """Compute each author's work count, citations, h-index and active years."""
    return author_impact(read_table(spark, root, "works"))


def run_coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Build the weighted co-authorship network of authors who share at least two works."""
    return coauthor_pairs(read_table(spark, root, "works"))


def run_author_self_citations(spark: SparkSession, root: str) -> DataFrame:
    """Compute each author's self-citation count and rate."""
    return author_self_citations(read_table(spark, root, "works"))


def run_author_moves(spark: SparkSession, root: str) -> DataFrame:
    """List authors' moves between institutions."""
    return author_moves(*read_tables(spark, root, "works", "institutions"))
