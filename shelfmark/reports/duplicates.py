"""Detect duplicate works: the same research recorded under different ids."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import clean_doi, words
from shelfmark.functions.works import author_ids, reported_citation_count
from shelfmark.operators.components import connected_components
from shelfmark.operators.similarity import find_best_matches
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count
from shelfmark.operators.versions import select_latest
from shelfmark.sources.tables import read_table


def duplicate_dois(works: DataFrame) -> DataFrame:
    """Find current works that share a DOI, and pick the most cited in each group to keep."""
    with_doi = select_latest(works, "cited_by_count", clean_doi=clean_doi("doi"))
    with_doi, row_count = stage_with_count(
        with_doi.filter(F.col("clean_doi").isNotNull())
    )
    most_cited_id = F.min_by("id", _most_cited_first())
    duplicate_groups = (
        with_doi.groupBy("clean_doi")
        .agg(F.count("*").alias("group_size"), most_cited_id.alias("keep_work_id"))
        .filter(F.col("group_size") > 1)
    )
    work_dois = with_doi.select(F.col("id").alias("work_id"), "clean_doi")
    duplicates = salted_join(
        work_dois, duplicate_groups, "clean_doi", at_most=row_count
    )
    return duplicates.select("work_id", "clean_doi", "group_size", "keep_work_id")


def match_preprints(
    works: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Match each preprint to the article that shares an author and has the most similar title.

    ``similarity`` is the Jaccard similarity of the two titles' word sets.
    """
    is_candidate = F.col("type").isin("preprint", "article")
    titles = select_latest(
        works,
        is_query=F.col("type") == "preprint",
        tokens=F.when(is_candidate, F.array_distinct(words("title"))),
        blocks=F.when(is_candidate, author_ids()),
    )
    candidates = titles.filter(
        (F.array_size("tokens") > 0) & (F.array_size("blocks") > 0)
    )
    matches = find_best_matches(stage(candidates), threshold)
    return matches.toDF("preprint_id", "article_id", "similarity")


def resolve_canonical_works(works: DataFrame) -> DataFrame:
    """Map each work that has duplicates to the canonical id of its group.

    Groups are the connected components of shared DOIs and preprint matches. The canonical work is
    the most cited one, with preprints ranked last. ``group_citations`` is the group's total.
    """
    doi_edges = duplicate_dois(works).select("work_id", "keep_work_id")
    components = connected_components(
        doi_edges.union(match_preprints(works).drop("similarity"))
    )
    members = components.toDF("id", "component", "group_size")
    members, row_count = stage_with_count(
        members.join(select_latest(works, "type", "cited_by_count"), "id")
    )
    sort_key = F.struct(F.col("type").eqNullSafe("preprint"), _most_cited_first())
    canonical_works = members.groupBy("component").agg(
        F.min_by("id", sort_key).alias("canonical_work_id"),
        F.sum(reported_citation_count()).alias("group_citations"),
    )
    return salted_join(members, canonical_works, "component", at_most=row_count).select(
        F.col("id").alias("work_id"),
        "canonical_work_id",
        "group_size",
        "group_citations",
    )


def run_duplicate_dois(spark: SparkSession, root: str) -> DataFrame:
    """Find distinct works that share a DOI, and pick the one to keep."""
    return duplicate_dois(read_table(spark, root, "works"))


def run_match_preprints(spark: SparkSession, root: str) -> DataFrame:
    """Match each preprint to its published article."""
    return match_preprints(read_table(spark, root, "works"))


def run_canonical_works(spark: SparkSession, root: str) -> DataFrame:
    """Map works linked by a shared DOI or a preprint match to a canonical id."""
    return resolve_canonical_works(read_table(spark, root, "works"))


def _most_cited_first() -> Column:
    """Build an ascending sort key: highest citation count first, nulls last, ties broken by id."""
    citation_count = F.col("cited_by_count")
    return F.struct(citation_count.isNull(), F.bitwise_not(citation_count), "id")
