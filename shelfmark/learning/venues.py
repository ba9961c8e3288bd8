"""Recommend journals and other sources to authors, based on where similar authors publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import author_ids, main_source_id
from shelfmark.learning.splits import is_held_out
from shelfmark.operators.numbering import with_group_row_numbers
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count
from shelfmark.operators.versions import select_latest
from shelfmark.sources.tables import read_table

# Smooth each cohort's scores towards global popularity by adding this many average authors.
_PRIOR_AUTHORS = 10


def recommend_sources(works: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` sources each author has not published in, ranked by ``place``.

    The authors who publish in a source form its cohort (the ``circle`` column). A candidate's score
    is the highest smoothed fraction of members who publish there across the author's cohorts.
    Sources that none of these cohorts use rank last, by popularity. Held-out works are excluded.

    For an author with n existing sources, only the top n + ``count`` of each cohort's ranking can
    qualify, so the result is exact without scoring every author-source pair.
    """
    author_sources, num_pairs = stage_with_count(
        select_latest(works, source_id=main_source_id(), authors=author_ids())
        .filter(~is_held_out() & F.col("source_id").isNotNull())
        .select(F.explode("authors").alias("author_id"), "source_id")
        .distinct()
    )
    source_counts, num_authors = stage_with_count(
        author_sources.groupBy("author_id").agg(F.count("*").alias("own"))
    )
    popularity = author_sources.groupBy("source_id").agg(
        (F.count("*") / (num_authors + 1)).alias("popularity")
    )

    memberships = author_sources.select("author_id", F.col("source_id").alias("circle"))
    global_cohort = F.lit(None).cast("string").alias("circle")
    scores = _score_source_cooccurrence(
        author_sources, memberships, popularity, num_pairs
    ).union(popularity.select(global_cohort, "source_id", F.col("popularity") - 1))
    rank_order = [F.desc("score"), "source_id"]
    scores = stage(scores.withColumn("ranking", F.struct("circle")))
    join_key = F.struct("circle", "place").alias("slot")
    rankings = with_group_row_numbers(scores, "ranking", *rank_order).select(
        join_key, "source_id", "score"
    )
    lookup_keys = (
        memberships.join(source_counts, "author_id")
        .unionByName(source_counts.select("*", global_cohort))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("own") + count)))
        .select("author_id", join_key)
    )
    candidates = (
        salted_join(lookup_keys, rankings, "slot", at_most=num_authors)
        .groupBy("author_id", "source_id")
        .agg(F.max("score").alias("score"))
        .join(author_sources, ["author_id", "source_id"], "left_anti")
    )
    recommendations = top_per_group(candidates, ["author_id"], rank_order, count)
    return recommendations.select("author_id", "place", "source_id")


def run_recommend_sources(spark: SparkSession, root: str) -> DataFrame:
    """Recommend to each author five sources that they have not published in."""
    return recommend_sources(read_table(spark, root, "works"))


def _score_source_cooccurrence(
    author_sources: DataFrame,
    memberships: DataFrame,
    popularity: DataFrame,
    num_pairs: int,
) -> DataFrame:
    cohort_sizes = memberships.groupBy("circle").agg(F.count("*").alias("size"))
    smoothed_count = F.col("count") + _PRIOR_AUTHORS * F.col("popularity")
    score = smoothed_count / (F.col("size") + _PRIOR_AUTHORS)
    return (
        salted_join(author_sources, memberships, "author_id", at_most=num_pairs)
        .groupBy("circle", "source_id")
        .count()
        .join(popularity, "source_id")
        .join(cohort_sizes, "circle")
        .select("circle", "source_id", score.alias("score"))
    )
