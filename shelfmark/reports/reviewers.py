"""Reviewer suggestions: the most experienced authors on a topic who have no conflict of interest.

Authors are ranked once per topic. Each preprint is checked against the top-ranked candidates, and
its shortlist is expanded only while it has too few reviewers. This gives an exact result without
joining every preprint to every author in its topic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import (
    author_ids,
    institution_ids,
    main_topic_id,
    topic_ids,
)
from shelfmark.operators.numbering import with_group_row_numbers
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.skew import salted_join, tiled_join
from shelfmark.operators.staging import AppendableStagingTable, stage, stage_with_count
from shelfmark.operators.versions import select_latest
from shelfmark.sources.tables import read_tables

# The maximum candidate rank grows by this factor on each iteration.
_SHORTLIST_GROWTH_FACTOR = 8


def suggest_reviewers(
    works: DataFrame, authors: DataFrame, count: int = 5
) -> DataFrame:
    """Return the ``count`` known authors with the most works on each preprint's main topic.

    Retracted works are not counted, and ties are broken by ascending id. Candidates are excluded
    if they share any work with one of the preprint's authors, or if their last known institution
    is one of the preprint's institutions.
    """
    works, num_works = stage_with_count(
        select_latest(
            works,
            authors=author_ids(),
            institutions=institution_ids(),
            topics=F.when(~F.col("is_retracted").eqNullSafe(True), topic_ids()),
            topic_id=F.when(F.col("type") == "preprint", main_topic_id()),
        )
    )
    experts = _rank_experts(works, authors)
    preprints = works.filter(F.col("topic_id").isNotNull()).withColumnRenamed(
        "id", "preprint_id"
    )
    expert_counts = experts.filter("place = 1").select("topic_id", "group_size")
    pending = salted_join(
        preprints.drop("topics"), expert_counts, "topic_id", at_most=num_works
    )

    eligible = AppendableStagingTable(works.sparkSession)
    offset = 0
    max_rank = _SHORTLIST_GROWTH_FACTOR * count
    num_pending = num_works
    while True:
        ranks = F.explode(
            F.sequence(F.lit(offset + 1), F.least("group_size", F.lit(max_rank)))
        )
        batch = pending.withColumn("place", ranks).drop("group_size")
        shortlist = stage(
            salted_join(batch, experts, ["topic_id", "place"], at_most=num_pending)
        )
        eligible.add(_exclude_conflicts(shortlist, works, num_works))
        done = (
            eligible.read()
            .groupBy("preprint_id")
            .count()
            .filter(F.col("count") >= count)
        )
        pending, num_pending = stage_with_count(
            pending.filter(F.col("group_size") > max_rank).join(
                done, "preprint_id", "left_anti"
            )
        )
        if not num_pending:
            break
        offset = max_rank
        max_rank = _SHORTLIST_GROWTH_FACTOR * max_rank
    top_reviewers = top_per_group(
        eligible.read(), ["preprint_id"], [F.desc("topic_works"), "reviewer_id"], count
    )
    return top_reviewers.select(
        "preprint_id", "place", "reviewer_id", "topic_id", "topic_works"
    )


def run_suggest_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Suggest five reviewers without a conflict of interest for every preprint."""
    return suggest_reviewers(*read_tables(spark, root, "works", "authors"))


def _rank_experts(works: DataFrame, authors: DataFrame) -> DataFrame:
    lookup = select_latest(authors, "last_known_institution_id").toDF(
        "reviewer_id", "institution"
    )
    work_counts = (
        works.select(F.explode("topics").alias("topic_id"), "authors")
        .select("topic_id", F.explode("authors").alias("reviewer_id"))
        .groupBy("topic_id", "reviewer_id")
        .agg(F.count("*").alias("topic_works"))
        .join(lookup.hint("merge"), "reviewer_id")
    )
    return with_group_row_numbers(
        work_counts, "topic_id", F.desc("topic_works"), "reviewer_id"
    )


def _exclude_conflicts(
    shortlist: DataFrame, works: DataFrame, num_works: int
) -> DataFrame:
    pairs = shortlist.select(
        "preprint_id", "reviewer_id", F.explode("authors").alias("author_id")
    )

    def get_authorships(key: str) -> DataFrame:
        authorships = works.select("id", F.explode("authors").alias(key))
        return salted_join(
            authorships, pairs.select(key).distinct(), key, "left_semi", num_works
        )

    coauthors = tiled_join(
        get_authorships("reviewer_id"), get_authorships("author_id"), "id"
    )
    coauthors = coauthors.drop("id").distinct()
    conflicts = salted_join(
        pairs, coauthors, ["reviewer_id", "author_id"], "left_semi", num_works
    )
    return (
        shortlist.filter(
            ~F.array_contains("institutions", F.col("institution")).eqNullSafe(True)
        )
        .join(conflicts.hint("merge"), ["preprint_id", "reviewer_id"], "left_anti")
        .select("preprint_id", "reviewer_id", "topic_id", "topic_works")
    )
