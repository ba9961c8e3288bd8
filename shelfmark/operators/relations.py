"""Relations derived from works and shared by several analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.works import cited_ids, main_topic_id
from shelfmark.operators.skew import HotKeys, find_hot_keys
from shelfmark.operators.versions import select_latest


def with_field(rows: DataFrame, topics: DataFrame) -> DataFrame:
    """Replace the ``topic_id`` column with that topic's ``field_id``, or null if it has none."""
    topic_fields = topics.select(F.col("id").alias("topic_id"), "field_id")
    return rows.join(topic_fields, "topic_id", "left").drop("topic_id")


def get_latest_with_field(
    works: DataFrame, topics: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Like ``select_latest``, but add the ``field_id`` of each work's main topic."""
    return with_field(
        select_latest(works, *columns, topic_id=main_topic_id(), **derived), topics
    )


def get_latest_citations(
    works: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Like ``select_latest``, with one row per distinct ``cited`` id other than the work's own."""
    latest_works = select_latest(works, *columns, cited=cited_ids(), **derived)
    return latest_works.withColumn("cited", F.explode("cited"))


def count_citations_received(citations: DataFrame, *by: str) -> DataFrame:
    """Return the citation ``count`` per ``cited`` id and ``by`` columns, ready to join to works.

    Pre-aggregating reduces a highly cited work to one row. The counts are never broadcast: Spark
    ignores the explode when estimating their size, so its estimate is far too low.
    """
    return citations.groupBy("cited", *by).count().hint("merge")


def find_citation_hot_keys(works: DataFrame) -> HotKeys:
    """Find the hot keys for a join on the cited id, without deduplicating versions first."""
    return find_hot_keys(
        works.select(F.explode("referenced_works").alias("cited")), "cited"
    )


def explode_citations(works: DataFrame) -> DataFrame:
    """Return (``citing``, ``cited``) edges for every version of each work, excluding self-loops."""
    works_with_id = works.filter(F.col("id").isNotNull())
    return works_with_id.select(
        F.col("id").alias("citing"), F.explode(cited_ids()).alias("cited")
    )
