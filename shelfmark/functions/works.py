"""Row-level column expressions for the works table.

They reference individual leaf fields of the nested arrays, so nested schema pruning skips the rest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_ids(ids: Column | str) -> Column:
    """Return the distinct non-null elements of an array."""
    return F.array_except(ids, F.array(F.lit(None).cast("string")))


def author_ids() -> Column:
    return distinct_ids("authorships.author.id")


def institution_ids() -> Column:
    return distinct_ids(F.flatten(F.array_compact("authorships.institution_ids")))


def affiliations() -> Column:
    """Return the work's distinct (``author_id``, ``institution_id``) pairs, excluding null ids."""

    def build_pairs(author: Column, institutions: Column) -> Column:
        def build_pair(institution: Column) -> Column:
            return F.struct(
                author.alias("author_id"), institution.alias("institution_id")
            )

        return F.when(
            author.isNotNull(), F.transform(distinct_ids(institutions), build_pair)
        )

    author_pairs = F.zip_with(
        "authorships.author.id", "authorships.institution_ids", build_pairs
    )
    return F.array_distinct(F.flatten(F.array_compact(author_pairs)))


def topic_ids() -> Column:
    return distinct_ids("topics.id")


def cited_ids() -> Column:
    """Return the distinct ids that the work cites, excluding its own."""
    return F.array_except("referenced_works", F.array("id", F.lit(None).cast("string")))


def main_topic_id() -> Column:
    return F.get("topics.id", 0)


def main_source_id() -> Column:
    return F.get("locations.source.id", 0)


def reported_citation_count() -> Column:
    """Return the supplier's citation count, treating null as 0."""
    return F.coalesce("cited_by_count", F.lit(0))


def is_open_access() -> Column:
    """Return whether any of the work's locations is open access. Never null."""
    return F.coalesce(F.array_contains("locations.is_oa", True), F.lit(False))
