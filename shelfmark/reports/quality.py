"""Data quality checks for metadata completeness, consistency and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import has_text
from shelfmark.operators.literals import literal_table
from shelfmark.operators.relations import count_citations_received, get_latest_citations
from shelfmark.operators.versions import select_latest
from shelfmark.plans import bridges
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_named_tables, read_table, union_all

# Maps each entity name to its bridge table and foreign key column.
_FOREIGN_KEYS = {
    "authors": (bridges.AUTHORSHIPS, "author_id"),
    "sources": (bridges.LOCATIONS, "source_id"),
    "topics": (bridges.TOPICS, "topic_id"),
    "concepts": (bridges.CONCEPTS, "concept_id"),
    "works": (bridges.CITATIONS, "cited_work_id"),
    "funders": (bridges.GRANTS, "funder_id"),
}


def check_bridge_integrity(entities: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with null or dangling foreign keys in each bridge table.

    ``entities`` maps table names to DataFrames for works and the tables they reference. Rows are
    pre-aggregated by id before being matched to entities, so hot keys do not cause skew.
    """
    works, dfs = entities["works"], []
    for entity, (bridge, column) in _FOREIGN_KEYS.items():
        table = F.lit(bridge.table)
        dfs.append(
            works.select(
                table, F.explode(bridge.leaves[column]), F.lit(1), F.lit(False)
            )
        )
        dfs.append(entities[entity].select(table, "id", F.lit(0), F.lit(True)))
    placeholder_rows = literal_table(
        works.sparkSession,
        [(bridge.table, None, 0, False) for bridge, _ in _FOREIGN_KEYS.values()],
        "tbl string, id string, uses bigint, known boolean",
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("uses")).otherwise(0))

    is_dangling = F.col("id").isNotNull() & ~F.col("known")
    return (
        union_all(
            [placeholder_rows, *[df.toDF(*placeholder_rows.columns) for df in dfs]]
        )
        .groupBy("tbl", "id")
        .agg(F.sum("uses").alias("uses"), F.bool_or("known").alias("known"))
        .groupBy("tbl")
        .agg(
            F.sum("uses").alias("rows"),
            count_rows_where(F.col("id").isNull()).alias("null_ids"),
            count_rows_where(is_dangling).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_ids"),
        )
    )


def find_stale_names(entities: Mapping[str, DataFrame]) -> DataFrame:
    """Return names in bridge tables that differ from the entity's current name, with row counts.

    Bridge tables store the denormalised name from the work record, so grouping by name splits
    these entities across multiple groups.
    """
    bridge_dfs, name_dfs = [], []
    for entity, (bridge, column) in _FOREIGN_KEYS.items():
        name_leaf = bridge.leaves.get(column.replace("_id", "_name"))
        if name_leaf is None:
            continue
        table, df = F.lit(bridge.table), entities[entity]
        pairs = F.inline(F.arrays_zip(bridge.leaves[column], name_leaf))
        bridge_dfs.append(
            entities["works"].select(table, pairs).toDF("tbl", "id", "listed_name")
        )
        if "updated_date" in df.columns:
            df = select_latest(df, "display_name")
        name_dfs.append(
            df.select(table, "id", "display_name").toDF("tbl", "id", "current_name")
        )
    return (
        union_all(bridge_dfs)
        .groupBy("tbl", "id", "listed_name")
        .agg(F.count("*").alias("rows"))
        .join(union_all(name_dfs).dropna(), ["tbl", "id"])
        .filter(~F.col("listed_name").eqNullSafe(F.col("current_name")))
        .select("tbl", "id", "listed_name", "current_name", "rows")
    )


def metadata_completeness(works: DataFrame) -> DataFrame:
    """Count the rows in which each main field is populated, per publication year."""

    def has_non_null_element(column: str) -> Column:
        return F.exists(column, lambda element: element.isNotNull())

    checks = {
        "with_id": has_text("id"),
        "with_title": has_text("title"),
        "with_doi": has_text("doi"),
        "with_author_id": has_non_null_element("authorships.author.id"),
        "with_source_id": has_non_null_element("locations.source.id"),
        "with_topics": has_non_null_element("topics"),
        "with_references": has_non_null_element("referenced_works"),
        "with_grants": has_non_null_element("grants"),
    }
    counts = [F.count_if(condition).alias(name) for name, condition in checks.items()]
    return works.groupBy(YEAR).agg(F.count("*").alias("rows"), *counts)


def check_citation_counts(works: DataFrame) -> DataFrame:
    """Return ``stated`` and ``observed`` citation counts and their ``gap`` per current work."""
    citation_counts = count_citations_received(
        get_latest_citations(works)
    ).withColumnRenamed("cited", "id")
    observed = F.coalesce("count", F.lit(0))
    return (
        select_latest(works, stated=F.col("cited_by_count"))
        .join(citation_counts, "id", "left")
        .select(
            F.col("id").alias("work_id"),
            "stated",
            observed.alias("observed"),
            (F.col("stated") - observed).alias("gap"),
        )
    )


def run_bridge_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows of each bridge table that fail to join to their entity table."""
    return check_bridge_integrity(read_named_tables(spark, root, *_FOREIGN_KEYS))


def run_stale_names(spark: SparkSession, root: str) -> DataFrame:
    """List names in bridge tables that no longer match the entity's current name."""
    return find_stale_names(read_named_tables(spark, root, *_FOREIGN_KEYS))


def run_metadata_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Measure the completeness of the main work fields per year."""
    return metadata_completeness(read_table(spark, root, "works"))


def run_citation_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare each work's stated citation count with the citations in the table."""
    return check_citation_counts(read_table(spark, root, "works"))
