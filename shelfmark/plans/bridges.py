"""Bridge tables that flatten the nested arrays in works for easier joins and filters.

A bridge has one row per array element, including nulls and duplicates, and no rows for a null or
empty array. Building one scans only the leaf fields it needs and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import run_concurrently, temporary_setting
from shelfmark.sources.catalog import Database, create_scratch_database
from shelfmark.sources.filesystem import join_path
from shelfmark.sources.parquet import YEAR, write_parquet
from shelfmark.sources.releases import require_no_release
from shelfmark.sources.tables import read_table

# A bridge reads a small fraction of each works file, so use large splits to avoid small output files.
_SPLIT_BYTES = "1g"


@dataclass(frozen=True)
class Bridge:
    """A bridge table's name and the mapping from its columns to leaf fields in works."""

    table: str
    leaves: Mapping[str, str]
    work_column: str = "work_id"


AUTHORSHIPS = Bridge(
    "works_authorships",
    {
        "author_id": "authorships.author.id",
        "author_name": "authorships.author.display_name",
        "author_position": "authorships.author_position",
        "raw_affiliation_string": "authorships.raw_affiliation_string",
    },
)
LOCATIONS = Bridge(
    "works_locations",
    {
        "source_id": "locations.source.id",
        "source_name": "locations.source.display_name",
        "is_oa": "locations.is_oa",
        "landing_page_url": "locations.landing_page_url",
        "pdf_url": "locations.pdf_url",
    },
)
TOPICS = Bridge(
    "works_topics",
    {
        "topic_id": "topics.id",
        "topic_name": "topics.display_name",
        "topic_score": "topics.score",
    },
)
CONCEPTS = Bridge(
    "works_concepts",
    {
        "concept_id": "concepts.id",
        "concept_name": "concepts.display_name",
        "concept_level": "concepts.level",
        "concept_score": "concepts.score",
    },
)
CITATIONS = Bridge(
    "works_citations", {"cited_work_id": "referenced_works"}, "citing_work_id"
)
GRANTS = Bridge(
    "works_grants",
    {
        "funder_id": "grants.funder",
        "funder_name": "grants.funder_display_name",
        "award_id": "grants.award_id",
    },
)
BRIDGES = (AUTHORSHIPS, LOCATIONS, TOPICS, CONCEPTS, CITATIONS, GRANTS)


def flatten(works: DataFrame, bridge: Bridge, *extra_columns: str) -> DataFrame:
    """Flatten works into the rows of one bridge table, including any ``extra_columns``."""
    # Zipping the leaf fields allows nested column pruning; exploding the array would read every field.
    leaf_columns = [
        F.col(field_path).alias(name) for name, field_path in bridge.leaves.items()
    ]
    work_id = F.col("id").alias(bridge.work_column)
    return works.select(
        work_id, YEAR, *extra_columns, F.inline(F.arrays_zip(*leaf_columns))
    )


def write_bridges(
    works: DataFrame, output_root: str, bridges: Iterable[Bridge] = BRIDGES
) -> None:
    """Write each bridge table to its own folder, overwriting existing data."""

    def write_bridge(bridge: Bridge) -> None:
        write_parquet(flatten(works, bridge), join_path(output_root, bridge.table))

    with temporary_setting(
        works.sparkSession, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES
    ):
        run_concurrently(works.sparkSession, write_bridge, bridges)


def register_bridges(
    works: DataFrame,
    database: Database,
    output_root: str,
    bridges: Iterable[Bridge] = BRIDGES,
) -> None:
    """Register the folders that ``write_bridges`` wrote from ``works`` as catalog tables."""
    for bridge in bridges:
        schema = flatten(works, bridge).schema
        database.replace(bridge.table, join_path(output_root, bridge.table), schema)


def build_bridges(
    works: DataFrame,
    database: Database,
    output_root: str,
    bridges: Iterable[Bridge] = BRIDGES,
) -> DataFrame:
    """Write and register bridges, overwriting previous or partial output, and return row counts."""
    require_no_release(works.sparkSession, output_root)
    bridges = list(bridges)
    write_bridges(works, output_root, bridges)
    register_bridges(works, database, output_root, bridges)
    return database.row_counts(bridge.table for bridge in bridges).toDF("tbl", "rows")


def run_build_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Build all six bridge tables in a scratch database and count their rows."""
    return build_bridges(
        read_table(spark, root, "works"), *create_scratch_database(spark, "bridges")
    )


def run_flatten_authorships(spark: SparkSession, root: str) -> DataFrame:
    """Build and return the bridge between works and their authors."""
    return _build_bridge_table(spark, root, AUTHORSHIPS)


def run_flatten_locations(spark: SparkSession, root: str) -> DataFrame:
    """Build and return the bridge between works and their publication or hosting locations."""
    return _build_bridge_table(spark, root, LOCATIONS)


def run_flatten_topics(spark: SparkSession, root: str) -> DataFrame:
    """Build and return the bridge between works and their scored topics."""
    return _build_bridge_table(spark, root, TOPICS)


def run_flatten_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Build and return the bridge between works and their scored concepts."""
    return _build_bridge_table(spark, root, CONCEPTS)


def run_flatten_citations(spark: SparkSession, root: str) -> DataFrame:
    """Build and return the citation graph as edges from citing to cited work."""
    return _build_bridge_table(spark, root, CITATIONS)


def run_flatten_grants(spark: SparkSession, root: str) -> DataFrame:
    """Build and return the bridge between works and the grants that funded them."""
    return _build_bridge_table(spark, root, GRANTS)


def _build_bridge_table(spark: SparkSession, root: str, bridge: Bridge) -> DataFrame:
    works = read_table(spark, root, "works")
    database, folder = create_scratch_database(spark, bridge.table)
    write_bridges(works, folder, [bridge])
    register_bridges(works, database, folder, [bridge])
    return database.table(bridge.table)
