"""Update a database without a full reload, by upserting a delivery or applying upstream id merges.

Both jobs write a new release and switch to it as the last step, so an interrupted run leaves the
old database readable and can be retried.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import author_ids, distinct_ids
from shelfmark.operators.hierarchy import find_terminal_nodes
from shelfmark.operators.literals import literal_table
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import scratch_path, stage
from shelfmark.operators.versions import (
    select_latest,
    get_latest_rows,
    get_rows_to_upsert,
)
from shelfmark.plans.bridges import BRIDGES, write_bridges
from shelfmark.plans.database import open_database
from shelfmark.plans.updates import parse_latest_records, evolve_schema
from shelfmark.session import run_concurrently
from shelfmark.sources.evolution import conform_to_schema
from shelfmark.sources.filesystem import join_path, require_disjoint_paths
from shelfmark.sources.parquet import read_back, write_parquet, write_partitioned
from shelfmark.sources.registry import REGISTRY, WORKS, Entity
from shelfmark.sources.releases import complete_release, new_release_path
from shelfmark.sources.snapshot import (
    NUMBERED_LINE_SCHEMA,
    list_entity_folders,
    read_numbered_lines,
)
from shelfmark.sources.tables import read_tables, union_all

_TARGET_ENTITIES = {"authorship": "authors", "citation": "works"}


def merge_delivery(
    spark: SparkSession,
    source_root: str,
    tables_root: str,
    database_name: str,
    open_objects: Collection[str] = (),
) -> DataFrame:
    """Upsert a delivery into every loaded entity table by id, and rebuild the bridge tables.

    A record is ``inserted`` if its id is new. If it is strictly newer than the stored row, the
    entire row is ``updated``. Tables keep one row per id, and their schemas evolve to include every
    incoming field. Returns the ``entity``, ``id`` and ``action`` of each change.
    """
    require_disjoint_paths(spark, source_root, tables_root)
    source_folders = list_entity_folders(spark, source_root)
    release = new_release_path(tables_root)
    database = open_database(spark, tables_root, database_name)
    loaded_entities = [entity for entity in REGISTRY if database.has(entity.table)]

    def upsert_entity(entity: Entity) -> DataFrame:
        lines = literal_table(spark, [], NUMBERED_LINE_SCHEMA)
        if entity.name in source_folders:
            lines = read_numbered_lines(spark, join_path(source_root, entity.name))
        stored = database.table(entity.table)
        schema = evolve_schema(entity.name, stored.schema, lines, open_objects)
        stored = conform_to_schema(stored, schema)
        upserts = stage(get_rows_to_upsert(parse_latest_records(lines, schema), stored))
        merged = (
            get_latest_rows(stored)
            .join(upserts, "id", "left_anti")
            .unionByName(upserts.drop("replaces"))
        )
        table_path = join_path(release, entity.name)
        if entity == WORKS:
            write_partitioned(merged, table_path)
            write_bridges(read_back(merged, table_path), release)
        else:
            write_parquet(merged, table_path)
        action = F.when(F.col("replaces").isNull(), "inserted").otherwise("updated")
        return upserts.select(
            F.lit(entity.name).alias("entity"), "id", action.alias("action")
        )

    changes = run_concurrently(spark, upsert_entity, loaded_entities)
    bridge_tables = [bridge.table for bridge in BRIDGES if WORKS in loaded_entities]
    complete_release(
        spark, release, [entity.name for entity in loaded_entities] + bridge_tables
    )
    open_database(spark, tables_root, database_name, renewed=release)
    return union_all(
        [literal_table(spark, [], "entity string, id string, action string"), *changes]
    )


def resolve_surviving_ids(merge_notices: DataFrame) -> DataFrame:
    """Map each retired ``entity`` and ``id`` to its ``survivor``, or to null if it was deleted.

    Only the latest notice for each id applies. Merges are resolved transitively, and a chain that
    enters a cycle resolves to the smallest id in that cycle.
    """
    latest = F.max_by("merged_into_id", F.struct("merge_date", "notice_id")).alias(
        "successor"
    )
    edges = (
        merge_notices.dropna(subset=["entity", "id"])
        .groupBy("entity", "id")
        .agg(latest)
    )
    successor = F.struct("entity", F.col("successor").alias("id"))
    resolved = find_terminal_nodes(
        edges.select(F.struct("entity", "id").alias("node"), successor.alias("next"))
    )
    return resolved.select("node.*", F.col("end.id").alias("survivor")).filter(
        "NOT id <=> survivor"
    )


def apply_merged_ids(
    works: DataFrame, authors: DataFrame, merge_notices: DataFrame, output: str
) -> DataFrame:
    """Publish a release without retired works and authors, redirecting links to surviving ids.

    Writes ``works``, ``authors``, ``authorship_links`` and ``citation_links`` under ``output``.
    Returns all links with their ``kind``.
    """
    spark = works.sparkSession
    release = new_release_path(output)
    retired_ids = stage(resolve_surviving_ids(merge_notices))
    retired_ids = {
        entity: retired_ids.filter(F.col("entity") == entity).drop("entity")
        for entity in _TARGET_ENTITIES.values()
    }
    targets_by_kind = {
        "authorship": author_ids(),
        "citation": distinct_ids("referenced_works"),
    }
    links = {
        kind: _redirect_links(select_latest(works, targets=targets), retired_ids, kind)
        for kind, targets in targets_by_kind.items()
    }
    tables = {
        "works": salted_join(works, retired_ids["works"], "id", "left_anti"),
        "authors": salted_join(authors, retired_ids["authors"], "id", "left_anti"),
        **{f"{kind}_links": df for kind, df in links.items()},
    }

    def write_table(name: str) -> None:
        (write_partitioned if name == WORKS.name else write_parquet)(
            tables[name], join_path(release, name)
        )

    run_concurrently(spark, write_table, tables)
    complete_release(spark, release, tables)
    return union_all(
        read_back(df, join_path(release, f"{kind}_links")).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, df in links.items()
    )


def run_apply_merged_ids(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Remove merged and deleted ids, and redirect authorships and citations to surviving ids."""
    tables = read_tables(spark, root, "works", "authors", "merged_ids")
    return apply_merged_ids(*tables, output or scratch_path(spark, "after-merges"))


def _redirect_links(
    works: DataFrame, retired_ids: Mapping[str, DataFrame], kind: str
) -> DataFrame:
    """Redirect links to surviving ids and deduplicate them.

    ``old_links`` counts the original links merged into each result, and ``is_new`` is true if the
    resulting link did not exist before.
    """
    links = works.select(
        F.col("id").alias("work_id"),
        F.explode("targets").alias("target_id"),
        F.lit(False).alias("moved"),
    )
    for key, entity in (("work_id", "works"), ("target_id", _TARGET_ENTITIES[kind])):
        id_map = retired_ids[entity].select(
            F.col("id").alias(key), F.struct("survivor").alias("fate")
        )
        is_retired = F.col("fate").isNotNull()
        surviving_id = F.when(is_retired, F.col("fate.survivor")).otherwise(F.col(key))
        # Only target_id can be skewed: a work's link count is bounded by the array in its own row.
        joined = (DataFrame.join if key == "work_id" else salted_join)(
            links, id_map, key, "left"
        )
        is_redirected = F.col("moved") | is_retired
        links = joined.withColumns({key: surviving_id, "moved": is_redirected}).drop(
            "fate"
        )
    if kind == "citation":
        links = links.filter("work_id != target_id")
    aggregations = [
        F.count("*").alias("old_links"),
        F.bool_and("moved").alias("is_new"),
    ]
    return links.dropna().groupBy("work_id", "target_id").agg(*aggregations)
