"""Incrementally apply a new snapshot of works to the stored tables, avoiding a full reload.

A delivery is a DataFrame of lines, as returned by ``shelfmark.sources.snapshot.read_numbered_lines``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.works import distinct_ids
from shelfmark.operators.staging import scratch_path, stage
from shelfmark.operators.versions import (
    select_latest,
    get_latest_rows,
    get_rows_to_upsert,
)
from shelfmark.sources.census import infer_schema
from shelfmark.sources.evolution import conform_to_schema, only_adds_fields, widen_type
from shelfmark.sources.parquet import YEAR, read_back, write_partitioned
from shelfmark.sources.records import parse_records
from shelfmark.sources.schemas import (
    get_declared_schema,
    kinds_by_path,
    project_works_schema,
)
from shelfmark.sources.snapshot import filter_record_lines
from shelfmark.sources.tables import read_table, read_tables
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming.current import CurrentTable

log = logging.getLogger(__name__)

_LINE_POSITION_COLUMNS = ("folder", "file_name", "line_no")
_SUMMARY_COLUMNS = ("updated_date", "title", YEAR, "cited_by_count")


def parse_latest_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a delivery and return the latest record for each id. Ties go to the last line."""
    records = parse_records(filter_record_lines(lines), schema).select(
        "record.*", F.struct(*_LINE_POSITION_COLUMNS).alias("_place")
    )
    return get_latest_rows(records, ["_place"]).drop("_place")


def evolve_schema(
    entity: str,
    stored_schema: StructType,
    lines: DataFrame,
    open_objects: Collection[str] = (),
) -> StructType:
    """Widen the stored schema to cover every field in a delivery, and log any new fields."""
    stored_types = kinds_by_path(stored_schema)
    map_paths = [path for path, dtype in stored_types.items() if dtype == "map"]
    inferred_schema = infer_schema(
        filter_record_lines(lines), [*open_objects, *map_paths]
    )
    schema = widen_type(stored_schema, inferred_schema, get_declared_schema(entity))
    if new_paths := sorted(kinds_by_path(schema).keys() - stored_types.keys()):
        log.warning("%s: new fields %s", entity, ", ".join(new_paths))
    return schema


def store_latest_versions(works: DataFrame, output: str) -> DataFrame:
    """Write the latest row for each id, partitioned by year.

    This removes the old versions and duplicates that a load retains. Returns a summary of each
    written row, with the id's ``n_rows`` and ``n_versions`` before deduplication.
    """
    latest = get_latest_rows(works)
    write_partitioned(latest, output)
    version_counts = (
        works.groupBy("id", "updated_date")
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
    )
    return (
        read_back(latest, output)
        .select("id", *_SUMMARY_COLUMNS)
        .join(version_counts, "id")
    )


def upsert_works(
    table: VersionedTable, lines: DataFrame, initial_works: DataFrame | None = None
) -> DataFrame:
    """Upsert a delivery into a table of current works; return each change's ``id`` and ``action``.

    A work is ``inserted`` if its id is new, or ``updated`` in full if it is strictly newer. The
    first upsert seeds the table from ``initial_works``. New fields are added to the schema. Only
    the affected year partitions are rewritten, unless a type change forces a full rewrite.
    """
    if not table.exists() and initial_works is None:
        raise ValueError(
            f"{table.location} has no version yet, so the loaded works are needed"
        )
    stored = table.read() if table.exists() else initial_works
    schema = evolve_schema("works", stored.schema, lines)
    is_additive = only_adds_fields(stored.schema, schema)
    stored = conform_to_schema(stored, schema)
    upserts = stage(
        get_rows_to_upsert(parse_latest_records(lines, schema), stored, YEAR)
    )
    is_new = F.col("replaces").isNull()

    if table.exists() and is_additive:
        previous_years = upserts.filter(~is_new).select(f"replaces.{YEAR}")
        affected_years = _partition_values(upserts.select(YEAR).union(previous_years))
        existing = stored.filter(_isin_null_safe(YEAR, affected_years))
    else:
        affected_years = None
        existing = get_latest_rows(stored)
    unchanged = existing.join(upserts, "id", "left_anti")
    table.replace(
        unchanged.unionByName(upserts.drop("replaces")), YEAR, only=affected_years
    )
    return upserts.select(
        "id", F.when(is_new, "inserted").otherwise("updated").alias("action")
    )


def update_citation_edges(
    table: CurrentTable, works: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replace the stored edges of works that a delivery adds or updates; return the changed edges.

    An empty table is first seeded from ``works``. Each citing work's edges are stored with their
    version, so an older delivery never overwrites a newer one, and a small delivery writes only
    the works it changes. Read the table with ``read_citation_edges``.
    """
    cited = F.coalesce(distinct_ids("referenced_works"), F.array()).alias("cited")
    if not table.exists():
        table.apply(select_latest(works, "updated_date", cited=cited))
    incoming = parse_latest_records(lines, project_works_schema("referenced_works"))
    with table.changes(
        incoming.select("id", "updated_date", cited), "cited"
    ) as upserts:
        old_ids = F.coalesce("replaces.cited", F.array())
        new_ids = F.col("cited")
        inserts, deletes = (
            _explode_edges(upserts, F.array_except(*arrays)).withColumn(
                "change", F.lit(change)
            )
            for change, arrays in (
                ("insert", (new_ids, old_ids)),
                ("delete", (old_ids, new_ids)),
            )
        )
        changes = stage(inserts.union(deletes))
        table.apply(upserts)
    return changes


def read_citation_edges(table: CurrentTable) -> DataFrame:
    """Read the (``citing_work_id``, ``cited_work_id``) edges stored by ``update_citation_edges``."""
    return _explode_edges(table.read(), F.col("cited"))


def run_latest_versions(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Store the latest row for each work, and report how many rows and versions it replaces."""
    output = output or scratch_path(spark, "current-works")
    return store_latest_versions(read_table(spark, root, "works"), output)


def run_upsert_works(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Upsert ``raw_works`` into ``works`` and list every stored work with its merge action."""
    works, lines = read_tables(spark, root, "works", "raw_works")
    table = VersionedTable(spark, output or scratch_path(spark, "merged-works"))
    actions = upsert_works(table, lines, works)
    merged = table.read().join(actions, "id", "left").fillna({"action": "kept"})
    return merged.select("id", "action", *_SUMMARY_COLUMNS)


def run_update_citation_edges(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Apply ``raw_works`` to the stored citation edges and list the edges that changed."""
    table = CurrentTable(spark, output or scratch_path(spark, "citation-edges"))
    return update_citation_edges(table, *read_tables(spark, root, "works", "raw_works"))


def _explode_edges(works: DataFrame, cited_ids: Column) -> DataFrame:
    return works.select(
        F.col("id").alias("citing_work_id"), F.explode(cited_ids).alias("cited_work_id")
    )


def _partition_values(df: DataFrame) -> list:
    """Collect the distinct values of a partition column, one per partition directory."""
    return [value for (value,) in df.distinct().collect()]


def _isin_null_safe(column: str, values: list) -> Column:
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values
