"""Load a snapshot into a Spark SQL database and refresh it from later monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table
from shelfmark.operators.staging import stage
from shelfmark.plans.bridges import BRIDGES, register_bridges, write_bridges
from shelfmark.plans.convert import (
    DEFAULT_OPTIONS,
    ConversionResult,
    ConversionOptions,
    convert_entities,
)
from shelfmark.sources.amendments import (
    Amendment,
    read_active_amendments,
    record_amendment,
)
from shelfmark.sources.catalog import Database
from shelfmark.sources.filesystem import Location, join_path
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.registry import REGISTRY, WORKS, Entity
from shelfmark.sources.releases import (
    complete_release,
    get_current_folders,
    new_release_path,
    list_superseded_folders,
    invalidate_folder,
)
from shelfmark.sources.run_log import RunLog
from shelfmark.sources.schemas import WORKS_SCHEMA
from shelfmark.sources.tables import union_all
from shelfmark.sources.versioned import VersionedTable

DEFAULT_DATABASE = "scholarly"

_ENTITY_TABLES = [entity.table for entity in REGISTRY]
_BRIDGE_TABLES = [bridge.table for bridge in BRIDGES]


def open_database(
    spark: SparkSession,
    root: str,
    name: str = DEFAULT_DATABASE,
    renewed: str | None = None,
) -> Database:
    """Restore the catalog entries for the database stored under ``root``.

    Entities and bridges are registered with merged schemas, and attached tables and added year
    partitions are restored. Tables that still point to a superseded folder are repointed, which
    completes an interrupted refresh. All tables in the ``renewed`` release are also repointed.
    """
    database = Database(spark, name)
    folders = get_current_folders(spark, root)
    superseded = list_superseded_folders(spark, root)
    amendments = read_active_amendments(spark, root)
    attached_tables = {
        amendment.table for amendment in amendments if amendment.year is None
    }
    for entity in [*REGISTRY, *map(Entity, _BRIDGE_TABLES)]:
        if entity.name not in folders or entity.table in attached_tables:
            continue
        folder = folders[entity.name]
        partition_by = entity.partition_by
        if VersionedTable(spark, folder).exists():
            database.attach(entity.table, folder)
            continue
        # An empty partitioned table has no files to infer the schema from.
        needs_schema = partition_by and not Location(spark, folder).folder_names()
        is_stale = renewed and folder == join_path(
            Location(spark, renewed), entity.name
        )
        if superseded and not is_stale and database.has(entity.table):
            is_stale = database.location(entity.table) in superseded
        register_table = database.replace if is_stale else database.register
        register_table(
            entity.table, folder, WORKS_SCHEMA if needs_schema else None, partition_by
        )
    for amendment in amendments:
        if amendment.year is None:
            database.attach(amendment.table, amendment.path)
        else:
            database.add_year(amendment.table, amendment.year, amendment.path)
    return database


def attach_table(database: Database, root: str, table: str, path: str) -> None:
    """Point a table at files outside the database ``root`` and persist this across sessions."""
    database.attach(table, path)
    record_amendment(database.spark, root, Amendment(table, path))


def register_tables(
    spark: SparkSession, output_root: str, database_name: str
) -> DataFrame:
    """Open the database under ``output_root`` and verify its entity and bridge tables.

    Returns each table's ``rows`` and the number of ``year_partitions`` registered in the catalog.
    """
    database = open_database(spark, output_root, database_name)
    folders = get_current_folders(spark, output_root)
    partition_counts = {
        entity.table: (
            database.partition_count(entity.table) if entity.partition_by else 0
        )
        for entity in [*REGISTRY, *map(Entity, _BRIDGE_TABLES)]
        if entity.name in folders
    }
    return (
        database.row_counts(partition_counts)
        .toDF("entity", "rows")
        .join(
            literal_table(
                spark, partition_counts.items(), "entity string, year_partitions bigint"
            ),
            "entity",
        )
    )


def add_year_partition(
    database: Database, year: int, folder: str, root: str | None = None
) -> DataFrame:
    """Manually add a year partition to works, for use when partition discovery fails.

    If the database ``root`` is given, the partition persists across sessions.
    Returns each year's ``rows_before`` and ``rows_after``, counted by querying the catalog table.
    """
    counts_before = stage(database.table(WORKS.table).groupBy(YEAR).count())
    database.add_year(WORKS.table, year, folder)
    if root is not None:
        record_amendment(database.spark, root, Amendment(WORKS.table, folder, year))
    counts_after = database.table(WORKS.table).groupBy(YEAR).count()
    return (
        counts_before.selectExpr(YEAR, "count AS rows_before", "0 AS rows_after")
        .union(counts_after.selectExpr(YEAR, "0", "count"))
        .groupBy(YEAR)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
    )


def load_snapshot(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    database_name: str,
    options: ConversionOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the initial load: convert and register every entity, and build the bridge tables.

    Returns ``table_name``, ``kind`` and ``rows`` for all tables; an entity that fails to convert
    has no table and a null row count. Folders are overwritten in place, so use
    ``refresh_database`` for a database with active readers.
    """
    results = convert_entities(spark, source_root, output_root, options=options)
    database = Database(spark, database_name)
    failed_entities = [result.entity for result in results if not result.succeeded]
    for entity in failed_entities + [
        Entity(table) for table in _BRIDGE_TABLES if WORKS in failed_entities
    ]:
        invalidate_folder(spark, join_path(output_root, entity.name))
        database.forget(entity.table)
    for table in {
        amendment.table for amendment in read_active_amendments(spark, output_root)
    }:
        if table in _ENTITY_TABLES + _BRIDGE_TABLES:
            record_amendment(spark, output_root, Amendment(table, None))
    _publish(database, results, output_root, is_release=False)
    kind = F.when(F.col("table_name").isin(_BRIDGE_TABLES), "bridge").otherwise(
        "entity"
    )
    counts = database.row_counts(_ENTITY_TABLES + _BRIDGE_TABLES)
    return counts.select("table_name", kind.alias("kind"), "rows")


def refresh_database(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    database_name: str,
    options: ConversionOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run a full refresh from a new snapshot and return ``count_rows_by_table_and_year``.

    Entities and bridges are written to a new folder under ``releases`` before any table is
    repointed. New columns appear and years missing from the snapshot are dropped, while a failed
    entity or an interrupted refresh leaves the old table unchanged. If a refresh is interrupted
    while repointing tables, ``open_database`` completes it. Old folders are never deleted; see
    ``list_superseded_folders``.
    """
    release_path = new_release_path(output_root)
    run_log = RunLog.under(spark, output_root)
    results = convert_entities(
        spark, source_root, release_path, options=options, run_log=run_log
    )
    database = Database(spark, database_name)
    _publish(database, results, release_path, is_release=True)
    return count_rows_by_table_and_year(database)


def count_rows_by_table_and_year(database: Database) -> DataFrame:
    """Count the rows in each table, grouped by publication year for works and the bridges."""
    tables_with_year = [WORKS.table, *_BRIDGE_TABLES]
    tagged_dfs = [
        database.table(table).select(
            F.lit(table).alias("table_name"),
            (F.col(YEAR) if table in tables_with_year else F.lit(None))
            .cast("int")
            .alias(YEAR),
        )
        for table in _ENTITY_TABLES + _BRIDGE_TABLES
        if database.has(table)
    ]
    empty_df = literal_table(database.spark, [], f"table_name string, {YEAR} int")
    return (
        union_all([empty_df, *tagged_dfs])
        .groupBy("table_name", YEAR)
        .agg(F.count("*").alias("rows"))
    )


def _publish(
    database: Database, results: list[ConversionResult], root: str, is_release: bool
) -> None:
    """Write the bridges, mark any release as complete, then repoint all tables in one quick pass."""
    converted = {result.entity: result for result in results if result.succeeded}
    folders = [entity.name for entity in converted]
    works = None
    if WORKS in converted or database.has(WORKS.table):
        works_result = converted.get(WORKS)
        works = (
            works_result.read(database.spark)
            if works_result
            else database.table(WORKS.table)
        )
        write_bridges(works, root)
        folders += _BRIDGE_TABLES
    if is_release:
        complete_release(database.spark, root, folders)
    if works is not None:
        register_bridges(works, database, root)
    for entity, result in converted.items():
        database.replace(
            entity.table, result.output, result.schema, entity.partition_by
        )
