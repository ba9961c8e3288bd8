"""Stream a mirror into a database, evolving entities and schemas as files arrive."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from shelfmark.operators.staging import stage_temporarily
from shelfmark.session import run_concurrently
from shelfmark.sources.catalog import Database
from shelfmark.sources.census import infer_schemas
from shelfmark.sources.evolution import (
    conform_to_schema,
    only_adds_fields,
    find_unknown_type_paths,
    widen_type,
    restore_unknown_types,
)
from shelfmark.sources.filesystem import join_path
from shelfmark.sources.records import parse_records, record_counts
from shelfmark.sources.registry import get_entity
from shelfmark.sources.schemas import (
    UnknownType,
    get_validated_fields,
    get_declared_schema,
    kinds_by_path,
)
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming.running import start

log = logging.getLogger(__name__)


def stream_to_database(
    lines: DataFrame,
    output_path: str,
    database: Database,
    trigger_interval: str | None = None,
    open_objects: Collection[str] = (),
) -> StreamingQuery:
    """Append lines from ``read_line_stream`` to one versioned table per entity, exactly once.

    Schemas are inferred for each micro-batch. Once a batch completes, its rows and fields are
    visible in ``database``, and its record count, corrupt record count and new fields are logged.
    Adding fields needs no rewrite; existing rows are rewritten only when a field changes type.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with stage_temporarily(batch_df.hint("rebalance", "entity")) as staged_df:
            inferred_schemas = infer_schemas(staged_df, open_objects)

            def append_entity(name: str) -> None:
                table = VersionedTable(spark, join_path(output_path, name))
                if table.version.notes.get("batch") != batch_id:
                    entity_df = staged_df.filter(F.col("entity") == name)
                    _append_batch(
                        table, name, entity_df, inferred_schemas[name], batch_id
                    )
                database.attach(get_entity(name).table, join_path(output_path, name))

            entity_names = [
                name for (name,) in staged_df.select("entity").distinct().collect()
            ]
            run_concurrently(spark, append_entity, entity_names)

    entity = F.substring_index("path", "/", 1).alias("entity")
    writer = (
        lines.filter(F.col("path").contains("/")).select(entity, "line").writeStream
    )
    return start(
        lines.sparkSession,
        writer.foreachBatch(process_batch),
        output_path,
        trigger_interval,
    )


def _append_batch(
    table: VersionedTable,
    name: str,
    lines: DataFrame,
    inferred_schema: StructType,
    batch_id: int,
) -> None:
    # Only validated fields have a fixed type. The rest can widen, so their values are never lost.
    fixed_schema = StructType(
        [get_declared_schema(name)[field] for field in get_validated_fields(name)]
    )
    old_schema = StructType([StructField("id", UnknownType()), *fixed_schema])
    if table.exists():
        metadata = table.version.notes
        old_schema = restore_unknown_types(
            StructType.fromJson(metadata["fields"]), metadata["unknown"]
        )
    schema = widen_type(old_schema, inferred_schema, fixed_schema)
    partition_col = get_entity(name).partition_by
    old_types = kinds_by_path(old_schema)
    new_types = kinds_by_path(schema)

    observation = Observation()
    parsed_df = parse_records(lines, schema, get_validated_fields(name)).drop("line")
    if partition_col:
        parsed_df = parsed_df.withColumn(
            partition_col, F.col("record")[partition_col]
        ).hint("rebalance", partition_col)
    records_df = parsed_df.observe(observation, *record_counts()).select("record.*")
    metadata = {
        "batch": batch_id,
        "fields": schema.jsonValue(),
        "unknown": find_unknown_type_paths(schema),
    }
    if not table.exists() or only_adds_fields(old_schema, schema):
        table.append(records_df, partition_col, **metadata)
    else:
        table.replace(
            records_df.union(conform_to_schema(table.read(), schema)),
            partition_col,
            rebalance=False,
            **metadata,
        )

    counts = observation.get
    new_fields = ", ".join(sorted(new_types.keys() - old_types.keys()))
    level = logging.WARNING if counts["corrupt"] else logging.INFO
    message = "%s, batch %d: %d records read, %d corrupt; new fields: %s"
    log.log(
        level,
        message,
        name,
        batch_id,
        counts["records"],
        counts["corrupt"],
        new_fields or "none",
    )
