"""Convert a snapshot from gzipped JSON Lines to Snappy-compressed Parquet.

An entity's files are read twice, once to infer the schema and once to convert them, or only once
if the schema is known. Total and corrupt record counts are collected during the write.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.errors import CorruptRecordsError, EmptySourceError, ShelfmarkError
from shelfmark.operators.literals import literal_table
from shelfmark.plans.quarantine import quarantine
from shelfmark.plans.status import latest_runs
from shelfmark.session import run_concurrently
from shelfmark.sources.census import infer_schema, infer_schemas
from shelfmark.sources.filesystem import (
    Location,
    escape_glob,
    join_path,
    require_disjoint_paths,
)
from shelfmark.sources.parquet import (
    YEAR,
    sort_for_storage,
    target_large_files,
    write_parquet,
)
from shelfmark.sources.records import is_corrupt, parse_records, record_counts
from shelfmark.sources.registry import REGISTRY, Entity, get_entity
from shelfmark.sources.releases import require_no_release
from shelfmark.sources.run_log import FAILED, RUNNING, SUCCEEDED, RunLog
from shelfmark.sources.schemas import (
    get_validated_fields,
    get_declared_schema,
    kinds_by_path,
    merge_schemas,
)
from shelfmark.sources.snapshot import (
    SMALL_FILE_BYTES,
    list_entity_folders,
    gzip_partition_sizing,
    read_lines,
    read_numbered_lines,
)
from shelfmark.sources.tables import count_rows, read_table, union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionOptions:
    """Options for schema resolution and corrupt record handling.

    ``fields``: ``inferred`` keeps every raw field, at the cost of an extra pass. ``declared``
    keeps only the declared fields. ``pinned`` reuses the schema of the previous conversion under
    ``pinned_root``.

    ``on_corrupt``: ``keep`` writes a corrupt record as a row of nulls, or without its mistyped
    value. ``quarantine`` writes it under ``quarantine_root`` instead. ``fail`` raises before
    the output is modified.

    ``open_objects``: paths of objects with dynamic keys, such as an abstract's inverted index.
    Each is stored as a map with JSON string values instead of one column per key.

    ``source_bytes_per_file``: source bytes per output file, and so per task, for an entity that is
    too large for the file count set in the registry.
    """

    fields: Literal["inferred", "declared", "pinned"] = "inferred"
    pinned_root: str | None = None
    on_corrupt: Literal["keep", "quarantine", "fail"] = "keep"
    quarantine_root: str | None = None
    open_objects: tuple[str, ...] = ()
    source_bytes_per_file: int = 1 << 30

    def __post_init__(self) -> None:
        if self.fields not in ("inferred", "declared", "pinned"):
            raise ValueError(f"Unknown choice of fields: {self.fields}")
        if self.on_corrupt not in ("keep", "quarantine", "fail"):
            raise ValueError(f"Unknown policy for corrupt records: {self.on_corrupt}")
        if (self.fields == "pinned") != (self.pinned_root is not None):
            raise ValueError("fields='pinned' and pinned_root go together")
        if (self.on_corrupt == "quarantine") != (self.quarantine_root is not None):
            raise ValueError("on_corrupt='quarantine' and quarantine_root go together")


DEFAULT_OPTIONS = ConversionOptions()


class InspectedEntity(NamedTuple):
    """An entity's raw records and the schema to merge with its declared schema for parsing."""

    lines: DataFrame
    found: StructType


@dataclass(frozen=True)
class ConversionResult:
    """The result of converting one entity. Schema and counts are None if it failed."""

    entity: Entity
    output: str
    schema: StructType | None = None
    records: int | None = None
    corrupt: int | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(escape_glob(self.output))


def convert_entity(
    spark: SparkSession,
    name: str,
    source: str,
    output: str,
    options: ConversionOptions = DEFAULT_OPTIONS,
    inspected: InspectedEntity | None = None,
) -> ConversionResult:
    """Convert one entity, overwriting any existing output.

    Works are partitioned by publication year; other entities use the registry's file count. A
    source with no records raises ``EmptySourceError`` and leaves the output unchanged.
    """
    entity = get_entity(name)
    require_disjoint_paths(spark, source, output)
    if (
        conflicts := kinds_by_path(get_declared_schema(name)).keys()
        & options.open_objects
    ):
        raise ValueError(
            f"Declared fields of {name} cannot be open objects: {sorted(conflicts)}"
        )
    keep_corrupt = options.on_corrupt != "quarantine"
    with gzip_partition_sizing(spark):
        lines, source_schema = inspected or _inspect_entity(
            spark, name, source, options
        )
        schema = merge_schemas(get_declared_schema(name), source_schema)
        parsed = parse_records(lines, schema, get_validated_fields(name)).drop("line")
        if options.on_corrupt == "fail" and not parsed.filter(is_corrupt()).isEmpty():
            raise CorruptRecordsError(f"{source} holds corrupt records")
        if entity.partition_by:
            with target_large_files(parsed):
                rebalanced = parsed.withColumn(YEAR, F.col("record")[YEAR]).hint(
                    "rebalance", YEAR
                )
                output_schema, counts = _write_with_counts(
                    rebalanced, output, YEAR, keep_corrupt
                )
        else:
            source_bytes = Location(spark, source).usage().size
            num_partitions = max(
                entity.files, math.ceil(source_bytes / options.source_bytes_per_file)
            )
            output_schema, counts = _write_with_counts(
                parsed.repartition(num_partitions), output, None, keep_corrupt
            )

    log.info(
        "%s: %d records read, with %s fields", name, counts["records"], options.fields
    )
    if counts["corrupt"]:
        log.warning("%s: %d corrupt records", name, counts["corrupt"])
    if counts["drifted"]:
        log.warning(
            "%s: %d records lost a value of an unexpected type", name, counts["drifted"]
        )
    if not keep_corrupt:
        numbered_lines = read_numbered_lines(spark, source).withColumn(
            "entity", F.lit(name)
        )
        lines_to_validate = (
            numbered_lines if counts["corrupt"] else numbered_lines.limit(0)
        )
        quarantine(lines_to_validate, join_path(options.quarantine_root, name))
    return ConversionResult(
        entity, output, output_schema, counts["records"], counts["corrupt"]
    )


def convert_entities(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    names: Iterable[str] | None = None,
    options: ConversionOptions = DEFAULT_OPTIONS,
    run_log: RunLog | None = None,
) -> list[ConversionResult]:
    """Convert the named entities concurrently, defaulting to all entities in the registry.

    A failure is logged and returned, and does not stop the other conversions.
    """
    available_entities = list_entity_folders(spark, source_root)
    require_disjoint_paths(spark, source_root, output_root)
    require_no_release(spark, output_root)
    run_log = run_log or RunLog.under(spark, output_root)
    names = dict.fromkeys(
        [entity.name for entity in REGISTRY] if names is None else names
    )
    source_paths = {
        name: join_path(source_root, name)
        for name in names
        if name in available_entities
    }
    inspected = (
        _inspect_small_entities(spark, source_paths, options)
        if options.fields == "inferred"
        else {}
    )

    def try_convert(name: str) -> ConversionResult:
        source = join_path(source_root, name)
        output = join_path(output_root, name)
        try:
            with run_log.run(name):
                result = convert_entity(
                    spark, name, source, output, options, inspected.get(name)
                )
        except Exception as error:
            is_unexpected = not isinstance(error, ShelfmarkError)
            log.error("%s: %s (%s)", name, FAILED, error, exc_info=is_unexpected)
            return ConversionResult(get_entity(name), output, error=error)
        log.info("%s: %s", name, SUCCEEDED)
        return result

    return run_concurrently(spark, try_convert, names)


def conversion_report(
    spark: SparkSession, results: list[ConversionResult]
) -> DataFrame:
    """Report each entity's outcome, with output row counts to reconcile against records read."""
    outcomes = literal_table(
        spark,
        [
            (
                result.entity.name,
                result.entity.table,
                SUCCEEDED if result.succeeded else FAILED,
                result.records,
                result.corrupt,
            )
            for result in results
        ],
        "entity string, table_name string, state string, records bigint, corrupt bigint",
    )
    outputs = {
        result.entity.name: result.read(spark) for result in results if result.succeeded
    }
    output_counts = count_rows(spark, outputs).toDF("entity", "rows_written")
    return outcomes.join(output_counts, "entity", "left")


def read_converted_names(
    spark: SparkSession, results: list[ConversionResult]
) -> DataFrame:
    """Read ``entity``, ``id`` and ``display_name`` from the output of each successful conversion."""
    name_dfs = [
        result.read(spark).select(
            F.lit(result.entity.name).alias("entity"), "id", "display_name"
        )
        for result in results
        if result.succeeded
    ]
    empty_df = literal_table(spark, [], "entity string, id string, display_name string")
    return union_all([empty_df, *name_dfs])


def resume_conversion(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    earlier_runs: DataFrame | None = None,
    options: ConversionOptions = DEFAULT_OPTIONS,
    run_log: RunLog | None = None,
) -> DataFrame:
    """Convert only the entities whose latest run has not succeeded and is not still running.

    The history is the run log plus any ``earlier_runs``, such as a scheduler's own records.
    Returns each entity's ``previous_state``, ``outcome`` and ``rows_written``.
    """
    run_log = run_log or RunLog.under(spark, output_root)
    history = run_log.read()
    if earlier_runs is not None:
        history = history.unionByName(earlier_runs.select(history.columns))
    previous_states = dict(latest_runs(history).select("entity", "state").collect())
    pending = [
        entity.name
        for entity in REGISTRY
        if previous_states[entity.name] not in (SUCCEEDED, RUNNING)
    ]
    results = convert_entities(
        spark, source_root, output_root, pending, options, run_log
    )

    state = F.col("state")
    outcome = F.when(state == SUCCEEDED, "converted").when(state == FAILED, "failed")
    return (
        literal_table(
            spark, previous_states.items(), "entity string, previous_state string"
        )
        .join(conversion_report(spark, results), "entity", "left")
        .withColumn("outcome", outcome.otherwise("skipped"))
        .select("entity", "previous_state", "outcome", "rows_written")
    )


def _inspect_entity(
    spark: SparkSession, name: str, source: str, options: ConversionOptions
) -> InspectedEntity:
    if not Location(spark, source).exists():
        raise EmptySourceError(f"{source} does not exist")
    lines = read_lines(spark, source)
    source_schema = StructType()
    if options.fields == "inferred":
        source_schema = infer_schema(lines, options.open_objects)
    if not source_schema.fields and lines.isEmpty():
        raise EmptySourceError(f"{source} holds no record")
    if options.fields == "pinned":
        source_schema = read_table(spark, options.pinned_root, name).schema
    return InspectedEntity(lines, source_schema)


def _inspect_small_entities(
    spark: SparkSession, source_paths: dict[str, str], options: ConversionOptions
) -> dict[str, InspectedEntity]:
    """Infer the schemas of small entities in one job, since query planning dominates their cost."""

    def read_if_small(name: str) -> DataFrame | None:
        is_small = Location(spark, source_paths[name]).usage().size <= SMALL_FILE_BYTES
        return read_lines(spark, source_paths[name]) if is_small else None

    try:
        with gzip_partition_sizing(spark):
            read_results = zip(
                source_paths,
                run_concurrently(spark, read_if_small, source_paths),
                strict=True,
            )
            lines_by_entity = {
                name: lines for name, lines in read_results if lines is not None
            }
            tagged_dfs = [
                lines.withColumn("entity", F.lit(name))
                for name, lines in lines_by_entity.items()
            ]
            schemas = (
                infer_schemas(union_all(tagged_dfs), options.open_objects)
                if tagged_dfs
                else {}
            )
    except Exception as error:
        log.info(
            "Inferring each entity's fields on its own, to see which one fails: %s",
            error,
        )
        return {}
    return {
        name: InspectedEntity(lines_by_entity[name], schema)
        for name, schema in schemas.items()
    }


def _write_with_counts(
    parsed: DataFrame, output: str, partition_by: str | None, keep_corrupt: bool
) -> tuple[StructType, dict[str, int]]:
    # Count after the shuffle: upstream tasks may run twice when an executor is lost.
    observation = Observation()
    observed = parsed.observe(observation, *record_counts())
    if not keep_corrupt:
        observed = observed.filter(~is_corrupt())
    output_df = observed.select("record.*")
    if partition_by:
        output_df = sort_for_storage(output_df)
    write_parquet(output_df, output, partition_by)
    return output_df.schema, observation.get
