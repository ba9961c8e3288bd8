"""Profile snapshot fields to pin schemas and detect schema drift before a refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.operators.literals import literal_table
from shelfmark.sources.census import count_values, format_field_path
from shelfmark.sources.registry import LINKED_ENTITIES
from shelfmark.sources.schemas import get_declared_schema, kinds_by_path
from shelfmark.sources.snapshot import filter_record_lines
from shelfmark.sources.tables import read_line_tables, read_named_tables


def profile_snapshot_fields(lines: DataFrame) -> DataFrame:
    """Return each field path, such as ``topics[].id``, with its inferred type and non-null count.

    A path with both integer and fractional values is inferred as ``double``. Any other mix of
    types falls back to ``string``, as does an all-null path.
    """
    return _summarize_fields(_count_value_types(lines)).drop("commonest")


def detect_schema_drift(
    lines: DataFrame, stored_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the paths that are ``new``, ``gone`` or ``retyped`` relative to the stored schemas.

    Entities missing from the snapshot keep their tables, so they report no drift. Paths nested
    under a stored map or string column are ignored. A declared field keeps its type despite
    occasional mismatches, so it only counts as retyped if its most common type is incompatible.
    """
    spark, fields = lines.sparkSession, []
    for entity, schema in stored_schemas.items():
        declared_types = kinds_by_path(get_declared_schema(entity))
        fields += [
            (entity, *field, field[0] in declared_types)
            for field in kinds_by_path(schema).items()
        ]
    stored = literal_table(
        spark, fields, "entity string, path string, stored string, declared boolean"
    )

    counts = _count_value_types(
        lines.filter(F.col("entity").isin(list(stored_schemas)))
    )
    opaque = [
        f"{entity}/{path}"
        for entity, path, dtype, _ in fields
        if dtype in ("map", "string")
    ]
    parents = F.transform(
        "steps", lambda _, depth: format_field_path(F.slice("steps", 1, depth))
    )
    in_opaque_field = F.exists(
        parents, lambda path: F.concat_ws("/", "entity", path).isin(opaque)
    )
    stored_type = F.when(F.col("stored") == "map", "struct").otherwise(F.col("stored"))

    def is_compatible(dtype: Column) -> Column:
        return (dtype == stored_type) | (
            (dtype == "bigint") & (stored_type == "double")
        )

    incoming_type = F.when(F.col("declared"), F.col("commonest")).otherwise(
        F.col("data_type")
    )
    change = (
        F.when(stored_type.isNull(), "new")
        .when(F.col("data_type").isNull(), "gone")
        .when((F.col("filled") > 0) & ~is_compatible(incoming_type), "retyped")
    )
    return (
        _summarize_fields(counts.filter(~in_opaque_field))
        .join(
            stored.join(counts.select("entity").distinct(), "entity"),
            ["entity", "path"],
            "full",
        )
        .select(
            "entity",
            "path",
            change.alias("change"),
            stored_type.alias("stored_type"),
            F.col("data_type").alias("snapshot_type"),
            F.coalesce("filled", F.lit(0)).alias("filled"),
        )
        .filter(F.col("change").isNotNull())
    )


def read_stored_schemas(spark: SparkSession, root: str) -> dict[str, StructType]:
    tables = read_named_tables(spark, root, *LINKED_ENTITIES)
    return {name: df.schema for name, df in tables.items()}


def run_snapshot_fields(spark: SparkSession, root: str) -> DataFrame:
    """List every field in a snapshot with its type and non-null count."""
    return profile_snapshot_fields(read_line_tables(spark, root))


def run_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """List the added fields, dropped fields and type changes in the next snapshot."""
    return detect_schema_drift(
        read_line_tables(spark, root), read_stored_schemas(spark, root)
    )


def _count_value_types(lines: DataFrame) -> DataFrame:
    return count_values(filter_record_lines(lines)).replace("huge", "bigint", "kind")


def _summarize_fields(type_counts: DataFrame) -> DataFrame:
    types = F.col("kinds")
    non_null = F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)
    data_type = (
        F.when(F.array_size(types) == 1, F.get(types, 0))
        .when(types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        type_counts.groupBy("entity", format_field_path().alias("path"))
        .agg(
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.sum("count").alias("occurrences"),
            F.sum(non_null).alias("filled"),
            F.max_by("kind", F.struct(non_null, "kind")).alias("commonest"),
        )
        .select(
            "entity",
            "path",
            data_type.alias("data_type"),
            "occurrences",
            "filled",
            "commonest",
        )
    )
