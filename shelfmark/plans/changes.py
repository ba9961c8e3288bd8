"""Change detection between stored tables and an incoming snapshot, and across work versions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import quote_identifier
from shelfmark.operators.literals import literal_table
from shelfmark.operators.numbering import with_row_numbers
from shelfmark.operators.staging import stage
from shelfmark.operators.versions import select_latest
from shelfmark.plans.updates import parse_latest_records
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.registry import LINKED_ENTITIES, WORKS
from shelfmark.sources.schemas import project_works_schema
from shelfmark.sources.snapshot import filter_record_lines
from shelfmark.sources.tables import (
    read_line_tables,
    read_named_tables,
    read_table,
    read_tables,
    union_all,
)

COMPARED_FIELDS = ("cited_by_count", "publication_year", "referenced_works", "title")


def snapshot_diff(works: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the works a snapshot ``added``, ``removed`` or ``changed``, with the changed fields."""
    incoming = parse_latest_records(lines, project_works_schema(*COMPARED_FIELDS))
    return _diff_latest_records(works, incoming, COMPARED_FIELDS).select(
        "id",
        "change",
        "changed_fields",
        F.col("old.cited_by_count").alias("old_cited_by_count"),
        F.col("new.cited_by_count").alias("new_cited_by_count"),
    )


def entity_changes(
    stored_tables: Mapping[str, DataFrame], lines: DataFrame
) -> DataFrame:
    """Diff tables keyed by entity name, like ``snapshot_diff`` but across all stored columns.

    Previews changes such as author renames, institution moves and publisher sales before a refresh.
    An entity with no incoming records reports no changes, since a refresh keeps its table.
    """
    incoming_entities = {
        entity
        for (entity,) in filter_record_lines(lines)
        .select("entity")
        .distinct()
        .collect()
    }
    output_schema = "entity string, id string, change string, changed_fields string"
    diffs = [literal_table(lines.sparkSession, [], output_schema)]
    for entity, stored in stored_tables.items():
        if entity not in incoming_entities:
            continue
        if "updated_date" not in stored.columns:
            stored = stored.withColumn("updated_date", F.lit(None).cast("timestamp"))
        incoming = parse_latest_records(
            lines.filter(F.col("entity") == entity), stored.schema
        )
        compared_fields = sorted(set(stored.columns) - {"id", "updated_date"})
        diff = _diff_latest_records(stored, incoming, compared_fields)
        diffs.append(
            diff.select(F.lit(entity).alias("entity"), "id", "change", "changed_fields")
        )
    return union_all(diffs)


def work_history(works: DataFrame) -> DataFrame:
    """Return each work version with its validity interval (SCD Type 2) for as-of queries.

    ``valid_to`` is null for the latest version, and ``changed_fields`` is null for the first.
    Versions are numbered in one distributed sort and self-joined on adjacent row numbers, so the
    versions of one work need not fit in a single task.
    """
    versions = works.filter(F.col("id").isNotNull()).select(
        "id", "updated_date", *COMPARED_FIELDS
    )
    versions = versions.dropDuplicates(["id", "updated_date"]).orderBy(
        "id", "updated_date"
    )
    versions = with_row_numbers(stage(versions), "number")
    versions = versions.select(
        "id", "number", "updated_date", _as_struct(COMPARED_FIELDS, "new")
    )
    previous_versions = versions.selectExpr("id", "number + 1 AS number", "new AS old")
    next_versions = versions.selectExpr(
        "id", "number - 1 AS number", "updated_date AS valid_to"
    )
    return (
        versions.join(previous_versions, ["id", "number"], "left")
        .join(next_versions, ["id", "number"], "left")
        .select(
            "id",
            F.col("updated_date").alias("valid_from"),
            "valid_to",
            "new.title",
            f"new.{YEAR}",
            "new.cited_by_count",
            _changed_fields(COMPARED_FIELDS),
        )
    )


def run_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """List the works that ``raw_works`` adds to, removes from or changes in ``works``."""
    return snapshot_diff(*read_tables(spark, root, "works", "raw_works"))


def run_entity_changes(spark: SparkSession, root: str) -> DataFrame:
    """List the authors and lookup entities that the next snapshot adds, removes or changes."""
    return entity_changes(
        read_referenced_entities(spark, root), read_line_tables(spark, root)
    )


def run_work_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the validity interval and changed fields for each version of each work."""
    return work_history(read_table(spark, root, "works"))


def read_referenced_entities(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the tables under ``root`` that works reference, keyed by entity name."""
    return read_named_tables(
        spark, root, *(name for name in LINKED_ENTITIES if name != WORKS.name)
    )


def _diff_latest_records(
    stored: DataFrame, incoming: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per id whose latest ``old`` and ``new`` values of ``fields`` differ."""
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        select_latest(stored, old=_as_struct(fields, "old"))
        .join(incoming.select("id", _as_struct(fields, "new")), "id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select("*", change_type.alias("change"), _changed_fields(fields))
    )


def _as_struct(fields: Sequence[str], name: str) -> Column:
    return F.struct(*map(quote_identifier, fields)).alias(name)


def _changed_fields(fields: Sequence[str]) -> Column:
    old, new = F.col("old"), F.col("new")
    names = F.concat_ws(
        ",", *[F.when(~old[name].eqNullSafe(new[name]), name) for name in fields]
    )
    return F.when(old.isNotNull() & new.isNotNull(), names).alias("changed_fields")
