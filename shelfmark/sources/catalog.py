"""Manage external Parquet tables in the Spark catalog without copying, editing or deleting data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.functions.text import quote_identifier
from shelfmark.operators.staging import scratch_path
from shelfmark.sources.filesystem import Location, join_path
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import count_rows, read_with_merged_schema
from shelfmark.sources.versioned import VersionedTable


class Database:
    """A catalog database, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = self._location_clause(location) if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {location_clause}"
        )

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._full(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._full(table))

    def register(
        self,
        table: str,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create an external table at ``path`` if it does not exist, and discover its partitions.

        If ``schema`` is omitted, it is inferred by merging the schemas of all files.
        """
        if not self.has(table):
            schema = schema or read_with_merged_schema(self.spark, path).schema
            self._create(table, path, schema, [partition_by] if partition_by else [])
        if partition_by:
            self.sync_partitions(table)

    def replace(
        self,
        table: str,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create or replace the table using the current schema and partitions at ``path``.

        A replacement is built under a staging name, so readers never see a partial partition list.
        """
        staging_name = self._free_name(table)
        self.register(staging_name, path, schema, partition_by)
        self._take_over(table, staging_name)

    def attach(self, table: str, path: str) -> None:
        """Point the table at a file, directory, year-partitioned directory or versioned table."""
        versioned_table = VersionedTable(self.spark, path)
        if not versioned_table.exists():
            has_year_partitions = any(
                name.startswith(f"{YEAR}=")
                for name in versioned_table.location.folder_names()
            )
            self.replace(
                table, path, partition_by=YEAR if has_year_partitions else None
            )
            return
        version = versioned_table.version
        schema = StructType.fromJson(version.schema)
        if version.partition_by is None and len(version.folders) == 1:
            self.replace(table, join_path(path, *version.folders), schema)
            return
        partition_cols = [version.partition_by] if version.partition_by else []
        specs = [
            dict(name.split("=") for name in folder.split("/"))
            for folder in version.folders
        ]
        if len({tuple(map(spec.get, partition_cols)) for spec in specs}) < len(specs):
            # A partition has only one location, so appends need an extra partition column.
            partition_cols, schema = [*partition_cols, "written"], schema.add(
                "written", "string"
            )
        staging_name = self._free_name(table)
        self._create(staging_name, path, schema, partition_cols)
        specs_by_path = {
            join_path(path, folder): {column: spec[column] for column in partition_cols}
            for folder, spec in zip(version.folders, specs, strict=True)
        }
        self._add_partitions(staging_name, specs_by_path)
        self._take_over(table, staging_name)

    def forget(self, table: str) -> None:
        """Drop the external table if it exists, leaving its data files in place."""
        if not self.has(table):
            return
        # Dropping a managed table would delete its files.
        if self.spark.catalog.getTable(self._full(table)).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name}.{table} is not an external table and is not replaced"
            )
        self.spark.sql(f"DROP TABLE {self._full(table)}")

    def location(self, table: str) -> str:
        return str(Location(self.spark, self._details(table)["location"]))

    def sync_partitions(self, table: str) -> None:
        """Register new partition directories and drop partitions whose directories are missing."""
        self.spark.sql(f"MSCK REPAIR TABLE {self._full(table)} SYNC PARTITIONS")

    def add_year(self, table: str, year: int, path: str) -> None:
        """Idempotently register one year partition without listing the others.

        Columns found only in this partition's files are added to the table schema.
        """
        self._add_partitions(table, {path: {YEAR: str(year)}})
        if any(
            name.endswith(".parquet")
            for name in Location(self.spark, path).file_names()
        ):
            existing_cols = {name.lower() for name in self.table(table).columns}
            file_schema = read_with_merged_schema(self.spark, path).schema
            if new_fields := StructType(
                [
                    field
                    for field in file_schema
                    if field.name.lower() not in existing_cols
                ]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self._full(table)} ADD COLUMNS ({new_fields.toDDL()})"
                )

    def partition_count(self, table: str) -> int:
        if "partition_columns" not in self._details(table):
            return 0
        return self.spark.sql(f"SHOW PARTITIONS {self._full(table)}").count()

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``rows`` per table, counted via the catalog; null if absent."""
        return count_rows(
            self.spark,
            {table: self.table(table) if self.has(table) else None for table in tables},
        )

    def _details(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self._full(table)} AS JSON").first()[0]
        )

    def _create(
        self, table: str, path: str, schema: StructType, partition_cols: list[str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_cols))})"
            if partition_cols
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._full(table)} ({schema.toNullable().toDDL()})"
            f" USING parquet {partition_clause} {self._location_clause(path)}"
        )

    def _add_partitions(
        self, table: str, specs_by_path: dict[str, dict[str, str]]
    ) -> None:
        """Add partitions from a mapping of directory path to partition column values."""
        clauses = []
        for path, spec in specs_by_path.items():
            spec_sql = ", ".join(
                f"{quote_identifier(name)} = {_quote_sql_literal(value)}"
                for name, value in spec.items()
            )
            clauses.append(f"PARTITION ({spec_sql}) {self._location_clause(path)}")
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self._full(table)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _free_name(self, table: str) -> str:
        staging_name = f"{table}__incoming"
        self.forget(staging_name)
        return staging_name if self.has(table) else table

    def _take_over(self, table: str, name: str) -> None:
        if name != table:
            self.forget(table)
            self.spark.sql(
                f"ALTER TABLE {self._full(name)} RENAME TO {self._full(table)}"
            )

    def _full(self, table: str) -> str:
        return quote_identifier(self.name, table)

    def _location_clause(self, path: str) -> str:
        return f"LOCATION {_quote_sql_literal(str(Location(self.spark, path)))}"


def create_scratch_database(
    spark: SparkSession, label: str | None = None
) -> tuple[Database, str]:
    """Return a database and a new scratch directory for its tables, to run a job in isolation.

    The database is named ``shelfmark_<label>``. Without a label, each call creates a new one.
    """
    scratch_dir = scratch_path(spark, "database")
    return (
        Database(spark, f"shelfmark_{label or uuid.uuid4().hex}", scratch_dir),
        scratch_dir,
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
