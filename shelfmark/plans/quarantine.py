"""Quarantine corrupt lines with their source location and failure reason for later repair."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.operators.staging import scratch_path
from shelfmark.sources.parquet import read_back, write_parquet
from shelfmark.sources.records import MALFORMED, is_corrupt, parse_records
from shelfmark.sources.registry import WORKS
from shelfmark.sources.schemas import WORKS_VALIDATED_FIELDS, WORKS_SCHEMA
from shelfmark.sources.snapshot import filter_record_lines
from shelfmark.sources.tables import read_line_tables

log = logging.getLogger(__name__)


def find_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return ``malformed`` records of any entity, and works with a ``mistyped`` year or count."""
    schema = StructType([WORKS_SCHEMA[name] for name in WORKS_VALIDATED_FIELDS])
    return (
        parse_records(filter_record_lines(lines), schema, WORKS_VALIDATED_FIELDS)
        .filter(
            is_corrupt()
            & ((F.col("entity") == WORKS.name) | (F.col("fault") == MALFORMED))
        )
        .select(
            "entity",
            "folder",
            "file_name",
            "line_no",
            F.col("fault").alias("reason"),
            "line",
        )
    )


def quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Write corrupt lines to ``output``, log a warning per entity, and return the written rows."""
    corrupt_lines = find_corrupt_lines(lines)
    write_parquet(corrupt_lines.hint("rebalance"), output)
    quarantined = read_back(corrupt_lines, output)
    for entity, count in sorted(quarantined.groupBy("entity").count().collect()):
        log.warning("%s: %d corrupt records set aside in %s", entity, count, output)
    return quarantined


def run_quarantine(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Quarantine a snapshot's corrupt lines with their source location and failure reason."""
    return quarantine(
        read_line_tables(spark, root), output or scratch_path(spark, "quarantine")
    )
