"""Data quality and freshness metrics for each folder of a delivered snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.timestamps import parse_timestamp, version_sort_key
from shelfmark.operators.staging import stage
from shelfmark.sources.records import parse_records
from shelfmark.sources.schemas import project_works_schema
from shelfmark.sources.snapshot import filter_record_lines
from shelfmark.sources.tables import read_line_tables


def audit_delivery(lines: DataFrame) -> DataFrame:
    """Count the ``records`` and data quality issues per entity and folder.

    ``malformed`` lines suggest a truncated download. Parsed records may be ``without_id``,
    ``without_date``, or ``filed_late`` (dated before the folder's partition date). ``latest``
    counts records that are the latest version of their id across the snapshot, so a folder where
    it is 0 has been fully superseded.
    """
    parsed = parse_records(filter_record_lines(lines), project_works_schema())
    is_malformed = F.col("record").isNull().alias("malformed")
    records = stage(parsed.select("entity", "folder", "record.*", is_malformed))
    latest_counts = (
        records.filter(F.col("id").isNotNull())
        .groupBy("entity", "id")
        .agg(
            F.max(F.struct(version_sort_key(records), "folder"))["folder"].alias(
                "folder"
            )
        )
        .groupBy("entity", "folder")
        .agg(F.count("*").alias("latest"))
    )
    partition_date = parse_timestamp(
        F.regexp_extract("folder", r"updated_date=(\d{4}-\d\d-\d\d)", 1)
    )
    return (
        records.groupBy("entity", "folder")
        .agg(
            F.count("*").alias("records"),
            F.count_if("malformed").alias("malformed"),
            F.count_if(F.expr("id IS NULL AND NOT malformed")).alias("without_id"),
            F.count_if(F.expr("updated_date IS NULL AND NOT malformed")).alias(
                "without_date"
            ),
            F.count_if(F.col("updated_date") < partition_date).alias("filed_late"),
        )
        .join(latest_counts, ["entity", "folder"], "left")
        .fillna({"latest": 0})
    )


def run_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count the invalid, late-arriving and latest-version records in each folder of a snapshot."""
    return audit_delivery(read_line_tables(spark, root))
