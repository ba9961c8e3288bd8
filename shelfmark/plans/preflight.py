"""Preflight checks to run on a snapshot before starting an hours-long conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table
from shelfmark.sources.filesystem import Location
from shelfmark.sources.registry import REGISTRY
from shelfmark.sources.snapshot import list_entity_folders, list_data_files


def preflight(spark: SparkSession, source_root: str) -> DataFrame:
    """Count the data files, other files, folders and bytes of each expected or delivered entity.

    Use it to find missing entities, unknown entities and incomplete downloads. Raises
    ``EmptySourceError`` if the root is missing or has no subfolders.
    """
    root = Location(spark, source_root)
    file_counts = {
        name: (root / name).usage().files
        for name in list_entity_folders(spark, source_root)
    }
    expected_entities = {entity.name for entity in REGISTRY}
    entities = literal_table(
        spark,
        [
            (
                name,
                name in expected_entities,
                name in file_counts,
                file_counts.get(name, 0),
            )
            for name in sorted(expected_entities | file_counts.keys())
        ],
        "entity string, in_registry boolean, has_folder boolean, files bigint",
    )
    data_file_stats = (
        list_data_files(spark, source_root)
        .groupBy("entity")
        .agg(
            F.count("*").alias("data_files"),
            F.count_distinct("folder").alias("data_folders"),
            F.sum("bytes").alias("data_bytes"),
        )
    )
    return (
        entities.join(data_file_stats, "entity", "left")
        .fillna(0)
        .select(
            "entity",
            "in_registry",
            "has_folder",
            "data_files",
            (F.col("files") - F.col("data_files")).alias("other_files"),
            "data_folders",
            "data_bytes",
        )
    )
