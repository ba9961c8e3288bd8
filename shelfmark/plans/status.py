"""Report the status of each entity's conversion job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table
from shelfmark.sources.registry import REGISTRY
from shelfmark.sources.run_log import FAILED, NOT_STARTED, SUCCEEDED
from shelfmark.sources.tables import read_table


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the ``state`` and ``execution_seconds`` of the latest run for each registry entity."""
    entities = [(entity.name,) for entity in REGISTRY]
    latest_run = F.max_by(
        F.struct("state", "execution_seconds"), F.struct("started_on", "run_id")
    )
    return (
        literal_table(runs.sparkSession, entities, "entity string")
        .join(runs.groupBy("entity").agg(latest_run.alias("run")), "entity", "left")
        .select("entity", "run.*")
        .fillna({"state": NOT_STARTED})
    )


def job_status(runs: DataFrame) -> DataFrame:
    """Return each entity's ``status``, its ``runtime`` in whole minutes and an ``all_done`` flag."""
    latest = latest_runs(runs)
    all_done = latest.select(
        F.bool_and(F.col("state").isin(SUCCEEDED, FAILED))
    ).scalar()
    return latest.select(
        "entity",
        F.col("state").alias("status"),
        F.expr("coalesce(concat(execution_seconds DIV 60, 'm'), '-')").alias("runtime"),
        all_done.alias("all_done"),
    )


def run_job_status(spark: SparkSession, root: str) -> DataFrame:
    """Show the latest conversion run of each entity from the ``job_runs`` table."""
    return job_status(read_table(spark, root, "job_runs"))
