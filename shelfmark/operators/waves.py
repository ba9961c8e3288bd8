"""Iterative propagation of values along graph edges, one frontier at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.staging import stage_with_count
from shelfmark.session import separate_union_tasks, temporary_setting
from shelfmark.sources.tables import union_all

# Iterations within a job reuse the previous one's partitioning and share one shuffle of the edges.
ITERATIONS_PER_JOB = 5
# A job's iterations share the cores, so partitions are coalesced only up to about a million values.
_TASK_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_BYTES = "16m"


def expand_frontiers(
    initial_frontier: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    max_iterations: int,
) -> DataFrame:
    """Apply ``expand`` repeatedly to ``initial_frontier`` and return the union of all frontiers.

    The ``wave`` column holds the iteration number, with 0 for the initial frontier. Stops after
    ``max_iterations``, or earlier once a frontier is empty.
    """
    spark = initial_frontier.sparkSession
    results = [initial_frontier.withColumn("wave", F.lit(0))]
    frontier = initial_frontier
    iteration = 0
    while iteration < max_iterations:
        batch = []
        while len(batch) < ITERATIONS_PER_JOB and iteration < max_iterations:
            frontier = expand(frontier)
            iteration = iteration + 1
            batch.append(frontier.withColumn("wave", F.lit(iteration)))
        is_latest = F.col("wave") == iteration
        # Spark sizes tasks for one iteration, so a task must not process partitions of all of them.
        with separate_union_tasks(spark), temporary_setting(
            spark, _TASK_SETTING, _TASK_BYTES
        ):
            staged, frontier_size = stage_with_count(union_all(batch), is_latest)
        results.append(staged)
        if not frontier_size:
            break
        frontier = staged.filter(is_latest).drop("wave")
    return union_all(results)
