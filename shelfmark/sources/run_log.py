"""Run history for conversions.

Each run writes one small JSON file when it starts and another when it ends. Concurrent conversions
therefore never share a file, and entries for completed runs survive if a load is killed.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table
from shelfmark.sources.filesystem import Location, join_path

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
RUNNING = "RUNNING"
STOPPED = "STOPPED"
TIMEOUT = "TIMEOUT"
NOT_STARTED = "NOT STARTED"

RUN_SCHEMA = "run_id bigint, entity string, state string, started_on timestamp, execution_seconds bigint"
DEFAULT_TIMEOUT = timedelta(hours=24)


class RunLog:
    """A file-based run log. Runs still unfinished after ``timeout`` are reported as timed out."""

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = DEFAULT_TIMEOUT
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._timeout = timeout

    @classmethod
    def under(
        cls, spark: SparkSession, output_root: str, timeout: timedelta = DEFAULT_TIMEOUT
    ) -> RunLog:
        """Return the default run log for conversions that write to ``output_root``."""
        return cls(spark, join_path(output_root, "run-log"), timeout)

    @contextmanager
    def run(self, entity: str) -> Iterator[None]:
        """Log the enclosed block as one run of ``entity``, even if it fails or is interrupted."""
        started_on = datetime.now(timezone.utc)
        timer_start = time.monotonic()
        run_info = {
            "run_id": time.time_ns(),
            "entity": entity,
            "started_on": started_on.isoformat(),
        }
        self._add({**run_info, "state": RUNNING})
        state = STOPPED
        try:
            yield
            state = SUCCEEDED
        except Exception:
            state = FAILED
            raise
        finally:
            self._add(
                {
                    **run_info,
                    "state": state,
                    "execution_seconds": int(time.monotonic() - timer_start),
                }
            )

    def read(self) -> DataFrame:
        """Return one row per run, with schema ``RUN_SCHEMA``."""
        if not self._folder.exists():
            return literal_table(self._spark, [], RUN_SCHEMA)
        is_timed_out = F.col("started_on") < F.lit(
            datetime.now(timezone.utc) - self._timeout
        )
        final_state = F.max(F.nullif("state", F.lit(RUNNING)))
        return (
            self._spark.read.schema(RUN_SCHEMA)
            .json(str(self._folder))
            .groupBy("run_id", "entity", "started_on")
            .agg(
                F.coalesce(
                    final_state, F.when(is_timed_out, TIMEOUT).otherwise(RUNNING)
                ).alias("state"),
                F.max("execution_seconds").alias("execution_seconds"),
            )
            .select("run_id", "entity", "state", "started_on", "execution_seconds")
        )

    def _add(self, entry: dict) -> None:
        file_name = f"{entry['run_id']}-{entry['entity']}-{entry['state'].lower()}.json"
        self._folder.create_file(file_name, json.dumps(entry) + "\n")
