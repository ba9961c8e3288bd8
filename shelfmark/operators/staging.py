"""Staging of intermediate results as Parquet tables in the cluster's shared checkpoint directory.

A staged result survives executor loss, truncates the lineage of iterative jobs, and has a known
size, which Spark uses to decide whether it is small enough to broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.errors import ShelfmarkError
from shelfmark.operators.skew import salted_join
from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.filesystem import TemporaryFolder, join_path

# Each row block holds up to 2,048 rows.
_ROW_BLOCK_BITS = 11


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without it."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ShelfmarkError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
    return sc.getCheckpointDir()


@lru_cache(maxsize=16)
def _get_session_dir(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent, "shelfmark")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Its data lasts until the application ends."""
    return join_path(
        _get_session_dir(spark, get_checkpoint_dir(spark)),
        f"{label}-{uuid.uuid4().hex}",
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to storage and read them back."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "stage"))


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return stage(rows.observe(observation, *aggregates)), observation.get


def stage_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them (only those matching ``where``, if given) in the same pass."""
    staged, metrics = stage_with_metrics(rows, count=_count(where))
    return staged, metrics["count"]


class BucketedStagingTable:
    """Stages wide ``rows`` so that results can be joined back without shuffling the rows.

    Each block of consecutive rows is stored in one bucket, and the results are shuffled to match.
    Spark only buckets named tables, so this one is registered in the catalog while it is written.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        table_name = f"spark_catalog.default.shelfmark_{uuid.uuid4().hex}"
        self._buckets = get_shuffle_partitions(spark)
        block_id = F.shiftright(F.monotonically_increasing_id(), _ROW_BLOCK_BITS)
        writer = rows.withColumn("_bucket", block_id).write.bucketBy(
            self._buckets, "_bucket"
        )
        writer.saveAsTable(
            table_name, "parquet", path=scratch_path(spark, "stage"), compression="zstd"
        )
        try:
            # A union loses the bucketing if the column is still qualified by the table name.
            self._stored = spark.table(table_name).withColumnRenamed(
                "_bucket", "_stretch"
            )
        finally:
            spark.sql(f"DROP TABLE {table_name}")
        self.rows = self._stored.drop("_stretch")
        self.count = self.rows.count()

    def with_results(self, results: DataFrame, keys: list[str]) -> DataFrame:
        """Emulate a left join of ``rows`` to ``results``, which has at most one row per key."""
        block_keys = self._stored.select("_stretch", *keys).distinct()
        result_structs = results.select(
            *keys, F.struct(results.drop(*keys).columns).alias("_result")
        )
        block_results = salted_join(
            block_keys, result_structs, keys, at_most=self.count
        )
        block_results = block_results.repartition(self._buckets, "_stretch")
        # A window can reuse bucketing on one of its keys, whereas a join would shuffle on all keys.
        result = F.first("_result", ignorenulls=True).over(
            Window.partitionBy("_stretch", *keys)
        )
        return (
            self._stored.unionByName(block_results, allowMissingColumns=True)
            .withColumn("_found", result)
            .filter(F.col("_result").isNull())
            .select(*self.rows.columns, "_found.*")
        )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Like ``stage``, but preserve partitions and their row order for models that rely on them."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


class AppendableStagingTable:
    """An append-only staging table that is read in one scan regardless of the number of batches."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = scratch_path(spark, "parts")
        self._schema: StructType | None = None

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as a new batch and return only that batch."""
        self._schema = rows.schema
        return _write_and_read(rows, join_path(self._path, uuid.uuid4().hex))

    def add_counting(
        self, rows: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``add``, but also count the rows (matching ``where``, if given) in the same pass."""
        observation = Observation()
        return (
            self.add(rows.observe(observation, _count(where))),
            observation.get["count"],
        )

    def read(self) -> DataFrame:
        """Read all batches appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


class IterationStager:
    """Stages the state of an iterative job, deleting each state once the next is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``stage_with_metrics``, but the previously returned state can no longer be read."""
        observation = Observation()
        rows = rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
        temp_dir = TemporaryFolder(
            self._spark, get_checkpoint_dir(self._spark), "shelfmark"
        )
        state = _write_and_read(rows, join_path(temp_dir, "stage"))
        if self._folder is not None:
            self._folder.remove()
        self._folder = temp_dir
        return state, observation.get


@contextmanager
def stage_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` and delete them on exit, so long-running jobs do not accumulate files."""
    spark = rows.sparkSession
    with TemporaryFolder(spark, get_checkpoint_dir(spark), "shelfmark") as temp_dir:
        yield _write_and_read(rows, join_path(temp_dir, "stage"))


def _count(where: Column | None) -> Column:
    return (F.count("*") if where is None else F.count_if(where)).alias("count")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
