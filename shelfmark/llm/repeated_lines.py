"""Remove lines shared by many documents, using an LSM-style index of line hashes.

Each sorted run is a Parquet table of hashes and document counts, bucketed and sorted by hash so
that it can be merged with a batch or other runs without being shuffled. Each batch is anti-joined
against the hashes already known to be repeated, and the rest is written as a level 0 run. A full
level is compacted into a single run at the next level, so a hash is rewritten only once per level.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.columns import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    ascii_lower,
    document_key_columns,
    let,
    text_or_empty,
    join_document_results,
)
from shelfmark.operators.literals import literal_table
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import scratch_path, stage
from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import union_all

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 3

_RUN_SCHEMA = "hash binary, documents bigint"
_RUN_FOLDER_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-\w+")
_SETTINGS_FILE = "settings.json"


class IndexRun(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    folder: str


class LineIndex:
    """Incremental index of each line's document frequency, persisted in ``folder``.

    Reopening a folder resumes from its saved state; incomplete runs are ignored. Counting stops
    at ``min_documents``, so the threshold cannot change after the index is created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS
    ):
        self._spark = spark
        self._folder = Location(spark, folder)
        if not (self._folder / _SETTINGS_FILE).exists():
            settings = {
                "min_documents": min_documents,
                "buckets": get_shuffle_partitions(spark),
            }
            self._folder.create_file(_SETTINGS_FILE, json.dumps(settings))
        settings = json.loads((self._folder / _SETTINGS_FILE).read_text())
        if settings["min_documents"] != min_documents:
            raise ValueError(
                f"{folder} counts up to {settings['min_documents']} documents"
            )
        self._buckets = int(settings["buckets"])
        self._is_repeated = F.col("documents") >= min_documents

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. Other folders are superseded and may be expired."""
        complete_runs = [
            IndexRun(*map(int, match.groups()), name)
            for name in self._folder.folder_names()
            if (match := _RUN_FOLDER_PATTERN.fullmatch(name))
            and (self._folder / name / "_SUCCESS").exists()
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(complete_runs, key=lambda run: (run.first_batch, -run.level)):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Index a batch of new documents, given as the output of ``compute_line_hashes``.

        Batch ids must increase. Replaying an already indexed batch after a restart is a no-op.
        """
        runs = self.runs()
        if runs and batch_id <= runs[-1].last_batch:
            return
        counts = (
            batch.select(
                F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash")
            )
            .groupBy(F.unhex("hash").alias("hash"))
            .agg(F.count("*").alias("documents"))
        )
        for run in runs:
            repeated_hashes = self._read(run).filter(self._is_repeated)
            counts = counts.join(repeated_hashes.hint("merge"), "hash", "left_anti")
        runs.append(self._write(counts, 0, batch_id, batch_id))

        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= RUNS_PER_LEVEL
        ):
            next_level = level_runs[0].level + 1
            first_batch = level_runs[0].first_batch
            runs[-len(level_runs) :] = [
                self._write(self._merged(level_runs), next_level, first_batch, batch_id)
            ]

    def repeated(self) -> DataFrame:
        """Return the ``hash`` of each line seen in at least ``min_documents`` documents so far."""
        return self._merged(self.runs()).filter(self._is_repeated).select("hash")

    def strip(self, documents: DataFrame, line_hashes: DataFrame) -> DataFrame:
        """Remove repeated lines from ``text``, given its hashes from ``compute_line_hashes``."""
        lines = (
            line_hashes.select(
                *DOCUMENT_KEY, F.posexplode("hashes").alias("number", "hash")
            )
            .filter(F.col("hash").isNotNull())
            .withColumn("hash", F.unhex("hash"))
        )
        lines_to_drop = (
            salted_join(lines, stage(self.repeated()), "hash", "left_semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_list("number").alias("numbers"))
        )
        return join_document_results(
            documents, lines_to_drop, lambda match: _drop_lines(match["numbers"])
        )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return literal_table(self._spark, [], _RUN_SCHEMA)
        # The filter forces a row-based union. With bare scans, Spark 4.1 plans as if the union
        # preserved bucketing but actually concatenates the partitions, leaving the sums unmerged.
        tables = [self._read(run).filter(F.col("documents") > 0) for run in runs]
        return (
            union_all(tables).groupBy("hash").agg(F.sum("documents").alias("documents"))
        )

    def _write(
        self, counts: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> IndexRun:
        run = IndexRun(
            level,
            first_batch,
            last_batch,
            f"level-{level}-batches-{first_batch}-{last_batch}-{uuid.uuid4().hex}",
        )
        writer = counts.repartition(self._buckets, "hash").write.format("parquet")
        writer = writer.bucketBy(self._buckets, "hash").sortBy("hash")
        with self._table_name() as name:
            writer.saveAsTable(name, path=str(self._folder / run.folder))
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash)"
                f" SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION :folder",
                {"folder": str(self._folder / run.folder)},
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing through its catalog, so a run is briefly registered as an
        external table.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def compute_line_hashes(documents: DataFrame) -> DataFrame:
    """Return one row per distinct document with its 128-bit line ``hashes``, null for blank lines.

    Lines are normalised before hashing by trimming whitespace and lowercasing ASCII letters.
    """
    trimmed_lines = F.transform(
        _lines(), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    hashes = F.transform(
        trimmed_lines, lambda line: F.when(line != "", F.md5(ascii_lower(line)))
    )
    return documents.select(*document_key_columns(), hashes.alias("hashes")).distinct()


def strip_repeated_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = 4
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from every ``text``.

    Adds ``n_lines`` (the count before removal) and ``n_dropped``. Documents are added to a new
    ``LineIndex`` in ``batches`` batches, and lines are removed only after the last, so the batch
    count does not affect the result.

    Blank lines are always kept. A null or empty text counts as one blank line and is unchanged. A
    line counts once per document, and rows with the same id and text count as one document.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch")
    spark = documents.sparkSession
    index = LineIndex(spark, scratch_path(spark, "line-runs"), min_documents)
    batch_expr = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(batches))
    line_hashes = stage(
        compute_line_hashes(documents)
        .withColumn("batch", batch_expr)
        .sortWithinPartitions("batch")
    )
    for batch_id in range(batches):
        index.add(line_hashes.filter(F.col("batch") == batch_id), batch_id)
    return index.strip(documents, line_hashes)


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _drop_lines(drop_indices: Column) -> Column:
    def concat_remaining(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), drop_indices
        )
        return F.concat_ws("\n", F.transform(keep_indices, lambda i: lines[i]))

    return F.struct(
        F.when(drop_indices.isNull(), F.col("text"))
        .otherwise(let(_lines(), concat_remaining))
        .alias("text"),
        F.array_size(_lines()).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size(drop_indices), F.lit(0))
        .cast("bigint")
        .alias("n_dropped"),
    )
