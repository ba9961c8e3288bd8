"""Incremental conversion of works files as they arrive, without waiting for a full snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.sources.parquet import YEAR, target_large_files
from shelfmark.sources.records import parse_records, record_counts
from shelfmark.sources.schemas import WORKS_VALIDATED_FIELDS, WORKS_SCHEMA
from shelfmark.streaming.running import start

log = logging.getLogger(__name__)

_COUNTS_OBSERVATION = "record_counts"


class BatchReport(NamedTuple):
    batch: int
    records: int
    corrupt: int


def convert_arrivals(
    lines_df: DataFrame,
    output: str,
    every: str | None = None,
    schema: StructType = WORKS_SCHEMA,
) -> StreamingQuery:
    """Parse a stream of lines and append each record exactly once to Parquet partitioned by year.

    Streams cannot infer a schema. To keep undeclared fields, pass the schema of a loaded table.
    """
    # A batch may be one large file decompressed by a single task, so rebalance to parse in parallel.
    records_df = (
        parse_records(
            lines_df.select("line").hint("rebalance"), schema, WORKS_VALIDATED_FIELDS
        )
        .select("record", "fault", F.col("record")[YEAR].alias(YEAR))
        .hint("rebalance", YEAR)
        .observe(_COUNTS_OBSERVATION, *record_counts())
        .select("record.*")
    )
    writer = records_df.writeStream.format("parquet").options(
        path=output, compression="snappy"
    )
    with target_large_files(records_df):
        return start(lines_df.sparkSession, writer.partitionBy(YEAR), output, every)


def iter_batch_reports(query: StreamingQuery) -> Iterator[BatchReport]:
    """Log and yield each batch's total and corrupt record counts until the query terminates."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(1)
        for progress in query.recentProgress:
            counts = progress.observedMetrics.get(_COUNTS_OBSERVATION)
            if counts and progress.batchId > last_batch_id:
                last_batch_id = progress.batchId
                report = BatchReport(
                    last_batch_id, counts["records"], counts["corrupt"]
                )
                level = logging.WARNING if report.corrupt else logging.INFO
                log.log(level, "works, batch %d: %d records read, %d corrupt", *report)
                yield report
