"""Streaming deduplication."""

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Spark's streaming deduplication shuffles all duplicates of a row to the task that holds its
    state. To limit that shuffle, each task first deduplicates locally within each Arrow batch.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(
        deduplicate_batches, rows.schema.toNullable()
    ).dropDuplicates()
