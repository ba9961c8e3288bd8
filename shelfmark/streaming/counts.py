"""Streaming aggregations over work versions. Read the results with ``tables.read_path``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.works import main_topic_id, reported_citation_count
from shelfmark.operators.relations import with_field
from shelfmark.sources.filesystem import join_path
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import union_all
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming.current import CurrentTable
from shelfmark.streaming.repeats import deduplicate_stream
from shelfmark.streaming.running import start


def count_hourly_updates(
    works: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct version counts, total and retracted, per UTC hour of ``updated_date``."""
    counts_df = (
        works.select("id", "updated_date", "is_retracted")
        .dropna(subset=["id", "updated_date"])
        .transform(deduplicate_stream)
        .groupBy(F.window("updated_date", "1 hour").start.alias("hour_start"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_retracted").alias("retracted_versions"),
        )
    )

    # The table has only one row per hour, so overwrite it in full after each batch.
    def overwrite_counts(batch_df: DataFrame, _batch_id: int) -> None:
        VersionedTable(batch_df.sparkSession, output).replace(batch_df)

    writer = counts_df.writeStream.outputMode("complete").foreachBatch(overwrite_counts)
    return start(works.sparkSession, writer, output, every)


def count_works_by_field(
    works: DataFrame, topics: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of current ``works`` and their ``citations`` per field and year.

    Each work's contribution is stored so it can be subtracted when a newer version arrives. Counts
    are committed first, with the batch ID. If the job stops before committing the contributions,
    the replayed batch finds its ID already recorded and is not double-counted.
    """
    contributions_df = works.select(
        "id",
        "updated_date",
        YEAR,
        main_topic_id().alias("topic_id"),
        reported_citation_count().alias("citations"),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table = VersionedTable(batch_df.sparkSession, output)
        contributions_table = CurrentTable(
            batch_df.sparkSession, join_path(output, "contributions")
        )
        with contributions_table.changes(
            with_field(batch_df, topics), "field_id", YEAR, "citations"
        ) as changes_df:
            if counts_table.version.notes.get("batch") != batch_id:
                counts_table.replace(
                    _apply_count_deltas(counts_table, changes_df), batch=batch_id
                )
            contributions_table.apply(changes_df)

    return start(
        works.sparkSession,
        contributions_df.writeStream.foreachBatch(update_counts),
        output,
        every,
    )


def _apply_count_deltas(
    counts_table: VersionedTable, changes_df: DataFrame
) -> DataFrame:
    superseded_df = changes_df.filter(F.col("replaces").isNotNull()).select(
        "replaces.*"
    )
    delta_dfs = [
        changes_df.selectExpr("field_id", YEAR, "1 AS works", "citations"),
        superseded_df.selectExpr(
            "field_id", YEAR, "-1 AS works", "-citations AS citations"
        ),
    ]
    return (
        union_all(
            [counts_table.read(), *delta_dfs] if counts_table.exists() else delta_dfs
        )
        .groupBy("field_id", YEAR)
        .agg(F.sum("works").alias("works"), F.sum("citations").alias("citations"))
        .filter(F.col("works") > 0)
    )
