"""Deduplication of versioned tables to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import quote_identifier
from shelfmark.functions.timestamps import version_sort_key


def get_latest_rows(
    rows: DataFrame, tie_breakers: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the full latest row for each non-null id, with any ``aggregates`` over all its rows.

    Ties on ``updated_date`` are resolved by taking the row with the greatest ``tie_breakers``.
    """
    sort_key = (
        F.struct(version_sort_key(rows), *tie_breakers)
        if tie_breakers
        else version_sort_key(rows)
    )
    values = F.struct(
        *[F.col(quote_identifier(name)) for name in rows.columns if name != "id"]
    )
    return _aggregate_latest_by_id(rows, values, sort_key, aggregates)


def select_latest(rows: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Select ``id`` and the given columns from the latest row for each non-null id.

    The columns are projected before the shuffle to avoid shuffling entire rows.
    """
    values = F.struct(*columns, *[value.alias(name) for name, value in derived.items()])
    return _aggregate_latest_by_id(rows, values, version_sort_key(rows), {})


def get_rows_to_upsert(
    incoming: DataFrame, stored: DataFrame, *previous_cols: str
) -> DataFrame:
    """Return incoming rows (one per id) that are new or strictly newer than every stored version.

    The added ``replaces`` struct holds the ``previous_cols`` of the version that a row
    supersedes. It is null for new ids.
    """
    latest_stored = select_latest(
        stored,
        replaces=F.struct(version_sort_key(stored).alias("order"), *previous_cols),
    )
    return incoming.join(latest_stored, "id", "left").filter(
        F.col("replaces").isNull()
        | (version_sort_key(incoming) > F.col("replaces.order"))
    )


def _aggregate_latest_by_id(
    rows: DataFrame, values: Column, sort_key: Column, aggregates: dict[str, Column]
) -> DataFrame:
    # Use an aggregate rather than a window so each task deduplicates its ids before the shuffle.
    return (
        rows.filter(F.col("id").isNotNull())
        .withColumns({"_values": values, "_order": sort_key})
        .groupBy("id")
        .agg(
            F.max_by("_values", "_order").alias("_latest"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select("id", "_latest.*", *aggregates)
    )
