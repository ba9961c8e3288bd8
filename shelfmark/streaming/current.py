"""A table of current works, upserted from versions that may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.skew import MAX_LOOKUPS, filter_by_keys
from shelfmark.operators.staging import stage_temporarily
from shelfmark.operators.versions import get_latest_rows, get_rows_to_upsert
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming.running import start

_LAYER = "layer"
_BASE_LAYER = "base"
_RECENT_LAYER = "recent"


class CurrentTable:
    """A merge-on-read table with one row per id, so small batches avoid a full table rewrite.

    Batches are upserted into a small recent layer whose rows override the base layer. Once the
    cumulative bytes written to it reach the size of the base, both are compacted into a new base.
    Always read through this class, as the underlying folders still contain superseded rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return _upsert_by_id(self._layer(_BASE_LAYER), self._layer(_RECENT_LAYER))

    @contextmanager
    def changes(
        self, batch_df: DataFrame, *previous_columns: str
    ) -> Iterator[DataFrame]:
        """Yield batch rows that are new or newer than the stored rows; see ``get_rows_to_upsert``."""
        with stage_temporarily(get_latest_rows(batch_df)) as incoming_df:
            existing_df = (
                self._table.read() if self._table.exists() else incoming_df.limit(0)
            )
            matched_df = _filter_by_ids(existing_df, incoming_df.select("id"))
            with stage_temporarily(
                get_rows_to_upsert(incoming_df, matched_df, *previous_columns)
            ) as changes_df:
                yield changes_df

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert the changed rows into the table by id."""
        table = self._table
        updates_df = changes_df.drop("replaces")
        if not table.exists():
            self._write(updates_df, _BASE_LAYER)
            return
        bytes_written = table.version.notes.get("written", 0) + table.partition_bytes(
            _RECENT_LAYER
        )
        if bytes_written < table.partition_bytes(_BASE_LAYER):
            self._write(
                _upsert_by_id(self._layer(_RECENT_LAYER), updates_df),
                _RECENT_LAYER,
                bytes_written,
            )
        else:
            self._write(_upsert_by_id(self.read(), updates_df), _BASE_LAYER)

    def _write(self, df: DataFrame, layer: str, bytes_written: int = 0) -> None:
        """Overwrite the recent layer, or replace both layers with a new base."""
        target_partitions = [_RECENT_LAYER] if layer == _RECENT_LAYER else None
        df = df.withColumn(_LAYER, F.lit(layer)).sortWithinPartitions(_LAYER, "id")
        self._table.replace(
            df, _LAYER, target_partitions, rebalance=False, written=bytes_written
        )

    def _layer(self, name: str) -> DataFrame:
        return self._table.read().filter(F.col(_LAYER) == name).drop(_LAYER)


def upsert_current_works(
    works: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of work versions into the ``CurrentTable`` at ``output``.

    Only a strictly newer version replaces a row, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = CurrentTable(batch_df.sparkSession, output)
        with table.changes(batch_df) as changes_df:
            table.apply(changes_df)

    return start(
        works.sparkSession, works.writeStream.foreachBatch(upsert_batch), output, every
    )


def _filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter to the given ids. Files are sorted by id, so small batches skip most Parquet pages."""
    lookup_ids = [value for (value,) in ids_df.take(MAX_LOOKUPS + 1)]
    if len(lookup_ids) <= MAX_LOOKUPS:
        return filter_by_keys(df, "id", lookup_ids)
    return df.join(ids_df, "id", "left_semi")


def _upsert_by_id(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return existing_df.join(updates_df.select("id"), "id", "left_anti").unionByName(
        updates_df
    )
