"""Joins for skewed data, where a few keys account for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Many jobs here join against an aggregate on the same key, which AQE does not split, so they use
salting: a hot key's rows are spread over several tasks and the matching rows are replicated to
each. The choice of hot keys affects only partitioning, never the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import quote_identifier
from shelfmark.operators.literals import literal_table
from shelfmark.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.shelfmark.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Caps the keys collected and broadcast. Any key beyond the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# In a many-to-many join, each tile has about this many rows of a key from each side.
TILE_ROWS = 2_500
# About 30 MB as a hash table.
MAX_BROADCAST_NUMBERS = 1_000_000
# For up to this many keys, use predicate pushdown on file statistics instead of a join.
MAX_LOOKUPS = 200

_SAMPLES_PER_HOT_KEY = 100
_UNHASHABLE = re.compile("map<|variant")

Keys = str | Sequence[str]


@dataclass(frozen=True)
class HotKeys:
    """Maps the hash of each hot key to its number of salt buckets."""

    parts: Mapping[int, int] = field(default_factory=dict)

    def __or__(self, other: HotKeys) -> HotKeys:
        """Return the union of both sets of hot keys."""
        return HotKeys(Counter(self.parts) | Counter(other.parts))

    def join(
        self,
        many: DataFrame,
        few: DataFrame,
        on: Keys,
        how: str = "inner",
        by: Keys = (),
    ) -> DataFrame:
        """Run a salted ``many.join(few, on, how)`` where only ``many`` is skewed; see ``dealt``."""
        keys = _normalize_join_keys(on)
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join would repeat the copied rows")
        if not self.parts:
            return many.join(few, keys, how)
        _require_same_types(many, few, keys)
        salt_col = _free_name("_salt", many, few)
        salted = self.dealt(many, keys, salt_col, by)
        replicated = self.copied(few, keys, salt_col)
        return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)

    def among(self, many: DataFrame, numeric_keys: DataFrame, count: int) -> DataFrame:
        """Semi-join ``many`` to ``count`` numeric keys, pushing down or broadcasting small sets."""
        if count <= MAX_LOOKUPS:
            return filter_by_keys(
                many,
                numeric_keys.columns[0],
                [key for (key,) in numeric_keys.collect()],
            )
        if count <= MAX_BROADCAST_NUMBERS:
            return many.join(
                F.broadcast(numeric_keys), numeric_keys.columns, "left_semi"
            )
        return self.join(many, numeric_keys, numeric_keys.columns, "left_semi")

    def dealt(
        self, rows: DataFrame, on: Keys, salt_col: str = "_salt", by: Keys = ()
    ) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is a hash of the ``by`` columns (default: all hashable columns), so task retries
        are deterministic.
        """
        if not self.parts:
            return rows.withColumn(salt_col, F.lit(0))
        hashable_cols = [
            quote_identifier(name)
            for name, dtype in rows.dtypes
            if not _UNHASHABLE.search(dtype)
        ]
        row_hash = F.hash(*(_normalize_join_keys(by) or hashable_cols))
        return self._salted(
            rows,
            on,
            salt_col,
            lambda num_salts: F.when(
                num_salts > 1, F.pmod(row_hash, num_salts)
            ).otherwise(0),
        )

    def copied(self, rows: DataFrame, on: Keys, salt_col: str = "_salt") -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.parts:
            return rows.withColumn(salt_col, F.lit(0))
        return self._salted(
            rows,
            on,
            salt_col,
            lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1)),
        )

    def _salted(
        self,
        rows: DataFrame,
        on: Keys,
        salt_col: str,
        salt_func: Callable[[Column], Column],
    ) -> DataFrame:
        """Add a salt column by applying ``salt_func`` to the number of salts for each row's key."""
        hash_col = _free_name("_hash", rows)
        num_salts_col = _free_name("_parts", rows)
        hot_keys = literal_table(
            rows.sparkSession,
            self.parts.items(),
            f"{hash_col} bigint, {num_salts_col} int",
        )
        return (
            rows.withColumn(hash_col, F.xxhash64(*_normalize_join_keys(on)))
            .join(F.broadcast(hot_keys), hash_col, "left")
            .withColumn(salt_col, salt_func(F.coalesce(num_salts_col, F.lit(1))))
            .drop(hash_col, num_salts_col)
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def filter_by_keys(rows: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Filter to a short list of key values, allowing data skipping in files sorted by ``key``."""
    # Spark pushes IN lists of up to ten values down to Parquet as is, longer ones only as a range.
    predicates = [
        F.col(key).isin(values[start : start + 10])
        for start in range(0, len(values), 10)
    ]
    return rows.filter(reduce(or_, predicates, F.lit(False)))


def find_hot_keys(
    rows: DataFrame, on: Keys, at_most: int | None = None, threshold: int | None = None
) -> HotKeys:
    """Sample the key columns to estimate which keys have more than ``threshold`` rows.

    ``at_most`` is an optional upper bound on rows per key. If it does not exceed the threshold,
    the scan is skipped.
    """
    threshold = threshold or get_hot_key_threshold(rows.sparkSession)
    if at_most is not None and at_most <= threshold:
        return HotKeys()
    sample_threshold = min(threshold, _SAMPLES_PER_HOT_KEY)
    hot_key_counts = (
        rows.select(_normalize_join_keys(on))
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(F.xxhash64(*_normalize_join_keys(on)))
        .count()
        .filter(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return HotKeys(
        {
            key_hash: math.ceil(sample_count / sample_threshold)
            for key_hash, sample_count in hot_key_counts
        }
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    on: Keys,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Detect hot keys in ``many`` and salt them for the join. Its key columns are read twice."""
    return find_hot_keys(many, on, at_most).join(many, few, on, how)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, at_most: int | None = None
) -> DataFrame:
    """Run a many-to-many inner join, with ``at_most`` as an optional bound on rows per key.

    The cross product of each hot key is split into square tiles that are spread across tasks.
    """
    spark = left.sparkSession
    keys = _normalize_join_keys(on)
    tile_size = min(TILE_ROWS, get_hot_key_threshold(spark))
    left_hot_keys, right_hot_keys = (
        find_hot_keys(table, keys, at_most, tile_size) for table in (left, right)
    )
    tile_keys = keys
    if left_hot_keys.parts or right_hot_keys.parts:
        _require_same_types(left, right, keys)
        tile_keys = [*keys, "_row", "_column"]
        left = right_hot_keys.copied(
            left_hot_keys.dealt(left, keys, "_row"), keys, "_column"
        )
        right = left_hot_keys.copied(
            right_hot_keys.dealt(right, keys, "_column"), keys, "_row"
        )
    # Use a fixed partition count because Spark sizes tasks by the join's input, not its output.
    left = left.repartition(get_shuffle_partitions(spark), *tile_keys)
    return left.join(right.hint("merge"), tile_keys).drop("_row", "_column")


def _normalize_join_keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _free_name(name: str, *tables: DataFrame) -> str:
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name += "_"
    return name


def _require_same_types(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise TypeError(f"Both sides need the same types in {keys} to hash alike")
