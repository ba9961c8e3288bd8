"""Bitmap packing of large, nearly identical groups, such as a consortium's author lists.

Up to 64 similar groups form one pack, in which each item has a bitmask of the groups containing it.
Item pairs are then generated once per pack instead of once per group, and the bitwise AND of their
masks gives their shared groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.numbering import with_group_row_numbers
from shelfmark.operators.skew import find_hot_keys, salted_join, tiled_join
from shelfmark.operators.staging import stage, stage_with_count, stage_with_metrics

Combine = Callable[[str], Column]

# A pack must reduce the number of generated pairs by at least this factor.
MIN_SAVING_FACTOR = 4

_PACK_SIZE = 64
_ARRAY_AGGREGATES = {
    F.min: F.array_min,
    F.max: F.array_max,
    F.sum: lambda values: F.aggregate(
        values,
        F.get(values, -1),
        lambda total, value: F.coalesce(total + value, total, value),
    ),
}


def pack_similar_groups(
    members: DataFrame,
    large_groups: DataFrame,
    max_group_size: int,
    saving_factor: int,
    measures: Mapping[str, Combine],
) -> tuple[DataFrame, DataFrame, int] | None:
    """Pack the ``large_groups`` that overlap enough, or return None if there are none.

    Similar groups usually have the same MinHash (``least_hash``). Returns the packed rows, the
    groups they replace, and the item count of the largest pack. Each packed row has ``group``,
    ``item``, the item's measures aggregated over its groups, its ``mask`` and per-group ``parts``.
    """
    frequent_hashes = (
        large_groups.groupBy("least_hash")
        .count()
        .filter(F.col("count") >= saving_factor)
    )
    similar_groups, count = stage_with_count(
        salted_join(large_groups, frequent_hashes, "least_hash", "left_semi")
    )
    if not count:
        return None
    group_index = F.col("place") - 1
    assignments = with_group_row_numbers(
        similar_groups, "least_hash", "size", "group"
    ).select(
        "group",
        "size",
        F.struct("least_hash", F.floor(group_index / _PACK_SIZE)).alias("pack"),
        F.expr(f"shiftleft(1L, int((place - 1) % {_PACK_SIZE})) AS bit"),
    )
    assignments = stage(assignments)
    pack_items = stage(
        find_hot_keys(members, "group", max_group_size)
        .join(members, assignments, "group")
        .groupBy("pack", "item")
        .agg(
            *[agg_func(name).alias(name) for name, agg_func in measures.items()],
            F.bit_or("bit").alias("mask"),
            F.collect_list(F.struct("bit", *measures)).alias("parts"),
            F.sum("size").alias("partners"),
            F.min("group").alias("group"),
        )
    )
    selected_packs, metrics = stage_with_metrics(
        pack_items.groupBy("pack")
        .agg(
            F.min("group").alias("group"),
            F.count("*").alias("size"),
            F.avg("partners").alias("met"),
        )
        .filter(F.col("met") >= saving_factor * F.col("size")),
        size=F.max("size"),
    )
    if not metrics["size"]:
        return None
    packs = pack_items.drop("group", "partners").join(
        selected_packs.select("pack", "group"), "pack"
    )
    replaced_groups = assignments.join(selected_packs, "pack", "left_semi").select(
        "group"
    )
    return packs.drop("pack"), replaced_groups, metrics["size"]


def aggregate_packed_pairs(
    packs: DataFrame, measures: Mapping[str, Combine], max_group_size: int
) -> DataFrame:
    """Aggregate measures over shared groups, per pack and pair of item numbers ``a`` < ``b``."""
    left = packs.select("group", F.col("number").alias("a"), "mask", "parts", *measures)
    right = packs.select(
        "group", F.col("number").alias("b"), F.struct("mask", *measures).alias("other")
    )
    shared_mask = F.col("mask").bitwiseAND(F.col("other.mask"))
    pairs = tiled_join(left, right, "group", max_group_size).filter(
        (F.col("a") < F.col("b")) & (shared_mask != 0)
    )

    # Usually one item's groups are a subset of the other's, so the pair can reuse its measures.
    is_subset = (shared_mask == F.col("mask")) | (shared_mask == F.col("other.mask"))
    subset_overlap = {
        name: F.when(shared_mask == F.col("mask"), F.col(name)).otherwise(
            F.col("other")[name]
        )
        for name in measures
    }
    shared_parts = F.filter(
        "parts", lambda part: part["bit"].bitwiseAND(shared_mask) != 0
    )
    partial_overlap = {
        name: _ARRAY_AGGREGATES[agg_func](F.col("parts")[name])
        for name, agg_func in measures.items()
    }
    partial_overlap["shared"] = F.bit_count(shared_mask)
    columns = ["group", "a", "b", *measures]
    subset_overlap = pairs.filter(is_subset).withColumns(subset_overlap)
    partial_overlap = (
        pairs.filter(~is_subset)
        .withColumn("parts", shared_parts)
        .withColumns(partial_overlap)
    )
    return subset_overlap.select(columns).union(partial_overlap.select(columns))
