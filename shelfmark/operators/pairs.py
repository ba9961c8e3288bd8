"""Exact frequent pair mining that avoids a full self-join of large groups.

If two items share k groups, the smallest of these is not among the k - 1 largest groups of either.
Each item can therefore skip its k - 1 largest groups and the pair is still generated. This is the
prefix filter of Chaudhuri, Ganti and Kaushik (2006). It reduces a huge author or reference list
to the few members that are in k lists at least as long. The skipped groups are then looked up for
the candidate pairs only, which makes the counts exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.masks import element_bitmask, bitmask_agg
from shelfmark.operators.packing import (
    MIN_SAVING_FACTOR,
    Combine,
    aggregate_packed_pairs,
    pack_similar_groups,
)
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.skew import find_hot_keys, salted_join, tiled_join
from shelfmark.operators.staging import stage, stage_with_count, stage_with_metrics

# Up to this size, self-joining a group is cheaper than skipping it and looking it up later.
MAX_SMALL_GROUP_SIZE = 64


def frequent_pairs(
    members: DataFrame,
    min_shared: int,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
    **measures: Combine,
) -> DataFrame:
    """Return the pairs of items that share at least ``min_shared`` groups.

    ``members`` has one row per ``group`` and ``item``, and is read several times. ``measures``
    maps additional group-level columns to ``F.sum``, ``F.min`` or ``F.max``, which aggregates
    them over a pair's shared groups. Returns ``item_a`` < ``item_b``, their group counts
    ``groups_a`` and ``groups_b``, the number of ``shared`` groups, and the measures.
    """
    members, measures = members.withColumn("shared", F.lit(1)), {
        "shared": F.sum,
        **measures,
    }
    aggregates = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    large_groups = _summarize_groups(members).filter(
        F.col("size") > max_small_group_size
    )
    large_groups, metrics = stage_with_metrics(
        large_groups, size=F.max("size"), count=F.count("*")
    )
    max_group_size = metrics["size"] or max_small_group_size
    if metrics["count"] >= min_shared:
        members, large_groups = _merge_duplicate_groups(
            members, large_groups, max_group_size, min_shared, aggregates
        )
    saving_factor = max(min_shared, MIN_SAVING_FACTOR)
    packing = metrics["count"] >= saving_factor and pack_similar_groups(
        members, large_groups, max_group_size, saving_factor, measures
    )
    if packing:
        # Like merged groups, packs are excluded from the large groups that can be skipped.
        packs, replaced_groups, max_pack_size = packing
        unpacked = salted_join(
            members, replaced_groups, "group", "left_anti", max_group_size
        )
        members = stage(unpacked.unionByName(packs, allowMissingColumns=True))
        large_groups = large_groups.join(replaced_groups, "group", "left_anti")
        max_group_size = max(max_group_size, max_pack_size)

    large_group_members = salted_join(
        members, large_groups, "group", at_most=max_group_size
    )
    items, metrics = stage_with_metrics(
        _index_frequent_items(members, large_group_members, min_shared),
        groups=F.max("groups"),
    )
    hot_items = find_hot_keys(members, "item", metrics["groups"] or 0)
    indexed_members = stage(
        hot_items.join(members, items.drop("groups"), "item").drop("item")
    )

    prefix_members = indexed_members.filter(
        ~F.array_contains("sat_out", F.col("group")).eqNullSafe(True)
    )
    is_packed = F.col("mask").isNotNull() if packing else F.lit(False)
    cooccurrences = _generate_cooccurrences(
        prefix_members.filter(~is_packed), list(measures), max_group_size
    )
    if packing:
        cooccurrences = cooccurrences.unionByName(
            aggregate_packed_pairs(
                prefix_members.filter(is_packed), measures, max_group_size
            )
        )
    if max_group_size > max_small_group_size:
        lookup = salted_join(
            indexed_members, large_groups, "group", "left_semi", max_group_size
        )
        lookup = stage(lookup.select("group", F.col("number").alias("b"), *measures))
        cooccurrences = cooccurrences.unionByName(
            _recover_skipped_cooccurrences(prefix_members, lookup, max_group_size)
        )

    pairs = cooccurrences.groupBy("a", "b").agg(*aggregates)
    return _join_item_details(pairs.filter(F.col("shared") >= min_shared), items)


def _summarize_groups(members: DataFrame) -> DataFrame:
    """Return each group's ``size``, 128-bit ``content`` fingerprint and MinHash ``least_hash``."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("high", "low")
    ]
    fingerprint = F.struct(*hash_halves).alias("content")
    min_hash = F.min(F.xxhash64("item")).alias("least_hash")
    return members.groupBy("group").agg(
        F.count("*").alias("size"), fingerprint, min_hash
    )


def _merge_duplicate_groups(
    members: DataFrame,
    large_groups: DataFrame,
    max_group_size: int,
    min_shared: int,
    aggregates: list[Column],
) -> tuple[DataFrame, DataFrame]:
    """Merge identical large groups, such as a consortium's author lists, into one representative.

    Only groups with at least ``min_shared`` copies are merged. All their pairs belong in the
    result, so the merged group is removed from the large groups that can be skipped.
    """
    representatives = (
        large_groups.groupBy("size", "content")
        .agg(F.min("group").alias("stand_in"), F.count("*").alias("copies"))
        .filter(F.col("copies") >= min_shared)
    )
    duplicates, count = stage_with_count(
        salted_join(large_groups, representatives, ["size", "content"])
    )
    if not count:
        return members, large_groups
    hot_groups = find_hot_keys(members, "group", max_group_size)
    merged = hot_groups.join(members, duplicates, "group").groupBy(
        F.col("stand_in").alias("group"), "item"
    )
    unmerged = hot_groups.join(members, duplicates, "group", "left_anti")
    return stage(unmerged.unionByName(merged.agg(*aggregates))), large_groups.join(
        duplicates, "group", "left_anti"
    )


def _index_frequent_items(
    members: DataFrame, large_group_members: DataFrame, min_shared: int
) -> DataFrame:
    """Return items in enough groups, each with a surrogate key ``number`` and groups to skip."""
    largest_first = [F.desc("size"), F.desc("group")]
    skipped_groups = (
        top_per_group(large_group_members, ["item"], largest_first, min_shared - 1)
        .groupBy("item")
        .agg(F.collect_list("group").alias("sat_out"))
    )
    masks = large_group_members.groupBy("item").agg(
        bitmask_agg("group").alias("large_groups")
    )
    return (
        members.groupBy("item")
        .agg(F.sum("shared").alias("groups"))
        .filter(F.col("groups") >= min_shared)
        .join(skipped_groups.join(masks, "item"), "item", "left")
        .withColumn("number", F.monotonically_increasing_id())
    )


def _generate_cooccurrences(
    prefix_members: DataFrame, measure_cols: list[str], max_group_size: int
) -> DataFrame:
    """Return one row per pair ``a`` < ``b`` and shared ``group`` that neither item skipped."""
    left = prefix_members.select("group", F.col("number").alias("a"), *measure_cols)
    right = prefix_members.select("group", F.col("number").alias("b"))
    return tiled_join(left, right, "group", max_group_size).filter("a < b")


def _recover_skipped_cooccurrences(
    prefix_members: DataFrame, lookup: DataFrame, max_group_size: int
) -> DataFrame:
    """Return one row per candidate pair and shared ``group`` that either item skipped.

    For each group skipped by one item, a join to ``lookup`` checks whether the other is a member.
    """
    skipped_groups = prefix_members.selectExpr(
        "group", "number AS a", "explode(sat_out) AS missed"
    )
    candidates = prefix_members.selectExpr(
        "group", "number AS b", "large_groups"
    ).dropna()
    return (
        tiled_join(
            skipped_groups.withColumn("bit", element_bitmask("missed")),
            candidates,
            "group",
            max_group_size,
        )
        .filter("a != b AND (large_groups & bit) != 0")
        .selectExpr("missed AS group", "a", "b")
        .join(lookup, ["group", "b"])
        .withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
        .distinct()
    )


def _join_item_details(pairs: DataFrame, items: DataFrame) -> DataFrame:
    measure_cols = [name for name in pairs.columns if name not in ("a", "b")]
    item_details = items.select("number", F.struct("item", "groups"))
    first = F.least("of_a", "of_b")
    second = F.greatest("of_a", "of_b")
    return (
        pairs.join(item_details.toDF("a", "of_a"), "a")
        .join(item_details.toDF("b", "of_b"), "b")
        .select(
            first["item"].alias("item_a"),
            second["item"].alias("item_b"),
            first["groups"].alias("groups_a"),
            second["groups"].alias("groups_b"),
            *measure_cols,
        )
    )
