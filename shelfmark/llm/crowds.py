"""Exact similarity search for edges that the LSH forest may miss in dense buckets.

When a root bucket holds more sets than fit in a region, not all of its pairs become candidates.
Sets that fall in several such buckets form a dense cluster (the ``crowd`` column) of variants of
one text. Most of a cluster is already connected through forest neighbours, and shingle counts prune
the members with too much unique text to match any other. Of the rest, only those outside the
largest component are compared with the others. Comparisons run in tiles of bounded size, and each
tile returns a spanning forest rather than all matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.forest import MIN_DEPTH
from shelfmark.operators.components import connected_components, find_local_components
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count
from shelfmark.session import get_shuffle_partitions

# Target block size in shingles, including an overhead of _MEMBER_WEIGHT per member.
BLOCK_WEIGHT = 500_000
_MEMBER_WEIGHT = 300
_SHINGLES_PER_PRODUCT = 2_048


def find_dense_buckets(regions: DataFrame) -> DataFrame | None:
    """Return ``doc_id`` and ``crowd`` for sets in two or more dense root buckets.

    Returns None if there are no such sets. A common passage can put a set in a single dense bucket.
    Two sets with similarity 0.8 share fewer than two roots only once in 20,000 cases, so that set's
    duplicates are found through other buckets.
    """
    dense_sets, num_sets = stage_with_count(
        regions.filter(F.col("depth") > MIN_DEPTH)
        .groupBy("doc_id")
        .agg(F.collect_list("root").alias("roots"))
        .filter(F.array_size("roots") > 1)
        .withColumn("node", F.array_min("roots"))
    )
    if not num_sets:
        return None
    root_components = connected_components(
        dense_sets.select("node", F.explode("roots"))
    )
    members = salted_join(
        dense_sets.select("doc_id", "node"), root_components, "node", at_most=num_sets
    )
    return stage(members.select("doc_id", F.col("component").alias("crowd")))


def find_missing_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find edges between the connected components of each dense cluster.

    ``members`` has ``set_id``, ``n_shingles``, ``crowd`` and the current ``component``, and
    ``shingle_sets`` has the ``shingles`` of each ``set_id``.
    """
    members, num_members = stage_with_count(members)
    candidates = stage(
        salted_join(
            members, _plan_block_layouts(members), "crowd", "left_semi", num_members
        )
    )
    members, num_members = stage_with_count(
        filter_linkable_members(candidates, shingle_sets, threshold_pct)
    )
    members_with_layout = salted_join(
        members, _plan_block_layouts(members), "crowd", at_most=num_members
    )

    # The core is the largest component. Non-core blocks are numbered first and paired with every
    # block; core blocks are paired only with non-core blocks.
    is_non_core = F.col("component") != F.col("core")
    non_core_blocks = F.col("strays")
    core_blocks = F.col("cores")
    set_id = F.col("set_id")
    block = F.when(is_non_core, F.pmod(set_id, non_core_blocks)).otherwise(
        non_core_blocks + F.pmod(set_id, core_blocks)
    )
    num_tiles = F.when(is_non_core, non_core_blocks + core_blocks).otherwise(
        non_core_blocks
    )
    tile_keys = ["crowd", "row", "column"]
    return (
        members_with_layout.join(shingle_sets, "set_id")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
        .select(*tile_keys, "block", "component", "shingles")
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold_pct),
            "doc_id bigint, other bigint",
        )
    )


def filter_linkable_members(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the members that could match another in their cluster, without generating pairs.

    A shingle unique to one member cannot be in any intersection. The remaining shingles bound a
    set's overlap, and therefore the size of the largest set it can match (its ``reach``). Two sets
    can match only if neither is larger than the other's ``reach``.
    """
    unique_shingle_counts = (
        members.join(shingle_sets, "set_id")
        .select("crowd", "set_id", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_holder"))
        .filter("set_id = last_holder")
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    max_size_expr = f"{100 + threshold_pct} * (n_shingles - coalesce(private, 0)) DIV {threshold_pct} - n_shingles"
    member_bounds, num_members = stage_with_count(
        members.join(unique_shingle_counts, "set_id", "left").withColumn(
            "reach", F.expr(max_size_expr)
        )
    )

    # One row per cluster and set size, so the window is bounded by text length, not cluster size.
    size_window = Window.partitionBy("crowd").orderBy("size")
    bounds_by_size = (
        member_bounds.selectExpr(
            "crowd", "stack(2, n_shingles, reach, reach, NULL) AS (size, offered)"
        )
        .groupBy("crowd", "size")
        .agg(F.max("offered").alias("offered"))
        .select("crowd", "size", F.max("offered").over(size_window))
        .toDF("crowd", "reach", "their_reach")
    )
    joined = salted_join(
        member_bounds, bounds_by_size, ["crowd", "reach"], at_most=num_members
    )
    return joined.filter("their_reach >= n_shingles").select(members.columns)


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Compute the block layout of each cluster that has more than one component.

    ``core`` is the largest component, ``cores`` is its block count and ``strays`` is the block
    count for the remaining components.
    """
    weights = members.groupBy("crowd", "component").agg(
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    )
    return (
        weights.groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("core"),
            F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("cores"),
            F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("strays"),
        )
        .filter(F.col("strays") > 0)
    )


def _find_tile_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("row", "column")
    )

    intersection_sizes = _compute_intersection_sizes(shingles, left, right)
    size_sums = sizes[left, None] + sizes[right]
    rows, columns = np.nonzero(
        (100 + threshold_pct) * intersection_sizes >= threshold_pct * size_sums
    )
    component_ids, node_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    min_ids = component_ids[
        find_local_components(
            len(component_ids), node_idx[left[rows]], node_idx[right[columns]]
        )
    ]
    return pa.table(
        {
            "doc_id": min_ids[min_ids != component_ids],
            "other": component_ids[min_ids != component_ids],
        }
    )


def _compute_intersection_sizes(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Shingles that occur only once are skipped, so the result is not valid for self-pairs.
    """
    _, shingle_idx, frequencies = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_idx = shingle_sets.value_parent_indices().to_numpy()[is_shared[shingle_idx]]
    shared_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    chunk_ids, column_idx = np.divmod(shared_idx, _SHINGLES_PER_PRODUCT)
    intersection_sizes = np.zeros((len(left), len(right)))
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(shingle_sets), column_idx[in_chunk].max() + 1), np.float32
        )
        incidence[set_idx[in_chunk], column_idx[in_chunk]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes
