"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (2020).

In each iteration, every task finds the components of its local edges and labels each with the
member that has the lowest hash. A node seen by several tasks links their components. These
cross-partition edges, shuffled by node, form the much smaller graph for the next iteration. Even a
chain of a million nodes therefore needs only a few iterations, on less data each time.
"""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.skew import get_hot_key_threshold, salted_join
from shelfmark.operators.staging import stage_with_count, stage_with_metrics

# Number of Arrow batches of edges merged at a time, which bounds per-task memory.
_BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member) and component ``size``.

    ``edges`` is a two-column edge list. To include an isolated node, give it a self-loop.
    """
    levels, group_label = [], F.array_min("groups")
    while True:
        local_assignments = _merge_within_partitions(edges, seed=len(levels))
        nodes, metrics = stage_with_metrics(
            local_assignments.groupBy("node").agg(
                F.collect_set("group").alias("groups")
            ),
            nodes=F.count("*"),
            ties=F.sum(F.array_size("groups") - 1),
        )
        levels.append(
            (nodes.select("node", group_label.alias("group")), metrics["nodes"])
        )
        if not metrics["ties"]:
            break
        cross_edges = nodes.select(
            group_label, F.explode(F.array_remove("groups", group_label))
        )
        edges = _partition_edges_by_node(cross_edges.distinct(), metrics["ties"])

    members, count = levels.pop()
    for previous_level, count in reversed(levels):
        joined = salted_join(
            previous_level, members.toDF("group", "merged"), "group", "left", count
        )
        members = joined.select("node", F.coalesce("merged", "group").alias("group"))
    if levels:
        members, count = stage_with_count(members)
    components = members.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(members, components, "group", at_most=count).drop("group")


def find_local_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, in memory."""
    parent = np.arange(num_nodes)
    while (unmerged := source != target).any():
        source = source[unmerged]
        target = target[unmerged]
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        source, target = parent[source], parent[target]
    return parent


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Return a (``node``, ``group``) row for each local merge that includes the node."""

    def merge(batches):
        while edge_batches := list(islice(batches, _BATCHES_PER_MERGE)):
            endpoints = pa.concat_arrays(
                [
                    batch[column]
                    for column in ("node", "other")
                    for batch in edge_batches
                ]
            )
            endpoints = endpoints.dictionary_encode()
            node_hashes = hash_array(
                endpoints.dictionary.to_numpy(zero_copy_only=False), categorize=False
            )
            order = np.argsort(hash_array(node_hashes + np.uint64(seed)))
            endpoint_ranks = np.argsort(order)[endpoints.indices.to_numpy()].reshape(
                2, -1
            )
            nodes = endpoints.dictionary.take(order)
            groups = nodes.take(find_local_components(len(nodes), *endpoint_ranks))
            yield pa.record_batch({"node": nodes, "group": groups})

    node_type = edges.dtypes[0][1]
    return edges.toDF("node", "other").mapInArrow(
        merge, f"node {node_type}, group {node_type}"
    )


def _partition_edges_by_node(edges: DataFrame, max_edges: int) -> DataFrame:
    """Emit each edge in both directions, partitioned by node. Skewed nodes span several partitions.

    Each extra partition adds cross-partition edges, so use no more than the edge count requires.
    """
    symmetric_edges = edges.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    num_partitions = math.ceil(max_edges / get_hot_key_threshold(edges.sparkSession))
    return (
        symmetric_edges.hint("rebalance", "node")
        .coalesce(num_partitions)
        .sortWithinPartitions("node")
    )
