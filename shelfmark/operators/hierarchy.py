"""Traverse hierarchies of any depth, with support for multiple parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage_with_count


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure as distinct (``node``, ``ancestor``) pairs.

    ``edges`` must have a row with a ``parent`` for every ``node``. A null or unknown parent ends
    the chain. Each iteration doubles the distance covered, so depth d takes log2(d) iterations.
    """
    nodes = edges.select("node")
    self_paths = nodes.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps")
    )
    valid_edges = edges.join(nodes.toDF("parent"), "parent", "left_semi")
    paths = self_paths.union(valid_edges.select("node", "parent", F.lit(1)))
    depth = 1
    while True:
        is_frontier = F.col("steps") == depth
        shortest_paths = paths.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        shortest_paths, frontier_count = stage_with_count(shortest_paths, is_frontier)
        if not frontier_count:
            return shortest_paths.drop("steps")
        frontier = shortest_paths.filter(is_frontier).select(
            "node", F.col("ancestor").alias("via")
        )
        next_paths = shortest_paths.withColumnRenamed("node", "via")
        extended_paths = salted_join(
            frontier, next_paths, "via", at_most=frontier_count
        )
        paths = shortest_paths.union(
            extended_paths.select("node", "ancestor", F.col("steps") + depth)
        )
        depth *= 2


def find_root_owners(edges: DataFrame) -> DataFrame:
    """Return the root ``owner`` of each ``node``, given one ``parent`` per node.

    If a chain leads into a cycle, its owner is the smallest node in that cycle.
    """
    ancestors = find_ancestors(edges)
    roots = edges.join(edges.select("node").toDF("parent"), "parent", "left_anti")
    cycle_nodes = edges.join(
        ancestors.toDF("parent", "node"), ["parent", "node"], "left_semi"
    )
    candidates = roots.unionByName(cycle_nodes).select(F.col("node").alias("ancestor"))
    return (
        ancestors.join(candidates, "ancestor")
        .groupBy("node")
        .agg(F.min("ancestor").alias("owner"))
    )


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return the ``end`` of each ``node``'s chain, given one ``next`` per node.

    The end is the first value that is not a node, or the smallest node of the cycle reached.
    Unlike ``find_root_owners``, this keeps one row per node, so it scales to many long chains. It
    uses pointer jumping: each node takes its target's pointer and tracks the minimum value seen.
    """
    pointers = edges.select(
        "node", "next", F.col("next").alias("least"), F.lit(False).alias("ended")
    )
    pointers, count = stage_with_count(pointers)
    active_count = count
    previous_active_count = None
    distance = 1
    while active_count:
        # If no chain ended in the last iteration and the jump distance covers any remaining chain,
        # every active target is on a cycle and has traversed all of it.
        only_cycles = active_count == previous_active_count and distance >= active_count
        successors = pointers.select(
            F.col("node").alias("next"), F.struct("*").alias("there")
        )
        pointers = salted_join(pointers, successors, "next", "left", count)
        if only_cycles:
            return pointers.select(
                "node", F.coalesce("there.least", "next").alias("end")
            )
        next_pointers = pointers.select(
            "node",
            F.coalesce("there.next", "next").alias("next"),
            F.least("least", "there.least").alias("least"),
            F.coalesce("there.ended", F.lit(True)).alias("ended"),
        )
        previous_active_count = active_count
        distance = 2 * distance
        pointers, active_count = stage_with_count(next_pointers, ~F.col("ended"))
    return pointers.select("node", F.col("next").alias("end"))
