"""Citation generations of the most cited work, computed by breadth-first search (BFS).

Most graphs are fully traversed in a few iterations of one generation each. For deeper graphs, the
paths to unvisited works are self-joined (path doubling), so that an iteration covers twice as many
generations as before. On a sparse graph, the number of iterations is then logarithmic in its depth.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.graphs.network import build_citation_graph
from shelfmark.operators.skew import find_hot_keys, salted_join, tiled_join
from shelfmark.operators.staging import (
    AppendableStagingTable,
    stage,
    stage_with_count,
    stage_temporarily,
)
from shelfmark.sources.tables import read_table

# Path doubling is first attempted at this generation, and again each time the depth doubles.
_FIRST_DOUBLING = 8
# The limit on the number of paths is the larger of this value and the graph's edge count.
_MIN_CHAIN_BUDGET = 1_000_000


def citation_generations(works: DataFrame) -> DataFrame:
    """Return every work that has a citation path to the most cited work.

    ``generation`` is the length of the shortest path and ``via_work_id`` is its next hop, with ties
    broken by smallest id. Each iteration joins only the frontier to the paths, which are sorted so
    that a small frontier reads only the relevant rows.
    """
    graph = build_citation_graph(works)
    hot_keys = find_hot_keys(graph.edges, "cited", graph.size)
    node_occurrences = graph.nodes.select("node").union(graph.edges.select("cited"))
    root = (
        node_occurrences.groupBy("node")
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
    )
    root = root.selectExpr("node", "bigint(NULL) AS via", "0 AS generation")

    edges, edge_count = stage_with_count(graph.edges.orderBy("cited", "citing"))
    paths = edges.selectExpr("cited", "citing", "1 AS length", "cited AS via")
    stride = 1
    max_paths = max(edge_count, _MIN_CHAIN_BUDGET)
    next_doubling = _FIRST_DOUBLING
    visited = AppendableStagingTable(works.sparkSession)
    root, frontier_size = visited.add_counting(root)
    frontier, generation = root, 0
    while frontier_size:
        if generation >= next_doubling:
            next_doubling *= 2
            visited_nodes = visited.read().selectExpr("node AS citing")
            remaining_paths = salted_join(
                paths, visited_nodes, "citing", "left_anti", graph.size
            )
            if (
                doubled := _double_shortest_paths(
                    remaining_paths, stride, max_paths, graph.size
                )
            ) is not None:
                paths, stride = doubled, 2 * stride
        new_nodes = (
            hot_keys.among(paths, frontier.selectExpr("node AS cited"), frontier_size)
            .groupBy(F.col("citing").alias("node"))
            .agg(F.min(F.struct("length", "via")).alias("shortest"))
            .join(visited.read(), "node", "left_anti")
            .selectExpr(
                "node", "shortest.via", f"{generation} + shortest.length AS generation"
            )
        )
        generation += stride
        is_frontier = F.col("generation") == generation
        appended, frontier_size = visited.add_counting(new_nodes, is_frontier)
        frontier = appended.filter(is_frontier)

    visited_works = visited.read().join(graph.nodes, "node")
    root_id = graph.nodes.join(root, "node").select("work_id").scalar()
    return hot_keys.join(
        visited_works, graph.nodes.toDF("via_work_id", "via"), "via", "left"
    ).select("work_id", root_id.alias("root_id"), "generation", "via_work_id")


def run_citation_generations(spark: SparkSession, root: str) -> DataFrame:
    """Find all works that cite the most cited work, directly or transitively."""
    return citation_generations(read_table(spark, root, "works"))


def _double_shortest_paths(
    paths: DataFrame, stride: int, max_paths: int, nodes: int
) -> DataFrame | None:
    """Extend the shortest paths of up to ``stride`` hops to those of up to ``2 * stride`` hops.

    Computes the join's output size first and returns None if it exceeds ``max_paths``.
    """
    with stage_temporarily(paths) as staged_paths:
        prefixes = staged_paths.filter(F.col("length") == stride).selectExpr(
            "cited", "citing AS middle"
        )
        suffixes = staged_paths.withColumnRenamed("cited", "middle")
        [(row_count,)] = (
            prefixes.unionByName(suffixes, allowMissingColumns=True)
            .groupBy("middle")
            .agg(F.expr("double(count(cited) + 1) * count(citing) AS rows"))
            .agg(F.sum("rows"))
            .collect()
        )
        if (row_count or 0) > max_paths:
            return None
        joined = tiled_join(prefixes, suffixes, "middle", nodes).drop("middle")
        return stage(
            staged_paths.unionByName(
                joined.withColumn("length", F.col("length") + stride)
            )
            .groupBy("cited", "citing")
            .agg(F.min(F.struct("length", "via")).alias("shortest"))
            .select("cited", "citing", "shortest.*")
            .orderBy("cited", "citing")
        )
