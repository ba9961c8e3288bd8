"""K-core extraction for the citation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.graphs.network import build_citation_graph
from shelfmark.operators.skew import find_hot_keys
from shelfmark.operators.staging import IterationStager, stage
from shelfmark.sources.tables import read_table


def find_citation_k_core(works: DataFrame, min_neighbours: int = 7) -> DataFrame:
    """Find the k-core of the undirected citation graph, where k is ``min_neighbours``.

    Iteratively removes works with degree below k until no such works remain. Each iteration only
    traverses the removed works' edges. Returns each member's ``core_degree`` and total ``degree``.
    """
    graph = build_citation_graph(works)
    edges = stage(graph.links().orderBy("node", "other"))
    hot_keys = find_hot_keys(edges, "node", graph.size)
    is_below_k = F.col("core_degree") < min_neighbours

    degree_aggs = [F.count("*").alias(name) for name in ("core_degree", "degree")]
    stager = IterationStager(works.sparkSession)
    below_k_count = F.count_if(is_below_k)
    members, metrics = stager.advance(
        edges.groupBy("node").agg(*degree_aggs), leaving=below_k_count
    )
    while n_to_remove := metrics["leaving"]:
        removed_edges = hot_keys.among(
            edges, members.filter(is_below_k).select("node"), n_to_remove
        )
        remaining = (
            members.filter(~is_below_k)
            .join(
                removed_edges.groupBy("other").count().toDF("node", "lost"),
                "node",
                "left",
            )
            .selectExpr(
                "node", "core_degree - coalesce(lost, 0) AS core_degree", "degree"
            )
        )
        members, metrics = stager.advance(remaining, leaving=below_k_count)
    return graph.nodes.join(members, "node").drop("node")


def run_citation_core(spark: SparkSession, root: str) -> DataFrame:
    """Extract the 7-core of the citation graph, a densely connected subgraph."""
    return find_citation_k_core(read_table(spark, root, "works"))
