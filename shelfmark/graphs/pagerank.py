"""PageRank of works.

Each iteration gives every work the same base score, then adds contributions from its citing works.
The base depends on the total score of dangling nodes (works that cite nothing), which would force a
global aggregation between iterations. Since the computation is linear, one unit of mass is instead
propagated from every work, hop by hop, and each hop (``wave``) is weighted afterwards. The scores
match standard power iteration, but each hop processes only the works in its frontier.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.graphs.network import build_citation_graph
from shelfmark.operators.skew import find_hot_keys
from shelfmark.operators.staging import stage
from shelfmark.operators.waves import expand_frontiers
from shelfmark.sources.tables import read_table


def compute_pagerank(
    works: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each work's ``score`` after a fixed number of iterations. The scores sum to 1."""
    graph = build_citation_graph(works)
    # Split the adjacency list of a work with a very high out-degree across several rows.
    hot_keys = find_hot_keys(graph.edges, "citing", graph.size)
    adjacency = hot_keys.dealt(graph.edges, "citing", "part").repartition(
        "citing", "part"
    )
    adjacency = adjacency.groupBy("citing", "part").agg(
        F.collect_list("cited").alias("cited")
    )
    edge_weights = graph.edges.groupBy("citing").agg(
        (damping / F.count("*")).alias("share")
    )
    transitions = stage(
        hot_keys.join(adjacency, edge_weights, "citing").withColumnRenamed(
            "citing", "node"
        )
    )

    def propagate_mass(frontier: DataFrame) -> DataFrame:
        return (
            hot_keys.join(transitions, frontier, "node")
            .selectExpr("explode(cited) AS node", "mass * share AS mass")
            .filter("node IS NOT NULL")
            .groupBy("node")
            .agg(F.sum("mass").alias("mass"))
        )

    frontiers = expand_frontiers(
        graph.nodes.select("node", F.lit(1.0).alias("mass")), propagate_mass, iterations
    )
    mass_totals = dict(frontiers.groupBy("wave").sum("mass").collect())
    weights = _compute_iteration_weights(
        [mass_totals.get(hop, 0.0) for hop in range(iterations + 1)]
    )
    score = F.sum(F.col("mass") * F.get(F.lit(weights), F.col("wave")))
    scores = frontiers.groupBy("node").agg(score.alias("score"))
    return graph.nodes.join(scores, "node").select("work_id", "score")


def run_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Rank all works by PageRank on the citation graph."""
    return compute_pagerank(read_table(spark, root, "works"))


def _compute_iteration_weights(mass_totals: list[float]) -> list[float]:
    """Weight hop k by the base score from k iterations ago, which made the scores sum to 1 then."""
    work_count, weights = max(mass_totals[0], 1.0), []
    for _ in mass_totals:
        propagated_mass = sum(
            weight * total
            for weight, total in zip(weights, mass_totals[1:], strict=False)
        )
        weights.insert(0, (1 - propagated_mass) / work_count)
    return weights
