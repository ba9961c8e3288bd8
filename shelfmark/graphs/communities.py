"""Community detection on the citation graph using the Louvain method (Blondel et al., 2008).

In each sweep, nodes move synchronously to the neighbouring community with the highest modularity
gain. A quarter of the nodes skip each sweep so that neighbours do not oscillate indefinitely. Once
the sweeps converge, each community is contracted into one node of a much smaller graph, and the
process repeats until modularity stops improving. Results are deterministic because weights are
integers and ties are broken by node id.

Each level's edges are shuffled once, into cached adjacency lists. A sweep only sends node states to
these lists and packed candidate moves back; see ``offers``.
"""

from __future__ import annotations

import math
from contextlib import ExitStack, closing
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.graphs.network import build_citation_graph
from shelfmark.graphs.offers import find_best_moves
from shelfmark.operators.skew import MAX_HOT_KEYS, find_hot_keys, salted_join
from shelfmark.operators.staging import IterationStager, stage, stage_with_metrics
from shelfmark.sources.tables import read_table

_SKIP_MOVE_ONE_IN = 4
# Convergence thresholds for modularity gain: relative per sweep, absolute per level.
_MIN_SWEEP_GAIN = 0.02
_MIN_LEVEL_GAIN = 0.02
# These affect only how work is distributed, not the result. Each task holds its edges in memory.
_MIN_EDGES_PER_TASK = 20_000
_MAX_TASK_LINKS = 750_000
_MAX_BROADCAST_VOLUMES = 500_000


def citation_communities(works: DataFrame) -> DataFrame:
    """Assign each work with a citation edge a ``community_id``, its community's smallest id."""
    graph = build_citation_graph(works)
    symmetrize_expr = "stack(2, citing, cited, cited, citing) AS (node, other)"
    assignments = _assign_communities(
        graph.edges.selectExpr(symmetrize_expr, "1L AS weight")
    )
    members = assignments.pop()
    for finer in reversed(assignments):
        finer = finer.toDF("node", "group")
        coarser = members.toDF("group", "community")
        members = salted_join(finer, coarser, "group", at_most=graph.size).drop("group")
    members = stage(members.join(graph.nodes, "node"))
    community_ids = members.groupBy("community").agg(
        F.min("work_id").alias("community_id")
    )
    labelled_members = salted_join(
        members, community_ids, "community", at_most=graph.size
    )
    return labelled_members.select("work_id", "community_id")


def run_citation_communities(spark: SparkSession, root: str) -> DataFrame:
    """Group works into research communities using only the citation graph."""
    return citation_communities(read_table(spark, root, "works"))


def _assign_communities(edges: DataFrame) -> list[DataFrame]:
    """Return the ``node`` to ``community`` assignment of each level, from finest to coarsest."""
    with ExitStack() as stack:
        level, assignments = stack.enter_context(closing(_GraphLevel(edges))), []
        while True:
            is_first = not assignments
            assignment = level.settle()
            next_level = stack.enter_context(closing(level.merged(assignment)))
            level.close()
            gain = next_level.modularity - level.modularity
            if is_first or gain > 0:
                assignments.append(assignment)
            if not is_first and gain < _MIN_LEVEL_GAIN:
                return assignments
            level = next_level


class _GraphLevel:
    """One Louvain level's graph and metrics, from staged ``node``, ``other``, ``weight`` rows.

    Edges must be listed in both directions. Duplicate edges are counted once.
    """

    def __init__(self, edges: DataFrame):
        n_edges = edges.count()
        cores = edges.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, n_edges // _MIN_EDGES_PER_TASK)
        self.tasks = max(2, usable_cores, math.ceil(n_edges / _MAX_TASK_LINKS))
        # Salt hot nodes so that very long adjacency lists are split across several rows.
        self.hot = find_hot_keys(edges, "node", n_edges)
        self.keys = ["node", "part"] if self.hot.parts else ["node"]
        self.lists = (
            self.hot.dealt(edges, "node", "part", by="other")
            .select(*self.keys, "other", "weight")
            .repartition(self.tasks, *self.keys)
            .distinct()
            .groupBy(*self.keys)
            .agg(
                F.collect_list(F.struct("other", "weight")).alias("links"),
                F.sum("weight").alias("degree"),
                F.expr("sum(if(node = other, weight, 0)) AS inside"),
            )
            .selectExpr("*", "links.other AS others", "links.weight AS weights")
            .drop("links")
            .persist(StorageLevel.DISK_ONLY)
        )
        nodes = self.lists.groupBy("node").agg(
            F.sum("degree").alias("degree"),
            F.sum("inside").alias("inside"),
            F.sum(F.array_size("others")).alias("links"),
        )
        self.nodes, metrics = stage_with_metrics(
            nodes,
            size=F.count("*"),
            total=F.sum("degree"),
            inside=F.sum("inside"),
            squares=F.sum(F.col("degree").cast("decimal(18)") * F.col("degree")),
        )
        self.size = metrics["size"]
        self.total = metrics["total"] or 1
        self.inside = metrics["inside"] or 0
        # Baseline modularity, with every node in its own singleton community.
        self.modularity = self._modularity(metrics)

    def close(self) -> None:
        self.lists.unpersist()

    def settle(self) -> DataFrame:
        """Sweep until no node would move or modularity converges; return ``node``, ``community``."""
        hub_nodes = self.nodes.filter(F.col("links") > _MAX_TASK_LINKS / 2).orderBy(
            F.desc("links")
        )
        hub_degrees = dict(
            hub_nodes.limit(MAX_HOT_KEYS).select("node", "degree").collect()
        )
        state = self.nodes.selectExpr("node", "degree", "node AS community")
        n_communities = self.size
        stager = IterationStager(state.sparkSession)
        prev_modularity = -1.0
        n_stalled = 0
        for sweep in count():
            state, metrics = stager.advance(
                self._sweep(state, n_communities, hub_degrees, sweep),
                restless=F.count_if("restless"),
                inside=F.sum("inside") + self.inside,
                squares=F.sum(
                    F.col("degree").cast("decimal(18)") * F.col("own_volume")
                ),
                # An upper bound: volume shares sum to 1 per community, and sweeps create none.
                communities=F.sum(F.col("degree") / F.col("own_volume")),
            )
            modularity = self._modularity(metrics)
            gain = modularity - prev_modularity
            # A zero-gain sweep does not imply convergence: every movable node may have skipped it.
            n_stalled = 0 if gain else n_stalled + 1
            converged = (
                n_stalled == _SKIP_MOVE_ONE_IN
                if n_stalled
                else gain < _MIN_SWEEP_GAIN * abs(modularity)
            )
            if converged or not metrics["restless"]:
                break
            prev_modularity = modularity
            n_communities = metrics["communities"]
        return state.select("node", "community")

    def merged(self, assignment: DataFrame) -> _GraphLevel:
        """Build the next level by contracting each community into a single node."""
        edges = self._with_lists(assignment).selectExpr(
            "community AS other_community",
            "inline(arrays_zip(others, weights)) AS (node, weight)",
        )
        edges = self.hot.join(edges, assignment.hint("merge"), "node")
        community_edges = edges.groupBy("community", "other_community").sum("weight")
        return _GraphLevel(stage(community_edges.toDF("node", "other", "weight")))

    def _modularity(self, metrics: dict) -> float:
        return (metrics["inside"] or 0) / self.total - int(
            metrics["squares"] or 0
        ) / self.total**2

    def _with_lists(self, nodes: DataFrame) -> DataFrame:
        """Join one row per node to the cached adjacency lists without reshuffling the lists."""
        replicated = self.hot.copied(nodes, "node", "part") if self.hot.parts else nodes
        replicated = replicated.repartition(self.tasks, *self.keys)
        return self.lists.join(replicated.hint("shuffle_hash"), self.keys)

    def _sweep(
        self, state: DataFrame, communities: float, hub_degrees: dict, sweep: int
    ) -> DataFrame:
        """Return each node's next ``community`` along with its statistics from before the move."""
        volumes = state.groupBy("community").agg(F.expr("sum(degree) AS volume"))
        members = state.select("node", "community")
        if communities <= _MAX_BROADCAST_VOLUMES:
            members = members.join(F.broadcast(volumes), "community")
        else:
            members = salted_join(
                members, volumes.hint("merge"), "community", at_most=self.size
            )
        skip_move = (
            f"pmod(hash(node), {_SKIP_MOVE_ONE_IN}) = {sweep % _SKIP_MOVE_ONE_IN}"
        )
        return (
            find_best_moves(
                self._with_lists(members), self.total, hub_degrees, self.tasks
            )
            .selectExpr(
                "*",
                f"if({skip_move}, own, best) AS community",
                "best != own AS restless",
            )
            .drop("best", "own")
        )
