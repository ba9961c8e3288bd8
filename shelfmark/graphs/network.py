"""Compact representation of the citation graph, used by the iterative graph algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.works import cited_ids
from shelfmark.operators.numbering import with_row_numbers
from shelfmark.operators.skew import find_hot_keys
from shelfmark.operators.staging import stage, stage_with_count


@dataclass(frozen=True)
class CitationGraph:
    """Graph of ``nodes`` (``work_id``, ``node``) and distinct ``edges`` (``citing``, ``cited``).

    Edges reference node numbers, which run from 1 to ``size`` in work id order. The numbering
    therefore preserves id order and is deterministic for a given set of works.
    """

    nodes: DataFrame
    edges: DataFrame
    size: int

    def links(self) -> DataFrame:
        """Return undirected edges as distinct (``node``, ``other``) pairs in both directions."""
        symmetrize_expr = "stack(2, citing, cited, cited, citing) AS (node, other)"
        return self.edges.selectExpr(symmetrize_expr).distinct()


def build_citation_graph(works: DataFrame) -> CitationGraph:
    """Build a graph of all work ids and the citations between them, across all work versions."""
    references = works.select(F.col("id").alias("work_id"), cited_ids().alias("cited"))
    references = references.filter(F.col("work_id").isNotNull())
    ids, node_count = stage_with_count(
        references.select("work_id").distinct().orderBy("work_id")
    )
    nodes = with_row_numbers(ids, "node")

    id_occurrences = references.select("work_id").union(
        references.select(F.explode("cited"))
    )
    hot_keys = find_hot_keys(id_occurrences, "work_id", node_count)
    citations = hot_keys.join(references.distinct(), nodes, "work_id").select(
        "node", F.explode("cited")
    )
    edges = hot_keys.join(
        citations.toDF("citing", "work_id"), nodes.toDF("work_id", "cited"), "work_id"
    )
    return CitationGraph(
        nodes, stage(edges.select("citing", "cited").distinct()), node_count
    )
