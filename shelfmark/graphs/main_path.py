"""Main path analysis per field, using search path counts (Batagelj, 2003).

Edges point from a work to the later works in its field that cite it. A path runs from a source (a
work that cites nothing earlier in the field) to a sink (one that no later work cites). Each edge is
weighted by the number of such paths through it, and the main path is the path with the greatest
total weight. Citations within a year or to later years are excluded, so the graph is acyclic and
no path is longer than the number of years.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.works import cited_ids
from shelfmark.operators.layers import MAX_BAND_EDGES, Combine, propagate_inflow
from shelfmark.operators.relations import get_latest_with_field
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_tables

_FORWARDS = ("earlier", "later")
_BACKWARDS = ("later", "earlier")


def find_main_paths(
    works: DataFrame, topics: DataFrame, band_edges: int = MAX_BAND_EDGES
) -> DataFrame:
    """Return the current works on each field's main path, numbered by ``step`` from 1 (the oldest).

    ``paths`` counts the field's paths through the edge that leads to the work, and ``path_share``
    is their fraction of all the field's paths. Both are null at the first step. The counts are
    doubles because they grow exponentially with path length.

    Years with few citations are batched together, with at most ``band_edges`` citations per task.
    This affects only the query plan; with 0, each year gets a separate join.
    """
    field_works = get_latest_with_field(works, topics, "title", YEAR, cited=cited_ids())
    field_works, work_count = stage_with_count(
        field_works.dropna(subset=["field_id", YEAR])
    )
    flows, edge_count = stage_with_count(
        _build_intra_field_edges(field_works, work_count)
    )

    propagate = partial(_propagate_along_edges, count=edge_count, band_edges=band_edges)
    path_edges = _find_max_weight_paths(_with_path_counts(flows, propagate), propagate)
    start_nodes = path_edges.filter("weight_before = 0").selectExpr(
        "earlier", "NULL", "NULL"
    )
    later_nodes = path_edges.selectExpr(
        "later AS id", "paths", "paths / all_paths AS path_share"
    )
    step = (
        F.row_number().over(Window.partitionBy("field_id").orderBy(YEAR)).alias("step")
    )
    return field_works.join(later_nodes.union(start_nodes), "id").select(
        "field_id",
        step,
        F.col("id").alias("work_id"),
        "title",
        YEAR,
        "paths",
        "path_share",
    )


def run_main_paths(spark: SparkSession, root: str) -> DataFrame:
    """Find each field's main citation path by search path count."""
    return find_main_paths(*read_tables(spark, root, "works", "topics"))


def _build_intra_field_edges(field_works: DataFrame, work_count: int) -> DataFrame:
    """Return the citations from a ``later`` to an ``earlier`` work in the same field."""
    citations = field_works.select("field_id", "id", YEAR, F.explode("cited"))
    citations = citations.toDF("field_id", "later", "later_year", "earlier")
    targets = field_works.select("field_id", "id", YEAR).toDF(
        "field_id", "earlier", "earlier_year"
    )
    within_field = salted_join(
        citations, targets, ["earlier", "field_id"], at_most=work_count
    )
    return within_field.filter("earlier_year < later_year")


def _with_path_counts(
    flows: DataFrame, propagate: Callable[..., DataFrame]
) -> DataFrame:
    """Add ``paths``: the paths into the earlier work times the paths out of the later work."""
    flows = propagate(flows, _FORWARDS, "sum", "arriving", start="1")
    flows = propagate(flows, _BACKWARDS, "sum", "leaving", start="1")
    return flows.withColumn("paths", F.expr("arriving * leaving")).drop(
        "arriving", "leaving"
    )


def _find_max_weight_paths(
    flows: DataFrame, propagate: Callable[..., DataFrame]
) -> DataFrame:
    """Return each field's maximum-weight path edges, with ``weight_before`` and ``all_paths``."""
    flows = propagate(flows, _FORWARDS, "max", "weight_before", start="0", gain="paths")
    ranking_key = F.expr("struct(weight_before + paths, later_year, later, earlier)")
    field_stats = flows.groupBy("field_id").agg(
        F.max_by("later", ranking_key).alias("last_work"),
        F.expr("sum(paths) FILTER (WHERE weight_before = 0) AS all_paths"),
    )
    best_incoming_edges = (
        flows.groupBy("later")
        .agg(F.max_by(F.struct(*flows.columns), ranking_key).alias("flow"))
        .select("flow.*")
        .join(stage(field_stats), "field_id")
    )
    # Backtrack: a flag propagated from the last work reaches exactly the edges that lead to it.
    flagged = propagate(
        best_incoming_edges, _BACKWARDS, "max", "mark", start="later = last_work"
    )
    return flagged.filter("mark > 0")


def _propagate_along_edges(
    flows: DataFrame,
    direction: tuple[str, str],
    combine: Combine,
    name: str,
    start: str,
    gain: str = "0",
    *,
    count: int,
    band_edges: int,
) -> DataFrame:
    """Add the ``propagate_inflow`` result as column ``name``, given at most ``count`` edges."""
    source, target = direction
    year = F.col(f"{target}_year").cast("bigint")
    column_mapping = {
        "field_id": "graph",
        source: "source",
        target: "target",
        name: "inflow",
    }
    edges = flows.withColumns(
        {
            "layer": year if direction == _FORWARDS else -year,
            "start": F.expr(start).cast("double"),
            "gain": F.expr(gain).cast("double"),
        }
    )
    propagated = propagate_inflow(
        edges.withColumnsRenamed(column_mapping), combine, count, band_edges
    )
    propagated = propagated.drop("layer", "gain")
    return propagated.withColumnsRenamed(
        {alias: column for column, alias in column_mapping.items()}
    )
