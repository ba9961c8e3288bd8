"""Connected components of the co-authorship graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import author_ids
from shelfmark.operators.components import connected_components
from shelfmark.operators.skew import find_hot_keys
from shelfmark.sources.tables import read_table


def find_coauthor_components(works: DataFrame) -> DataFrame:
    """Return each author with their component's id (its smallest author id) and size.

    Each author list becomes a star centred on its smallest id, and versions of the same work are
    connected through their centres. This gives the same components as connecting all pairs, with
    only one edge per author.
    """
    author_lists = works.select("id", author_ids().alias("authors"))
    author_lists = author_lists.withColumn("centre", F.array_min("authors")).dropna()
    centres = author_lists.select("id", "centre").distinct()
    min_centres = centres.groupBy("id").agg(F.min("centre").alias("smallest"))
    version_centres = find_hot_keys(works, "id").join(centres, min_centres, "id")
    version_edges = version_centres.drop("id").filter("centre != smallest")
    edges = author_lists.select("centre", F.explode("authors")).union(version_edges)
    return connected_components(edges).toDF(
        "author_id", "component_id", "component_size"
    )


def run_coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Group authors into connected components of the co-authorship graph."""
    return find_coauthor_components(read_table(spark, root, "works"))
