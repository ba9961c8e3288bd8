"""Clustering of authors into research profiles by the fields they publish in."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.works import author_ids
from shelfmark.operators.numbering import with_row_numbers
from shelfmark.operators.relations import get_latest_with_field
from shelfmark.operators.staging import checkpoint_rows, stage_with_count
from shelfmark.sources.tables import read_tables

_AUTHORS_PER_TASK = 15_000
_MAX_TASKS = 2_000


def cluster_authors(
    works: DataFrame, topics: DataFrame, num_clusters: int = 12
) -> DataFrame:
    """Return each author's ``works`` count and ``cluster``, using k-means on their field shares."""
    fields, field_count = stage_with_count(
        topics.select("field_id").dropna().distinct().orderBy(1)
    )
    indexed_topics = topics.select("id", "field_id").join(
        with_row_numbers(fields, "number"), "field_id"
    )
    indexed_topics = indexed_topics.select(
        "id", (F.col("number") - 1).cast("int").alias("field_id")
    )
    author_field_counts = (
        get_latest_with_field(works, indexed_topics, authors=author_ids())
        .filter(F.col("field_id").isNotNull())
        .select(F.explode("authors").alias("author_id"), "field_id")
        .groupBy("author_id", "field_id")
        .count()
    )
    authors, author_count = stage_with_count(
        author_field_counts.groupBy("author_id").agg(
            F.sum("count").alias("works"),
            F.sort_array(F.collect_list(F.struct("field_id", "count"))).alias("counts"),
        )
    )
    if not author_count:
        return authors.select("author_id", "works", F.lit(0).alias("cluster"))

    shares = F.transform("counts.count", lambda count: count / F.col("works"))
    feature_vector = _sparse_vector(field_count, F.col("counts.field_id"), shares)
    # Initial centroids depend on partitioning and row order, so derive both from the data alone.
    profiles = (
        authors.repartition(
            min(math.ceil(author_count / _AUTHORS_PER_TASK), _MAX_TASKS), "author_id"
        )
        .sortWithinPartitions("author_id")
        .select("author_id", "works", feature_vector.alias("features"))
        .transform(checkpoint_rows)
    )
    # The block solver fails if there are fewer distinct profiles than clusters.
    model = KMeans(k=num_clusters, seed=0, solver="row", predictionCol="cluster").fit(
        profiles
    )
    return model.transform(profiles).drop("features")


def run_cluster_authors(spark: SparkSession, root: str) -> DataFrame:
    """Cluster authors into twelve research profiles by their fields."""
    return cluster_authors(*read_tables(spark, root, "works", "topics"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, as Spark has no expression to construct one."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]
