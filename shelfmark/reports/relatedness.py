"""Citation-based relatedness metrics, using the union of references from all versions of a work."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.masks import bitmask_agg, might_contain
from shelfmark.operators.pairs import frequent_pairs
from shelfmark.operators.relations import explode_citations
from shelfmark.operators.similarity import find_similar_sets
from shelfmark.operators.skew import find_hot_keys
from shelfmark.operators.staging import stage, stage_with_count, stage_with_metrics
from shelfmark.sources.tables import read_table


def cocitation_pairs(works: DataFrame, min_cocitations: int = 3) -> DataFrame:
    """Return frequently co-cited id pairs with the ``cosine`` similarity of their citer sets."""
    edges = stage(explode_citations(works).distinct().toDF("group", "item"))
    count_product = F.col("groups_a").cast("double") * F.col("groups_b")
    return frequent_pairs(edges, min_cocitations).select(
        F.col("item_a").alias("work_a"),
        F.col("item_b").alias("work_b"),
        F.col("shared").alias("cocitations"),
        (F.col("shared") / F.sqrt(count_product)).alias("cosine"),
    )


def bibliographic_coupling(
    works: DataFrame, threshold: Fraction = Fraction(1, 2), min_shared: int = 3
) -> DataFrame:
    """Return all work pairs whose references have Jaccard similarity of at least ``threshold``."""
    edges = stage(explode_citations(works).distinct().toDF("set", "token"))
    pairs = find_similar_sets(edges, threshold, min_shared)
    return pairs.toDF("work_a", "work_b", "shared_references", "similarity")


def disruption_scores(works: DataFrame) -> DataFrame:
    """Compute each work's disruption ``score``, from -1 (consolidating) to 1 (disruptive).

    A citation is consolidating if the citing and cited works share a reference. The shorter
    reference list probes the longer one, which avoids replicating a long list for every edge.
    """
    edges, edge_count = stage_with_count(explode_citations(works).distinct())
    summary = F.struct(
        F.count("*").alias("length"), "citing", bitmask_agg("cited").alias("mask")
    )
    ref_summaries = edges.groupBy("citing").agg(summary.alias("list"))
    ref_summaries, metrics = stage_with_metrics(
        ref_summaries, length=F.max("list.length")
    )
    citing_hot_keys = find_hot_keys(edges, "citing", metrics["length"] or 0)
    cited_hot_keys = find_hot_keys(edges, "cited", edge_count)

    citations = citing_hot_keys.join(edges, ref_summaries, "citing")
    citations = cited_hot_keys.join(
        citations, ref_summaries.toDF("cited", "other_list"), "cited"
    )
    shorter = F.least("list", "other_list")
    longer = F.greatest("list", "other_list")
    pairs = citations.filter(
        F.col("list.mask").bitwiseAND(F.col("other_list.mask")) != 0
    ).select(
        shorter["citing"].alias("shorter"),
        longer["citing"].alias("longer"),
        longer["mask"].alias("mask"),
        (shorter["citing"] == F.col("cited")).alias("shorter_is_cited"),
    )
    cited_id = F.when(F.col("shorter_is_cited"), F.col("shorter")).otherwise(
        F.col("longer")
    )
    consolidating_counts = (
        (citing_hot_keys | cited_hot_keys)
        .join(pairs, edges.toDF("shorter", "source"), "shorter")
        .filter(might_contain("mask", "source"))
        .join(edges.toDF("longer", "source"), ["longer", "source"], "left_semi")
        .select("shorter", "longer", "shorter_is_cited")
        .distinct()
        .groupBy(cited_id.alias("work_id"))
        .agg(F.count("*").alias("consolidating"))
    )
    return (
        edges.groupBy(F.col("cited").alias("work_id"))
        .agg(F.count("*").alias("citers"))
        .join(
            ref_summaries.withColumnRenamed("citing", "work_id"), "work_id", "left_semi"
        )
        .join(consolidating_counts, "work_id", "left")
        .fillna(0)
        .withColumn("disrupting", F.col("citers") - F.col("consolidating"))
        .withColumn(
            "score", (F.col("disrupting") - F.col("consolidating")) / F.col("citers")
        )
    )


def run_cocitation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Find pairs of works that are often cited together."""
    return cocitation_pairs(read_table(spark, root, "works"))


def run_bibliographic_coupling(spark: SparkSession, root: str) -> DataFrame:
    """Find related works by the overlap of their reference lists."""
    return bibliographic_coupling(read_table(spark, root, "works"))


def run_disruption_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each work's disruption by how often it is cited without its references."""
    return disruption_scores(read_table(spark, root, "works"))
