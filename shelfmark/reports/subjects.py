"""Subject reports over the topic hierarchy and the legacy concept taxonomy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.works import distinct_ids, reported_citation_count, topic_ids
from shelfmark.operators.hierarchy import find_ancestors
from shelfmark.operators.literals import literal_table
from shelfmark.operators.pairs import frequent_pairs
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.staging import stage_with_count
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table, read_tables


def topic_hierarchy_counts(works: DataFrame, topics: DataFrame) -> DataFrame:
    """Count distinct works and their citations per topic, subfield, field, domain and ``all``.

    Works are pre-aggregated by distinct topic set, so only those sets are joined to the hierarchy.
    """
    levels = {
        "topic": F.col("id"),
        "subfield": F.col("subfield_id"),
        "field": F.col("field_id"),
        "domain": F.col("domain_id"),
        "all": F.lit("all"),
    }
    nodes = (
        topics.withColumns(levels)
        .unpivot("id", list(levels), "level", "node_id")
        .withColumnRenamed("id", "topic_id")
        .dropna()
    )
    totals = [F.sum(name).alias(name) for name in ("works", "citations")]
    default_grand_total = literal_table(
        works.sparkSession,
        [("all", "all", 0, 0)],
        "level string, node_id string, works bigint, citations bigint",
    )
    return (
        select_latest(
            works, citations=reported_citation_count(), topics=F.sort_array(topic_ids())
        )
        .withColumn("works", F.lit(1))
        .groupBy("topics")
        .agg(*totals)
        .withColumn("topic_id", F.explode("topics"))
        .join(nodes, "topic_id")
        .select("topics", *default_grand_total.columns)
        .distinct()
        .drop("topics")
        .union(default_grand_total)
        .groupBy("level", "node_id")
        .agg(*totals)
    )


def topic_growth(works: DataFrame) -> DataFrame:
    """Compute each topic's yearly work count, share, year-over-year growth and running total."""
    yearly_counts = (
        select_latest(works, YEAR, topics=topic_ids())
        .filter(F.col(YEAR).isNotNull())
        .select(YEAR, F.posexplode("topics").alias("place", "topic_id"))
        .groupBy("topic_id", YEAR)
        # Each tagged work has one first topic, so listed_first sums to the year's tagged works.
        .agg(
            F.count("*").alias("works"),
            F.count_if(F.col("place") == 0).alias("listed_first"),
        )
    )
    topic_window = Window.partitionBy("topic_id").orderBy(F.col(YEAR).cast("bigint"))
    previous_works = F.coalesce(
        F.sum("works").over(topic_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return yearly_counts.select(
        "topic_id",
        YEAR,
        "works",
        (F.col("works") / F.sum("listed_first").over(Window.partitionBy(YEAR))).alias(
            "share"
        ),
        previous_works.alias("previous_works"),
        F.try_divide(F.col("works") - previous_works, previous_works).alias("growth"),
        F.sum("works").over(topic_window).alias("cumulative_works"),
    )


def top_works_per_topic(works: DataFrame, count: int = 10) -> DataFrame:
    """Return the most cited current works per topic, breaking ties by ascending id."""
    work_topics = (
        select_latest(works, "title", "cited_by_count", topics=topic_ids())
        .filter(F.col("cited_by_count").isNotNull())
        .withColumn("topic_id", F.explode("topics"))
    )
    top = top_per_group(
        work_topics, ["topic_id"], [F.desc("cited_by_count"), "id"], count
    )
    return top.select(
        "topic_id", "place", F.col("id").alias("work_id"), "title", "cited_by_count"
    )


def concept_cooccurrence(works: DataFrame, min_works: int = 2) -> DataFrame:
    """Compute co-occurrence counts and ``lift`` for pairs of concepts with positive scores."""
    valid_ids = F.zip_with(
        "concepts.id",
        "concepts.score",
        lambda concept_id, score: F.when((score > 0) & ~F.isnan(score), concept_id),
    )
    tagged = select_latest(works, concepts=distinct_ids(valid_ids)).filter(
        F.array_size("concepts") > 0
    )
    tagged, num_works = stage_with_count(tagged)
    work_concepts = tagged.select(
        F.col("id").alias("group"), F.explode("concepts").alias("item")
    )
    return frequent_pairs(work_concepts, min_works).select(
        F.col("item_a").alias("concept_a"),
        F.col("item_b").alias("concept_b"),
        F.col("shared").alias("works"),
        (
            F.col("shared") * float(num_works) / F.col("groups_a") / F.col("groups_b")
        ).alias("lift"),
    )


def concept_rollup(works: DataFrame, concepts: DataFrame) -> DataFrame:
    """Count each concept's descendants, direct works and distinct works including descendants."""
    edges = concepts.select("id", F.explode_outer("parent_ids")).toDF("node", "parent")
    ancestors = find_ancestors(edges).toDF("tag", "concept_id")
    work_counts = (
        select_latest(works, tags=distinct_ids("concepts.id"))
        .select("id", F.explode("tags").alias("tag"))
        .join(ancestors, "tag")
        .groupBy("id", "concept_id")
        .agg(F.bool_or(F.col("tag") == F.col("concept_id")).alias("is_direct"))
        .groupBy("concept_id")
        .agg(
            F.count_if("is_direct").alias("direct_works"),
            F.count("*").alias("total_works"),
        )
    )
    descendant_counts = ancestors.groupBy("concept_id").agg(
        (F.count("*") - 1).alias("descendants")
    )
    return descendant_counts.join(work_counts, "concept_id", "left").fillna(0)


def run_topic_hierarchy_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count works and citations at every level of the subject hierarchy."""
    return topic_hierarchy_counts(*read_tables(spark, root, "works", "topics"))


def run_topic_growth(spark: SparkSession, root: str) -> DataFrame:
    """Compute the year-over-year growth of each topic."""
    return topic_growth(read_table(spark, root, "works"))


def run_top_works_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """List the ten most cited works per topic."""
    return top_works_per_topic(read_table(spark, root, "works"))


def run_concept_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Find co-occurring concept pairs and their lift."""
    return concept_cooccurrence(read_table(spark, root, "works"))


def run_concept_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up work counts over each concept and all its descendants."""
    return concept_rollup(*read_tables(spark, root, "works", "concepts"))
