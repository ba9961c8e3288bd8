"""Work cards: one denormalized record per work that applications can display without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import main_source_id, main_topic_id
from shelfmark.operators.skew import find_hot_keys
from shelfmark.operators.staging import scratch_path
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR, read_back, write_parquet
from shelfmark.sources.tables import read_tables


def build_work_cards(
    works: DataFrame,
    authors: DataFrame,
    sources: DataFrame,
    publishers: DataFrame,
    topics: DataFrame,
) -> DataFrame:
    """Enrich each work's latest version with current author, source, publisher and field names.

    Falls back to the byline name when an author is unmatched or has a null name.
    """
    source_names = sources.select(
        F.col("id").alias("source_id"),
        F.col("display_name").alias("source_name"),
        "publisher_id",
    )
    publisher_names = publishers.select("id", "display_name").toDF(
        "publisher_id", "publisher_name"
    )
    field_names = topics.select(F.col("id").alias("topic_id"), "field_name")
    return (
        _with_author_names(works, authors)
        .join(
            source_names.join(publisher_names, "publisher_id", "left"),
            "source_id",
            "left",
        )
        .join(field_names, "topic_id", "left")
        .select(
            F.col("id").alias("work_id"),
            "title",
            YEAR,
            "author_names",
            "source_name",
            "publisher_name",
            "field_name",
        )
    )


def run_work_cards(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Write the cards as a Parquet table and return it."""
    tables = read_tables(
        spark, root, "works", "authors", "sources", "publishers", "topics"
    )
    cards = build_work_cards(*tables)
    output = output or scratch_path(spark, "work-cards")
    write_parquet(cards, output)
    return read_back(cards, output)


def _with_author_names(works: DataFrame, authors: DataFrame) -> DataFrame:
    work_attributes = F.struct(
        "title",
        YEAR,
        main_source_id().alias("source_id"),
        main_topic_id().alias("topic_id"),
    )
    byline = F.arrays_zip(
        F.col("authorships.author.id").alias("author_id"),
        F.col("authorships.author.display_name").alias("byline_name"),
    )
    # Carry the work attributes on the first exploded row only, to avoid joining them back later.
    authorships = (
        select_latest(works, heading=work_attributes, byline=byline)
        .select("id", "heading", F.posexplode_outer("byline").alias("place", "entry"))
        .withColumn(
            "heading", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("heading"))
        )
        .select("id", "heading", "place", "entry.*")
    )
    author_names = select_latest(authors, "display_name").withColumnRenamed(
        "id", "author_id"
    )
    author_keys = works.select(
        F.explode_outer("authorships.author.id").alias("author_id")
    )
    resolved_name = F.coalesce("display_name", "byline_name").alias("name")
    return (
        find_hot_keys(author_keys, "author_id")
        .join(authorships, author_names, "author_id", "left")
        .groupBy("id")
        .agg(
            F.first("heading", ignorenulls=True).alias("heading"),
            F.sort_array(F.collect_list(F.struct("place", resolved_name))).alias(
                "byline"
            ),
        )
        .select("id", "heading.*", F.array_compact("byline.name").alias("author_names"))
    )
