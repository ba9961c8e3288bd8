"""Split the database into one self-contained extract per subject domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import (
    author_ids,
    cited_ids,
    distinct_ids,
    institution_ids,
    main_topic_id,
)
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import scratch_path
from shelfmark.operators.versions import get_latest_rows
from shelfmark.session import run_concurrently
from shelfmark.sources.filesystem import join_path
from shelfmark.sources.parquet import read_back, write_parquet
from shelfmark.sources.tables import read_tables, union_all

DOMAIN = "domain_id"


def extract_domains(
    works: DataFrame,
    authors: DataFrame,
    institutions: DataFrame,
    sources: DataFrame,
    topics: DataFrame,
    output: str,
) -> DataFrame:
    """Write each domain's current works, the citations among them and the entities they reference.

    A work belongs to the domain of its main topic. Each extract consists of the partitions
    ``<output>/<table>/domain_id=<domain>``. Returns the row counts per domain and table.
    """
    topic_domains = topics.filter(F.col(DOMAIN).isNotNull()).select(
        F.col("id").alias("_topic"), DOMAIN
    )
    works_with_domain = (
        get_latest_rows(works)
        .join(topic_domains, main_topic_id() == F.col("_topic"))
        .drop("_topic")
    )

    def write_extract(table: str, df: DataFrame) -> DataFrame:
        # Domains are few and large, so rebalance each across tasks of the session's target size.
        write_parquet(df.hint("rebalance", DOMAIN), join_path(output, table), DOMAIN)
        # Empty partition values are read back as null. No nulls are written, so restore them to "".
        return read_back(df, join_path(output, table)).fillna({DOMAIN: ""})

    domain_works = write_extract("works", works_with_domain)
    related_tables = {
        "citations": _get_intra_domain_citations(domain_works),
        "authors": _get_referenced_entities(
            domain_works, author_ids(), get_latest_rows(authors)
        ),
        "institutions": _get_referenced_entities(
            domain_works, institution_ids(), institutions
        ),
        "sources": _get_referenced_entities(
            domain_works, distinct_ids("locations.source.id"), sources
        ),
    }
    related_extracts = run_concurrently(
        works.sparkSession,
        lambda table: write_extract(table, related_tables[table]),
        related_tables,
    )

    extracts = {
        "works": domain_works,
        **dict(zip(related_tables, related_extracts, strict=True)),
    }
    tagged_dfs = [
        df.select(DOMAIN, F.lit(table).alias("table")) for table, df in extracts.items()
    ]
    count_exprs = [
        F.count_if(F.col("table") == table).alias(table) for table in extracts
    ]
    return union_all(tagged_dfs).groupBy(DOMAIN).agg(*count_exprs)


def run_extract_domains(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Write one self-contained extract per subject domain and return the row counts."""
    tables = read_tables(
        spark, root, "works", "authors", "institutions", "sources", "topics"
    )
    return extract_domains(*tables, output or scratch_path(spark, "extracts"))


def _get_intra_domain_citations(domain_works: DataFrame) -> DataFrame:
    edges = domain_works.select(
        DOMAIN,
        F.col("id").alias("citing_work_id"),
        F.explode(cited_ids()).alias("cited_work_id"),
    )
    targets = domain_works.select(DOMAIN, F.col("id").alias("cited_work_id"))
    intra_domain_edges = salted_join(
        edges, targets, [DOMAIN, "cited_work_id"], "left_semi"
    )
    return intra_domain_edges.select("citing_work_id", "cited_work_id", DOMAIN)


def _get_referenced_entities(
    domain_works: DataFrame, ids: Column, entity_df: DataFrame
) -> DataFrame:
    return entity_df.join(
        domain_works.select(F.explode(ids).alias("id"), DOMAIN).distinct(), "id"
    )
