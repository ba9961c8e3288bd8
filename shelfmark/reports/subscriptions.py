"""Journal usage report to support subscription decisions at an institution's library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import (
    cited_ids,
    institution_ids,
    is_open_access,
    main_source_id,
)
from shelfmark.operators.ranking import with_rank_stats
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage_with_count
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_tables

_COUNT_COLUMNS = ("published", "citations", "paywalled_citations")


def institution_source_usage(works: DataFrame, sources: DataFrame) -> DataFrame:
    """Count ``published`` works and outgoing ``citations`` per institution, year and source.

    ``paywalled_citations`` counts citations to works that are not open access, and ``paywall_rank``
    ranks sources by that count within each institution and year. Citations are aggregated per work
    and source before being attributed to the work's institutions.
    """
    works, work_count = stage_with_count(
        select_latest(
            works,
            YEAR,
            institutions=institution_ids(),
            cited=cited_ids(),
            source_id=main_source_id(),
            paywalled=~is_open_access(),
        )
    )
    affiliated_works = works.filter(F.array_size("institutions") > 0)
    cited_works = (
        works.selectExpr("id AS cited", "source_id", "paywalled").dropna().hint("merge")
    )
    citations = affiliated_works.select("id", F.explode("cited").alias("cited"))
    usage_events = (
        salted_join(citations, cited_works, "cited", at_most=work_count)
        .selectExpr("id", "source_id", "0", "1", "int(paywalled)")
        .union(
            affiliated_works.selectExpr("id", "source_id", "1", "0", "0").filter(
                "source_id IS NOT NULL"
            )
        )
        .toDF("id", "source_id", *_COUNT_COLUMNS)
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    usage, usage_count = stage_with_count(
        usage_events.repartition("id")
        .groupBy("id", "source_id")
        .agg(*sum_exprs)
        .join(affiliated_works.select("id", YEAR, "institutions").hint("merge"), "id")
        .withColumn("institution_id", F.explode("institutions"))
        .groupBy("institution_id", YEAR, "source_id")
        .agg(*sum_exprs)
    )
    source_lookup = sources.selectExpr(
        "id AS source_id", "display_name AS source_name", "publisher_id"
    )
    enriched_usage = salted_join(usage, source_lookup, "source_id", "left", usage_count)
    rank = (F.col("standing.above") + 1).cast("int").alias("paywall_rank")
    return with_rank_stats(
        enriched_usage, ["institution_id", YEAR], "paywalled_citations"
    ).select("institution_id", YEAR, *source_lookup.columns, *_COUNT_COLUMNS, rank)


def run_institution_source_usage(spark: SparkSession, root: str) -> DataFrame:
    """Report the journals each institution publishes in and cites, with paywalled citations."""
    return institution_source_usage(*read_tables(spark, root, "works", "sources"))
