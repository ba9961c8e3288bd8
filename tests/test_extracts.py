"""Tests for write parallelism in domain extracts."""

from pyspark.sql import functions as F

from shelfmark.plans.extracts import extract_domains
from shelfmark.session import temporary_setting
from tests.builders import table, make_work
from tests.comparing import assert_rows_equal


def test_large_domain_is_written_by_multiple_tasks(spark, tmp_path):
    works = table(spark, "works", [make_work(f"W{n}", topic="T") for n in range(4_000)])
    works = works.withColumn("title", F.sha2("id", 512))
    dimension_dfs = [
        table(spark, name, []) for name in ("authors", "institutions", "sources")
    ]
    topics = table(spark, "topics", [{"id": "T", "domain_id": "D"}])
    with (
        temporary_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
        ),
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k"
        ),
    ):
        counts = extract_domains(works, *dimension_dfs, topics, str(tmp_path))
    assert_rows_equal(counts, [("D", 4_000, 0, 0, 0, 0)])
    assert len(list(tmp_path.glob("works/domain_id=D/*.parquet"))) >= 4
