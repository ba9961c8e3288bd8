"""Tests for task parallelism in file compaction."""

from pyspark.sql import functions as F

from shelfmark.plans.compaction import compact_years
from shelfmark.sources.parquet import YEAR, write_parquet
from tests.builders import table, make_work
from tests.comparing import assert_rows_equal
from tests.traffic import collect_with_shuffle_bytes


def test_compacts_each_large_partition_in_separate_task_without_shuffle(
    spark, tmp_path
):
    years = [None, *range(2000, 2019)]
    works = table(
        spark, "works", [make_work(f"W{n}", years[n % 20]) for n in range(8_000)]
    )
    works = works.withColumn("title", F.sha2("id", 512))
    source = tmp_path / "scattered"
    output = tmp_path / "compact"
    write_parquet(works.repartition(3), str(source), YEAR)

    report, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: compact_years(spark, str(source), str(output), 300_000)
    )
    assert {row[YEAR]: row.files_after for row in report} == dict.fromkeys(years, 1)
    assert len({file.name.split("-")[1] for file in output.glob("*/*.parquet")}) == len(
        years
    )
    assert shuffle_bytes < 8_000 * 128 / 4
    assert_rows_equal(
        spark.read.parquet(str(output)).select(works.columns), works.collect()
    )
