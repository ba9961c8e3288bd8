"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfmark.operators.skew import filter_by_keys
from shelfmark.operators.staging import IterationStager
from shelfmark.plans.bridges import AUTHORSHIPS, flatten
from shelfmark.reports import authors, citations, overview, search, subjects
from shelfmark.session import temporary_setting
from shelfmark.sources.filesystem import Location
from shelfmark.sources.parquet import write_partitioned
from shelfmark.sources.tables import read_path, read_table


@pytest.fixture(scope="module")
def works(spark, odd_root, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("by-year"))
    write_partitioned(read_table(spark, odd_root, "works"), output_dir)
    return read_path(spark, output_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with temporary_setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_fields(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


def test_year_filter_prunes_partitions(works, plan_of):
    assert re.search(
        r"PartitionFilters: \[.* = 2024", plan_of(overview.works_of_year(works, 2024))
    )


def test_count_by_year_reads_no_data_columns(works, plan_of):
    assert "ReadSchema: struct<>" in plan_of(overview.works_by_year(works))


def test_filters_are_pushed_down_to_scan(works, plan_of):
    assert "StringContains(title,salt)" in plan_of(search.title_search(works, "salt"))
    assert "GreaterThan(cited_by_count,1000)" in plan_of(
        overview.top_cited_works(works)
    )


def test_top_cited_works_avoids_global_sort(works, plan_of):
    plan = plan_of(overview.top_cited_works(works))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_bridge_prunes_nested_columns_and_avoids_shuffle(works, plan_of):
    plan = plan_of(flatten(works, AUTHORSHIPS))
    assert "Exchange" not in plan
    assert get_scanned_fields(plan) == set(
        ".".join(AUTHORSHIPS.leaves.values()).split(".")
    )


def test_version_deduplication_uses_partial_aggregation(works, plan_of):
    plan = plan_of(authors.author_impact(works))
    assert "partial_max_by" in plan
    assert get_scanned_fields(plan) == {
        "id",
        "updated_date",
        "cited_by_count",
        "authorships",
        "author",
    }


def test_top_works_per_topic_applies_group_limit_before_shuffle(works, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(subjects.top_works_per_topic(works))
    )


def test_citation_counts_are_never_broadcast(works, plan_of):
    assert "Broadcast" not in plan_of(citations.citations_by_year(works))


def test_author_self_citations_avoids_broadcast(works, plan_of):
    assert "Broadcast" not in plan_of(authors.author_self_citations(works))


def test_small_key_list_is_pushed_down_to_scan(works, plan_of):
    plan = plan_of(filter_by_keys(works, "id", [f"W{i}" for i in range(25)]))
    assert re.search(r"PushedFilters: \[Or\(Or\(In\(id", plan)


def test_iteration_stager_keeps_only_latest_state(spark):
    stager = IterationStager(spark)
    state = spark.range(1)
    files = []
    for _ in range(3):
        state, metrics = stager.advance(
            state.selectExpr("id + 1 AS id"), top=F.max("id")
        )
        files.append(state.inputFiles()[0])
    assert metrics == {"top": 3}
    assert [Location(spark, file).exists() for file in files] == [False, False, True]
