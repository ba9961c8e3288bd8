"""Tests for Parquet I/O, versioned tables, compaction, staging and session settings."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmark.errors import ShelfmarkError
from shelfmark.operators.staging import get_checkpoint_dir, stage, stage_temporarily
from shelfmark.plans.compaction import compact_years
from shelfmark.plans.extracts import run_extract_domains
from shelfmark.session import temporary_setting
from shelfmark.sources.parquet import YEAR, write_parquet
from shelfmark.sources.tables import read_with_merged_schema, read_path
from shelfmark.sources.versioned import VersionedTable
from tests.builders import SCHEMAS, table, make_work
from tests.comparing import assert_rows_equal


def test_read_merges_schemas_across_files(spark, tmp_path):
    spark.sql("SELECT 'W1' AS id, 'A title' AS title").write.parquet(
        str(tmp_path), "append"
    )
    spark.sql("SELECT 'W2' AS id, 3L AS cited_by_count").write.parquet(
        str(tmp_path), "append"
    )
    actual = read_with_merged_schema(spark, str(tmp_path)).select(
        "id", "title", "cited_by_count"
    )
    assert_rows_equal(actual, [("W1", "A title", None), ("W2", None, 3)])


def test_write_refuses_to_overwrite_input_or_unrelated_files(spark, tmp_path):
    table_dir = tmp_path / "a table"
    write_parquet(spark.range(3), str(table_dir))
    with pytest.raises(ValueError, match="made from"):
        write_parquet(spark.read.parquet(str(table_dir)), str(table_dir))
    (table_dir / "part-0.gz").write_text("keep me")
    for target in (tmp_path, table_dir, table_dir / "part-0.gz"):
        with pytest.raises(ValueError, match="no earlier run has written"):
            write_parquet(spark.range(1), str(target))
    assert (table_dir / "part-0.gz").read_text() == "keep me"


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    initial_rows = [make_work("W1", 2020), make_work("W2", 2021), make_work("W3", None)]
    target.replace(table(spark, "works", initial_rows), YEAR)
    previous_snapshot = target.read()
    target.replace(
        table(spark, "works", [make_work("W4", 2020)]), YEAR, only=[2020, None]
    )

    assert_rows_equal(read_path(spark, str(tmp_path)).select("id"), [("W2",), ("W4",)])
    assert previous_snapshot.count() == 3
    assert len(target.unused_folders()) == 2
    with pytest.raises(ValueError, match="outside the partitions"):
        target.replace(
            table(spark, "works", [make_work("W5", 2021)]), YEAR, only=[2020]
        )


def test_failed_or_conflicting_write_is_not_committed(spark, tmp_path):
    writer = VersionedTable(spark, str(tmp_path))
    stale_writer = VersionedTable(spark, str(tmp_path))
    writer.replace(spark.range(2))
    with pytest.raises(PySparkException):
        writer.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(5))
    assert_rows_equal(read_path(spark, str(tmp_path)), [(0,), (1,)])


def test_compaction_preserves_rows_and_splits_only_large_partitions(spark, tmp_path):
    rows = [
        make_work(f"W{n}", 2024 if n > 20 else [2020, None][n % 2])
        for n in range(4_000)
    ]
    works = table(spark, "works", rows).withColumn("title", F.sha2("id", 512))
    source = str(tmp_path / "scattered")
    output = str(tmp_path / "compact")
    write_parquet(works.repartition(6), source, YEAR)

    for _ in range(2):
        report = {
            row[YEAR]: row
            for row in compact_years(spark, source, output, 300_000).collect()
        }
        file_counts = {year: row.files_after for year, row in report.items()}
        assert file_counts == {2024: 2, 2020: 1, None: 1}
    assert tuple(report[2024]) == (2024, 3_979, 3_979, 6, 2)
    assert_rows_equal(spark.read.parquet(output).select(works.columns), works.collect())


def test_domain_extract_has_all_columns_and_only_intra_domain_citations(
    spark, odd_root, tmp_path
):
    run_extract_domains(spark, odd_root, str(tmp_path))
    for name in ("works", "authors", "institutions", "sources"):
        assert read_path(spark, str(tmp_path / name)).columns == [
            *SCHEMAS[name].names,
            "domain_id",
        ]
    works = read_path(spark, str(tmp_path / "works")).select("id", "domain_id")
    citations = read_path(spark, str(tmp_path / "citations"))
    for id_column in ("citing_work_id", "cited_work_id"):
        assert citations.select(id_column, "domain_id").subtract(works).isEmpty()


def test_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = Path(urlsplit(get_checkpoint_dir(spark)).path)
    assert (
        checkpoint_dir
        in Path(urlsplit(stage(spark.range(1)).inputFiles()[0]).path).parents
    )
    with stage_temporarily(spark.range(1)) as staged_df:
        file = Path(urlsplit(staged_df.inputFiles()[0]).path)
        assert file.exists()
    assert checkpoint_dir.exists() and not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShelfmarkError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:/shared"


def test_overlapping_settings_are_restored_in_any_order(spark):
    first, second = (
        temporary_setting(spark, "spark.shelfmark.test", value) for value in "ab"
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.shelfmark.test") == "b"
    assert spark.conf.get("spark.shelfmark.test", None) is None
