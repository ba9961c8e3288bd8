"""Tests for converting gzipped JSON Lines to Parquet. The corrupt records are synthetic."""

import logging
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from shelfmark.errors import CorruptRecordsError, EmptySourceError, TooManyFieldsError
from shelfmark.plans.convert import (
    ConversionOptions,
    conversion_report,
    convert_entities,
    convert_entity,
    read_converted_names,
    resume_conversion,
)
from shelfmark.plans.status import job_status
from shelfmark.sources.census import MAX_PATHS
from shelfmark.sources.registry import REGISTRY
from shelfmark.sources.run_log import RunLog
from shelfmark.sources.schemas import WORKS_SCHEMA
from tests.builders import day, list_parquet_files, table, make_work, write_files
from tests.comparing import assert_rows_equal

DIRTY_WORKS = {
    "top.gz": [make_work("W1", 2020, fee=12), "", " \t"],
    "updated_date=2025-01-01/0.gz": [make_work("W2", 2021), '{"id": "W3", "tit'],
    "updated_date=2025-01-01/retry/0.gz": [
        make_work("W4", "n.d.", fee="waived"),
        make_work("W2", 2021),
    ],
    "updated_date=2025-01-01/1.gz.tmp": [make_work("W5")],
    "manifest": ["{"],
}


@pytest.fixture
def convert(spark, tmp_path_factory, tmp_path):
    """Return a function that writes source files and converts them to Parquet in ``tmp_path``."""

    def run_conversion(files, entity="works", **options):
        source = write_files(tmp_path_factory.mktemp("source"), files)
        return convert_entity(
            spark, entity, source, str(tmp_path), ConversionOptions(**options)
        )

    return run_conversion


def test_partitions_works_by_year_and_counts_corrupt_records(
    spark, convert, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "shelfmark"):
        result = convert(DIRTY_WORKS)

    assert (result.records, result.corrupt) == (5, 2)
    assert "5 records read" in caplog.text and "2 corrupt records" in caplog.text
    output_df = spark.read.parquet(result.output)
    assert set(output_df.columns) == {*WORKS_SCHEMA.names, "fee"}
    assert_rows_equal(
        output_df.select("id", "publication_year", "fee"),
        [
            ("W1", 2020, "12"),
            *[("W2", 2021, None)] * 2,
            (None, None, None),
            ("W4", None, "waived"),
        ],
    )
    files = list_parquet_files(tmp_path)
    years = [file.parent.name.removeprefix("publication_year=") for file in files]
    assert years == ["2020", "2021", "__HIVE_DEFAULT_PARTITION__"]
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"


def test_valid_records_round_trip_without_warnings(spark, convert, data_dir, caplog):
    original_df = spark.read.parquet(str(data_dir / "sf0.001" / "works.parquet"))
    rows = original_df.toArrow().to_pylist()
    with caplog.at_level(logging.WARNING, "shelfmark"):
        result = convert({"a/0.gz": rows[::2], "b/0.gz": rows[1::2]})
    assert (result.records, result.corrupt, caplog.text) == (len(rows), 0, "")
    assert original_df.exceptAll(
        result.read(spark).select(original_df.columns)
    ).isEmpty()


def test_partition_file_is_sorted_by_citation_count(convert, tmp_path):
    convert(
        {
            "0.gz": [
                make_work(f"W{count}", cited_by_count=count)
                for count in (5, 2000, 0, 70)
            ]
        }
    )
    (file,) = list_parquet_files(tmp_path)
    assert pq.read_table(file)["cited_by_count"].to_pylist() == [0, 5, 70, 2000]


def test_second_conversion_overwrites_all_partitions(spark, convert, tmp_path):
    convert({"0.gz": [make_work("W1", 2205), make_work("W2", 2020)]})
    convert({"0.gz": [make_work("W3", 2020)]})
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), [("W3",)])


@pytest.mark.parametrize(
    ("entity", "files"), [("subfields", 5), ("awards", 1), ("unlisted", 20)]
)
def test_unpartitioned_entities_use_configured_file_count(
    convert, tmp_path, entity, files
):
    result = convert({"0.gz": [{"id": str(i)} for i in range(100)]}, entity)
    assert (result.records, len(list_parquet_files(tmp_path))) == (100, files)


def test_preserves_fields_with_case_collisions_or_special_characters(spark, convert):
    records = [{"id": "a", "Id": "b", "x.y z": 1, "geo": {"lat": 1, "LAT": 2.5}}]
    row = (
        convert({"0.gz": records}, "awards").read(spark).first().asDict(recursive=True)
    )
    geo = {"LAT": 2.5, "lat_2": 1}
    assert row == {"id": "a", "display_name": None, "Id_2": "b", "x.y z": 1, "geo": geo}


def test_duplicate_json_key_keeps_last_value(spark, convert):
    lines = ['{"id": "a", "id": "b", "geo": {"lat": 1, "lat": 2}}', '{"id": "c"}']
    output_df = convert({"0.gz": lines}, "awards").read(spark)
    assert_rows_equal(output_df.select("id", "geo.lat"), [("b", 2), ("c", None)])


def test_directory_name_is_not_treated_as_glob(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a[1]/0.gz": [{"id": "x"}], "a1/0.gz": [{"id": "y"}]}
    )
    conversions = convert_entities(spark, source, str(tmp_path / "out"), ["a[1]"])
    assert_rows_equal(read_converted_names(spark, conversions), [("a[1]", "x", None)])


def test_object_with_dynamic_keys_becomes_map_when_configured(spark, convert):
    works = [
        {"id": f"W{n}", "nested": {"index": {f"word{n}": [n]}}}
        for n in range(MAX_PATHS)
    ]
    with pytest.raises(TooManyFieldsError, match="nested.index"):
        convert({"0.gz": works})
    output_df = convert({"0.gz": works}, open_objects=("nested.index",)).read(spark)
    assert output_df.filter("id = 'W7'").first().nested["index"] == {"word7": "[7]"}


def test_wide_struct_preserves_all_fields_and_types(spark, convert):
    ids = {f"key{i}": i for i in range(600)}
    row = (
        convert({"0.gz": [{"id": "A1", "ids": ids, "extra": {}}]}, "authors")
        .read(spark)
        .first()
    )
    assert (row.ids.asDict(), row.extra) == (ids | {"profile": None}, {})


def test_infers_extra_fields_in_declared_array_despite_mistyped_element(spark, convert):
    output_df = convert({"0.gz": [{"topics": [{"id": "T1", "rank": 1}, "x"]}]}).read(
        spark
    )
    assert_rows_equal(
        output_df.select("topics.id", "topics.rank"), [(["T1", None], [1, None])]
    )


def test_declared_and_pinned_schemas_drop_unknown_fields(
    spark, convert, tmp_path_factory
):
    pinned_root = tmp_path_factory.mktemp("earlier")
    spark.sql("SELECT 'G0' AS id, 1L AS amount").write.parquet(
        str(pinned_root / "awards")
    )
    files = {"0.gz": [{"id": "G1", "amount": 5, "note": "new"}]}
    assert convert(files, "awards", fields="declared").schema.names == [
        "id",
        "display_name",
    ]
    result = convert(files, "awards", fields="pinned", pinned_root=str(pinned_root))
    assert_rows_equal(result.read(spark), [("G1", None, 5)])


def test_quarantines_corrupt_records(spark, convert, tmp_path_factory):
    quarantine_root = tmp_path_factory.mktemp("aside")
    result = convert(
        DIRTY_WORKS, on_corrupt="quarantine", quarantine_root=str(quarantine_root)
    )
    assert_rows_equal(result.read(spark).select("id"), [("W1",), ("W2",), ("W2",)])
    assert_rows_equal(
        spark.read.parquet(str(quarantine_root / "works")).select(
            "folder", "file_name", "line_no", "reason"
        ),
        [
            ("updated_date=2025-01-01", "0.gz", 2, "malformed"),
            ("updated_date=2025-01-01/retry", "0.gz", 1, "mistyped"),
        ],
    )


def test_rejected_source_preserves_existing_output(convert, tmp_path):
    convert({"0.gz": [make_work("W1")]})
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(CorruptRecordsError):
        convert(DIRTY_WORKS, on_corrupt="fail")
    for empty_source in ({}, {"manifest": ["{}"]}, {"0.gz": ["", " "]}):
        with pytest.raises(EmptySourceError):
            convert(empty_source)
    assert list_parquet_files(tmp_path) == files_before


def test_converts_source_with_only_corrupt_records(spark, convert):
    result = convert({"0.gz": ["oops", "{"]}, "awards")
    assert (result.records, result.corrupt) == (2, 2)
    assert_rows_equal(result.read(spark), [(None, None)] * 2)


def test_rejects_output_path_overlapping_source(spark, tmp_path):
    source = write_files(tmp_path / "works", {"0.gz": [make_work("W1")]})
    for output in (tmp_path, tmp_path / "works", tmp_path / "works" / "parquet"):
        with pytest.raises(ValueError, match="overlaps"):
            convert_entity(spark, "works", source, str(output))


@pytest.mark.parametrize(
    "options", [{"fields": "all"}, {"fields": "pinned"}, {"on_corrupt": "quarantine"}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ConversionOptions(**options)


def test_failures_are_isolated_and_resume_retries_only_failed_entities(spark, tmp_path):
    files = {
        "works/0.gz": [make_work("W1"), "oops"],
        "work-types/0.gz": [{"id": "book"}],
    }
    source = write_files(tmp_path / "in", files)
    output = str(tmp_path / "out")
    (tmp_path / "in" / "awards").mkdir()
    (tmp_path / "in" / "awards" / "0.gz").write_text("this is not gzip")

    conversions = convert_entities(spark, source, output)
    report = conversion_report(spark, conversions)
    assert (
        report.filter("state = 'FAILED' AND rows_written IS NULL").count()
        == len(REGISTRY) - 2
    )
    assert_rows_equal(
        report.filter("state = 'SUCCEEDED'").drop("state"),
        [("works", "works", 2, 1, 2), ("work-types", "work_types", 1, 0, 1)],
    )
    assert_rows_equal(
        read_converted_names(spark, conversions[1:]), [("work-types", "book", None)]
    )
    assert (
        job_status(RunLog.under(spark, output).read()).filter("NOT all_done").isEmpty()
    )

    files_before = list_parquet_files(tmp_path / "out" / "works")
    write_files(tmp_path / "in", {"awards/0.gz": [{"id": "G1"}]})
    assert_rows_equal(
        resume_conversion(spark, source, output).filter("outcome != 'failed'"),
        [
            ("awards", "FAILED", "converted", 1),
            ("works", "SUCCEEDED", "skipped", None),
            ("work-types", "SUCCEEDED", "skipped", None),
        ],
    )
    assert list_parquet_files(tmp_path / "out" / "works") == files_before
    assert (
        resume_conversion(spark, source, output)
        .filter("outcome = 'converted'")
        .isEmpty()
    )


def test_resume_uses_scheduler_run_history(spark, tmp_path):
    source = write_files(tmp_path / "in", {"awards/0.gz": [{}], "sdgs/0.gz": [{}]})
    runs = [
        {"run_id": 1, "entity": "awards", "state": "SUCCEEDED", "started_on": day(1)},
        {"run_id": 2, "entity": "awards", "state": "TIMEOUT", "started_on": day(1)},
        {"run_id": 3, "entity": "sdgs", "state": "RUNNING", "started_on": day(1)},
    ]
    actual = resume_conversion(
        spark, source, str(tmp_path / "out"), table(spark, "job_runs", runs)
    )
    assert_rows_equal(
        actual.filter("outcome != 'failed'"),
        [("awards", "TIMEOUT", "converted", 1), ("sdgs", "RUNNING", "skipped", None)],
    )


def test_run_log_reports_running_timed_out_and_stopped_runs(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), log.run("works"):
        assert log.read().first().state == "RUNNING"
        assert (
            RunLog(spark, str(tmp_path), timedelta(0)).read().first().state == "TIMEOUT"
        )
        raise KeyboardInterrupt
    assert_rows_equal(log.read().select("entity", "state"), [("works", "STOPPED")])
