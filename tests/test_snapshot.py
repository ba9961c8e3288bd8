"""Tests for reading and profiling raw snapshot files before conversion."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.errors import EmptySourceError
from shelfmark.plans.convert import ConversionOptions, convert_entity
from shelfmark.plans.fields import detect_schema_drift, profile_snapshot_fields
from shelfmark.plans.preflight import preflight
from shelfmark.session import temporary_setting
from shelfmark.sources.census import infer_schema
from shelfmark.sources.registry import REGISTRY
from shelfmark.sources.snapshot import (
    read_lines,
    read_numbered_lines,
    read_snapshot_lines,
)
from shelfmark.streaming.arrivals import read_line_stream
from shelfmark.streaming.convert import convert_arrivals
from tests.builders import to_json_line, write_files
from tests.comparing import assert_rows_equal


def test_preflight_counts_files_per_entity(spark, tmp_path):
    names = ["0.gz", "a/0.gz", "a/1.gz", "a/b/0.gz", "a/2.gz.tmp", "c/3.GZ", "_SUCCESS"]
    files = {f"works/{name}": [{}] for name in names}
    root = write_files(
        tmp_path, files | {"sdgs/manifest": [], "new one/0.gz": [], "loose.gz": []}
    )
    report = preflight(spark, root)

    assert report.count() == len(REGISTRY) + 1
    assert report.filter("(data_bytes > 0) != (data_files > 0)").isEmpty()
    assert_rows_equal(
        report.filter("has_folder OR entity = 'authors'").drop("data_bytes"),
        [
            ("works", True, True, 4, 3, 3),
            ("sdgs", True, True, 0, 1, 0),
            ("new one", False, True, 1, 0, 1),
            ("authors", True, False, 0, 0, 0),
        ],
    )


def test_preflight_raises_without_entity_directory(spark, tmp_path):
    for root in (tmp_path, tmp_path / "missing"):
        with pytest.raises(EmptySourceError):
            preflight(spark, str(root))


def test_line_provenance_is_preserved_across_batches_and_special_character_paths(
    spark, tmp_path
):
    lines = ["a", "", "c", "d", "e"]
    locations = [("", "0.gz"), ("a b/c+d", "1%20.gz"), ("k=08:30", "0.gz")]
    files = {f"works/{folder}/{name}": lines for folder, name in locations}
    root = write_files(tmp_path / "a [mirror]", files)
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        assert_rows_equal(
            read_snapshot_lines(spark, root),
            [
                ("works", *location, n, line)
                for location in locations
                for n, line in enumerate(lines, 1)
            ],
        )


def test_oversized_file_is_split_into_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    large = [{"n": n} for n in range(25_000)]
    small = [{"rare": True}]
    root = write_files(
        tmp_path, {"a/large.gz": large, "b [1]/{x}*.gz": small, "c.gz.tmp": small}
    )
    lines = read_lines(spark, root, small_bytes=1_000)

    (tmp_path / "a" / "large.gz").write_text(
        "Spoiled on purpose: it must not be opened again."
    )
    counts_per_file = (
        lines.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert sorted(count for _, count in counts_per_file.collect()) == [
        1,
        5_000,
        10_000,
        10_000,
    ]
    assert infer_schema(lines).names == ["n", "rare"]
    assert_rows_equal(lines, [(to_json_line(record),) for record in large + small])


def test_schema_drift_reports_added_removed_and_retyped_fields(spark, tmp_path):
    records = [
        {
            "id": "S1",
            "rank": "3rd",
            "note": None,
            "tags": [{"name": "a", "weight": 0.5}],
        }
    ]
    lines = read_snapshot_lines(spark, write_files(tmp_path, {"sources/0.gz": records}))
    stored_ddl = (
        "id string, rank int, note double, issn string, tags array<struct<name string>>"
    )
    assert_rows_equal(
        detect_schema_drift(lines, {"sources": StructType.fromDDL(stored_ddl)}).drop(
            "entity"
        ),
        [
            ("rank", "retyped", "bigint", "string", 1),
            ("issn", "gone", "string", None, 0),
            ("tags[].weight", "new", None, "double", 1),
        ],
    )


def test_underscore_and_dot_prefixed_paths_are_read_as_data(spark, tmp_path):
    names = [
        "a.gz",
        "_b.gz",
        ".c.gz",
        "_retry/d.gz",
        "x/.y/_e.gz",
        "_k=v/f.gz",
        "_g=1.gz",
    ]
    root = write_files(
        tmp_path / "in", {f"works/{name}": [{"id": name}] for name in names}
    )
    works_dir = f"{root}/works"
    expected = [(name,) for name in names]

    counts = (
        preflight(spark, root).filter("has_folder").select("data_files", "other_files")
    )
    assert_rows_equal(counts, [(len(names), 0)])
    relative_path = F.concat_ws("/", F.nullif("folder", F.lit("")), "file_name")
    assert_rows_equal(
        read_numbered_lines(spark, works_dir).select(relative_path), expected
    )
    converted = convert_entity(spark, "works", works_dir, str(tmp_path / "batch"))
    assert_rows_equal(converted.read(spark).select("id"), expected)
    for _ in range(2):
        convert_arrivals(
            read_line_stream(spark, works_dir), str(tmp_path / "stream")
        ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "stream")).select("id"), expected
    )


def test_splitting_large_file_preserves_line_numbers(spark, tmp_path):
    lines = read_numbered_lines(
        spark, write_files(tmp_path, {"0.gz": list("abc") * 7_000}), 10
    )
    assert lines.select(F.input_file_name()).distinct().count() == 3
    assert (
        lines.filter("line = substr('cab', int(line_no % 3) + 1, 1)").count() == 21_000
    )


def test_field_profiling_distinguishes_numeric_types_at_any_depth(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = [
        '{"a": 1.0, "b": 1e2, "c": 100000000000000000000, "d": [NaN, -Infinity]}',
        '{"NaN": 1, "NaN": 2, "d": [NaN]}',
        '{"deep": ' + "[" * 9 + "true" + "]" * 9 + "}",
        '{"a": "cut"}] junk',
    ]
    profile = profile_snapshot_fields(
        read_snapshot_lines(spark, write_files(tmp_path, {"x/0.gz": lines}))
    )
    assert_rows_equal(
        profile.filter("data_type != 'array'").select("path", "data_type", "filled"),
        [
            ("a", "double", 1),
            ("b", "double", 1),
            ("c", "bigint", 1),
            ("d[]", "double", 3),
            ("NaN", "bigint", 1),
            ("deep" + "[]" * 9, "boolean", 1),
        ],
    )


def test_snapshot_has_no_added_or_retyped_fields_against_its_converted_schema(
    spark, tmp_path
):
    records = [
        {
            "id": "W1",
            "publication_year": 2020,
            "index": {"salt": [1]},
            "topics": [{"score": 1}],
        },
        {
            "id": "W2",
            "publication_year": 2021,
            "index": {"tide": [2]},
            "note": {"by": "hand"},
        },
        {"id": "W3", "publication_year": "n.d.", "note": "none", "empty": {}},
    ]
    root = write_files(tmp_path / "in", {"works/0.gz": records})
    options = ConversionOptions(open_objects=("index",))
    works_schema = convert_entity(
        spark, "works", f"{root}/works", str(tmp_path / "out"), options
    ).schema
    stored_schemas = {"works": works_schema, "funders": StructType.fromDDL("id string")}
    drift = detect_schema_drift(read_snapshot_lines(spark, root), stored_schemas)
    assert_rows_equal(drift.select("entity", "change").distinct(), [("works", "gone")])
