"""Tests for upserting deliveries into the works and citation edge tables."""

from shelfmark.plans.updates import (
    read_citation_edges,
    store_latest_versions,
    update_citation_edges,
    upsert_works,
)
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.schemas import WORKS_SCHEMA
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming.current import CurrentTable
from tests.builders import day, make_lines_df, list_parquet_files, table, make_work
from tests.comparing import assert_rows_equal, collect_rows

INITIAL_WORKS = [
    make_work("W1", 2019, ["W2"], updated_date=day(1), title="First draft"),
    make_work("W1", 2020, ["W2", "W3"], updated_date=day(2), title="Second draft"),
    make_work("W2", 2021, ["W3"], updated_date=day(2)),
    make_work("W3", None, updated_date=None),
    make_work(None, 2018, ["W1"], updated_date=day(1)),
]


def test_latest_versions_keep_all_columns_and_are_partitioned_by_year(spark, tmp_path):
    store_latest_versions(table(spark, "works", INITIAL_WORKS), str(tmp_path))
    actual = spark.read.parquet(str(tmp_path)).select(WORKS_SCHEMA.names)
    assert_rows_equal(actual, collect_rows(table(spark, "works", INITIAL_WORKS[1:4])))
    assert len({file.parent for file in list_parquet_files(tmp_path)}) == 3


def test_incremental_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    assert upsert_works(
        target, make_lines_df(spark, []), table(spark, "works", INITIAL_WORKS)
    ).isEmpty()
    initial_dirs = set(target.version.folders)

    lines = make_lines_df(
        spark,
        [
            make_work("W1", 2030, updated_date=day(3)),
            make_work("W1", 2022, updated_date=day(3)),
            make_work("W2", 1999, updated_date=day(2)),
            make_work("W3", 2022, updated_date=day(0)),
            make_work("W4", "n.d.", updated_date="some day"),
        ],
    )
    changes = upsert_works(target, lines)
    assert_rows_equal(
        changes, [("W1", "updated"), ("W3", "updated"), ("W4", "inserted")]
    )
    assert [path[-4:] for path in initial_dirs & set(target.version.folders)] == [
        "2021"
    ]

    assert upsert_works(target, lines).isEmpty()
    assert_rows_equal(
        target.read().select("id", YEAR, "title"),
        [
            ("W1", 2022, None),
            ("W2", 2021, None),
            ("W3", 2022, None),
            ("W4", None, None),
        ],
    )


def test_edges_are_replaced_for_newer_works_only(spark, tmp_path):
    target = CurrentTable(spark, str(tmp_path))
    works = table(spark, "works", INITIAL_WORKS)
    lines = make_lines_df(
        spark,
        [
            make_work("W1", cites=["W3", "W1", "W1", None], updated_date=day(3)),
            make_work("W2", cites=[], updated_date=day(1)),
            make_work("W4", cites=["W9"]),
        ],
    )
    assert_rows_equal(
        update_citation_edges(target, works, lines),
        [("W1", "W2", "delete"), ("W1", "W1", "insert"), ("W4", "W9", "insert")],
    )
    assert update_citation_edges(target, works, lines).isEmpty()
    expected_edges = [("W1", "W3"), ("W1", "W1"), ("W2", "W3"), ("W4", "W9")]
    assert_rows_equal(read_citation_edges(target), expected_edges)


def test_edge_updates_write_incrementally_and_ignore_stale_deliveries(spark, tmp_path):
    rows = [
        make_work(f"W{i}", cites=[f"X{i}"], updated_date=day(1)) for i in range(5_000)
    ]
    target = CurrentTable(spark, str(tmp_path))
    works = table(spark, "works", rows)
    august_lines, july_lines = (
        make_lines_df(
            spark, [make_work("W1", cites=[cited_id], updated_date=day(day_offset))]
        )
        for cited_id, day_offset in (("August", 220), ("July", 190))
    )
    assert update_citation_edges(target, works, august_lines).count() == 2
    assert update_citation_edges(target, works, july_lines).isEmpty()
    assert_rows_equal(
        read_citation_edges(target).filter("citing_work_id = 'W1'"), [("W1", "August")]
    )
    assert (
        spark.read.parquet(*map(str, list_parquet_files(tmp_path))).count()
        <= len(rows) + 2
    )


def test_upsert_adds_new_columns_and_widens_types(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    upsert_works(
        target, make_lines_df(spark, []), table(spark, "works", INITIAL_WORKS[2:3])
    )
    upsert_works(target, make_lines_df(spark, [make_work("W5", 2000, fee=12)]))
    assert_rows_equal(target.read().select("id", "fee"), [("W2", None), ("W5", 12)])
    upsert_works(target, make_lines_df(spark, [make_work("W6", 2001, fee="waived")]))
    assert_rows_equal(
        target.read().select("id", "fee"),
        [("W2", None), ("W5", "12"), ("W6", "waived")],
    )
