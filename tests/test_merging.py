"""Tests for batch and streaming merges of deliveries and upstream merge notices into a database."""

import logging

import pytest

from shelfmark.plans import merging
from shelfmark.plans.database import load_snapshot, open_database
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table
from shelfmark.streaming.arrivals import read_line_stream
from shelfmark.streaming.evolving import stream_to_database
from tests.builders import day, table, make_work, write_files
from tests.comparing import assert_rows_equal


def make_merge_notices(spark, successors: dict[str, str | None]):
    rows = [
        {
            "notice_id": notice_id,
            "entity": "works",
            "id": old_id,
            "merged_into_id": new_id,
        }
        for notice_id, (old_id, new_id) in enumerate(successors.items())
    ]
    return table(spark, "merged_ids", rows)


def test_merge_delivery_upserts_rows_and_updates_schema_and_bridges(
    spark, database, tmp_path, monkeypatch
):
    snapshot_files = {
        "works/0.gz": [
            make_work("W1", cites=["W2"], updated_date=day(1)),
            make_work("W2", fee=3),
        ],
        "funders/0.gz": [{"id": "F1", "geo": {"lat": 1}}],
    }
    delivery_files = {
        "works/0.gz": [
            make_work("W1", 2021, ["W3"], updated_date=day(2), fee="waived"),
            make_work("W2"),
        ],
        "funders/0.gz": [{"id": "F2", "geo": {"lat": 0.5, "city": "Salt"}}],
    }
    root = str(tmp_path / "db")
    source = write_files(tmp_path / "second", delivery_files)
    load_snapshot(
        spark, write_files(tmp_path / "first", snapshot_files), root, database.name
    )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(merging, "complete_release", None)
        merging.merge_delivery(spark, source, root, database.name)
    assert_rows_equal(database.table("works_citations"), [("W1", 2020, "W2")])

    for expected_changes in (
        [("works", "W1", "updated"), ("funders", "F2", "inserted")],
        [],
    ):
        assert_rows_equal(
            merging.merge_delivery(spark, source, root, database.name), expected_changes
        )
        assert_rows_equal(
            database.table("works").select("id", "fee"), [("W1", "waived"), ("W2", "3")]
        )
        assert_rows_equal(
            database.table("funders").select("geo.*"), [(1.0, None), (0.5, "Salt")]
        )
        assert_rows_equal(database.table("works_citations"), [("W1", 2021, "W3")])


def test_merge_chains_resolve_to_survivor_deletion_or_min_id_in_cycle(spark):
    successors = {f"a{i}": f"a{i + 1}" for i in range(70)}
    successors |= {f"b{i}": f"b{i + 1}" for i in range(20)} | {"b20": "c7"}
    successors |= {f"c{i}": f"c{(i + 1) % 37}" for i in range(37)}
    successors |= {"gone": None, "follows": "gone", "itself": "itself"}
    survivor_by_prefix = {"a": "a70", "b": "c0", "c": "c0", "g": None, "f": None}
    expected = [
        ("works", old_id, survivor_by_prefix[old_id[0]])
        for old_id in successors.keys() - {"c0", "itself"}
    ]
    assert_rows_equal(
        merging.resolve_surviving_ids(make_merge_notices(spark, successors)), expected
    )


def test_apply_merged_ids_removes_retired_ids_and_remaps_links(spark, tmp_path):
    rows = [
        make_work("W1", cites=["W2", "W3", "W4"], by=["A1"]),
        make_work("W2", cites=["W3"], by=["A2"]),
        {},
    ]
    tables = table(spark, "works", rows), table(spark, "authors", [])
    links = merging.apply_merged_ids(
        *tables, make_merge_notices(spark, {"W2": "W3", "W4": None}), str(tmp_path)
    )
    assert_rows_equal(
        links,
        [
            ("citation", "W1", "W3", 2, False),
            ("authorship", "W1", "A1", 1, False),
            ("authorship", "W3", "A2", 1, True),
        ],
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "works").select("id"), [("W1",), (None,)]
    )


def test_streaming_adds_columns_and_widens_types_across_restarts(
    spark, database, tmp_path, caplog
):
    # The last line of the first file simulates a truncated download.
    batches = [
        {"works/0.gz": [make_work("W1", 2020, fee=1, late=None), '{"id": "W']},
        {
            "works/1.gz": [make_work("W2", 2020, fee=2, biblio={"volume": 7})],
            "new-kind/0.gz": [{"id": 1}],
        },
        {
            "works/2.gz": [make_work("W3", "n.d.", fee="waived", late=True)],
            "new-kind/1.gz": [{"id": 0.5}],
        },
        {"works/3.gz": [make_work("W4", 2020)]},
    ]
    input_dir = tmp_path / "mirror"
    output_dir = str(tmp_path / "db")
    with caplog.at_level(logging.INFO, "shelfmark"):
        for expected_count, files in zip((2, 3, 4, 5), batches, strict=True):
            lines = read_line_stream(spark, write_files(input_dir, files))
            stream_to_database(lines, output_dir, database).awaitTermination()
            assert database.table("works").count() == expected_count
    assert "works, batch 0: 2 records read, 1 corrupt" in caplog.text
    assert "new fields: biblio, biblio.volume" in caplog.text

    reopened = open_database(spark, output_dir, f"{database.name}_later")
    assert_rows_equal(
        reopened.table("works").select("id", YEAR, "fee", "late", "biblio.volume"),
        [
            (None, None, None, None, None),
            ("W1", 2020, "1", None, None),
            ("W2", 2020, "2", None, 7),
            ("W3", None, "waived", True, None),
            ("W4", 2020, None, None, None),
        ],
    )
    assert_rows_equal(database.table("new_kind").select("id"), [(1.0,), (0.5,)])
