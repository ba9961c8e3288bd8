"""Tests for the catalog, the initial load and the monthly refresh."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from shelfmark.plans import database as jobs
from shelfmark.plans.bridges import BRIDGES, CITATIONS, build_bridges
from shelfmark.sources.catalog import Database
from shelfmark.sources.parquet import YEAR, write_parquet, write_partitioned
from shelfmark.sources.registry import REGISTRY
from shelfmark.sources.releases import list_superseded_folders
from shelfmark.sources.tables import read_table
from shelfmark.sources.versioned import VersionedTable
from tests.builders import list_parquet_files, table, make_work, write_files
from tests.comparing import assert_rows_equal

FIRST_SNAPSHOT = {
    "works/0.gz": [
        make_work("W1", 2205, cites=["W2", None]),
        make_work("W2", 2020, by=["A1"]),
        "oops",
    ],
    "work-types/0.gz": [{"id": "book"}],
}
SECOND_SNAPSHOT = {
    "works/0.gz": [make_work("W2", 2020, fee=1), make_work("W3", 2025, cites=["W2"])],
    "sdgs/0.gz": [{"id": "1"}],
}


@pytest.fixture
def loaded(spark, database, tmp_path):
    source = write_files(tmp_path / "first", FIRST_SNAPSHOT)
    return jobs.load_snapshot(spark, source, str(tmp_path / "db"), database.name)


def refresh(spark, database, tmp_path):
    source = write_files(tmp_path / "second", SECOND_SNAPSHOT)
    return jobs.refresh_database(spark, source, str(tmp_path / "db"), database.name)


def test_load_creates_queryable_database_and_is_idempotent(
    spark, database, tmp_path, loaded
):
    expected = {entity.table: None for entity in REGISTRY} | {
        bridge.table: 0 for bridge in BRIDGES
    }
    expected |= {
        "works": 3,
        "work_types": 1,
        "works_citations": 2,
        "works_authorships": 1,
    }
    assert dict(loaded.drop("kind").collect()) == expected

    reloaded = jobs.load_snapshot(
        spark, str(tmp_path / "first"), str(tmp_path / "db"), database.name
    )
    assert dict(reloaded.drop("kind").collect()) == expected
    assert database.partition_count("works") == 3
    assert_rows_equal(
        spark.sql(f"SELECT id FROM {database.name}.works WHERE {YEAR} = 2020"),
        [("W2",)],
    )


def test_refresh_replaces_stale_rows_partitions_and_schema(
    spark, database, tmp_path, loaded
):
    expected = [
        ("works", 2020, 1),
        ("works", 2025, 1),
        ("works_citations", 2025, 1),
        ("work_types", None, 1),
        ("sdgs", None, 1),
    ]
    assert_rows_equal(refresh(spark, database, tmp_path), expected)
    assert_rows_equal(refresh(spark, database, tmp_path), expected)
    assert database.partition_count("works") == 2
    assert "fee" in database.table("works").columns

    root = str(tmp_path / "db")
    works = read_table(spark, root, "works")
    assert_rows_equal(works.select("id"), [("W2",), ("W3",)])
    superseded = [
        Path(urlsplit(folder).path) for folder in list_superseded_folders(spark, root)
    ]
    assert len(superseded) == 2 * (1 + len(BRIDGES)) + 1 and all(
        folder.exists() for folder in superseded
    )
    assert not set(superseded) & set(Path(urlsplit(works.inputFiles()[0]).path).parents)
    with pytest.raises(ValueError, match="has been refreshed"):
        jobs.load_snapshot(spark, str(tmp_path / "first"), root, database.name)


def test_interrupted_refresh_leaves_tables_unchanged(
    spark, database, tmp_path, loaded, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    counts_before = jobs.count_rows_by_table_and_year(database).collect()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "write_bridges", interrupt)
        refresh(spark, database, tmp_path)
    assert_rows_equal(jobs.count_rows_by_table_and_year(database), counts_before)
    assert read_table(spark, str(tmp_path / "db"), "works").count() == 3

    refresh(spark, database, tmp_path)
    assert database.table("works").count() == 2


def test_register_tables_is_idempotent_and_does_not_modify_files(
    spark, database, tmp_path
):
    works = table(spark, "works", [make_work("W1", 2020), make_work("W2", 2021), {}])
    write_partitioned(works, str(tmp_path / "works"))
    write_parquet(table(spark, "funders", []), str(tmp_path / "funders"))
    mtimes = {file: file.stat().st_mtime_ns for file in list_parquet_files(tmp_path)}
    for _ in range(2):
        actual = jobs.register_tables(spark, str(tmp_path), database.name)
        assert_rows_equal(actual, [("works", 3, 3), ("funders", 0, 0)])
    assert {
        file: file.stat().st_mtime_ns for file in list_parquet_files(tmp_path)
    } == mtimes


@pytest.mark.parametrize(("rows", "partitions"), [([], 0), ([{}], 1)])
def test_registers_works_with_no_rows_or_only_null_years(
    spark, database, tmp_path, rows, partitions
):
    write_partitioned(table(spark, "works", rows), str(tmp_path / "works"))
    actual = jobs.register_tables(spark, str(tmp_path), database.name)
    assert_rows_equal(actual, [("works", len(rows), partitions)])


def test_adds_year_partition_from_external_location(spark, database, tmp_path):
    write_partitioned(
        table(spark, "works", [make_work("W1", 2020), {}]), str(tmp_path / "works")
    )
    database.attach("works", str(tmp_path / "works"))
    location = str(tmp_path / "it's elsewhere")
    write_parquet(table(spark, "works", [make_work("W2")]).drop(YEAR), location)

    existing = [(2020, 1, 1), (None, 1, 1)]
    assert_rows_equal(
        jobs.add_year_partition(database, 2024, location), [*existing, (2024, 0, 1)]
    )
    assert_rows_equal(
        jobs.add_year_partition(database, 2024, location), [*existing, (2024, 1, 1)]
    )


def test_rebuilds_bridge_tables_after_interrupted_run(spark, database, tmp_path):
    build_bridges(
        table(spark, "works", [make_work("W1", cites=["a"])]), database, str(tmp_path)
    )
    (tmp_path / CITATIONS.table / "_temporary" / "0").mkdir(parents=True)
    works = table(
        spark,
        "works",
        [make_work("W2", cites=["b", "b", None]), make_work("W3", cites=[])],
    )
    assert_rows_equal(
        build_bridges(works, database, str(tmp_path), [CITATIONS]),
        [(CITATIONS.table, 3)],
    )
    assert_rows_equal(
        database.table(CITATIONS.table),
        [("W2", 2020, cited) for cited in ("b", "b", None)],
    )


def test_attaches_versioned_table(spark, database, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(
        table(spark, "works", [make_work("W1", 2020), make_work("W2", None)]), YEAR
    )
    versioned_table.replace(
        table(spark, "works", [make_work("W3", 2020)]), YEAR, only=[2020]
    )
    database.attach("works", str(tmp_path))
    assert_rows_equal(
        database.table("works").select("id", YEAR), [("W3", 2020), ("W2", None)]
    )


def test_replace_does_not_drop_managed_table(spark, database, tmp_path):
    spark.range(3).write.saveAsTable(f"{database.name}.funders")
    write_parquet(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="not an external table"):
        database.replace("funders", str(tmp_path))
    assert database.table("funders").count() == 3


def test_reload_drops_table_for_entity_missing_from_snapshot(
    spark, database, tmp_path, loaded
):
    root = str(tmp_path / "db")
    row_counts = jobs.load_snapshot(
        spark, write_files(tmp_path / "second", SECOND_SNAPSHOT), root, database.name
    )
    assert dict(row_counts.drop("kind").collect())["work_types"] is None
    assert not jobs.open_database(spark, root, f"{database.name}_later").has(
        "work_types"
    )


def test_open_database_completes_refresh_interrupted_during_table_swap(
    spark, database, tmp_path, loaded, monkeypatch
):
    def drop_and_interrupt(self, table_name, _):
        self.forget(table_name)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Database, "_take_over", drop_and_interrupt)
        refresh(spark, database, tmp_path)
    jobs.open_database(spark, str(tmp_path / "db"), database.name)
    assert all(database.has(bridge.table) for bridge in BRIDGES)
    assert_rows_equal(database.table("works").select("id"), [("W2",), ("W3",)])
    assert_rows_equal(database.table(CITATIONS.table), [("W3", 2025, "W2")])


def test_reopened_database_preserves_manual_changes_until_refresh(
    spark, database, tmp_path
):
    root, partition_path, notes_path = (
        str(tmp_path / name) for name in ("db", "late", "extra")
    )
    spark.sql("SELECT 'W1' id, 'a' a").write.parquet(f"{root}/works/{YEAR}=2020")
    spark.sql("SELECT 'W2' id, 'b' b").write.parquet(f"{root}/works/{YEAR}=2021")
    spark.sql("SELECT 'W3' id, 'c' c").write.parquet(partition_path)
    spark.range(3).write.parquet(notes_path)

    def reopen(suffix):
        return jobs.open_database(spark, root, f"{database.name}_{suffix}")

    jobs.add_year_partition(reopen("first"), 2024, partition_path, root)
    jobs.attach_table(reopen("second"), root, "notes", notes_path)
    for _ in range(2):
        assert reopen("third").table("notes").count() == 3
        assert_rows_equal(
            reopen("third").table("works").select("id", "a", "b", "c", YEAR),
            [
                ("W1", "a", None, None, 2020),
                ("W2", None, "b", None, 2021),
                ("W3", None, None, "c", 2024),
            ],
        )
    refresh(spark, database, tmp_path)
    assert_rows_equal(reopen("fourth").table("works").select(YEAR), [(2020,), (2025,)])
