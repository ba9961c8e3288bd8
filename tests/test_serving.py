"""Tests for SQL execution, string casts, pandas and CSV export, and unordered LIMIT queries."""

import csv
from itertools import product

import pytest

from shelfmark.errors import QueryError
from shelfmark.operators.literals import literal_table
from shelfmark.plans.serving import as_pandas, cast_to_strings, run_statement
from shelfmark.reports.overview import preview, works_of_year, year_totals
from shelfmark.reports.search import title_search
from shelfmark.session import temporary_setting
from shelfmark.sources.csv import read_csv, write_csv
from tests.builders import table, make_work
from tests.comparing import assert_rows_equal


def test_large_result_preserves_row_order_across_files(spark, database, tmp_path):
    sql = "SELECT id, NULL AS nothing, id FROM range(:rows) ORDER BY 1 DESC"
    with (
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        temporary_setting(spark, "spark.sql.files.maxRecordsPerFile", "50"),
    ):
        result = run_statement(
            spark, sql, database.name, str(tmp_path), {"rows": 1_000}
        )
    assert len(result.inputFiles()) > 8
    assert_rows_equal(
        cast_to_strings(result), [(1_000 - n, str(n), "", str(n)) for n in range(1_000)]
    )


@pytest.mark.parametrize(
    ("sql", "reason"),
    [
        ("SELEKT 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT * FROM missing", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT 1 / id FROM range(2)", "DIVIDE_BY_ZERO"),
    ],
)
def test_failed_statement_raises_query_error_with_reason(
    spark, database, tmp_path, sql, reason
):
    with pytest.raises(QueryError, match=reason):
        run_statement(spark, sql, database.name, str(tmp_path))
    assert spark.catalog.currentDatabase() == "default"


def test_as_pandas_returns_all_rows_or_raises_above_max_rows(spark):
    assert as_pandas(spark.range(3), max_rows=3).id.tolist() == [0, 1, 2]
    with pytest.raises(QueryError):
        as_pandas(spark.range(4), max_rows=3)


def test_csv_round_trips_special_characters(spark, tmp_path):
    special_chars = ["", '"', ",", "\\", "\n", "\r", " ", "#", "格"]
    texts = [
        None,
        "null",
        "a",
        "x" * 100_000,
        *{"".join(p) for p in product(special_chars, repeat=3)},
    ]
    rows = [(text, n, text) for n, text in enumerate(texts)] + [
        (None, None, None),
        ("a", 0, "b"),
    ]
    original = literal_table(spark, rows, "a string, n int, b string")
    write_csv(spark.range(1), str(tmp_path))
    write_csv(original, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), original.schema), rows)

    cells = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            cells += [row["a"] for row in csv.DictReader(file)]
    assert sorted(cells) == sorted(row[0] or "" for row in rows)


def test_title_search_is_case_sensitive_and_treats_wildcards_literally(spark):
    titles = ["100% salt_free", "100% Salt_free", "100 g salt free", None]
    works = table(
        spark,
        "works",
        [make_work(f"W{n}", title=title) for n, title in enumerate(titles)],
    )
    assert_rows_equal(title_search(works, "% salt_"), [("W0", titles[0], 2020, None)])
    assert title_search(works, "100", rows=2).count() == 2


def test_preview_returns_subset_of_table(spark, odd_rows):
    works = table(spark, "works", odd_rows["works"])
    preview_df = spark.createDataFrame(preview(works).toArrow())
    assert preview_df.count() == 5 and preview_df.exceptAll(works).isEmpty()


def test_year_reports_include_duplicates_and_null_ids(spark):
    rows = [make_work("W1", 2024, cited_by_count=2)] * 2 + [
        make_work(None, 2024),
        make_work("W2", None),
    ]
    works = table(spark, "works", rows)
    assert_rows_equal(
        works_of_year(works, 2024).select("id"), [("W1",), ("W1",), (None,)]
    )
    assert_rows_equal(year_totals(works), [(2024, 3, 2, 4), (None, 1, 1, 0)])
