"""Tests for repeated-line removal and the index runs that store line counts."""

import pytest

from shelfmark.llm.repeated_lines import (
    LineIndex,
    compute_line_hashes,
    strip_repeated_lines,
)
from tests.comparing import assert_rows_equal
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
)


@pytest.mark.parametrize("batches", [1, 4])
def test_removes_lines_that_reach_min_documents(spark, as_if_large, batches):
    texts = {
        1: "Home\n\nfirst\nÉté\nHOME \r",
        2: "\thome\n\nsecond\nété\nonly two",
        3: "only two\n\nhome\nonly two\nété",
        4: "home",
    }
    assert_rows_equal(
        strip_repeated_lines(
            make_documents(spark, texts), min_documents=3, batches=batches
        ),
        [
            (1, "\nfirst\nÉté", 5, 2),
            (2, "\nsecond\nété\nonly two", 5, 1),
            (3, "only two\n\nonly two\nété", 5, 1),
            (4, "", 1, 1),
        ],
    )


def test_index_compacts_runs_and_resumes_after_reopening(spark, tmp_path):
    batches = [
        compute_line_hashes(
            make_documents(spark, {doc_id: f"menu\nstory {doc_id}\nhalf {doc_id // 3}"})
        )
        for doc_id in range(4)
    ]
    for batch_id in (0, 1, 1, 2, 3, 3):
        LineIndex(spark, str(tmp_path), min_documents=3).add(
            batches[batch_id], batch_id
        )
    (tmp_path / "level-0-batches-4-4-unfinished").mkdir()

    index = LineIndex(spark, str(tmp_path), min_documents=3)
    assert [run[:3] for run in index.runs()] == [(1, 0, 2), (0, 3, 3)]
    assert spark.read.parquet(str(tmp_path / index.runs()[-1].folder)).count() == 2
    assert (
        "Exchange"
        not in index.repeated()._jdf.queryExecution().executedPlan().toString()
    )

    new_docs_df = make_documents(spark, {9: "Menu\nhalf 0\nhalf 1"})
    assert_rows_equal(
        index.strip(new_docs_df, compute_line_hashes(new_docs_df)),
        [(9, "half 1", 3, 2)],
    )
    with pytest.raises(ValueError, match="counts up to 3"):
        LineIndex(spark, str(tmp_path), min_documents=4)


def test_preserves_text_of_edge_case_and_duplicate_rows(spark):
    stripped_df = strip_repeated_lines(
        make_edge_case_documents(spark), min_documents=2, batches=1
    )
    expected = [
        (doc_id, text, (text or "").count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        stripped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert_columns_preserved(stripped_df)


def test_removes_all_repeated_lines_from_very_long_documents(spark):
    lines = [f"line {i}" for i in range(100_000)]
    texts = [(1, "\n".join(lines)), (None, "\n".join(lines[1:]))]
    stripped_df = strip_repeated_lines(
        make_documents(spark, texts), min_documents=2, batches=1
    )
    assert_rows_equal(
        stripped_df, [(1, "line 0", 100_000, 99_999), (None, "", 99_999, 99_999)]
    )


def test_empty_input_returns_no_rows(spark):
    assert strip_repeated_lines(make_documents(spark, [])).isEmpty()
