"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shelfmark.reports import estimates


@pytest.fixture(scope="module", params=["large", "odd", "empty"])
def tables(request, data_dir, odd_root, empty_root):
    root = {"large": str(data_dir / "sf0.1"), "odd": odd_root, "empty": empty_root}[
        request.param
    ]
    return root, pq.read_table(f"{root}/works.parquet").to_pylist()


def extract_ids(elements):
    return {element["id"] for element in elements or [] if element} - {None}


def test_authors_per_topic(spark, tables):
    root, works = tables
    authors_by_topic = defaultdict(set)
    for row in works:
        authors = extract_ids(
            entry and entry["author"] for entry in row["authorships"] or []
        )
        for topic in extract_ids(row["topics"]) if authors else []:
            authors_by_topic[topic] |= authors
    actual = dict(estimates.run_authors_per_topic(spark, root).collect())
    exact_counts = {topic: len(authors) for topic, authors in authors_by_topic.items()}
    assert actual == pytest.approx(exact_counts, rel=0.04, abs=1)


def test_citation_quantiles(spark, tables):
    root, works = tables
    counts_by_year = defaultdict(list)
    for row in works:
        if row["cited_by_count"] is not None:
            counts_by_year[row["publication_year"]].append(row["cited_by_count"])
    actual = estimates.run_citation_quantiles(spark, root).collect()
    assert {row.publication_year for row in actual} == set(counts_by_year)
    for year, row_count, *quantiles in actual:
        values = sorted(counts_by_year[year])
        assert row_count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert (
                bisect_left(values, quantile) <= (probability + 0.001) * row_count + 1
            )
            assert (
                bisect_right(values, quantile) >= (probability - 0.001) * row_count - 1
            )


def test_most_referenced(spark, tables):
    root, works = tables
    exact_counts = Counter(
        cited for row in works for cited in row["referenced_works"] or []
    )
    del exact_counts[None]
    actual = dict(estimates.run_most_referenced(spark, root).collect())
    max_error = exact_counts.total() / 10_000
    assert {
        cited for cited, count in exact_counts.items() if count >= 2 * max_error
    } <= set(actual)
    assert all(
        abs(count - exact_counts[cited]) <= max_error <= exact_counts[cited]
        for cited, count in actual.items()
    )
