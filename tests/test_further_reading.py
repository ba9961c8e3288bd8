"""Tests for nearest-neighbour search over works, checked against all-pairs cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmark.reports.further_reading import find_nearest_works, run_nearest_works
from shelfmark.sources.tables import read_table
from tests.builders import latest_works_by_id, table
from tests.comparing import assert_rows_equal


def make_scored_tags(**scores):
    return [{"id": name[0], "score": score} for name, score in scores.items()]


def test_ignores_invalid_scores_and_treats_topics_and_concepts_as_distinct(
    spark, empty_root
):
    rows = [
        {
            "id": "W1",
            "topics": [
                None,
                *make_scored_tags(a=0.1, a_again=0.3, b=0.4, c=float("nan")),
            ],
        },
        {"id": "W2", "topics": make_scored_tags(a=0.9, b=0.0, c=float("inf"), d=None)},
        {
            "id": "W3",
            "concepts": make_scored_tags(a=1.0),
            "topics": make_scored_tags(c=1.0),
        },
        {"id": None, "topics": make_scored_tags(a=1.0)},
    ]
    actual = find_nearest_works(table(spark, "works", rows))
    assert_rows_equal(actual, [("W1", 1, "W2", 0.6), ("W2", 1, "W1", 0.6)])
    assert run_nearest_works(spark, empty_root).isEmpty()


def test_small_blocks_find_near_optimal_neighbours(spark, sample_root):
    works = latest_works_by_id(
        pq.read_table(f"{sample_root}/works.parquet").to_pylist()
    )
    work_index = {work_id: i for i, work_id in enumerate(works)}
    feature_index = {}
    vectors = np.zeros((len(works), 3_000))
    for work_id, row in works.items():
        for kind in ("topics", "concepts"):
            for tag in filter(None, row[kind] or []):
                if tag["id"] is not None and 0 < (tag["score"] or 0) < np.inf:
                    cell = work_index[work_id], feature_index.setdefault(
                        (kind, tag["id"]), len(feature_index)
                    )
                    vectors[cell] = max(vectors[cell], tag["score"])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)

    actual = find_nearest_works(
        read_table(spark, sample_root, "works"), block_works=60
    ).toPandas()
    query_idx = actual.work_id.map(work_index)
    neighbour_idx = actual.neighbour_id.map(work_index)
    assert actual.similarity.to_numpy() == pytest.approx(
        similarities[query_idx, neighbour_idx]
    )
    assert (
        np.bincount(query_idx, minlength=len(works))
        == (similarities > 0).sum(axis=1).clip(max=10)
    ).all()
    top_k_sums = np.sort(similarities)[:, -10:].sum(axis=1)
    assert (
        np.bincount(query_idx, actual.similarity, len(works)) >= 0.9 * top_k_sums
    ).mean() > 0.95
