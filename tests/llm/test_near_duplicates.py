"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from shelfmark.llm import crowds, forest
from shelfmark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_rows_equal
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int = 5
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if group_ids[a] != group_ids[b] and shingles[a]:
            if 100 * len(shingles[a] & shingles[b]) >= 80 * len(
                shingles[a] | shingles[b]
            ):
                low, high = sorted((group_ids[a], group_ids[b]))
                group_ids = {
                    doc_id: low if group_id == high else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in texts
    ]


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(30)}"
    return " ".join(words)


def test_groups_transitively_at_or_above_eighty_percent_similarity(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {
        9: " ".join(words[:104]),
        8: " ".join(words[:84]),
        7: " ".join(words[:68]),
        20: " ".join(words[200:304]),
        21: " ".join(words[200:283]),
        30: "Two\tWords",
        31: " two words\n",
        32: "two words É",
        33: "two words é",
    }
    result = (
        near_duplicate_groups(make_documents(spark, texts)).drop("text_hash").collect()
    )
    assert sorted(map(tuple, result)) == sorted(brute_force_duplicate_groups(texts))
    assert {row.doc_id for row in result if not row.kept} == {8, 9, 31}


def test_dense_cluster_of_variants_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_WEIGHT", 40_000)
    original = generate_text("original", 150)
    passage = generate_text("passage", 60)
    texts = {i: apply_edits(original, 1 + i % 6, i) for i in range(600)}
    texts |= {1000 + i: original for i in range(300)}
    texts |= {
        2000 + i: f"{passage} {generate_text(i // 2, 40)} {i}" for i in range(200)
    }
    expected = brute_force_duplicate_groups(texts)
    assert 150 < sum(is_kept for *_, is_kept in expected) < 600
    assert_rows_equal(
        near_duplicate_groups(make_documents(spark, texts)).drop("text_hash"), expected
    )


def collect_linkable_set_ids(spark, shingle_sets: list[set[int]]) -> set[int]:
    table = pa.table(
        {
            "set_id": range(len(shingle_sets)),
            "shingles": [sorted(shingles) for shingles in shingle_sets],
        }
    )
    table = spark.createDataFrame(table)
    members = table.selectExpr(
        "set_id", "bigint(size(shingles)) AS n_shingles", "0L AS crowd"
    )
    return {
        row.set_id
        for row in crowds.filter_linkable_members(members, table, 80).collect()
    }


def test_prunes_template_variants_just_below_threshold(spark):
    template = set(range(80))
    below_threshold = [
        template | {1_000 * i + offset for offset in range(11)} for i in range(1, 2_001)
    ]
    at_threshold = [
        template | {-start - offset for offset in range(10)} for start in (1, 100)
    ]
    assert collect_linkable_set_ids(spark, at_threshold + below_threshold) == {0, 1}


def test_candidate_pruning_has_no_false_negatives(spark, as_if_large):
    rng = random.Random(0)
    shingle_sets = [
        {
            *range(rng.randint(30, 100)),
            *rng.sample(range(100, 50_000), rng.randint(2, 30)),
        }
        for _ in range(300)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    matched_ids = {
        set_id
        for (i, a), (j, b) in pairs
        if 5 * len(a & b) >= 4 * len(a | b)
        for set_id in (i, j)
    }
    candidate_ids = collect_linkable_set_ids(spark, shingle_sets)
    assert matched_ids and matched_ids <= candidate_ids and len(candidate_ids) < 200


def test_region_depth_increases_only_for_dense_clusters(spark):
    rng = np.random.default_rng(0)
    dense, sparse = rng.integers(1 << 62, size=(2, 100))
    shingle_sets = [
        np.append(base, rng.integers(1 << 62, size=10))
        for base in [dense] * 200 + [sparse] * 2
    ]
    table = pa.table(
        {
            "doc_id": range(202),
            "n_shingles": [110] * 202,
            "labels": forest.compute_tree_labels(shingle_sets),
        }
    )
    regions = forest.assign_regions(
        spark.createDataFrame(table), len(shingle_sets)
    ).collect()
    assert {row.depth for row in regions if row.doc_id >= 200} == {forest.MIN_DEPTH}
    assert {row.depth for row in regions} == set(
        range(forest.MIN_DEPTH, forest.MAX_DEPTH + 1)
    )
    assert max(len(row.neighbours) for row in regions) == forest.REGION_SIZE


def test_keeps_edge_case_rows_and_removes_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} and more"),
        (None, generate_text("twice")),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), {*rows} - {rows[-2]})
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    groups = near_duplicate_groups(make_documents(spark, []))
    assert groups.columns[:4] == ["doc_id", "n_shingles", "component_id", "kept"]
    assert groups.isEmpty()
