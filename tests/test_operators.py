"""Tests comparing the generic operators with brute-force results."""

import random
from collections import Counter, defaultdict, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components
from shelfmark.operators.hierarchy import find_ancestors, find_root_owners
from shelfmark.operators.layers import propagate_inflow
from shelfmark.operators.literals import literal_table
from shelfmark.operators.pairs import frequent_pairs
from shelfmark.operators.similarity import find_best_matches, find_similar_sets
from shelfmark.operators.skew import (
    MAX_BROADCAST_NUMBERS,
    find_hot_keys,
    salted_join,
    tiled_join,
)
from shelfmark.session import temporary_setting
from tests.comparing import assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return 600 rows, about a third with the hot key 0 and some with a null key."""
    return spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 100, 1)) AS key", "id"
    )


def random_sets(count, num_tokens, sizes):
    rng = random.Random(1)
    weights = [1 / (1 + token) for token in range(num_tokens)]
    return {
        f"s{i}": set(rng.choices(range(num_tokens), weights, k=rng.choice(sizes)))
        for i in range(count)
    }


def make_set_members(spark, sets, *columns):
    rows = [(name, token) for name, tokens in sets.items() for token in tokens]
    return literal_table(spark, rows, "a string, b int").toDF(*columns)


def test_hot_key_is_salted_evenly(skewed, as_if_large):
    salt_counts = (
        find_hot_keys(skewed, "key")
        .dealt(skewed, "key")
        .groupBy("key", "_salt")
        .count()
    )
    assert salt_counts.agg(F.max("count")).first()[0] <= 24
    assert salt_counts.filter("key != 0 AND _salt != 0").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    small_df = spark.range(60).selectExpr("id % 50 AS key", "id AS other")
    assert_rows_equal(
        salted_join(skewed, small_df, "key", how),
        skewed.join(small_df, "key", how).collect(),
    )


@pytest.mark.parametrize("count", [3, MAX_BROADCAST_NUMBERS + 1])
def test_semi_join_filters_rows_below_and_above_broadcast_limit(
    spark, skewed, as_if_large, count
):
    result = find_hot_keys(skewed, "key").among(
        skewed, spark.range(3).toDF("key"), count
    )
    assert_rows_equal(result, skewed.filter("key < 3").collect())


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed, as_if_large):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, "key", "full")
    with pytest.raises(TypeError):
        salted_join(skewed, skewed.selectExpr("int(key) AS key"), "key")


def test_tiled_join_matches_plain_join(skewed, as_if_large):
    right_df = skewed.filter("id < 150").withColumnRenamed("id", "other")
    assert_rows_equal(
        tiled_join(skewed, right_df, "key"), skewed.join(right_df, "key").collect()
    )


@pytest.mark.parametrize(
    ("min_shared", "small_group"), [(1, 4), (2, 4), (3, 1), (3, 64)]
)
def test_frequent_pairs_match_brute_force(spark, min_shared, small_group):
    groups = random_sets(80, 60, [2, 4, 6, 50])
    groups |= {f"twice{n}": {0, 1, *range(100, 170)} for n in range(2)}
    groups |= {f"often{n}": {0, 2, *range(160, 230)} for n in range(4)}
    pair_counts = Counter(
        pair for items in groups.values() for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in groups.values() for item in items)
    assert_rows_equal(
        frequent_pairs(
            make_set_members(spark, groups, "group", "item"), min_shared, small_group
        ),
        [
            (a, b, item_counts[a], item_counts[b], count)
            for (a, b), count in pair_counts.items()
            if count >= min_shared
        ],
    )


def test_frequent_pairs_expands_duplicate_large_groups_once(spark):
    members = spark.range(400_000).selectExpr("id DIV 400 AS group", "id % 400 AS item")
    members = members.selectExpr(
        "*", "group AS first", "group AS last", "0.5D AS weight"
    )
    pairs = frequent_pairs(members, 2, first=F.min, last=F.max, weight=F.sum)
    aggregates = pairs.drop("item_a", "item_b")
    assert_rows_equal(
        aggregates.groupBy(aggregates.columns).count(),
        [(1000, 1000, 1000, 0, 999, 500.0, 79_800)],
    )


def test_near_duplicate_large_groups_are_counted_exactly_with_bitmaps(spark):
    groups = {
        group_id: set(range(100)) - {group_id % 70, group_id % 9}
        for group_id in range(150)
    }
    groups |= {200: {*range(90, 200)}, 201: {*range(150, 260), 3, 95}, 202: {3, 160}}
    groups_by_pair = defaultdict(list)
    for group_id, items in groups.items():
        for pair in combinations(sorted(items), 2):
            groups_by_pair[pair].append(group_id)
    rows = [(group_id, item) for group_id, items in groups.items() for item in items]
    members = literal_table(spark, rows, "group int, item int")
    members = members.selectExpr("*", "group AS first", "group / 2 AS weight")
    pairs = frequent_pairs(members, 2, first=F.min, weight=F.sum)
    assert "bit_count" in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert_rows_equal(
        pairs.drop("groups_a", "groups_b"),
        [
            (*pair, len(group_ids), min(group_ids), sum(group_ids) / 2)
            for pair, group_ids in groups_by_pair.items()
            if len(group_ids) > 1
        ],
    )


def test_frequent_pairs_avoids_pair_explosion_for_single_huge_group(spark):
    huge_group = spark.range(100_000).selectExpr("-1L AS group", "id AS item")
    two_item_groups = spark.range(100_000).selectExpr("id DIV 2", "id")
    assert frequent_pairs(huge_group.union(two_item_groups), 2).count() == 50_000


@pytest.mark.parametrize(
    ("threshold", "min_shared", "max_gathered"),
    [(Fraction(1, 2), 3, 1_000), (Fraction(1, 3), 1, 1_000), (Fraction(1, 2), 2, 8)],
)
def test_similar_sets_match_brute_force(spark, threshold, min_shared, max_gathered):
    sets = random_sets(120, 25, [1, 4, 8, 30])
    expected = []
    for a, b in combinations(sorted(sets), 2):
        overlap = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if overlap >= min_shared and Fraction(overlap, union_size) >= threshold:
            expected.append((a, b, overlap, overlap / union_size))
    members = make_set_members(spark, sets, "set", "token")
    assert_rows_equal(
        find_similar_sets(members, threshold, min_shared, max_gathered), expected
    )


def test_duplicate_sets_are_matched_through_one_representative(spark):
    duplicates = spark.range(60_000).selectExpr(
        "id",
        "id % 2 = 0 AS is_query",
        "array('editorial') AS tokens",
        "array('A1') AS blocks",
    )
    result = (
        find_best_matches(duplicates, Fraction(4, 5))
        .groupBy("match", "similarity")
        .count()
    )
    assert_rows_equal(result, [(1, 1.0, 30_000)])


def test_connected_components_merges_long_chains_across_partitions(spark, as_if_large):
    chains = [(n, n + 1) for n in range(3_000) if (n + 1) % 1_000]
    star = [(5_000, n) for n in range(4_000, 4_500)]
    edges = literal_table(
        spark, [*chains, *star, *star, (9_000, 9_000)], "a int, b int"
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_rows_equal(
            connected_components(edges),
            [(n, n - n % 1_000, 1_000) for n in range(3_000)]
            + [(n, 4_000, 501) for n in (*range(4_000, 4_500), 5_000)]
            + [(9_000, 9_000, 1)],
        )


def test_hierarchy_traversal_handles_deep_chains_and_cycles(spark):
    chain = [(n, n - 1) for n in range(11)]
    cycle = [(20, 23), (23, 22), (22, 21), (21, 23), (30, 30), (40, None)]
    edges = literal_table(spark, chain + cycle, "node int, parent int")
    assert_rows_equal(
        find_ancestors(edges),
        [(node, ancestor) for node in range(11) for ancestor in range(node + 1)]
        + [(node, ancestor) for node in range(20, 24) for ancestor in (21, 22, 23)]
        + [(20, 20), (30, 30), (40, 40)],
    )
    expected_roots = (
        [(n, 0) for n in range(11)]
        + [(n, 21) for n in range(20, 24)]
        + [(30, 30), (40, 40)]
    )
    assert_rows_equal(find_root_owners(edges), expected_roots)


@pytest.mark.parametrize(
    ("combine", "max_band_edges"), [("sum", 1), ("sum", 45), ("max", 45)]
)
def test_inflow_is_independent_of_layer_batching(
    spark, as_if_large, combine, max_band_edges
):
    rng = random.Random(2)
    incoming = defaultdict(list)
    rows = []
    expected = []
    for target in range(10, 70):
        for source in rng.sample(range(target % 2, target // 10 * 10, 2), 4):
            inflow = {"sum": sum, "max": max}[combine](incoming[source] or [source / 2])
            incoming[target].append(inflow + source)
            rows.append(
                (target % 2, source, target, target // 10, source / 2, float(source))
            )
            expected.append((source, target, inflow))
    schema = "graph int, source int, target int, layer int, start double, gain double"
    result = propagate_inflow(
        literal_table(spark, rows, schema), combine, None, max_band_edges
    )
    assert_rows_equal(result.select("source", "target", "inflow"), expected)
