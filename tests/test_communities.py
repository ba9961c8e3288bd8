"""Tests for shuffle size and partitioning in community detection."""

import random

from shelfmark.graphs import communities
from shelfmark.graphs.offers import find_best_moves
from shelfmark.operators.literals import literal_table
from tests.builders import table, make_work
from tests.comparing import assert_rows_equal
from tests.settings import force_large_table_plans
from tests.traffic import collect_with_shuffle_bytes

ADJACENCY_SCHEMA = "node bigint, community bigint, volume bigint, others array<bigint>, weights array<bigint>"


def test_best_moves_maximise_gain_and_shuffle_few_bytes_per_edge(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(1 << 40, (1 << 40) + 5_000), 2_000)
    adjacency = {node: {} for node in nodes}
    for node in nodes:
        for neighbour in rng.sample(nodes, 10):
            adjacency[node][neighbour] = adjacency[neighbour][node] = rng.choice(
                [1, 1, 2]
            )
    labels = {node: rng.choice(nodes[:300]) for node in nodes}
    degrees = {node: sum(adjacency[node].values()) for node in nodes}
    volumes = {
        c: sum(degrees[n] for n in nodes if labels[n] == c)
        for c in set(labels.values())
    }
    total_degree = sum(degrees.values())

    def compute_expected_move(node):
        current = labels[node]
        degree = degrees[node]
        weights = {labels[node]: 0}
        for neighbour, weight in adjacency[node].items():
            weights[labels[neighbour]] = weights.get(labels[neighbour], 0) + weight * (
                neighbour != node
            )
        gains = {
            c: weights[c]
            - degree / total_degree * (volumes[c] - degree * (c == current))
            for c in weights
        }
        best = max(weights, key=lambda c: (gains[c], c == current, -c))
        return node, degree, best, current, weights[current], volumes[current]

    rows = [
        (n, labels[n], volumes[labels[n]], [*adjacency[n]], [*adjacency[n].values()])
        for n in nodes
    ]
    adjacency_df = literal_table(spark, rows, ADJACENCY_SCHEMA).coalesce(4)
    moves, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: find_best_moves(adjacency_df, total_degree, {}, 3)
    )
    assert sorted(map(tuple, moves)) == sorted(map(compute_expected_move, nodes))
    assert 0 < shuffle_bytes < 5 * sum(map(len, adjacency.values()))
    assert_rows_equal(
        find_best_moves(
            adjacency_df, total_degree, {n: degrees[n] for n in nodes[::2]}, 5
        ),
        moves,
    )


def test_communities_are_independent_of_partitioning(spark, monkeypatch):
    rows = [
        make_work(f"W{n}", cites=["W0", f"W{n - n % 6}", f"W{n - n % 3}"])
        for n in range(36)
    ]
    works = table(spark, "works", rows)
    expected = communities.citation_communities(works).collect()
    monkeypatch.setattr(communities, "_MAX_TASK_LINKS", 40)
    monkeypatch.setattr(communities, "_MAX_BROADCAST_VOLUMES", 0)
    with force_large_table_plans(spark):
        assert_rows_equal(communities.citation_communities(works), expected)
