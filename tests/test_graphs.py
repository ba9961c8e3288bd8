"""Tests for graph analyses that have no equivalent single SQL query."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from shelfmark.graphs import generations
from shelfmark.graphs.communities import citation_communities, run_citation_communities
from shelfmark.graphs.main_path import find_main_paths, run_main_paths
from shelfmark.reports.duplicates import resolve_canonical_works, run_canonical_works
from shelfmark.statements import statement
from tests.builders import latest_works_by_id, table, make_work
from tests.comparing import assert_rows_equal, collect_rows, run_sql


def test_detects_cliques_as_communities_regardless_of_row_order(spark, as_if_large):
    citations = defaultdict(
        list, {"a0": ["b0", "a0", None, "unknown"], "alone": ["alone"]}
    )
    for clique in "abc":
        for earlier, later in combinations(range(14), 2):
            citations[f"{clique}{later}"].append(f"{clique}{earlier}")
    rows = [
        make_work(node, cites=citations[node]) for node in {*citations, "b0", "c0"}
    ] + [make_work(None), {}]
    random.shuffle(rows)
    expected = [(f"{clique}{i}", f"{clique}0") for clique in "abc" for i in range(14)]
    assert_rows_equal(
        citation_communities(table(spark, "works", rows + rows[:9])), expected
    )


def test_sample_communities_have_high_modularity(spark, sample_root):
    rows = pq.read_table(f"{sample_root}/works.parquet").to_pylist()
    work_ids = {row["id"] for row in rows} - {None}
    pairs = {
        frozenset((row["id"], cited))
        for row in rows
        for cited in row["referenced_works"] or []
    }
    edges = [pair for pair in pairs if len(pair) == 2 and pair <= work_ids]

    labels = dict(run_citation_communities(spark, sample_root).collect())
    assert set(labels) == set().union(*edges)
    assert all(labels[label] == label <= node for node, label in labels.items())
    internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    degrees = Counter(labels[node] for edge in edges for node in edge)
    assert (
        internal_fraction
        - sum((degree / 2 / len(edges)) ** 2 for degree in degrees.values())
        > 0.4
    )


def make_deep_citation_graph(size):
    """Build a graph where works cite one or two of the previous three and a few also cite a later one."""
    rng = random.Random(size)
    nodes = ["root", *(f"W{i}" for i in rng.sample(range(10_000), size))]
    citations = {"root": [nodes[-1]], "apart": ["aside"], "aside": []}
    citations |= {f"fan{i}": ["root"] for i in range(9)}
    for index, node in enumerate(nodes[1:], start=1):
        forward_refs = nodes[index + 2 : index + 3] if index % 10 == 0 else []
        citations[node] = (
            rng.choices(nodes[max(index - 3, 0) : index], k=2) + forward_refs
        )
    return citations


def brute_force_generations(citations):
    rows, frontier, generation = {"root": ("root", "root", 0, None)}, {"root"}, 0
    while frontier:
        generation += 1
        parents_by_node = {
            node: frontier.intersection(citations[node])
            for node in citations.keys() - rows.keys()
        }
        frontier = {node for node, parents in parents_by_node.items() if parents}
        rows |= {
            node: (node, "root", generation, min(parents_by_node[node]))
            for node in frontier
        }
    return list(rows.values())


def test_deep_graph_runs_fewer_spark_jobs_than_generations(spark):
    citations = make_deep_citation_graph(1_000)
    expected = brute_force_generations(citations)
    tracker = spark.sparkContext.statusTracker()
    works = table(
        spark,
        "works",
        [make_work(node, cites=cited) for node, cited in citations.items()],
    )
    last_job_id = max(tracker.getJobIdsForGroup(), default=0)
    assert_rows_equal(generations.citation_generations(works), expected)
    assert max(tracker.getJobIdsForGroup()) - last_job_id < max(
        row[2] for row in expected
    )


def test_generations_are_correct_when_path_doubling_exceeds_budget(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(generations, "_FIRST_DOUBLING", 2)
    monkeypatch.setattr(generations, "_MIN_CHAIN_BUDGET", 0)
    citations = make_deep_citation_graph(30)
    works = table(
        spark,
        "works",
        [make_work(node, cites=cited) for node, cited in citations.items()],
    )
    assert_rows_equal(
        generations.citation_generations(works), brute_force_generations(citations)
    )


@pytest.mark.parametrize("band_edges", [0, 1_000])
def test_main_path_follows_branch_with_higher_traversal_count(spark, band_edges):
    rows = [
        make_work("origin", 2000, topic="T"),
        make_work("busy", 2001, ["origin", "end"], topic="T"),
        make_work("quiet", 2001, ["origin", "busy"], topic="T"),
        make_work("detour", 2002, ["busy", "busy"], topic="T"),
        make_work("end", 2003, ["busy", "quiet", "detour"], topic="T"),
        make_work("outsider", 2004, ["end"]),
    ]
    topics = table(spark, "topics", [{"id": "T", "field_id": "F"}])
    actual = find_main_paths(table(spark, "works", rows), topics, band_edges)
    assert_rows_equal(
        actual.select("step", "work_id", "paths", "path_share"),
        [
            (1, "origin", None, None),
            (2, "busy", 2.0, 2 / 3),
            (3, "detour", 1.0, 1 / 3),
            (4, "end", 1.0, 1 / 3),
        ],
    )


def test_main_paths_have_maximum_total_weight(spark, odd_rows, odd_root, as_if_large):
    field_by_topic = {topic["id"]: topic["field_id"] for topic in odd_rows["topics"]}
    works_by_field = defaultdict(dict)
    for work_id, row in latest_works_by_id(odd_rows["works"]).items():
        primary_topic = (row["topics"] or [None])[0] or {}
        if field_by_topic.get(primary_topic.get("id")) and row["publication_year"]:
            works_by_field[field_by_topic[primary_topic["id"]]][work_id] = row
    paths_by_field = {
        field: enumerate_paths(works) for field, works in works_by_field.items()
    }

    actual = defaultdict(list)
    for row in run_main_paths(spark, odd_root).orderBy("step").collect():
        actual[row.field_id].append(row)
    assert actual and set(actual) == {
        field for field, paths in paths_by_field.items() if paths
    }
    for field, steps in actual.items():
        paths, main_path = paths_by_field[field], [step.work_id for step in steps]
        traversal_counts = Counter(edge for path in paths for edge in pairwise(path))
        weights = [traversal_counts[edge] for edge in pairwise(main_path)]
        assert main_path in paths
        assert sum(weights) == max(
            sum(map(traversal_counts.get, pairwise(path))) for path in paths
        )
        assert [step.paths for step in steps] == [None, *weights]
        assert steps[1].path_share == pytest.approx(weights[0] / len(paths))


def enumerate_paths(works):
    cited_by = defaultdict(set)
    for work_id, row in works.items():
        for cited in set(row["referenced_works"] or []) & set(works):
            if works[cited]["publication_year"] < row["publication_year"]:
                cited_by[cited].add(work_id)

    def list_paths_from(node):
        return [
            [node, *suffix]
            for citing in cited_by[node]
            for suffix in list_paths_from(citing)
        ] or [[node]]

    source_nodes = set(cited_by) - set().union(*cited_by.values())
    return [path for source in source_nodes for path in list_paths_from(source)]


def test_doi_and_preprint_matches_merge_transitively(spark):
    shared_fields = {"by": ["A1"], "title": "Salt and drift"}
    rows = [
        make_work("preprint", type="preprint", cited_by_count=50, **shared_fields),
        make_work(
            "article", type="article", cited_by_count=3, doi="10.1/x", **shared_fields
        ),
        make_work("copy", cited_by_count=7, doi="doi:10.1/X"),
        make_work("unrelated", doi="10.1/y"),
    ]
    expected = [(work_id, "copy", 3, 60) for work_id in ("preprint", "article", "copy")]
    assert_rows_equal(resolve_canonical_works(table(spark, "works", rows)), expected)


def test_canonical_work_groups_match_connected_components(spark, odd_root, as_if_large):
    doi_matches = collect_rows(
        run_sql(statement("reports", "duplicate_dois"), odd_root)
    )
    preprint_matches = collect_rows(
        run_sql(statement("reports", "match_preprints"), odd_root)
    )
    components = set()
    for edge in [{row[0], row[-1]} for row in doi_matches] + [
        set(row[:2]) for row in preprint_matches
    ]:
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {frozenset(edge.union(*overlapping))}

    actual = defaultdict(set)
    for row in run_canonical_works(spark, odd_root).collect():
        actual[row.canonical_work_id].add(row.work_id)
    assert set(map(frozenset, actual.values())) == components
    assert all(canonical_id in members for canonical_id, members in actual.items())


@pytest.mark.parametrize(
    "run", [run_citation_communities, run_main_paths, run_canonical_works]
)
def test_empty_input_returns_no_rows(spark, empty_root, run):
    assert run(spark, empty_root).isEmpty()
