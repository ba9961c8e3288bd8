"""Tests for the analysis jobs on four synthetic works, against hand-computed results.

The input includes an outdated version, a duplicate row, a row with a null id, ties, null values and
orphaned foreign keys.
"""

from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from inspect import signature
from math import log, sqrt

import pytest

from shelfmark.graphs import coauthors, core, generations, pagerank
from shelfmark.reports import (
    authors,
    citations,
    duplicates,
    organisations,
    overview,
    publishing,
    quality,
    relatedness,
    reviewers,
    search,
    subjects,
    subscriptions,
)
from tests.builders import SCHEMAS, make_authorship, day, table, make_work
from tests.comparing import assert_rows_equal

TEAM = [
    make_authorship("A1", institutions=["I1"]) | {"author_position": "first"},
    make_authorship("A2", institutions=["I2", None]),
]
ARTICLE = {
    "publication_year": 2020,
    "type": "article",
    "cited_by_count": 10,
    "updated_date": day(1),
    "concepts": [{"id": "C1", "score": 0.5}, {"id": "C2", "score": 0.5}],
}
FIRST_WORK = ARTICLE | {
    "id": "W1",
    "title": "Salt drift",
    "doi": "10.1/x",
    "is_retracted": True,
    "authorships": TEAM,
    "topics": [{"id": "T1"}, {"id": "T2"}],
    "locations": [{"source": {"id": "S1"}}],
    "referenced_works": ["W1", "X"],
    "grants": [
        {"funder": "G1", "award_id": "a-1"},
        {"funder": "G1", "award_id": " A-1 "},
    ],
}
SECOND_WORK = ARTICLE | {
    "id": "W2",
    "title": "Tide",
    "doi": "doi:10.1/X ",
    "authorships": [*TEAM, make_authorship("A1")],
    "topics": [{"id": "T1"}],
    "locations": [{"source": {"id": "S2"}, "is_oa": True, "pdf_url": "a.pdf"}],
    "referenced_works": ["W1", "X", None],
    "grants": [{"funder": "G1", "award_id": "b"}, {"funder": "G2"}],
}
THIRD_WORK = make_work(
    "W3", 2021, ["W1", "W1", "W2"], type="preprint", title="DRIFT, salt!"
) | {
    "authorships": [
        make_authorship("A1", institutions=["I2"]),
        make_authorship("A3"),
        None,
    ],
    "topics": [{"id": "T3"}, {"id": "T1"}],
    "concepts": [{"id": "C1", "score": 0.0}],
    "locations": [{"source": {"id": "S1"}, "is_oa": True, "pdf_url": ""}],
}
WORKS = [
    FIRST_WORK,
    make_work("W1", 2019, ["W4"], ["A1", "A4"], title="Old", cited_by_count=99),
    SECOND_WORK,
    SECOND_WORK,
    THIRD_WORK,
    make_work("W4", None, ["W3"], ["A5"], cited_by_count=2),
    make_work(None, 2020, ["W1"], ["A1"]),
]
# Rows for the remaining tables, with values in schema column order.
LOOKUPS = {
    "authors": [
        ("A1", "Ada", None, None, day(1)),
        ("A1", "Old"),
        ("A3", "Cy"),
        ("A5", "Eve"),
    ],
    "institutions": [("I1", "One", "NL", None, "I2"), ("I2", "Two", "DE"), ("I3",)],
    "sources": [
        ("S1", "Journal", "journal", "P2"),
        ("S2", "Archive", "repository", "P3"),
    ],
    "publishers": [
        ("P1", "Group", None, "P2"),
        ("P2", "Imprint", None, "P1"),
        ("P3", "Alone"),
    ],
    "topics": [
        (topic, None, subfield, None, field, None, "D1")
        for topic, subfield, field in [
            ("T1", "U1", "F1"),
            ("T2", "U2", "F1"),
            ("T3", None, "F2"),
        ]
    ],
    "concepts": [("C0",), ("C1", None, 1, ["C0", "C0"]), ("C2", None, 2, ["C0", "C1"])],
    "funders": [("G1", "Trust")],
}

OPTIONS = {
    overview.top_cited_works: {"above": 2, "rows": 2},
    search.title_search_any_case: {"phrase": "drift"},
    search.ranked_title_search: {"terms": ["drift"]},
    relatedness.cocitation_pairs: {"min_cocitations": 1},
    relatedness.bibliographic_coupling: {"threshold": Fraction(1, 3), "min_shared": 1},
    pagerank.compute_pagerank: {"iterations": 1},
    core.find_citation_k_core: {"min_neighbours": 2},
}
EXPECTED = {
    overview.totals: [(7, 4)],
    overview.works_by_year: [(2021, 1), (2020, 4), (2019, 1), (None, 1)],
    overview.top_cited_works: [("Old", 99, 2019), ("Salt drift", 10, 2020)],
    search.title_search_any_case: [
        ("W1", "Salt drift", 2020, 10, True),
        ("W3", "DRIFT, salt!", 2021, None, False),
    ],
    search.ranked_title_search: [
        (1, "W1", "Salt drift", log(1.6) * 2.2 / 2.38),
        (2, "W3", "DRIFT, salt!", log(1.6) * 2.2 / 2.38),
    ],
    quality.check_bridge_integrity: [
        ("works_authorships", 15, 1, 4, 2),
        ("works_locations", 4, 0, 0, 0),
        ("works_topics", 6, 0, 0, 0),
        ("works_concepts", 7, 0, 0, 0),
        ("works_citations", 14, 2, 3, 1),
        ("works_grants", 6, 0, 2, 1),
    ],
    quality.metadata_completeness: [
        (2019, 1, 1, 1, 0, 1, 0, 0, 1, 0),
        (2020, 4, 3, 3, 3, 4, 3, 3, 4, 3),
        (2021, 1, 1, 1, 0, 1, 1, 1, 1, 0),
        (None, 1, 1, 0, 0, 1, 0, 0, 1, 0),
    ],
    quality.check_citation_counts: [
        ("W1", 10, 2, 8),
        ("W2", 10, 1, 9),
        ("W3", None, 1, None),
        ("W4", 2, 0, 2),
    ],
    duplicates.duplicate_dois: [("W1", "10.1/x", 2, "W1"), ("W2", "10.1/x", 2, "W1")],
    duplicates.match_preprints: [("W3", "W1", 1.0)],
    authors.author_output_by_year: [
        ("A1", 2019, "Ada", 1, 0),
        ("A1", 2020, "Ada", 2, 2),
        ("A1", 2021, "Ada", 1, 0),
        ("A2", 2020, None, 2, 0),
        ("A3", 2021, "Cy", 1, 0),
        ("A4", 2019, None, 1, 0),
        ("A5", None, "Eve", 1, 0),
    ],
    authors.author_impact: [
        ("A1", 3, 20, 2, 2, 2020, 2021),
        ("A2", 2, 20, 2, 2, 2020, 2020),
        ("A3", 1, 0, 0, 0, 2021, 2021),
        ("A5", 1, 2, 1, 0, None, None),
    ],
    authors.coauthor_pairs: [("A1", "A2", 2, 2.0, 2020, 2020)],
    authors.author_self_citations: [
        ("A1", 4, 3, 0.75),
        ("A2", 3, 1, 1 / 3),
        ("A3", 1, 0, 0.0),
    ],
    authors.author_moves: [("A1", 2021, 2020, "I1", "I2", True)],
    organisations.institution_output: [
        ("I1", 2020, "One", "NL", 2, 1.0, 20, 1),
        ("I2", 2020, "Two", "DE", 2, 1.0, 20, 1),
        ("I2", 2021, "Two", "DE", 1, 1.0, 0, 1),
    ],
    organisations.institution_family_output: [
        ("I1", 1, 2, 1, 20),
        ("I2", 2, 3, 2, 20),
        ("I3", 1, 0, 0, 0),
    ],
    organisations.country_collaboration: [("DE", "NL", 2, 2 / sqrt(6))],
    organisations.funder_portfolio: [
        ("G1", "Trust", 2, 2, 20, 1, 1),
        ("G2", None, 1, 0, 10, 1, 1),
    ],
    subscriptions.institution_source_usage: [
        ("I1", 2020, "S1", "Journal", "P2", 1, 1, 1, 1),
        ("I1", 2020, "S2", "Archive", "P3", 1, 0, 0, 2),
        ("I2", 2020, "S1", "Journal", "P2", 1, 1, 1, 1),
        ("I2", 2020, "S2", "Archive", "P3", 1, 0, 0, 2),
        ("I2", 2021, "S1", "Journal", "P2", 1, 1, 1, 1),
        ("I2", 2021, "S2", "Archive", "P3", 0, 1, 0, 2),
    ],
    publishing.open_access_by_year: [
        (2020, 2, 1, 1, 1, 0.5),
        (2021, 1, 1, 0, 0, 1.0),
        (None, 1, 0, 0, 0, 0.0),
    ],
    publishing.source_two_year_impact: [
        ("S1", 2021, "Journal", 1, 1, 1.0),
        ("S1", 2022, "Journal", 2, 0, 0.0),
        ("S1", 2023, "Journal", 1, 0, 0.0),
        ("S2", 2021, "Archive", 1, 1, 1.0),
        ("S2", 2022, "Archive", 1, 0, 0.0),
    ],
    publishing.publisher_group_shares: [
        ("P1", 2020, "Group", 1, 0.5),
        ("P3", 2020, "Alone", 1, 0.5),
        ("P1", 2021, "Group", 1, 1.0),
    ],
    subjects.topic_hierarchy_counts: [
        *[("topic", "T1", 3, 20), ("topic", "T2", 1, 10), ("topic", "T3", 1, 0)],
        *[("subfield", "U1", 3, 20), ("subfield", "U2", 1, 10)],
        *[("field", "F1", 3, 20), ("field", "F2", 1, 0)],
        *[("domain", "D1", 3, 20), ("all", "all", 3, 20)],
    ],
    subjects.topic_growth: [
        ("T1", 2020, 2, 1.0, 0, None, 2),
        ("T1", 2021, 1, 1.0, 2, -0.5, 3),
        ("T2", 2020, 1, 0.5, 0, None, 1),
        ("T3", 2021, 1, 1.0, 0, None, 1),
    ],
    subjects.top_works_per_topic: [
        ("T1", 1, "W1", "Salt drift", 10),
        ("T1", 2, "W2", "Tide", 10),
        ("T2", 1, "W1", "Salt drift", 10),
    ],
    subjects.concept_cooccurrence: [("C1", "C2", 2, 1.0)],
    subjects.concept_rollup: [("C0", 2, 0, 3), ("C1", 1, 3, 3), ("C2", 0, 2, 2)],
    citations.citations_by_year: [
        ("W1", 2020, 0, 1, 1),
        ("W1", 2021, 1, 1, 2),
        ("W2", 2021, 1, 1, 1),
    ],
    citations.field_citation_flows: [
        ("F1", "F1", 1, 1.0, 0.0),
        ("F2", "F1", 2, 1.0, 1.0),
    ],
    citations.normalized_citation_impact: [
        (work_id, "F1", 2020, "article", 2, 1.0, 0.0) for work_id in ("W1", "W2")
    ],
    citations.retracted_work_citers: [
        ("W2", 2020, 2, ["W1"], 0.5),
        ("W3", 2021, 2, ["W1"], 0.5),
    ],
    relatedness.cocitation_pairs: [
        ("W1", "W2", 1, 1 / sqrt(2)),
        ("W1", "X", 1, 0.5),
        ("W4", "X", 1, 1 / sqrt(2)),
    ],
    relatedness.bibliographic_coupling: [
        ("W1", "W2", 1, 1 / 3),
        ("W2", "W3", 1, 1 / 3),
    ],
    relatedness.disruption_scores: [
        ("W1", 2, 1, 1, 0.0),
        ("W2", 1, 1, 0, -1.0),
        ("W3", 1, 0, 1, 1.0),
        ("W4", 1, 0, 1, 1.0),
    ],
    pagerank.compute_pagerank: [
        ("W1", 0.35625),
        ("W2", 0.14375),
        ("W3", 0.25),
        ("W4", 0.25),
    ],
    generations.citation_generations: [
        ("W1", "W1", 0, None),
        ("W2", "W1", 1, "W1"),
        ("W3", "W1", 1, "W1"),
        ("W4", "W1", 2, "W3"),
    ],
    core.find_citation_k_core: [("W1", 3, 3), ("W2", 2, 2), ("W3", 3, 3), ("W4", 2, 2)],
    coauthors.find_coauthor_components: [
        *[(f"A{n}", "A1", 4) for n in range(1, 5)],
        ("A5", "A5", 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark):
    """Run all jobs concurrently and yield their futures, matching inputs by parameter name."""
    tables = {"works": table(spark, "works", WORKS)}
    for name, rows in LOOKUPS.items():
        records = [dict(zip(SCHEMAS[name].names, row, strict=False)) for row in rows]
        tables[name] = table(spark, name, records)
    inputs = tables | {"entities": tables}

    def run_job(job):
        job_inputs = {
            name: inputs[name] for name in signature(job).parameters if name in inputs
        }
        return job(**job_inputs, **OPTIONS.get(job, {})).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_result(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])


def test_suggests_reviewers_ranked_below_many_conflicted_experts(spark):
    conflicted_ids = [f"C{i}" for i in range(100)]
    work_rows = [
        make_work(
            "P",
            topic="T",
            type="preprint",
            authorships=[make_authorship("A", institutions=["I1"])],
        ),
        make_work("W1", by=["A", *conflicted_ids], is_retracted=True),
        make_work(
            "W2", by=[*conflicted_ids, "colleague", "unknown", "second"], topic="T"
        ),
        make_work("W3", by=[*conflicted_ids, "first"], topic="T"),
        make_work("W4", by=["second", "only retracted"], topic="T", is_retracted=True),
    ]
    author_rows = [
        {"id": author_id}
        for author_id in ["A", *conflicted_ids, "first", "second", "only retracted"]
    ]
    author_rows.append({"id": "colleague", "last_known_institution_id": "I1"})
    suggestions_df = reviewers.suggest_reviewers(
        table(spark, "works", work_rows), table(spark, "authors", author_rows)
    )
    assert_rows_equal(
        suggestions_df, [("P", 1, "first", "T", 1), ("P", 2, "second", "T", 1)]
    )
