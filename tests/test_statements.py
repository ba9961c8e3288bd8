"""Check that each deterministic job returns the same result as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

import shelfmark
from shelfmark.graphs import coauthors, core, generations, pagerank
from shelfmark.plans import (
    audit,
    bridges,
    cards,
    changes,
    extracts,
    fields,
    merging,
    quarantine,
    serving,
    status,
    updates,
)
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
from shelfmark.statements import statement
from tests.comparing import assert_matches_sql
from tests.settings import force_large_table_plans

JOBS = {
    "plans/job_status": status.run_job_status,
    "plans/corrupt_lines": quarantine.run_quarantine,
    "plans/snapshot_fields": fields.run_snapshot_fields,
    "plans/works_authorships": bridges.run_flatten_authorships,
    "plans/works_locations": bridges.run_flatten_locations,
    "plans/works_topics": bridges.run_flatten_topics,
    "plans/works_concepts": bridges.run_flatten_concepts,
    "plans/works_citations": bridges.run_flatten_citations,
    "plans/works_grants": bridges.run_flatten_grants,
    "plans/bridge_row_counts": bridges.run_build_bridges,
    "plans/most_cited_as_text": serving.run_most_cited_statement,
    "plans/exported_authorships": serving.run_export_authorships,
    "plans/work_cards": cards.run_work_cards,
    "plans/latest_versions": updates.run_latest_versions,
    "plans/merged_works": updates.run_upsert_works,
    "plans/snapshot_diff": changes.run_snapshot_diff,
    "plans/entity_changes": changes.run_entity_changes,
    "plans/delivery_audit": audit.run_delivery_audit,
    "plans/work_history": changes.run_work_history,
    "plans/citation_edge_changes": updates.run_update_citation_edges,
    "plans/domain_extract_sizes": extracts.run_extract_domains,
    "plans/redirected_links": merging.run_apply_merged_ids,
    "reports/institution_source_usage": subscriptions.run_institution_source_usage,
    "reports/suggested_reviewers": reviewers.run_suggest_reviewers,
    "reports/totals": overview.run_totals,
    "reports/works_by_year": overview.run_works_by_year,
    "reports/top_cited_works": overview.run_top_cited_works,
    "reports/title_search_any_case": search.run_title_search_any_case,
    "reports/ranked_title_search": search.run_ranked_title_search,
    "reports/bridge_integrity": quality.run_bridge_integrity,
    "reports/stale_names": quality.run_stale_names,
    "reports/metadata_completeness": quality.run_metadata_completeness,
    "reports/citation_count_check": quality.run_citation_count_check,
    "reports/duplicate_dois": duplicates.run_duplicate_dois,
    "reports/match_preprints": duplicates.run_match_preprints,
    "reports/author_output_by_year": authors.run_author_output_by_year,
    "reports/author_impact": authors.run_author_impact,
    "reports/coauthor_pairs": authors.run_coauthor_pairs,
    "reports/author_self_citations": authors.run_author_self_citations,
    "reports/author_moves": authors.run_author_moves,
    "reports/institution_output": organisations.run_institution_output,
    "reports/institution_family_output": organisations.run_institution_family_output,
    "reports/country_collaboration": organisations.run_country_collaboration,
    "reports/funder_portfolio": organisations.run_funder_portfolio,
    "reports/open_access_by_year": publishing.run_open_access_by_year,
    "reports/source_two_year_impact": publishing.run_source_two_year_impact,
    "reports/publisher_group_shares": publishing.run_publisher_group_shares,
    "reports/topic_hierarchy_counts": subjects.run_topic_hierarchy_counts,
    "reports/topic_growth": subjects.run_topic_growth,
    "reports/top_works_per_topic": subjects.run_top_works_per_topic,
    "reports/concept_cooccurrence": subjects.run_concept_cooccurrence,
    "reports/concept_rollup": subjects.run_concept_rollup,
    "reports/citations_by_year": citations.run_citations_by_year,
    "reports/field_citation_flows": citations.run_field_citation_flows,
    "reports/normalized_citation_impact": citations.run_normalized_citation_impact,
    "reports/retracted_work_citers": citations.run_retracted_work_citers,
    "reports/cocitation_pairs": relatedness.run_cocitation_pairs,
    "reports/bibliographic_coupling": relatedness.run_bibliographic_coupling,
    "reports/disruption_scores": relatedness.run_disruption_scores,
    "graphs/pagerank": pagerank.run_pagerank,
    "graphs/citation_generations": generations.run_citation_generations,
    "graphs/citation_core": core.run_citation_core,
    "graphs/coauthor_components": coauthors.run_coauthor_components,
}


@pytest.fixture(scope="module", params=["sample_root", "odd_root", "empty_root"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def root(request, tables):
    return request.getfixturevalue(tables)


@pytest.fixture(scope="module")
def results(request, spark, tables, root):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    tests = [item for item in selected if "results" in item.fixturenames]
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    settings = force_large_table_plans(spark) if tables == "odd_root" else nullcontext()
    with settings, ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda n: JOBS[n](spark, root).toArrow(), name)
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, tables, root, name):
    actual = results[name].result()
    assert_matches_sql(actual, statement(*name.split("/")), root)
    assert len(actual) > 0 or tables == "empty_root"


def test_every_sql_file_has_a_job():
    package_dirs = {
        Path(shelfmark.__file__).parent / name.partition("/")[0] for name in JOBS
    }
    paths = [
        path for package_dir in package_dirs for path in package_dir.glob("sql/*.sql")
    ]
    assert {f"{path.parts[-3]}/{path.stem}" for path in paths} == set(JOBS)
