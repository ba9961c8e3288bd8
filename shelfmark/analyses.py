"""Registry of analyses whose only input is the folder of loaded tables, keyed by CLI name."""

from shelfmark.graphs import (
    coauthors,
    communities,
    core,
    generations,
    main_path,
    pagerank,
)
from shelfmark.learning import (
    affiliations,
    classification,
    expectations,
    identities,
    profiles,
    themes,
    venues,
)
from shelfmark.plans import changes
from shelfmark.reports import (
    authors,
    citations,
    duplicates,
    estimates,
    further_reading,
    organisations,
    overview,
    publishing,
    quality,
    relatedness,
    reviewers,
    subjects,
    subscriptions,
)

ANALYSES = {
    "totals": overview.run_totals,
    "preview": overview.run_preview,
    "works-by-year": overview.run_works_by_year,
    "top-cited-works": overview.run_top_cited_works,
    "bridge-integrity": quality.run_bridge_integrity,
    "stale-names": quality.run_stale_names,
    "metadata-completeness": quality.run_metadata_completeness,
    "citation-count-check": quality.run_citation_count_check,
    "duplicate-dois": duplicates.run_duplicate_dois,
    "match-preprints": duplicates.run_match_preprints,
    "canonical-works": duplicates.run_canonical_works,
    "work-history": changes.run_work_history,
    "author-output-by-year": authors.run_author_output_by_year,
    "author-impact": authors.run_author_impact,
    "coauthor-pairs": authors.run_coauthor_pairs,
    "author-self-citations": authors.run_author_self_citations,
    "author-moves": authors.run_author_moves,
    "suggest-reviewers": reviewers.run_suggest_reviewers,
    "institution-output": organisations.run_institution_output,
    "institution-family-output": organisations.run_institution_family_output,
    "institution-source-usage": subscriptions.run_institution_source_usage,
    "country-collaboration": organisations.run_country_collaboration,
    "funder-portfolio": organisations.run_funder_portfolio,
    "open-access-by-year": publishing.run_open_access_by_year,
    "source-two-year-impact": publishing.run_source_two_year_impact,
    "publisher-group-shares": publishing.run_publisher_group_shares,
    "topic-hierarchy-counts": subjects.run_topic_hierarchy_counts,
    "topic-growth": subjects.run_topic_growth,
    "top-works-per-topic": subjects.run_top_works_per_topic,
    "concept-cooccurrence": subjects.run_concept_cooccurrence,
    "concept-rollup": subjects.run_concept_rollup,
    "nearest-works": further_reading.run_nearest_works,
    "citations-by-year": citations.run_citations_by_year,
    "field-citation-flows": citations.run_field_citation_flows,
    "normalized-citation-impact": citations.run_normalized_citation_impact,
    "retracted-work-citers": citations.run_retracted_work_citers,
    "cocitation-pairs": relatedness.run_cocitation_pairs,
    "bibliographic-coupling": relatedness.run_bibliographic_coupling,
    "disruption-scores": relatedness.run_disruption_scores,
    "authors-per-topic": estimates.run_authors_per_topic,
    "citation-quantiles": estimates.run_citation_quantiles,
    "most-referenced": estimates.run_most_referenced,
    "pagerank": pagerank.run_pagerank,
    "citation-generations": generations.run_citation_generations,
    "citation-core": core.run_citation_core,
    "citation-communities": communities.run_citation_communities,
    "main-paths": main_path.run_main_paths,
    "coauthor-components": coauthors.run_coauthor_components,
    "classify-work-field": classification.run_classify_work_field,
    "predict-citation-counts": expectations.run_predict_citation_counts,
    "link-affiliations": affiliations.run_link_affiliations,
    "cluster-authors": profiles.run_cluster_authors,
    "recommend-sources": venues.run_recommend_sources,
    "disambiguate-authors": identities.run_disambiguate_authors,
    "title-themes": themes.run_title_themes,
}
