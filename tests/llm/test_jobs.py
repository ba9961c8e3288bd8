"""Tests for the jobs on sample tables, checked against reference SQL and held-out labels."""

import html
import re

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs
from shelfmark.llm.toxicity import add_toxicity_scores
from shelfmark.sources.tables import read_table, read_tables
from shelfmark.statements import statement
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows, run_sql


def test_near_duplicates_match_all_pairs_comparison(spark, sample_root):
    result = jobs.run_near_duplicates(spark, sample_root)
    assert_matches_sql(result, statement("llm", "near_duplicate_groups"), sample_root)


def test_repeated_line_removal_matches_reference_sql(spark, sample_root):
    result = jobs.run_repeated_lines(spark, sample_root)
    assert_matches_sql(
        result, statement("llm", "texts_without_repeated_lines"), sample_root
    )


def test_url_rule_verdicts_match_reference_sql(spark, sample_root):
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    result = jobs.run_url_verdicts(spark, sample_root).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_matches_sql(result, statement("llm", "url_rule_verdicts"), sample_root)


def test_source_targets_match_reference_sql_and_are_met_within_tolerance(
    spark, sample_root
):
    result = jobs.run_source_mix(spark, sample_root)
    assert_matches_sql(
        result.drop("taken", "copies"), statement("llm", "source_targets"), sample_root
    )
    volume, max_copies = result.selectExpr(
        "sum(taken) / sum(size)", "max(copies)"
    ).first()
    assert volume == pytest.approx(1.5, rel=0.05) and max_copies == 2


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_root):
    def normalise_text_sql(table):
        return rf"trim(regexp_replace(lower({table}.text), '[^\pL]+', ' ', 'g'))"

    reference_sql = f"""
        WITH d AS MATERIALIZED (SELECT doc_id, {normalise_text_sql("documents")} AS text FROM documents),
            b AS MATERIALIZED (SELECT {normalise_text_sql("benchmark")} AS text FROM benchmark)
        SELECT DISTINCT doc_id FROM d JOIN b ON contains(d.text, b.text)
    """
    result = (
        jobs.run_contamination(spark, sample_root)
        .filter("contaminated")
        .select("doc_id")
    )
    assert (
        collect_rows(result) == collect_rows(run_sql(reference_sql, sample_root)) != []
    )


def test_detects_held_out_toxic_documents_without_label_leakage(spark, data_dir):
    documents, labels = read_tables(
        spark, str(data_dir / "sf0.1"), "documents", "labels"
    )
    flipped_label = F.when(jobs.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    model = jobs.train_toxicity_model(
        documents, labels.withColumn("toxic", flipped_label)
    )
    scored_df = add_toxicity_scores(
        documents.join(labels, "doc_id").filter(jobs.held_out()), model
    )
    positive_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_identifies_language_of_held_out_documents(spark, sample_root):
    labels = read_table(spark, sample_root, "documents").select("doc_id", "lang")
    result = (
        jobs.run_languages(spark, sample_root).filter("held_out").join(labels, "doc_id")
    )
    assert result.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_extracted_page_text_matches_article_element(spark, sample_root):
    def extract_article_text(page_html):
        markup = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = read_table(spark, sample_root, "pages").collect()
    result = jobs.run_page_texts(spark, sample_root).filter("n_chars = length(text)")
    assert_rows_equal(
        result.select("page_id", "text"),
        [(row.page_id, extract_article_text(row.html)) for row in pages],
    )
