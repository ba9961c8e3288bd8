"""Tests for the corpus pipeline stages, using synthetic text with injected test cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfmark.operators.literals import literal_table
from shelfmark.operators.staging import stage
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id) for doc_id in range(100, 300)}
TOXIC_DOCS = {
    doc_id: " grumbix ".join(generate_text([doc_id, n], 20) for n in range(5))
    for doc_id in range(300, 340)
}
# The footer must be removed first, or document 401 would not be detected as a near-duplicate.
DOCS_WITH_FOOTER = {
    doc_id: f"{CLEAN_DOCS[doc_id]}\n{generate_text('footer', 40)}"
    for doc_id in range(100, 120)
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[200].upper(), 401: f"{CLEAN_DOCS[100]} indeed"}
CONTAMINATED_DOCS = {500: f"{generate_text(500)} {BENCHMARK_ITEM}"}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DOCS_WITH_FOOTER
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        *EDGE_CASE_ROWS,
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(100, 330)]
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.concat(F.lit("source"), F.col("doc_id") % 3),
        "n_chars": F.length("text").cast("bigint"),
    }
    tables = {
        "documents": with_conflicting_columns(
            make_documents(spark, texts).withColumns(metadata_columns)
        ),
        "labels": literal_table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_documents(spark, {1: BENCHMARK_ITEM}).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_cases(spark, root):
    docs_df = spark.read.parquet(f"{root}/documents.parquet")
    stage_outputs = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        result_df = stage(apply(spark, docs_df, root))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, stage_outputs[name] = result_df, result_df.select("doc_id", "text")

    assert_rows_equal(
        stage_outputs["toxicity"],
        [
            *(
                CLEAN_DOCS | DOCS_WITH_FOOTER | DUPLICATE_DOCS | CONTAMINATED_DOCS
            ).items(),
            *EDGE_CASE_ROWS,
        ],
    )
    assert_rows_equal(
        stage_outputs["line_dedup"],
        [*(CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(), *EDGE_CASE_ROWS],
    )
    assert_rows_equal(
        stage_outputs["near_dedup"],
        [*(CLEAN_DOCS | CONTAMINATED_DOCS).items(), *set(EDGE_CASE_ROWS)],
    )
    assert_rows_equal(
        stage_outputs["decontamination"], [*CLEAN_DOCS.items(), *set(EDGE_CASE_ROWS)]
    )
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, root)
    assert mixed_df.columns == docs_df.columns and mixed_df.count() > docs_df.count()
    assert_rows_equal(corpus_pipeline.run(spark, root), collect_rows(mixed_df))


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, root, name, apply):
    docs_df = stage(spark.read.parquet(f"{root}/documents.parquet").limit(0))
    result_df = apply(spark, docs_df, root)
    assert result_df.columns == docs_df.columns and result_df.isEmpty()
