"""Tests for secret scanning. All credentials are fake; generated ones use a seeded RNG."""

import random
import string

import pytest
from pyspark.sql import functions as F

from shelfmark.llm.secret_scan import (
    dictionary_coverage,
    find_candidates,
    fit_secret_model,
    classify_candidates,
    with_secrets,
)
from shelfmark.llm.vocabularies import read_word_vocab
from shelfmark.operators.literals import literal_table
from tests.comparing import assert_rows_equal
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

DICTIONARY = frozenset("your secret value goes here replace this please".split())


def make_example(number: int) -> tuple[int, str, str, bool]:
    """Build a labelled (doc_id, text, path, is_secret) example.

    Each negative case differs from a secret in exactly one feature: context, path, dictionary
    coverage or length.
    """
    rng = random.Random(number)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=30))
    digest = "".join(rng.choices(string.hexdigits[:16], k=40))
    placeholder = "".join(word.title() for word in rng.choices(sorted(DICTIONARY), k=6))
    snippet, path, is_secret = [
        (f'token = "{digest}"', "src/settings.py", True),
        (f"api_key: {key}", "deploy/values.yaml", True),
        (f"password={key}", "src/settings.py", True),
        (f"commit {digest}", "src/settings.py", False),
        (f"api_key: {key}", "tests/fixtures/sample.yaml", False),
        (f"api_key: {placeholder}", "deploy/values.yaml", False),
        (f'token = "{digest[:7]}"', "src/settings.py", False),
    ][number % 7]
    return (
        number,
        f"{generate_text(number, 9)} {snippet} {generate_text(-number, 9)}",
        path,
        is_secret,
    )


def make_examples(spark, doc_ids):
    schema = "doc_id bigint, text string, path string, is_secret boolean"
    return literal_table(spark, map(make_example, doc_ids), schema)


@pytest.fixture(scope="module")
def findings(spark):
    examples_df = make_examples(spark, range(700))
    return find_candidates(examples_df).join(
        examples_df.select("doc_id", "is_secret"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(spark, findings):
    label_only_df = literal_table(spark, [(True,), (None,)], "is_secret boolean")
    return fit_secret_model(
        findings.unionByName(label_only_df, True), DICTIONARY, trees=15
    )


def test_candidate_offsets_are_in_code_points(spark):
    expected_by_text = {
        "🙂 PASSWORD := 'hunter-two'": ("assignment", "hunter-two"),
        "é redis://app:made-up@cache.example": ("url_password", "made-up"),
        "x aaaa1111bbbb2222.cccc3333dddd==, y": (
            "opaque",
            "aaaa1111bbbb2222.cccc3333dddd==",
        ),
        "-----BEGIN PRIVATE KEY-----\nmadeup\nfor+the/test\n-----END": (
            "private_key",
            "madeup\nfor+the/test",
        ),
    }
    docs_df = make_documents(
        spark,
        list(enumerate([*expected_by_text, "antidisestablishmentarianism, key: none"])),
    )
    candidates_df = find_candidates(docs_df.withColumn("path", F.lit("a"))).select(
        "start", "kind", "value"
    )
    assert_rows_equal(
        candidates_df,
        [
            (text.index(value), kind, value)
            for text, (kind, value) in expected_by_text.items()
        ],
    )


def test_model_filters_false_positives_on_held_out_candidates(spark, model):
    doc_ids = range(1000, 1280)
    predictions = classify_candidates(
        find_candidates(make_examples(spark, doc_ids)), model
    ).collect()
    assert len(predictions) == len(doc_ids) and "value" not in predictions[0].asDict()
    assert sum(
        row.is_secret == make_example(row.doc_id)[3] for row in predictions
    ) > 0.98 * len(doc_ids)


def test_detects_secrets_at_any_offset_without_flagging_edge_case_rows(spark, model):
    rows_with_secrets = [
        (None, make_example(7)[1]),
        *[(8, f"{LONG_TEXT} {make_example(14)[1]}")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + rows_with_secrets)
    )
    scanned_df = with_secrets(
        docs_df.withColumn("file", F.lit(None)), model, path="file"
    )
    assert_columns_preserved(scanned_df)
    scanned_rows = scanned_df.collect()
    assert len(scanned_rows) == len(EDGE_CASE_ROWS + rows_with_secrets)
    for row in scanned_rows:
        assert (
            row.n_secrets
            == row.n_candidates
            == ((row.doc_id, row.text) in rows_with_secrets)
        )
        assert all(row.text[span.start + span.length] == '"' for span in row.secrets)
    assert with_secrets(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labelled", ["false", "NOT is_secret"])
def test_flags_all_candidates_when_training_lacks_a_class(spark, findings, labelled):
    model = fit_secret_model(findings.filter(labelled), DICTIONARY)
    assert_rows_equal(
        with_secrets(make_examples(spark, range(7)), model).select("n_secrets"),
        [(1,)] * 7,
    )


def test_dictionary_coverage_with_public_vocabulary():
    vocab = read_word_vocab()
    assert dictionary_coverage("YourPassword", vocab) == 1
    assert dictionary_coverage("xq7zkvw9", vocab) == dictionary_coverage("", vocab) == 0
