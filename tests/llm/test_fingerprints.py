"""Tests for fingerprints, checked against the exact Jaccard similarity of shingle sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm.fingerprints import Fingerprinter, with_fingerprint
from shelfmark.operators.literals import literal_table
from tests.llm.builders import (
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
)


def estimate_similarities(spark, fingerprinter, num_shingles, num_shared):
    """Estimate similarity for 200 text pairs that share ``num_shared`` of their ``num_shingles``."""
    pairs = []
    for pair_id in range(200):
        words = [f"p{pair_id}w{i}" for i in range(2 * num_shingles - num_shared + 4)]
        pairs.append(
            (" ".join(words[: num_shingles + 4]), " ".join(words[-num_shingles - 4 :]))
        )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(F.col("a")), fingerprinter.fingerprint(F.col("b"))
    )
    result = (
        literal_table(spark, pairs, "a string, b string")
        .repartition(4)
        .select(similarity)
    )
    return np.array([value for (value,) in result.collect()])


@pytest.mark.parametrize(
    ("bits", "shingles", "shared"), [(8, 500, 400), (8, 6, 3), (1, 100, 70)]
)
def test_similarity_is_unbiased_with_full_or_sparse_bins(spark, bits, shingles, shared):
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), shingles, shared)
    assert estimates.mean() == pytest.approx(shared / (2 * shingles - shared), abs=0.02)
    assert estimates.std() < 0.09


def test_unrelated_texts_have_low_similarity(spark):
    estimates = estimate_similarities(spark, Fingerprinter(), 50, 0)
    assert estimates.min() == 0 and estimates.max() < 0.05


def test_ignores_case_and_whitespace_but_not_word_order(spark):
    texts = {1: "One two three", 2: " one\tTWO\nthree ", 3: "three two one"}
    fingerprints = dict(
        with_fingerprint(make_documents(spark, texts)).drop("text").collect()
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    result = with_fingerprint(make_edge_case_documents(spark).coalesce(2))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    fingerprints = {row.text: row.fingerprint for row in result.collect()}
    assert {len(value) for value in fingerprints.values()} == {256}
    assert fingerprints[None] == fingerprints[""] == fingerprints[" \t\n\r"]
    assert len(set(fingerprints.values())) == len(fingerprints) - 2
    assert_columns_preserved(result)
    assert with_fingerprint(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("settings", [{"bins": 100}, {"bits": 3}, {"shingle_words": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Fingerprinter(**settings)
