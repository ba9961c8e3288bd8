"""Tests for toxicity scoring. All insults are synthetic."""

import random

import numpy as np
import pytest

from shelfmark.llm.toxicity import drop_toxic, fit_toxicity, add_toxicity_scores
from shelfmark.operators.literals import literal_table
from tests.comparing import assert_rows_equal
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grumbix", "snorvel", "blatherk", "go away"]


def text(seed: int, num_words: int = 150) -> str:
    """Generate a text that is toxic when the seed is a multiple of five.

    Non-toxic texts contain "go" and "away" just as often, but never the phrase "go away".
    """
    tokens = generate_text(seed, num_words).split()
    rng = random.Random(seed)
    for _ in range(num_words // 30):
        insult = rng.choice(INSULTS)
        for token in [insult] if seed % 5 == 0 else insult.split() * (" " in insult):
            tokens.insert(rng.randrange(num_words), token)
    joined = " ".join(tokens)
    return joined if seed % 5 == 0 else joined.replace("go away", "go ka away")


def make_labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [(doc_id, text(doc_id)) for doc_id in range(100, 600)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in texts]
    labels += [(1, 1), (2, 0), (4, 1), (5, None), (None, 1), labels[0]]
    docs_df = make_documents(spark, texts + texts[:9] + EDGE_CASE_ROWS)
    return with_conflicting_columns(docs_df), make_labels(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_held_out_texts_regardless_of_length_and_case(spark, model):
    texts = {
        doc_id: text(doc_id, [90, 400, 3000][doc_id % 3])
        for doc_id in range(1000, 1150)
    }
    texts |= {2000: text(2000).upper().replace(" ", "!! ")}
    predictions_df = add_toxicity_scores(make_documents(spark, texts), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(
        predictions_df, [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    )


def test_detects_toxicity_at_end_of_long_clean_text(spark, model):
    texts = {1: f"{LONG_TEXT} {text(3000, 300)}", 2: f"{LONG_TEXT} {text(3001, 300)}"}
    assert_rows_equal(
        drop_toxic(make_documents(spark, texts), model).select("doc_id"), [(2,)]
    )


def test_flags_toxic_bigram_but_not_its_individual_words(spark, model):
    texts = {
        1: f"{generate_text(1, 20)} go away {generate_text(2, 20)} go away",
        2: f"away {generate_text(1, 40)} go",
    }
    assert_rows_equal(
        drop_toxic(make_documents(spark, texts), model).select("doc_id"), [(2,)]
    )


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    word_ids = np.arange(-1, len(model.classes.words))
    for context in word_ids[::97]:
        probabilities = model.classes.probabilities(
            np.full(len(word_ids), context), word_ids
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])


def test_edge_case_rows_are_scored_and_retained(spark, model):
    scored_df = add_toxicity_scores(make_edge_case_documents(spark), model)
    scores = {row.text: row.score for row in scored_df.collect()}
    assert scores[None] == scores[""] == 0 and all(
        0 <= score < 0.3 for score in scores.values()
    )
    assert_columns_preserved(scored_df, "score")
    assert_rows_equal(
        drop_toxic(make_edge_case_documents(spark), model).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )
    assert add_toxicity_scores(make_documents(spark, []), model).isEmpty()


def test_sample_limits_bound_vocabulary_size(training, model):
    small_model = fit_toxicity(*training, max_documents=20, max_characters=3_000)
    assert len(small_model.classes.words) < min(1_000, len(model.classes.words))


@pytest.mark.parametrize("marks", [[], [(100, 1)], [(101, 0)]])
def test_scores_are_zero_when_training_lacks_a_class(spark, training, marks):
    model = fit_toxicity(training[0], make_labels(spark, marks))
    assert_rows_equal(
        add_toxicity_scores(training[0], model).select("score").distinct(), [(0.0,)]
    )


def test_one_example_per_class_produces_valid_scores(spark, training):
    model = fit_toxicity(training[0], make_labels(spark, [(100, 1), (101, 0)]))
    assert (
        add_toxicity_scores(training[0], model)
        .filter("NOT score BETWEEN 0 AND 1")
        .isEmpty()
    )
