"""Tests for language identification and its segmentation lattice, using synthetic languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.language import fit_languages, with_language
from shelfmark.llm.lattice import Lattice, PieceTrie
from shelfmark.llm.vocabularies import read_byte_vocab
from shelfmark.operators.literals import literal_table
from tests.comparing import assert_rows_equal
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ka lo mi sch ung ei ß tz".split(),
    "cc": "да не ли ро жи".split(),
    "dd": list("山川日月木水"),
}
PIECES = [b"ab", b"ba", b"aba", b"abab", b"bb", "é".encode(), b"abbbbc"]


def make_labelled_texts(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(10)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "ee"),
        ("1 2 3", "ee"),
        ("no language", None),
        rows[0],
    ]
    return fit_languages(
        make_labelled_texts(spark, rows + edge_cases), read_byte_vocab()
    )


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def test_forward_backward_matches_brute_force_enumeration():
    pieces = sorted({*PIECES, *(bytes([byte]) for byte in range(256))})
    log_weights = np.log(np.random.default_rng(0).random(len(pieces)))
    words = ["a", "ababab", "béabba", "abbbb", "b"]
    lattice = Lattice(PieceTrie.of(PIECES), pa.array(words))

    likelihoods, expected_counts = [], Counter()
    for word in words:
        segmentations = enumerate_segmentations(word.encode(), pieces)
        likelihoods.append(
            sum(
                math.exp(log_weights[segmentation].sum())
                for segmentation in segmentations
            )
        )
        for segmentation in segmentations:
            for piece_id in segmentation:
                expected_counts[piece_id] += (
                    math.exp(log_weights[segmentation].sum()) / likelihoods[-1]
                )
    assert lattice.log_likelihoods(log_weights[lattice.piece]) == pytest.approx(
        np.log(likelihoods)
    )
    actual_counts = np.bincount(
        lattice.piece, lattice.arc_posteriors(log_weights[lattice.piece]), len(pieces)
    )
    assert actual_counts == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(pieces))]
    )


def test_identifies_short_uppercase_and_unspaced_texts(spark, model):
    expected = {
        generate_text(seed, 10, syllables): lang
        for lang, syllables in LANGUAGES.items()
        for seed in range(50, 70)
    }
    expected[generate_text(1, 10, LANGUAGES["cc"]).upper().replace(" ", "!! ")] = "cc"
    expected[generate_text(1, 20_000, LANGUAGES["dd"]).replace(" ", "")] = "dd"
    expected[f"{generate_text(1, 500)} {generate_text(1, 5_000, LANGUAGES['bb'])}"] = (
        "bb"
    )
    result = with_language(make_documents(spark, list(enumerate(expected))), model)
    assert_rows_equal(
        result.filter("score BETWEEN 0.9 AND 1").select("text", "lang_pred"),
        expected.items(),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    result = with_language(make_edge_case_documents(spark), model)
    assert_rows_equal(
        result.select("text", "lang_pred", "score"),
        [
            (
                (text, "aa", 1.0)
                if any(map(str.isalpha, text or ""))
                else (text, "und", 0.0)
            )
            for _, text in EDGE_CASE_ROWS
        ],
    )
    assert_columns_preserved(result, "score")
    assert with_language(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([("ab", "yy"), ("ab", "xx")], ("xx", 0.5))],
)
def test_handles_empty_training_data_and_tied_scores(spark, rows, expected):
    model = fit_languages(make_labelled_texts(spark, rows), PIECES, passes=1)
    assert_rows_equal(
        with_language(make_documents(spark, {1: "abab"}), model),
        [(1, "abab", *expected)],
    )
