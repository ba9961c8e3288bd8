"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import pytest

from shelfmark.llm import decontamination
from shelfmark.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from tests.comparing import assert_rows_equal
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. Later {} walks {} {} back home"
    " while {} stays behind. How far does {} walk in total?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "km", "Bob", "Alice", 5, "km", "Bob", "Alice"
)
PASSAGE = generate_text("passage", 60)
BENCHMARK_ITEMS = {
    1: QUESTION,
    2: PASSAGE,
    3: "Name the tallest living grass species.",
    4: "True?",
    5: None,
}

# Maps a document snippet to its expected (item_id, reparameterised), or None if it is not a leak.
CASES = {
    QUESTION: (1, False),
    QUESTION.upper().replace(" ", "!! "): (1, False),
    QUESTION_TEMPLATE.format(
        "Carla", "12.5", "miles", "Dev", "Carla", "seven", "miles", "Dev", "Carla"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Carla", 2, "km", "Dev", "Emil", 9, "cups", "Fay", "Gus"
    ): None,
    QUESTION_TEMPLATE.format(
        "Carla", 2, "km", "Carla", "Carla", 9, "km", "Carla", "Carla"
    ): None,
    " ".join(PASSAGE.split()[20:33]): (2, False),
    " ".join(PASSAGE.split()[20:32]): None,
    "name the tallest living grass species": (3, False),
    "True?": None,
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": None,
}


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("filter_bits", [1 << 20, 64])
def test_detects_copies_and_consistently_reparameterised_items(
    spark, as_if_large, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    texts = {
        doc_id: f"{generate_text(doc_id)} x {snippet} x {generate_text(-doc_id)}"
        for doc_id, snippet in enumerate(CASES)
    }
    leaks = find_leaks(make_documents(spark, texts), make_benchmark(spark))
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "reparameterised"),
        [(doc_id, *leak) for doc_id, leak in enumerate(CASES.values()) if leak],
    )


def test_detects_parameter_heavy_items_but_ignores_plain_number_lists(spark):
    prompt = "put these values in rising order and then give the one that stands in the middle:"
    items = {
        1: "Alice has 3 kg, Bob 5 kg, Carol 7 kg, Dave 9 kg. Who has most?",
        2: "add 1 2 3 4 5 6 7 8 9 to 10 11 12 13 14 15 16 17 18 pairwise",
        3: f"{prompt} 1 2 3 4 5 6 6 6 6 6 6 6 6 6",
    }
    cases = {
        "Emil has 4 lb, Fay 6 lb, Gus 8 lb, Hal 2 lb. Who has most?": (1, 16),
        "Emil has 4 lb, Emil 6 oz, Emil 8 km, Emil 2 ml. Who has most?": None,
        "add 21 22 23 24 25 26 27 28 29 to 30 31 32 33 34 35 36 37 38 pairwise": (
            2,
            21,
        ),
        "add 21 22 23 24 25 26 27 28 29 to 30 31 32 33 34 35 36 37 38 twice " * 2: None,
        " ".join(map(str, range(40, 80))): None,
        f"{prompt} 41 42 43 44 45 46 47 48 49 50 51 52 53 54": (3, 21),
    }
    texts = {
        doc_id: f"{generate_text(doc_id)} x {snippet} x {generate_text(-doc_id)}"
        for doc_id, snippet in enumerate(cases)
    }
    leaks = find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "matched_tokens", "reparameterised"),
        [(doc_id, *leak, True) for doc_id, leak in enumerate(cases.values()) if leak],
    )


def test_keeps_edge_case_rows_and_detects_leaks_at_any_offset(spark):
    contaminated_rows = [
        (None, QUESTION),
        (6, f"{LONG_TEXT} {PASSAGE}"),
        (8, PASSAGE),
        (8, PASSAGE),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    items = with_conflicting_columns(
        make_benchmark(spark, [*BENCHMARK_ITEMS.items(), (2, PASSAGE), (None, "")])
    )
    leaks = find_leaks(documents, items)

    flagged_df = with_contamination(documents, leaks).filter("contaminated")
    expected = [(doc_id, 1, 1.0) for doc_id, _ in contaminated_rows]
    assert_rows_equal(flagged_df.select("doc_id", "leaked_items", "coverage"), expected)
    clean_df = drop_contaminated(documents, leaks)
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_columns_preserved(clean_df)


def test_empty_inputs_return_no_leaks(spark):
    assert find_leaks(make_documents(spark, []), make_benchmark(spark)).isEmpty()
    assert find_leaks(
        make_documents(spark, {1: QUESTION}), make_benchmark(spark, [])
    ).isEmpty()
