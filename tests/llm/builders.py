"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.literals import literal_table

SYLLABLES = "ka lo mi nu pe ra si to vu ze bar den".split()
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """
    before after batch component copy count hash hashes key kept label line number part path row
    score size sketch start text_hash toxic value weight _hash _salt
""".split()


def generate_text(
    seed: object, num_words: int = 100, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple] | dict) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return literal_table(spark, rows, "doc_id bigint, text string")


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r"),
    (4, "?! … 🙂"),
    (5, generate_text("twice")),
    (5, generate_text("twice")),
    (6, generate_text("one of two")),
    (6, generate_text("the other")),
    (None, generate_text("nameless")),
    (None, None),
    (-7, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert unique column names and unchanged conflicting columns, except for ``overwritten``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert all(
        row[name] == "mine" for name in {*CONFLICTING_COLUMNS, "a.b"} - set(overwritten)
    )
