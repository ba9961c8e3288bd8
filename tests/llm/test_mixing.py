"""Tests for mixing sources to their target sizes."""

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import mixing
from shelfmark.llm.mixing import (
    Recipe,
    mix_sources,
    named_weights,
    round_robin_weights,
    source_targets,
    with_copies,
)
from shelfmark.operators.literals import literal_table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
)

RECIPE = Recipe(round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def test_redistributes_excess_until_no_source_exceeds_max_epochs(spark):
    sizes = [("B", 10), ("a", 700), ("c", 190), ("é", 0), (None, 100)]
    df = literal_table(spark, sizes, "source string, size int")
    assert_rows_equal(
        source_targets(df, RECIPE, F.col("size")).select(
            "source", "weight", "target", "rate"
        ),
        [
            ("B", 3.0, 20.0, 2.0),
            ("a", 1.0, 900.0, 9 / 7),
            ("c", 2.0, 380.0, 2.0),
            ("é", 3.0, 0.0, 0.0),
            (None, 1.0, 200.0, 2.0),
        ],
    )


def test_mix_approximates_targets_regardless_of_join_strategy(
    spark, as_if_large, monkeypatch
):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "array('hot', 'hot', 'hot', 'rare', NULL, 'unnamed')[id % 6] AS source",
    )
    recipe = Recipe(named_weights({"hot": 1, "rare": 2, None: 1}), volume=0.8)
    mixed_df = mix_sources(df, recipe, F.lit(10))
    source_stats = {
        row.source: row
        for row in mixed_df.groupBy("source").agg(F.count("*"), F.max("copy")).collect()
    }
    assert {source: row[2] for source, row in source_stats.items()} == {
        "hot": 1,
        "rare": 3,
        None: 2,
    }
    assert [
        source_stats[source][1] for source in ("hot", "rare", None)
    ] == pytest.approx([6_000, 12_000, 6_000], rel=0.03)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(
        mix_sources(df.repartition(5), recipe, F.lit(10)), collect_rows(mixed_df)
    )


def test_upsamples_edge_case_rows_uniformly(spark):
    df = make_edge_case_documents(spark).withColumn(
        "source", F.lit(None).cast("string")
    )
    mixed_df = mix_sources(df, Recipe(round_robin_weights([1]), volume=9, max_epochs=2))
    expected = [(*row, copy) for row in EDGE_CASE_ROWS for copy in (1, 2)]
    assert_rows_equal(mixed_df.select("doc_id", "text", "copy"), expected)
    assert_columns_preserved(mixed_df, "copy")

    copies_df = with_copies(df, RECIPE)
    expected_sizes = [
        (doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(copies_df.select("doc_id", "size"), expected_sizes)
    assert_columns_preserved(copies_df, "size")


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_mix_is_empty_when_input_has_no_words(spark, texts):
    assert mix_sources(
        make_documents(spark, texts).withColumn("source", F.lit("a")), RECIPE
    ).isEmpty()


def test_rejects_negative_weights(spark):
    df = make_documents(spark, {1: "word"}).withColumn("source", F.lit("a"))
    with pytest.raises(ValueError):
        with_copies(df, Recipe(named_weights({"a": -1})))
