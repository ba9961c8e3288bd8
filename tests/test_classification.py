"""Tests for the join between title words and the field classification model."""

import pytest

from shelfmark.learning import classification
from shelfmark.learning.classification import (
    classify_work_field,
    run_classify_work_field,
)
from tests.builders import table
from tests.comparing import assert_rows_equal
from tests.traffic import collect_with_shuffle_bytes


def test_model_entries_for_common_words_are_not_shuffled_per_title(spark):
    works_df = spark.range(5_000).selectExpr(
        "concat('W', id) AS id",
        "concat_ws(' ', transform(sequence(1, 10), n -> string(pmod(hash(id, n), 200)))) AS title",
        "array(named_struct('id', concat('T', pmod(hash(id), 50)))) AS topics",
    )
    topics_df = table(
        spark, "topics", [{"id": f"T{n}", "field_id": f"F{n}"} for n in range(50)]
    )
    predictions, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: classify_work_field(works_df, topics_df)
    )
    assert len(predictions) == 5_000
    assert 0 < shuffle_bytes < 500 * len(predictions)


@pytest.mark.parametrize("bound", [0, 1_000])
def test_predictions_are_independent_of_broadcast_limit(
    spark, sample_root, monkeypatch, bound
):
    expected = run_classify_work_field(spark, sample_root).collect()
    monkeypatch.setattr(classification, "_MAX_BROADCAST_USES", bound)
    assert_rows_equal(run_classify_work_field(spark, sample_root), expected)
