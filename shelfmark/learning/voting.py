"""Weighted voting classifier for large label sets, based on Yarowsky's decision lists (1994).

Each feature (the ``clue`` column) votes for its most frequent label, with a weight that grows with
its precision. The model is a table with one row per feature, so inference is a simple join
regardless of how many labels share a feature.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.skew import salted_join

# Use a decimal so that sums of weights do not depend on aggregation order.
WEIGHT_TYPE = "decimal(8, 6)"


def fit_feature_weights(examples: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` and the vote ``weight`` of each feature.

    ``examples`` has the columns ``clue``, ``label`` and ``sightings`` (the occurrence count). The
    weight is the negative log of the feature's error rate, smoothed by adding one error.
    """
    label_counts = examples.groupBy("clue", "label").agg(
        F.sum("sightings").alias("sightings")
    )
    precision = F.max("sightings") / (F.sum("sightings") + 1)
    return label_counts.groupBy("clue").agg(
        F.min_by("label", F.struct(-F.col("sightings"), "label")).alias("label"),
        (-F.log(1 - precision)).cast(WEIGHT_TYPE).alias("weight"),
    )


def predict_by_vote(
    features: DataFrame, keys: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Predict the highest-weighted ``label`` per key, with its vote share as ``confidence``.

    ``features`` has the ``keys`` columns and ``clue``. Keys with no known feature are omitted.
    """
    return tally_votes(salted_join(features, weights, "clue"), keys)


def tally_votes(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows that already have ``label`` and ``weight``, as in ``predict_by_vote``."""
    return (
        votes.groupBy(*keys, "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*keys)
        .agg(
            F.min_by("label", F.struct(-F.col("weight"), "label")).alias("label"),
            F.try_divide(F.max("weight"), F.sum("weight"))
            .cast("double")
            .alias("confidence"),
        )
    )
