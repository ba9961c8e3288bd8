"""Deterministic train/test split of works for model training and evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def is_held_out() -> Column:
    """Return true for works whose id ends in 0 or 1, about 20% of the total."""
    return F.substring("id", -1, 1).isin("0", "1")


def split(label_col: str) -> Column:
    """Return ``unlabelled`` where the label is null, otherwise ``test`` or ``train``."""
    return (
        F.when(F.col(label_col).isNull(), UNLABELLED)
        .when(is_held_out(), TEST)
        .otherwise(TRAIN)
    )


def is_train() -> Column:
    return F.col("split") == TRAIN
