"""Score texts for toxicity with class-conditional Kneser-Ney language models.

A text's margin is the per-word log-likelihood of its most toxic passage under the toxic model minus
that under the non-toxic model. A logistic calibration fitted on held-out documents converts the
margin to a probability. The models are trained on a bounded sample of the labelled rows; scoring
takes one pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import DOCUMENT_KEY, document_key_columns, text_or_empty
from shelfmark.llm.kneser_ney import ClassModels, fit_class_models, logistic
from shelfmark.llm.tokens import apply_in_chunks
from shelfmark.operators.literals import literal_table
from shelfmark.operators.staging import stage_with_metrics, stage_temporarily
from shelfmark.session import get_shuffle_partitions

THRESHOLD = 0.3
MAX_DOCUMENTS_PER_CLASS = 20_000
MAX_CHARACTERS_PER_CLASS = 8_000_000

# One of this many folds is held out for calibration.
_CALIBRATION_FOLDS = 4
# Margins scale linearly up to about this many nats per word, and logarithmically beyond that.
_MARGIN_SCALE = 0.02
# With few held-out documents, regularisation keeps the fit near this slope and the base rate.
_USUAL_SLOPE, _RIDGE = 3.0, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. With no ``classes`` (e.g. a class was empty), every text scores 0."""

    classes: ClassModels | None = None
    slope: float = 0.0
    intercept: float = 0.0

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic, or 0 if it is null or has no words."""
        if self.classes is None:
            return F.lit(0.0)

        def score_texts(texts: pa.Array) -> pa.Array:
            margins = self.classes.margins(texts)
            log_odds = (
                self.slope * _compress_margins(np.nan_to_num(margins)) + self.intercept
            )
            return pa.array(np.where(np.isnan(margins), 0.0, logistic(log_odds)))

        return apply_in_chunks(score_texts, "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS_PER_CLASS,
    max_characters: int = MAX_CHARACTERS_PER_CLASS,
) -> ToxicityModel:
    """Train a model on the documents marked 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Whole texts are randomly sampled per class within both limits, which also bound the model size.
    Null labels and empty texts are ignored, and texts are deduplicated within each class.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    examples, class_counts = stage_with_metrics(
        documents.select(
            *document_key_columns(), F.length(text_or_empty()).alias("length")
        )
        .where(F.col("length") > 0)
        .join(valid_labels, "doc_id")
        .groupBy("toxic", "text_hash", "length")
        .agg(F.min("doc_id").alias("doc_id")),
        ordinary=F.count_if(~F.col("toxic")),
        toxic=F.count_if("toxic"),
    )
    non_toxic, toxic = (
        _sample_examples(
            examples.where(F.col("toxic") == label), max_documents, max_characters
        )
        for label in (False, True)
    )
    if not non_toxic or not toxic:
        return ToxicityModel()

    spark = documents.sparkSession
    schema_ddl = examples.select(*DOCUMENT_KEY, "toxic").schema.toDDL()
    sampled_keys = literal_table(spark, non_toxic + toxic, schema_ddl)
    texts = (
        documents.select(*document_key_columns(), "text")
        .join(F.broadcast(sampled_keys), DOCUMENT_KEY)
        .distinct()
        .repartition(get_shuffle_partitions(spark), "text_hash")
    )
    sample_toxic_rate = len(toxic) / (len(toxic) + len(non_toxic))
    with stage_temporarily(texts) as sample:
        slope, intercept = _fit_logistic_calibration(
            *_cross_validate_margins(sample, sample_toxic_rate)
        )
        class_models = fit_class_models(sample, sample_toxic_rate)
    # The classes were sampled at different rates, so restore the prior odds of all labelled rows.
    oversampling = (len(toxic) / class_counts["toxic"]) / (
        len(non_toxic) / class_counts["ordinary"]
    )
    return ToxicityModel(class_models, slope, intercept - np.log(oversampling))


def add_toxicity_scores(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0)."""
    scored = documents.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Null and empty texts are kept."""
    return documents.where(model.score() < threshold)


def _sample_examples(
    examples: DataFrame, max_documents: int, max_characters: int
) -> list[tuple]:
    """Sample examples in hash order, skipping any that exceed the remaining character budget."""
    sampled = []
    for row in examples.orderBy("text_hash").limit(max_documents).collect():
        if row.length <= max_characters:
            max_characters -= row.length
            sampled.append((row.doc_id, row.text_hash, row.toxic))
    return sampled


def _cross_validate_margins(
    sample: DataFrame, toxic_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return margins and labels for one held-out fold, using models trained on the other folds."""
    is_holdout = F.pmod("text_hash", F.lit(_CALIBRATION_FOLDS)) == 0
    fold_models = fit_class_models(sample.where(~is_holdout), toxic_rate)
    margin = apply_in_chunks(
        lambda texts: pa.array(fold_models.margins(texts)), "double"
    ).alias("margin")
    holdout = sample.where(is_holdout).select("toxic", margin).toArrow().to_pandas()
    holdout = holdout.dropna().sort_values(["margin", "toxic"])
    return holdout["margin"].to_numpy(), holdout["toxic"].to_numpy(bool)


def _compress_margins(margins: np.ndarray) -> np.ndarray:
    return np.arcsinh(margins / _MARGIN_SCALE)


def _fit_logistic_calibration(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a ridge logistic regression with damped Newton steps; return its slope and intercept."""
    inputs = np.stack([_compress_margins(margins), np.ones(len(margins))], axis=1)
    prior = np.array(
        [_USUAL_SLOPE, np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))]
    )
    weights = prior
    for _ in range(100):
        predicted = logistic(inputs @ weights)
        gradient = inputs.T @ (predicted - is_toxic) + _RIDGE * (weights - prior)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, 2 * np.abs(step).max())
    return max(float(weights[0]), 0.0), float(weights[1])
