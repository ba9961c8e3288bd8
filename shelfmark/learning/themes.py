"""Topic modelling on titles, to find subjects that the supplied topics miss.

The model is a mixture of unigrams (Nigam et al., 2000): all words in a title are assumed to come
from one theme, which suits short texts far better than assigning a theme to each word. It is fitted
by expectation maximisation (EM). In each pass, every task computes the theme posteriors of its
titles and sums the expected word counts per theme; only these partial sums are shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_case_and_accents, words
from shelfmark.operators.literals import literal_table
from shelfmark.operators.staging import stage_with_count
from shelfmark.operators.versions import select_latest
from shelfmark.sources.tables import read_table

# Hashing words into buckets bounds the size of the model (one value per theme and bucket) that is
# collected to the driver and sent to tasks, without dropping rare words.
NUM_HASH_BUCKETS = 1 << 18

_OUTPUT_SCHEMA = "work_id string, theme int, theme_share double, theme_words array<string>, mix array<double>"
_WORDS_PER_THEME = 8
# Weight of the background word distribution in each theme, for the first and last pass.
# Starting high keeps the themes from getting stuck near their random initialisation.
_SMOOTHING = (0.7, 0.3)


def infer_title_themes(
    works: DataFrame, num_themes: int = 20, passes: int = 16
) -> DataFrame:
    """Fit the model and return the theme distribution for the latest version of each work.

    ``mix`` holds the probability that the title belongs to each theme. ``theme`` is the zero-based
    index of the most likely theme, ``theme_share`` is its probability and ``theme_words`` are its
    most distinctive words. Works whose titles contain only stop words are omitted.
    """
    spark = works.sparkSession
    titles, num_titles = stage_with_count(_tokenize_titles(works))
    if not num_titles:
        return literal_table(spark, [], _OUTPUT_SCHEMA)

    vocabulary, background_probs = _collect_bucket_frequencies(titles)
    counts = background_probs * np.random.default_rng(0).exponential(
        size=(num_themes, len(background_probs))
    )
    for smoothing in np.linspace(*_SMOOTHING, passes):
        smoothed_probs = smoothing * background_probs + (
            1 - smoothing
        ) * _normalize_counts(counts)
        counts = _compute_expected_word_counts(
            titles, _make_posterior_fn(vocabulary, smoothed_probs), counts.shape
        )
    # Add pseudocounts (one per word on average) so that an unseen word cannot rule out a theme.
    word_probs = _normalize_counts(counts + len(background_probs) * background_probs)

    top_indices = np.argsort(word_probs * np.log(background_probs / word_probs))[
        :, :_WORDS_PER_THEME
    ]
    top_buckets = [vocabulary.take(indices).to_pylist() for indices in top_indices]
    word_by_bucket = _collect_top_word_per_bucket(titles, sum(top_buckets, []))
    labels = [
        (theme, [word_by_bucket[bucket] for bucket in buckets])
        for theme, buckets in enumerate(top_buckets)
    ]
    max_prob = F.array_max("mix")
    return (
        _infer_theme_distributions(titles, _make_posterior_fn(vocabulary, word_probs))
        .withColumn("theme", (F.array_position("mix", max_prob) - 1).cast("int"))
        .join(
            literal_table(spark, labels, "theme int, theme_words array<string>"),
            "theme",
            "left",
        )
        .select("work_id", "theme", max_prob.alias("theme_share"), "theme_words", "mix")
    )


def run_title_themes(spark: SparkSession, root: str) -> DataFrame:
    """Learn twenty themes from titles and return each work's theme distribution."""
    return infer_title_themes(read_table(spark, root, "works"))


def _tokenize_titles(works: DataFrame) -> DataFrame:
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    titles = select_latest(
        works, all_words=F.array_distinct(words(fold_case_and_accents("title")))
    ).dropna()
    buckets = F.transform(
        "words", lambda word: F.pmod(F.hash(word), NUM_HASH_BUCKETS)
    ).alias("slots")
    return (
        remover.transform(titles)
        .filter(F.array_size("words") > 0)
        .select("id", "words", buckets)
    )


def _collect_bucket_frequencies(titles: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the hash buckets that make up the vocabulary and their relative frequencies."""
    counts = (
        titles.select(F.explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("count", "descending"), ("slot", "ascending")])
    return counts["slot"].combine_chunks(), _normalize_counts(
        counts["count"].to_numpy()
    )


def _collect_top_word_per_bucket(
    titles: DataFrame, buckets: list[int]
) -> dict[int, str]:
    tokens = titles.select(F.inline(F.arrays_zip("slots", "words"))).filter(
        F.col("slots").isin(buckets)
    )
    top_word = F.max_by("words", F.struct("count", "words"))
    return dict(
        tokens.groupBy("slots", "words")
        .count()
        .groupBy("slots")
        .agg(top_word)
        .collect()
    )


def _make_posterior_fn(vocabulary: pa.Array, word_probs: np.ndarray) -> Callable:
    """Build a function that computes the theme posteriors of a batch.

    It returns a themes-by-titles matrix, plus the title index and vocabulary index of each token.
    """
    log_word_probs = np.log(word_probs).astype(np.float32)

    def compute_posteriors(batch):
        word_idx = pc.index_in(batch["slots"].flatten(), vocabulary).to_numpy()
        title_idx = pc.list_parent_indices(batch["slots"]).to_numpy()
        log_likelihood = np.stack(
            [
                np.bincount(title_idx, row[word_idx], len(batch))
                for row in log_word_probs
            ]
        )
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=0))
        return likelihood / likelihood.sum(axis=0), title_idx, word_idx

    return compute_posteriors


def _compute_expected_word_counts(
    titles: DataFrame, posterior_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Count words per theme, weighting each title by its posterior probability for that theme."""
    theme_cols = [f"theme_{i}" for i in range(shape[0])]

    def aggregate_partition(batches):
        sums = np.zeros(shape)
        for posteriors, title_idx, word_idx in map(posterior_fn, batches):
            sums += [
                np.bincount(word_idx, probs[title_idx], shape[1])
                for probs in posteriors
            ]
        nonzero_idx = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_idx, *sums[:, nonzero_idx]], ["word", *theme_cols]
        )

    schema = ", ".join(["word bigint", *(f"{name} double" for name in theme_cols)])
    totals = (
        titles.select("slots")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("word")
        .sum(*theme_cols)
    )
    word_idx, *sums = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros(shape)
    counts[:, word_idx] = sums
    return counts


def _infer_theme_distributions(titles: DataFrame, posterior_fn: Callable) -> DataFrame:
    def predict_partition(batches):
        for batch in batches:
            posteriors = posterior_fn(batch)[0]
            distributions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(posteriors), posteriors.T.ravel()
            )
            yield pa.record_batch({"work_id": batch["id"], "mix": distributions})

    return titles.drop("words").mapInArrow(
        predict_partition, "work_id string, mix array<double>"
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), np.finfo(float).tiny)
