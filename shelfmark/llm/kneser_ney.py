"""Interpolated Kneser-Ney bigram models for non-toxic and toxic text, fitted on shared counts.

Independently fitted models disagree on every rare word that happens to occur in only one class,
and that noise outweighs the few informative words. Instead, each n-gram's count follows its
observed class split only to the extent that document frequencies show a real difference between
the classes. Otherwise it backs off to shared counts: a bigram to the class split of its last word,
and a unigram to the class split of the whole sample.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tokens import (
    Tokens,
    classify_word_char,
    apply_in_chunks,
    lists,
    to_struct_array,
    tokenize,
)
from shelfmark.operators.staging import stage_temporarily

# With a discount of 1, a bigram seen only once contributes only to the backoff counts.
BIGRAM_DISCOUNT = 1
UNIGRAM_DISCOUNT = 0.75
# Prior odds that an n-gram's usage differs between the classes.
PRIOR_ODDS = 1e-3
# Sliding window size. Scoring every window stops a long benign text from masking a toxic passage.
PASSAGE_WORDS = 200

# Sum log-likelihoods in fixed point so a text's margin does not depend on the texts before it.
_PRECISION = 2.0**32
_START_TOKEN = 0
_COUNT_COLUMNS = ("times", "toxic_times", "documents", "toxic_documents")


@dataclass(frozen=True)
class ClassModels:
    """Model tables, each with a column per class (non-toxic first) and a last row for unknowns."""

    words: pd.Index
    continuation: np.ndarray
    backoff_weight: np.ndarray
    pairs: pd.Index
    discounted: np.ndarray

    def probabilities(
        self, context_idx: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Return P(word | context) per class for indices into ``words``; -1 is an unknown word."""
        bigram_idx = self.pairs.get_indexer(_hash_bigram(context_idx, word_idx))
        return (
            self.discounted[bigram_idx]
            + self.backoff_weight[context_idx] * self.continuation[word_idx]
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest per-word log-likelihood ratio (toxic/non-toxic) in any window.

        Texts shorter than ``PASSAGE_WORDS`` are scored whole. Texts with no words return NaN.
        """
        tokens = tokenize(texts, classify_word_char)
        word_idx = self.words.get_indexer(tokens.hash.view(np.int64))
        context_idx = _lag_token_values(
            tokens, word_idx, self.words.get_indexer([_START_TOKEN])[0]
        )
        p_nontoxic, p_toxic = self.probabilities(context_idx, word_idx).T
        prefix_sums = np.r_[
            0, np.cumsum(np.log(p_toxic / p_nontoxic) * _PRECISION, dtype=np.int64)
        ]
        window_size = np.minimum(tokens.counts, PASSAGE_WORDS)[tokens.text]
        end_idx = np.flatnonzero(tokens.place + 1 >= window_size)
        window_margins = (
            (prefix_sums[end_idx + 1] - prefix_sums[end_idx + 1 - window_size[end_idx]])
            / window_size[end_idx]
            / _PRECISION
        )
        max_margins = np.full(len(texts), np.nan)
        np.fmax.at(max_margins, tokens.text[end_idx], window_margins)
        return max_margins


def fit_class_models(sample: DataFrame, toxic_rate: float) -> ClassModels:
    """Fit both class models on a sample with ``text`` and ``toxic`` columns.

    ``toxic_rate`` is the fraction of sampled documents that are toxic. The counts are collected to
    the driver, so the caller must limit the sample size.
    """
    unigrams, bigrams = _count_ngrams(sample)
    vocabulary = pd.Index(unigrams["word"])
    context_idx = vocabulary.get_indexer(bigrams["context"])
    word_idx = vocabulary.get_indexer(bigrams["word"])

    global_toxic_fraction = (unigrams["toxic_times"].sum() + 1) / (
        unigrams["times"].sum() + 2
    )
    unigram_toxic_fraction = _estimate_toxic_fraction(
        unigrams, np.full(len(unigrams), global_toxic_fraction), toxic_rate
    )
    unigram_split = _to_class_fractions(unigram_toxic_fraction)
    global_split = _to_class_fractions(np.array([global_toxic_fraction]))
    bigram_split = _to_class_fractions(
        _estimate_toxic_fraction(bigrams, unigram_toxic_fraction[word_idx], toxic_rate)
    )

    context_counts = np.maximum(unigrams[["contexts"]].to_numpy() - UNIGRAM_DISCOUNT, 0)
    oov_mass = UNIGRAM_DISCOUNT * (len(unigrams) + 1) * global_split
    continuation = np.vstack([context_counts * unigram_split, oov_mass])

    discounted_counts = (bigrams[["times"]].to_numpy() - BIGRAM_DISCOUNT) * bigram_split
    backoff_mass = np.append(unigrams["rare_followers"], 0)[:, None] * global_split
    np.add.at(backoff_mass, context_idx, BIGRAM_DISCOUNT * bigram_split)
    context_totals = backoff_mass.copy()
    np.add.at(context_totals, context_idx, discounted_counts)
    return ClassModels(
        words=vocabulary,
        continuation=continuation / continuation.sum(axis=0),
        backoff_weight=np.divide(
            backoff_mass,
            context_totals,
            out=np.ones_like(backoff_mass),
            where=context_totals > 0,
        ),
        pairs=pd.Index(_hash_bigram(context_idx, word_idx)),
        discounted=np.vstack([discounted_counts / context_totals[context_idx], [0, 0]]),
    )


def _count_ngrams(sample: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return counts for all unigrams and for the bigrams whose count exceeds the discount."""
    bigram_schema = (
        "array<struct<context: bigint, word: bigint, times: bigint, is_first: boolean>>"
    )
    is_toxic = F.col("toxic")
    is_first = F.col("is_first")
    bigram_counts = (
        sample.select("toxic", F.inline(apply_in_chunks(_count_bigrams, bigram_schema)))
        .groupBy("context", "word")
        .agg(
            F.sum("times").alias("times"),
            F.sum(F.when(is_toxic, F.col("times")).otherwise(0)).alias("toxic_times"),
            F.count("*").alias("documents"),
            F.count_if(is_toxic).alias("toxic_documents"),
            F.count_if(is_first).alias("firsts"),
            F.count_if(is_first & is_toxic).alias("toxic_firsts"),
        )
    )
    with stage_temporarily(bigram_counts) as bigrams:
        is_rare = F.col("times") <= BIGRAM_DISCOUNT
        one = F.lit(1)
        word_rows = bigrams.select(
            "word", "times", "toxic_times", "firsts", "toxic_firsts", one
        )
        context_rows = bigrams.where(is_rare).select("context", one)
        sum_columns = [*_COUNT_COLUMNS, "contexts", "rare_followers"]
        unigrams = (
            word_rows.toDF("word", *sum_columns[:-1])
            .unionByName(
                context_rows.toDF("word", sum_columns[-1]), allowMissingColumns=True
            )
            .fillna(0)
            .groupBy("word")
            .agg(*[F.sum(name).cast("int").alias(name) for name in sum_columns])
        )
        frequent_bigrams = bigrams.where(~is_rare).select(
            "context", "word", *[F.col(name).cast("int") for name in _COUNT_COLUMNS]
        )
        return _to_sorted_pandas(unigrams, "word"), _to_sorted_pandas(
            frequent_bigrams, "context", "word"
        )


def _to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns))


def _count_bigrams(texts: pa.Array) -> pa.Array:
    """Count the bigrams in each text. ``is_first`` flags one bigram per text and final word."""
    tokens = tokenize(texts, classify_word_char)
    word_hashes = tokens.hash.view(np.int64)
    bigrams = pd.DataFrame(
        {
            "text": tokens.text,
            "context": _lag_token_values(tokens, word_hashes, _START_TOKEN),
            "word": word_hashes,
        }
    )
    bigrams = bigrams.groupby(list(bigrams), as_index=False, sort=False).size()
    bigram_structs = to_struct_array(
        context=bigrams["context"].to_numpy(),
        word=bigrams["word"].to_numpy(),
        times=bigrams["size"].to_numpy(),
        is_first=~bigrams.duplicated(["text", "word"]).to_numpy(),
    )
    return lists(bigram_structs, np.bincount(bigrams["text"], minlength=len(texts)))


def _estimate_toxic_fraction(
    counts: pd.DataFrame, prior: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Blend each n-gram's observed toxic fraction with ``prior``, weighted by posterior odds.

    The evidence is document frequency, since a single document can repeat a word arbitrarily often.
    Under the null hypothesis of no class difference, documents containing a rare n-gram are toxic
    at the ``prior`` rate, and those containing a common one at ``toxic_rate``.
    """
    term_freq, toxic_term_freq, n_docs, n_toxic = (
        counts[name].to_numpy() for name in _COUNT_COLUMNS
    )
    observed_rate = n_toxic / np.maximum(n_docs, 1)
    null_rate = np.clip(
        observed_rate, np.minimum(prior, toxic_rate), np.maximum(prior, toxic_rate)
    )
    log_lik_null = n_toxic * np.log(null_rate) + (n_docs - n_toxic) * np.log1p(
        -null_rate
    )
    log_factorial = np.r_[0, np.cumsum(np.log(np.arange(1, n_docs.max(initial=0) + 2)))]
    log_lik_alt = (
        log_factorial[n_toxic]
        + log_factorial[n_docs - n_toxic]
        - log_factorial[n_docs + 1]
    )
    posterior = logistic(log_lik_alt - log_lik_null + np.log(PRIOR_ODDS))
    return (
        posterior * (toxic_term_freq + prior) / (term_freq + 1)
        + (1 - posterior) * prior
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _to_class_fractions(toxic_fraction: np.ndarray) -> np.ndarray:
    return np.stack([1 - toxic_fraction, toxic_fraction], axis=1)


def _lag_token_values(
    tokens: Tokens, values: np.ndarray, start_value: int
) -> np.ndarray:
    return np.where(tokens.place == 0, start_value, np.roll(values, 1))


def _hash_bigram(context_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
    return context_idx * 0x9E3779B1 + word_idx
