"""Language identification using unigram models over a fixed subword vocabulary.

Each language assigns a probability to every subword piece. A word's likelihood is summed over all
its segmentations, rather than only the one a tokenizer would choose, and a text is treated as a
sequence of lower-cased words. The probabilities are fitted by expectation-maximisation (EM) on the
word counts of all training documents. Only totals per language and piece reach the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import with_struct_fields
from shelfmark.llm.lattice import Lattice, PieceTrie
from shelfmark.llm.tokens import (
    apply_in_chunks,
    iter_chunks,
    sanitize_text,
    to_struct_array,
)
from shelfmark.operators.staging import stage_temporarily
from shelfmark.session import get_shuffle_partitions

UNDETERMINED = "und"
# Limits the size of the model sent to tasks: with 50,000 pieces, each language takes 200 kB.
MAX_LANGUAGES = 1_000

# Interpolation weights for smoothing with the all-language average and the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001
# Chunk sizes: text within which each distinct word is segmented once, and word bytes per lattice.
_TEXT_BYTES, _LATTICE_BYTES = 8_000_000, 50_000
# Limits the size of the word likelihood table: text chunks shrink when there are many languages.
_TEXT_BYTES_TIMES_LANGUAGES = 200_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape (pieces, languages)."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        text_idx, word_idx, words = _tokenize_words(texts)
        word_log_liks = np.zeros((len(self.languages), len(words)))
        for chunk, lattice in _iter_lattices(self.trie, words):
            word_log_liks[:, chunk] = lattice.log_likelihoods(
                self.log_probabilities[lattice.piece]
            ).T
        return np.stack(
            [
                np.bincount(text_idx, log_liks[word_idx], len(texts))
                for log_liks in word_log_liks
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        best_language = pa.array(self.languages).take(log_joint.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, best_language, UNDETERMINED),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def fit_languages(
    examples: DataFrame, vocabulary: Iterable[bytes], passes: int = 3
) -> LanguageModel:
    """Fit the model on all rows with a non-null ``lang`` and at least one letter in ``text``."""
    examples = examples.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values; are they languages?"
        )
    trie = PieceTrie.of(vocabulary)
    languages = list(doc_counts)
    log_probabilities = np.full(
        (trie.size, len(languages)), -np.log(trie.size), np.float32
    )
    if languages:
        with stage_temporarily(_count_words(examples, languages)) as word_counts:
            for _ in range(passes):
                log_probabilities = _smooth_piece_distribution(
                    _compute_expected_piece_counts(word_counts, trie, log_probabilities)
                )
    return LanguageModel(
        trie, languages, np.log(list(doc_counts.values())), log_probabilities
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of each ``text`` as ``lang_pred`` and its posterior as ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name in ascending order.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    chunk_bytes = min(_TEXT_BYTES, _TEXT_BYTES_TIMES_LANGUAGES // len(model.languages))
    predictions = apply_in_chunks(
        model.predict, "lang_pred string, score double", size=chunk_bytes
    )
    return with_struct_fields(documents, predictions)


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and word index of each token, plus the array of distinct words.

    Words are lower-cased and prefixed with a space to match word-initial pieces. Each run of
    non-letter characters inside a word is replaced with a space.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    raw_tokens = token_lists.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.dictionary), r"[^\pL\pM]+", " "
    )
    normalized = pc.ascii_trim(normalized, " ")
    prefixed = pc.binary_replace_slice(normalized, 0, 0, " ")
    words = pc.if_else(pc.equal(normalized, ""), None, prefixed).dictionary_encode()
    word_idx = words.indices.fill_null(-1).to_numpy()[raw_tokens.indices.to_numpy()]
    return (
        token_lists.value_parent_indices().to_numpy()[word_idx >= 0],
        word_idx[word_idx >= 0],
        words.dictionary,
    )


def _iter_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
    if len(words):
        yield from (
            (chunk, Lattice(trie, words[chunk]))
            for chunk in iter_chunks(words, _LATTICE_BYTES)
        )


def _count_words(examples: DataFrame, languages: list[str]) -> DataFrame:
    """Count words per language, returning ``language`` (as an index), ``word`` and ``times``."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_idx = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for chunk in iter_chunks(batch["text"], _TEXT_BYTES):
                text_idx, word_idx, words = _tokenize_words(batch["text"][chunk])
                packed_keys, counts = np.unique(
                    language_idx[chunk][text_idx] << 32 | word_idx, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": packed_keys >> 32,
                        "word": words.take(packed_keys & 0xFFFFFFFF),
                        "times": counts,
                    }
                )

    return (
        examples.mapInArrow(
            count_partition_words, "language bigint, word string, times bigint"
        )
        .groupBy("language", "word")
        .agg(F.sum("times").alias("times"))
        .repartition(get_shuffle_partitions(examples.sparkSession), "language", "word")
    )


def _compute_expected_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected counts per piece and language over all segmentations (the E-step)."""
    shape = log_probabilities.shape

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(log_probabilities.size)
        for batch in batches:
            language_idx = batch["language"].to_numpy()
            counts = batch["times"].to_numpy()
            for chunk, lattice in _iter_lattices(trie, batch["word"]):
                flat_idx = np.ravel_multi_index(
                    (lattice.piece, language_idx[chunk][lattice.word]), shape
                )
                posteriors = lattice.arc_posteriors(log_probabilities.ravel()[flat_idx])
                np.add.at(
                    piece_counts, flat_idx, posteriors * counts[chunk][lattice.word]
                )
        nonzero_idx = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": nonzero_idx, "uses": piece_counts[nonzero_idx]})

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.zeros(shape)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts


def _smooth_piece_distribution(expected_counts: np.ndarray) -> np.ndarray:
    """Convert expected counts to log-probabilities, smoothed by fixed-weight interpolation.

    Additive smoothing is avoided because unseen pieces would then favour low-resource languages.
    """
    language_probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1e-9)
    pooled = language_probs.mean(axis=1, keepdims=True)
    uniform = 1 / len(language_probs)
    language_share = 1 - _POOLED_SHARE - _UNIFORM_SHARE
    smoothed = (
        language_share * language_probs
        + _POOLED_SHARE * pooled
        + _UNIFORM_SHARE * uniform
    )
    return np.log(smoothed).astype(np.float32)
