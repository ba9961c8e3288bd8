"""Detect credentials in text using broad regex patterns and a random forest false-positive filter.

Patterns alone cannot tell a key from a commit hash, or a password from a placeholder. The forest
is trained on manually labelled findings. Its features are each candidate's length, character class
transitions, dictionary word coverage, file path and surrounding words.
"""

import re
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    join_document_results,
)
from shelfmark.llm.tokens import apply_in_chunks
from shelfmark.operators.staging import stage, stage_with_metrics

THRESHOLD = 0.5
MAX_TRAINING_FINDINGS = 50_000

# One named group per candidate kind. Each group captures the potential secret.
_CANDIDATE_PATTERN = re.compile(
    r"""
      PRIVATE\ KEY-----\s* (?P<private_key> [A-Za-z0-9+/=][A-Za-z0-9+/=\s]{14,}[A-Za-z0-9+/=] )
    | ://[^\s:/@]*: (?P<url_password> [^\s/@]{3,} ) @
    | (?i: pass(?:word|wd|phrase)? | pwd | secret | token | key | credentials? )
      ["']? [ \t]* (?: => | := | [:=] ) [ \t]* ["']? (?P<assignment> [^\s"',;]{6,} )
    | (?<![\w+/-]) (?=[\w+/-]{16}) (?=[\w+/-]*? (?: \d | [a-z][A-Z] ))
      (?P<opaque> [\w+/-]+ (?: \.[\w-]{8,} )* ={0,2} )
    """,
    re.VERBOSE | re.ASCII,
)
_CONTEXT_CHARACTERS = 60
_CANDIDATE_FIELDS = {
    "start": pa.int64(),
    "kind": pa.string(),
    "value": pa.string(),
    "before": pa.string(),
    "after": pa.string(),
}
_CANDIDATES_SCHEMA = "array<struct<start: bigint, kind: string, value: string, before: string, after: string>>"
_FEATURE_INPUT_COLUMNS = ["path", "kind", "value", "before", "after"]

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")
_WORD_LENGTHS = range(16, 3, -1)
_NEIGHBOURING_WORDS = 2
_NUM_HASHED_FEATURES = 512


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier. With no ``forest`` (e.g. a class was empty), it flags every candidate."""

    dictionary: frozenset[str]
    forest: RandomForestRegressionModel | None = None


def find_candidates(documents: DataFrame, path: str = "path") -> DataFrame:
    """Return one row per potential secret. ``path`` names the column holding the source path.

    The output has ``doc_id``, ``text_hash``, ``path``, the pattern ``kind``, the matched ``value``,
    its zero-based ``start`` offset in code points, and the context ``before`` and ``after`` it.
    """
    candidates = apply_in_chunks(_extract_candidates, _CANDIDATES_SCHEMA)
    return documents.select(
        *document_key_columns(), text_or_empty(path).alias("path"), F.inline(candidates)
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = MAX_TRAINING_FINDINGS,
    trees: int = 40,
) -> SecretModel:
    """Train a model on ``find_candidates`` output labelled with ``is_secret``.

    Samples at most ``max_findings`` rows, up to half of that per class. Null labels are ignored and
    findings are deduplicated. ``dictionary`` must contain lower-case words.
    """
    labelled = findings.select(
        *[text_or_empty(name).alias(name) for name in _FEATURE_INPUT_COLUMNS],
        F.col("is_secret").cast("boolean").cast("double").alias("label"),
    )
    labelled, row_hash = stage(labelled.distinct()), F.xxhash64(
        *_FEATURE_INPUT_COLUMNS, "label"
    )
    negatives, positives = (
        labelled.filter(F.col("label") == label)
        .orderBy(row_hash)
        .limit(max_findings // 2)
        for label in (0, 1)
    )
    sample, metrics = stage_with_metrics(
        negatives.union(positives), labels=F.collect_set("label")
    )
    if len(metrics["labels"]) < 2:
        return SecretModel(dictionary)
    # Bootstrap sampling depends on row order, so sort the bounded sample for reproducibility.
    examples = _with_features(
        sample.coalesce(1).sortWithinPartitions(row_hash), dictionary
    )
    # With 0/1 labels, regression trees split by Gini impurity and predict a probability.
    regressor = RandomForestRegressor(numTrees=trees, maxDepth=12, seed=0)
    return SecretModel(
        dictionary, regressor.fit(stage(examples.select("features", "label")))
    )


def classify_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each candidate's position, ``length``, ``kind``, ``probability`` and ``is_secret``.

    The matched values are omitted so that reports do not leak secrets.
    """
    probability = F.lit(1.0)
    if model.forest is not None:
        feature_inputs = candidates.select(
            *DOCUMENT_KEY, "start", *_FEATURE_INPUT_COLUMNS
        )
        candidates = model.forest.transform(
            _with_features(feature_inputs, model.dictionary)
        )
        probability = F.col("prediction")
    return candidates.select(
        *DOCUMENT_KEY,
        "start",
        F.length("value").cast("bigint").alias("length"),
        "kind",
        probability.alias("probability"),
    ).withColumn("is_secret", F.col("probability") >= threshold)


def with_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str = "path",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``n_candidates``, ``n_secrets`` and the ``secrets`` spans, sorted by position.

    Null or empty texts have no candidates, and a null path is treated as empty. Rows that differ
    only by path all get the highest probability found for each span.
    """
    span = F.struct("start", "length", "kind", "probability")
    document_spans = (
        classify_candidates(stage(find_candidates(documents, path)), model)
        .groupBy(*DOCUMENT_KEY, "start", "length", "kind")
        .agg(F.max("probability").alias("probability"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )

    def build_results(scan_result: Column) -> Column:
        spans = F.coalesce(scan_result["spans"], F.array())
        secrets = F.filter(spans, lambda span: span["probability"] >= threshold)
        return F.struct(
            F.array_size(spans).cast("bigint").alias("n_candidates"),
            F.array_size(secrets).cast("bigint").alias("n_secrets"),
            secrets.alias("secrets"),
        )

    return join_document_results(documents, stage(document_spans), build_results)


def _extract_candidates(texts: pa.Array) -> pa.Array:
    def to_candidate(match: re.Match) -> tuple:
        text, (start, end) = match.string, match.span(match.lastgroup)
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        return (
            start,
            match.lastgroup,
            text[start:end],
            before,
            text[end : end + _CONTEXT_CHARACTERS],
        )

    candidates = [
        [*map(to_candidate, _CANDIDATE_PATTERN.finditer(text))]
        for text in texts.to_pylist()
    ]
    return pa.array(candidates, pa.list_(pa.struct(_CANDIDATE_FIELDS)))


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of ``value`` covered by words of 4+ letters, by greedy longest match."""
    covered = 0
    for run in re.findall("[a-z]{4,}", value.lower()):
        pos = 0
        while pos < len(run):
            match_lengths = (
                n
                for n in _WORD_LENGTHS
                if pos + n <= len(run) and run[pos : pos + n] in dictionary
            )
            length = next(match_lengths, 0)
            covered, pos = covered + length, pos + max(length, 1)
    return covered / max(len(value), 1)


def _with_features(candidates: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    def compute_coverage(values: pa.Array) -> pa.Array:
        return pa.array(
            [dictionary_coverage(value, dictionary) for value in values.to_pylist()]
        )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / F.greatest(
            F.length("value"), F.lit(1)
        )

    def extract_words(column: str) -> Column:
        normalised = F.lower(F.regexp_replace(column, "(?<=[a-z])(?=[A-Z])", " "))
        words = F.regexp_extract_all(normalised, F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{column}:"), word))

    transitions = [
        f"{left}(?={right})" for left, right in product(_CHARACTER_CLASSES, repeat=2)
    ]
    numeric_features = F.array(
        F.length("value").cast("double"),
        apply_in_chunks(compute_coverage, "double", "value"),
        *map(match_ratio, [*transitions, r"(.)(?=\1)", "[0-9a-fA-F]"]),
    )
    context_terms = F.concat(
        F.array("kind"),
        extract_words("path"),
        F.slice(F.reverse(extract_words("before")), 1, _NEIGHBOURING_WORDS),
        F.slice(extract_words("after"), 1, _NEIGHBOURING_WORDS),
    )
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="hashed",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["measures", "hashed"], outputCol="features"),
    ]
    size_metadata = {"ml_attr": {"num_attrs": len(transitions) + 4}}
    numeric_vector = array_to_vector(numeric_features).alias(
        "measures", metadata=size_metadata
    )
    return PipelineModel(stages).transform(
        candidates.select("*", numeric_vector, context_terms.alias("clues"))
    )
