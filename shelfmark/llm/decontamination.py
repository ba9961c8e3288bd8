"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Items and documents are split into template windows, which are joined by hash. Matches with the same
offset form an alignment. An alignment is valid only if it has enough plain words in total and its
slots are substituted consistently: each of the item's values has one replacement, and distinct
names stay distinct. A Bloom filter of bounded size removes nearly all corpus windows before the
join, and the benchmark itself can be any size.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import (
    DOCUMENT_KEY,
    document_key_columns,
    let,
    temp_column_name,
    join_document_results,
)
from shelfmark.llm.templates import (
    MIN_WORDS,
    WINDOWS_SCHEMA,
    Lexicon,
    extract_template_windows,
)
from shelfmark.llm.tokens import apply_in_chunks
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count, stage_with_metrics

WINDOW_TOKENS = 8
# Shorter items, such as "True or false?", match by chance and do not indicate contamination.
MIN_ITEM_TOKENS = 5
# Maximum fraction of an alignment's replacements that may conflict with the others.
MAX_CONFLICT_RATE = 0.1

# Cap the Bloom filter at 16 MB. Saturating it only lets more windows through to the join.
_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_WINDOW = 256
_PROBE_SHIFTS = (0, 18, 37)

_ITEM_COLUMNS = ["item_id", "item_hash", "item_tokens"]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Return one row per document and leaked ``benchmark`` item (``item_id``, ``text``).

    A leak must match at least ``min_tokens`` of the item's tokens, or ``min_coverage`` of a shorter
    item. The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_tokens``,
    ``coverage`` (the fraction of the item matched) and ``reparameterised`` (whether any value was
    changed). Matching ignores case and punctuation.

    Null or empty texts and items with fewer than ``MIN_ITEM_TOKENS`` tokens never match. Duplicate
    documents and items are reported once.
    """
    lexicon = lexicon or Lexicon.of()
    item_windows, metrics = stage_with_metrics(
        _build_item_windows(benchmark, lexicon),
        count=F.count("*"),
        widths=F.collect_set("width"),
    )
    widths = metrics["widths"] or [WINDOW_TOKENS]
    bloom_filter = _build_bloom_filter(item_windows, metrics["count"])
    windows = apply_in_chunks(
        lambda texts: extract_template_windows(texts, lexicon, widths, bloom_filter),
        WINDOWS_SCHEMA,
    )
    candidates, count = stage_with_count(_find_candidate_excerpts(documents, windows))
    excerpt_windows = candidates.dropDuplicates(["excerpt"]).select(
        "excerpt", F.inline("windows")
    )
    matches = salted_join(
        stage(excerpt_windows),
        item_windows,
        ["hash", "width", "verbatim"],
        at_most=count,
    )

    matched_tokens = F.col("matched_tokens")
    item_tokens = F.col("item_tokens")
    leaks = stage(
        _find_consistent_alignments(matches)
        .groupBy("excerpt", *_ITEM_COLUMNS)
        .agg(
            F.array_size(_array_union_agg(F.col("covered")))
            .cast("bigint")
            .alias("matched_tokens"),
            F.bool_or("changed").alias("reparameterised"),
        )
        .filter(
            (matched_tokens >= min_tokens)
            | (matched_tokens >= min_coverage * item_tokens)
        )
        .withColumn("coverage", matched_tokens / item_tokens)
    )
    document_excerpts = candidates.select(*DOCUMENT_KEY, "excerpt").distinct()
    return salted_join(document_excerpts, leaks, "excerpt", at_most=count).select(
        *DOCUMENT_KEY, "item_id", "matched_tokens", "coverage", "reparameterised"
    )


def with_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a per-document summary of the output of ``find_leaks``.

    The added columns are ``contaminated``, the number of ``leaked_items``, the maximum item
    ``coverage`` (0 for a clean document) and whether any leak is ``reparameterised``.
    """
    summaries = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("items"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )

    def build_fields(summary: Column) -> Column:
        return F.struct(
            summary.isNotNull().alias("contaminated"),
            F.coalesce(summary["items"], F.lit(0)).alias("leaked_items"),
            F.coalesce(summary["coverage"], F.lit(0.0)).alias("coverage"),
            F.coalesce(summary["reparameterised"], F.lit(False)).alias(
                "reparameterised"
            ),
        )

    return join_document_results(documents, stage(summaries), build_fields)


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving the other rows unchanged."""
    is_clean_col = temp_column_name()
    leaked_keys = stage(leaks.select(*DOCUMENT_KEY).distinct())
    flagged = join_document_results(
        documents, leaked_keys, lambda leak: F.struct(leak.isNull().alias(is_clean_col))
    )
    return flagged.filter(F.col(is_clean_col)).drop(is_clean_col)


def _build_item_windows(benchmark: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Extract all benchmark item windows. An item under ``WINDOW_TOKENS`` forms a single window."""
    widths = range(MIN_ITEM_TOKENS, WINDOW_TOKENS + 1)
    windows = apply_in_chunks(
        lambda texts: extract_template_windows(texts, lexicon, widths), WINDOWS_SCHEMA
    )
    renames = {name: f"item_{name}" for name in ("start", "names", "quantities")}
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", F.xxhash64("text").alias("item_hash"), F.inline(windows))
        .filter(F.col("width") == F.least("text_tokens", F.lit(WINDOW_TOKENS)))
        .withColumnsRenamed({**renames, "text_tokens": "item_tokens"})
    )


def _find_candidate_excerpts(documents: DataFrame, windows: Column) -> DataFrame:
    """Return documents that have candidate ``windows``, with a hash of these as ``excerpt``.

    Offsets are relative to the first window, so a passage shared by many documents is aligned once.
    """

    def rebase_offsets(min_start: Column) -> Column:
        unused_fields = ("text_tokens", "plain")
        return F.transform(
            "windows",
            lambda w: w.withField("start", w["start"] - min_start).dropFields(
                *unused_fields
            ),
        )

    return (
        # The generator (explode) stops Spark from recomputing the windows for the filter.
        documents.select(
            *document_key_columns(), F.explode(F.array(windows)).alias("windows")
        )
        .filter(F.array_size("windows") > 0)
        .withColumn("windows", let(F.array_min("windows.start"), rebase_offsets))
        .withColumn("excerpt", F.xxhash64("windows"))
    )


def _build_bloom_filter(
    windows: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter lookup that returns the indices of hashes possibly in ``windows``."""
    num_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_WINDOW << count.bit_length())
    probes = [
        F.shiftright("hash", shift).bitwiseAND(num_bits - 1) for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        windows.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def find_candidate_indices(hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = (hashes[indices] >> shift) & (num_bits - 1)
            indices = indices[(bitset[bit >> 6] >> (bit & 63)) & 1 == 1]
        return indices

    return find_candidate_indices


def _find_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Return valid alignments with the item tokens ``covered`` and whether a value ``changed``.

    Each alignment is evaluated both in full and using only the windows that have enough plain words
    on their own, so that a list of unrelated values does not mask adjacent copied text.
    """

    def collect_replacements(slot_col: str) -> Column:
        pairs = F.arrays_zip(
            F.col(f"item_{slot_col}").alias("old"), F.col(slot_col).alias("new")
        )
        return _array_union_agg(pairs).alias(slot_col)

    def count_duplicates(array_col: str) -> Column:
        return F.array_size(array_col) - F.array_size(F.array_distinct(array_col))

    item_start = F.col("item_start")
    replacements = F.concat("names", "quantities")
    num_conflicts = (
        count_duplicates("names.old")
        + count_duplicates("names.new")
        + count_duplicates("quantities.old")
    )
    token_positions = F.sequence(item_start, item_start + F.col("width") - 1)
    word_positions = F.filter(
        token_positions, lambda _, offset: F.getbit("plain", offset) == 1
    )
    is_standalone = ~F.col("verbatim") & (F.bit_count("plain") >= MIN_WORDS)
    scope_flags = F.when(is_standalone, F.lit([True, False])).otherwise(F.lit([True]))
    return (
        matches.withColumn("whole", F.explode(scope_flags))
        .groupBy(
            "excerpt", *_ITEM_COLUMNS, "verbatim", "whole", F.col("start") - item_start
        )
        .agg(
            _array_union_agg(token_positions).alias("covered"),
            _array_union_agg(word_positions).alias("words"),
            collect_replacements("names"),
            collect_replacements("quantities"),
        )
        .filter(F.array_size("words") >= MIN_WORDS)
        .filter(num_conflicts <= MAX_CONFLICT_RATE * F.array_size(replacements))
        .withColumn(
            "changed", F.exists(replacements, lambda slot: slot["old"] != slot["new"])
        )
    )


def _array_union_agg(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
