"""Near-duplicate document detection using an LSH forest and exact Jaccard verification.

1. Compute each document's forest labels in one pass and deduplicate identical shingle sets.
2. Generate candidate pairs from each set's neighbours in the forest's sort orders.
3. Recompute shingles for the candidates only and verify each pair by exact similarity.
4. Search dense buckets of variants for missing edges, then compute connected components.

Shingles are compared as 64-bit hashes.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import forest
from shelfmark.llm.columns import (
    DOCUMENT_KEY,
    document_key_columns,
    temp_column_name,
    join_document_results,
)
from shelfmark.llm.crowds import find_dense_buckets, find_missing_edges
from shelfmark.llm.tokens import (
    apply_in_chunks,
    classify_whitespace_char,
    to_struct_array,
    tokenize,
    hash_windows,
)
from shelfmark.operators.components import connected_components
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.skew import HotKeys, salted_join
from shelfmark.operators.staging import stage, stage_with_count

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# A few candidates per set connect most of a dense bucket; the exact search finds the other edges.
_CANDIDATES_IN_DENSE_BUCKET = 2


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Shingles are n-grams of ``shingle_words`` words, with ASCII letters lowercased; a shorter text
    forms a single shingle. Two documents share an edge if their Jaccard similarity is at least
    ``threshold_pct`` percent. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. The forest is tuned for thresholds of 80 percent and above;
    at 70 it misses one edge in 360.

    Null or blank texts never match. Neither do rows with a null id, which have no component and
    are kept. Ids must be integers. Rows that share an id are each evaluated on their own text.
    """
    if shingle_words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "Shingles need a word or more, and the similarity is 1 to 100 percent"
        )
    sketches, n_rows = stage_with_count(
        documents.select(
            *document_key_columns(), _sketch(shingle_words).alias("sketch")
        ).select(*DOCUMENT_KEY, "sketch.*")
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_sketches, n_unique = stage_with_count(
        sketches.filter(is_eligible)
        .withColumns(
            {
                "set_id": F.xxhash64(*DOCUMENT_KEY),
                "doc_id": F.col("doc_id").cast("bigint"),
            }
        )
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "set_id", "n_shingles", "labels")).alias("first"))
        .select("digest", "first.*")
    )

    regions = stage(forest.assign_regions(unique_sketches, n_unique))
    dense_buckets = find_dense_buckets(regions)
    candidates = stage(_generate_candidate_pairs(regions, dense_buckets, threshold_pct))
    shingle_sets = stage(
        _build_candidate_shingle_sets(
            documents, unique_sketches, candidates, dense_buckets, shingle_words
        )
    )
    components = _find_components(
        stage(_verify_candidate_pairs(candidates, shingle_sets, threshold_pct)),
        dense_buckets,
        shingle_sets,
        threshold_pct,
    )

    digest_components = unique_sketches.join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.when(is_eligible, F.col("component")).otherwise(F.col("doc_id"))
    return salted_join(
        sketches.drop("labels"), digest_components, "digest", "left", n_rows
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the documents marked ``kept`` by ``near_duplicate_groups``, deduplicated."""
    groups = near_duplicate_groups(documents, shingle_words, threshold_pct)
    is_kept_and_unique = F.col("kept") & (F.col("count") == 1)
    duplicates, n_kept_duplicates = stage_with_count(
        groups.groupBy(*DOCUMENT_KEY, "kept").count().filter(~is_kept_and_unique),
        F.col("kept"),
    )
    kept_col = temp_column_name()
    flagged = join_document_results(
        documents, duplicates, lambda match: F.struct(match["kept"].alias(kept_col))
    )
    result = flagged.filter(F.col(kept_col).isNull())
    if n_kept_duplicates:
        result = result.union(
            flagged.filter(F.col(kept_col)).dropDuplicates(["doc_id", "text"])
        )
    return result.drop(kept_col)


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = tokenize(texts, classify_whitespace_char)
    # Zero-pad between texts so that a short text still produces one full-width shingle.
    padded_indices = np.arange(len(words.hash)) + (shingle_words - 1) * words.text
    padded = np.zeros(len(words.hash) + (shingle_words - 1) * len(texts), np.uint64)
    padded[padded_indices] = words.hash
    is_start = (words.place == 0) | (
        words.place + shingle_words <= words.counts[words.text]
    )
    shingles = hash_windows(padded, shingle_words)[padded_indices[is_start]].view(
        np.int64
    )
    end_offsets = np.cumsum(np.bincount(words.text[is_start], minlength=len(texts)))
    sorted_hashes = map(np.sort, np.split(shingles, end_offsets[:-1]))
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def _sketch(shingle_words: int) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = _compute_shingle_sets(texts, shingle_words)
        return to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets]
            ),
            labels=forest.compute_tree_labels(shingle_sets),
        )

    return apply_in_chunks(
        compute_sketches,
        f"n_shingles bigint, digest binary, labels {forest.LABELS_SCHEMA}",
    )


def _generate_candidate_pairs(
    regions: DataFrame, dense_buckets: DataFrame | None, threshold_pct: int
) -> DataFrame:
    """Return forest neighbour pairs (``doc_id``, ``other``) that pass the Jaccard size filter."""

    def passes_size_filter(neighbour: Column) -> Column:
        sizes = F.col("n_shingles"), neighbour["n_shingles"]
        return 100 * F.least(*sizes) >= threshold_pct * F.greatest(*sizes)

    regions = regions.withColumn(
        "neighbours", F.filter("neighbours", passes_size_filter)
    )
    regions = regions.filter(F.array_size("neighbours") > 0)
    exploded_neighbours = F.explode("neighbours.doc_id").alias("other")
    if dense_buckets is None:
        return _deduplicate_pairs(regions.select("doc_id", exploded_neighbours))

    # Under its dense bucket's roots, pair a set only with its successors, keeping the closest ones.
    regions = regions.join(dense_buckets, "doc_id", "left")
    in_dense_bucket = F.col("crowd").isNotNull() & (F.col("depth") > forest.MIN_DEPTH)
    adjacent_pairs = regions.filter(in_dense_bucket).selectExpr(
        "doc_id", "neighbours[0].doc_id AS other", "neighbours[0].common AS common"
    )
    longest_prefix_first = [F.desc("common"), F.xxhash64("doc_id", "other")]
    nearest_pairs = top_per_group(
        adjacent_pairs, ["doc_id"], longest_prefix_first, _CANDIDATES_IN_DENSE_BUCKET
    )
    sparse_pairs = (
        regions.filter(~in_dense_bucket)
        .select("doc_id", "crowd", exploded_neighbours)
        .distinct()
        .join(dense_buckets.toDF("other", "crowd"), ["other", "crowd"], "left_anti")
    )
    return _deduplicate_pairs(
        nearest_pairs.unionByName(sparse_pairs, allowMissingColumns=True)
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = "doc_id", "other"
    return (
        pairs.select(F.least(*id_cols), F.greatest(*id_cols)).toDF(*id_cols).distinct()
    )


def _build_candidate_shingle_sets(
    documents: DataFrame,
    unique_sketches: DataFrame,
    candidates: DataFrame,
    dense_buckets: DataFrame | None,
    shingle_words: int,
) -> DataFrame:
    """Return ``set_id``, ``doc_id`` and ``shingles`` for candidates and dense bucket members."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_shingle_sets(texts, shingle_words), pa.list_(pa.int64())
        )

    doc_ids = candidates.select(F.explode(F.array("doc_id", "other")).alias("doc_id"))
    if dense_buckets is not None:
        doc_ids = doc_ids.union(dense_buckets.select("doc_id"))
    set_ids, n_sets = stage_with_count(
        unique_sketches.join(doc_ids, "doc_id", "left_semi").select("set_id")
    )
    texts = documents.select(
        "doc_id", "text", F.xxhash64(*document_key_columns()).alias("set_id")
    )
    return (
        HotKeys()
        .among(texts, set_ids, n_sets)
        .withColumn("shingles", apply_in_chunks(compute_shingles, "array<bigint>"))
        .select("set_id", F.col("doc_id").cast("bigint"), "shingles")
        .withColumn("n_shingles", F.array_size("shingles").cast("bigint"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    # Force a sort-merge join: similar sets compress too well for size-based broadcast decisions.
    shingle_sets = shingle_sets.drop("set_id").hint("merge")
    n_shared = F.array_size(F.array_intersect("shingles", "their_shingles")).cast(
        "bigint"
    )
    return (
        candidates.join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("other", "their_shingles", "their_size"), "other")
        .filter(
            (100 + threshold_pct) * n_shared
            >= threshold_pct * (F.col("n_shingles") + F.col("their_size"))
        )
        .select("doc_id", "other")
    )


def _find_components(
    verified_edges: DataFrame,
    dense_buckets: DataFrame | None,
    shingle_sets: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for every shingle set with at least one edge."""

    def compute_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges).select(
            F.col("node").alias("doc_id"), "component"
        )

    if dense_buckets is None:
        return compute_components(verified_edges)
    components = stage(compute_components(verified_edges))
    members = (
        dense_buckets.join(shingle_sets.drop("shingles").distinct(), "doc_id")
        .join(components, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    shingles = shingle_sets.select("set_id", "shingles").hint("merge")
    missing_edges, n_missing = stage_with_count(
        find_missing_edges(members, shingles, threshold_pct)
    )
    return (
        compute_components(components.union(missing_edges)) if n_missing else components
    )
