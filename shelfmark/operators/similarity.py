"""Exact Jaccard set similarity joins, based on PPJoin (Xiao, Wang, Lin and Yu, 2008).

With each set's tokens sorted by ascending frequency, two sufficiently similar sets must share a
prefix token. Sets are joined on prefix tokens only, so a token found in a third of all sets yields
almost no candidates. Size, position and bitmask filters prune most candidates immediately, and the
rest are verified in full. No pair is missed and nothing is capped.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.masks import min_symmetric_difference, bitmask_agg
from shelfmark.operators.skew import find_hot_keys, salted_join, tiled_join
from shelfmark.operators.staging import stage, stage_with_metrics

# A set with more tokens than this is never collected into a single row.
MAX_COLLECTED_TOKENS = 50_000


def find_similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_shared: int = 1,
    max_collected_tokens: int = MAX_COLLECTED_TOKENS,
) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` meeting the ``shared`` and ``similarity`` thresholds.

    ``members`` has one row per ``set`` and ``token``, and is read several times.
    """
    sizes = members.groupBy("set").agg(F.count("*").alias("size"))
    large_candidates = sizes.filter(
        F.col("size") > int(max_collected_tokens * threshold)
    )
    large_candidates, metrics = stage_with_metrics(large_candidates, size=F.max("size"))
    if (metrics["size"] or 0) <= max_collected_tokens:
        pairs = _compute_small_set_overlaps(members, threshold, min_shared)
    else:
        hot_sets = find_hot_keys(members, "set")
        large_sets = large_candidates.filter(F.col("size") > max_collected_tokens)
        small_set_members = hot_sets.join(members, large_sets, "set", "left_anti")
        pairs = _compute_small_set_overlaps(
            small_set_members, threshold, min_shared
        ).unionByName(
            _compute_large_set_overlaps(
                hot_sets.join(members, large_candidates, "set"), max_collected_tokens
            )
        )
    return pairs.filter(
        _meets_thresholds(F.col("shared"), threshold, min_shared)
    ).select(
        F.least("set_a", "set_b").alias("set_a"),
        F.greatest("set_a", "set_b").alias("set_b"),
        "shared",
        _jaccard_similarity().alias("similarity"),
    )


def find_best_matches(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Find each query's most similar target among those that share a blocking key with it.

    ``records`` has a unique ``id``, ``is_query``, and arrays of distinct ``tokens`` and ``blocks``;
    it is read several times. Returns ``id``, ``match`` (the smallest id on a tie) and
    ``similarity`` for the queries that have a match.
    """
    sets = _aggregate_token_sets(
        records.select(F.col("id").alias("set"), F.explode("tokens").alias("token"))
    )
    labels = records.select(F.col("id").alias("set"), "is_query", "blocks")
    sets = stage(sets.join(labels, "set"))
    sets_by_block = sets.withColumn("block", F.explode("blocks"))

    # Deduplicate identical sets within each block, keeping the smallest id.
    identical_sets = sets_by_block.groupBy(
        "is_query", "block", "tokens", "size", "mask"
    )
    prefixes = stage(
        _explode_prefixes(identical_sets.agg(F.min("set").alias("set")), threshold, 1)
    )
    queries = _alias_join_side(prefixes.filter("is_query"), "a", "block")
    targets = _alias_join_side(prefixes.filter("NOT is_query"), "b", "block")
    candidates = (
        tiled_join(queries, targets, ["block", "token"])
        .filter(_passes_candidate_filter(threshold, 1))
        .select("block", "set_a", "set_b")
        .distinct()
    )
    sort_key = F.struct(
        (-_jaccard_similarity()).alias("negated"), F.col("set_b").alias("match")
    )
    best_in_block = (
        _compute_candidate_overlaps(candidates, sets)
        .filter(_meets_thresholds(F.col("shared"), threshold, 1))
        .groupBy("block", F.col("tokens_a").alias("tokens"))
        .agg(F.min(sort_key).alias("best"))
    )
    all_queries = sets_by_block.filter("is_query").select(
        "block", "tokens", F.col("set").alias("id")
    )
    return (
        salted_join(all_queries, best_in_block, ["block", "tokens"])
        .groupBy("id")
        .agg(F.min("best").alias("best"))
        .select("id", "best.match", (-F.col("best.negated")).alias("similarity"))
    )


def _compute_small_set_overlaps(
    members: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    sets = stage(_aggregate_token_sets(members).filter(F.col("size") >= min_shared))
    larger = _alias_join_side(_explode_prefixes(sets, threshold, min_shared), "a")
    # The smaller set of a pair must share a higher fraction of its tokens, shortening its prefix.
    smaller = _alias_join_side(
        _explode_prefixes(sets, 2 * threshold / (1 + threshold), min_shared), "b"
    )
    candidates = (
        tiled_join(larger, smaller, "token")
        .filter("size_b < size_a OR (size_b = size_a AND set_b < set_a)")
        .filter(_passes_candidate_filter(threshold, min_shared))
        .select("set_a", "set_b")
        .distinct()
    )
    return _compute_candidate_overlaps(candidates, sets).drop("tokens_a", "tokens_b")


def _compute_large_set_overlaps(
    members: DataFrame, max_collected_tokens: int
) -> DataFrame:
    """Count overlaps of the rare oversized sets with sets of comparable size via a token join."""
    members = stage(members.select("token", "set", "size"))
    large_set_members = members.filter(F.col("size") > max_collected_tokens).toDF(
        "token", "set_a", "size_a"
    )
    return (
        tiled_join(large_set_members, members.toDF("token", "set_b", "size_b"), "token")
        .filter("size_b < size_a OR (size_b = size_a AND set_b < set_a)")
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
    )


def _aggregate_token_sets(members: DataFrame) -> DataFrame:
    """Return each set's ``size``, ``mask`` and integer-encoded ``tokens``, rarest token first."""
    token_counts = (
        members.groupBy("token")
        .count()
        .withColumn("number", F.monotonically_increasing_id())
    )
    tokens, metrics = stage_with_metrics(token_counts, count=F.max("count"))
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "number")))["number"]
    return (
        salted_join(members, tokens, "token", at_most=metrics["count"] or 0)
        # Set sizes are bounded here, and partial aggregation before the shuffle would save nothing.
        .repartition("set")
        .groupBy("set")
        .agg(F.count("*"), bitmask_agg("number"), sorted_tokens)
        .toDF("set", "size", "mask", "tokens")
    )


def _explode_prefixes(
    sets: DataFrame, overlap_ratio: Fraction, min_shared: int
) -> DataFrame:
    """Return one row per prefix token, given that ``overlap_ratio`` of the set must be shared."""
    min_overlap_sql = f"(size * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) DIV {overlap_ratio.denominator}"
    prefix_length = (
        F.col("size") - F.greatest(F.expr(min_overlap_sql), F.lit(min_shared)) + 1
    )
    prefix = F.posexplode(F.slice("tokens", 1, prefix_length)).alias(
        "position", "token"
    )
    return sets.select("*", prefix).drop("tokens")


def _alias_join_side(prefixes: DataFrame, side: str, *keys: str) -> DataFrame:
    columns = [
        F.col(name).alias(f"{name}_{side}")
        for name in ("set", "size", "mask", "position")
    ]
    return prefixes.select(*keys, "token", *columns)


def _compute_candidate_overlaps(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    sets = sets.select("set", "size", "tokens")
    return (
        candidates.join(sets.toDF("set_a", "size_a", "tokens_a"), "set_a")
        .join(sets.toDF("set_b", "size_b", "tokens_b"), "set_b")
        .withColumn(
            "shared", F.size(F.array_intersect("tokens_a", "tokens_b")).cast("bigint")
        )
    )


def _passes_candidate_filter(threshold: Fraction, min_shared: int) -> Column:
    """Reject a pair only if it cannot match with the join token as its first shared token."""
    position_bound = F.expr("least(size_a - position_a, size_b - position_b)")
    mask_bound = (
        F.col("size_a") + F.col("size_b") - min_symmetric_difference("mask_a", "mask_b")
    ) / 2
    return _meets_thresholds(
        F.least(position_bound, F.floor(mask_bound)), threshold, min_shared
    )


def _meets_thresholds(overlap: Column, threshold: Fraction, min_shared: int) -> Column:
    """Check both thresholds with integer arithmetic so rounding cannot drop a borderline pair."""
    union_size = F.col("size_a") + F.col("size_b") - overlap
    return (overlap >= min_shared) & (
        overlap * threshold.denominator >= union_size * threshold.numerator
    )


def _jaccard_similarity() -> Column:
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
