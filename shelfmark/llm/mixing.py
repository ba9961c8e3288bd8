"""Mix sources to target weights by upsampling or downsampling their documents.

A source's sampling rate is its target size divided by its total size. Each document gets
floor(rate) copies, plus one more if its hash falls below the fractional part of the rate. Sampling
needs no ranking or shuffle of the documents, so it is unaffected by skewed sources and is
deterministic across runs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import (
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    word_count,
)
from shelfmark.operators.literals import literal_table
from shelfmark.operators.numbering import with_row_numbers
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_metrics

# Broadcast the sampling rates up to this size. Above it, use a salted join to handle skew.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_SOURCE = 100

# Takes one row per ``source``, with its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = literal_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": default_weight})

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sorted_sources = stage(stage(sources).orderBy(F.asc_nulls_last("source")))
        weight_idx = (F.col("number") - 1) % len(weights)
        weight = F.lit([float(weight) for weight in weights])[weight_idx.cast("int")]
        return (
            with_row_numbers(sorted_sources, "number")
            .withColumn("weight", weight)
            .drop("number")
        )

    return add_weights


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration: allocate ``volume`` times the corpus size to the sources by weight.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed by
    weight to the other sources, up to their own caps.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def source_targets(documents: DataFrame, recipe: Recipe, size: Column) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` and ``rate`` for each ``source``."""
    source_sizes = documents.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.sum(size).alias("source_size"))
    sources, metrics = stage_with_metrics(
        recipe.weighting(source_sizes),
        size=F.sum("source_size"),
        lightest=F.min("weight"),
    )
    if min(metrics["lightest"] or 0, recipe.volume, recipe.max_epochs) < 0:
        raise ValueError("Weights, volume and epochs cannot be negative")
    cap = float(recipe.max_epochs) * F.col("source_size")
    weight = F.col("weight")
    budget = recipe.volume * (metrics["size"] or 0)

    # Water-filling: raise the allocation per unit of weight until no new source reaches its cap.
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= size_per_weight * weight
        [(n_capped, capped_size, uncapped_weight)] = sources.select(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).collect()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (budget - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return sources.withColumn(
        "target", F.least(cap, size_per_weight * weight)
    ).withColumn("rate", rate)


def with_copies(
    documents: DataFrame, recipe: Recipe, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``copies``, ``source_size`` and ``target`` columns to the documents.

    ``size`` defaults to the word count of ``text``; a null size counts as 0. Documents with a null
    source are grouped as one source. Sources with zero size or weight get no copies. Sampling
    hashes the seed with ``doc_id``, or with source and size if the ID is null, so duplicate rows
    get the same number of copies.
    """
    size = word_count(text_or_empty()) if size is None else size
    size = F.coalesce(size.cast("bigint"), F.lit(0))
    targets, metrics = stage_with_metrics(
        source_targets(documents, recipe, size),
        bytes=F.sum(F.octet_length(text_or_empty("source")) + _BYTES_PER_SOURCE),
    )
    join_key = temp_column_name()
    plan_column = temp_column_name()
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    targets = targets.select(
        source_key.alias(join_key), F.struct("*").alias(plan_column)
    )
    keyed_documents = documents.withColumn(join_key, source_key)
    if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        joined = keyed_documents.join(F.broadcast(targets), join_key, "left")
    else:
        joined = salted_join(keyed_documents, targets, join_key, "left")

    plan = F.col(plan_column)
    seed = F.lit(recipe.seed)
    sample_hash = F.when(
        F.col("doc_id").isNull(), F.xxhash64(seed, "source", size)
    ).otherwise(F.xxhash64(seed, "doc_id"))
    base_copies = F.floor(plan["rate"])
    has_extra_copy = (
        F.shiftrightunsigned(sample_hash, 11) / 2.0**53 < plan["rate"] - base_copies
    )
    results = F.struct(
        size.alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (base_copies + has_extra_copy.cast("int")).alias("copies"),
    )
    return with_struct_fields(joined, results).drop(join_key, plan_column)


def mix_sources(
    documents: DataFrame, recipe: Recipe, size: Column | None = None
) -> DataFrame:
    """Replicate each row by its ``with_copies`` count, adding a 1-based ``copy`` index."""
    size = word_count(text_or_empty()) if size is None else size
    packed = documents.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("row")
    )
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    exploded = with_copies(packed, recipe, F.col("size")).withColumn(
        "copy", F.explode(copy_numbers)
    )
    return exploded.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")
