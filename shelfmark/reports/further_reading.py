"""Nearest-neighbour search over subject tags, including works without references or citations.

Each tag serves as a blocking key. Its works are sorted by their tags, highest weight first, and
split into blocks of bounded size, within which pairwise cosine similarity is computed. The search
is exact for a tag that fits in one block. For more frequent tags, a work is only compared with
those whose top-weighted tags are most similar to its own.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.numbering import with_group_row_numbers
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.versions import select_latest
from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.tables import read_table

BLOCK_WORKS = 1_000

_TAGS_PER_PRODUCT = 2_048


def find_nearest_works(
    works: DataFrame, count: int = 10, block_works: int = BLOCK_WORKS
) -> DataFrame:
    """Return ``count`` neighbours that share a tag with each work, ranked by ``place``.

    Uses the latest version of each work. Tags are the topics and concepts with a finite, positive
    score, and ``similarity`` is the exact cosine similarity of two works' score vectors. Fewer
    neighbours are returned only if fewer exist.
    """
    if block_works < 2 * (count + 1):
        raise ValueError(
            "A block must hold at least twice the neighbours that are asked for"
        )
    postings = (
        select_latest(works, tags=_weighted_tags())
        .select(
            "id", F.col("tags.tag").alias("tags"), F.col("tags.weight").alias("weights")
        )
        .withColumn("tag", F.explode("tags"))
    )
    num_blocks = F.ceil(F.col("group_size") / block_works)
    candidates = (
        with_group_row_numbers(postings, "tag", "tags", "weights", "id")
        .withColumn(
            "block", F.floor((F.col("place") - 1) * num_blocks / F.col("group_size"))
        )
        .repartition(get_shuffle_partitions(works.sparkSession), "tag", "block")
        .groupBy("tag", "block")
        .applyInArrow(
            lambda block: _find_nearest_in_block(block, count),
            "work_id string, neighbour_id string, similarity double",
        )
        .repartition("work_id")
        .groupBy("work_id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    nearest = top_per_group(
        candidates, ["work_id"], [F.desc("similarity"), "neighbour_id"], count
    )
    return nearest.select("work_id", "place", "neighbour_id", "similarity")


def run_nearest_works(spark: SparkSession, root: str) -> DataFrame:
    """Find each work's ten nearest neighbours by topics and concepts."""
    return find_nearest_works(read_table(spark, root, "works"))


def _weighted_tags() -> Column:
    """Return distinct tags as 64-bit hashes with their maximum ``weight``, highest first."""

    def extract_tags(column: str) -> Column:
        def build_tag(tag_id: Column, score: Column) -> Column:
            is_valid = tag_id.isNotNull() & (score > 0) & (score < float("inf"))
            tag = F.struct(
                score.alias("weight"), F.xxhash64(F.lit(column), tag_id).alias("tag")
            )
            return F.when(is_valid, tag)

        return F.coalesce(
            F.array_compact(F.zip_with(f"{column}.id", f"{column}.score", build_tag)),
            F.array(),
        )

    def deduplicate_tags(tags: Column) -> Column:
        return F.filter(
            tags, lambda tag, i: F.array_position(tags["tag"], tag["tag"]) == i + 1
        )

    all_tags = F.sort_array(
        F.concat(extract_tags("topics"), extract_tags("concepts")), asc=False
    )
    return F.transform(F.array(all_tags), deduplicate_tags)[0]


def _find_nearest_in_block(block: pa.Table, count: int) -> pa.Table:
    tags = block["tags"].combine_chunks()
    num_works = len(block)
    row_idx = tags.value_parent_indices().to_numpy()
    weights = block["weights"].combine_chunks().flatten().to_numpy()
    weights = weights / weights[np.searchsorted(row_idx, row_idx)]
    weights = weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]

    _, tag_idx = np.unique(tags.flatten().to_numpy(), return_inverse=True)
    chunk_idx, col_idx = np.divmod(tag_idx, _TAGS_PER_PRODUCT)
    cosines = np.zeros((num_works, num_works))
    for chunk_mask in (chunk_idx == i for i in range(chunk_idx.max() + 1)):
        vectors = np.zeros((num_works, col_idx[chunk_mask].max() + 1))
        vectors[row_idx[chunk_mask], col_idx[chunk_mask]] = weights[chunk_mask]
        cosines += vectors @ vectors.T
    np.fill_diagonal(cosines, -1)

    count = min(count, num_works - 1)
    work_idx = np.repeat(np.arange(num_works), count)
    nearest_idx = np.argpartition(-cosines, count)[:, :count].ravel()
    ids = block["id"]
    scores = np.minimum(cosines[work_idx, nearest_idx], 1)
    return pa.table(
        {
            "work_id": ids.take(work_idx),
            "neighbour_id": ids.take(nearest_idx),
            "similarity": scores,
        }
    )
