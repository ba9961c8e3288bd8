"""An LSH forest over MinHash signatures, based on Bawa, Condie and Ganesan (2005).

Each tree assigns a set a label of ``MAX_DEPTH`` MinHash values and is represented by sorting these
labels, so that sets with the longest common prefix are adjacent. A set's region is its shallowest
ancestor node, at ``MIN_DEPTH`` or deeper, that contains at most ``REGION_SIZE`` sets. Sparse parts
of a tree are therefore searched with short prefixes and dense parts with long ones, which bounds
the number of neighbours per set and tree.

In a given tree, two sets with similarity s share their root (the first ``MIN_DEPTH`` values) with
probability s ** 5. At s = 0.8, the probability of sharing no root in any tree is about 3e-6.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.tokens import lists, splitmix64, to_struct_array
from shelfmark.operators.skew import find_hot_keys, get_hot_key_threshold

TREES = 32
MIN_DEPTH = 5
MAX_DEPTH = 12
REGION_SIZE = 8

# ``root`` hashes the tree index and label prefix; ``path`` has one byte per remaining value.
LABELS_SCHEMA = "array<struct<root: bigint, path: bigint>>"

# When a hot root is split into partitions, each must still be much larger than a region.
_MIN_PARTITION_ROWS = 25 * REGION_SIZE


def compute_tree_labels(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Compute one label per tree for each set of 64-bit hashes. Empty sets get no labels."""
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    signatures = _compute_minhash_signatures(
        np.concatenate(shingle_sets).astype(np.uint32), sizes[sizes > 0]
    )
    tree_ids = np.arange(TREES)
    root = np.tile(splitmix64(tree_ids.astype(np.uint64)), (len(signatures), 1))
    path = np.zeros_like(root)
    for level in range(MAX_DEPTH):
        # Levels below the root reuse the MinHash values of subsequent trees.
        values = signatures[:, (tree_ids * MIN_DEPTH + level) % signatures.shape[1]]
        if level < MIN_DEPTH:
            root = splitmix64(root ^ values)
        else:
            path = path << np.uint64(8) | values & np.uint64(0xFF)
    entries = to_struct_array(
        root=root.ravel().view(np.int64), path=path.ravel().view(np.int64)
    )
    return lists(entries, TREES * (sizes > 0))


def _compute_minhash_signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one MinHash signature per set. Multiplying by an odd number permutes the hashes."""
    multipliers = (
        splitmix64(np.arange(TREES * MIN_DEPTH, dtype=np.uint64)).astype(np.uint32) | 1
    )
    offsets = np.cumsum(sizes) - sizes
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, offsets) for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint64)


def assign_regions(shingle_sets: DataFrame, count: int) -> DataFrame:
    """Assign ``count`` sets (``doc_id``, ``n_shingles``, ``labels``) to regions in each tree.

    Returns one row per set and ``root`` shared with another set, with the region's ``depth`` and
    the ``neighbours`` that follow the set in that region, each with its ``common`` prefix length.
    """
    entries = shingle_sets.select("doc_id", "n_shingles", F.inline("labels"))
    partition_rows = max(
        get_hot_key_threshold(shingle_sets.sparkSession), _MIN_PARTITION_ROWS
    )
    entries = find_hot_keys(entries, "root", count, partition_rows).dealt(
        entries, "root", "part"
    )
    window = Window.partitionBy("root", "part").orderBy(
        "path", F.xxhash64("doc_id", "root")
    )

    has_neighbour = F.coalesce(
        F.lag("path").over(window), F.lead("path").over(window)
    ).isNotNull()
    following = F.collect_list(F.struct("doc_id", "n_shingles", "path"))
    candidates = F.transform(
        "ahead",
        lambda other: other.withField(
            "common", _common_prefix_length(other)
        ).dropFields("path"),
    )
    # A node overflows if it contains both a set and the one REGION_SIZE rows after it.
    overflow_depth = F.max(F.get("ahead", REGION_SIZE - 1)["common"])
    depth = F.coalesce(
        overflow_depth.over(window.rowsBetween(-REGION_SIZE, 0)) + 1, F.lit(MIN_DEPTH)
    )
    neighbours = F.filter("ahead", lambda other: other["common"] >= F.col("depth"))
    return (
        entries.withColumn("has_company", has_neighbour)
        .filter("has_company")
        .withColumn("ahead", following.over(window.rowsBetween(1, REGION_SIZE)))
        .withColumn("ahead", candidates)
        .withColumn("depth", F.least(depth, F.lit(MAX_DEPTH)))
        .select("doc_id", "n_shingles", "root", "depth", neighbours.alias("neighbours"))
    )


def _common_prefix_length(other: Column) -> Column:
    """Return the common prefix length of the row's label and another label with the same root."""
    diff_bits = F.col("path").bitwiseXOR(other["path"])
    suffix_length = F.when(diff_bits == 0, 0).otherwise(
        F.ceil(F.length(F.bin(diff_bits)) / 8)
    )
    return (MAX_DEPTH - suffix_length).cast("int")
