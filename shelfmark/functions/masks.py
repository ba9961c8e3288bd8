"""64-bit set bitmasks, used to prune most non-matching candidates before a shuffle.

As in a Bloom filter, each element sets one bit in its set's mask. An unset bit guarantees that the
element is absent. A set bit may be a false positive, so remaining candidates need an exact check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_bitmask(element: str) -> Column:
    """Return the bitmask for a single element."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(element), 64)
    )


def bitmask_agg(element: str) -> Column:
    """Aggregate a group's elements into one bitmask."""
    return F.bit_or(element_bitmask(element))


def might_contain(mask: str, element: str) -> Column:
    """Test set membership, with possible false positives but no false negatives."""
    return F.col(mask).bitwiseAND(element_bitmask(element)) != 0


def min_symmetric_difference(mask: str, other_mask: str) -> Column:
    """Return a lower bound on the size of the symmetric difference of two sets."""
    return F.bit_count(F.col(mask).bitwiseXOR(F.col(other_mask)))
