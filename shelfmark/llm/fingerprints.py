"""Compact document fingerprints using one-permutation MinHash, as native column expressions.

Every shingle is hashed once. The hash's high bits select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin probes the others in its own random order and copies
the first non-empty one (optimal densification; Shrivastava, 2017). Only the lowest bits of each
bin are stored, and similarity estimates correct for random collisions (Li and König, 2010).

Everything is computed per row, with no shuffle and no Python UDFs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import WORD_PATTERN, ascii_lower, let

# Bins are packed into integers of this many bits, each encoded as eight hexadecimal digits.
_PACK_BITS = 32
_PACK_DIGITS = _PACK_BITS // 4


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values with ``bits`` bits each."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bins < _PACK_BITS:
            raise ValueError(f"The bins must be a power of two, at least {_PACK_BITS}")
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "A bin keeps 1, 2, 4, 8 or 16 bits, and a shingle a word or more"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a fixed-length hex fingerprint, ignoring ASCII case and spacing between words.

        Text with fewer than ``shingle_words`` words is treated as a single shingle. This includes
        null and blank texts, which all have the same fingerprint.
        """
        text = let(F.coalesce(text.cast("string"), F.lit("")), ascii_lower)
        hashes = let(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), self._shingle_hashes
        )
        min_hashes = let(F.sort_array(hashes), self._first_of_each_bin)
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        mismatch_counts = F.zip_with(
            self._packs(left), self._packs(right), self._unequal_bins
        )
        num_mismatches = F.aggregate(
            mismatch_counts, F.lit(0), lambda acc, count: acc + count
        )
        collision_prob = 2.0**-self.bits
        similarity = 1 - num_mismatches / (self.bins * (1 - collision_prob))
        return let(similarity, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        num_shingles = F.greatest(
            F.array_size(words) - self.shingle_words + 1, F.lit(1)
        )
        return let(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda hashes: F.transform(
                F.sequence(F.lit(1), num_shingles),
                lambda start: F.xxhash64(F.slice(hashes, start, self.shingle_words)),
            ),
        )

    def _bin(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 65 - self.bins.bit_length())

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            ),
        )

    def _densified(self, min_hashes: Column) -> Column:
        def get_bin_value(bin_id: Column, filled_bins: Column) -> Column:
            # Hashing gives each bin its own probe order; an empty bin copies the first filled one.
            probe_ranks = F.transform(
                filled_bins, lambda filled_bin: F.xxhash64(bin_id, filled_bin)
            )
            fallback_pos = let(
                probe_ranks, lambda ranks: F.array_position(ranks, F.array_min(ranks))
            )
            bin_pos = F.array_position(filled_bins, bin_id)
            source_pos = let(
                bin_pos, lambda pos: F.when(pos > 0, pos).otherwise(fallback_pos)
            )
            return F.element_at(min_hashes, source_pos.cast("int"))

        bin_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(self.bins - 1))
        return let(
            F.transform(min_hashes, lambda value: self._bin(value)),
            lambda filled_bins: F.transform(
                bin_ids, lambda bin_id: get_bin_value(bin_id, filled_bins)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_pack = _PACK_BITS // self.bits
        mask = (1 << self.bits) - 1

        def pack_to_hex(start: Column) -> Column:
            packed = F.aggregate(
                F.slice(values, start, bins_per_pack),
                F.lit(0).cast("bigint"),
                lambda acc, value: F.shiftleft(acc, self.bits) + value.bitwiseAND(mask),
            )
            return F.lpad(F.hex(packed), _PACK_DIGITS, "0")

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_pack))
        return F.lower(F.array_join(F.transform(starts, pack_to_hex), ""))

    def _packs(self, fingerprint: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 4), F.lit(_PACK_DIGITS)
        )
        return let(
            fingerprint,
            lambda digits: F.transform(
                starts,
                lambda pos: F.conv(F.substring(digits, pos, _PACK_DIGITS), 16, 10).cast(
                    "bigint"
                ),
            ),
        )

    def _unequal_bins(self, left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        folded = reduce(
            lambda acc, shift: acc.bitwiseOR(F.shiftright(diff_bits, shift)),
            range(1, self.bits),
            diff_bits,
        )
        low_bit_mask = sum(1 << shift for shift in range(0, _PACK_BITS, self.bits))
        return F.bit_count(folded.bitwiseAND(low_bit_mask))


def with_fingerprint(
    documents: DataFrame, fingerprinter: Fingerprinter | None = None
) -> DataFrame:
    """Add a non-null ``fingerprint`` column computed from ``text``."""
    fingerprinter = fingerprinter or Fingerprinter()
    return documents.withColumn("fingerprint", fingerprinter.fingerprint(F.col("text")))
