"""Vectorised tokenization and hashing of Arrow text batches, with no per-word Python loop."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.llm.columns import WHITE_SPACE, text_or_empty

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 200_000

# Character classes. A token is a run of one class. Each SIGN is its own token, and a POINT is part
# of a number when it is between two digits.
GAP, LETTER, DIGIT, SIGN, POINT = range(5)

# Maps a character to its class and the normalised form used for comparison.
CharClassifier = Callable[[str], tuple[int, str]]


def classify_whitespace_char(character: str) -> tuple[int, str]:
    """Classify a character for splitting on ASCII whitespace, lower-casing only A to Z."""
    kind = GAP if character in WHITE_SPACE else LETTER
    return kind, character.lower() if character.isascii() else character


def classify_word_char(character: str) -> tuple[int, str]:
    """Classify and case-fold a character for word tokenization.

    Tokens are words, numbers, ideographs and unit symbols. Punctuation is dropped.
    """
    category = unicodedata.category(character)
    if category[0] in "LM":
        kind = SIGN if unicodedata.east_asian_width(character) == "W" else LETTER
    elif category[0] == "N":
        kind = DIGIT
    elif category == "Sc" or character in "%°":
        kind = SIGN
    else:
        kind = POINT if character in ".," else GAP
    return kind, character.casefold()[0]


class Tokens(NamedTuple):
    """Flattened tokens of a batch of texts. ``counts`` is per text; other fields are per token."""

    counts: np.ndarray
    text: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    kind: np.ndarray
    capitalised: np.ndarray


def tokenize(texts: pa.Array, classify_char: CharClassifier) -> Tokens:
    strings = texts.to_pylist()
    codes = np.frombuffer(
        f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    kinds, normalised, is_upper = _build_character_tables(codes, classify_char)

    kind = kinds[codes]
    points = np.flatnonzero(kind == POINT)
    kind[points] = np.where(
        (kind[points - 1] == DIGIT) & (kind[points + 1] == DIGIT), DIGIT, GAP
    )
    boundaries = np.flatnonzero(
        np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == SIGN), True]
    )

    # A run's hash is the sum of the hashes of its (offset, character) pairs.
    offsets = np.arange(len(codes)) - np.repeat(boundaries[:-1], np.diff(boundaries))
    prefix_sums = np.cumsum(
        splitmix64((offsets << 21 | normalised[codes]).view(np.uint64))
    )
    is_token = kind[boundaries[:-1]] != GAP
    start = boundaries[:-1][is_token]
    end = boundaries[1:][is_token]

    text_offsets = np.searchsorted(
        start, np.cumsum([0, *(len(text) + 1 for text in strings)])
    )
    counts = np.diff(text_offsets)
    text_indices = np.repeat(np.arange(len(strings)), counts)
    return Tokens(
        counts=counts,
        text=text_indices,
        place=np.arange(len(start)) - text_offsets[text_indices],
        hash=prefix_sums[end - 1] - prefix_sums[start - 1],
        kind=kind[start],
        capitalised=is_upper[codes[start]] & ~is_upper[codes[end - 1]],
    )


def _build_character_tables(
    codes: np.ndarray, classify_char: CharClassifier
) -> tuple[np.ndarray, ...]:
    """Build lookup tables from code point to class, normalised code point and upper-case flag."""
    code_counts = np.bincount(codes)
    kinds, normalised, is_upper = (
        np.zeros(len(code_counts), dtype) for dtype in (np.uint8, np.int64, bool)
    )
    for code in np.flatnonzero(code_counts).tolist():
        kinds[code], character = classify_char(chr(code))
        normalised[code], is_upper[code] = ord(character), chr(code).isupper()
    return kinds, normalised, is_upper


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each index, zero-padding the end."""
    combined = np.zeros_like(hashes)
    for offset in range(width):
        shifted = hashes[offset:]
        combined *= np.uint64(0xD1342543DE82EF95)
        combined[: len(shifted)] += shifted
    return splitmix64(combined)


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about ``size`` bytes. Texts are never split, even if larger."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty(column))


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF, in chunks to bound memory usage."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_chunks(texts, size)]
        )

    return F.arrow_udf(apply, result_type)(sanitize_text(column))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )
