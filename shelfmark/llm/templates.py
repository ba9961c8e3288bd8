"""Convert texts to case-folded templates, with typed slots for numbers, names and units.

"Alice walks 3 km" and "Bob walks 12 miles" both become "<name> walks <number> <unit>". A name is
any capitalised word other than a common sentence starter. Because a duplicate may have lost its
capitalisation, every window is hashed twice: as a template and verbatim.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfmark.llm.tokens import (
    DIGIT,
    Tokens,
    classify_word_char,
    lists,
    to_struct_array,
    tokenize,
    hash_windows,
)

WINDOWS_SCHEMA = """array<struct<
    hash: bigint, start: bigint, width: bigint, text_tokens: bigint, verbatim: boolean,
    plain: bigint, names: array<bigint>, quantities: array<bigint>
>>"""

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters centimetre centimetres inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots ° degree degrees celsius fahrenheit kelvin
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees % percent
"""
# Treated as units only when they follow a number.
UNIT_LETTERS = "m g l s h"
# English words that are capitalised because they start a sentence.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given how if in is it its let of on so suppose that the then there these they this
    to was we what when where which while who why with you
"""
# A passage with fewer plain words than this would match any list of numbers or names.
MIN_WORDS = 3

_WORD, _NAME, _NUMBER, _UNIT, _OPENER, _UNIT_LETTER = range(6)


@dataclass(frozen=True)
class Lexicon:
    """Lookup table from word hash to template role."""

    hashes: pd.Index
    roles: np.ndarray

    @classmethod
    def of(
        cls,
        numbers: str = NUMBER_WORDS,
        units: str = UNITS,
        unit_letters: str = UNIT_LETTERS,
        sentence_starters: str = SENTENCE_STARTERS,
    ) -> "Lexicon":
        """Build a lexicon from whitespace-separated word lists. The defaults are for English."""
        words = tokenize(
            pa.array([numbers, units, unit_letters, sentence_starters]),
            classify_word_char,
        )
        hashes, first_indices = np.unique(words.hash, return_index=True)
        roles = np.array([_NUMBER, _UNIT, _UNIT_LETTER, _OPENER])[
            words.text[first_indices]
        ]
        return cls(pd.Index(hashes), np.append(roles, _WORD))

    def slots(self, tokens: Tokens) -> np.ndarray:
        """Return the slot type of each token, or 0 for a plain word."""
        role = self.roles[self.hashes.get_indexer(tokens.hash)]
        role[tokens.capitalised & (role == _WORD)] = _NAME
        role[tokens.kind == DIGIT] = _NUMBER
        follows_number = (np.roll(role, 1) == _NUMBER) & (tokens.place > 0)
        role[(role == _UNIT_LETTER) & follows_number] = _UNIT
        role[role > _UNIT] = _WORD
        return role


def extract_template_windows(
    texts: pa.Array,
    lexicon: Lexicon,
    widths: Iterable[int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Return each text's token windows of the given widths, with their hashed slot values.

    ``hash_filter`` takes window hashes and returns the indices of the windows to keep.
    ``plain`` is a bitmask with one bit per token, set for plain words. A text yields no template
    windows if together they cover fewer than ``MIN_WORDS`` of its plain words.
    """
    tokens = tokenize(texts, classify_word_char)
    slot_types = lexicon.slots(tokens)
    text_index_parts, windows = [], []
    for verbatim, slots in ((True, np.zeros_like(slot_types)), (False, slot_types)):
        canonical = np.where(slots > 0, slots.astype(np.uint64), tokens.hash)
        selected, covered = [], np.zeros(len(slots), bool)
        for width in widths:
            hashes = hash_windows(canonical, width).view(np.int64)
            starts = hash_filter(hashes) if hash_filter else np.arange(len(hashes))
            starts = starts[
                tokens.place[starts] + width <= tokens.counts[tokens.text[starts]]
            ]
            token_indices = starts[:, None] + np.arange(width)
            covered[token_indices] = True
            selected.append((token_indices, hashes))
        word_counts = np.bincount(
            tokens.text[covered & (slots == _WORD)], minlength=len(texts)
        )
        for token_indices, hashes in selected:
            token_indices = token_indices[
                word_counts[tokens.text[token_indices[:, 0]]] >= MIN_WORDS
            ]
            text_index_parts.append(tokens.text[token_indices[:, 0]])
            windows.append(
                _build_window_structs(
                    tokens,
                    token_indices,
                    slots[token_indices],
                    hashes[token_indices[:, 0]],
                    verbatim,
                )
            )
    text_indices = np.concatenate(text_index_parts)
    sorted_windows = pa.concat_arrays(windows).take(
        np.argsort(text_indices, kind="stable")
    )
    return lists(sorted_windows, np.bincount(text_indices, minlength=len(texts)))


def _build_window_structs(
    tokens: Tokens,
    token_indices: np.ndarray,
    slots: np.ndarray,
    hashes: np.ndarray,
    verbatim: bool,
) -> pa.Array:
    """Build one window struct per row of ``token_indices``."""
    values = tokens.hash[token_indices].view(np.int64)
    starts = token_indices[:, 0]
    is_name = slots == _NAME
    is_quantity = slots > _NAME
    return to_struct_array(
        hash=hashes,
        start=tokens.place[starts],
        width=np.full(len(token_indices), token_indices.shape[1]),
        text_tokens=tokens.counts[tokens.text[starts]],
        verbatim=np.full(len(token_indices), verbatim),
        plain=(slots == _WORD) @ (1 << np.arange(token_indices.shape[1])),
        names=lists(values[is_name], is_name.sum(axis=1)),
        quantities=lists(values[is_quantity], is_quantity.sum(axis=1)),
    )
