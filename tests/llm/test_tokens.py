"""Tests for the batch tokenizer, using regular expressions as the reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.tokens import (
    classify_word_char,
    iter_chunks,
    classify_whitespace_char,
    tokenize,
)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\x00🙂 \t\n\x0b\xa0", max_size=12), min_size=1))
def test_hashes_match_iff_words_match(texts):
    expected_words = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    tokens = tokenize(pa.array(texts), classify_whitespace_char)
    assert tokens.counts.tolist() == list(map(len, expected_words))
    word_hash_pairs = set(
        zip(sum(expected_words, []), tokens.hash.tolist(), strict=True)
    )
    assert (
        len(word_hash_pairs)
        == len(set(sum(expected_words, [])))
        == len(set(tokens.hash.tolist()))
    )


def test_word_tokenizer_drops_punctuation_and_splits_numbers_and_symbols():
    tokens = tokenize(
        pa.array(["ÉTÉ!! costs $1,200.50, or 5kg. 東京", "été"]), classify_word_char
    )
    assert tokens.counts.tolist() == [9, 1]
    assert tokens.hash[0] == tokens.hash[-1]


def test_chunks_cover_every_text_exactly_once():
    texts = pa.array(["", "x" * 50, "y", "z" * 9, ""] * 3)
    assert (
        sum((texts[chunk].to_pylist() for chunk in iter_chunks(texts, 10)), [])
        == texts.to_pylist()
    )
