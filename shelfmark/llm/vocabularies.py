"""Readers for the small, fixed-size vocabulary files of public tokenizers."""

import base64
import json
import os
from pathlib import Path

from shelfmark.errors import ShelfmarkError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCAB_FILE = "word_bpe_49k.json"

_WORD_END = "</w>"


def read_byte_vocab(path: str | None = None) -> list[bytes]:
    """Read a byte-level vocabulary from a file of base64-encoded tokens and their ranks."""
    lines = _resolve_vocab_path(path, BYTE_VOCAB_FILE).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def read_word_vocab(path: str | None = None) -> frozenset[str]:
    """Read the whole words from the JSON file of a tokenizer that uses end-of-word markers."""
    vocab = json.loads(_resolve_vocab_path(path, WORD_VOCAB_FILE).read_bytes())[
        "model"
    ]["vocab"]
    words = (
        token.removesuffix(_WORD_END) for token in vocab if token.endswith(_WORD_END)
    )
    return frozenset(word for word in words if word.isalpha())


def _resolve_vocab_path(path: str | None, default_filename: str) -> Path:
    if path:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ShelfmarkError(
            f"Name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_filename)
