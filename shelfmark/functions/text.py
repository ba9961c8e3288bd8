"""Text processing helpers for titles, names and identifiers."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each lowercase Latin letter with a diacritic (accent, stroke or hook) to its base letter.
_BASE_LETTERS = {
    letter: match[1].lower()
    for letter in map(chr, range(0xC0, 0x1F00))
    if (
        match := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter, ""))
    )
}


def words(text: Column | str) -> Column:
    """Tokenize lowercased text into runs of Unicode letters or decimal digits, keeping repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def tokenize_query(text: str) -> list[str]:
    """Tokenize a search query using the same rules as ``words``."""
    return "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in text.lower()
    ).split()


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip Latin diacritics, whether precomposed or combining."""
    stripped = F.regexp_replace(F.lower(F.upper(text)), r"[\u0300-\u036f]", "")
    return F.translate(
        stripped, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def has_text(text: Column | str) -> Column:
    """Return whether the value contains anything other than spaces, tabs and line breaks."""
    return F.rlike(text, F.lit(r"[^ \t\r\n]"))


def clean_doi(doi: Column | str) -> Column:
    """Extract the lowercased DOI starting at ``10.``, without trailing spaces; null if absent."""
    return F.rtrim(F.regexp_substr(F.lower(doi), F.lit(r"(?s)10\..*")))


def quote_identifier(*names: str) -> str:
    """Build a dotted SQL identifier, quoting each part as raw JSON keys may use any character."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)
