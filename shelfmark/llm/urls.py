"""Column expressions for parsing URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.llm.columns import ascii_lower, let, text_or_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Country-code second-level domains, such as co.uk or com.au.
_COUNTRY_SUFFIX = r"(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}"
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"


def host() -> Column:
    """Extract the lower-cased host from ``url``, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return let(F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1), ascii_lower)


def path() -> Column:
    """Extract the path from ``url``, excluding the query string and fragment."""
    return F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)


def machine(host: Column) -> Column:
    """Return the hostname, stripped of user info, port and trailing dot."""
    return F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")


def public_suffix(machine: Column, further_suffixes: Sequence[str] = ()) -> Column:
    """Return the public suffix of a hostname, or an empty string for an IP address."""
    suffix = F.regexp_extract(
        machine, rf"(?:^|\.)({_build_suffix_pattern(further_suffixes)})$", 1
    )
    return F.when(machine.rlike(_IP_ADDRESS), "").otherwise(suffix)


def registered_domain(machine: Column, further_suffixes: Sequence[str] = ()) -> Column:
    """Return the public suffix plus one label. Shorter names and IP addresses are unchanged."""
    domain = F.regexp_extract(
        machine, rf"(?:^|\.)([^.]+\.(?:{_build_suffix_pattern(further_suffixes)}))$", 1
    )
    return F.when(machine.rlike(_IP_ADDRESS) | (domain == ""), machine).otherwise(
        domain
    )


def _build_suffix_pattern(further_suffixes: Sequence[str]) -> str:
    return "|".join([*map(re.escape, further_suffixes), _COUNTRY_SUFFIX, "[^.]*"])
