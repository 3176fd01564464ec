"""Text expressions: hashing and partial masks of personal data, symbol normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(col: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text as stored; NULL stays NULL.

    Unsalted, so equal inputs give equal digests: it pseudonymises, it does not
    anonymise.
    """
    return F.sha2(col.cast("string"), 256)


def partial_mask(col: Column, visible_chars: int = 1, mask_char: str = "*") -> Column:
    """Keep the first ``visible_chars`` code points and mask every later one.

    Values of ``visible_chars`` or fewer characters are returned unchanged and
    NULL stays NULL.  Spaces and punctuation are masked like letters.
    """
    text = col.cast("string")
    hidden = F.length(text) - F.lit(visible_chars)
    masked = F.concat(F.substring(text, 1, visible_chars), F.repeat(F.lit(mask_char), hidden))
    return F.when(F.length(text) <= visible_chars, text).otherwise(masked)


def trim_white(col: Column) -> Column:
    """Remove white space of any kind at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normal_symbol(col: Column) -> Column:
    """Normal form of a ticker: white space trimmed at both ends, letters upper-cased."""
    return F.upper(trim_white(col))
