"""Tokenising and case-folding text with built-in column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the word-count jobs: space, tab, newline, carriage
# return and form feed. Every other character (no-break space included)
# belongs to a token.
WHITESPACE_SPLIT = "[ \t\n\r\f]+"


def tokens(text: Column) -> Column:
    """Array of maximal runs of non-separator characters; no empty tokens."""
    return F.filter(F.split(text, WHITESPACE_SPLIT), lambda t: t != "")


def fold_case(text: Column) -> Column:
    """Per-character lower case, independent of locale and context.

    The JVM's string lower-casing maps a capital sigma to the final form at
    the end of a word; mapping it to the ordinary small sigma first keeps the
    result a pure per-character mapping.
    """
    return F.lower(F.regexp_replace(text, "Σ", "σ"))


def strip_non_alnum(token: Column) -> Column:
    """Remove leading and trailing characters that are not letters or digits."""
    return F.regexp_replace(token, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")

