"""Wildcard substring search: ``%`` matches zero or more characters and ``_`` one code point.

A backslash escapes a following ``%``, ``_`` or backslash, and is otherwise literal. Terms are
translated to regular expressions instead of ``LIKE`` patterns because ``LIKE`` backtracks: a caller
could stall a task with a term containing many ``%`` wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIAL_CHARACTERS = "\\%_"


def _escape_lone_backslashes(term: Column | str) -> Column:
    return F.regexp_replace(term, r"\\([\\%_])|(\\)", r"\\$1$2")


def is_plain(term: Column) -> Column:
    """Check whether a term has no wildcards or backslashes."""
    return F.translate(term, SPECIAL_CHARACTERS, "") == term


def to_regex(term: Column | str) -> Column:
    """Convert a term to an ``rlike`` pattern that matches it anywhere in a value."""
    pattern = _escape_lone_backslashes(term)
    for character in SPECIAL_CHARACTERS:
        pattern = F.replace(
            pattern, F.lit("\\" + character), F.lit(f"\\x{ord(character):02X}")
        )
    pattern = F.regexp_replace(pattern, r"[.^$*+?()\[\]{}|]", r"\\$0")
    pattern = F.regexp_replace(F.translate(pattern, "_", "."), "%+", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>.*?"), pattern, F.lit(")"))


def literals(term: Column | str) -> Column:
    """Extract the literal segments of a term. Any matching value contains all of them."""
    segments = F.regexp_extract_all(
        _escape_lone_backslashes(term), F.lit(r"(?:\\.|[^\\%_])++"), 0
    )
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"\\(.)", "$1")
    )


def min_match_length(term: Column | str) -> Column:
    """Return the length, in code points, of the shortest value that a term matches."""
    return F.regexp_count(_escape_lone_backslashes(term), F.lit(r"\\.|[^\\%]"))


def contains_term(value: Column, term: str) -> Column:
    """Check whether a value contains a constant term. Plain terms are pushed down to the scan."""
    if set(term).isdisjoint(SPECIAL_CHARACTERS):
        return value.contains(term)
    return F.rlike(value, to_regex(F.lit(term)))
