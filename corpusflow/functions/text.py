"""Column expressions for cleaning and tokenising article text.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An HTML-like tag: '<', one or more characters other than '>' (line breaks included), then '>'.
# The possessive '++' keeps Java's matcher from backtracking over long unclosed runs.
TAG_PATTERN = r"<[^>]++>"

# Runs of characters other than ASCII letters, digits and the six ASCII whitespace characters
# (deleting a run at once equals deleting each character, with fewer replacements). Java's named classes are
# ASCII only and looked up in a table, which is many times faster than a list of ranges.
SPECIAL_CHAR_PATTERN = r"[^\p{Alnum}\s]+"

# One or more of the six ASCII whitespace characters (space, tab, LF, VT, FF, CR).
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: str | Column) -> Column:
    """Delete tags left to right, putting nothing in their place; entities stay."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_special_chars(c: str | Column, pattern: str = SPECIAL_CHAR_PATTERN) -> Column:
    """Delete every character matched by ``pattern`` (by default all but ASCII letters, digits, whitespace)."""
    return F.regexp_replace(_col(c), pattern, "")


def lowercase(c: str | Column) -> Column:
    """Unicode lower case, independent of locale."""
    return F.lower(_col(c))


def clean_body(c: str | Column) -> Column:
    """The corpus body rule: strip tags, then special characters, then lower-case.

    Whitespace is neither trimmed nor collapsed; null stays null.
    """
    return lowercase(strip_special_chars(strip_html(c)))


def tokenize(c: str | Column) -> Column:
    """Lower-case, split at single whitespace characters and drop empty pieces.

    Order and repeats are kept; null gives null and blank text an empty array.
    """
    return F.array_remove(F.split(F.lower(_col(c)), WHITESPACE_RUN), "")


def remove_stop_words(tokens: str | Column, words: Sequence[str] | None) -> Column:
    """Drop tokens equal to a stop word ignoring case, keeping order and repeats.

    An empty ``words`` keeps every token.
    """
    if not words:
        return _col(tokens)
    lowered = sorted({w.lower() for w in words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def is_blank(c: str | Column) -> Column:
    """True when the text holds nothing but ASCII whitespace (the empty string included)."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, "") == F.lit("")


def cleans_to_blank(c: str | Column) -> Column:
    """True when :func:`clean_body` would leave nothing but whitespace.

    Equivalent to ``is_blank(clean_body(c))`` but cheaper: after tags go, the
    text cleans to blank exactly when no ASCII letter or digit is left.
    """
    return ~strip_html(c).rlike("[a-zA-Z0-9]")


def join_content(summary: str | Column, body: str | Column) -> Column:
    """Summary and body joined by one space; a null part is skipped with its space."""
    return F.concat_ws(" ", _col(summary), _col(body))

