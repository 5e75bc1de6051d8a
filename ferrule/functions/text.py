"""Tokenisers and character splitters as Column expressions.

Each delimiter rule is a separate function because the jobs count words differently:
whitespace runs, runs of non-word characters, or single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR and FF.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# A maximal run of Unicode word characters (letters with their accents, digits, underscore).
WORD_TOKEN = r"(?U)\w+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: str | Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF (never empty)."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def word_tokens(c: str | Column) -> Column:
    """Maximal runs of Unicode word characters; everything else separates."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_TOKEN), 0)


def lower_word_tokens(c: str | Column) -> Column:
    """Word tokens, lower-cased (for case-insensitive matching)."""
    return F.transform(word_tokens(c), lambda w: F.lower(w))


def distinct_words(c: str | Column) -> Column:
    """The different lower-cased runs of letters, combining marks, digits and underscores."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{M}\p{Nd}_]+"), 0))


def space_pieces(c: str | Column) -> Column:
    """Pieces between single spaces, empty pieces dropped; case and punctuation kept."""
    return F.filter(F.split(_col(c), " "), lambda w: w != "")


def code_points(c: str | Column) -> Column:
    """One element per Unicode code point (an emoji is one element)."""
    return F.split(_col(c), "")


def without_line_ends(c: str | Column) -> Column:
    """The text without its line ends: LF, CR, or CR followed by LF."""
    return F.regexp_replace(_col(c), r"[\r\n]", "")
