"""Word and character statistics: explode tokens, then a partially aggregated count.

Counting right after the explode keeps the shuffle to one row per distinct token per
task (map-side combine), whatever the text volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.text import code_points, whitespace_tokens, without_line_ends, word_tokens
from ferrule.operators.ordering import sort_with_position

Tokenizer = Callable[[Column], Column]


def token_count(df: DataFrame, col: str, tokenizer: Tokenizer, name: str = "word",
                count: str = "n") -> DataFrame:
    """``(token, n)`` over all rows; null text adds nothing."""
    return (df.select(F.explode(tokenizer(F.col(col))).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias(count)))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Whitespace-token counts; case, punctuation, links and emoji stay in the token."""
    return token_count(df, col, whitespace_tokens)


def word_count_sorted(df: DataFrame, col: str) -> DataFrame:
    """Counts of maximal Unicode word-character runs with ``pos`` in code-point order."""
    counts = token_count(df, col, word_tokens)
    return sort_with_position(counts, ["word"])


def char_count(df: DataFrame, col: str, fold_case: bool = False, drop_line_ends: bool = True) -> DataFrame:
    """``(ch, n)`` per Unicode code point; spaces count, line ends do not."""
    text = F.col(col)
    if drop_line_ends:
        text = without_line_ends(text)
    if fold_case:
        text = F.lower(text)
    return (df.select(F.explode(code_points(text)).alias("ch"))
            .filter(F.col("ch") != "")
            .groupBy("ch").agg(F.count(F.lit(1)).alias("n")))
