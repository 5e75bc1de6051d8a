"""Words, their hashes and their shingles, computed over whole Arrow batches in numpy.

A word is a run of characters other than the space and the control characters 9 to 13.
Hashes are 64 bits wide and the same on every executor and in every run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import AnyStr

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

SIEVE_BITS = 25

_BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_PLACES = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """The words of a text column as an array; empty where it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def document_key(doc_id: Column, text: Column) -> list[Column]:
    """Columns ``own_id`` and ``text_key``, never null, that tell documents apart.

    Documents may share an id, and ids may be null; rows that are equal in both id and
    text have the same key.
    """
    return [F.coalesce(doc_id, F.lit(-(1 << 63))).alias("own_id"), F.xxhash64(text).alias("text_key")]


def pieces(text: AnyStr, outside: re.Pattern[AnyStr], size: int = _BLOCK_BYTES) -> Iterator[AnyStr]:
    """Cut a long text where ``outside`` matches, so that its words need not be held at once."""
    start = 0
    while start < len(text):
        cut = outside.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def sieve(keys: DataFrame):
    """A function of a ``text_key`` column that holds for all of ``keys`` and for few others.

    It looks up one bit per hash in a table of fixed size, 4 MB.  So the few texts that a
    join needs can be picked before the others are shuffled, at any number of documents.
    """
    place = F.col("text_key").bitwiseAND((1 << SIEVE_BITS) - 1)
    found = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(text_key & 63 as int)))").alias("bits")).toArrow()
    words = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    table = keys.sparkSession.sparkContext.broadcast(words.view(np.uint8))

    @F.pandas_udf("boolean")
    def passes(text_key: pd.Series) -> pd.Series:
        at = text_key.to_numpy() & ((1 << SIEVE_BITS) - 1)
        return pd.Series(table.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)
    return passes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close values differ everywhere."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, _BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n > 2 * _BLOCK_BYTES:
            return table
        _powers[base] = table
    return _powers[base][:n]


def hash_words(texts: pa.Array, fold_case: bool = False, first_bytes: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, word hashes, bounds)`` for blocks of about a megabyte of text.

    The words of the block's row ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.  A null
    text has no words.  With ``fold_case`` the letters A to Z count as a to z.
    With ``first_bytes`` only that many bytes of each word count.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    values = _FOLDED if fold_case else _VALUES
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1)
        block, cuts = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        inside = np.zeros(len(block) + 2, dtype=bool)
        inside[1:-1] = ~_IS_SPACE[block]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = cuts[1:-1][(cuts[1:-1] > 0) & (cuts[1:-1] < len(block))]
        first[edges] = inside[1:-1][edges]
        last[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if first_bytes:
            ends = np.minimum(ends, starts + first_bytes)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * _power(_STEP, len(block)), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power(_BACK, len(block) + 1)[starts])
        yield row, hashes, np.searchsorted(starts, cuts)
        row = end


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive words; fewer words make one run of all."""
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _PLACES[k]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int, fold_case: bool = True) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles."""
    for _, words, bounds in hash_words(texts, fold_case):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hash_windows(words[a:b], width))
