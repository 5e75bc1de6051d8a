"""Group spelling variants: find each word's neighbours one edit away and its usual form.

Comparing all words would take the square of the vocabulary, and trying every edit with a
whole alphabet makes hundreds of keys a word.  So letters are first hashed to a few
symbols.  Words one edit apart have reduced words that are equal or one edit apart, and
with so few symbols all edits of a reduced word can be listed.  They are joined with the
reduced vocabulary, and what meets is compared by its real letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.tokens import mix, pieces
from ferrule.sources.tables import materialize

SYMBOLS = 8
RUN = re.compile("[A-Za-zÀ-ÿ]+")

_OUTSIDE = re.compile("[^A-Za-zÀ-ÿ]")
_WORDS_HELD = 200_000


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of all texts with their counts; a word may come several times."""
    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            for piece in pieces((text or "").encode().lower().decode(), _OUTSIDE):  # bytes fold A to Z only
                counts.update(RUN.findall(piece))
            if len(counts) > _WORDS_HELD:
                yield out()
                counts.clear()
    yield out()


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words (runs of Latin letters, A to Z folded) of all texts: ``word``, ``n``."""
    counts = docs.select("text").mapInArrow(_count_runs, "word string, n long").filter(F.length("word") >= least_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _edits(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the reduced words, and ``(row, key)`` of reduced words one edit away.

    All words have the same length.  Of two symbols in one place the lower is replaced by
    the higher, and a symbol is deleted from the longer word instead of inserted into the
    shorter, so that every two neighbours are listed by exactly one of them.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)
    reduced = mix(letters.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)
    length = reduced.shape[1]
    power = np.multiply.accumulate(np.array([1] + [2 * symbols + 1] * length, dtype=np.uint64))
    own = (reduced * power[:length]).sum(axis=1)
    rows, keys = [], []
    for symbol in range(2, symbols + 1):
        row, place = np.nonzero(reduced < symbol)
        rows.append(row)
        keys.append(own[row] + (np.uint64(symbol) - reduced[row, place]) * power[place])
    heads, tails = np.cumsum(reduced * power[:length], axis=1), np.cumsum((reduced[:, 1:] * power[:length - 1])[:, ::-1], axis=1)[:, ::-1]
    shorter = np.zeros_like(reduced)
    shorter[:, 1:] += heads[:, :-1]
    shorter[:, :-1] += tails
    last_of_run = np.ones(reduced.shape, dtype=bool)
    last_of_run[:, :-1] = reduced[:, :-1] != reduced[:, 1:]
    row, place = np.nonzero(last_of_run)
    return own, np.concatenate([*rows, row]), np.concatenate([*keys, shorter[row, place]])


def _reduce(symbols: int, neighbours: bool):
    """Give every word the key of its reduced word, or those of all that are one edit away."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.array([len(w) for w in words], dtype=np.int64)
            for length in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero(lengths == length)
                for part in np.array_split(at, 1 + len(at) * int(length) * symbols // 1_000_000):
                    own, rows, keys = _edits([words[i] for i in part], symbols)
                    part, keys = (part[rows], keys) if neighbours else (part, own)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.select(["word", "n"]).take(pa.array(part)).columns],
                                                     names=["key", "word", "n"])
    return run


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; distinct) that one inserted, deleted or replaced letter parts.

    Returns ``word``, ``n``, ``near``, ``near_n``, with each pair in both directions.
    More ``symbols`` list more edits and leave fewer words to compare.
    """
    words = words.filter("word is not null").select("word", "n")
    own = materialize(words.mapInArrow(_reduce(symbols, False), "key long, word string, n long"), "reduced-words")
    edited = words.mapInArrow(_reduce(symbols, True), "key long, word string, n long")
    # Spark takes the edits to be as small as the words they come from and would broadcast them
    other = own.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge")
    met = edited.join(other, "key").unionByName(own.join(other, "key").filter("word < near"))
    pairs = materialize(met.filter(F.levenshtein("word", "near", 1) == 1).drop("key"), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; the steps taken double each round."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = new.select("word", "root")
        if new.filter("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5,
                      symbols: int = SYMBOLS) -> DataFrame:
    """Find the usual spelling of every word of ``docs`` (``text``).

    Returns a row per word with ``n``, its occurrences, and ``n_near``, how many other
    words are one edit away.  ``form`` is the most frequent of these (the first in
    code-point order, where several are), if it is at least ``times`` as frequent as the
    word, and ``form_n`` its occurrences.  ``root`` follows forms to the last; a word
    without a form is its own root.  Words of fewer than ``least_letters`` or
    ``least_count`` occurrences are left out.  Null and empty texts have no words, and
    the words of repeated rows count each time.
    """
    words = materialize(count_words(docs, least_letters, least_count), "words")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fall"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("usual", -F.col("best.fall") >= times * F.col("n"))
    judged = materialize(judged.select(
        "word", F.when(F.col("usual"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("usual"), -F.col("best.fall")).alias("form_n")), "forms")
    roots = _follow(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
