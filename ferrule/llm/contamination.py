"""Benchmark items inside documents, by SimHash of windows as long as the items.

Only a window that shares a word shingle with an item can be similar to it, so windows
are laid where a document holds such a shingle.  Each gets a 64-bit SimHash.  An index
over blocks of bits finds every item whose fingerprint lies within the radius: with more
blocks than differing bits, one block is equal.  Candidates are then confirmed by the
exact similarity of their weighted shingles.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.tokens import hash_windows, hash_words, word_count
from ferrule.sources.tables import read_table

RADIUS = 15
BLOCK_BITS = 4
MOST_WORDS = 4_000_000
LEAK = "array<struct<item_id:long,similarity:double>>"


def _fingerprint(shingles: np.ndarray, weights: np.ndarray) -> int:
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(weights @ bits > weights.sum() / 2).tobytes(), "big")


class ItemIndex:
    """Shingles, fingerprints and block index of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.width, self.ids, self.sets = width, [i for i, _ in items], []
        places: dict[int, set] = defaultdict(set)
        sizes = []
        for _, words, bounds in hash_words(pa.array([t for _, t in items], pa.string()), fold_case=True):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                shingles = hash_windows(words[a:b], width)
                for offset, shingle in enumerate(shingles.tolist()):
                    places[shingle].add((offset, int(b - a)))
                sizes.append(int(b - a))
                self.sets.append(np.unique(shingles))
        self.known, held = np.unique(np.concatenate([*self.sets, np.empty(0, np.uint64)]), return_counts=True)
        self.places = [sorted(places[s]) for s in self.known.tolist()]
        self.weights = np.log1p(len(items) / np.append(held, 1))
        self.blocks: dict[tuple, list] = defaultdict(list)
        self.prints = [_fingerprint(s, self.weight(s)) if len(s) else 0 for s in self.sets]
        for item, (size, mark) in enumerate(zip(sizes, self.prints, strict=True)):
            for block in range(64 // BLOCK_BITS if size else 0):
                self.blocks[size, block, mark >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1].append(item)
        self.short = sorted({size for size in sizes if 0 < size < width})

    def find(self, shingles: np.ndarray) -> np.ndarray:
        """Place of each shingle among the known ones, -1 for others."""
        at = np.searchsorted(self.known, shingles)
        at[at == len(self.known)] = 0
        return np.where(self.known[at] == shingles, at, -1) if len(self.known) else np.full(len(shingles), -1)

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        return self.weights[self.find(shingles)]

    def _windows(self, words: np.ndarray, shingles: np.ndarray) -> set[tuple[int, int]]:
        at = self.find(shingles)
        found = {(max(0, min(int(p) - offset, len(words) - size)), size) for p in np.flatnonzero(at >= 0)
                 for offset, size in self.places[at[p]] if size >= self.width}
        for size in self.short:
            if size <= len(words):
                exact = self.find(hash_windows_of(words, size))
                found |= {(int(p), size) for p in np.flatnonzero(exact >= 0)}
        return found

    def search(self, words: np.ndarray, least: float) -> list[dict]:
        """Items that some window of ``words`` resembles, with the best similarity."""
        best: dict[int, float] = {}
        every = hash_windows(words, self.width)
        for start, size in self._windows(words, every):
            own = np.unique(hash_windows(words[start:start + size], self.width))
            mark = _fingerprint(own, self.weight(own))
            near = {item for block in range(64 // BLOCK_BITS)
                    for item in self.blocks.get((size, block, mark >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1), ())}
            for item in near:
                if (mark ^ self.prints[item]).bit_count() <= RADIUS:
                    both = self.weight(np.intersect1d(own, self.sets[item])).sum()
                    alike = both / (self.weight(own).sum() + self.weight(self.sets[item]).sum() - both)
                    if alike >= least:
                        best[item] = max(best.get(item, 0.0), float(alike))
        return [{"item_id": self.ids[i], "similarity": s} for i, s in sorted(best.items())]


def hash_windows_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of exactly ``size`` words."""
    return hash_windows(words, size) if len(words) >= size else np.empty(0, np.uint64)


def _leaks_in(text: Column, spark: SparkSession, items: list[tuple[int, str]], width: int, least: float) -> Column:
    shared = spark.sparkContext.broadcast(items)
    built: list[ItemIndex] = []

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(ItemIndex(shared.value, width))
        found = [built[0].search(words[a:b], least) for _, words, bounds in hash_words(texts, fold_case=True)
                 for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])))
    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """Add ``leaks`` to every row of ``docs``: the benchmark items that its text holds.

    An item counts if a window of its number of words has a weighted Jaccard similarity of
    ``least`` or more on ``width``-word shingles, with A to Z folded; a text shorter than
    the item is one window.  Shingles that few items share weigh more.  An item of fewer words is one shingle of all its words; null
    and empty items, and null and empty texts, match nothing.  An input column ``leaks``
    is replaced.  Items with the same text are all reported.

    The items travel to every executor in parts of at most about ``MOST_WORDS`` words; a
    larger benchmark takes several parts, each matched against all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text", word_count(F.col("text")).alias("size")).filter("size > 0")
    parts = max(1, math.ceil((items.agg(F.sum("size")).first()[0] or 0) / MOST_WORDS))
    found = []
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        found.append(_leaks_in(F.col("text"), spark, [tuple(row) for row in rows], width, least))
    return docs.withColumn("leaks", F.concat(*found))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    found = find_leaks(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.similarity")
