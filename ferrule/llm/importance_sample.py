"""Draw the documents that look most like a target collection, by importance resampling.

Runs of one to three words are hashed into a fixed number of buckets.  How much more
common a bucket is in the target than in the documents is its gain, and the gains of a
document's runs add up to its weight.  Noise from a hash of the id is added, so that
taking the highest scores equals drawing without replacement in proportion to weights.

The lowest score that is still drawn is found without sorting all documents: every
partition names the median of its remaining keys, and the median of those, weighted by
what remains in each partition, tells which share of all keys can be discarded.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.tokens import pieces
from ferrule.operators.ordering import sort_with_position
from ferrule.sources.tables import materialize, read_table

BUCKETS = 10_000
SORTED_AT_ONCE = 10_000

_LAST_ID = (1 << 63) - 1
_SPACE = re.compile(rb" ")
#: Digits, small letters and bytes of non-ASCII characters stay, capitals are folded, all else parts words.
_FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _feature_buckets(text: str | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words, and the bucket of every run that ends in it."""
    before: list[bytes] = []
    for piece in pieces((text or "").encode().translate(_FOLD), _SPACE):
        words = before + piece.split()
        spaced = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = map(crc32, spaced[2:], two)
        old = len(before)
        runs = chain(one[old:], two[max(0, old - 1):], three)
        yield len(words) - old, np.fromiter(runs, dtype=np.int64) % buckets
        before = words[-2:]


def _count_buckets(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for _, found in _feature_buckets(text, buckets):
                    counts += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array([counts])], names=["counts"])
    return run


def _bucket_counts(texts: DataFrame, buckets: int) -> list[int]:
    """How many runs of all texts fall into each bucket."""
    parts = texts.select("text").mapInArrow(_count_buckets(buckets), "counts array<long>")
    sums = parts.select(F.posexplode("counts").alias("bucket", "n")).groupBy("bucket").agg(F.sum("n")).collect()
    counts = [0] * buckets
    for bucket, n in sums:
        counts[bucket] = n
    return counts


def bucket_gains(own: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed share in target and own texts."""
    size, all_own, all_target = len(own), float(sum(own)), float(sum(target))
    return [math.floor(1000 * math.log((t + 1.0) * (all_own + size) / ((s + 1.0) * (all_target + size))))
            for s, t in zip(own, target, strict=True)]


def _noise(doc_id: int | None, seed: int) -> int:
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _score(gains: list[int], seed: int):
    gains = np.array(gains, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                n_words = n_features = weight = 0
                for words, found in _feature_buckets(text, len(gains)):
                    n_words, n_features, weight = n_words + words, n_features + len(found), weight + int(gains[found].sum())
                rows.append((n_words, n_features, weight, weight + _noise(doc_id, seed)))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])
    return run


def _partition_median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle key of one partition and the number of its keys."""
    kept = [(b.column("fall").to_numpy(), b.column("id").to_numpy()) for b in batches if b.num_rows]
    if kept:
        fall, ids = (np.concatenate(c) for c in zip(*kept, strict=True))
        middle = np.lexsort((ids, fall))[(len(ids) - 1) // 2]
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (fall[middle], ids[middle], len(ids))],
                                         names=["fall", "id", "remaining"])


def _is_before(key: tuple[int, int]) -> Column:
    return (F.col("fall") < key[0]) | ((F.col("fall") == key[0]) & (F.col("id") < key[1]))


def _key_at(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key (``fall``, ``id``) at ``place``, counted from 1, in ascending order.

    At least a quarter of the keys goes in each round, so that all rounds together read a
    few times the keys; the few that are left are sorted at once.
    """
    remaining = keys.count()
    while remaining > SORTED_AT_ONCE:
        medians = sorted(tuple(r) for r in keys.mapInArrow(_partition_median, "fall long, id long, remaining long").collect())
        passed = np.cumsum([n for *_, n in medians])
        pivot = medians[int(np.searchsorted(passed, remaining / 2))][:2]
        same = (F.col("fall") == pivot[0]) & (F.col("id") == pivot[1])
        before, equal = keys.agg(F.count_if(_is_before(pivot)), F.count_if(same)).first()
        if before < place <= before + equal:
            return pivot
        if place <= before:
            keys, remaining = keys.filter(_is_before(pivot)), before
        else:
            keys, place, remaining = keys.filter(~_is_before(pivot) & ~same), place - before - equal, remaining - before - equal
        keys = materialize(keys, "remaining-keys")
    return sorted(tuple(r) for r in keys.collect())[place - 1]


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                      buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of ``docs`` (``doc_id``, ``text``) so that they resemble ``target`` (``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z folded.
    Returns ``doc_id``, ``n_words``, ``n_features`` (runs of one to three words),
    ``weight``, ``score`` and ``rank`` for each row of ``docs``.  ``rank`` counts from 1 by
    falling score, then rising id, and is null for documents that are not drawn.  Only
    documents of ``least_words`` take part, and the drawn number is rounded down.

    A null or empty text has no features and weight 0.  A null id comes after all others.
    Repeated rows are scored alike, and each counts as a document.  Without target texts
    all buckets are judged against an even spread.
    """
    gains = bucket_gains(_bucket_counts(docs, buckets), _bucket_counts(target, buckets))
    scored = materialize(docs.select("doc_id", "text").mapInArrow(
        _score(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long"), "scored")
    keys = scored.filter(F.col("n_words") >= least_words).select((-F.col("score")).alias("fall"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"))
    wanted = keys.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last = _key_at(keys, wanted)
    placed = scored.withColumns({"fall": -F.col("score"), "id": F.coalesce("doc_id", F.lit(_LAST_ID))})
    drawn = (F.col("n_words") >= least_words) & (_is_before(last) | ((F.col("fall") == last[0]) & (F.col("id") == last[1])))
    ranked = sort_with_position(placed.filter(drawn), ["fall", "id"], pos="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long"))  # equal rows may overshoot
    return ranked.unionByName(placed.filter(~drawn), allowMissingColumns=True).drop("fall", "id")


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the twentieth of all documents that is drawn for its likeness to the benchmark."""
    sample = importance_sample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
