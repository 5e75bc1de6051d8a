"""A quality classifier that is trained on weak labels.

Simple labellers vote on every document, or abstain.  Expectation-maximisation over the
counts of all vote patterns estimates how often each labeller is right, without knowing
the truth.  The posterior of a document's votes is its training label for a linear
scorer on hashed words, which then judges every document.  This is done for two faults:
text that is junk, and text that insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.tokens import hash_words
from ferrule.sources.tables import materialize, read_table

FEATURES = 1 << 17
STEM_BYTES = 5
FEW_FEATURES = 200
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "trash", "clown", "pathetic", "worthless", "disgusting")
FAULTS = {"junk": ("symbols", "capitals", "separators", "repeats", "junk_label"),
          "toxic": ("insults", "toxic_words", "toxic_stems", "toxic_label")}


class Lexicon(NamedTuple):
    """Hashed features that are typical of insulting texts: whole words and stems."""

    words: np.ndarray
    stems: np.ndarray


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words and of their stems, in order, for each text; those of about a megabyte at a time."""
    for (_, words, bounds), (_, stems, _) in zip(hash_words(texts, True), hash_words(texts, True, STEM_BYTES), strict=True):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield words[a:b], stems[a:b]


def _features(words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate([words, stems ^ np.uint64(0x5BD1E995)]) % np.uint64(FEATURES)).astype(np.int32)


def _votes(text: str, words: np.ndarray, stems: np.ndarray, lexicon: Lexicon, insults: np.ndarray) -> tuple:
    """1 for the fault, 0 against it, None to abstain; in the order of ``FAULTS`` without labels."""
    n = len(words)
    if not n:
        return (None,) * 7
    marks = sum(text.count(c) for c in "#*$%&<>!")
    capitals = text.isupper() if n >= 5 else None
    few = lambda found, some: int(found >= some)
    return (few(marks, 0.5 * n), None if capitals is None else int(capitals), few(text.count("|"), 0.2 * n),
            few((words[1:] == words[:-1]).sum(), 0.3 * n),
            few(np.isin(words, insults).sum(), 1) or None, few(np.isin(words, lexicon.words).sum(), max(2, 0.002 * n)),
            few(np.isin(stems, lexicon.stems).sum(), max(2, 0.002 * n)))


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Rows of a column of lists of longs, as hashes."""
    return [row.values.to_numpy().view(np.uint64) for row in column]


def learn_lexicon(rows: list[tuple[np.ndarray, np.ndarray, int]], least_share: float = 0.02, ratio: float = 20.0) -> Lexicon:
    """Words and stems that a good part of insulting texts hold and other texts hardly do."""
    def typical(which: int) -> np.ndarray:
        held = {label: [np.unique(row[which]) for row in rows if row[2] == label] for label in (0, 1)}
        if not held[0] or not held[1]:
            return np.empty(0, np.uint64)
        bad, times = np.unique(np.concatenate(held[1]), return_counts=True)
        good, others = np.unique(np.concatenate(held[0]), return_counts=True)
        at = np.minimum(np.searchsorted(good, bad), len(good) - 1)
        clean = np.where(good[at] == bad, others[at], 0) / len(held[0])
        share = times / len(held[1])
        return bad[(share >= least_share) & (times >= 3) & (share >= ratio * clean)]
    return Lexicon(typical(0), typical(1))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, most_wrong: float = 0.003) -> tuple[np.ndarray, np.ndarray, float]:
    """Accuracies of labellers from vote patterns (1, 0, or nan to abstain), by EM.

    A labeller has a chance to vote 1 on faulty and on sound documents.  Each sees only
    some kinds of the fault, but rarely faults a sound text: ``most_wrong`` bounds that.
    Returns the chances on faulty and on sound documents and the share of faulty ones.
    """
    voted, yes = ~np.isnan(patterns), np.nan_to_num(patterns)
    model = np.full(patterns.shape[1], 0.4), np.full(patterns.shape[1], most_wrong), 0.1
    for _ in range(rounds):
        bad = posterior(patterns, model) * counts
        rate = lambda w: np.clip((w[:, None] * yes * voted).sum(0) / np.maximum((w[:, None] * voted).sum(0), 1e-9), 1e-4, 1 - 1e-4)
        model = rate(bad), np.minimum(rate(counts - bad), most_wrong), float(np.clip(bad.sum() / max(1, counts.sum()), 1e-4, 0.5))
    return model


def posterior(patterns: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Chance of the fault for each row of votes."""
    faulty, sound, share = model
    voted, yes = ~np.isnan(patterns), np.nan_to_num(patterns) == 1
    chance = lambda p: np.exp(np.where(voted, np.log(np.where(yes, p, 1 - p)), 0).sum(axis=1))
    bad, good = share * chance(faulty), (1 - share) * chance(sound)
    return bad / (bad + good)


def fit_scorer(rows: list[np.ndarray], targets: np.ndarray, rounds: int = 40, rate: float = 3.0) -> np.ndarray:
    """Logistic regression on the presence of hashed features, scaled to length one.

    Texts with fewer than ``FEW_FEATURES`` are scaled as if they had as many: they prove less.

    Returns the weights and, last, the intercept.
    """
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    if not rows:
        return weights
    sizes, features = np.array([len(row) for row in rows]), np.concatenate(rows)
    scale, starts = 1 / np.sqrt(np.maximum(FEW_FEATURES, sizes)), np.cumsum(sizes) - sizes
    for _ in range(rounds):
        sums = np.add.reduceat(np.append(weights[features], 0), starts) * (sizes > 0)
        wrong = 1 / (1 + np.exp(-np.clip(sums * scale + weights[-1], -50, 50))) - targets
        slope = np.append(np.bincount(features, np.repeat(wrong * scale, sizes), minlength=FEATURES), wrong.sum()) / len(rows)
        squares += slope ** 2
        weights -= rate * slope / np.sqrt(squares)
    return weights


def classify_quality(docs: DataFrame, labels: DataFrame, most_examples: int = 4_000, reject_from: float = 0.75) -> DataFrame:
    """Add ``junk``, ``toxic`` (chances from 0 to 1) and ``kept`` to every row of ``docs``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) may be empty or hold nulls; its rows
    are one more labeller.  The accuracies of the labellers come from the votes on all
    documents.  A sample of ``most_examples`` documents, chosen by a hash of the id and
    with labelled ones first, trains the word lists and the scorer.  A document's chance of
    a fault is the scorer's or that of its own votes, whichever is higher; from ``reject_from`` on it is not kept.
    Null and empty texts have no words and are junk.  Input columns of these names are replaced.
    """
    spark = docs.sparkSession
    known = labels.groupBy("doc_id").agg((1 - F.min("quality")).alias("junk_label"), F.max("toxic").alias("toxic_label"))
    sample = materialize(docs.select("doc_id").join(known.withColumn("known", F.lit(1)), "doc_id", "left")
                         .orderBy(F.col("known").desc_nulls_last(), F.xxhash64("doc_id"), "doc_id")
                         .limit(most_examples).drop("known").dropDuplicates(["doc_id"]), "sample")

    chosen = materialize(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "junk_label", "toxic_label"), "examples")

    @F.arrow_udf("struct<words:array<long>,stems:array<long>>")
    def distinct(texts: pa.Array) -> pa.Array:
        found = [[np.unique(hashes).view(np.int64) for hashes in both] for both in _hashed(texts)]
        lists = [pa.array([row[i] for row in found], pa.list_(pa.int64())) for i in (0, 1)]
        return pa.StructArray.from_arrays(lists, names=["words", "stems"])

    known_rows = chosen.filter("toxic_label is not null").select(distinct("text").alias("hashed"), "toxic_label").select("hashed.*", "toxic_label").toArrow()
    rows = list(zip(_arrays(known_rows["words"]), _arrays(known_rows["stems"]), known_rows["toxic_label"].to_pylist(), strict=True))
    lexicon = learn_lexicon(rows)
    del known_rows, rows
    insults = np.concatenate([words for _, words, _ in hash_words(pa.array(INSULTS), True)])

    names = [name for fault in FAULTS.values() for name in fault if not name.endswith("_label")]

    @F.arrow_udf("struct<" + ",".join(f"{n}:int" for n in names) + ">")
    def vote(texts: pa.Array) -> pa.Array:
        votes = [_votes(text.as_py() or "", *both, lexicon, insults) for text, both in zip(texts, _hashed(texts), strict=True)]
        return pa.StructArray.from_arrays([pa.array([v[i] for v in votes], pa.int32()) for i in range(len(names))], names=names)

    voted = docs.select("doc_id", vote("text").alias("votes")).join(known, "doc_id", "left").select("votes.*", "junk_label", "toxic_label")
    counted = voted.groupBy(*voted.columns).agg(F.count("*").alias("n")).toPandas()

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([_features(*both) for both in _hashed(texts)], pa.list_(pa.int32()))

    examples = (chosen.select(vote("text").alias("votes"), present("text").alias("features"), "junk_label", "toxic_label")
                .select("votes.*", "features", "junk_label", "toxic_label").toArrow())
    features = [row.values.to_numpy() for row in examples["features"]]
    models, scorers = {}, {}
    for fault, own in FAULTS.items():
        models[fault] = estimate_accuracies(counted[list(own)].to_numpy(float), counted["n"].to_numpy(float))
        votes = examples.select(list(own)).to_pandas().to_numpy(float)
        scorers[fault] = fit_scorer(features, posterior(votes, models[fault]))
    shared = spark.sparkContext.broadcast({fault: w.astype(np.float32) for fault, w in scorers.items()})

    @F.arrow_udf("struct<junk:double,toxic:double>")
    def score(texts: pa.Array) -> pa.Array:
        found = {fault: [] for fault in FAULTS}
        for text, (words, stems) in zip(texts, _hashed(texts), strict=True):
            own, votes = _features(words, stems), dict(zip(names, _votes(text.as_py() or "", words, stems, lexicon, insults), strict=True))
            for fault, weights in shared.value.items():
                margin = weights[own].sum() / np.sqrt(max(FEW_FEATURES, len(own))) + weights[-1]
                cast = np.array([[votes.get(name) for name in FAULTS[fault]]], dtype=float)
                chance = max(1 / (1 + np.exp(-np.clip(margin, -50, 50))), posterior(cast, models[fault])[0])
                found[fault].append(float(chance) if len(words) else float(fault == "junk"))
        return pa.StructArray.from_arrays([pa.array(found[f], pa.float64()) for f in FAULTS], names=list(FAULTS))

    scored = docs.withColumn("_scores", score("text"))
    return (scored.withColumns({fault: F.col("_scores")[fault] for fault in FAULTS}).drop("_scores")
            .withColumn("kept", (F.col("junk") < reject_from) & (F.col("toxic") < reject_from)))


def documents_by_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chances of junk and of insults for all documents, and which to keep."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    return classify_quality(docs.select("doc_id", "text"), labels).select("doc_id", "junk", "toxic", "kept")
