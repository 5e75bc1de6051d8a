"""Quality rules as a decision list that is learned from labelled statistics.

Sequential covering: grow a conjunction of thresholds that separates bad documents from
good ones, prune it on rows held back, keep it if it is precise, take away what it
covers, and begin again.  The list becomes one conditional expression that Spark
evaluates in order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.tokens import WORD, words_of
from ferrule.sources.tables import materialize, read_table

SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"[A-Z]"
WINDOW = 5


class Test(NamedTuple):
    """One threshold of a rule: the share ``name`` is above or at most ``bound``."""

    name: str
    above: bool
    bound: float

    def column(self) -> Column:
        return F.col(self.name) > self.bound if self.above else F.col(self.name) <= self.bound


SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_lines_share": ("n_dup_lines", "n_lines"),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for an expression that names it many times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text holds more than once."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    joined = lambda x, y, apart: F.zip_with(F.slice(x, 1, F.size(y) - apart), F.slice(y, apart + 1, F.size(y)), lambda a, b: F.xxhash64(a, b))
    pairs = lambda h: _with(joined(h, h, 1), lambda two: joined(two, two, 2))
    windows = lambda h: _with(pairs(h), lambda four: joined(four, h, WINDOW - 1))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        same = lambda s, i, j: F.coalesce(F.get(s, i)["x"] == F.get(s, j)["x"], F.lit(False))
        places = _with(ordered, lambda s: F.sort_array(F.transform(F.filter(
            F.sequence(F.lit(0), F.size(s) - 1), lambda i: same(s, i, i - 1) | same(s, i, i + 1)), lambda i: F.get(s, i)["i"])))
        return _with(places, lambda p: F.aggregate(F.transform(p, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda total, n: total + n))

    distinct = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_with(hashes, lambda h: _with(windows(h), distinct)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text of each row; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    chars = lambda words: F.aggregate(words, F.lit(0), lambda total, word: total + F.length(word))
    counts = _with(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), chars(words).alias("word_chars"), _repeated_words(words).alias("n_repeat_words")))
    by_line = _with(lines, lambda held: F.struct(F.size(held).alias("n_lines"), (F.size(held) - F.size(F.array_distinct(held))).alias("n_dup_lines")))
    found = docs.select("doc_id", counts.alias("words"), by_line.alias("lines"),
                        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"), F.regexp_count(text, F.lit(CAPITAL)).alias("n_capitals"))
    return found.select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words", "n_capitals", "lines.n_lines")])


def _covers(rule: list[Test], values: dict[str, np.ndarray]) -> np.ndarray:
    hit = np.ones(len(next(iter(values.values()))), dtype=bool)
    for test in rule:
        hit &= values[test.name] > test.bound if test.above else values[test.name] <= test.bound
    return hit


def _precision(rule: list[Test], values: dict[str, np.ndarray], bad: np.ndarray, weight: float) -> float:
    """Share of bad rows under the rule, drawn towards the overall share where it covers few."""
    hit = _covers(rule, values)
    return (bad[hit].sum() + weight * bad.mean()) / (hit.sum() + weight)


def learn_rules(rows: list[tuple], names: list[str], min_precision: float = 0.9, max_tests: int = 3,
                thresholds: int = 40, weight: float = 5.0) -> list[list[Test]]:
    """Learn rules that find bad rows from tuples of ``names`` and a last item, 1 if good.

    Two thirds of the rows, in the order given, grow the rules and a third prunes them.
    Without rows, or without bad ones, the list is empty.
    """
    if not rows:
        return []
    table = np.array([[np.nan if x is None else x for x in row] for row in rows], dtype=float)
    table, rules = table[~np.isnan(table).any(axis=1)], []
    bad = table[:, -1] == 0
    grow, prune = np.arange(len(table)) % 3 != 2, np.arange(len(table)) % 3 == 2
    part = lambda rows: {name: table[rows, i] for i, name in enumerate(names)}
    while bad[grow].any() and bad[prune].any():
        values, rule = part(grow), []
        for _ in range(max_tests):
            hit = _covers(rule, values)
            tests = [Test(name, above, float(bound)) for name in names
                     for bound in np.unique(np.quantile(values[name][hit], np.linspace(0, 1, thresholds))) for above in (True, False)]
            gain = lambda test: (_precision([*rule, test], values, bad[grow], weight)
                                 * np.sqrt((_covers([*rule, test], values) & bad[grow]).sum()))
            best = max(tests, key=gain)
            if gain(best) <= (_precision(rule, values, bad[grow], weight) * np.sqrt((hit & bad[grow]).sum()) if rule else 0):
                break
            rule.append(best)
        while len(rule) > 1 and (shorter := max(([t for t in rule if t != left] for left in rule), key=lambda r: _precision(
                r, part(prune), bad[prune], weight))) and _precision(shorter, part(prune), bad[prune], weight) >= _precision(
                rule, part(prune), bad[prune], weight):
            rule = shorter
        if not rule or _precision(rule, part(prune), bad[prune], weight) < min_precision:
            break
        rules.append(rule)
        left = ~_covers(rule, part(slice(None)))
        table, bad, grow, prune = table[left], bad[left], grow[left], prune[left]
    return rules


def first_rule(rules: list[list[Test]]) -> Column:
    """Number of the first rule, from 1, that a row of shares meets; null if none."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for test in rule:
            met &= test.column()
        found = F.when(met, number).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """Keep or reject every document by its text statistics and learned rules.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); a sample of ``most_labels``
    labelled rows, chosen by a hash of the id, fits the rules.  Returns a row for each
    input row: the statistics, ``base_failed`` (under ten words, or over a fifth of them
    in repeated windows), ``rule`` (the first learned rule that it meets) and ``kept``.
    Null and empty texts have no words and fail.
    """
    facts = materialize(text_statistics(docs).withColumns({name: F.try_divide(*parts) for name, parts in SHARES.items()}), "statistics")
    known = (facts.join(labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    rules = learn_rules([tuple(row) for row in known.select(*SHARES, "quality").collect()], list(SHARES))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (facts.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def documents_by_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict for all documents, with rules learned from the label table."""
    judged = judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
