"""Mixing of sources to target shares, exact to the word where lengths allow.

Targets follow from the sources' weights.  A source gives whole repeats of all its
documents while they fit its target.  For what remains it counts documents by exact
length, takes the same share of every length, and fills the small rest by a bounded
knapsack over the lengths.  A seeded hash picks which documents of a length are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.llm.tokens import word_count
from ferrule.sources.tables import materialize, read_table

SALTS = 64
KNAPSACK_WORDS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3) -> DataFrame:
    """Share the sum of ``source_size`` among sources (``is_null``, ``source``).

    Weights go to the sources in order, repeating; no target exceeds ``most_repeats``
    times its source, and what is above goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy("is_null", "source")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    weighted = materialize(sizes.select("*", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most")), "sources")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        held = F.col("most") <= F.col("weight") * level
        row = weighted.agg(F.sum(F.when(held, F.col("most")).otherwise(0)).alias("given"),
                           F.sum(F.when(held, 0).otherwise(F.col("weight"))).alias("open"), F.count_if(held).alias("full")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - row["given"]) / row["open"]
    return weighted.select("is_null", "source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _fill(lengths: list[int], free: list[int], budget: int) -> dict[int, int]:
    """Choose at most ``free[i]`` documents of ``lengths[i]``, close below ``budget``."""
    steps, reach = [], 1
    mask = (1 << (budget + 1)) - 1
    for length, left in zip(lengths, free, strict=True):
        part = 1
        while left and length * part <= budget:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= (reach << (length * part)) & mask
            left, part = left - part, part * 2
        if reach >> budget & 1:
            break
    at, chosen = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> at & 1:
            at -= length * part
            chosen[length] = chosen.get(length, 0) + part
    return chosen


def _take_by_length(counts: pd.DataFrame) -> pd.DataFrame:
    """For one source: how many documents of each length its target takes."""
    counts = counts.sort_values("size").reset_index(drop=True)
    target, total = counts["target"].iloc[0], int(counts["source_size"].iloc[0])
    repeats = int(target // total)
    budget = round(target - repeats * total)
    counts["repeats"], counts["taken"] = repeats, (counts["documents"] * (budget / total)).astype("int64")
    rest = budget - int((counts["taken"] * counts["size"]).sum())
    for i in reversed(counts.index[counts["size"] <= rest]):  # long ones first, until the knapsack can finish
        if rest <= KNAPSACK_WORDS:
            break
        size = counts.at[i, "size"]
        more = min(counts.at[i, "documents"] - counts.at[i, "taken"], -((KNAPSACK_WORDS - rest) // size), rest // size)
        counts.at[i, "taken"] += more
        rest -= int(more * size)
    if 0 < rest <= KNAPSACK_WORDS:
        free = counts["documents"] - counts["taken"]
        chosen = _fill(counts["size"].tolist(), free.tolist(), rest)
        counts["taken"] += counts["size"].map(chosen).fillna(0).astype("int64")
    return counts[["is_null", "source", "size", "repeats", "taken"]]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, seed: int = 7) -> DataFrame:
    """Say how many words of each document the mix of sources takes.

    The size of a document is its number of words.  Sources count in the order of their
    code points, the null source last, and get ``weights`` in turn; together they take as
    many words as there are.  Returns a row for each input row: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` (of the source), ``taken``, a multiple of
    ``size`` with repeats counted, and ``text_key``, a hash of the text.  A null or empty text takes nothing.  Rows with the
    same id, source and size are interchangeable.  Reruns agree.
    """
    salt = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SALTS))
    sized = materialize(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("source").isNull().alias("is_null"), F.coalesce("source", F.lit("")).alias("source"),
        word_count(F.col("text")).alias("size")).withColumn("salt", salt), "sizes")
    group = ["is_null", "source", "size"]
    salted = materialize(sized.groupBy(*group, "salt").agg(F.count("*").alias("documents")), "lengths")
    targets = materialize(source_targets(salted.groupBy("is_null", "source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, most_repeats), "targets")
    lengths = salted.filter("size > 0").groupBy(*group).agg(F.sum("documents").alias("documents")).join(targets, ["is_null", "source"])
    taken = lengths.groupBy("is_null", "source").applyInPandas(
        _take_by_length, "is_null boolean, source string, size long, repeats long, taken long")

    before = F.sum("documents").over(Window.partitionBy(*group).orderBy("salt").rowsBetween(Window.unboundedPreceding, -1))
    shares = materialize(salted.withColumn("before", F.coalesce(before, F.lit(0))).join(taken, group)
                         .select(*group, "salt", "repeats", (F.col("taken") - F.col("before")).alias("first")), "shares")
    place = F.row_number().over(Window.partitionBy(*group, "salt").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))
    copies = F.col("repeats") + (F.col("place") <= F.col("first")).cast("long")
    return (sized.withColumn("place", place).join(shares, [*group, "salt"], "left").join(targets, ["is_null", "source"])
            .select("doc_id", F.when(~F.col("is_null"), F.col("source")).alias("source"), "size", "source_size", "target",
                    (F.col("size") * F.coalesce(copies, F.lit(0))).alias("taken"), "text_key"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents with weights 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, base_dir, "documents"))
