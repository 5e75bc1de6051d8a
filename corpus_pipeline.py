"""A training corpus from raw documents: judged, freed of repeats and leaks, and mixed.

Each stage reads what the one before it wrote and returns documents with the same
columns; the last adds how many words of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.contamination import find_leaks
from ferrule.llm.near_duplicates import near_duplicates
from ferrule.llm.repeated_passages import remove_repeated_passages
from ferrule.llm.source_mix import mix_sources
from ferrule.llm.tokens import WORD, document_key
from ferrule.llm.weak_labels import classify_quality
from ferrule.sources.tables import materialize, read_table


def _with_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents that have a verdict, with its columns; one of rows equal in id and text."""
    keyed = docs.select("*", *document_key(F.col("doc_id"), F.col("text")))
    own = verdicts.withColumn("own_id", document_key(F.col("doc_id"), F.col("doc_id"))[0]).drop("doc_id").dropDuplicates(["own_id", "text_key"])
    return keyed.join(own, ["own_id", "text_key"]).dropDuplicates(["own_id", "text_key"]).drop("own_id", "text_key")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and insulting documents."""
    return classify_quality(docs, read_table(spark, sf_dir, "labels")).filter("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that lose all their text."""
    cut = remove_repeated_passages(docs)
    return (cut.filter((F.col("removed_words") == 0) | F.col("text").rlike(WORD))
            .withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates(docs.select("doc_id", "text")).filter("kept").select("doc_id", "text_key")
    return _with_verdicts(docs, kept).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).filter(F.size("leaks") == 0).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the mix of sources takes; ``taken`` counts its words with repeats."""
    taken = mix_sources(docs).filter("taken > 0").select("doc_id", "text_key", "size", "source_size", "target", "taken")
    return _with_verdicts(docs.select("doc_id", "text", "lang", "source", "n_chars"), taken)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
