"""Removal of passages that many documents share, by content-defined chunks of lines.

A text is cut into lines, and long lines again after each sentence.  Each line has a
hash.  Lines that recur in the corpus form chunks; a chunk ends where lines stop
recurring, where the next line recurs another number of times, where the two lines occur
together less often than each does, or where a rolling hash of both says so.  All of
these are the same wherever the two lines stand, so a passage is cut alike everywhere,
also next to another one or to its own copy.  A chunk that occurs again is removed after
its bytes have been compared with those of the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.llm.tokens import WORD, document_key
from ferrule.sources.tables import materialize, read_table

LINE = r"[^\n]*?(?:[.!?]\x20|\n|\z)"
SHORT_LINE = 20
CUT_ONE_IN = 32
KEY = ["own_id", "text_key"]


def _lines(text: Column) -> Column:
    """The lines of a text with what ends them; joined, they are the text again."""
    return F.filter(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LINE), F.lit(0)), lambda line: line != "")


def _recurring_chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """For each document, the chunks that occur more than once, in runs of ``min_words``
    or more, in which each line recurs together with the one before it: first and last line, and whether this is the chunk's first occurrence."""
    hashed = F.filter(F.transform(_lines(F.col("text")), lambda line, i: F.struct(
        i.alias("at"), (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words"),
        F.when(F.length(line) >= SHORT_LINE, F.xxhash64(F.btrim(line, F.lit(" \n")))).alias("hash"))),
        lambda line: line["hash"].isNotNull())
    lines = materialize(docs.select(*document_key(F.col("doc_id"), F.col("text")), hashed.alias("lines"))
                        .groupBy(*KEY).agg(F.any_value("lines").alias("lines"))
                        .select(*KEY, F.transform("lines", lambda line, i: line.withField(
                            "pair", F.xxhash64(F.get("lines", i - 1)["hash"], line["hash"]))).alias("lines")), "lines")
    counts = (lines.select(F.explode(F.concat("lines.hash", "lines.pair")).alias("hash")).groupBy("hash").agg(F.count("*").alias("times"))
              .filter("times > 1"))
    own = Window.partitionBy(*KEY).orderBy("i")
    before = lambda c: F.lag(c).over(own)
    gap = (F.coalesce(F.col("i") != before("i") + 1, F.lit(True)) | F.col("together").isNull()).cast("int")
    cut = ((F.col("gap") == 1) | (F.col("times") != before("times")) | (F.col("together") < F.col("times"))
           | (F.pmod(F.xxhash64(before("hash"), "hash"), F.lit(CUT_ONE_IN)) == 0))
    chunks = materialize(
        lines.select(*KEY, F.posexplode("lines").alias("i", "line")).select(*KEY, "i", "line.*").join(counts, "hash")
        .join(counts.select(F.col("hash").alias("pair"), F.col("times").alias("together")), "pair", "left")
        .withColumn("gap", gap).withColumn("run", F.sum("gap").over(own))
        .withColumn("chunk", F.sum(cut.cast("int")).over(own))
        .withColumn("run_words", F.sum("words").over(Window.partitionBy(*KEY, "run")))
        .groupBy(*KEY, "chunk", "run_words").agg(
            F.min("at").alias("first"), F.max("at").alias("last"),
            F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "hash")))["hash"]).alias("name"))
        .filter(F.col("run_words") >= min_words), "chunks")
    origins = (chunks.groupBy("name").agg(F.count("*").alias("times"), F.min(F.struct(*KEY, "first")).alias("origin"))
               .filter("times > 1").drop("times"))
    return chunks.join(origins, "name").select(
        *KEY, "name", "first", "last", (F.struct(*KEY, "first") == F.col("origin")).alias("is_origin"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Remove from ``text`` every passage that an earlier document (by ``doc_id``) holds.

    A passage is a run of lines that recur together, with at least ``min_words`` words; shorter ones,
    such as a common heading or license line, stay, and so do very short lines at the edge
    of a passage.  Returns every input row with its
    columns; ``text`` is shortened, and ``removed_words`` is added (after dropping an
    input column of that name).  All other characters of the text stay as they are.  Null and empty texts are
    returned as they came.  Repeated rows, with the same id and text, count as one
    document and all get the same result; a null id comes before all others.
    """
    docs = docs.drop("removed_words")
    spans = _recurring_chunks(docs, min_words).groupBy(*KEY).agg(F.collect_list(F.struct("first", "last", "name", "is_origin")).alias("spans"))
    whole = docs.select(*document_key(F.col("doc_id"), F.col("text")), F.struct(*docs.columns).alias("doc"))
    cut = materialize(whole.join(spans, KEY, "left").select(
        *KEY, F.col("doc").withField("text", F.when(F.col("doc.text").isNotNull(), F.lit(""))).alias("doc"),
        F.when(F.col("spans").isNull(), F.array(F.coalesce("doc.text", F.lit("")))).otherwise(_lines(F.col("doc.text"))).alias("lines"),
        "spans"), "cut-texts")

    def content(span: Column) -> Column:
        return F.array_join(F.slice("lines", span["first"] + 1, span["last"] - span["first"] + 1), "")

    passages = cut.select(*KEY, "lines", F.explode("spans").alias("span")).select(
        *KEY, "span.*", F.btrim(content(F.col("span")), F.lit(" \n")).alias("bytes"))
    originals = passages.filter("is_origin").select("name", F.col("bytes").alias("original")).dropDuplicates(["name"])
    others = materialize(passages.filter("not is_origin").join(originals, "name", "left")
                         .filter(~F.col("bytes").eqNullSafe(F.col("original")))
                         .groupBy(*KEY).agg(F.collect_set("first").alias("differing")), "differing")

    judged = cut.join(others, KEY, "left").select("doc", "lines", F.filter(
        F.coalesce("spans", F.array()), lambda s: ~s["is_origin"] & ~F.coalesce(F.array_contains("differing", s["first"]), F.lit(False))).alias("gone"))
    left = F.filter("lines", lambda line, i: ~F.exists("gone", lambda s: i.between(s["first"], s["last"])))
    words = F.aggregate("gone", F.lit(0), lambda total, s: total + F.regexp_count(content(s), F.lit(WORD)))
    return judged.select(
        F.when(F.col("doc.text").isNull(), F.col("doc")).otherwise(F.col("doc").withField("text", F.array_join(left, ""))).alias("doc"),
        words.cast("long").alias("removed_words")).select("doc.*", "removed_words")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one holds."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents"))
