"""Social posts as a table: word and character statistics over all post texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.text import whitespace_tokens
from ferrule.operators.forests import chain_ends
from ferrule.operators.text import char_count as char_count_op
from ferrule.operators.text import word_count as word_count_op
from ferrule.operators.text import word_count_sorted as word_count_sorted_op
from ferrule.session import scratch_path
from ferrule.sources.tables import materialize, read_table
from ferrule.sources.text import read_key_value_lines, write_lines


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_posts").select("text")


def word_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace-token counts over all post texts; written as word<TAB>n lines and read back."""
    counts = word_count_op(_texts(spark, base_dir), "text")
    path = out_dir or scratch_path(spark, "word-count")
    write_lines(counts, path, ["word", "n"])
    return read_key_value_lines(spark, path, "word string, n bigint")


WORD_COUNT_SQL = r"""
SELECT w AS word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS w FROM feed_posts)
GROUP BY w
"""


def char_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Code-point counts over all post texts, line ends excluded; written as ch<TAB>n lines."""
    counts = materialize(char_count_op(_texts(spark, base_dir), "text"), "char-count")
    write_lines(counts, out_dir or scratch_path(spark, "char-count-text"), ["ch", "n"])
    return counts


CHAR_COUNT_SQL = r"""
SELECT ch, count(*) AS n
FROM (SELECT unnest(string_split(regexp_replace(text, '\r?\n', '', 'g'), '')) AS ch FROM feed_posts)
WHERE ch <> '' GROUP BY ch
"""


def word_count_sorted(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      show: int = 10) -> DataFrame:
    """Word-character-run counts in word order with ``pos``.

    Writes word<TAB>n lines sorted by word, prints the first ``show`` words and the
    vocabulary size to standard error.
    """
    import sys

    result = materialize(word_count_sorted_op(_texts(spark, base_dir), "text"), "word-count-sorted")
    ordered = result.repartitionByRange("pos").sortWithinPartitions("pos")
    write_lines(ordered, out_dir or scratch_path(spark, "word-count-sorted-text"), ["word", "n"])
    if show:
        head = [r.word for r in result.filter(F.col("pos") <= show).orderBy("pos").collect()]
        size = result.count()
        print(f"first {show} words: {head}; vocabulary size: {size}", file=sys.stderr)
    return result.select("word", "n", "pos")


WORD_COUNT_SORTED_SQL = r"""
WITH c AS (SELECT w AS word, count(*) AS n
           FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}\p{Pc}]+')) AS w FROM feed_posts) GROUP BY w)
SELECT word, n, row_number() OVER (ORDER BY word) AS pos FROM c
"""


def approx_distinct_words_by_lang(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct whitespace words per post language (null is its own group).

    HyperLogLog++ sketches merge map-side, so no word is shuffled.
    """
    posts = read_table(spark, base_dir, "feed_posts").select("lang", "text")
    words = posts.select("lang", F.explode(whitespace_tokens("text")).alias("w"))
    return words.groupBy("lang").agg(F.approx_count_distinct("w", rsd).alias("approx_words"))


def retweet_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every original post spread: its direct and indirect retweets, their depth and users."""
    posts = read_table(spark, base_dir, "feed_posts").filter("retweet_of is not null and post_id is not null")
    retweets = materialize(posts.select("post_id", "retweet_of", "user_handle").dropDuplicates(["post_id"]), "retweets")
    ends = chain_ends(retweets.select(F.col("post_id").alias("node"), F.col("retweet_of").alias("next")))
    by_user = (ends.join(retweets.withColumnRenamed("post_id", "node"), "node").groupBy(F.col("end").alias("root_id"), "user_handle")
               .agg(F.count("*").alias("retweets"), F.max("steps").alias("depth")))
    return by_user.groupBy("root_id").agg(F.sum("retweets").alias("retweets"), F.max("depth").cast("int").alias("depth"),
                                          F.count("user_handle").alias("users"))


RETWEET_CASCADES_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT post_id, retweet_of, user_handle FROM feed_posts WHERE retweet_of IS NOT NULL),
d AS (SELECT DISTINCT retweet_of AS root_id FROM p WHERE retweet_of NOT IN (SELECT post_id FROM p)),
r AS (SELECT root_id, post_id, user_handle, 1 AS steps FROM p JOIN d ON retweet_of = root_id
      UNION ALL SELECT r.root_id, p.post_id, p.user_handle, steps + 1 FROM r JOIN p ON p.retweet_of = r.post_id)
SELECT root_id, count(*) AS retweets, CAST(max(steps) AS INTEGER) AS depth, count(DISTINCT user_handle) AS users FROM r GROUP BY root_id
"""
