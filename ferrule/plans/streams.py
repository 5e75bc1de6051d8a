"""Stream jobs over the post feed and the trip feed.

Each job reads its table as a file stream (files already present, then any that
arrive), watermarks on event time with a delay longer than the lateness the feed
allows, and writes to a table under the checkpoint folder with its own stream
checkpoint.  The registered functions run the stream over the available files
(``availableNow``) and return the batch view of the written table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.text import distinct_words, lower_word_tokens, space_pieces
from ferrule.session import scratch_path, session_setting
from ferrule.sources.tables import materialize, stream_table
from ferrule.streaming.sinks import (append_to_folders, append_to_table, on_local_disk, print_heads, read_latest,
                                     read_open_aggregates, upsert_to_table, write_folders)
from ferrule.streaming.windows import epoch_millis, event_time, sliding_ending_on_ticks, tumbling

# Posts arrive up to about six hours late; trips up to a week.
POST_LATENESS = "7 hours"
TRIP_LATENESS = "8 days"
# Keywords the post filter looks for.
KEYWORDS = ("goal", "train", "rain")


def _utc(spark: SparkSession):
    """Inside this context, wall-clock columns are read as UTC."""
    return session_setting(spark, "spark.sql.session.timeZone", "UTC")


def _run_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_path(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


def post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post feed as a stream with an event-time column ``ts`` and a watermark."""
    posts = stream_table(spark, base_dir, "feed_posts")
    with _utc(spark):
        return posts.withColumn("ts", event_time("created_at")).withWatermark("ts", POST_LATENESS)


# ------------------------------------------------------------------------- operators

def filter_posts(posts: DataFrame, lang: str | None = "en", keywords=KEYWORDS) -> DataFrame:
    """Posts in ``lang`` whose lower-cased word tokens include any keyword."""
    out = posts
    if lang is not None:
        out = out.filter(F.col("lang") == lang)
    words = [k.lower() for k in keywords]
    if words:
        out = out.filter(F.arrays_overlap(lower_word_tokens("text"), F.array(*[F.lit(w) for w in words])))
    return out


def windowed_word_counts(posts: DataFrame, window) -> DataFrame:
    """``(window, word, n)``: single-space pieces counted per event-time window."""
    words = posts.select(window.alias("window"), F.explode(space_pieces("text")).alias("word"))
    return words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("n"))


def _flatten_window(df: DataFrame) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     *[c for c in df.columns if c != "window"])


# ------------------------------------------------------------------------------ jobs

def post_stream_filter(spark: SparkSession, base_dir: str, lang: str = "en", keywords=KEYWORDS) -> DataFrame:
    """English posts mentioning a keyword, appended to a table as they arrive."""
    table, ckpt = _run_dirs(spark, "post-stream-filter")
    kept = filter_posts(post_stream(spark, base_dir), lang, keywords)
    append_to_table(kept.select("post_id", "created_at", "lang", "text"), table, ckpt)
    return spark.read.parquet(table)


POST_STREAM_FILTER_SQL = r"""
SELECT post_id, created_at, lang, text FROM feed_posts
WHERE lang = 'en' AND len(list_intersect(
  list_transform(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}\p{Pc}]+'), lambda x: lower(x)), ['goal', 'train', 'rain'])) > 0
"""


def post_stream_word_count(spark: SparkSession, base_dir: str, seconds: int = 10) -> DataFrame:
    """Per 10-second window, word counts of the filtered posts.

    Every finished window is written once, as JSON lines of word and count, to a folder of
    its own, named by the window end in epoch milliseconds.  Windows that late posts may
    still change are read from the query's state and written beside, anew in each run.
    The same rows go to a table, which is what is returned.
    """
    folders, ckpt = _run_dirs(spark, "post-stream-word-count")
    table = f"{folders}-rows"
    kept = filter_posts(post_stream(spark, base_dir))
    counts = windowed_word_counts(kept, tumbling("ts", seconds))
    finished = counts.select(epoch_millis("window.end").alias("window_end_ms"), "word", "n")
    append_to_folders(finished, f"{table}/finished", folders, ckpt, "window_end_ms")
    still_open = read_open_aggregates(spark, ckpt).select(epoch_millis("window.end").alias("window_end_ms"), "word", F.col("count").alias("n"))
    still_open.write.mode("overwrite").parquet(f"{table}/open")
    schema = "window_end_ms bigint, word string, n bigint"
    still_open = spark.read.schema(schema).parquet(f"{table}/open")
    write_folders(still_open, f"{folders}-open", "window_end_ms", on_local_disk(still_open))
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)
    end = F.timestamp_millis("window_end_ms")
    return rows.select((end - F.make_interval(secs=F.lit(seconds))).alias("window_start"), end.alias("window_end"), "word", "n")


def _window_sql(ts: str, seconds: int, kind: str) -> str:
    start = f"make_timestamp(CAST(floor(epoch_us({ts}) / {seconds * 1000000}) AS BIGINT) * {seconds * 1000000})"
    return start if kind == "start" else f"({start} + INTERVAL {seconds} SECOND)"


POST_STREAM_WORD_COUNT_SQL = r"""
WITH f AS (""" + POST_STREAM_FILTER_SQL + r"""),
w AS (SELECT """ + _window_sql("created_at", 10, "start") + " AS window_start, " + _window_sql("created_at", 10, "end") + r""" AS window_end,
             unnest(string_split(text, ' ')) AS word FROM f)
SELECT window_start, window_end, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL
"""


def post_stream_words_by_length(spark: SparkSession, base_dir: str, seconds: int = 5,
                                show_rows: int = 5) -> DataFrame:
    """Per 5-second window and word length, the window's words sorted and comma-joined.

    The stream keeps one count per (window, length, word); the joined text is built when
    the table is read, from distinct words repeated by their counts.  The first
    ``show_rows`` lengths of every window are printed.
    """
    table, ckpt = _run_dirs(spark, "post-stream-words-by-length")
    posts = post_stream(spark, base_dir)
    words = posts.select(tumbling("ts", seconds).alias("window"), F.explode(space_pieces("text")).alias("word"))
    counts = (words.groupBy("window", F.length("word").alias("length"), "word")
              .agg(F.count(F.lit(1)).alias("n")))
    upsert_to_table(_flatten_window(counts), table, ckpt)
    latest = read_latest(spark, table, ["window_start", "window_end", "length", "word"],
                         "window_start timestamp, window_end timestamp, length int, word string, n bigint")
    joined = materialize(words_joined(latest), "words-by-length")
    print_heads(joined.select("window_start", "length", "words"), "window_start", show_rows)
    return joined


def words_joined(counts: DataFrame) -> DataFrame:
    """``(window_start, window_end, length, words)`` from per-word counts."""
    grouped = counts.groupBy("window_start", "window_end", "length").agg(
        F.array_sort(F.collect_list(F.struct("word", "n"))).alias("ws"))
    expanded = F.flatten(F.transform("ws", lambda x: F.array_repeat(x["word"], x["n"].cast("int"))))
    return grouped.select("window_start", "window_end", F.col("length").cast("int"),
                          F.array_join(expanded, ",").alias("words"))


POST_STREAM_WORDS_BY_LENGTH_SQL = r"""
WITH w AS (SELECT """ + _window_sql("created_at", 5, "start") + " AS window_start, " + _window_sql("created_at", 5, "end") + r""" AS window_end,
             unnest(string_split(text, ' ')) AS word FROM feed_posts)
SELECT window_start, window_end, CAST(length(word) AS INTEGER) AS length, string_agg(word, ',' ORDER BY word) AS words
FROM w WHERE word <> '' GROUP BY ALL
"""


def post_stream_sliding_tokens(spark: SparkSession, base_dir: str, length: int = 10, slide: int = 3) -> DataFrame:
    """Every ``slide`` seconds, word counts of the posts of the last ``length`` seconds.

    All windows start and end on multiples of a shorter span.  The stream counts words in
    those spans, so that its state holds a word once and not in every window that overlaps.
    """
    table, ckpt = _run_dirs(spark, "post-stream-sliding-tokens")
    posts = post_stream(spark, base_dir)
    counts = _flatten_window(windowed_word_counts(posts, tumbling("ts", math.gcd(length, slide))))
    upsert_to_table(counts, table, ckpt)
    spans = read_latest(spark, table, ["window_start", "window_end", "word"],
                        "window_start timestamp, window_end timestamp, word string, n bigint")
    windows = spans.select(sliding_ending_on_ticks("window_start", length, slide).alias("window"), "word", "n")
    return _flatten_window(windows.groupBy("window", "word").agg(F.sum("n").alias("n")))


def _sliding_sql(length: int, slide: int) -> str:
    us = 1000000
    return f"""SELECT make_timestamp((k * {slide} - {length}) * {us}) AS window_start,
       make_timestamp(k * {slide} * {us}) AS window_end, p.*
FROM feed_posts p, range(CAST(floor(epoch_us(created_at) / ({slide} * {us})) AS BIGINT) + 1,
                          CAST(floor((epoch_us(created_at) + {length} * {us}) / ({slide} * {us})) AS BIGINT) + 1) AS t(k)
WHERE epoch_us(created_at) >= (k * {slide} - {length}) * {us} AND epoch_us(created_at) < k * {slide} * {us}"""


POST_STREAM_SLIDING_TOKENS_SQL = """
WITH w AS (""" + _sliding_sql(10, 3) + """),
t AS (SELECT window_start, window_end, unnest(string_split(text, ' ')) AS word FROM w)
SELECT window_start, window_end, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL
"""


def post_stream_window_join(spark: SparkSession, base_dir: str, length: int = 10,
                            left_slide: int = 3, right_slide: int = 2) -> DataFrame:
    """Join two sliding windows of the post stream on user handle where windows end together.

    Both sides are watermarked streams; joining on the window itself lets Spark drop join
    state once the watermark passes a window's end.  Only ends that both slides share can
    meet, so both sides slide by their least common multiple.
    """
    slide = math.lcm(left_slide, right_slide)
    table, ckpt = _run_dirs(spark, "post-stream-window-join")
    left = post_stream(spark, base_dir).select(
        sliding_ending_on_ticks("ts", length, slide).alias("window"), "user_handle",
        F.col("post_id").alias("left_post_id"))
    right = post_stream(spark, base_dir).select(
        sliding_ending_on_ticks("ts", length, slide).alias("window"), "user_handle",
        F.col("post_id").alias("right_post_id"))
    joined = left.join(right, on=["window", "user_handle"], how="inner")
    out = joined.select(F.col("window.end").alias("window_end"), "user_handle", "left_post_id", "right_post_id")
    append_to_table(out, table, ckpt)
    return spark.read.parquet(table)


POST_STREAM_WINDOW_JOIN_SQL = """
WITH l AS (""" + _sliding_sql(10, 3) + """), r AS (""" + _sliding_sql(10, 2) + """)
SELECT l.window_end, l.user_handle, l.post_id AS left_post_id, r.post_id AS right_post_id
FROM l JOIN r ON l.window_end = r.window_end AND l.user_handle = r.user_handle
"""


def post_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id; re-deliveries are dropped and a restart adds no duplicate.

    Deduplicating on (post_id, created_at) under the watermark lets Spark evict a post's
    state once it is older than the lateness bound; a copy arriving even later is dropped
    as late data rather than emitted twice.
    """
    table, ckpt = _run_dirs(spark, "post-stream-dedup")
    posts = post_stream(spark, base_dir)
    unique = posts.dropDuplicates(["post_id", "ts"]).drop("ts")
    append_to_table(unique, table, ckpt)
    return spark.read.parquet(table)


POST_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM feed_posts"


def line_stream_word_count(spark: SparkSession, base_dir: str, seconds: int = 3, show_rows: int = 5) -> DataFrame:
    """Word counts per 3-second window of arrival time over the lines of arriving files.

    Files may come in another order than their posts, as late as posts themselves may.
    """
    table, ckpt = _run_dirs(spark, "line-stream-word-count")
    posts = stream_table(spark, base_dir, "feed_posts")
    with _utc(spark):
        lines = (posts.select(event_time("received_at").alias("ts"), F.explode(F.split("text", "\n")).alias("line"))
                 .withWatermark("ts", POST_LATENESS))
    words = lines.select(tumbling("ts", seconds).alias("window"), F.explode(space_pieces("line")).alias("word"))
    counts = _flatten_window(words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("n")))
    upsert_to_table(counts, table, ckpt, show_rows=show_rows)
    return read_latest(spark, table, ["window_start", "window_end", "word"],
                       "window_start timestamp, window_end timestamp, word string, n bigint")


LINE_STREAM_WORD_COUNT_SQL = r"""
WITH l AS (SELECT received_at, unnest(string_split(text, chr(10))) AS line FROM feed_posts),
w AS (SELECT """ + _window_sql("received_at", 3, "start") + " AS window_start, " + _window_sql("received_at", 3, "end") + r""" AS window_end,
             unnest(string_split(line, ' ')) AS word FROM l)
SELECT window_start, window_end, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL
"""


def trip_stream_hourly_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trips starting per terminal and hour, from the trip feed as a stream.

    Re-delivered records are dropped by a watermarked de-duplication on (trip id, start),
    then trips are counted per terminal and hour in append mode: each hour is written to
    the table once, when the watermark (a week and a day) has passed its end, so the
    table only ever holds finished hours and a restart from the checkpoint repeats none.
    Hours still open when the input runs out are read from the query's state.
    """
    table, ckpt = _run_dirs(spark, "trip-stream-hourly-starts")
    with _utc(spark):
        trips = (stream_table(spark, base_dir, "bike_trips")
                 .withColumn("ts", event_time("start_date")).withWatermark("ts", TRIP_LATENESS))
    unique = trips.dropDuplicates(["trip_id", "ts"])
    hourly = (unique.groupBy("start_terminal", tumbling("ts", 3600).alias("window"))
              .agg(F.count(F.lit(1)).alias("n")))
    append_to_table(hourly.select("start_terminal", F.col("window.start").alias("window_start"), "n"), table, ckpt)
    finished = spark.read.parquet(table)
    still_open = read_open_aggregates(spark, ckpt).select(
        "start_terminal", F.col("window.start").alias("window_start"), F.col("count").alias("n"))
    return finished.unionByName(still_open)


TRIP_STREAM_HOURLY_STARTS_SQL = """
SELECT start_terminal, make_timestamp(CAST(floor(epoch_us(start_date) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       count(DISTINCT trip_id) AS n
FROM bike_trips GROUP BY ALL
"""


def sessions(posts: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Each user's posts (a stream with event time ``ts``) in sessions parted by ``quiet_minutes`` or more.

    A late post may extend a session or join two.  Posts delivered again count once.
    """
    quiet = f"{quiet_minutes * 60 - 1}.999999 seconds"  # posts exactly quiet_minutes apart are in two sessions
    return (posts.dropDuplicates(["post_id", "ts"]).groupBy("user_handle", F.session_window("ts", quiet).alias("session"))
            .agg(F.max("ts").alias("last_post"), F.count(F.lit(1)).alias("posts"))
            .select("user_handle", F.col("session.start").alias("session_start"), "last_post", "posts"))


def open_sessions(state: DataFrame) -> DataFrame:
    """Sessions that the state of a :func:`sessions` query still holds."""
    return state.select("user_handle", F.col("session_window.start").alias("session_start"), F.col("max").alias("last_post"), F.col("count").alias("posts"))


def post_stream_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's posts in sessions of activity that end after 30 quiet minutes.

    A session is written, once, when no post can change it any more.  Those still open at
    the end of the input are read from the query's state.
    """
    table, ckpt = _run_dirs(spark, "post-stream-sessions")
    append_to_table(sessions(post_stream(spark, base_dir)), table, ckpt)
    return spark.read.parquet(table).unionByName(open_sessions(read_open_aggregates(spark, ckpt, "sessionWindowStateStoreSaveExec")))


POST_STREAM_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT post_id, user_handle, created_at FROM feed_posts),
g AS (SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTE, true) AS begins FROM p
      WINDOW w AS (PARTITION BY user_handle ORDER BY created_at)),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_handle ORDER BY created_at) AS session FROM g)
SELECT user_handle, min(created_at) AS session_start, max(created_at) AS last_post, count(*) AS posts
FROM s GROUP BY user_handle, session
"""


def hourly_word_posts(posts: DataFrame) -> DataFrame:
    """For each clock hour and word, how many ``posts`` (a stream with event time ``ts``) hold the word.

    Posts delivered again count once, and so does a word that a post repeats.
    """
    words = posts.dropDuplicates(["post_id", "ts"]).select(tumbling("ts", 3600).alias("window"), F.explode(distinct_words("text")).alias("word"))
    return words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("posts"))


def rising_words(hours: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour that rose most against the 24 hours before it.

    ``hours`` holds ``hour_start``, ``word`` and ``posts``.  The rise compares the hour's
    posts, plus one, with the hourly mean of the day before, plus one.
    """
    day_before = Window.partitionBy("word").orderBy(F.unix_seconds("hour_start")).rangeBetween(-24 * 3600, -3600)
    best = Window.partitionBy("hour_start").orderBy(F.desc("rise"), "word")
    return (hours.withColumn("before", F.coalesce(F.sum("posts").over(day_before), F.lit(0)))
            .withColumn("rise", 24 * (F.col("posts") + 1) / (F.col("before") + 24))
            .withColumn("pos", F.row_number().over(best)).filter(F.col("pos") <= k)
            .select("hour_start", "pos", "word", "posts", "before", "rise"))


def post_stream_trending(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of every hour that rose most against the day before.

    The word counts of an hour are written, once, when no late post can change them; those
    of hours still open at the end of the input are read from the query's state.
    """
    table, ckpt = _run_dirs(spark, "post-stream-trending")
    counts = hourly_word_posts(post_stream(spark, base_dir))
    append_to_table(counts.select(F.col("window.start").alias("hour_start"), "word", "posts"), table, ckpt)
    still_open = read_open_aggregates(spark, ckpt).select(F.col("window.start").alias("hour_start"), "word", F.col("count").alias("posts"))
    return rising_words(spark.read.parquet(table).unionByName(still_open))


POST_STREAM_TRENDING_SQL = r"""
WITH w AS (SELECT DISTINCT post_id, date_trunc('hour', created_at) AS hour_start,
                  unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}_]+')) AS word FROM feed_posts),
c AS (SELECT hour_start, word, count(*) AS posts FROM w GROUP BY ALL),
b AS (SELECT *, CAST(coalesce(sum(posts) OVER (PARTITION BY word ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS BIGINT) AS before FROM c),
r AS (SELECT *, CAST(24 * (posts + 1) AS DOUBLE) / (before + 24) AS rise FROM b)
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, word) AS INTEGER) AS pos, word, posts, before, rise
FROM r QUALIFY pos <= 10
"""
