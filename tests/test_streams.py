"""Stream jobs: several micro-batches equal one batch; a restart repeats nothing."""

import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from ferrule.plans import streams
from ferrule.session import scratch_path
from ferrule.sources.tables import read_table
from ferrule.streaming.sinks import append_to_table, read_latest, read_open_aggregates, upsert_to_table, write_folders


def _split_posts(spark, src_dir, parts):
    """The post table as ``parts`` contiguous slices in row (arrival) order."""
    posts = pq.read_table(os.path.join(src_dir, "feed_posts.parquet"))
    size = -(-posts.num_rows // parts)
    return [posts.slice(i * size, size) for i in range(parts)]


def test_multi_batch_counts_equal_batch_and_restart_is_clean(spark, small_dir):
    land = scratch_path(spark, "landing")
    os.makedirs(land)
    chunks = _split_posts(spark, small_dir, 3)
    schema = read_table(spark, small_dir, "feed_posts").schema
    table, ckpt = scratch_path(spark, "t"), scratch_path(spark, "c")

    def run():
        stream = (spark.readStream.schema(schema).parquet(land)
                  .withColumn("ts", F.col("created_at").cast("timestamp")).withWatermark("ts", "7 hours"))
        counts = streams.windowed_word_counts(stream, streams.tumbling("ts", 10))
        upsert_to_table(streams._flatten_window(counts), table, ckpt)

    for i, chunk in enumerate(chunks):
        # the file stream reads files placed directly in the landing folder
        pq.write_table(chunk, f"{land}/part{i}.parquet")
        run()
    run()  # a restart with nothing new adds nothing
    got = read_latest(spark, table, ["window_start", "window_end", "word"])
    whole = streams.windowed_word_counts(
        read_table(spark, small_dir, "feed_posts").withColumn("ts", F.col("created_at").cast("timestamp")),
        streams.tumbling("ts", 10))
    want = streams._flatten_window(whole)
    assert sorted(tuple(r) for r in got.select("window_start", "window_end", "word", "n").collect()) == \
        sorted(tuple(r) for r in want.collect())


def test_dedup_append_restart_adds_no_duplicate(spark, small_dir):
    land = scratch_path(spark, "landing-dedup")
    os.makedirs(land)
    posts = read_table(spark, small_dir, "feed_posts")
    schema = posts.schema
    raw = pq.read_table(os.path.join(small_dir, "feed_posts.parquet"))
    pq.write_table(raw, f"{land}/a.parquet")
    table, ckpt = scratch_path(spark, "dt"), scratch_path(spark, "dc")

    def run():
        s = (spark.readStream.schema(schema).parquet(land)
             .withColumn("ts", F.col("created_at").cast("timestamp")).withWatermark("ts", "7 hours"))
        append_to_table(s.dropDuplicates(["post_id", "ts"]).drop("ts"), table, ckpt)

    run()
    # the same posts delivered again in a new file
    pq.write_table(raw, f"{land}/b.parquet")
    run()
    out = spark.read.parquet(table)
    assert out.count() == posts.select("post_id").distinct().count()
    assert out.select("post_id").distinct().count() == out.count()


def test_text_file_stream_reads_present_and_new_files(spark):
    from ferrule.streaming.sources import stream_files

    land = scratch_path(spark, "landing-text")
    os.makedirs(land)
    with open(f"{land}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("one two\nthree\n")
    table, ckpt = scratch_path(spark, "tt"), scratch_path(spark, "tc")
    append_to_table(stream_files(spark, land), table, ckpt)
    with open(f"{land}/b.txt", "w", encoding="utf-8") as fh:
        fh.write("four\n")
    append_to_table(stream_files(spark, land), table, ckpt)
    assert sorted(r.value for r in spark.read.parquet(table).collect()) == ["four", "one two", "three"]


def test_console_sink_runs_over_all_rows(spark, small_dir):
    from ferrule.sources.tables import read_table, stream_table
    from ferrule.streaming.sinks import to_console

    query = to_console(stream_table(spark, small_dir, "cup_editions").select("year"), rows=3)
    seen = sum(p["numInputRows"] for p in query.recentProgress)
    assert seen == read_table(spark, small_dir, "cup_editions").count()


def test_late_files_count_and_each_window_has_one_folder(spark):
    import datetime as dt
    import glob

    # made-up posts: three files of one window, the second delivered an hour out of order
    base = scratch_path(spark, "posts")
    os.makedirs(f"{base}/feed_posts.parquet")
    at = dt.datetime(2026, 1, 5, 9, 0, 1)
    for i, shift in enumerate((0, -3600, 1)):
        when = at + dt.timedelta(seconds=shift)
        rows = [(i, when, when, "en", "h", f"train {i}", None)]
        spark.createDataFrame(rows, "post_id long, created_at timestamp_ntz, received_at timestamp_ntz, lang string, "
                              "user_handle string, text string, retweet_of long").write.mode("append").parquet(f"{base}/feed_posts.parquet")
    assert sum(r.n for r in streams.line_stream_word_count(spark, base).collect()) == 6
    before = set(glob.glob(f"{os.path.dirname(base)}/post-stream-word-count-*".replace("file:", "")))
    counts = {(r.window_start, r.word): r.n for r in streams.post_stream_word_count(spark, base).collect()}
    assert len(counts) == 5 and sum(counts.values()) == 6
    (run,) = set(glob.glob(f"{os.path.dirname(base)}/post-stream-word-count-*".replace("file:", ""))) - before
    assert len(glob.glob(f"{run}/table*/window_end_ms=*")) == 2


def test_rows_behind_the_watermark_are_an_error(spark):
    import pytest

    land, table, ckpt = (scratch_path(spark, n) for n in ("late", "late-table", "late-checkpoint"))
    for hour in (20, 10, 1):
        spark.sql(f"SELECT timestamp'2026-01-05 {hour:02}:00:00' AS ts, 'a' AS word").write.mode("append").parquet(land)
        stream = spark.readStream.schema("ts timestamp, word string").parquet(land).withWatermark("ts", "1 hour")
        counts = stream.groupBy(streams.tumbling("ts", 10).alias("window"), "word").count()
        if hour == 20:
            upsert_to_table(counts, table, ckpt)
        else:
            with pytest.raises(RuntimeError, match="later than the watermark"):
                upsert_to_table(counts, table, ckpt)


def test_trending_words_of_posts_in_several_files_and_a_restart(spark):
    # made-up posts: "snow" is new in the second hour, "rain" was there before; the last file is late and holds a copy
    land, table, ckpt = (scratch_path(spark, n) for n in ("trend", "trend-table", "trend-checkpoint"))
    schema = "post_id long, created_at timestamp, text string"
    files = [[(1, "2026-01-05 09:10:00", "Rain rain"), (2, "2026-01-05 09:20:00", "rain")],
             [(3, "2026-01-05 10:10:00", "RAIN and snow"), (4, "2026-01-07 10:10:00", "rain")],
             [(4, "2026-01-07 10:10:00", "rain"), (5, "2026-01-07 09:59:59", "snow_1 snow")]]
    for rows in files:
        values = ",".join(f"({i}, timestamp'{at}', '{text}')" for i, at, text in rows)
        spark.sql(f"SELECT cast(a AS long) post_id, b created_at, c text FROM VALUES {values} AS t(a, b, c)").coalesce(1).write.mode("append").parquet(land)
        for _ in range(2):
            posts = spark.readStream.schema(schema).parquet(land).withColumn("ts", F.col("created_at")).withWatermark("ts", "7 hours")
            counts = streams.hourly_word_posts(posts).select(F.col("window.start").alias("hour_start"), "word", "posts")
            append_to_table(counts, table, ckpt)
    finished = spark.read.parquet(table)
    assert finished.count() == finished.dropDuplicates(["hour_start", "word"]).count() == 4
    still_open = read_open_aggregates(spark, ckpt).select(F.col("window.start").alias("hour_start"), "word", F.col("count").alias("posts"))
    got = [(r.hour_start.day, r.hour_start.hour, r.pos, r.word, r.posts, r.before)
           for r in streams.rising_words(finished.unionByName(still_open), k=2).orderBy("hour_start", "pos").collect()]
    assert got == [(5, 9, 1, "rain", 2, 0), (5, 10, 1, "and", 1, 0), (5, 10, 2, "snow", 1, 0),
                   (7, 9, 1, "snow", 1, 0), (7, 9, 2, "snow_1", 1, 0), (7, 10, 1, "rain", 1, 0)]


def test_event_times_are_utc_in_any_session(spark, small_dir):
    from ferrule.session import session_setting
    from tests.oracle import assert_same

    with session_setting(spark, "spark.sql.session.timeZone", "Asia/Kolkata"):
        assert_same(streams.post_stream_trending(spark, small_dir), small_dir, streams.POST_STREAM_TRENDING_SQL)
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"


def test_window_folders_hold_the_returned_counts_but_are_not_read_for_them(spark, small_dir):
    import glob
    import json

    pattern = f"{os.path.dirname(scratch_path(spark, 'x'))}/post-stream-word-count-*".replace("file:", "")
    before = set(glob.glob(pattern))
    counts = streams.post_stream_word_count(spark, small_dir)
    assert not any("window_end_ms=" in name for name in counts.inputFiles())
    (run,) = set(glob.glob(pattern)) - before
    written = []
    for path in glob.glob(f"{run}/table*/window_end_ms=*/*.json"):
        end = int(path.split("window_end_ms=")[1].split("/")[0])
        with open(path, encoding="utf-8") as lines:
            written += [(end, *json.loads(line).values()) for line in lines]
    got = counts.select(F.unix_millis(F.col("window_end").cast("timestamp")), "word", "n").collect()
    assert written and sorted(written) == sorted(map(tuple, got))


def test_folders_written_again_are_replaced(spark):
    for local in (True, False):
        path = scratch_path(spark, "folders")
        for n in (1, 2):
            write_folders(spark.sql(f"SELECT * FROM VALUES ('é', {n}, 10), ('b', {n}, 20) AS t(word, n, w) WHERE w <= {30 - 10 * n}"), path, "w", local)
        assert sorted(map(tuple, spark.read.json(path).select("w", "word", "n").collect())) == [(10, "é", 2), (20, "b", 1)]


def test_sliding_windows_keep_each_word_once(spark):
    import glob

    # one made-up post, which lies in three windows
    base = scratch_path(spark, "one-post")
    spark.sql("SELECT 1L AS post_id, timestamp_ntz'2026-01-05 09:00:00.5' AS created_at, 'a b a' AS text").write.parquet(f"{base}/feed_posts.parquet")
    pattern = f"{os.path.dirname(base)}/post-stream-sliding-tokens-*".replace("file:", "")
    before = set(glob.glob(pattern))
    got = [(r.window_end.minute * 60 + r.window_end.second, r.word, r.n) for r in streams.post_stream_sliding_tokens(spark, base).collect()]
    assert sorted(got) == [(end, word, n) for end in (3, 6, 9) for word, n in (("a", 2), ("b", 1))]
    (run,) = set(glob.glob(pattern)) - before
    assert spark.read.parquet(f"{run}/table").count() == 2
