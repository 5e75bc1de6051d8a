"""Repeated loads, inferred types, income scores and stream restarts, partly on rows made up here."""

import io
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ferrule.plans import streams
from ferrule.plans.warehouse import load_trips
from ferrule.session import scratch_path
from ferrule.sources.profile import profile_columns
from ferrule.sources.tables import read_table
from ferrule.streaming.sinks import append_to_table, print_heads, read_open_aggregates


def test_a_repeated_load_adds_nothing(spark, odd_dir):
    trips, stations = (read_table(spark, odd_dir, t) for t in ("bike_trips", "bike_stations"))
    ids = trips.select("trip_id").distinct()
    paths = scratch_path(spark, "clean"), scratch_path(spark, "rejected")
    for part in (trips.filter("trip_id % 3 = 0"), trips, trips):
        load_trips(part, stations, *paths)
    loaded = [[r.trip_id for r in spark.read.parquet(p).select("trip_id").collect()] for p in paths]
    assert sorted(loaded[0] + loaded[1]) == sorted(r.trip_id for r in ids.collect())
    assert spark.read.parquet(paths[1]).filter("reject_reason is null").isEmpty()


def test_types_are_the_widest_that_values_need(spark):
    rows = [("1", "-7", "01.50", "?", None, "5", "9223372036854775808"), ("+1", "3000000000", "1.5", "1", "", "5.0", "1"),
            ("01", None, ".5", "2", None, "6", "1")]
    got = profile_columns(spark.createDataFrame(rows, ", ".join(f"`c.{i}` string" for i in range(7))).repartition(3)).orderBy("pos").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("c.0", "int", 3, 1, 1.0, 1.0), ("c.1", "bigint", 2, 2, -7.0, 3e9), ("c.2", "double", 3, 2, 0.5, 1.5), ("c.3", "string", 3, 3, None, None),
        ("c.4", "string", 0, 0, None, None), ("c.5", "double", 3, 2, 5.0, 6.0), ("c.6", "double", 3, 2, 1.0, 2.0 ** 63)]


def test_late_posts_join_sessions_across_restarts(spark, small_dir):
    posts = pq.read_table(os.path.join(small_dir, "feed_posts.parquet"))
    land, table, ckpt = (scratch_path(spark, label) for label in ("landing-sessions", "sessions", "sessions-state"))
    os.makedirs(land)
    schema, size = read_table(spark, small_dir, "feed_posts").schema, -(-posts.num_rows // 3)
    for i in range(4):  # the last run finds nothing new
        if i < 3:
            pq.write_table(posts.slice(i * size, size), f"{land}/{i}.parquet")
        stream = spark.readStream.schema(schema).parquet(land).withColumn("ts", F.col("created_at").cast("timestamp"))
        append_to_table(streams.sessions(stream.withWatermark("ts", streams.POST_LATENESS)), table, ckpt)
    finished = spark.read.parquet(table)
    got = finished.unionByName(streams.open_sessions(read_open_aggregates(spark, ckpt, "sessionWindowStateStoreSaveExec")))
    once = streams.post_stream_sessions(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, once.collect()))
    assert finished.count() > 0


def test_every_window_prints_its_head(spark):
    out = io.StringIO()
    rows = [(2, 9, "z"), (1, 3, "c"), (1, 1, "a"), (1, 2, "b")]
    print_heads(spark.createDataFrame(rows, "w int, length int, words string"), "w", 2, out)
    assert out.getvalue() == "1: [(1, 'a'), (2, 'b')]\n2: [(9, 'z')]\n"


def test_heads_are_printed_where_their_rows_are(spark, capsys):
    print_heads(spark.sql("SELECT 1 AS w, 'a' AS words"), "w", 2)
    assert capsys.readouterr().err == ""
