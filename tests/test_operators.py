"""Relational, ordering, join, text and friends operators on rows the tests build."""

import random

import pytest
from pyspark.sql import functions as F

from ferrule.operators.aggregates import intersect_by_key, parity_counts
from ferrule.operators.ordering import sort_with_position
from ferrule.operators.relational import nth_row, rows_at_max, top_k, with_group_max
from ferrule.operators.text import char_count, word_count, word_count_sorted


def test_word_count_golden(spark):
    df = spark.createDataFrame([("Deer Bear River",), ("Car Car River",), ("Deer Car Bear",), (None,)], "t string")
    assert {r.word: r.n for r in word_count(df, "t").collect()} == {"Bear": 2, "Car": 3, "Deer": 2, "River": 2}


def test_word_count_sorted_positions(spark):
    df = spark.createDataFrame([("b a, a_1 é!",), ("B a",)], "t string")
    got = [(r.word, r.n, r.pos) for r in word_count_sorted(df, "t").orderBy("pos").collect()]
    assert got == [("B", 1, 1), ("a", 2, 2), ("a_1", 1, 3), ("b", 1, 4), ("é", 1, 5)]


def test_char_count_folded_and_line_ends(spark):
    df = spark.createDataFrame([("Ab\r\nA😀",)], "t string")
    assert {r.ch: r.n for r in char_count(df, "t").collect()} == {"A": 2, "b": 1, "😀": 1}
    folded = {r.ch: r.n for r in char_count(df, "t", fold_case=True).collect()}
    assert folded == {"a": 2, "b": 1, "😀": 1}


def test_parity_counts_negative_odd(spark):
    df = spark.createDataFrame([(-3,), (4,), (None,), (7,)], "d int")
    assert {r.parity: (r.n, r.total) for r in parity_counts(df, "d").collect()} == {"ODD": (2, 4), "EVEN": (1, 4)}


def test_sort_with_position_grouped_hot_group_and_nulls(spark):
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice(["x", "y", None]), rnd.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = {(r.g, r.t, r.id): r.pos for r in sort_with_position(df, ["t", "id"], group=["g"], num_partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(members, 1):
            want[r] = i
    assert got == want


def test_sort_with_position_global_ties(spark):
    rows = [(random.Random(i).randint(0, 5), i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "d int, k int")
    out = sort_with_position(df, ["d", "k"], num_partitions=5).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 501))
    assert [(r.d, r.k) for r in out] == sorted(rows)


def test_group_max_and_rows_at_max(spark):
    df = spark.createDataFrame([("s", 5), ("s", None), ("t", None), (None, 9), ("s", 7)], "k string, v int")
    got = sorted((r.k or "", r.v or 0, r.m or 0) for r in with_group_max(df, "k", "v", "m").collect())
    assert got == [("", 9, 0), ("s", 0, 7), ("s", 5, 7), ("s", 7, 7), ("t", 0, 0)]
    assert [r.v for r in rows_at_max(df, "v").collect()] == [9]


def test_top_k_and_nth_row(spark):
    df = spark.createDataFrame([(i % 4, i) for i in range(20)], "g int, i int")
    top = top_k(df, [F.col("g").desc(), "i"], 3).collect()
    assert [(r.g, r.i, r.pos) for r in top] == [(3, 3, 1), (3, 7, 2), (3, 11, 3)]
    assert [r.i for r in nth_row(df, ["i"], 13).collect()] == [12]
    assert nth_row(df, ["i"], 21).count() == 0


def test_intersect_by_key(spark):
    df = spark.createDataFrame([(1, [3, 4, 4, 5]), (1, [4, 5, 6]), (2, [9, 2]), (3, None), (4, [1]), (4, [2])],
                               "u int, f array<int>")
    got = {r.u: r.common for r in intersect_by_key(df, "u", "f").collect()}
    assert got == {1: [4, 5], 2: [2, 9], 4: []}
