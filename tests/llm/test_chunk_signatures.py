"""Chunk fingerprints of texts made up here: equal, edited, shifted, unrelated and odd ones."""

import random

from ferrule.llm.chunk_signatures import _kept_share, fingerprint, fingerprint_likeness, likeness, text_fingerprint


def _text(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnoprstuvéß漢") for _ in range(draw.randint(2, 9))) for _ in range(words))


def _like(a, b):
    return fingerprint_likeness(text_fingerprint(a), text_fingerprint(b))


def test_likeness_follows_the_shared_part():
    for seed, words in enumerate((30, 100, 300, 1000, 5000) * 8):
        text, other = _text(seed, words), _text(-1 - seed, words)
        half = len(text) // 2
        assert _like(text, text) == 1
        assert _like(text, other) < 0.15
        assert 0.3 < _like(text, text[:half] + other[:len(text) - half]) < 0.7
        assert _like(text, "x" + text) > 0.85, "an insertion moves no later boundary"
        assert _like(text, text[:half]) > 0.45


def test_very_long_and_repetitive_texts():
    text = _text(5, 400_000)
    assert _like(text, text[:1_500_000] + "!" + text[1_500_000:]) > 0.95
    assert _like("ab" * 50_000, "ab" * 25_000 + "cd" * 25_000) > 0.3
    assert _like("a", "b" * 1000) == 0


def test_edit_distance_equals_table():
    draw = random.Random(2)
    for _ in range(200):
        a, b = ([draw.choice(("AA", "AB", "BA", "BB")) for _ in range(draw.randint(1, 90))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        distance = len(a) + len(b) - 2 * table[-1][-1]
        assert abs(_kept_share("".join(a), "".join(b)) - (1 - distance / (len(a) + len(b)))) < 1e-12


def test_columns_with_odd_rows(spark):
    texts = [None, "", "é", "one", "one", _text(1, 50)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprint("text").alias("own"))
    got = rows.select("text", "own", likeness("own", "own").alias("same")).collect()
    assert [(r.own, r.same) for r in got] == [(text_fingerprint(t), 1.0) for t in texts]
    assert got[0].own == got[1].own
