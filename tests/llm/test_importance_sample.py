"""The importance sample against a plain scan and a full sort, on texts made up here."""

import hashlib
import math
import random
import re
import zlib

import pytest

from ferrule.llm import importance_sample as sampler

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent=5):
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    own, other = [0] * 10000, [0] * 10000
    for texts, counts in (([t for _, t in docs], own), (target, other)):
        for text in texts:
            for run in _runs(text)[1]:
                counts[bucket(run)] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + 10000) / ((s + 1) * (sum(other) + 10000)))) for s, t in zip(own, other)]
    rows = []
    for doc_id, text in docs:
        n_words, runs = _runs(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(r)] for r in runs)
        rows.append((doc_id, n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    drawn = sorted((-r[4], math.inf if r[0] is None else r[0]) for r in rows if r[1] >= 20)
    return rows, drawn[:len(drawn) * percent // 100]


@pytest.fixture(params=[10_000, 3])
def sorted_at_once(request, monkeypatch):
    monkeypatch.setattr(sampler, "SORTED_AT_ONCE", request.param)


def test_sample_equals_full_sort(spark, sorted_at_once):
    draw = random.Random(3)
    word = lambda: draw.choice(["Haus", "été", "x1", "漢字", "red", "blue", "Ärger", "no-one", "zz\x00top"])
    docs = [(i, " ".join(word() for _ in range(draw.choice((5, 19, 20, 60))))) for i in range(300)]
    docs += [(None, "a b " * 15), (900, None), (901, ""), (902, "?!"), (7, docs[7][1]), (7, docs[7][1]), (903, "Long text, " * 300_000)]
    target = ["red blue red", None, "", "été haus"]
    rows, drawn = _expected(docs, target, 30)
    got = sampler.importance_sample(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5),
                                    spark.createDataFrame([(t,) for t in target], "text string"), 30).collect()
    assert sorted((r[:5] for r in got), key=repr) == sorted(rows, key=repr)
    ranked = sorted((r.rank, -r.score, math.inf if r.doc_id is None else r.doc_id) for r in got if r.rank)
    assert ranked == [(i, *key) for i, key in enumerate(drawn, 1)]


def test_nothing_to_draw(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sampler.importance_sample(empty, empty).count() == 0
    few = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [r.rank for r in sampler.importance_sample(few, empty).collect()] == [None]
