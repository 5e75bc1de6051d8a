"""Spelling variants against a comparison of all words with all, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from ferrule.llm.spelling_variants import spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(runs).items() if n >= 5 and len(w) >= 6}
    rows, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if _one_edit(word, v))
        usual = bool(near) and -near[0][0] >= 5 * n
        forms[word] = near[0][1] if usual else None
        rows[word] = (forms[word], n, len(near), -near[0][0] if usual else None)
    for word in rows:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (*rows[word], root)
    return rows


@pytest.mark.parametrize("symbols", [1, 2, 8])
def test_variants_equal_all_pairs(spark, symbols):
    draw, texts = random.Random(symbols), [None, "", "12 ÷×", "ÉCOLES écoles", "long" * 9, "Colours-" * 200_000]
    for _ in range(40):
        word = "".join(draw.choice("abAÉéÿß") for _ in range(draw.randint(5, 9)))
        for level in range(4):
            texts += [word] * (5 * 5 ** (3 - level) + draw.randint(-1, 1))
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(("", "a", "ba", "é")) + word[at + 1:]
    texts += ["colour"] * 6 + ["longlonglonglonglonglonglonglonglonlong"] * 5 + ["long" * 9] * 4
    docs = spark.createDataFrame([(1, t) for t in texts], "word int, text string")
    got = {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in spelling_variants(docs, symbols=symbols).collect()}
    assert got == _expected(texts)
    assert any(r[0] and r[0] != r[4] for r in got.values()), "some chain has two steps"


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_edits_are_never_broadcast(spark, monkeypatch):
    from ferrule.llm import spelling_variants as module

    plans, write = [], module.materialize
    monkeypatch.setattr(module, "materialize", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, label))
    words = spark.createDataFrame([("colour", 9), ("color", 5)], "word string, n long")
    assert module.near_words(words).count() == 2
    assert "SortMergeJoin" in plans[-1] and "Broadcast" not in plans[-1]
