"""Links that are rare inside large groups of similar texts, made up here."""

import random

import numpy as np
import pytest

from ferrule.llm import near_duplicates as module
from ferrule.llm.near_duplicates import TOKENS, _pairs_between_groups, _spanning_pairs, near_duplicates


def test_pairs_inside_a_large_group_are_found(spark):
    """300 texts share most shingles, but only 150 pairs of them share enough."""
    draw, texts = random.Random(5), []
    common = [f"c{i}" for i in range(100)]
    for pair in range(150):
        own = [f"p{pair}x{i}" for i in range(4)]
        for half in range(2):
            words = common + own + [f"p{pair}h{half}x{i}" for i in range(11)]
            texts.append((2 * pair + half, " ".join(words)))
    sets = [set(t.split()) for _, t in texts[:4]]
    alike = [len(sets[0] & s) / len(sets[0] | s) for s in sets[1:3]]
    assert alike[0] >= 0.8 > alike[1] > 0.74
    draw.shuffle(texts)
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), width=1, small_node=16).collect()}
    assert all(root in (i, i - i % 2) for i, root in got.items()), "no group holds two pairs"
    assert sum(got[i] == i - 1 for i in range(1, 300, 2)) >= 0.9 * 150


def test_a_node_names_few_pairs_and_then_what_is_left():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1000, (2, TOKENS))
    tokens = np.where(draw.random((60, TOKENS)) < 0.95, np.repeat(centres, 30, axis=0), draw.integers(0, 1000, (60, TOKENS)))
    found = list(_spanning_pairs(tokens, tokens[:, 0], 80))
    assert len(found) == 58 and all((a < 30) == (b < 30) and (tokens[a] == tokens[b]).sum() == same for a, b, same in found)
    groups = np.array([0] * 28 + [1, 1] + [2] * 30)
    assert {tuple(sorted(p[:2])) for p in _pairs_between_groups(tokens, groups, 80)} == {(a, b) for a in range(28) for b in (28, 29)}


@pytest.mark.parametrize("most_shingles", [1_000_000, 900])
def test_texts_just_outside_a_large_group_add_no_rows(spark, monkeypatch, most_shingles):
    """60 texts form one group; 60 more, made up too, are nearly like each of them, and only two of those are linked."""
    common = [f"c{i}" for i in range(100)]
    texts = [(i, " ".join([*common, *(f"g{i}x{j}" for j in range(5))])) for i in range(60)]
    texts += [(i, " ".join([*common, *(f"o{i}x{j}" for j in range(25))])) for i in range(60, 118)]
    texts += [(i, " ".join([*common, *(f"pair{j}" for j in range(20)), *(f"o{i}x{j}" for j in range(5))])) for i in (118, 119)]
    compared, compare = [], module._compare_in_nodes
    monkeypatch.setattr(module, "SHINGLES_PER_NODE", most_shingles, raising=False)
    monkeypatch.setattr(module, "_compare_in_nodes", lambda *a: compared.append(compare(*a)) or compared[-1])
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), width=1).collect()}
    assert got == {i: 0 if i < 60 else min(i, 118) for i in range(120)}
    assert compared[-1].count() < 120
