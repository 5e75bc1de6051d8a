"""Graph operators against brute-force Python on small graphs that the tests build."""

import itertools
from collections import Counter, defaultdict, deque

import pytest

from ferrule.operators import graph as G

# A small directed multigraph: parallel edges, a self-loop, a dangling vertex (e),
# an edge to a non-vertex (x) and an isolated vertex (f).
VERTICES = ["a", "b", "c", "d", "e", "f"]
EDGES = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("d", "e"),
         ("a", "x"), ("b", "a"), ("e", "c")]


@pytest.fixture(scope="module")
def graph(spark):
    v = spark.createDataFrame([(x,) for x in VERTICES], "id string")
    e = spark.createDataFrame([(s, d, i) for i, (s, d) in enumerate(EDGES)], "src string, dst string, eid bigint")
    g = G.Graph(v, e)
    return g, G.kept_edges(g)


def kept_list():
    vs = set(VERTICES)
    return [(s, d) for s, d in EDGES if s in vs and d in vs]


def brute_pagerank(rounds=None, tol=None):
    kept = kept_list()
    out = Counter(s for s, _ in kept)
    r = {v: 1.0 for v in VERTICES}
    n = 0
    while True:
        new = {v: 0.15 for v in VERTICES}
        for s, d in kept:
            new[d] += 0.85 * r[s] / out[s]
        change = max(abs(new[v] - r[v]) for v in VERTICES)
        r = new
        n += 1
        if rounds is not None and n >= rounds:
            break
        if tol is not None and change <= tol:
            break
    total = sum(r.values())
    return {v: x * len(VERTICES) / total for v, x in r.items()}


def test_kept_edges_drop_non_vertex_ends(graph):
    _, kept = graph
    assert sorted((r.src, r.dst) for r in kept.collect()) == sorted(kept_list())


def test_pagerank_converged_matches_power_iteration(graph):
    g, kept = graph
    got = {r.id: r.pagerank for r in G.pagerank(G.vertex_ids(g), kept, tol=0.01).collect()}
    want = brute_pagerank(tol=0.01)
    assert set(got) == set(VERTICES)
    for v in VERTICES:
        assert got[v] == pytest.approx(want[v], rel=1e-9)
    assert sum(got.values()) == pytest.approx(len(VERTICES))


def test_pagerank_fixed_rounds(graph):
    g, kept = graph
    got = {r.id: r.pagerank for r in G.pagerank(G.vertex_ids(g), kept, max_iter=1).collect()}
    want = brute_pagerank(rounds=1)
    for v in VERTICES:
        assert got[v] == pytest.approx(want[v], rel=1e-9)


def brute_label_propagation(rounds):
    kept = kept_list()
    labels = {v: v for v in VERTICES}
    for _ in range(rounds):
        votes = defaultdict(Counter)
        for s, d in kept:
            votes[d][labels[s]] += 1
            votes[s][labels[d]] += 1
        new = dict(labels)
        for v, c in votes.items():
            best = max(c.values())
            new[v] = min(lab for lab, k in c.items() if k == best)
        labels = new
    return labels


@pytest.mark.parametrize("rounds", [1, 2, 5])
def test_label_propagation(graph, rounds):
    g, kept = graph
    got = {r.id: r.label for r in G.label_propagation(G.vertex_ids(g), kept, rounds).collect()}
    assert got == brute_label_propagation(rounds)


def brute_bfs(start, reverse=False):
    adj = defaultdict(set)
    for s, d in kept_list():
        if reverse:
            s, d = d, s
        adj[s].add(d)
    level = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for w in adj[u]:
            if w not in level:
                level[w] = level[u] + 1
                q.append(w)
    return level


def test_bfs_levels_and_reachability(spark, graph):
    _, kept = graph
    pairs = kept.select("src", "dst").distinct()
    seeds = spark.createDataFrame([("a", "a"), ("e", "e"), ("f", "f")], "source string, id string")
    got = {(r.source, r.id): r.level for r in G.bfs_levels(pairs, seeds).collect()}
    want = {(s, v): lv for s in ["a", "e", "f"] for v, lv in brute_bfs(s).items()}
    assert got == want


def test_shortest_path_lengths_use_reversed_edges(spark, graph):
    _, kept = graph
    pairs = kept.select("src", "dst").distinct()
    marks = spark.createDataFrame([("a",), ("e",)], "id string")
    got = {(r.id, r.landmark): r.distance for r in G.shortest_path_lengths(pairs, marks).collect()}
    want = {(v, m): lv for m in ["a", "e"] for v, lv in brute_bfs(m, reverse=True).items()}
    assert got == want


def brute_paths(start, targets, max_length=10):
    kept = [(s, d, i) for i, (s, d) in enumerate(EDGES) if s in VERTICES and d in VERTICES]
    if start in targets:
        return [((start,), (), 0)]
    frontier = [((start,), ())]
    for length in range(1, max_length + 1):
        nxt = [(p + (d,), e + (i,)) for p, e in frontier for s, d, i in kept if s == p[-1]]
        hits = [(p, e, length) for p, e in nxt if p[-1] in targets]
        if hits:
            return hits
        frontier = nxt
    return []


@pytest.mark.parametrize("start,targets", [("a", {"e"}), ("a", {"d", "c"}), ("c", {"c"}), ("f", {"a"})])
def test_all_shortest_paths(spark, graph, start, targets):
    _, kept = graph
    edges = kept.select("src", "dst", F_col_eid())
    s = spark.createDataFrame([(start,)], "id string")
    t = spark.createDataFrame([(x,) for x in targets], "id string")
    out = G.shortest_paths_to_targets(edges, s, t, edge_id="edge_id").collect()
    got = sorted((tuple(r.path), tuple(r.edge_ids), r.length) for r in out)
    assert got == sorted(brute_paths(start, targets))


def F_col_eid():
    from pyspark.sql import functions as F

    return F.col("eid").alias("edge_id")


def test_triangles_brute_force(spark):
    import random

    rnd = random.Random(3)
    nodes = list(range(12))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)]
    e = spark.createDataFrame(edges, "src int, dst int")
    ids = spark.createDataFrame([(n,) for n in nodes], "id int")
    got = {r.id: r.triangles for r in G.triangle_counts(ids, G.undirected_simple(e)).collect()}
    und = {frozenset(p) for p in edges if p[0] != p[1]}
    want = Counter()
    for x, y, z in itertools.combinations(nodes, 3):
        if {frozenset((x, y)), frozenset((x, z)), frozenset((y, z))} <= und:
            want.update([x, y, z])
    assert got == {n: want.get(n, 0) for n in nodes}


def test_reciprocal_edges_multiset(spark):
    rows = [("a", "b", 1), ("a", "b", 2), ("b", "a", 3), ("c", "c", 4), ("c", "c", 5), ("a", "c", 6)]
    e = spark.createDataFrame(rows, "src string, dst string, trip_id bigint")
    got = sorted(tuple(r) for r in G.reciprocal_edges(e, "trip_id").collect())
    want = sorted((s1, d1, i1, i2) for s1, d1, i1 in rows for s2, d2, i2 in rows if s1 == d2 and d1 == s2)
    assert got == want


def test_degrees_count_self_loop_twice(spark):
    e = spark.createDataFrame([("a", "a"), ("a", "b")], "src string, dst string")
    assert {r.id: r.degree for r in G.degrees(e).collect()} == {"a": 3, "b": 1}
