"""Property tests on random inputs (few examples each; every example runs Spark jobs)."""

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ferrule.operators import graph as G
from ferrule.operators.ordering import sort_with_position

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3), st.integers(0, 5)),
                min_size=1, max_size=60)


@SETTINGS
@given(rows, st.integers(1, 5))
def test_positions_follow_python_sort(spark, data, parts):
    df = spark.createDataFrame(data, "g string, t int, x int")
    got = Counter((r.g, r.t, r.x, r.pos) for r in
                  sort_with_position(df, ["t", "x"], group=["g"], num_partitions=parts).collect())
    want = Counter()
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update((*r, i) for i, r in enumerate(members, 1))
    assert got == want


keys = st.lists(st.sampled_from([0, 1, 2, None]), min_size=1, max_size=50)


edges = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=30)


@SETTINGS
@given(edges)
def test_triangles_sum_to_three_per_triangle(spark, data):
    e = spark.createDataFrame(data, "src int, dst int")
    ids = spark.createDataFrame([(n,) for n in range(8)], "id int")
    counts = {r.id: r.triangles for r in G.triangle_counts(ids, G.undirected_simple(e)).collect()}
    und = {frozenset(p) for p in data if p[0] != p[1]}
    tri = [t for t in itertools.combinations(range(8), 3)
           if {frozenset(t[:2]), frozenset(t[1:]), frozenset((t[0], t[2]))} <= und]
    assert sum(counts.values()) == 3 * len(tri)


@SETTINGS
@given(edges)
def test_pagerank_positive_and_sums_to_vertex_count(spark, data):
    e = spark.createDataFrame([(str(s), str(d)) for s, d in data], "src string, dst string")
    ids = spark.createDataFrame([(str(n),) for n in range(8)], "id string")
    ranks = [r.pagerank for r in G.pagerank(ids, e, max_iter=3).collect()]
    assert len(ranks) == 8 and all(r > 0 for r in ranks)
    assert abs(sum(ranks) - 8) < 1e-9
