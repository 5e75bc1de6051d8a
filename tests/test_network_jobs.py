"""Chains, circles, recommendations, ratings and running lows against plain Python, on rows made up here."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from ferrule.operators.forests import chain_ends, connected_components
from ferrule.operators.ordering import lowest_running_sum
from ferrule.operators.ratings import team_ratings
from ferrule.operators.recommendations import recommend_friends
from tests.test_plan_shapes import plan_text


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from ferrule.operators import forests

    rounds = []
    write = forests.materialize
    monkeypatch.setattr(forests, "materialize", lambda df, label: rounds.append(label) or write(df, label))
    links = spark.range(1, 10_001).select(F.col("id").alias("node"), (F.col("id") - 1).alias("next"))
    ends = chain_ends(links)
    assert ends.agg(F.count("*"), F.min("end"), F.max("end"), F.max("steps"), F.count_if(F.col("steps") == F.col("node"))).first() == (10_000, 0, 0, 10_000, 10_000)
    assert len(rounds) <= 16


def test_loops_are_left_out(spark):
    links = [(1, 1), (2, 3), (3, 4), (4, 2), (5, 4), (6, 7), (8, 6), (9, None)]
    got = {tuple(r) for r in chain_ends(spark.createDataFrame(links, "node long, next long")).collect()}
    assert got == {(6, 7, 1), (8, 7, 2), (9, None, 1)}
    assert chain_ends(spark.createDataFrame([], "node long, next long")).count() == 0


def test_components_equal_union_find(spark):
    draw = random.Random(4)
    chain = list(range(1000, 1300))
    draw.shuffle(chain)
    pairs = [(draw.randrange(200), draw.randrange(200)) for _ in range(110)] + [(500, i) for i in range(400, 700)] + list(zip(chain, chain[1:]))
    root = {x: x for p in pairs for x in p}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {x: find(x) for x in root if find(x) != x}


def _recommended(pairs, k):
    friends = {}
    for a, b in pairs:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    for user, own in friends.items():
        shared = sorted((-len(own & friends[v]), v) for v in friends if v != user and v not in own and own & friends[v])
        yield from ((user, v, -n, i) for i, (n, v) in enumerate(shared[:k], 1))


@pytest.mark.parametrize("most_popular,popular_friends", [(0, 0), (3, 10), (32, 5), (62, 0)])
def test_recommendations_equal_all_pairs(spark, most_popular, popular_friends, monkeypatch):
    from ferrule.operators import recommendations

    monkeypatch.setattr(recommendations, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_BLOCK", 11)
    draw = random.Random(most_popular)
    hubs = {(hub, v) for hub in range(8) for v in range(hub + 1, 120) if draw.random() < 0.7 - hub / 12}
    pairs = sorted(hubs | {tuple(sorted(draw.sample(range(8, 120), 2))) for _ in range(90)})
    found = recommend_friends(spark.createDataFrame(pairs, "a long, b long"), 5, most_popular, popular_friends)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_recommended(pairs, 5))


def test_a_hub_lists_no_pairs_of_its_friends(spark, monkeypatch):
    """10,000 friends of one user would make 50 million pairs; only joins of other users may list any."""
    from ferrule.operators import recommendations

    joined = []
    join = recommendations.salted_inner_join
    monkeypatch.setattr(recommendations, "salted_inner_join", lambda *a, **k: joined.append(join(*a, **k)) or joined[-1])
    pairs = spark.range(1, 10_001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    found = recommend_friends(pairs).groupBy("user").agg(F.array_sort(F.collect_list("candidate")).alias("c")).orderBy("user").limit(3).collect()
    assert [tuple(r) for r in found] == [(1, [2, 3, 4, 5, 6]), (2, [1, 3, 4, 5, 6]), (3, [1, 2, 4, 5, 6])]
    assert joined[0].count() <= 10_000


@pytest.mark.parametrize("popular_friends", [200, 1])
def test_each_meeting_of_strangers_is_shuffled_once(spark, monkeypatch, popular_friends):
    """After the join that lists them, meetings go to their user's task; only first candidates go on from there."""
    from ferrule.operators import recommendations

    plans, keep = {}, recommendations.materialize
    monkeypatch.setattr(recommendations, "materialize", lambda df, label: (plans.update({label: plan_text(df, "simple")}), keep(df, label))[1])
    recommend_friends(spark.range(1, 40).selectExpr("id AS a", "id + 1 AS b"), popular_friends=popular_friends)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    lines = plans["recommendations"].splitlines()
    at = next(i for i, line in enumerate(lines) if "Join" in line and "_rows_at" in line)
    above, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            above, level = [*above, line.lstrip(" :+-").split(" ")[0]], depth(line)
    assert above.count("Exchange") == 2
    assert "WindowGroupLimit" in above[above.index("Exchange") + 1:len(above) - above[::-1].index("Exchange") - 1]


def test_users_who_meet_many_are_counted_in_parts(spark, monkeypatch):
    from ferrule.operators import recommendations

    monkeypatch.setattr(recommendations, "MEETINGS_PER_TASK", 300)
    draw = random.Random(3)
    pairs = sorted({(0, v) for v in range(1, 90)} | {tuple(sorted(draw.sample(range(1, 90), 2))) for _ in range(150)})
    for most_popular in (0, 1):
        found = recommend_friends(spark.createDataFrame(pairs, "a long, b long"), 5, most_popular, 10)
        assert sorted(tuple(r) for r in found.collect()) == sorted(_recommended(pairs, 5))


def test_lowest_running_sum_takes_equal_times_together(spark):
    draw = random.Random(1)
    rows = [(draw.choice("aab"), draw.randrange(40), draw.choice((-2, -1, 1, 2))) for _ in range(300)] + [("c", 1, -1), ("c", 1, 1)]
    got = {r.k: r.lowest for r in lowest_running_sum(spark.createDataFrame(rows, "k string, t int, v int"), ["k"], "t", "v", F.floor(F.col("t") / 7)).collect()}
    assert got == {k: min([0] + [sum(v for g, t, v in rows if g == k and t <= at) for at in range(40)]) for k in "abc"}


def test_ratings_solve_the_equations(spark):
    draw = random.Random(6)
    rows = [(*draw.sample("ABCDEFG", 2), draw.randint(0, 5), draw.randint(0, 3)) for _ in range(60)] + [("X", "Y", 9, 0), ("Y", "X", 1, 0)]
    home, away = (np.mean([r[i] for r in rows]) for i in (2, 3))
    got = {r.team: (r.attack, r.weakness) for r in team_ratings(spark.createDataFrame(rows, "home string, away string, home_goals int, away_goals int")).collect()}
    for team, (attack, weakness) in got.items():
        scored = sum(r[2] if r[0] == team else r[3] for r in rows if team in r[:2])
        conceded = sum(r[3] if r[0] == team else r[2] for r in rows if team in r[:2])
        expected = sum(home * got[r[1]][1] if r[0] == team else away * got[r[0]][1] for r in rows if team in r[:2])
        against = sum(away * got[r[1]][0] if r[0] == team else home * got[r[0]][0] for r in rows if team in r[:2])
        assert attack == pytest.approx((scored + 1) / (expected + 1), rel=1e-4)
        assert weakness == pytest.approx((conceded + 1) / (against + 1), rel=1e-4)


def test_more_shared_friends_are_counted_in_more_tasks(spark, monkeypatch):
    from ferrule.operators import recommendations

    # made-up friendships: all of 12 users know user 0
    seen, keep = {}, recommendations.materialize
    monkeypatch.setattr(recommendations, "materialize",
                        lambda df, label: (seen.update({label: int(spark.conf.get("spark.sql.shuffle.partitions"))}), keep(df, label))[1])
    monkeypatch.setattr(recommendations, "MEETINGS_PER_TASK", 12, raising=False)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = recommendations.recommend_friends(spark.range(1, 13).selectExpr("0L AS a", "id AS b"), k=2)
    assert sorted((r.user, r.candidate, r.shared) for r in found.collect())[:4] == [(1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 3, 1)]
    assert seen["recommendations"] == 13 and spark.conf.get("spark.sql.shuffle.partitions") == before


def test_triangles_of_named_vertices_are_listed_by_number(spark, monkeypatch):
    from ferrule.operators import graph

    kinds, listed = [], graph.list_triangles
    monkeypatch.setattr(graph, "list_triangles", lambda pairs: (kinds.append(dict(pairs.dtypes)), listed(pairs))[1])
    pairs = spark.sql("SELECT * FROM VALUES ('a', 'b'), ('a', 'c'), ('b', 'c'), ('c', 'd') AS t(a, b)")
    counts = graph.triangle_counts(spark.sql("SELECT explode(array('a', 'b', 'd', 'e')) AS id"), pairs)
    assert sorted(map(tuple, counts.collect())) == [("a", 1), ("b", 1), ("d", 0), ("e", 0)]
    assert kinds == [{"a": "bigint", "b": "bigint"}]
