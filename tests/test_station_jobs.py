"""Registered station-graph jobs on the real small tables against brute-force Python."""

import os
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest

from ferrule.plans import stations

DIRS = ["sf0.001", "odd"]


def _graph(base):
    st = pq.read_table(os.path.join(base, "bike_stations.parquet")).to_pylist()
    tr = pq.read_table(os.path.join(base, "bike_trips.parquet")).to_pylist()
    ids = {r["name"] for r in st if r["name"] is not None}
    kept = [(r["start_station"], r["end_station"], r["trip_id"]) for r in tr
            if r["end_station"] is not None and r["start_station"] in ids and r["end_station"] in ids]
    small = {r["name"] for r in st if r["dockcount"] is not None and r["dockcount"] < 15}
    return ids, kept, small


def _bfs(adj, start):
    level = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for w in adj[u]:
            if w not in level:
                level[w] = level[u] + 1
                q.append(w)
    return level


@pytest.fixture(scope="module", params=DIRS)
def case(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, _graph(base)


def test_pagerank(spark, case):
    base, (ids, kept, _) = case
    out = Counter(s for s, _, _ in kept)
    r = {v: 1.0 for v in ids}
    while True:
        new = {v: 0.15 for v in ids}
        for s, d, _ in kept:
            new[d] += 0.85 * r[s] / out[s]
        change = max(abs(new[v] - r[v]) for v in ids)
        r = new
        if change <= 0.01:
            break
    total = sum(r.values())
    want = {v: x * len(ids) / total for v, x in r.items()}
    got = {row.id: row.pagerank for row in stations.station_pagerank(spark, base).collect()}
    assert set(got) == ids
    for v in ids:
        assert got[v] == pytest.approx(want[v], rel=1e-6)


def test_label_propagation(spark, case):
    base, (ids, kept, _) = case
    labels = {v: v for v in ids}
    for _ in range(5):
        votes = defaultdict(Counter)
        for s, d, _ in kept:
            votes[d][labels[s]] += 1
            votes[s][labels[d]] += 1
        new = dict(labels)
        for v, c in votes.items():
            top = max(c.values())
            new[v] = min(lab for lab, k in c.items() if k == top)
        labels = new
    got = {row.id: row.label for row in stations.station_label_propagation(spark, base).collect()}
    assert got == labels


def test_levels_reachability_and_distances(spark, case):
    base, (ids, kept, _) = case
    fwd, back = defaultdict(set), defaultdict(set)
    for s, d, _ in kept:
        fwd[s].add(d)
        back[d].add(s)
    hub = stations.CENTRAL_HUB
    want_levels = _bfs(fwd, hub) if hub in ids else {}
    got_levels = {r.id: r.level for r in stations.station_bfs_levels(spark, base).collect()}
    assert got_levels == want_levels
    want_reach = {(h, v) for h in stations.HUBS if h in ids for v in _bfs(fwd, h)}
    got_reach = {(r.start, r.id) for r in stations.station_reachable_from_hubs(spark, base).collect()}
    assert got_reach == want_reach
    want_dist = {(v, m): k for m in stations.LANDMARKS if m in ids for v, k in _bfs(back, m).items()}
    got_dist = {(r.id, r.landmark): r.distance for r in stations.station_shortest_paths(spark, base).collect()}
    assert got_dist == want_dist


def test_all_shortest_paths_to_small_stations(spark, case):
    base, (ids, kept, small) = case
    hub = stations.CENTRAL_HUB
    want = []
    if hub in ids:
        if hub in small:
            want = [((hub,), (), 0)]
        else:
            by_src = defaultdict(list)
            for s, d, t in kept:
                by_src[s].append((d, t))
            frontier = [((hub,), ())]
            for length in range(1, 11):
                frontier = [(p + (d,), e + (t,)) for p, e in frontier for d, t in by_src[p[-1]]]
                hits = [(p, e, length) for p, e in frontier if p[-1] in small]
                if hits or not frontier:
                    # every walk of the least length that ends at a target is a shortest path
                    want = hits
                    break
    got = [(tuple(r.path), tuple(r.trip_ids), r.length) for r in stations.station_bfs_paths(spark, base).collect()]
    assert sorted(got) == sorted(want)
