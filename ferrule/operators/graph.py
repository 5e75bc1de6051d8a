"""Property-graph operators over two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Design notes for large graphs:

* Iterative algorithms first collapse parallel edges into ``(src, dst, w)`` with a
  multiplicity or weight, so each round moves one row per distinct edge instead of one
  per trip.  Hub vertices are then a single row per neighbour.
* Per-vertex state is joined to edges; the state is as small as the vertex set, so the
  adaptive planner broadcasts it when it fits and falls back to a shuffle otherwise.
* Round state is persisted, and every few rounds written with ``checkpoint()`` to the
  shared checkpoint folder, which bounds plan growth and recovery work.
* Triangles are listed by orienting each undirected edge from the endpoint with the
  smaller (degree, id) to the larger, so no vertex expands more than O(sqrt(edges))
  out-neighbours into wedges (Suri and Vassilvitskii, 2011).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.operators.joins import salted_inner_join
from ferrule.session import checkpoint_root, persist_adaptive
from ferrule.sources.tables import materialize


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def build_graph(vertices: DataFrame, edges: DataFrame, id_col: str, src_col: str,
                dst_col: str) -> Graph:
    """Rename key columns to ``id``/``src``/``dst`` and drop repeated whole vertex rows.

    Parallel edges and self-loops are kept; edge ends need not be vertices.
    """
    v = vertices.withColumnRenamed(id_col, "id").distinct()
    e = edges.withColumnRenamed(src_col, "src").withColumnRenamed(dst_col, "dst")
    return Graph(v, e)


def vertex_ids(g: Graph) -> DataFrame:
    """Distinct non-null vertex ids."""
    return g.vertices.select("id").filter(F.col("id").isNotNull()).distinct()


def kept_edges(g: Graph) -> DataFrame:
    """Edges whose two ends are both vertex ids (what the graph algorithms use)."""
    ids = vertex_ids(g)
    e = g.edges.join(ids.withColumnRenamed("id", "src"), on="src", how="left_semi")
    return e.join(ids.withColumnRenamed("id", "dst"), on="dst", how="left_semi")


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)``: parallel edges collapsed into a count."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


# ---------------------------------------------------------------------------- degrees

def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """In plus out degree; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def degree_ratio(edges: DataFrame) -> DataFrame:
    """In-degree over out-degree for vertices that have both."""
    return (in_degrees(edges).join(out_degrees(edges), on="id", how="inner")
            .select("id", (F.col("in_degree") / F.col("out_degree")).cast("double").alias("ratio")))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Every edge row weighted ``1 / outdegree(src)``."""
    out = out_degrees(edges).withColumnRenamed("id", "src")
    return edges.join(out, on="src").withColumn("weight", 1.0 / F.col("out_degree")).drop("out_degree")


# ------------------------------------------------------------------ round bookkeeping

class _Rounds:
    """Persist each round's state; checkpoint every ``every`` rounds to cut lineage."""

    def __init__(self, spark, every: int = 4):
        checkpoint_root(spark)
        self.every = every
        self.count = 0
        self.live: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        if self.count % self.every == 0:
            df = df.checkpoint(eager=True)
        else:
            df = persist_adaptive(df)
        self.live.append(df)
        if len(self.live) > 2:
            self.live.pop(0).unpersist()
        return df

    def release(self):
        for df in self.live:
            df.unpersist()
        self.live = []


# ------------------------------------------------------------------------- PageRank

def pagerank(ids: DataFrame, edges: DataFrame, reset: float = 0.15, max_iter: int | None = None,
             tol: float | None = None, safety_cap: int = 500) -> DataFrame:
    """PageRank ``r(v) = reset + (1 - reset) * sum r(u) / outdeg(u)`` from ``r = 1``.

    ``edges`` are the kept edges (both ends in ``ids``).  Runs ``max_iter`` rounds, or
    until no rank moves by more than ``tol``; then scales ranks to sum to the vertex
    count.  A vertex without out-edges passes nothing on.
    """
    if max_iter is None and tol is None:
        raise ValueError("give max_iter, tol or both")
    spark = ids.sparkSession
    outdeg = out_degrees(edges).withColumnRenamed("id", "src")
    weighted = persist_adaptive(edge_multiplicity(edges).join(outdeg, on="src")
                                .select("src", "dst", (F.col("w") / F.col("out_degree")).alias("w"))
                                .repartition("src"))
    vids = persist_adaptive(ids.select("id"))
    rounds = _Rounds(spark)
    ranks = rounds.keep(vids.select("id", F.lit(1.0).alias("r")))
    done = 0
    try:
        while True:
            msgs = (weighted.join(ranks.withColumnRenamed("id", "src"), on="src")
                    .select(F.col("dst").alias("id"), (F.col("w") * F.col("r")).alias("c"),
                            F.lit(None).cast("double").alias("old")))
            base = ranks.select("id", F.lit(0.0).alias("c"), F.col("r").alias("old"))
            step = (msgs.unionByName(base).groupBy("id")
                    .agg((F.lit(reset) + F.lit(1.0 - reset) * F.sum("c")).alias("r"),
                         F.max("old").alias("old")))
            step = rounds.keep(step.select("id", "r", F.abs(F.col("r") - F.col("old")).alias("d")))
            done += 1
            ranks = step.select("id", "r")
            if tol is not None:
                largest = step.agg(F.max("d")).first()[0] or 0.0
                if largest <= tol:
                    break
                if max_iter is None and done >= safety_cap:
                    raise RuntimeError(f"PageRank did not converge within {safety_cap} rounds")
            if max_iter is not None and done >= max_iter:
                break
        total, n = ranks.agg(F.sum("r"), F.count(F.lit(1))).first()
        scale = (n / total) if total else 1.0
        result = ranks.select("id", (F.col("r") * F.lit(scale)).alias("pagerank")).checkpoint(eager=True)
    finally:
        rounds.release()
        weighted.unpersist()
        vids.unpersist()
    return result


# ---------------------------------------------------------------- label propagation

def label_propagation(ids: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous label propagation; ties go to the smallest label.

    Each edge counts in both directions with its multiplicity (a self-loop twice for its
    own label).  A vertex with no edge keeps its own id as label.
    """
    spark = ids.sparkSession
    w = edge_multiplicity(edges)
    sym = persist_adaptive(w.select(F.col("src").alias("id"), F.col("dst").alias("nbr"), "w")
                           .unionByName(w.select(F.col("dst").alias("id"), F.col("src").alias("nbr"), "w"))
                           .groupBy("id", "nbr").agg(F.sum("w").alias("w")))
    keeper = _Rounds(spark)
    # a vertex with an edge always receives votes; one without keeps its own id for good
    isolated = persist_adaptive(ids.select("id").join(sym.select("id").distinct(), on="id", how="left_anti")
                                .select("id", F.col("id").alias("label")))
    labels = keeper.keep(ids.select("id", F.col("id").alias("label")))
    try:
        for _ in range(rounds):
            votes = (sym.join(labels.withColumnRenamed("id", "nbr"), on="nbr")
                     .groupBy("id", "label").agg(F.sum("w").alias("votes")))
            best = votes.groupBy("id").agg(
                F.min(F.struct((-F.col("votes")).alias("neg"), F.col("label").alias("label")))
                .getField("label").alias("label"))
            labels = keeper.keep(best.unionByName(isolated))
        result = labels.checkpoint(eager=True)
    finally:
        keeper.release()
        sym.unpersist()
        isolated.unpersist()
    return result


# ----------------------------------------------------------------------------- BFS

def bfs_levels(pairs: DataFrame, seeds: DataFrame, max_depth: int | None = None,
               stop_at: DataFrame | None = None) -> DataFrame:
    """Multi-source breadth-first search.

    ``pairs`` holds distinct ``(src, dst)`` edges; ``seeds`` holds ``(source, id)``
    start vertices.  Returns ``(source, id, level)`` for every vertex reachable from each
    source, with the least number of edges.  One shuffle join and one anti join per
    level; the visited set is checkpointed as it grows.  With ``stop_at`` (a column
    ``id``), the search ends after the first level that reaches one of those vertices.
    """
    spark = pairs.sparkSession
    edges = persist_adaptive(pairs.select("src", "dst"))
    frontiers = _Rounds(spark, every=3)
    seen_sets = _Rounds(spark, every=3)
    frontier = frontiers.keep(seeds.select("source", "id").distinct())
    visited = seen_sets.keep(frontier.withColumn("level", F.lit(0)))
    level = 0
    try:
        while max_depth is None or level < max_depth:
            step = (frontier.join(edges.withColumnRenamed("src", "id"), on="id")
                    .select("source", F.col("dst").alias("id")).distinct())
            nxt = frontiers.keep(step.join(visited.select("source", "id"), on=["source", "id"], how="left_anti"))
            if nxt.isEmpty():
                break
            level += 1
            visited = seen_sets.keep(visited.unionByName(nxt.withColumn("level", F.lit(level))))
            frontier = nxt
            if stop_at is not None and not nxt.join(stop_at.select("id"), on="id", how="left_semi").isEmpty():
                break
        result = visited.checkpoint(eager=True)
    finally:
        frontiers.release()
        seen_sets.release()
        edges.unpersist()
    return result.select("source", "id", F.col("level").cast("int"))


def shortest_path_lengths(pairs: DataFrame, landmarks: DataFrame) -> DataFrame:
    """``(id, landmark, distance)``: fewest edges from each vertex to each landmark.

    A BFS from every landmark over reversed edges; unreachable pairs are absent.
    """
    reversed_pairs = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    seeds = landmarks.select(F.col("id").alias("source"), "id")
    out = bfs_levels(reversed_pairs, seeds)
    return out.select("id", F.col("source").alias("landmark"), F.col("level").alias("distance"))


def shortest_paths_to_targets(edges: DataFrame, start: DataFrame, targets: DataFrame,
                              max_length: int = 10, edge_id: str = "edge_id") -> DataFrame:
    """All shortest directed paths from one start vertex to the nearest target vertices.

    ``edges`` are edge rows ``(src, dst, edge_id)``; parallel edges give separate paths.
    ``start`` and ``targets`` hold one column ``id``.  Returns ``(path, edge_ids,
    length)``; nothing when no target lies within ``max_length`` edges.

    Levels are found by BFS over distinct pairs; the layers are then pruned backwards to
    vertices that lie on a shortest path, and only then are paths expanded forwards,
    one join per layer, so no partial path is ever discarded.
    """
    pairs = edges.select("src", "dst").distinct()
    seeds = start.select(F.col("id").alias("source"), "id")
    wanted = targets.select("id").distinct()
    if not seeds.join(wanted, on="id", how="left_semi").isEmpty():
        levels = seeds.select("id", F.lit(0).alias("level"))
    else:
        levels = bfs_levels(pairs, seeds, max_depth=max_length, stop_at=wanted).select("id", "level")
    hits = levels.join(wanted, on="id", how="left_semi")
    first = hits.agg(F.min("level")).first()[0]
    spark = edges.sparkSession
    if first is None:
        return spark.createDataFrame([], f"path array<string>, {edge_id}s array<bigint>, length int")
    length = int(first)
    on_path = hits.filter(F.col("level") == length).select("id", "level")
    layers = {length: on_path.checkpoint(eager=True)}
    for k in range(length - 1, -1, -1):
        nxt = layers[k + 1].select(F.col("id").alias("dst"))
        here = levels.filter(F.col("level") == k).select(F.col("id").alias("src"))
        layer = (here.join(pairs.join(nxt, on="dst", how="left_semi"), on="src", how="left_semi")
                 .select(F.col("src").alias("id"), F.lit(k).alias("level")))
        layers[k] = layer.checkpoint(eager=True)
    paths = layers[0].select(F.array("id").alias("path"), F.array().cast("array<bigint>").alias("eids"),
                             F.col("id").alias("last"))
    for k in range(length):
        allowed = layers[k + 1].select(F.col("id").alias("dst"))
        step = edges.join(allowed, on="dst", how="left_semi").select(
            F.col("src").alias("last"), "dst", F.col(edge_id).cast("bigint").alias("eid"))
        paths = (paths.join(step, on="last")
                 .select(F.concat("path", F.array("dst")).alias("path"),
                         F.concat("eids", F.array("eid")).alias("eids"),
                         F.col("dst").alias("last")))
        paths = paths.checkpoint(eager=True)
    return paths.select("path", F.col("eids").alias(f"{edge_id}s"), F.lit(length).cast("int").alias("length"))


# ------------------------------------------------------------------------ triangles

def undirected_simple(edges: DataFrame) -> DataFrame:
    """Distinct ``(a, b)`` with ``a < b`` for every edge in either direction, no loops."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def list_triangles(pairs: DataFrame) -> DataFrame:
    """Each triangle once as ``(x, y, z)`` from undirected simple pairs ``(a, b)``, a < b."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("v"))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    with_deg = (pairs.join(deg.select(F.col("v").alias("a"), F.col("deg").alias("da")), on="a")
                .join(deg.select(F.col("v").alias("b"), F.col("deg").alias("db")), on="b"))
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = persist_adaptive(with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dv"),
    ))
    o1 = oriented.select("u", F.col("v").alias("v1"), F.col("dv").alias("d1"))
    o2 = oriented.select(F.col("u").alias("u2"), F.col("v").alias("v2"), F.col("dv").alias("d2"))
    wedges = (salted_inner_join(o1, o2, ["u"], ["u2"])
              .filter(F.struct("d1", "v1") < F.struct("d2", "v2"))
              .select("u", "v1", "v2"))
    closing = oriented.select(F.col("u").alias("v1"), F.col("v").alias("v2"))
    return wedges.join(closing, on=["v1", "v2"], how="left_semi").select(
        F.col("u").alias("x"), F.col("v1").alias("y"), F.col("v2").alias("z"))


def triangle_counts(ids: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(id, triangles)`` for every id in ``ids``, zeros included.

    Vertices are numbered first: there are many more wedges than edges, and numbers take
    less room than names.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    numbers = materialize(ends.select("id", F.monotonically_increasing_id().alias("n")), "vertex-numbers")
    numbered = (pairs.join(numbers.select(F.col("id").alias("a"), F.col("n").alias("na")), on="a")
                .join(numbers.select(F.col("id").alias("b"), F.col("n").alias("nb")), on="b")
                .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")))
    tri = list_triangles(numbered)
    per = (tri.select(F.explode(F.array("x", "y", "z")).alias("n"))
           .groupBy("n").agg(F.count(F.lit(1)).alias("triangles"))
           .join(numbers, on="n").select("id", "triangles"))
    return (ids.select("id").distinct().join(per, on="id", how="left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def triangle_third_vertices(pairs: DataFrame) -> DataFrame:
    """For every edge ``(a, b)`` of a triangle, the third vertex: ``(a, b, w)``."""
    tri = list_triangles(pairs)
    sides = F.array(
        F.struct(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.col("z").alias("w")),
        F.struct(F.least("x", "z").alias("a"), F.greatest("x", "z").alias("b"), F.col("y").alias("w")),
        F.struct(F.least("y", "z").alias("a"), F.greatest("y", "z").alias("b"), F.col("x").alias("w")))
    return tri.select(F.explode(sides).alias("s")).select("s.a", "s.b", "s.w")


# -------------------------------------------------------------------------- motifs

def reciprocal_edges(edges: DataFrame, edge_id: str) -> DataFrame:
    """Ordered pairs of edge rows (e, f) with e.src = f.dst and e.dst = f.src.

    Output size is the product of the two directions' multiplicities per vertex pair,
    so the self-join is salted on hot pairs.
    """
    from ferrule.operators.joins import salted_inner_join

    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col(edge_id).alias("e_id"))
    f = edges.select(F.col("dst").alias("fa"), F.col("src").alias("fb"), F.col(edge_id).alias("f_id"))
    return salted_inner_join(e, f, ["a", "b"], ["fa", "fb"]).select("a", "b", "e_id", "f_id")


def top_routes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ``(src, dst)`` pairs (ties by src, then dst)."""
    from ferrule.operators.relational import top_k

    counts = edge_multiplicity(edges).withColumnRenamed("w", "n")
    return top_k(counts, [F.col("n").desc(), "src", "dst"], k)


def reachable(pairs: DataFrame, starts: Sequence[str] | DataFrame) -> DataFrame:
    """``(start, id)`` for every vertex reachable from each start (itself included)."""
    if not isinstance(starts, DataFrame):
        spark = pairs.sparkSession
        starts = spark.createDataFrame([(s,) for s in starts], "id string")
    out = bfs_levels(pairs, starts.select(F.col("id").alias("source"), "id"))
    return out.select(F.col("source").alias("start"), "id")
