"""Bike-share station graph: stations are vertices (by name), trips are directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.pairs import concat_strict
from ferrule.operators import graph as G
from ferrule.operators.relational import scalar_row, top_k, union_all
from ferrule.sources.tables import read_table

CENTRAL_HUB = "Central Transit Hub"
# The three hub stations of the network.
HUBS = ("Central Transit Hub", "Ferry Terminal Plaza", "University Main Gate")
LANDMARKS = ("Central Transit Hub", "Ferry Terminal Plaza")

# The edge rows every station-graph job shares, stated once for the SQL checks.
_EDGE_CTE = """edges AS (SELECT start_station AS src, end_station AS dst, trip_id FROM bike_trips
                WHERE end_station IS NOT NULL)"""
_KEPT_CTE = _EDGE_CTE + """,
ids AS (SELECT DISTINCT name AS id FROM bike_stations),
kept AS (SELECT * FROM edges WHERE src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids))"""


def trip_edges(trips: DataFrame) -> DataFrame:
    """Edge rows ``(src, dst, trip_id)``: every trip that has an end station."""
    return (trips.filter(F.col("end_station").isNotNull())
            .select(F.col("start_station").alias("src"), F.col("end_station").alias("dst"), "trip_id"))


def station_graph(spark: SparkSession, base_dir: str) -> G.Graph:
    """Vertices: distinct whole station rows keyed by name; edges: trips with an end."""
    stations = read_table(spark, base_dir, "bike_stations")
    trips = read_table(spark, base_dir, "bike_trips")
    return G.build_graph(stations, trip_edges(trips), "name", "src", "dst")


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_edges(read_table(spark, base_dir, "bike_trips"))


def station_in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming trips per end-station name."""
    return G.in_degrees(_edges(spark, base_dir))


STATION_IN_DEGREES_SQL = "WITH " + _EDGE_CTE + " SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"


def station_out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing trips (with an end) per start-station name."""
    return G.out_degrees(_edges(spark, base_dir))


STATION_OUT_DEGREES_SQL = "WITH " + _EDGE_CTE + " SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"


def station_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips touching each station name; a round trip counts twice."""
    return G.degrees(_edges(spark, base_dir))


STATION_DEGREES_SQL = "WITH " + _EDGE_CTE + """
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id
"""


def station_top_degrees(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stations with most incoming, outgoing and total trips."""
    edges = _edges(spark, base_dir)
    kinds = [("in", G.in_degrees(edges), "in_degree"), ("out", G.out_degrees(edges), "out_degree"),
             ("all", G.degrees(edges), "degree")]
    tops = [top_k(df.select("id", F.col(col).alias("degree")), [F.col("degree").desc(), "id"], k)
            .select(F.lit(kind).alias("kind"), F.col("pos").cast("int"), "id", "degree")
            for kind, df, col in kinds]
    return union_all(*tops)


STATION_TOP_DEGREES_SQL = "WITH " + _EDGE_CTE + """,
d AS (SELECT 'in' AS kind, dst AS id, count(*) AS degree FROM edges GROUP BY dst
      UNION ALL SELECT 'out', src, count(*) FROM edges GROUP BY src
      UNION ALL SELECT 'all', id, count(*) FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id),
r AS (SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY degree DESC, id) AS INTEGER) AS pos, id, degree FROM d)
SELECT kind, pos, id, degree FROM r WHERE pos <= 5
"""


def station_degree_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-degree over out-degree for station names with both."""
    return G.degree_ratio(_edges(spark, base_dir))


STATION_DEGREE_RATIO_SQL = "WITH " + _EDGE_CTE + """,
i AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM edges GROUP BY src)
SELECT i.id, CAST(i.n AS DOUBLE) / o.n AS ratio FROM i JOIN o ON i.id = o.id
"""


def station_top_routes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed routes."""
    top = G.top_routes(_edges(spark, base_dir), k)
    return top.select(F.col("pos").cast("int"), "src", "dst", "n")


STATION_TOP_ROUTES_SQL = "WITH " + _EDGE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, src, dst) AS INTEGER) AS pos, src, dst, count(*) AS n
FROM edges GROUP BY src, dst ORDER BY count(*) DESC, src, dst LIMIT 10
"""


def station_graph_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and distinct vertex and edge counts of the station graph."""
    stations = read_table(spark, base_dir, "bike_stations")
    edges = _edges(spark, base_dir)
    # one pass over the trips for both edge counts (src and dst are never null here)
    edge_counts = edges.agg(F.count(F.lit(1)).alias("edges"), F.count_distinct("src", "dst").alias("distinct_edges"))
    return scalar_row(
        vertex_rows=stations.distinct().agg(F.count(F.lit(1))),
        vertex_ids=stations.agg(F.count_distinct("name")),
        edges=edge_counts.select("edges"),
        distinct_edges=edge_counts.select("distinct_edges"),
    )


STATION_GRAPH_STATS_SQL = "WITH " + _EDGE_CTE + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_stations)) AS vertex_rows,
       (SELECT count(DISTINCT name) FROM bike_stations) AS vertex_ids,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS distinct_edges
"""


def station_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude and longitude joined by a space for every distinct station row."""
    stations = read_table(spark, base_dir, "bike_stations").distinct()
    return stations.select("station_id", "name", concat_strict("lat", "long", sep=" ").alias("position"))


STATION_COORDINATES_SQL = """
SELECT station_id, name, CAST(lat AS VARCHAR) || ' ' || CAST(long AS VARCHAR) AS position
FROM (SELECT DISTINCT * FROM bike_stations)
"""


def station_distinct_dockcounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct dock counts (null once if present)."""
    return read_table(spark, base_dir, "bike_stations").select("dockcount").distinct()


STATION_DISTINCT_DOCKCOUNTS_SQL = "SELECT DISTINCT dockcount FROM bike_stations"


def station_typed_load(spark: SparkSession, base_dir: str, date_pattern: str = "M/d/yyyy") -> DataFrame:
    """Station rows with the installation text parsed as a date; other layouts give null."""
    stations = read_table(spark, base_dir, "bike_stations")
    parsed = F.try_to_timestamp(F.col("installation"), F.lit(date_pattern)).cast("date")
    return stations.select("station_id", "name", "dockcount", "landmark", parsed.alias("installation_date"))


STATION_TYPED_LOAD_SQL = """
SELECT station_id, name, dockcount, landmark,
       CASE WHEN regexp_full_match(installation, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(installation, '%m/%d/%Y') AS DATE) END AS installation_date
FROM bike_stations
"""


def station_edge_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept edge row weighted by one over its source's kept out-degree."""
    kept = G.kept_edges(station_graph(spark, base_dir))
    return G.edge_weights(kept).select("src", "dst", "trip_id", F.col("weight").cast("double"))


STATION_EDGE_WEIGHTS_SQL = "WITH " + _KEPT_CTE + """
SELECT src, dst, trip_id, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM kept
"""


def station_reciprocal_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs of kept trips running in opposite directions between two stations."""
    kept = G.kept_edges(station_graph(spark, base_dir))
    out = G.reciprocal_edges(kept, "trip_id")
    return out.select("a", "b", F.col("e_id").alias("e_trip_id"), F.col("f_id").alias("f_trip_id"))


STATION_RECIPROCAL_ROUTES_SQL = "WITH " + _KEPT_CTE + """
SELECT e.src AS a, e.dst AS b, e.trip_id AS e_trip_id, f.trip_id AS f_trip_id
FROM kept e JOIN kept f ON e.src = f.dst AND e.dst = f.src
"""


def station_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through each station in the undirected simple graph, zeros included."""
    g = station_graph(spark, base_dir)
    pairs = G.undirected_simple(G.kept_edges(g))
    return G.triangle_counts(G.vertex_ids(g), pairs)


STATION_TRIANGLES_SQL = "WITH " + _KEPT_CTE + """,
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM kept WHERE src <> dst),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
      JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b),
c AS (SELECT v AS id, count(*) AS n FROM (SELECT x AS v FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY v)
SELECT ids.id, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles FROM ids LEFT JOIN c ON ids.id = c.id
"""


def station_pagerank(spark: SparkSession, base_dir: str, reset: float = 0.15, tol: float = 0.01) -> DataFrame:
    """PageRank over kept trips until no rank moves by more than ``tol``."""
    g = station_graph(spark, base_dir)
    return G.pagerank(G.vertex_ids(g), G.kept_edges(g), reset=reset, tol=tol)


def station_label_propagation(spark: SparkSession, base_dir: str, rounds: int = 5) -> DataFrame:
    """Communities from five synchronous rounds of label propagation."""
    g = station_graph(spark, base_dir)
    return G.label_propagation(G.vertex_ids(g), G.kept_edges(g), rounds)


def _named_vertices(spark: SparkSession, g: G.Graph, names) -> DataFrame:
    wanted = spark.createDataFrame([(n,) for n in names], "id string")
    return wanted.join(G.vertex_ids(g), on="id", how="left_semi")


def station_bfs_levels(spark: SparkSession, base_dir: str, start: str = CENTRAL_HUB) -> DataFrame:
    """Breadth-first level of every station reachable from ``start``."""
    g = station_graph(spark, base_dir)
    pairs = G.kept_edges(g).select("src", "dst").distinct()
    seeds = _named_vertices(spark, g, [start]).select(F.col("id").alias("source"), "id")
    return G.bfs_levels(pairs, seeds).select("id", "level")


def station_reachable_from_hubs(spark: SparkSession, base_dir: str, starts=HUBS) -> DataFrame:
    """Every station reachable from each hub by following trips (itself included)."""
    g = station_graph(spark, base_dir)
    pairs = G.kept_edges(g).select("src", "dst").distinct()
    return G.reachable(pairs, _named_vertices(spark, g, starts))


def station_shortest_paths(spark: SparkSession, base_dir: str, landmarks=LANDMARKS) -> DataFrame:
    """Fewest trips from every station to each landmark station."""
    g = station_graph(spark, base_dir)
    pairs = G.kept_edges(g).select("src", "dst").distinct()
    return G.shortest_path_lengths(pairs, _named_vertices(spark, g, landmarks))


def station_bfs_paths(spark: SparkSession, base_dir: str, start: str = CENTRAL_HUB,
                      max_docks: int = 15, max_length: int = 10) -> DataFrame:
    """All shortest trip paths from ``start`` to the nearest stations with few docks."""
    g = station_graph(spark, base_dir)
    targets = g.vertices.filter(F.col("dockcount") < max_docks).select("id").distinct()
    kept = G.kept_edges(g).select("src", "dst", F.col("trip_id").alias("edge_id"))
    out = G.shortest_paths_to_targets(kept, _named_vertices(spark, g, [start]), targets,
                                      max_length=max_length, edge_id="edge_id")
    return out.select("path", F.col("edge_ids").alias("trip_ids"), "length")


# The station graph's vertex columns as written.
VERTEX_COLUMNS = ["id", "station_id", "lat", "long", "dockcount", "landmark", "installation"]
VERTEX_SCHEMA = ("id string, station_id bigint, lat double, long double, dockcount int, "
                 "landmark string, installation string")


def export_station_graph(spark: SparkSession, stations_path: str, trips_path: str,
                         out_dir: str | None = None) -> DataFrame:
    """Build the station graph from CSV files with header names and save it as CSV folders.

    Vertices are the distinct whole station rows with ``name`` renamed ``id``; edges are
    the trips that have an end station, as ``(src, dst, trip_id)``.  Returns the written
    vertex folder read back.
    """
    from ferrule.session import scratch_path
    from ferrule.sources.csv import read_csv, write_csv

    stations = read_csv(spark, stations_path, header=True, escape='"')
    trips = read_csv(spark, trips_path, header=True, escape='"')
    typed = stations.select(
        F.col("name").alias("id"), F.col("station_id").try_cast("bigint").alias("station_id"),
        F.col("lat").try_cast("double").alias("lat"), F.col("long").try_cast("double").alias("long"),
        F.col("dockcount").try_cast("int").alias("dockcount"), "landmark", "installation")
    graph = G.build_graph(typed.withColumnRenamed("id", "name"),
                          trip_edges(trips.withColumn("trip_id", F.col("trip_id").try_cast("bigint"))),
                          "name", "src", "dst")
    base = out_dir or scratch_path(spark, "station-graph")
    write_csv(graph.vertices.select(*VERTEX_COLUMNS), f"{base}/vertices", header=True, escape='"')
    write_csv(graph.edges.select("src", "dst", "trip_id"), f"{base}/edges", header=True, escape='"')
    return spark.read.schema(VERTEX_SCHEMA).csv(f"{base}/vertices", header=True, escape='"')
