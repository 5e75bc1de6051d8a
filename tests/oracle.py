"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bike_stations", "bike_trips", "cup_editions", "football_matches", "survey_responses",
          "feed_posts", "friend_lists", "word_links", "matrix_cells", "census_people",
          "hospital_visits", "car_specs"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    try:
        return normalise(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, base_dir: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(base_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    mismatch = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatch, mismatch[:5]
