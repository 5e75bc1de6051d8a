"""Model jobs: acceptance criteria rather than fixed outputs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ferrule.plans import  hospital, posts, trips
from ferrule.sources.tables import read_table


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_kmeans_is_converged(spark, mid_dir):
    out = hospital.hospital_kmeans(spark, mid_dir)
    enc = read_table(spark, mid_dir, "hospital_visits").dropDuplicates(["encounter_id"])
    pts = enc.join(out, "encounter_id").select(*hospital.CLUSTER_FEATURES, "cluster").toPandas()
    x = pts[hospital.CLUSTER_FEATURES].to_numpy(float)
    lab = pts["cluster"].to_numpy()
    assert set(lab) == {0, 1}
    centres = np.array([x[lab == c].mean(axis=0) for c in (0, 1)])
    d = np.linalg.norm(x[:, None, :] - centres[None, :, :], axis=2)
    own = d[np.arange(len(x)), lab]
    other = d[np.arange(len(x)), 1 - lab]
    assert np.all(own <= other * 1.001 + 1e-9)


def _penalised_ls(beta, b0, x, y, lam=0.3, alpha=0.8):
    sd = x.std(axis=0, ddof=1)
    resid = y - x @ beta - b0
    bs = beta * sd
    return 0.5 * np.mean(resid ** 2) + lam * (alpha * np.abs(bs).sum() + (1 - alpha) / 2 * (bs ** 2).sum())


def test_approx_quantiles_within_rank_tolerance(spark, mid_dir):
    got = {r.start_terminal: r for r in trips.approx_trip_duration_quantiles(spark, mid_dir).collect()}
    df = read_table(spark, mid_dir, "bike_trips").dropDuplicates(["trip_id"]).toPandas()
    for term, grp in df.groupby("start_terminal"):
        values = np.sort(grp["duration_s"].to_numpy())
        n = len(values)
        r = got[term]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_words_close(spark, mid_dir):
    got = {r.lang: r.approx_words for r in posts.approx_distinct_words_by_lang(spark, mid_dir).collect()}
    exact = (read_table(spark, mid_dir, "feed_posts")
             .select("lang", F.explode(F.split(F.trim(F.regexp_replace("text", r"[ \t\n\r\f]+", " ")), " ")).alias("w"))
             .filter(F.col("w") != "").groupBy("lang").agg(F.count_distinct("w").alias("n")).collect())
    for r in exact:
        assert abs(got[r.lang] - r.n) <= 0.05 * r.n


def test_kmeans_centres_are_cluster_means(spark, mid_dir):
    centres = {(r.cluster, r.measure): r.value for r in hospital.hospital_kmeans_centres(spark, mid_dir).collect()}
    out = hospital.hospital_kmeans(spark, mid_dir)
    enc = read_table(spark, mid_dir, "hospital_visits").select("encounter_id", *hospital.CLUSTER_FEATURES).distinct()
    means = enc.join(out, "encounter_id").groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in hospital.CLUSTER_FEATURES]).collect()
    for row in means:
        for c in hospital.CLUSTER_FEATURES:
            assert centres[(row.cluster, c)] == pytest.approx(row[c], rel=1e-3)
