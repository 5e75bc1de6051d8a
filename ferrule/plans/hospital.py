"""Hospital encounters: readmission shares and a two-means clustering."""

from __future__ import annotations

import sys

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.ml import assemble
from ferrule.session import persist_adaptive
from ferrule.sources.csv import read_csv
from ferrule.sources.profile import profile_columns
from ferrule.sources.tables import read_table

# The admission and stay measures the clustering uses.
CLUSTER_FEATURES = ["admission_type_id", "discharge_disposition_id", "admission_source_id",
                    "time_in_hospital", "num_lab_procedures"]

MAX_ITER = 200


def _encounters(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    """One row per encounter: copies are identical rows, so a hash ``distinct`` of the
    needed columns removes them."""
    return read_table(spark, base_dir, "hospital_visits").select("encounter_id", *columns).distinct()


def hospital_readmission_by_admission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters per admission type by readmission outcome, with the early share."""
    enc = _encounters(spark, base_dir, ["admission_type_id", "readmitted"])
    out = enc.groupBy("admission_type_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("readmitted") == "<30", 1)).alias("n_lt30"),
        F.count(F.when(F.col("readmitted") == ">30", 1)).alias("n_gt30"),
        F.count(F.when(F.col("readmitted") == "NO", 1)).alias("n_no"))
    return out.withColumn("share_lt30", (F.col("n_lt30") / F.col("n")).cast("double"))


HOSPITAL_READMISSION_BY_ADMISSION_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) encounter_id, admission_type_id, readmitted FROM hospital_visits)
SELECT admission_type_id, count(*) AS n,
       count(*) FILTER (WHERE readmitted = '<30') AS n_lt30,
       count(*) FILTER (WHERE readmitted = '>30') AS n_gt30,
       count(*) FILTER (WHERE readmitted = 'NO') AS n_no,
       CAST(count(*) FILTER (WHERE readmitted = '<30') AS DOUBLE) / count(*) AS share_lt30
FROM e GROUP BY admission_type_id
"""


def hospital_kmeans(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Cluster id of every encounter under k-means on five unscaled measures.

    Iterates until the centres stop moving so the result is a converged k-means
    solution; the centres are reported on standard error.
    """
    model, points = _kmeans(spark, base_dir, k, seed)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    print(f"k-means centres: {centres}", file=sys.stderr)
    return model.transform(points).select("encounter_id", F.col("prediction").cast("int").alias("cluster"))


def _kmeans(spark: SparkSession, base_dir: str, k: int, seed: int):
    enc = _encounters(spark, base_dir, CLUSTER_FEATURES).select(
        "encounter_id", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])
    points = persist_adaptive(assemble(enc, CLUSTER_FEATURES))
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITER, tol=0.0, featuresCol="features").fit(points)
    if model.summary.numIter >= MAX_ITER:
        raise RuntimeError(f"k-means did not converge in {MAX_ITER} iterations")
    return model, points


def hospital_kmeans_centres(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """The two cluster centres of :func:`hospital_kmeans`, one row per (cluster, measure)."""
    model, points = _kmeans(spark, base_dir, k, seed)
    rows = [(c, f, float(v)) for c, centre in enumerate(model.clusterCenters())
            for f, v in zip(CLUSTER_FEATURES, centre)]
    points.unpersist()
    return spark.createDataFrame(rows, "cluster int, measure string, value double")


def inferred_profile_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Inferred type and value profile of each column of encounters in CSV text with a header."""
    return profile_columns(read_csv(spark, path, escape='"'))
