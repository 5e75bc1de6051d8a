"""Readers and writers: adjacency layouts, malformed CSV records, key/value line round trips."""

import os


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_socket_source_schema_only(spark):
    from ferrule.streaming.sources import stream_socket

    # no query is started, so no connection is made
    df = stream_socket(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value", "timestamp"]


def test_rename_extract_preview(spark):
    from ferrule.operators.relational import extract_fields, preview, rename_columns

    df = spark.createDataFrame([("a|b|c",)], "line string")
    assert extract_fields(df, "line", r"\|", {"first": 0, "third": 2, "none": 5}).first().asDict() == \
        {"first": "a", "third": "c", "none": None}
    renamed = rename_columns(df.withColumn("x-y z", df.line), {"x-y z": "xyz"}, drop=["line"])
    assert renamed.columns == ["xyz"]
    assert len(preview(spark.range(100), 7)) == 7


def test_sql_over_dataframes_leaves_the_views_of_the_caller(spark):
    from ferrule.operators.relational import run_sql

    spark.range(3).createOrReplaceTempView("numbers")
    inner = run_sql(spark, "SELECT count(*) AS n FROM numbers JOIN others USING (id)", numbers=spark.range(5), others=spark.range(9))
    assert inner.first().n == 5 and spark.table("numbers").count() == 3 and not spark.catalog.tableExists("others")
    spark.catalog.dropTempView("numbers")
