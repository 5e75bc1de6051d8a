"""Load the named Parquet tables that jobs read, as batch or as stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, ``<base_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: files present now and files that arrive later.

    A table stored as a single file is streamed from its folder with a glob filter, so
    that the stream source watches the folder like any other landing zone.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir)
    return reader.load(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a result once as Parquet under the checkpoint folder and read it back.

    Used when one result feeds several sinks: the work runs once, and the written copy
    survives the loss of the executors that computed it.
    """
    from ferrule.session import scratch_path

    path = scratch_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
