"""Stream sources beyond Parquet tables: folders of text files and sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_files(spark: SparkSession, path: str, fmt: str = "text", schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files already in a folder, then files that arrive later (one row per line for text)."""
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket with their arrival time (``value``, ``timestamp``).

    A socket cannot be replayed after a failure, so this source suits demonstrations;
    nothing connects until a query on it starts.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load())
