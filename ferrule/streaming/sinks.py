"""Restart-safe stream sinks.

* :func:`append_to_table` writes new rows with the file sink, whose commit log makes a
  restart from the checkpoint neither lose nor repeat rows.
* :func:`upsert_to_table` keeps aggregates current: each micro-batch writes its updated
  rows into its own ``batch=<id>`` folder, so a replayed batch replaces its own output.  :func:`read_latest` returns, per key, the
  row of the newest batch.  Unlike append mode, it does not withhold windows that the
  watermark has not yet closed, so a bounded replay reports every row.
* :func:`append_to_folders` writes new rows as Parquet and as text in one folder per key.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.session import session_setting

STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful query: two per core the cluster offers.

    A stream fixes its state partition count at its first start (later restarts reuse
    the count kept in the checkpoint), so it follows the cluster's parallelism rather
    than the batch shuffle setting, which may be tuned for very different volumes.
    """
    return max(1, 2 * spark.sparkContext.defaultParallelism)


@contextmanager
def _partitions_for_start(spark: SparkSession, bounded: bool):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions(spark)))
    try:
        # a first run over a long history holds all its windows at once, more than fit in memory
        with (session_setting(spark, "spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK),
              session_setting(spark, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")):
            yield
    finally:
        if bounded:
            spark.conf.set(key, before)


def _start(writer, spark: SparkSession, available_now: bool):
    with _partitions_for_start(spark, bounded=available_now):
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
            _refuse_dropped_rows(query)
    return query


def _refuse_dropped_rows(query) -> None:
    """Fail if a finished run lost rows that came later than its watermark allows.

    De-duplication is exempt: what it drops so late are copies delivered again.
    """
    late = sum(int(state["numRowsDroppedByWatermark"]) for progress in query.recentProgress
               for state in progress["stateOperators"] if not state["operatorName"].startswith("dedupe"))
    if late:
        raise RuntimeError(f"{late} rows arrived later than the watermark allows and were dropped; use a longer delay")


def append_to_table(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                    available_now: bool = True, file_format: str = "parquet"):
    """Append a stream's rows to a table of files; returns the finished (or running) query."""
    writer = (stream.writeStream.format(file_format).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, stream.sparkSession, available_now)


def write_folders(rows: DataFrame, path: str, key: str, local: bool) -> None:
    """Write ``rows`` as JSON lines, one file in a folder ``<key>=<value>`` for each value of ``key``.

    Folders that are there already are replaced, others stay.  On a ``local`` (or mounted)
    disk Hadoop starts three processes for each folder to set permissions, which takes far
    longer than the writing, so there each task writes its files itself.
    """
    if not local:
        (rows.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).json(path))
        return
    root = path.removeprefix("file:")

    def write(lines: Iterator[Row]) -> None:
        attempt, out, last = TaskContext.get().taskAttemptId(), None, None
        for value, line in lines:
            if out is None or value != last:
                _finish(out)
                folder, last = f"{root}/{key}={value}", value
                os.makedirs(folder, exist_ok=True)
                out = open(f"{folder}/.part-{attempt}", "w", encoding="utf-8")
            out.write(line + "\n")
        _finish(out)

    lines = rows.select(key, F.to_json(F.struct(*[c for c in rows.columns if c != key])))
    lines.repartition(key).sortWithinPartitions(key).foreachPartition(write)


def _finish(out) -> None:
    """Give a file its final name, in place of what an earlier attempt left."""
    if out is not None:
        out.close()
        os.replace(out.name, f"{os.path.dirname(out.name)}/part.json")


def append_to_folders(stream: DataFrame, table: str, folders: str, checkpoint: str, key: str,
                      available_now: bool = True):
    """Write a stream's new rows to ``<table>/batch=<id>`` and to one folder for each ``key``.

    Reading the table does not open the many small files.  All rows of a key must come in
    one micro-batch, as those of a finished window do.  A replayed batch replaces its output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{table}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        written = batch.sparkSession.read.schema(batch.schema).parquet(path)
        write_folders(written, folders, key, on_local_disk(written))

    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    return _start(writer, stream.sparkSession, available_now)


def on_local_disk(written: DataFrame) -> bool:
    """Whether the files that a DataFrame reads lie on a local or mounted disk."""
    return all(name.startswith("file:") for name in written.inputFiles())


def print_heads(rows: DataFrame, window: str, n: int, file=None) -> None:
    """Print the first ``n`` rows of every window, one line a window, in window order.

    Lines go to ``file``, or else to the standard error of the task that holds them (on a
    cluster, the executor's log), so that many windows don't all pass through one process.
    """
    others = [c for c in rows.columns if c != window]
    first = Window.partitionBy(window).orderBy(*others)
    heads = rows.withColumn("_at", F.row_number().over(first)).filter(F.col("_at") <= n)
    lines = heads.groupBy(window).agg(F.array_sort(F.collect_list(F.struct("_at", *others))).alias("head")).orderBy(window)

    def show(some: Iterator[Row], to=None) -> None:
        for line in some:
            print(f"{line[0]}: {[tuple(row)[1:] for row in line[1]]}", file=to or sys.stderr)

    if file is None:
        lines.foreachPartition(show)
    else:
        show(lines.toLocalIterator(), file)


def upsert_to_table(stream: DataFrame, path: str, checkpoint: str, show_rows: int = 0,
                    available_now: bool = True):
    """Write each micro-batch's updated aggregate rows to ``<path>/batch=<id>``.

    A batch replayed after a restart overwrites its own folder, so nothing is repeated.
    With ``show_rows`` the head of each batch is printed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if show_rows:
            written = batch.sparkSession.read.schema(batch.schema).parquet(f"{path}/batch={batch_id}")
            print(f"batch {batch_id}: {[tuple(r) for r in written.limit(show_rows).collect()]}", file=sys.stderr)

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    return _start(writer, stream.sparkSession, available_now)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """Per key, the row written by the newest batch of :func:`upsert_to_table`."""
    try:
        table = spark.read.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in table.columns if c not in keys and c != "batch"]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(v).alias(v) for v in values])


def to_console(stream: DataFrame, rows: int = 10, mode: str = "append", available_now: bool = True):
    """Print the head of every micro-batch (for watching a stream, not for results)."""
    writer = (stream.writeStream.format("console").outputMode(mode)
              .option("numRows", rows).option("truncate", False))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_open_aggregates(spark: SparkSession, checkpoint: str, operator: str = "stateStoreSave") -> DataFrame:
    """Aggregate rows still held in a stream's state (windows the watermark has not closed).

    Reads the latest committed state of the streaming aggregation through Spark's state
    data source and flattens key and value into columns.  Together with the finished
    rows an append-mode query has written, this gives the complete result of a bounded
    replay without waiting for later data.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    ids = [r.operatorId for r in meta.filter(F.col("operatorName") == operator).collect()]
    if not ids:
        raise ValueError(f"no {operator} operator in {checkpoint}")
    state = spark.read.format("statestore").option("operatorId", ids[0]).load(checkpoint)
    values = state.schema["value"].dataType.names
    return state.select(*[f"key.{k}" for k in state.schema["key"].dataType.names if k not in values], "value.*")
