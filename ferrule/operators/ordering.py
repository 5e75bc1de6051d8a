"""Distributed sorts that number rows: a global position or a position within groups.

A ``row_number`` over an unpartitioned window runs in a single task, and one over a
window partitioned by a hot group runs that group in a single task.  Instead the rows
are range-partitioned on (group, order) - which splits a hot group across tasks by
sampled bounds - sorted within partitions, and materialised with their partition id
and in-partition index.  Per-(group, partition) counts then give each slice its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.session import checkpoint_root

ColumnLike = str | Column


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_with_position(df: DataFrame, order: Sequence[ColumnLike], group: Sequence[str] = (),
                       pos: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free ``pos`` following ``order`` (within ``group`` if given).

    Rows equal in every key are interchangeable.  The sorted, tagged rows are written to
    the checkpoint folder once, so the numbering is stable even if executors are lost
    while the positions are joined back.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(g) for g in group] + [_c(c) for c in order]
    # without an explicit count the adaptive planner sizes the range partitions to the data
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    tagged = (ranged
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    group_cols = list(group)
    stats = tagged.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)]
    stats = stats.select(*renamed, F.col("_pid").alias("_spid"), "_offset", "_first")
    if not group_cols:
        # one row per partition: a proven small side
        stats = F.broadcast(stats)
    # null group keys form a group of their own, so the keys are matched null-safely
    cond = [tagged["_pid"] == stats["_spid"]] + [
        tagged[g].eqNullSafe(stats[f"_g{i}"]) for i, g in enumerate(group_cols)]
    joined = tagged.join(stats, on=cond, how="inner").drop("_spid", *[f"_g{i}" for i in range(len(group_cols))])
    return (joined.withColumn(pos, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_offset", "_first", "_cnt"))


def lowest_running_sum(df: DataFrame, group: Sequence[str], time: str, value: str, part: Column) -> DataFrame:
    """The lowest sum that ``value`` reaches in each group as rows come in order of ``time``.

    Rows of one time count together, and the empty start counts as 0.  A group is cut by
    ``part``, which must not fall as ``time`` rises (an hour, say).  Each part is summed up
    on its own as its total and its lowest running sum, and only these are put in order,
    so that a large group is spread over several tasks.  Returns ``group`` and ``lowest``.
    """
    rows = df.select(*group, F.col(time).alias("_time"), F.col(value).alias("_value"), part.alias("_part"))
    running = F.sum("_value").over(Window.partitionBy(*group, "_part").orderBy("_time"))  # equal times are summed together
    parts = rows.withColumn("_running", running).groupBy(*group, "_part").agg(
        F.sum("_value").alias("_total"), F.min("_running").alias("_lowest"))
    before = F.sum("_total").over(Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("_reached", F.coalesce(before, F.lit(0)) + F.col("_lowest"))
            .groupBy(*group).agg(F.least(F.min("_reached"), F.lit(0)).alias("lowest")))


def with_row_before(df: DataFrame, group: Sequence[str], order: Sequence[str], part: Column, before: str = "before") -> DataFrame:
    """Add ``before``, a struct of the row right before in ``order`` within the group; null for its first row.

    A group is cut by ``part``, which must not fall as ``order`` rises (a day, say).  Only
    the last row of each part is carried over to the next one, so that a large group is
    spread over several tasks.  Rows with a null in ``group`` are left out.
    """
    rows = df.withColumn("_part", part)
    row = F.struct(*df.columns)
    last = rows.groupBy(*group, "_part").agg(F.max_by(row, F.struct(*order)).alias("_last"))
    carried = last.select(*group, "_part", F.lag("_last").over(Window.partitionBy(*group).orderBy("_part")).alias("_carried"))
    inside = F.lag(row).over(Window.partitionBy(*group, "_part").orderBy(*order))
    return (rows.join(carried, [*group, "_part"]).withColumn(before, F.coalesce(inside, "_carried"))
            .select(*df.columns, before))
