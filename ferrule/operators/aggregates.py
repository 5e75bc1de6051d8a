"""Aggregates with a decision attached: parity classes, per-key set intersection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.numbers import parity


def parity_counts(df: DataFrame, col: str) -> DataFrame:
    """``(parity, n, total)`` for ODD and EVEN values; nulls are skipped."""
    return (df.filter(F.col(col).isNotNull())
            .groupBy(parity(col).alias("parity"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(col).cast("bigint")).alias("total")))


def intersect_by_key(df: DataFrame, key: str, array_col: str, out: str = "common") -> DataFrame:
    """Per key, the items present in every row of that key (sorted, distinct).

    Rows with a null array are ignored; a key whose rows share nothing gets an empty
    array.  Items are counted per key rather than collecting each key's rows, so a key
    with many rows is still combined map-side.
    """
    rows = df.filter(F.col(array_col).isNotNull())
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    items = (rows.select(key, F.explode(F.array_distinct(array_col)).alias("_item"))
             .groupBy(key, "_item").agg(F.count(F.lit(1)).alias("_hits")))
    common = (items.join(per_key, on=key)
              .filter(F.col("_hits") == F.col("_rows"))
              .groupBy(key).agg(F.array_sort(F.collect_list("_item")).alias(out)))
    return (per_key.join(common, on=key, how="left")
            .select(key, F.coalesce(F.col(out), F.array().cast(common.schema[out].dataType)).alias(out)))


def max_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Largest value per key, combined partially per task then finally per key."""
    return df.groupBy(*keys).agg(F.max(value).alias(out))
