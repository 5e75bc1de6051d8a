"""Projections, filters, grouped aggregates, heads and set operations.

Most are one or two built-in calls.  They exist to fix a decision in one place: how
ties are broken, how nulls group, which side of a join keeps unmatched rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Pick fields by 0-based position, keeping their names."""
    names = df.columns
    return df.select(*[F.col(f"`{names[i]}`") for i in positions])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str],
                   drop: Sequence[str] = ()) -> DataFrame:
    """Rename columns by name (a mapping) or by position (a full list of new names), then
    drop some.  Names may hold spaces and hyphens."""
    if isinstance(mapping, Mapping):
        out = df.withColumnsRenamed(dict(mapping))
    else:
        out = df.toDF(*mapping)
    return out.drop(*drop) if drop else out


def extract_fields(df: DataFrame, col: str, sep: str, positions: Mapping[str, int]) -> DataFrame:
    """Pick fields of a delimited text column by 0-based position (not quote-aware).

    The line is split once; a missing field is null.  ``sep`` is a regular expression.
    """
    parts = F.split(F.col(col), sep)
    return df.select(*[F.get(parts, i).alias(name) for name, i in positions.items()])


def preview(df: DataFrame, n: int = 20) -> list:
    """The first ``n`` rows as a list; always bounded, so it is safe on any table."""
    return df.take(n)


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive one- or two-sided range; null never qualifies."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.filter(cond)


def filter_like(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Conjunction of case-sensitive SQL ``LIKE`` tests (no wildcard means equality)."""
    cond = F.lit(True)
    for col, pattern in patterns.items():
        cond = cond & F.col(col).like(pattern)
    return df.filter(cond)


def drop_sentinel(df: DataFrame, col: str, sentinel: str) -> DataFrame:
    """Remove rows whose column equals a marker text such as ``"NULL"`` (nulls are kept)."""
    return df.filter(F.col(col).isNull() | (F.col(col) != sentinel))


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row tied at the column's maximum (``IN (SELECT MAX ...)``).

    The maximum is a one-row aggregate, so broadcasting it is always safe.
    """
    top = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(top), on=col, how="left_semi")


def with_group_max(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Each row gains its group's maximum of ``value`` (null key: null maximum).

    Written as a left join to the per-group maxima rather than a window, so that a hot
    key is pre-aggregated map-side and never gathered into a single window task.
    """
    maxima = df.groupBy(key).agg(F.max(value).alias(out)).filter(F.col(key).isNotNull())
    return df.join(maxima, on=key, how="left")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def find_duplicates(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Key combinations seen more than once, with their counts (null equals null)."""
    return count_by(df, keys, name).filter(F.col(name) > 1)


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``pos``.

    ``order`` must end in a unique key for a deterministic answer.  Sort and limit stay
    adjacent so Spark plans a distributed top-k (TakeOrderedAndProject); the position is
    numbered over at most ``k`` rows.
    """
    order_cols = [_c(c) for c in order]
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order_cols)))


def first_n(df: DataFrame, order: Sequence[ColumnLike], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (no position column)."""
    return df.orderBy(*[_c(c) for c in order]).limit(n)


def nth_row(df: DataFrame, order: Sequence[ColumnLike], n: int) -> DataFrame:
    """The ``n``-th row (1-based) in ``order``, or no row on a shorter input."""
    return df.orderBy(*[_c(c) for c in order]).offset(n - 1).limit(1)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out


def scalar_row(**metrics: DataFrame) -> DataFrame:
    """Combine one-value DataFrames into one row with a column per name.

    Each input is a one-row, one-column aggregate.  They are stacked as
    ``(name, value)`` rows and pivoted by a global aggregate, avoiding a cross join.
    """
    stacked = union_all(*[
        df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("bigint").alias("value"))
        for name, df in metrics.items()])
    return stacked.agg(*[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
                         for name in metrics])


def all_columns_order(df: DataFrame, first: Sequence[str] = ()) -> list[Column]:
    """Ascending order on ``first`` then every other column in table order, nulls first."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(f"`{c}`").asc_nulls_first() for c in [*first, *rest]]


def run_sql(spark, text: str, **views: DataFrame) -> DataFrame:
    """Run SQL in which the given names stand for DataFrames.

    They are temporary views only meanwhile; views that the caller has under the same
    names are put back.
    """
    taken = {name: spark.table(name) for name in views if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(text)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in taken.items():
            df.createOrReplaceTempView(name)
