"""Types and profiles of the columns of delimited text that declares none.

Types form an order from narrow to wide, and a column needs the widest type that any of
its values needs.  So each task can sum up its own rows, and sums merge in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
#: From narrow to wide.
TYPES = ("int", "bigint", "double", "string")


def needed_type(value: Column) -> Column:
    """The place in ``TYPES`` of the narrowest type that holds a text value."""
    number = F.when(value.rlike(WHOLE), value.try_cast("bigint"))
    return (F.when(number.between(-(1 << 31), (1 << 31) - 1), 0).when(number.isNotNull(), 1)
            .when(value.rlike(DECIMAL), 2).otherwise(3))


def profile_columns(text: DataFrame) -> DataFrame:
    """Infer the type of every column of ``text``, whose columns are all strings, and profile it.

    Returns a row per column: ``pos`` (from 0), ``column``, ``type``, ``present`` (values
    that are neither null nor empty), ``distinct_values`` (equal as numbers in numeric
    columns, else as text), and ``lowest`` and ``highest``, null in text columns.  A
    column without values has type ``string``.

    The table is read once.  Equal values of a column are counted together before they
    are shuffled, so a constant column costs one row a task.
    """
    names = text.columns
    cells = text.select(F.posexplode(F.array(*[text[f"`{name}`"] for name in names])).alias("pos", "value"))
    values = cells.filter("value <> ''").groupBy("pos", "value").agg(F.count("*").alias("n"))
    number = F.col("value").try_cast("double")
    whole = F.coalesce(F.when(F.col("value").rlike(WHOLE), F.col("value").try_cast("bigint")),
                       F.when((number == F.floor(number)) & (F.abs(number) < 2.0 ** 53), number.cast("bigint")))
    judged = values.select("pos", "n", needed_type(F.col("value")).alias("needs"), number.alias("number"),
                           F.coalesce(whole.cast("string"), number.cast("string")).alias("as_number"))
    numeric = F.max("needs") < TYPES.index("string")
    profile = judged.groupBy("pos").agg(
        F.get(F.array(*[F.lit(t) for t in TYPES]), F.max("needs")).alias("type"), F.sum("n").alias("present"),
        F.when(numeric, F.count_distinct("as_number")).otherwise(F.count("*")).alias("distinct_values"),
        F.when(numeric, F.min("number")).alias("lowest"), F.when(numeric, F.max("number")).alias("highest"))
    every = text.sparkSession.createDataFrame(list(enumerate(names)), "pos int, column string")
    return every.join(profile, "pos", "left").select(
        "pos", "column", F.coalesce("type", F.lit("string")).alias("type"), F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "lowest", "highest")
