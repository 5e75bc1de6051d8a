"""Workplace mental-health survey: counts, duplicates, heads of an ordered table, row picks.

The survey has no id, so jobs that need an order use submission time followed by every
other column; rows equal in all columns are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.operators.relational import (all_columns_order, find_duplicates, first_n, nth_row,
                                          select_by_position, top_k, union_all)
from ferrule.sources.tables import read_table

SURVEY_COLUMNS = ["submitted_at", "age", "gender", "country", "state", "self_employed",
                  "family_history", "treatment", "work_interfere", "no_employees", "remote_work",
                  "tech_company", "benefits", "care_options", "wellness_program", "leave", "comments"]
DUPLICATE_KEYS = SURVEY_COLUMNS[:14]
_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in SURVEY_COLUMNS)
_COLS_SQL = ", ".join(SURVEY_COLUMNS)


def _survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "survey_responses").select(*SURVEY_COLUMNS)


def survey_total_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of survey rows, double submissions included."""
    return _survey(spark, base_dir).agg(F.count(F.lit(1)).alias("total"))


SURVEY_TOTAL_ROWS_SQL = "SELECT count(*) AS total FROM survey_responses"


def survey_country_count_by_treatment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers that name a country, per treatment answer."""
    return _survey(spark, base_dir).groupBy("treatment").agg(F.count("country").alias("n"))


SURVEY_COUNTRY_COUNT_BY_TREATMENT_SQL = "SELECT treatment, count(country) AS n FROM survey_responses GROUP BY treatment"


def survey_age_max_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and mean age over all answers (null ages skipped)."""
    return _survey(spark, base_dir).agg(F.max("age").alias("max_age"), F.avg("age").cast("double").alias("avg_age"))


SURVEY_AGE_MAX_AVG_SQL = "SELECT max(age) AS max_age, avg(age) AS avg_age FROM survey_responses"


def survey_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer combinations (14 columns) submitted more than once, with counts."""
    return find_duplicates(_survey(spark, base_dir), DUPLICATE_KEYS)


SURVEY_DUPLICATES_SQL = f"""
SELECT {', '.join(DUPLICATE_KEYS)}, count(*) AS n FROM survey_responses
GROUP BY {', '.join(DUPLICATE_KEYS)} HAVING count(*) > 1
"""


def survey_nth_row(spark: SparkSession, base_dir: str, n: int = 13) -> DataFrame:
    """The ``n``-th row in (submission time, other columns) order, or none."""
    df = _survey(spark, base_dir)
    return nth_row(df, all_columns_order(df), n)


SURVEY_NTH_ROW_SQL = f"SELECT {_COLS_SQL} FROM survey_responses ORDER BY {_ORDER_SQL} LIMIT 1 OFFSET 12"


def survey_position_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields 0, 1 and 9 of every record: submission time, age, company size."""
    return select_by_position(_survey(spark, base_dir), [0, 1, 9])


SURVEY_POSITION_FIELDS_SQL = "SELECT submitted_at, age, no_employees FROM survey_responses"


def survey_union_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first seven rows followed by the first eight, stably sorted by country."""
    df = _survey(spark, base_dir)
    head8 = top_k(df, all_columns_order(df), 8, pos="i")
    head7 = head8.filter(F.col("i") <= 7)
    stacked = union_all(head7.withColumn("src", F.lit(0)), head8.withColumn("src", F.lit(1)))
    order = Window.orderBy(F.col("country").asc_nulls_first(), "src", "i")
    return stacked.select(*SURVEY_COLUMNS, F.row_number().over(order).cast("int").alias("pos"))


SURVEY_UNION_HEAD_SQL = f"""
WITH h AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS i FROM survey_responses ORDER BY {_ORDER_SQL} LIMIT 8),
u AS (SELECT *, 0 AS src FROM h WHERE i <= 7 UNION ALL SELECT *, 1 AS src FROM h)
SELECT {_COLS_SQL}, CAST(row_number() OVER (ORDER BY country NULLS FIRST, src, i) AS INTEGER) AS pos FROM u
"""


def survey_head_age_join(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows joined with themselves on equal age: (state, country) pairs.

    Both sides hold at most ``n`` rows, so broadcasting one is safe.
    """
    df = _survey(spark, base_dir)
    head = first_n(df, all_columns_order(df), n).select("age", "state", "country")
    left = head.select(F.col("age").alias("l_age"), "state")
    right = head.select(F.col("age").alias("r_age"), "country")
    return left.join(F.broadcast(right), F.col("l_age") == F.col("r_age")).select("state", "country")


SURVEY_HEAD_AGE_JOIN_SQL = f"""
WITH h AS (SELECT * FROM survey_responses ORDER BY {_ORDER_SQL} LIMIT 50)
SELECT l.state, r.country FROM h l JOIN h r ON l.age = r.age
"""


# The survey file's declared schema.
SURVEY_TEXT_SCHEMA = (
    "submitted_at timestamp_ntz, age bigint, gender string, country string, state string, "
    "self_employed string, family_history string, treatment string, work_interfere string, "
    "no_employees string, remote_work string, tech_company string, benefits string, "
    "care_options string, wellness_program string, leave string, comments string")
# Quoting that lets free text carry commas, quotes and newlines, and keeps outer spaces.
SURVEY_TEXT_OPTIONS = {"escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
                       "ignoreTrailingWhiteSpace": False}


def survey_ingest_from_text(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read survey CSV text with a header, discard malformed records, save the rest as CSV.

    A record is malformed when its field count differs from the header's or a typed field
    does not parse.  The number discarded is reported on standard error.  Returns the
    written folder read back with the same schema.
    """
    import sys

    from pyspark.sql import Observation
    from pyspark.sql.types import _parse_datatype_string

    from ferrule.session import scratch_path
    from ferrule.sources.csv import CORRUPT_COLUMN, read_csv_checked, split_malformed, write_csv

    schema = _parse_datatype_string(SURVEY_TEXT_SCHEMA)
    checked = read_csv_checked(spark, path, schema, header=True, **SURVEY_TEXT_OPTIONS)
    counted = Observation("survey ingest")
    good, _ = split_malformed(checked.observe(counted, F.count(CORRUPT_COLUMN).alias("malformed")))
    out = out_dir or scratch_path(spark, "survey-ingest")
    write_csv(good, out, header=True, **SURVEY_TEXT_OPTIONS)
    print(f"survey ingest: {counted.get['malformed']} malformed records discarded", file=sys.stderr)
    return spark.read.schema(schema).options(**SURVEY_TEXT_OPTIONS).csv(out, header=True)


QUESTIONS = ["self_employed", "family_history", "work_interfere", "no_employees", "remote_work", "tech_company",
             "benefits", "care_options", "wellness_program", "leave"]


def survey_treatment_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often people with each answer sought treatment, and how strongly each question is tied to it.

    ``strength`` is the correlation ratio, from 0 (all answers alike) to 1 (the answer tells
    all); null where all or none sought treatment.  Double submissions count once.
    """
    answers = _survey(spark, base_dir).distinct().unpivot("treatment", QUESTIONS, "question", "answer").filter("answer is not null")
    counts = answers.groupBy("question", "answer").agg(
        F.count("*").alias("n"), F.count_if(F.col("treatment") == "Yes").alias("treated"))
    question = Window.partitionBy("question")
    share, total = F.col("treated") / F.col("n"), F.sum("n").over(question)
    overall = F.sum("treated").over(question) / total
    spread = F.sum(F.col("n") * F.pow(F.col("treated_share") - F.col("overall"), F.lit(2))).over(question)
    return (counts.withColumn("treated_share", share).withColumn("total", total).withColumn("overall", overall)
            .select("question", "answer", "n", "treated_share",
                    F.round(F.sqrt(F.try_divide(spread, F.col("total") * F.col("overall") * (1 - F.col("overall")))), 6).alias("strength")))


SURVEY_TREATMENT_FACTORS_SQL = f"""
WITH s AS (SELECT DISTINCT {_COLS_SQL} FROM survey_responses),
a AS (UNPIVOT (SELECT treatment, {', '.join(QUESTIONS)} FROM s) ON {', '.join(QUESTIONS)} INTO NAME question VALUE answer),
c AS (SELECT question, answer, count(*) AS n, avg(CASE WHEN treatment = 'Yes' THEN 1.0 ELSE 0.0 END) AS treated_share FROM a GROUP BY ALL),
p AS (SELECT question, count(*) AS total, avg(CASE WHEN treatment = 'Yes' THEN 1.0 ELSE 0.0 END) AS overall FROM a GROUP BY ALL),
t AS (SELECT question, sum(n * (treated_share - overall) ** 2) AS spread FROM c JOIN p USING (question) GROUP BY ALL)
SELECT question, answer, n, treated_share,
       CASE WHEN overall > 0 AND overall < 1 THEN round(sqrt(spread / (total * overall * (1 - overall))), 6) END AS strength
FROM c JOIN p USING (question) JOIN t USING (question)
"""
