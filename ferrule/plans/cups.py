"""Tournament editions: top scoring editions, host wins, winners by year, most matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.relational import rows_at_max, top_k
from ferrule.sources.tables import read_table

EDITION_COLUMNS = ["year", "country", "winner", "runners_up", "third", "fourth",
                   "goals_scored", "qualified_teams", "matches_played", "attendance"]


def cup_top_goals(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` editions with the most goals (ties by year), with host and position."""
    cups = read_table(spark, base_dir, "cup_editions").filter(F.col("goals_scored").isNotNull())
    ranked = top_k(cups.select("year", "country", "goals_scored"),
                   [F.col("goals_scored").desc(), F.col("year").asc()], k)
    return ranked.select("year", "country", "goals_scored", F.col("pos").cast("int"))


CUP_TOP_GOALS_SQL = """
SELECT year, country, goals_scored,
       CAST(row_number() OVER (ORDER BY goals_scored DESC, year) AS INTEGER) AS pos
FROM cup_editions WHERE goals_scored IS NOT NULL
ORDER BY goals_scored DESC, year LIMIT 10
"""


def cup_host_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Editions won by their host country (exact text equality)."""
    cups = read_table(spark, base_dir, "cup_editions")
    return cups.filter(F.col("country") == F.col("winner")).select("year", "country", "winner")


CUP_HOST_WINS_SQL = "SELECT year, country, winner FROM cup_editions WHERE country = winner"


def cup_winners_in_years(spark: SparkSession, base_dir: str,
                         years: tuple[int, ...] = (1938, 1958, 1978, 1998)) -> DataFrame:
    """Winner of each edition held in one of ``years``."""
    cups = read_table(spark, base_dir, "cup_editions")
    return cups.filter(F.col("year").isin(list(years))).select("year", "winner")


CUP_WINNERS_IN_YEARS_SQL = """
SELECT year, winner FROM cup_editions WHERE year IN (1938, 1958, 1978, 1998)
"""


def cup_edition_of_year(spark: SparkSession, base_dir: str, year: int = 1958) -> DataFrame:
    """The full record of one edition."""
    cups = read_table(spark, base_dir, "cup_editions")
    return cups.filter(F.col("year") == year).select(*EDITION_COLUMNS)


CUP_EDITION_OF_YEAR_SQL = f"SELECT {', '.join(EDITION_COLUMNS)} FROM cup_editions WHERE year = 1958"


def cup_most_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edition tied for the largest number of matches played."""
    cups = read_table(spark, base_dir, "cup_editions").select(*EDITION_COLUMNS)
    return rows_at_max(cups, "matches_played").select(*EDITION_COLUMNS)


CUP_MOST_MATCHES_SQL = f"""
SELECT {', '.join(EDITION_COLUMNS)} FROM cup_editions
WHERE matches_played IN (SELECT max(matches_played) FROM cup_editions)
"""


# Columns of the edition file as text: goal counts may hold the marker NULL.
EDITION_TEXT_SCHEMA = ("year int, country string, winner string, runners_up string, third string, "
                       "fourth string, goals_scored string, qualified_teams int, matches_played int, "
                       "attendance string")


def cup_editions_from_text(spark: SparkSession, path: str, null_marker: str = "NULL") -> DataFrame:
    """Read edition records from CSV text with a header and a declared schema.

    Rows whose goal count is the ``NULL`` marker (or absent) are dropped, goal counts are
    typed, and ``attendance_n`` is the attendance numeral without its thousands dots.
    """
    from ferrule.functions.numbers import digits_only
    from ferrule.operators.relational import drop_sentinel
    from ferrule.sources.csv import read_csv_typed

    raw = read_csv_typed(spark, path, EDITION_TEXT_SCHEMA, header=True)
    kept = drop_sentinel(raw, "goals_scored", null_marker).filter(F.col("goals_scored").isNotNull())
    return kept.select("year", "country", "winner", F.col("goals_scored").try_cast("int").alias("goals_scored"),
                       "matches_played", "attendance",
                       digits_only("attendance").try_cast("bigint").alias("attendance_n"))
