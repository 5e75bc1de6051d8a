"""Warehouse tables: clean trips with their cities, unusable trips set aside, and the history of station names."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.session import scratch_path
from ferrule.sources.tables import materialize, read_table

COLUMNS = ["trip_id", "start_date", "end_date", "duration_s", "start_terminal", "end_terminal", "bike_id"]


def checked_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per ``trip_id`` with ``start_city``, ``end_city`` and ``reject_reason`` (null: usable)."""
    known = stations.groupBy("station_id").agg(F.min("landmark").alias("city"))
    place = lambda end: known.select(F.col("station_id").alias(f"{end}_terminal"), F.col("city").alias(f"{end}_city"), F.lit(True).alias(f"{end}_known"))
    placed = (trips.select(*COLUMNS).dropDuplicates(["trip_id"])
              .join(place("start"), "start_terminal", "left").join(place("end"), "end_terminal", "left"))
    reason = (F.when(F.col("end_date").isNull() | F.col("end_terminal").isNull(), "no end")
              .when(F.col("start_known").isNull() | F.col("end_known").isNull(), "unknown station")
              .when(F.col("end_date") < F.col("start_date"), "ends before start"))
    return placed.select(*COLUMNS, "start_city", "end_city", reason.alias("reject_reason"))


def _append_new(trips: DataFrame, path: str) -> None:
    """Append the trips that the table at ``path`` lacks, in a folder per start day.

    A trip's copies start on the same day, so only the days that are loaded are searched.
    """
    trips = trips.withColumn("start_day", F.to_date("start_date"))
    try:
        loaded = trips.sparkSession.read.schema(trips.schema).parquet(path).select("start_day", "trip_id")
        trips = trips.join(loaded, ["start_day", "trip_id"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # else the first load
            raise
    trips.repartition("start_day").write.mode("append").partitionBy("start_day").parquet(path)


def load_trips(trips: DataFrame, stations: DataFrame, clean_path: str, rejected_path: str) -> None:
    """Add trips to the table of clean ones, or to that of rejected ones with the reason.

    Loading a feed again, or after a load that broke off, adds only what is missing.
    """
    checked = materialize(checked_trips(trips, stations), "checked-trips")
    _append_new(checked.filter("reject_reason is null").drop("reject_reason"), clean_path)
    _append_new(checked.filter("reject_reason is not null"), rejected_path)


def trip_warehouse_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the trip feed into tables of clean and of rejected trips; returns the rows of both."""
    out_dir = out_dir or scratch_path(spark, "trip-warehouse")
    clean, rejected = f"{out_dir}/trips", f"{out_dir}/rejected-trips"
    load_trips(read_table(spark, base_dir, "bike_trips"), read_table(spark, base_dir, "bike_stations"), clean, rejected)
    schema = checked_trips(read_table(spark, base_dir, "bike_trips"), read_table(spark, base_dir, "bike_stations")).schema
    return spark.read.schema(schema).parquet(clean).unionByName(spark.read.schema(schema).parquet(rejected)).drop("start_day")


TRIP_WAREHOUSE_LOAD_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_date, end_date, duration_s, start_terminal, end_terminal, bike_id FROM bike_trips),
s AS (SELECT station_id, min(landmark) AS city FROM bike_stations GROUP BY station_id)
SELECT t.*, a.city AS start_city, b.city AS end_city,
       CASE WHEN end_date IS NULL OR end_terminal IS NULL THEN 'no end'
            WHEN a.station_id IS NULL OR b.station_id IS NULL THEN 'unknown station'
            WHEN end_date < start_date THEN 'ends before start' END AS reject_reason
FROM t LEFT JOIN s a ON a.station_id = start_terminal LEFT JOIN s b ON b.station_id = end_terminal
"""


def name_history(stations: DataFrame) -> DataFrame:
    """The names of each station with the days on which they were valid: from ``valid_from`` to before ``valid_to``.

    ``installation`` is a date as month/day/year or year-month-day; rows with any other
    text are left out.  Of several names of one day the first in the alphabet counts.
    """
    text = F.col("installation")
    date = (F.when(text.rlike(r"\A\d{1,2}/\d{1,2}/\d{4}\z"), F.try_to_timestamp(text, F.lit("M/d/yyyy")))
            .when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))).cast("date")
    named = stations.select("station_id", "name", date.alias("valid_from")).dropna().groupBy("station_id", "valid_from").agg(F.min("name").alias("name"))
    return named.select("station_id", "name", "valid_from",
                        F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from")).alias("valid_to"))


def station_name_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of station names as a table, with the trips started under each name.

    Trips are counted by terminal and day before they meet the names, so a busy station
    costs no more than any other.
    """
    daily = (read_table(spark, base_dir, "bike_trips").select("trip_id", "start_terminal", "start_date").dropDuplicates(["trip_id"])
             .groupBy(F.col("start_terminal").alias("station_id"), F.to_date("start_date").alias("day")).agg(F.count("*").alias("n")))
    names = name_history(read_table(spark, base_dir, "bike_stations"))
    valid = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    started = names.join(daily, "station_id").filter(valid).groupBy("station_id", "valid_from").agg(F.sum("n").alias("trips"))
    history = names.join(started, ["station_id", "valid_from"], "left").select(
        "station_id", "name", "valid_from", "valid_to", F.coalesce("trips", F.lit(0)).alias("trips"))
    path = out_dir or scratch_path(spark, "station-names")
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


STATION_NAME_HISTORY_SQL = """
WITH d AS (SELECT station_id, name, CAST(CASE
               WHEN regexp_full_match(installation, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(installation, '%m/%d/%Y')
               WHEN regexp_full_match(installation, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(installation, '%Y-%m-%d') END AS DATE) AS valid_from
           FROM bike_stations),
n AS (SELECT station_id, min(name) AS name, valid_from FROM d WHERE valid_from IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to FROM n)
SELECT station_id, name, valid_from, valid_to, count(DISTINCT trip_id) AS trips
FROM h LEFT JOIN bike_trips ON start_terminal = station_id AND start_date >= valid_from AND (valid_to IS NULL OR start_date < valid_to)
GROUP BY ALL
"""
