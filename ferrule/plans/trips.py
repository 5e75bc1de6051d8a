"""Bike trips: classes, counts, maxima, quantiles and sorts; moved bikes and expected demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.aggregates import max_by_key, parity_counts
from ferrule.operators.ordering import lowest_running_sum, sort_with_position, with_row_before
from ferrule.session import scratch_path
from ferrule.sources.tables import materialize, read_table
from ferrule.sources.text import read_key_value_lines, write_lines


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bike_trips")


def duration_parity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """ODD/EVEN class of every listed duration, with count and sum; writes parity<TAB>n lines."""
    result = materialize(parity_counts(_trips(spark, base_dir).select("duration_s"), "duration_s"),
                         "duration-parity")
    write_lines(result, out_dir or scratch_path(spark, "duration-parity-text"), ["parity", "n"])
    return result


DURATION_PARITY_SQL = """
SELECT CASE WHEN ((duration_s % 2) + 2) % 2 = 0 THEN 'EVEN' ELSE 'ODD' END AS parity,
       count(*) AS n, CAST(sum(duration_s) AS BIGINT) AS total
FROM bike_trips WHERE duration_s IS NOT NULL GROUP BY 1
"""


def max_duration_by_bike(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Longest trip of every bike; writes bike_id<TAB>max lines and reads them back."""
    trips = _trips(spark, base_dir).filter(F.col("bike_id").isNotNull())
    result = max_by_key(trips, ["bike_id"], "duration_s", "max_duration_s")
    path = out_dir or scratch_path(spark, "max-duration-by-bike")
    write_lines(result, path, ["bike_id", "max_duration_s"])
    return read_key_value_lines(spark, path, "bike_id bigint, max_duration_s int")


MAX_DURATION_BY_BIKE_SQL = """
SELECT bike_id, max(duration_s) AS max_duration_s FROM bike_trips WHERE bike_id IS NOT NULL GROUP BY bike_id
"""


def trip_daily_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trips and their total duration per start terminal and calendar day."""
    trips = (_trips(spark, base_dir)
             .select("trip_id", "start_terminal", F.to_date("start_date").alias("day"), "duration_s")
             .dropDuplicates(["trip_id"]))
    return trips.groupBy("start_terminal", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("duration_s").cast("bigint")).alias("total_duration_s"))


TRIP_DAILY_STATION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (trip_id) trip_id, start_terminal, CAST(start_date AS DATE) AS day, duration_s FROM bike_trips)
SELECT start_terminal, day, count(*) AS n, CAST(sum(duration_s) AS BIGINT) AS total_duration_s
FROM d GROUP BY start_terminal, day
"""


def approx_trip_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile duration per start terminal, exact count.

    Quantile sketches are merged partially per task, so a hub terminal with a large share
    of trips costs no more shuffle than any other.
    """
    trips = _trips(spark, base_dir).select("trip_id", "start_terminal", "duration_s").dropDuplicates(["trip_id"])
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (trips.groupBy("start_terminal").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("start_terminal", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "n"))


def trip_global_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip with its 1-based place in (duration, trip id) order, distributed."""
    trips = _trips(spark, base_dir).select("trip_id", "duration_s")
    out = sort_with_position(trips, ["duration_s", "trip_id"])
    return out.select("pos", "trip_id", "duration_s")


TRIP_GLOBAL_SORT_SQL = """
SELECT row_number() OVER (ORDER BY duration_s, trip_id) AS pos, trip_id, duration_s FROM bike_trips
"""


def trip_secondary_sort(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips grouped by (start terminal, rider type), in time order with their position.

    Also writes each group's sorted rows as tab-separated text lines, groups in order.
    """
    trips = _trips(spark, base_dir).select("start_terminal", "subscriber_type", "start_date", "trip_id")
    keys = ["start_terminal", "subscriber_type"]
    result = materialize(sort_with_position(trips, ["start_date", "trip_id"], group=keys), "secondary-sort")
    ordered = result.repartitionByRange(F.col("start_terminal"), F.col("subscriber_type"), F.col("pos")) \
        .sortWithinPartitions("start_terminal", "subscriber_type", "pos")
    write_lines(ordered, out_dir or scratch_path(spark, "secondary-sort-text"),
                [*keys, "pos", "start_date", "trip_id"])
    return result.select(*keys, "start_date", "trip_id", "pos")


TRIP_SECONDARY_SORT_SQL = """
SELECT start_terminal, subscriber_type, start_date, trip_id,
       row_number() OVER (PARTITION BY start_terminal, subscriber_type ORDER BY start_date, trip_id) AS pos
FROM bike_trips
"""


def station_daily_bike_need(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes that each station must hold at midnight, so that it never runs out on that day."""
    trips = _trips(spark, base_dir).select("trip_id", "start_terminal", "start_date", "end_terminal", "end_date").dropDuplicates(["trip_id"])
    moves = trips.select(F.inline(F.array(
        F.struct(F.col("start_terminal").alias("terminal"), F.col("start_date").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_terminal").alias("terminal"), F.col("end_date").alias("at"), F.lit(1).alias("change")))))
    moves = materialize(moves.dropna().withColumn("day", F.to_date("at")), "bike-moves")
    totals = moves.groupBy("terminal", "day").agg(F.count_if(F.col("change") < 0).alias("taken"), F.count_if(F.col("change") > 0).alias("returned"))
    lowest = lowest_running_sum(moves, ["terminal", "day"], "at", "change", F.hour("at"))
    return totals.join(lowest, ["terminal", "day"]).select("terminal", "day", "taken", "returned", (-F.col("lowest")).alias("bikes_needed"))


STATION_DAILY_BIKE_NEED_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal, start_date, end_terminal, end_date FROM bike_trips),
m AS (SELECT start_terminal AS terminal, start_date AS moment, -1 AS change FROM t
      UNION ALL SELECT end_terminal, end_date, 1 FROM t WHERE end_terminal IS NOT NULL AND end_date IS NOT NULL),
b AS (SELECT *, CAST(moment AS DATE) AS day, sum(change) OVER (PARTITION BY terminal, CAST(moment AS DATE) ORDER BY moment) AS balance FROM m)
SELECT terminal, day, count(*) FILTER (change < 0) AS taken, count(*) FILTER (change > 0) AS returned,
       CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed FROM b GROUP BY terminal, day
"""


def bike_relocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves of bikes without a rental: a trip starts elsewhere than the bike's trip before it ended.

    No move is shown where the end of the trip before is unknown, or later than the start of this one.
    """
    trips = (_trips(spark, base_dir).select("bike_id", "trip_id", "start_date", "start_terminal", "end_date", "end_terminal")
             .filter("bike_id is not null").dropDuplicates(["trip_id"]))
    return (with_row_before(trips, ["bike_id"], ["start_date", "trip_id"], F.to_date("start_date"))
            .filter("before.end_terminal <> start_terminal and before.end_date <= start_date")
            .select("bike_id", "trip_id", F.col("before.end_terminal").alias("from_terminal"), F.col("start_terminal").alias("to_terminal"),
                    F.col("before.end_date").alias("parked_at"), F.col("start_date").alias("taken_at")))


BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT bike_id, trip_id, start_date, start_terminal, end_date, end_terminal FROM bike_trips WHERE bike_id IS NOT NULL),
p AS (SELECT *, lag(end_terminal) OVER w AS from_terminal, lag(end_date) OVER w AS parked_at FROM t
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, trip_id))
SELECT bike_id, trip_id, from_terminal, start_terminal AS to_terminal, parked_at, start_date AS taken_at
FROM p WHERE from_terminal <> start_terminal AND parked_at <= start_date
"""


def forecast_starts(starts: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast the starts per terminal and hour of the last ``test_days`` days from the days before.

    ``starts`` holds ``start_terminal``, ``day``, ``hour`` and their number ``n``.  A
    terminal's mean number of starts in an hour of the day is multiplied by how much busier
    or quieter that hour is on that weekday in the whole network, since a single terminal
    has too few trips to learn its own week.  Every terminal of the history gets a row for
    each hour, with the ``actual`` number beside the ``forecast``.
    """
    spark = starts.sparkSession
    first, last = [F.lit(day).cast("date") for day in starts.agg(F.min("day"), F.max("day")).first()]
    test_start = F.date_sub(last, test_days - 1)
    history = starts.filter(F.col("day") < test_start).withColumn("weekday", F.weekday("day"))
    n_days = F.datediff(test_start, first)
    weekdays = (spark.range(1).select(F.explode(F.sequence(first, F.date_sub(test_start, 1))).alias("day"))
                .groupBy(F.weekday("day").alias("weekday")).agg(F.count("*").alias("days")))
    by_hour = history.groupBy("hour").agg((F.sum("n") / n_days).alias("usual"))
    factors = (history.groupBy("weekday", "hour").agg(F.sum("n").alias("n")).join(weekdays, "weekday").join(by_hour, "hour")
               .select("weekday", "hour", (F.col("n") / F.col("days") / F.col("usual")).alias("factor")))
    # an hour without any starts on a weekday that the history covers has a factor of 0
    cells = (weekdays.select("weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .join(factors, ["weekday", "hour"], "left").select("weekday", "hour", F.coalesce("factor", F.lit(0.0)).alias("factor")))
    means = history.groupBy("start_terminal", "hour").agg((F.sum("n") / n_days).alias("mean"))
    grid = (history.select("start_terminal").distinct()
            .withColumn("day", F.explode(F.sequence(test_start, last))).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .withColumn("weekday", F.weekday("day")))
    return (grid.join(means, ["start_terminal", "hour"], "left").join(F.broadcast(cells), ["weekday", "hour"], "left")
            .join(starts, ["start_terminal", "day", "hour"], "left")
            .select("start_terminal", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
                    (F.coalesce("mean", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
                    F.coalesce("n", F.lit(0)).alias("actual")))


def station_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast and actual trip starts per station in each hour of the latest week."""
    trips = _trips(spark, base_dir).select("trip_id", "start_terminal", "start_date").dropDuplicates(["trip_id"])
    starts = trips.groupBy("start_terminal", F.to_date("start_date").alias("day"), F.hour("start_date").alias("hour")).agg(F.count("*").alias("n"))
    return forecast_starts(materialize(starts, "hourly-starts"))
