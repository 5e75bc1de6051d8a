"""Moved bikes, station names and expected demand, on small rows made up here and on the small tables."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ferrule.operators.ordering import with_row_before
from ferrule.plans.trips import forecast_starts, station_demand_forecast
from ferrule.plans.warehouse import name_history


def test_the_row_before_is_found_across_parts(spark):
    rows = [("a", at) for at in (1, 3, 4, 25, 26, 99)] + [("b", 50), (None, 1)]
    got = with_row_before(spark.createDataFrame(rows, "name string, at int").repartition(3), ["name"], ["at"], F.floor(F.col("at") / 10)).collect()
    assert {(r.name, r.at): r.before and r.before.at for r in got} == {
        ("a", 1): None, ("a", 3): 1, ("a", 4): 3, ("a", 25): 4, ("a", 26): 25, ("a", 99): 26, ("b", 50): None}


def test_names_follow_each_other_without_gaps(spark):
    rows = [(1, "Old", "1/5/2020"), (1, "New", "2021-03-01"), (1, "Also new", "03/01/2021"), (1, "Never", "2/30/2020"),
            (1, "Unclear", "1/5/20"), (2, "Only", "12/31/2020"), (2, "Only", "12/31/2020"), (3, "Undated", None), (4, "Line end", "1/5/2020\n")]
    day = dt.date
    got = name_history(spark.createDataFrame(rows, "station_id long, name string, installation string")).collect()
    assert sorted(tuple(r) for r in got if r.station_id == 1) == [
        (1, "Also new", day(2021, 3, 1), None), (1, "Old", day(2020, 1, 5), day(2021, 3, 1))]
    assert [tuple(r) for r in got if r.station_id != 1] == [(2, "Only", day(2020, 12, 31), None)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_hourly_mean(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    trips = {r["trip_id"]: r for r in pq.read_table(os.path.join(base, "bike_trips.parquet")).to_pylist()}.values()
    starts = [(r["start_terminal"], r["start_date"].replace(minute=0, second=0, microsecond=0)) for r in trips]
    first, test = min(h for _, h in starts).date(), max(h for _, h in starts).date() - dt.timedelta(6)
    actual = Counter(starts)
    usual = Counter((t, h.hour) for t, h in starts if h.date() < test)
    got = {(r.start_terminal, r.hour_start): r for r in station_demand_forecast(spark, base).collect()}
    assert set(got) == {(t, dt.datetime.combine(test, dt.time()) + dt.timedelta(hours=h)) for t, _ in usual for h in range(168)}
    assert all(r.actual == actual[key] and r.forecast >= 0 for key, r in got.items())
    plain = sum((usual[t, h.hour] / (test - first).days - r.actual) ** 2 for (t, h), r in got.items())
    assert sum((r.forecast - r.actual) ** 2 for r in got.values()) <= 1.02 * plain


def test_forecast_learns_the_week(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(1, monday + dt.timedelta(d), 8, 10) for d in range(35) if d % 7 < 5]
    starts = spark.createDataFrame([*rows, (1, monday + dt.timedelta(34), 9, 1)], "start_terminal long, day date, hour int, n long")
    got = {r.hour_start: r.forecast for r in forecast_starts(starts).collect()}
    assert len(got) == 168
    for d in range(28, 35):
        at = dt.datetime.combine(monday + dt.timedelta(d), dt.time(8))
        assert got[at] == pytest.approx(10 if d % 7 < 5 else 0)
    assert forecast_starts(starts.limit(0)).count() == 0
