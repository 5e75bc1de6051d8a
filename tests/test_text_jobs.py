"""Jobs that read text files, on small files the tests write."""

import os

from ferrule.operators.text import char_count
from ferrule.plans.cups import cup_editions_from_text
from ferrule.plans.stations import export_station_graph
from ferrule.plans.survey import survey_ingest_from_text
from ferrule.session import scratch_path


def _file(spark, label, text):
    path = scratch_path(spark, label)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_cup_editions_drop_null_marker(spark):
    # made-up editions
    path = _file(spark, "cups", "year,country,winner,runners_up,third,fourth,goals_scored,qualified_teams,"
                 "matches_played,attendance\n1962,Ostrel,Dunmark,B,C,D,41,9,12,318.027\n"
                 "2042,Tarsa,,,,,NULL,20,33,\n1966,Éllo,Querra,B,C,D,58,11,19,2.110.904\n")
    got = sorted(tuple(r) for r in cup_editions_from_text(spark, path).collect())
    assert got == [(1962, "Ostrel", "Dunmark", 41, 12, "318.027", 318027),
                   (1966, "Éllo", "Querra", 58, 19, "2.110.904", 2110904)]


def test_survey_ingest_discards_malformed(spark, capsys):
    cols = ["submitted_at", "age", "gender", "country", "state", "self_employed", "family_history",
            "treatment", "work_interfere", "no_employees", "remote_work", "tech_company", "benefits",
            "care_options", "wellness_program", "leave", "comments"]
    # made-up answers: one with a multi-line, quoted comment, two malformed records
    good = '2026-01-01T00:00:00,30,M,X,,No,No,Yes,Often,6-25,No,Yes,Yes,No,No,Easy,"a, ""b""\nc"\n'
    short = "2026-01-01T00:00:01,31,F\n"
    bad_time = "soon,32,F,X,,No,No,Yes,Often,6-25,No,Yes,Yes,No,No,Easy,\n"
    path = _file(spark, "survey", ",".join(cols) + "\n" + good + short + bad_time)
    out = survey_ingest_from_text(spark, path).collect()
    assert len(out) == 1 and out[0].comments == 'a, "b"\nc'
    assert "2 malformed records discarded" in capsys.readouterr().err


def test_station_graph_export_round_trip(spark):
    stations = _file(spark, "stations", "station_id,name,lat,long,dockcount,landmark,installation\n"
                     "1,Alpha,37.1,-122.25,15,Town,8/6/2013\n1,Alpha,37.1,-122.25,15,Town,8/6/2013\n"
                     "2,Beta,,,,Town,2013-08-06\n")
    trips = _file(spark, "trips", "trip_id,start_station,end_station\n10,Alpha,Beta\n11,Beta,\n12,Alpha,Gamma\n")
    got = sorted(tuple(r) for r in export_station_graph(spark, stations, trips).collect())
    assert got == [("Alpha", 1, 37.1, -122.25, 15, "Town", "8/6/2013"), ("Beta", 2, None, None, None, "Town", "2013-08-06")]


def test_every_kind_of_line_end_is_left_out(spark):
    lines = spark.createDataFrame([("a\rb\r\nc\n\r\r",), (None,)], "text string")
    assert {(r.ch, r.n) for r in char_count(lines, "text", drop_line_ends=True).collect()} == {("a", 1), ("b", 1), ("c", 1)}
