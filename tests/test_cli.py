from ferrule.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    assert "station_pagerank" in found and "word_count" in found
    assert all(not name.startswith("_") for name in found)


def test_list_prints_purposes(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "cup_top_goals: The ``k`` editions with the most goals" in out
