"""Ratings of two-sided contests: how well each side scores and how much it lets through.

A side is expected to score its attack times the other side's weakness, times the mean
goals of home or away sides.  The ratings that fit all scores depend on each other, so
they are found by turns: attacks from weaknesses, then weaknesses from attacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.operators.forests import connected_components
from ferrule.sources.tables import materialize


def _turn(meetings: DataFrame, ratings: DataFrame, rated: str, by: str, scored: str, weight: str) -> DataFrame:
    """``rated`` of each team from the ``by`` of the teams it met."""
    others = ratings.select(F.col("team").alias("other"), F.col(by).alias("_by"))
    expected = meetings.join(others, "other").groupBy("team").agg(F.sum(F.col(weight) * F.col("_by")).alias("_expected"), F.sum(scored).alias("_goals"))
    return ratings.drop(rated).join(expected, "team").withColumn(rated, (F.col("_goals") + 1) / (F.col("_expected") + 1)).drop("_expected", "_goals")


def team_ratings(matches: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rate the teams of ``matches`` (``home``, ``away``, ``home_goals``, ``away_goals``; a row a match).

    Returns ``team``, ``attack`` and ``weakness``, solving for all teams at once
    ``attack = (scored + 1) / (expected with attack 1, + 1)`` and
    ``weakness = (conceded + 1) / (opponents' expected goals with weakness 1, + 1)``.

    Matches are summed up by pair of teams first, so a round costs as many rows as there
    are pairs that met.  Among teams linked by matches both ratings have the same sum in
    the solution.  Each round restores that, which leaves only fast-fading errors.
    """
    totals = matches.agg(F.avg("home_goals"), F.avg("away_goals")).first()
    home, away = (float(x or 0) for x in totals)
    side = lambda team, other, scored, conceded, own, theirs: F.struct(
        F.col(team).alias("team"), F.col(other).alias("other"), F.col(scored).alias("scored"), F.col(conceded).alias("conceded"),
        F.lit(own).alias("to_score"), F.lit(theirs).alias("to_concede"))
    sides = matches.select(F.inline(F.array(side("home", "away", "home_goals", "away_goals", home, away),
                                            side("away", "home", "away_goals", "home_goals", away, home))))
    meetings = materialize(sides.groupBy("team", "other").agg(*[F.sum(c).alias(c) for c in ("scored", "conceded", "to_score", "to_concede")]), "meetings")
    linked = connected_components(meetings.select(F.col("team").alias("a"), F.col("other").alias("b")))
    teams = meetings.select("team").distinct().join(linked.withColumnRenamed("node", "team"), "team", "left")
    ratings = materialize(teams.select("team", F.coalesce("component", "team").alias("league"), F.lit(1.0).alias("attack"), F.lit(1.0).alias("weakness")), "ratings")
    change = 1.0
    while change > tolerance:
        new = _turn(meetings, ratings.withColumnsRenamed({"attack": "old", "weakness": "old_weakness"}).withColumn("weakness", F.col("old_weakness")),
                    "attack", "weakness", "scored", "to_score")
        new = materialize(_turn(meetings, new, "weakness", "attack", "conceded", "to_concede"), "ratings")
        scale = new.groupBy("league").agg(F.sqrt(F.sum("weakness") / F.sum("attack")).alias("scale"))
        new = materialize(new.join(scale, "league").select("team", "league", (F.col("attack") * F.col("scale")).alias("attack"),
                                                           (F.col("weakness") / F.col("scale")).alias("weakness"), "old", "old_weakness"), "ratings")
        change = new.agg(F.max(F.greatest(F.abs(F.col("attack") / F.col("old") - 1), F.abs(F.col("weakness") / F.col("old_weakness") - 1)))).first()[0] or 0.0
        ratings = new.drop("old", "old_weakness")
    return ratings.select("team", "attack", "weakness")
