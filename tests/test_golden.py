"""Hand-worked standings and dominance cases with ties, NULLs and half points."""

from __future__ import annotations

from paddock.plans import dominance as D
from paddock.plans import presentation as P

# One season, two races: (race, driver, team, position, points).
SEASON = [
    (1, "A", "X", 1, 10.0), (1, "B", "X", 2, 6.0), (1, "C", "Y", 3, 4.5),
    (1, "D", "Y", None, 0.0), (1, "E", "Z", 11, 0.0),
    (2, "C", "X", 1, 5.5), (2, "B", "X", 2, 4.0), (2, "D", "Y", 10, 1.5),
    (2, "A", "Y", None, 0.0),
]


def _rows(spark):
    return spark.createDataFrame(
        [(r, 2000, d, "N", t, p, pts) for r, d, t, p, pts in SEASON],
        "race_id long, race_year int, driver_name string, driver_nationality string, "
        "team string, position int, points float")


def test_driver_standings(spark):
    got = {r["driver_name"]: (r["total_points"], r["wins"], r["rank"])
           for r in P.driver_standings(_rows(spark)).collect()}
    assert got == {"A": (10.0, 1, 1), "C": (10.0, 1, 1), "B": (10.0, 0, 3),
                   "D": (1.5, 0, 4), "E": (0.0, 0, 5)}


def test_driver_standings_by_team(spark):
    got = {(r["driver_name"], r["team"]): r["rank"]
           for r in P.driver_standings_by_team(_rows(spark)).collect()}
    assert got == {("A", "X"): 1, ("B", "X"): 2, ("C", "X"): 3, ("C", "Y"): 4,
                   ("D", "Y"): 5, ("A", "Y"): 6, ("E", "Z"): 6}


def test_constructor_standings(spark):
    got = {r["team"]: (r["total_points"], r["wins"], r["rank"])
           for r in P.constructor_standings(_rows(spark)).collect()}
    assert got == {"X": (25.5, 2, 1), "Y": (6.0, 0, 2), "Z": (0.0, 0, 3)}


def test_dominance_and_top_k_with_ties(spark):
    scores = _rows(spark).where("position <= 10").selectExpr(
        "race_year", "driver_name", "team", "11 - position AS calculated_points")
    dom = {r["driver_name"]: (r["total_races"], r["total_points"], r["avg_points"])
           for r in D.dominance(scores, "driver_name", 1).collect()}
    assert dom == {"A": (1, 10, 10.0), "B": (2, 18, 9.0), "C": (2, 18, 9.0), "D": (1, 1, 1.0)}
    ranked = D.ranked(scores, "driver_name", 1, "driver_rank")
    top2 = sorted(r["driver_name"] for r in ranked.where("driver_rank <= 2").collect())
    assert top2 == ["A", "B", "C"]
