"""Small operators on written-out rows: joins, order, dates, names with quotes, structs."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.plans import dominance as D
from paddock.plans import explore as E

RACES = "race_id long, race_year int, round int, circuit_id long, name string, race_timestamp timestamp"
CIRCUITS = "circuit_id long, name string, location string, country string"
STANDINGS = "race_year int, driver_name string, team string, total_points double, rank int"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def races(spark):
    day = dt.datetime(2020, 2, 26, 14)
    return spark.createDataFrame([
        (1, 2019, 2, 10, "Grand Prix é", day), (2, 2020, 1, 10, "first", None), (3, 2020, 2, 11, "second ", day),
        (4, 2020, 2, None, None, day), (5, None, 1, 12, "undated", day)], RACES)


@pytest.fixture(scope="module")
def circuits(spark):
    return spark.createDataFrame([(10, "O'Brien \"Ring\"; --", "a", "x"), (11, "Plain", "b", "x"), (12, None, "c", "x")],
                                 CIRCUITS)


def test_calendar_is_sorted_with_the_last_season_first(races):
    late = (dt.date(2020, 3, 4),)
    assert rows(E.race_calendar(races)) == [
        (2, 2020, 1, "FIRST", None, None), (3, 2020, 2, "SECOND ", "26-02-2020", *late),
        (4, 2020, 2, None, "26-02-2020", *late), (1, 2019, 2, "GRAND PRIX É", "26-02-2020", *late),
        (5, None, 1, "UNDATED", "26-02-2020", *late)]


@pytest.mark.parametrize("name, found", [("O'Brien \"Ring\"; --", [2]), ("' OR 1=1 --", []), ("Plain", [3])])
def test_names_with_quotes_are_values_not_sql(spark, races, circuits, name, found):
    assert [r[0] for r in rows(E.races_at_circuit(spark, races, circuits, 2020, name))] == found


def test_name_parts_come_from_the_latest_listing(spark):
    drivers = spark.createDataFrame(
        [(1, ("Old", "Name"), "2021-01-01"), (1, ("Ana", "de la Vega"), "2021-01-02"), (2, ("Solo", None), "2021-01-01")],
        "driverId long, name struct<forename:string,surname:string>, file_date string")
    assert sorted(rows(E.driver_name_parts(drivers))) == [
        (1, "Ana", "de la Vega", "Ana", "de"), (2, "Solo", None, None, None)]


def test_pairs_of_a_season_are_the_product_of_its_names_and_teams(spark):
    results = spark.createDataFrame(
        [(2020, "a", "t"), (2020, "a", "u"), (2020, None, "t"), (2019, "b", "v")], "race_year int, driver_name string, team string")
    assert sorted(rows(E.season_driver_team_pairs(results)), key=repr) == sorted(
        [("a", "t"), ("a", "u"), (None, "t"), (None, "u")], key=repr)


@pytest.mark.parametrize("how, names", [("full", ["gone", "new", "stays", None, None]), ("inner", ["stays"]),
                                        ("left", ["gone", "stays", None]), ("right", ["new", "stays", None])])
def test_seasons_side_by_side(spark, how, names):
    standings = spark.createDataFrame(
        [(2019, "stays", "t", 9.0, 1), (2019, "gone", "t", 8.0, 2), (2019, None, "t", 1.0, 3), (2020, "stays", "u", 7.0, 1),
         (2020, "new", "u", 6.0, 2), (2020, None, "u", 1.0, 3), (2018, "older", "t", 1.0, 1)], STANDINGS)
    got = {(r["driver_name"], r["a_team"], r["b_team"]) for r in E.compare_seasons(standings, how=how).collect()}
    assert sorted((n for n, *_ in got), key=lambda n: (n is None, n)) == names
    assert ("stays", "t", "u") in got


# ---------------------------------------------------------------------------
# Dominance
# ---------------------------------------------------------------------------

@pytest.fixture(scope="module")
def scores(spark):
    made_up = [("a", 2001, 10), ("a", 2010, 8), ("a", 2011, 9), ("b", 2001, 9), ("b", 2011, 9), ("b", 2011, 9),
               ("c", 2011, 10), (None, 2010, 1), (None, 2011, 1), ("d", 2020, 2), ("d", 2001, 2)]
    return spark.createDataFrame(made_up, "driver_name string, race_year int, calculated_points int")


def test_eras_count_their_own_races(scores):
    got = rows(D.dominance_by_era(scores, "driver_name", 2, ((2011, 2020), (2001, 2011))))
    assert sorted(got, key=repr) == sorted([
        (2011, 2020, "b", 2, 18, 9.0), (2001, 2011, "a", 3, 27, 9.0), (2001, 2011, "b", 3, 27, 9.0),
        (2001, 2011, None, 2, 2, 1.0)], key=repr)


def test_trend_is_sorted_and_keeps_ties(scores):
    ranked = D.ranked(scores, "driver_name", 2, "driver_rank")
    assert {r["driver_name"]: r["driver_rank"] for r in ranked.collect()} == {"a": 1, "b": 1, "d": 3, None: 4}
    got = rows(D.trend(scores, "driver_name", D.top_k_with_ties(ranked, "driver_rank", 1)))
    assert [(r[0], r[1]) for r in got[:3]] == [(2001, "a"), (2001, "b"), (2010, "a")]
    assert {r[1:] for r in got[3:]} == {("a", 1, 9, 9.0), ("b", 2, 18, 9.0)}
