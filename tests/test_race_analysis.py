"""Race analyses against plain loops over small made-up races, odd tables and reference SQL."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.operators.latest import latest_per_key
from paddock.plans import race_analysis as R
from paddock.plans.processed import undated_layer
from tests.conftest import data_root, duck_for
from tests.frames import assert_same_rows

LAPS = "race_id long, driver_id long, lap int, position int, milliseconds int, time string"
STOPS = "race_id long, driver_id long, stop string, lap int"
RESULTS = ("result_id long, race_id long, driver_id long, position int, position_order int, points float, laps int")
RACES = "race_id long, race_year int, round int"


@pytest.fixture(scope="module")
def odd_layer(spark):
    return undated_layer(spark, os.path.join(data_root(), "odd"))


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_stints_end_with_their_stop_lap(spark):
    # Car 1 stops on laps 3 and 6 and lacks lap 5; car 2 never stops; race 2 has no stops at all.
    times = {1: 99_000, 2: 80_000, 3: 99_500, 4: 99_700, 6: 99_000, 7: 99_000, 8: 81_000, 9: None, 10: 83_000}
    laps = [(1, 1, lap, 1, ms, "") for lap, ms in times.items()] + [(1, 2, 1, 2, 90_000, ""), (1, 2, 2, 2, 90_001, "")]
    stops = [(1, 1, "1", 3), (1, 1, "2", 3), (1, 1, "3", 6), (1, 2, "1", None)]
    got = R.stint_pace(spark.createDataFrame([*laps, (2, 1, 1, 1, 1, "")], LAPS), spark.createDataFrame(stops, STOPS))
    assert found(got, "driver_id", "stint", "first_lap", "last_lap", "laps", "mean_ms", "fade_ms") == [
        (1, 1, 1, 3, 3, 80_000.0, None), (1, 2, 4, 6, 2, None, None), (1, 3, 7, 10, 4, 82_000.0, 1_000.0),
        (2, 1, 1, 2, 2, 90_001.0, None)]


def test_gaps_end_at_the_first_missing_lap(spark):
    laps = [(1, 1, 0, 1, 5, ""), (1, 1, 1, 1, 100, ""), (1, 1, 2, 1, None, "0:00.110"), (1, 1, 3, 1, None, "?"), (1, 1, 4, 1, 90, ""),
            (1, 2, 1, 2, 100, ""), (1, 2, 2, 2, 130, ""), (1, 2, 4, 2, 100, ""), (1, 3, 1, 3, 120, "")]
    got = R.race_gap_trace(spark.createDataFrame(laps, LAPS))
    assert found(got, "driver_id", "lap", "elapsed_ms", "gap_ms", "running_order") == sorted([
        (1, 1, 100, 0, 1), (2, 1, 100, 0, 1), (3, 1, 120, 20, 3), (1, 2, 210, 0, 1), (2, 2, 230, 20, 2),
        (1, 3, None, None, None), (1, 4, None, None, None), (2, 4, None, None, None)], key=repr)


def test_ratings_equal_a_plain_loop(spark, odd_layer):
    years, rows = {}, defaultdict(dict)
    for r in odd_layer.races().collect():
        old = years.get(r.race_id, (None, None))
        years[r.race_id] = tuple(min((v for v in pair if v is not None), default=None)
                                 for pair in zip(old, (r.race_year, r.round)))
    for r in odd_layer.results().collect():
        year, round_ = years.get(r.race_id, (None, None))
        if year is not None and round_ is not None and r.position_order is not None:
            race = rows[year, round_, r.race_id]
            race[r.driver_id] = min(r.position_order, race.get(r.driver_id, r.position_order))
    ratings, races = {}, defaultdict(int)
    for (year, *_), race in sorted(rows.items()):
        old = {d: ratings.setdefault((year, d), 1500.0) for d in race}
        for d, place in race.items():
            races[year, d] += len(race) > 1
            for other, place2 in race.items():
                if other != d:
                    score = 0.5 if place == place2 else float(place < place2)
                    ratings[year, d] += 32 / (len(race) - 1) * (score - 1 / (1 + 10 ** ((old[other] - old[d]) / 400)))
    got = {(r.race_year, r.driver_id): r for r in R.driver_elo_ratings_by_season(
        odd_layer.results(), odd_layer.races()).collect()}
    assert set(got) == set(ratings)
    assert all(abs(got[k].rating - v) < 1e-6 and got[k].races == races[k] for k, v in ratings.items())


def test_corrections_follow_the_stored_row(odd_layer):
    raw = odd_layer.feeds.raw("results")
    stored, expected = {}, []
    accepted, _ = R.validated_fact_rows(raw, R.FEEDS["results"])
    for r in sorted(accepted.collect(), key=lambda r: r.file_date):
        old = stored.get((r.resultId, r.raceId))
        if old and (old.position, old.points) != (r.position, r.points):
            expected.append((r.resultId, r.raceId, r.driverId, r.file_date, old.file_date, old.position, r.position,
                             old.points, r.points))
        stored[r.resultId, r.raceId] = r
    got = R.result_corrections(raw)
    assert expected and found(got, *got.columns) == sorted(expected, key=repr)
    last = latest_per_key(got, ["result_id", "race_id"])
    now = odd_layer.results().select("result_id", "race_id", "position", "points")
    assert last.join(now, ["result_id", "race_id"]).where(
        ~F.col("position").eqNullSafe(F.col("new_position")) | ~F.col("points").eqNullSafe(F.col("new_points"))).isEmpty()


def test_feeds_that_contradict_each_other(spark):
    # Cars 1 and 6 agree; 2 has a lap too few, 3 no result, 4 a stop on a lap it never drove, 5 only a stop.
    results = [(1, 1, 1, 1, 1, 9.0, 2), (2, 1, 2, 2, 2, 6.0, 2), (4, 1, 4, 3, 3, 4.0, 1), (6, 1, 6, None, 4, 0.0, 0),
               (7, 2, 1, 1, 1, 9.0, 5)]
    laps = [(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 3, 1), (1, 4, 1)]
    stops = [(1, 1, "1", 2), (1, 1, "2", None), (1, 4, "1", 7), (1, 5, "1", 1), (2, 1, "1", 1)]
    got = R.race_feed_reconciliation(
        spark.createDataFrame(results, RESULTS), spark.createDataFrame([(*lap, 1, 1, "") for lap in laps], LAPS),
        spark.createDataFrame(stops, STOPS))
    assert found(got, "race_id", "driver_id", "result_laps", "lap_rows", "stray_stops") == [
        (1, 2, 2, 1, 0), (1, 3, None, 1, 0), (1, 4, 1, 1, 1), (1, 5, None, 0, 1)]


def test_feeds_are_reconciled_in_one_pass_over_laps(spark):
    laps = spark.range(1, 41).selectExpr("1L race_id", "id % 4 driver_id", "cast(id as int) lap")
    results = spark.createDataFrame([(1, 1, driver, 1, 1, 0.0, 10) for driver in range(4)], RESULTS)
    # Two stops of one car on a lap that another car drove are two stray stops.
    stops = spark.createDataFrame([(1, 1, "1", 2), (1, 1, "2", 2), (1, 2, "1", 2)], STOPS)
    got = R.race_feed_reconciliation(results, laps, stops)
    assert found(got, "race_id", "driver_id", "result_laps", "lap_rows", "stray_stops") == [(1, 1, 10, 10, 2)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (1, 41") == 1


def test_overtakes_leave_out_cars_that_stop(odd_layer):
    laps, stops = odd_layer.lap_times().collect(), odd_layer.pit_stops().collect()
    at = {(r.race_id, r.driver_id, r.lap): r.position for r in laps if r.position is not None}
    stopped, raced = {(r.race_id, r.driver_id, r.lap) for r in stops}, {r.race_id for r in stops}
    clear = lambda race, d, lap: not {(race, d, lap), (race, d, lap - 1)} & stopped
    cars, expected = defaultdict(list), []
    for race, d, lap in at:
        if race in raced and (race, d, lap - 1) in at and clear(race, d, lap):
            cars[race, lap].append(d)
    for (race, lap), grid in cars.items():
        expected += [(race, lap, a, b, at[race, a, lap]) for a in grid for b in grid
                     if at[race, a, lap - 1] > at[race, b, lap - 1] and at[race, a, lap] < at[race, b, lap]]
    got = R.on_track_overtakes(odd_layer.lap_times(), odd_layer.pit_stops())
    assert expected and found(got, *got.columns) == sorted(expected, key=repr)


@pytest.mark.parametrize("job, sql", [
    (R.era_neutral_champions_report, R.ERA_NEUTRAL_CHAMPIONS_SQL),
    (R.race_feed_reconciliation_report, R.RACE_FEED_RECONCILIATION_SQL),
])
def test_jobs_match_reference_sql(spark, tiny_dir, job, sql):
    assert_same_rows(job(spark, tiny_dir), duck_for(tiny_dir).execute(sql).df())


def test_stint_job_matches_reference_sql(spark, tiny_dir):
    got = R.stint_pace_report(spark, tiny_dir).withColumns({c: F.round(c, 3) for c in ("mean_ms", "fade_ms")})
    assert_same_rows(got, duck_for(tiny_dir).execute(R.STINT_PACE_SQL).df())
