"""Titles, pit stop costs and results as raced: reference SQL on the small and odd tables, and small made-up seasons."""

from __future__ import annotations

import os

import pytest

from paddock.plans import season_story as S
from tests.conftest import data_root, duck_for
from tests.frames import assert_same_rows

CASES = [
    (S.title_deciders_report, S.TITLE_DECIDERS_SQL),
    (S.pit_stop_cost_report, S.PIT_STOP_COST_SQL),
    (S.race_results_as_raced_report, S.RACE_RESULTS_AS_RACED_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(job(spark, folder), duck_for(folder).execute(sql).df())


def test_laps_are_checked_once_for_pit_stop_costs(spark):
    costs = S.pit_stop_cost_report(spark, os.path.join(data_root(), "sf0.001"))
    plan = costs._jdf.queryExecution().toString()
    assert "pit_stops.parquet" in plan and "lap_times.parquet" not in plan


def test_a_title_is_decided_once_nobody_can_catch_up(spark):
    # Driver 1 leads by 20 after race 2, with 10 points left; in the second season it stays open to the end.
    results = [(1, 1, 1, 10.0), (1, 2, 2, 0.0), (2, 1, 1, 10.0), (2, 2, 2, None), (3, 2, 1, 10.0),
               (4, 1, 1, 10.0), (4, 2, 2, 5.0), (5, 2, 1, 5.0)]
    races = [(1, 2000, 1), (2, 2000, 2), (3, 2000, 3), (4, 2001, 1), (5, 2001, 2), (6, None, 1)]
    got = S.title_deciders(spark.createDataFrame(results, "race_id long, driver_id long, position int, points float"),
                           spark.createDataFrame(races, "race_id long, race_year int, round int"))
    assert sorted(map(tuple, got.collect())) == [(2000, 1, 2, 2, 1), (2001, 1, 5, 2, 0)]
