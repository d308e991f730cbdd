"""Processed tables, race results and standings against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from paddock.plans import presentation as pres
from paddock.plans import processed as proc
from tests.frames import assert_same_rows


@pytest.mark.parametrize("feed, sql", [
    ("results", proc.RESULTS_STATE_SQL),
    ("lap_times", proc.LAP_TIMES_STATE_SQL),
    ("drivers", proc.DRIVERS_STATE_SQL),
    ("races", proc.RACES_STATE_SQL),
    ("circuits", proc.CIRCUITS_STATE_SQL),
    ("constructors", proc.CONSTRUCTORS_STATE_SQL),
    ("pit_stops", proc.PIT_STOPS_STATE_SQL),
    ("qualifying", proc.QUALIFYING_STATE_SQL),
])
def test_processed_state_matches_reference(spark, small_dir, duck_small, feed, sql):
    layer = proc.processed_layer(spark, small_dir)
    expected = duck_small.execute(sql).df()
    assert_same_rows(layer.table(feed), expected)


@pytest.mark.parametrize("job, sql", [
    (pres.race_results_all, pres.RACE_RESULTS_SQL),
    (pres.driver_standings_report, pres.DRIVER_STANDINGS_SQL),
    (pres.driver_standings_by_team_report, pres.DRIVER_STANDINGS_BY_TEAM_SQL),
    (pres.constructor_standings_report, pres.CONSTRUCTOR_STANDINGS_SQL),
    (pres.calculated_race_results, pres.CALCULATED_RESULTS_SQL),
])
def test_presentation_matches_reference(spark, small_dir, duck_small, job, sql):
    expected = duck_small.execute(sql).df()
    assert_same_rows(job(spark, small_dir), expected)
