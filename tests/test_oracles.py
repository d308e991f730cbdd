"""Queries against DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import pytest

from paddock.plans import analysis as A
from paddock.plans import explore as E
from paddock.plans import quality as Q
from tests.frames import assert_same_rows

CASES = [
    (A.lap_time_summary_report, A.LAP_TIME_SUMMARY_SQL),
    (A.position_changes_report, A.POSITION_CHANGES_SQL),
    (A.grid_to_finish_gain_report, A.GRID_TO_FINISH_GAIN_SQL),
    (A.team_reliability_report, A.TEAM_RELIABILITY_SQL),
    (A.driver_career_summary_report, A.DRIVER_CAREER_SUMMARY_SQL),
    (A.pit_stop_summary_report, A.PIT_STOP_SUMMARY_SQL),
    (A.race_winner_margins_report, A.RACE_WINNER_MARGINS_SQL),
    (A.circuit_lap_records_report, A.CIRCUIT_LAP_RECORDS_SQL),
    (A.neutralised_laps_report, A.NEUTRALISED_LAPS_SQL),
    (A.pit_stop_anomalies_report, A.PIT_STOP_ANOMALIES_SQL),
    (A.championship_progression_report, A.CHAMPIONSHIP_PROGRESSION_SQL),
    (A.qualifying_best_times_report, A.QUALIFYING_BEST_TIMES_SQL),
    (A.teammate_qualifying_duels_report, A.TEAMMATE_QUALIFYING_DUELS_SQL),
    (A.lap_time_text_check_report, A.LAP_TIME_TEXT_CHECK_SQL),
    (E.oldest_drivers_by_nationality_report, E.OLDEST_DRIVERS_BY_NATIONALITY_SQL),
    (E.races_with_circuits_report, E.RACES_WITH_CIRCUITS_SQL),
    (E.nationality_points_report, E.NATIONALITY_POINTS_SQL),
    (E.results_overview_report, E.RESULTS_OVERVIEW_SQL),
    (E.results_in_seasons_report, E.RESULTS_IN_SEASONS_SQL),
    (E.distinct_seasons_report, E.DISTINCT_SEASONS_SQL),
    (E.circuits_used_report, E.CIRCUITS_USED_SQL),
    (E.circuits_unused_report, E.CIRCUITS_UNUSED_SQL),
    (E.races_in_window_report, E.RACES_IN_WINDOW_SQL),
    (E.driver_season_summary_report, E.DRIVER_SEASON_SUMMARY_SQL),
    (Q.delivery_load_audit_report, Q.DELIVERY_LOAD_AUDIT_SQL),
    (Q.orphan_results_report, Q.ORPHAN_RESULTS_SQL),
    (Q.late_arrivals_report, Q.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, duck_small, job, sql):
    assert_same_rows(job(spark, small_dir), duck_small.execute(sql).df())
