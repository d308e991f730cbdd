"""Incremental presentation refreshes against a brute-force delivery-by-delivery replay."""

from __future__ import annotations

import os

import pytest

from paddock.plans import refresh
from tests.conftest import data_root
from tests.replay import Replay, race_results_refresh, refresh_scores, refresh_standings


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def replay(odd_dir):
    return Replay(odd_dir)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def _nulls_last(row):
    return [(v is None, v) for v in row]


def test_race_results_refresh(spark, odd_dir, replay):
    want, _ = race_results_refresh(replay)
    got = refresh.race_results_refresh(spark, odd_dir)
    cols = ["race_id", "driver_name", "team", "points", "position", "file_date", "race_year"]
    got_rows = sorted(tuple(_norm(r[c]) for c in cols) for r in got.select(*cols).collect())
    want_rows = sorted(tuple(_norm(rec[c]) for c in cols) for rec in want.values())
    assert got_rows == want_rows


@pytest.mark.parametrize("group, key, quarantine, job", [
    (("driver_name", "driver_nationality"), ("driver_name",), True,
     refresh.refresh_driver_standings),
    (("team",), ("team",), False, refresh.refresh_constructor_standings),
])
def test_refreshed_standings(spark, odd_dir, replay, group, key, quarantine, job):
    want = refresh_standings(replay, group, key, quarantine)
    cols = ["race_year", *group, "total_points", "wins", "rank"]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, odd_dir).collect()), key=_nulls_last)
    assert got == sorted((tuple(_norm(x) for x in v) for v in want.values()), key=_nulls_last)


def test_refresh_calculated_race_results(spark, odd_dir, replay):
    want = refresh_scores(replay)
    got = refresh.refresh_calculated_race_results(spark, odd_dir)
    cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
            "points", "calculated_points"]
    got_rows = sorted((tuple(_norm(r[c]) for c in cols) + (r["updated_date"] is not None,)
                       for r in got.collect()), key=repr)
    want_rows = sorted((tuple(_norm(v[c]) for c in cols) + (v["updated"],)
                        for v in want.values()), key=repr)
    assert got_rows == want_rows
