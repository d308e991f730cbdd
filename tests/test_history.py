"""Row history: recorded versions, time travel, restore and purge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators import history as H
from paddock.operators.versions import delivery_calendar
from paddock.plans import drivers_history as DH
from paddock.plans.processed import (FeedTables, dimension_state, dimension_versions,
                                     load_time_value)
from paddock.sources.feeds import FEEDS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd(spark):
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def hist(spark, odd):
    return DH.build_drivers_history(spark, FeedTables(spark, odd))


def _same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_recorded_history_equals_listing_versions(spark, odd, hist):
    raw = FeedTables(spark, odd).raw("drivers")
    cal = delivery_calendar(raw.select("file_date"))
    expected = dimension_versions(raw, FEEDS["drivers"], cal, None, F.current_timestamp())
    _same(hist.history().select(*DH.DRIVER_COLUMNS, "valid_from", "valid_to"),
          expected.select(*DH.DRIVER_COLUMNS, "valid_from", "valid_to"))


def test_backlog_of_listings_equals_one_by_one(spark):
    def row(driver, number, date):
        return driver, "ref", number, "C", "A B", None, "X", "feed", date

    schema = ("driver_id long, driver_ref string, number int, code string, name string, dob date, "
              "nationality string, data_source string, file_date string")
    first = spark.createDataFrame([row(1, 1, "d0"), row(2, 2, "d0"), row(2, 2, "d0")], schema)
    listed = spark.createDataFrame([row(1, 5, "d1"), row(1, 6, "d1"), row(3, 3, "d1"), row(1, 5, "d3"), row(3, None, "d3")],
                                   schema)
    dates = {"d1": "2021-01-02", "d2": "2021-01-09", "d3": "2021-01-16"}
    listed = listed.replace(dates, subset="file_date")
    stored = []
    for backlogs in ([list(dates.values())], [[d] for d in dates.values()]):
        hist = DH.DriversHistory(spark, DH.work_dir(spark, "backlog"))
        hist.start(first, "2021-01-01 00:00:00")
        for backlog in backlogs:
            hist.commit_listings(listed.where(F.col("file_date").isin(backlog)), backlog)
        stored.append(hist)
    _same(stored[0].history(), stored[1].history())
    _same(stored[0].versions(), stored[1].versions())
    spans = [(r.driver_id, r.number, r.valid_from, r.valid_to) for r in stored[0].history().collect()]
    assert sorted(spans, key=repr) == sorted([
        (1, 1, 0, 1), (1, 5, 1, 3), (1, 6, 1, 3), (1, 5, 3, None), (2, 2, 0, None), (2, 2, 0, None), (3, 3, 1, 3),
        (3, None, 3, None)], key=repr)


def test_every_version_reads_as_its_load(spark, odd, hist):
    raw = FeedTables(spark, odd).raw("drivers")
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    for v, d in enumerate(dates):
        state = dimension_state(raw, FEEDS["drivers"], d, load_time_value(None, d))
        _same(H.as_of_version(hist.history(), hist.versions(), v),
              state.select(*DH.DRIVER_COLUMNS))


def test_unknown_version_and_early_instant_fail(spark, hist):
    with pytest.raises(H.VersionNotFound):
        H.as_of_version(hist.history(), hist.versions(), 999)
    with pytest.raises(H.VersionNotFound):
        H.version_at(hist.versions(), "2000-01-01 00:00:00")


def test_instant_between_commits_reads_the_earlier_version(spark, hist):
    assert H.version_at(hist.versions(), "2021-03-21 00:00:01") == 0


def test_restore_brings_back_deleted_rows_only(spark, odd):
    restored = DH.restore_deleted_drivers(spark, odd)
    h = DH.build_drivers_history(spark, FeedTables(spark, odd))
    before = H.as_of_version(h.history(), h.versions(), h.last_version())
    _same(restored, before.select(*DH.DRIVER_COLUMNS))


def test_purge_keeps_current_rows_and_blocks_old_versions(spark, hist):
    last = hist.last_version()
    current = H.as_of_version(hist.history(), hist.versions(), last)
    with pytest.raises(ValueError):
        H.purge_cutoff("2030-01-01 00:00:00", 0)
    cutoff = H.purge_cutoff("2030-01-01 00:00:00", 0, allow_short_retention=True)
    kept, marked = H.purge(hist.history(), hist.versions(), cutoff)
    _same(H.as_of_version(kept, marked, last), current)
    if last > 0:
        with pytest.raises(H.VersionNotFound):
            H.as_of_version(kept, marked, 0)


def test_three_day_merge_story(spark, odd):
    got = {r["driver_id"]: r for r in merged_drivers(spark, odd)}
    assert len(got) == 20
    ids = sorted(got)
    created = [str(got[i]["created_date"]) for i in ids]
    updated = [None if got[i]["updated_date"] is None else str(got[i]["updated_date"])
               for i in ids]
    assert created == ["2021-03-21"] * 10 + ["2021-03-28"] * 5 + ["2021-04-04"] * 5
    assert updated == ["2021-04-04"] * 5 + ["2021-03-28"] * 5 + [None] * 10
    for r in got.values():
        assert r["forename"] is None or r["forename"] == r["forename"].upper()


def merged_drivers(spark, folder):
    from paddock.plans.maintenance import driver_change_merge
    return driver_change_merge(spark, folder).collect()
