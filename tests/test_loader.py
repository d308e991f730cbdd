"""Stored loads: file round trips, compacted backlogs, reports, resume and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from paddock.plans.processed import FeedTables, latest_fact_rows, processed_layer, validated_fact_rows
from paddock.sources.feeds import FEEDS, write_delivered
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tiny(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def delivered(spark, tiny):
    """The tiny feed tables exported as delivery folders in each feed's format."""
    root = tempfile.mkdtemp(prefix="paddock-raw-")
    landed = FeedTables(spark, tiny)
    for feed, spec in FEEDS.items():
        write_delivered(landed.raw(feed), f"{root}/{feed}", spec, mode="overwrite")
    return FeedTables(spark, root, delivered=True)


def _same(a, b):
    cols = a.columns
    b = b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("feed", list(FEEDS))
def test_delivered_files_round_trip(spark, tiny, delivered, feed):
    _same(delivered.raw(feed), FeedTables(spark, tiny).raw(feed))


def test_a_delivery_is_checked_and_loaded_from_one_shuffle(spark, delivered):
    accepted, _ = validated_fact_rows(delivered.raw("lap_times"), FEEDS["lap_times"])
    accepted.collect()  # what is reused is decided while the plan runs
    assert "ReusedExchange" in accepted._jdf.queryExecution().executedPlan().toString()


def test_differing_rows_of_a_key_reject_a_delivery_and_copies_do_not(spark):
    rows = [(1, 1, 1, 5, None, None, "2021-03-21"), (1, 1, 1, 5, None, None, "2021-03-21"),
            (1, 1, 1, None, None, 5, "2021-03-28"), (1, 1, 1, 5, None, None, "2021-03-28")]
    raw = spark.createDataFrame(rows, FEEDS["lap_times"].with_file_date())
    accepted, rejected = validated_fact_rows(raw, FEEDS["lap_times"])
    assert [r["file_date"] for r in rejected.collect()] == ["2021-03-28"]
    assert [tuple(r) for r in accepted.collect()] == [rows[0]]
    latest = latest_fact_rows(raw, FEEDS["lap_times"])
    assert [tuple(r) for r in latest.collect()] == [rows[0]]
    # Keys are grouped, then the rejected dates; whole rows never are.
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2
