"""Streaming loads stopped part-way and restarted equal the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.plans.processed import FeedTables, processed_layer
from paddock.sources.feeds import FEEDS, write_delivered
from paddock.streaming import results
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def raw_root(spark, tiny):
    root = tempfile.mkdtemp(prefix="paddock-stream-raw-")
    landed = FeedTables(spark, tiny)
    for feed in ("results", "lap_times"):
        write_delivered(landed.raw(feed), f"{root}/{feed}", FEEDS[feed], mode="overwrite")
    return root


def _same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_upsert_stream_survives_a_restart(spark, tiny, raw_root):
    root = tempfile.mkdtemp(prefix="paddock-stream-")
    ckpt = f"{root}/_checkpoint"
    results.run_results_upsert(spark, f"{raw_root}/results", root, ckpt,
                               max_files_per_trigger=2, season_points=True, stop_after_batches=1)
    handler = results.run_results_upsert(spark, f"{raw_root}/results", root, ckpt,
                                         max_files_per_trigger=2, season_points=True)
    layer = processed_layer(spark, tiny)
    expected = layer.results()
    _same(handler.results().select(*results.RESULT_STREAM_COLUMNS),
          expected.select(*results.RESULT_STREAM_COLUMNS))
    season = results.season_points(handler.partials(), layer.races())
    batch = (expected.join(layer.races().select("race_id", "race_year"), "race_id")
             .groupBy("race_year", "driver_id")
             .agg(F.sum("points").alias("points"),
                  F.count(F.when(F.col("position") == 1, True)).alias("wins")))
    _same(season, batch)


def test_small_deliveries_share_a_batch(spark, tiny):
    root = tempfile.mkdtemp(prefix="paddock-weekly-")
    weekly = FeedTables(spark, tiny).raw("results").withColumn(
        "file_date", F.date_add(F.lit("2021-03-21"), (F.col("raceId") % 20 * 7).cast("int")).cast("string"))
    write_delivered(weekly, f"{root}/raw", FEEDS["results"])
    handler = results.run_results_upsert(spark, f"{root}/raw", root, f"{root}/_checkpoint")
    assert spark.read.parquet(handler.landing).select("batch_id").distinct().count() == 1


def test_late_files_and_replayed_batches_leave_the_batch_result(spark, tiny):
    """The first delivery's second half lands last, and each write may be followed by a stop."""
    raw = FeedTables(spark, tiny).raw("results")
    first = raw.agg(F.min("file_date")).first()[0]
    late = (F.col("file_date") == first) & (F.coalesce("resultId", F.lit(0)) % 2 == 1)
    handler = results.DeliveryUpserter(spark, tempfile.mkdtemp(prefix="paddock-late-"), season_points=True)
    handler(raw.where(~late), 0)
    whole, results.overwrite_partitions = results.overwrite_partitions, None
    try:
        for writes in (1, 2):
            done = []

            def stops(*args):
                if len(done) == writes:
                    raise InterruptedError
                done.append(whole(*args))

            results.overwrite_partitions = stops
            with pytest.raises(InterruptedError):
                handler(raw.where(late), 1)
    finally:
        results.overwrite_partitions = whole
    handler(raw.where(late), 1)
    layer = processed_layer(spark, tiny)
    _same(handler.results().select(*results.RESULT_STREAM_COLUMNS),
          layer.results().select(*results.RESULT_STREAM_COLUMNS))
    assert handler.partials().agg(F.sum("points")).first()[0] == pytest.approx(
        layer.results().agg(F.sum(F.col("points").cast("double"))).first()[0])
