"""Streaming loads of the results feed with Structured Streaming.

Delivery files are read as a file stream.  Every micro-batch is first landed,
keyed by its batch id, so a batch replayed after a failure replaces its own
landed rows instead of adding them again.  Then the race ranges that the batch
touches are derived anew from all their landed rows and overwritten.

The stored rows depend on nothing but the landed ones.  So the order in which
files arrive doesn't matter, a late file counts like any other, and a stop
between any two writes is mended when the batch is replayed.

With ``season_points`` the job also keeps totals of points and wins per race and
driver.  They come from the same rows as the results, so a resent race moves
points instead of doubling them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.processed import fact_state, load_time_value, processed_columns
from paddock.sources.feeds import DEFAULT_SOURCE, FEEDS
from paddock.sources.tables import (RACE_RANGE_COLUMN, gathered, overwrite_partitions, race_range, read_table,
                                    stage, touched_values)

RESULT_STREAM_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "position",
                         "points", "file_date")
PARTIAL_KEY = ("race_id", "driver_id")
BATCH_SIZE = 1 << 30


def results_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered results files as a stream, oldest files first.

    A batch takes files up to ``BATCH_SIZE`` bytes unless their number is given: every batch
    renews the race ranges it touches, so hundreds of small deliveries share one.
    """
    spec = FEEDS["results"]
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(spec.with_file_date()).option(*limit).json(feed_dir)


@dataclass
class DeliveryUpserter:
    """foreachBatch handler that lands rows and renews the race ranges they touch."""

    spark: SparkSession
    root: str
    source: str = DEFAULT_SOURCE
    season_points: bool = False

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def results_path(self) -> str:
        return f"{self.root}/results"

    @property
    def partials_path(self) -> str:
        return f"{self.root}/season_partials"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(
            gathered(batch.withColumns({RACE_RANGE_COLUMN: race_range("raceId"), "batch_id": F.lit(batch_id)}),
                     RACE_RANGE_COLUMN),
            self.landing, ["batch_id", RACE_RANGE_COLUMN])
        landed = read_table(self.spark, self.landing)
        if landed is None:
            return
        arrived = landed.where((F.col("batch_id") == batch_id) & F.col(RACE_RANGE_COLUMN).isNotNull())
        ranges = touched_values(arrived, RACE_RANGE_COLUMN)
        if not ranges:
            return
        rows = landed.where(F.col(RACE_RANGE_COLUMN).isin(ranges)).select(*batch.columns)
        last = arrived.agg(F.max("file_date")).first()[0]
        state = fact_state(rows, FEEDS["results"], load_time=load_time_value(None, last), source=self.source)
        # Both tables are written from one staged copy.
        state = stage(state.withColumn(RACE_RANGE_COLUMN, race_range("race_id")), self.spark,
                      RACE_RANGE_COLUMN, "stream-results")
        overwrite_partitions(state, self.results_path, RACE_RANGE_COLUMN)
        if self.season_points:
            totals = state.groupBy(RACE_RANGE_COLUMN, *PARTIAL_KEY).agg(
                F.sum(F.col("points").cast("double")).alias("points"),
                F.count_if(F.col("position") == 1).alias("wins"))
            overwrite_partitions(gathered(totals, RACE_RANGE_COLUMN), self.partials_path, RACE_RANGE_COLUMN)

    def results(self) -> DataFrame | None:
        stored = read_table(self.spark, self.results_path)
        return None if stored is None else stored.select(*processed_columns(self.spark, "results"))

    def partials(self) -> DataFrame | None:
        stored = read_table(self.spark, self.partials_path)
        return None if stored is None else stored.drop(RACE_RANGE_COLUMN)


def run_results_upsert(spark: SparkSession, feed_dir: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, season_points: bool = False,
                       stop_after_batches: int | None = None) -> DeliveryUpserter:
    """Run the upsert stream until the source is drained (or ``stop_after_batches``).

    A later call with the same ``root`` and ``checkpoint`` resumes where the
    previous one stopped.
    """
    handler = DeliveryUpserter(spark, root, season_points=season_points)
    stream = results_stream(spark, feed_dir, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if stop_after_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        while query.isActive and (query.lastProgress is None
                                  or query.lastProgress["batchId"] < stop_after_batches - 1):
            query.awaitTermination(0.5)
        query.stop()
    return handler


def season_points(partials: DataFrame, races: DataFrame) -> DataFrame:
    """Season points and wins per driver from the per race and driver totals."""
    return (partials.join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year", "driver_id")
            .agg(F.sum("points").alias("points"), F.sum("wins").cast("bigint").alias("wins")))
