"""Version history of the processed drivers table.

Each drivers delivery is a load and therefore a version: version 0 adopts the first
load, every later one records the rows that left and arrived.  Rows that have left are
appended to a table of closed rows, whose files never change; current rows stand in a
table of their own.  New versions so read their deliveries and the current rows, however
long the history is; a backlog of deliveries is recorded in one pass.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import history as H
from paddock.plans.processed import (FeedTables, latest_dimension_rows, load_time_value,
                                     shape_dimension)
from paddock.session import work_dir
from paddock.sources.feeds import DEFAULT_SOURCE, FEEDS
from paddock.sources.tables import read_table, stage, write_table

DRIVER_COLUMNS = ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
                  "data_source", "file_date")
# Default look-back: version 3, and an instant in the first season of deliveries.
DEFAULT_VERSION = 3
DEFAULT_INSTANT = "2021-06-23 15:40:33"


@dataclass
class DriversHistory:
    """Closed rows, current rows and versions, stored apart below ``root``."""

    spark: SparkSession
    root: str
    open_path: str = ""

    def __post_init__(self) -> None:
        self.closed_path, self.versions_path = f"{self.root}/closed", f"{self.root}/versions"

    def open_rows(self) -> DataFrame:
        return read_table(self.spark, self.open_path)

    def history(self) -> DataFrame:
        current = self.open_rows().withColumn("valid_to", F.lit(None).cast("int"))
        closed = read_table(self.spark, self.closed_path)
        return current if closed is None else closed.select(*current.columns).unionByName(current)

    def versions(self) -> DataFrame:
        return read_table(self.spark, self.versions_path)

    def last_version(self) -> int:
        return int(self.versions().agg(F.max("version")).collect()[0][0])

    def start(self, state: DataFrame, committed_at: str) -> None:
        """Adopt ``state`` as version 0."""
        self._replace_open(state.select(*DRIVER_COLUMNS).withColumn("valid_from", F.lit(0)))
        write_table(H.versions_table(self.spark, [(0, committed_at, "CREATE")]), self.versions_path, "append")

    def commit(self, state: DataFrame, committed_at: str, operation: str) -> int:
        """Record ``state``, the whole table, as the next version."""
        version = self.last_version() + 1
        stays, leaves, arrives = H.row_changes(self.open_rows(), state)
        write_table(leaves.withColumn("valid_to", F.lit(version)), self.closed_path, "append")
        self._replace_open(stays.unionByName(arrives.withColumn("valid_from", F.lit(version))))
        write_table(H.versions_table(self.spark, [(version, committed_at, operation)]), self.versions_path, "append")
        return version

    def commit_listings(self, listed: DataFrame, dates: list[str]) -> int:
        """Record deliveries, oldest first and newer than all before, as one version each.

        A delivery's rows replace those of the drivers it lists.  ``listed`` holds the rows
        of all these deliveries, so each is read once, however many versions they make.
        """
        if not dates:
            return self.last_version()
        first = self.last_version() + 1
        commits = [(first + i, f"{date} 00:00:00", "REPLACE") for i, date in enumerate(dates)]
        numbers = self.spark.createDataFrame([(date, first + i) for i, date in enumerate(dates)],
                                             "file_date string, valid_from int")
        rows = self.open_rows().unionByName(listed.join(F.broadcast(numbers), "file_date"))
        # Newest first, so a row sees the later listings of its driver; the last of them ends it.
        later = Window.partitionBy("driver_id").orderBy(F.desc("valid_from")).rangeBetween(Window.unboundedPreceding, -1)
        spans = stage(rows.withColumn("valid_to", F.min("valid_from").over(later)), self.spark, None, "drivers-spans")
        write_table(spans.where("valid_to is not null"), self.closed_path, "append")
        self._replace_open(spans.where("valid_to is null"))
        write_table(H.versions_table(self.spark, commits), self.versions_path, "append")
        return commits[-1][0]

    def _replace_open(self, rows: DataFrame) -> None:
        # A fresh folder: the plan reads the rows it replaces.
        self.open_path = work_dir(self.spark, "drivers-open")
        write_table(rows.select(*DRIVER_COLUMNS, "valid_from"), self.open_path, "errorifexists")

    def purge(self, cutoff: F.Column) -> None:
        """Erase rows superseded before ``cutoff``; only the closed rows are written again."""
        kept, marked = H.purge(self.history(), self.versions(), cutoff)
        closed, versions = work_dir(self.spark, "drivers-closed"), work_dir(self.spark, "drivers-versions")
        write_table(kept.where(F.col("valid_to").isNotNull()), closed, "errorifexists")
        write_table(marked, versions, "errorifexists")
        self.closed_path, self.versions_path = closed, versions


def build_drivers_history(spark: SparkSession, feeds: FeedTables,
                          source: str = DEFAULT_SOURCE) -> DriversHistory:
    """Load the drivers deliveries in order, recording one version per load."""
    raw = feeds.raw("drivers")
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())

    def shaped(rows: DataFrame) -> DataFrame:
        return shape_dimension(rows, FEEDS["drivers"], load_time_value(None, dates[0]), source).select(*DRIVER_COLUMNS)

    hist = DriversHistory(spark, work_dir(spark, "drivers-history"))
    hist.start(shaped(latest_dimension_rows(raw.where(F.col("file_date") == dates[0]), FEEDS["drivers"])),
               f"{dates[0]} 00:00:00")
    later = raw.where((F.col("file_date") > dates[0]) & F.col("driverId").isNotNull()).distinct()
    hist.commit_listings(shaped(later), dates[1:])
    return hist


def _history(spark: SparkSession, folder: str) -> DriversHistory:
    return build_drivers_history(spark, FeedTables(spark, folder))


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def drivers_row_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).history().select(*DRIVER_COLUMNS, "valid_from", "valid_to")


def drivers_history_log(spark: SparkSession, folder: str) -> DataFrame:
    hist = _history(spark, folder)
    return H.describe_history(hist.history(), hist.versions())


def drivers_as_of_version(spark: SparkSession, folder: str,
                          version: int | None = None) -> DataFrame:
    hist = _history(spark, folder)
    v = min(DEFAULT_VERSION, hist.last_version()) if version is None else version
    return H.as_of_version(hist.history(), hist.versions(), v).select(*DRIVER_COLUMNS)


def drivers_as_of_timestamp(spark: SparkSession, folder: str,
                            ts: str | _dt.datetime = DEFAULT_INSTANT) -> DataFrame:
    hist = _history(spark, folder)
    return H.as_of_timestamp(hist.history(), hist.versions(), ts).select(*DRIVER_COLUMNS)


def restore_deleted_drivers(spark: SparkSession, folder: str,
                            version: int | None = None, deleted: int = 10) -> DataFrame:
    """Delete the lowest driver ids as a new version, then restore them from
    an earlier version as another, leaving every other row as it is."""
    hist = _history(spark, folder)
    last = hist.last_version()
    current = H.as_of_version(hist.history(), hist.versions(), last)
    ids = [r[0] for r in current.select("driver_id").distinct()
           .orderBy("driver_id").limit(deleted).collect()]
    after_delete = current.where(~F.col("driver_id").isin(ids))
    last_commit = hist.versions().agg(F.max("committed_at")).collect()[0][0]
    hist.commit(after_delete, str(last_commit + _dt.timedelta(hours=1)), "DELETE")
    source_version = last if version is None else version
    earlier = H.as_of_version(hist.history(), hist.versions(), source_version)
    after_delete = H.as_of_version(hist.history(), hist.versions(), hist.last_version())
    restored = H.restore_rows(after_delete, earlier, ["driver_id"])
    v = hist.commit(restored, str(last_commit + _dt.timedelta(hours=2)), "RESTORE")
    return H.as_of_version(hist.history(), hist.versions(), v).select(*DRIVER_COLUMNS)


def purge_drivers_history(spark: SparkSession, folder: str,
                          retain_hours: float = H.DEFAULT_RETAIN_HOURS, now=None,
                          allow_short_retention: bool = False) -> DataFrame:
    """Erase history superseded before ``now - retain_hours`` (``now`` defaults
    to the last commit) and mark the versions that can no longer be read."""
    hist = _history(spark, folder)
    if now is None:
        now = hist.versions().agg(F.max("committed_at")).collect()[0][0]
    cutoff = H.purge_cutoff(now, retain_hours, allow_short_retention)
    hist.purge(cutoff)
    return hist.history().select(*DRIVER_COLUMNS, "valid_from", "valid_to")
