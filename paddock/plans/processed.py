"""The processed layer as of a delivery, computed from the raw feeds.

Each function returns the rows a processed table holds after every delivery
up to ``as_of`` has been loaded, as a lazy DataFrame.  The stored loaders in
:mod:`paddock.plans.loader` write the same rows incrementally; analyses that
only need the current state read it from here without a write.

Fact feeds are repartitioned once on the race id: every key of every fact
feed contains it, so de-duplication, conflict checks and the latest-row
selection all reuse that one shuffle.  A race is bounded in size, unlike a
driver (one driver may hold a large share of all laps), so no task receives
an unbounded group.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalars import joined_name, race_timestamp
from paddock.operators.latest import (accept_deliveries, all_not_null, keep_lowest,
                                      latest_listing, latest_per_key, newest_row_per_key)
from paddock.operators.versions import delivery_calendar, versions
from paddock.sources.feeds import (DEFAULT_ENVIRONMENT, DEFAULT_SOURCE, FEEDS, FeedSpec,
                                   read_delivered, read_landed)


def up_to(raw: DataFrame, as_of: str | None) -> DataFrame:
    """Deliveries up to and including ``as_of`` (all when None)."""
    return raw if as_of is None else raw.where(F.col("file_date") <= F.lit(as_of))


def load_time_value(load_time: _dt.datetime | str | None, as_of: str | None) -> Column:
    """The load time stamped on rows: given, else midnight UTC of the delivery."""
    if load_time is None:
        if as_of is None:
            raise ValueError("a load time or a delivery date is needed")
        load_time = f"{as_of} 00:00:00"
    if isinstance(load_time, _dt.datetime):
        load_time = load_time.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(load_time))


def _renamed(spec: FeedSpec, name: str) -> str:
    return spec.renames.get(name, name)


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

def _keyed_fact_rows(raw: DataFrame, spec: FeedSpec, as_of: str | None) -> DataFrame:
    return up_to(raw, as_of).repartition("raceId").where(all_not_null(spec.null_key_filter))


def latest_fact_rows(raw: DataFrame, spec: FeedSpec, as_of: str | None = None) -> DataFrame:
    """Per key, the row of the latest accepted delivery.

    An accepted delivery holds nothing but copies of one row for a key, so one of them is
    taken and the copies need not be removed first.
    """
    if spec.name == "results":
        return latest_per_key(validated_fact_rows(raw, spec, as_of)[0], spec.key)
    accepted, _ = accept_deliveries(_keyed_fact_rows(raw, spec, as_of), spec.key)
    return newest_row_per_key(accepted, spec.key)


def validated_fact_rows(raw: DataFrame, spec: FeedSpec,
                        as_of: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-delivery validation of a fact feed.

    Rows with a NULL key part are set aside and exact repeats count once.  A
    delivery in which one key still holds differing rows is rejected whole,
    except for results: there one row stays for each race and driver, the one
    with the lowest result id, and then one for each result id and race.  So a
    clash costs no more than the rows that clash.
    Returns (accepted rows, rejected deliveries).
    """
    kept = _keyed_fact_rows(raw, spec, as_of)
    if spec.name != "results":
        accepted, rejected = accept_deliveries(kept, spec.key)
        return accepted.distinct(), rejected
    columns = spec.schema.fieldNames()
    kept = keep_lowest(kept, ("file_date", "raceId", "driverId"), columns)
    kept = keep_lowest(kept, ("file_date", "raceId", "resultId"), ["driverId", *columns])
    return kept, kept.select("file_date").limit(0)


def shape_fact(rows: DataFrame, spec: FeedSpec, load_time: Column, source: str,
               keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c).alias(_renamed(spec, c)) for c in spec.schema.fieldNames()
            if c not in spec.dropped]
    return rows.select(*cols, load_time.alias("ingestion_date"),
                       F.lit(source).alias("data_source"), F.col("file_date"), *keep)


def fact_state(raw: DataFrame, spec: FeedSpec, as_of: str | None = None,
               load_time: Column | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Keyed-upsert state: per key, the row of the latest accepted delivery."""
    return shape_fact(latest_fact_rows(raw, spec, as_of), spec, load_time if load_time is not None
                      else load_time_value(None, as_of or "1970-01-01"), source)


def replaced_results_state(raw: DataFrame, as_of: str | None = None,
                           load_time: Column | None = None,
                           source: str = DEFAULT_SOURCE) -> DataFrame:
    """Partition-replacement state of results: per race, every row of the
    latest delivery carrying it, without de-duplication."""
    spec = FEEDS["results"]
    rows = up_to(raw, as_of).where(F.col("raceId").isNotNull()).repartition("raceId")
    latest = latest_per_key(rows, ("raceId",))
    return shape_fact(latest, spec, load_time if load_time is not None
                      else load_time_value(None, as_of or "1970-01-01"), source)


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def latest_dimension_rows(raw: DataFrame, spec: FeedSpec, as_of: str | None = None) -> DataFrame:
    rows = up_to(raw, as_of)
    if spec.null_key_filter:
        rows = rows.where(all_not_null(spec.null_key_filter))
    return latest_listing(rows, spec.key)


def shape_dimension(rows: DataFrame, spec: FeedSpec, load_time: Column, source: str,
                    environment: str = DEFAULT_ENVIRONMENT, keep: tuple[str, ...] = ()) -> DataFrame:
    lineage = [load_time.alias("ingestion_date"), F.lit(source).alias("data_source"),
               F.col("file_date")]
    if spec.name == "circuits":
        return rows.select(
            F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
            "name", "location", "country", F.col("lat").alias("latitude"),
            F.col("lng").alias("longitude"), F.col("alt").alias("altitude"),
            *lineage, F.lit(environment).alias("environment"), *keep)
    if spec.name == "races":
        return rows.select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
            F.col("circuitId").alias("circuit_id"), "name", load_time.alias("ingestion_date"),
            race_timestamp("date", "time").alias("race_timestamp"), *keep)
    if spec.name == "constructors":
        return rows.select(
            F.col("constructorId").alias("constructor_id"),
            F.col("constructorRef").alias("constructor_ref"), "name", "nationality", *lineage,
            *keep)
    if spec.name == "drivers":
        return rows.select(
            F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
            "number", "code", joined_name("name.forename", "name.surname").alias("name"),
            "dob", "nationality", *lineage, *keep)
    raise ValueError(f"{spec.name} is not a dimension feed")


def dimension_state(raw: DataFrame, spec: FeedSpec, as_of: str | None = None,
                    load_time: Column | None = None, source: str = DEFAULT_SOURCE,
                    environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Replace-whole state: per id, the distinct rows of the latest delivery listing it."""
    rows = latest_dimension_rows(raw, spec, as_of)
    lt = load_time if load_time is not None else load_time_value(None, as_of or "1970-01-01")
    return shape_dimension(rows, spec, lt, source, environment)


def processed_columns(spark: SparkSession, feed: str) -> list[str]:
    """Column order of a processed table (planned on an empty frame, no job runs)."""
    spec = FEEDS[feed]
    empty = spark.createDataFrame([], spec.with_file_date())
    lt = F.current_timestamp()
    shaped = (shape_fact(empty, spec, lt, "") if spec.kind == "fact"
              else shape_dimension(empty, spec, lt, ""))
    return shaped.columns


# ---------------------------------------------------------------------------
# Versions over the delivery calendar
# ---------------------------------------------------------------------------

def dimension_versions(raw: DataFrame, spec: FeedSpec, calendar: DataFrame,
                       as_of: str | None, load_time: Column, source: str = DEFAULT_SOURCE,
                       environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Processed dimension rows with the runs they are valid in.

    Each listing of an id replaces the id's earlier rows, so a listed row is
    valid from its delivery until the id's next listing.
    """
    rows = up_to(raw, as_of)
    if spec.null_key_filter:
        rows = rows.where(all_not_null(spec.null_key_filter))
    listed = versions(rows.distinct(), spec.key, calendar)
    # Processed races drop file_date; the versions keep it for their joins.
    keep = ("valid_from", "valid_to") if spec.name != "races" else (
        "file_date", "valid_from", "valid_to")
    return shape_dimension(listed, spec, load_time, source, environment, keep)


def fact_versions(raw: DataFrame, spec: FeedSpec, calendar: DataFrame, as_of: str | None,
                  load_time: Column, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed fact rows of every accepted delivery with the runs they are valid in."""
    accepted, _ = validated_fact_rows(raw, spec, as_of)
    listed = versions(accepted, spec.key, calendar)
    return shape_fact(listed, spec, load_time, source, ("valid_from", "valid_to"))


# ---------------------------------------------------------------------------
# The layer
# ---------------------------------------------------------------------------

@dataclass
class FeedTables:
    """Raw feeds: landed Parquet tables ``<folder>/<feed>.parquet``, or, with
    ``delivered=True``, delivery folders ``<folder>/<feed>/file_date=<d>/`` in
    each feed's own file format."""

    spark: SparkSession
    folder: str
    delivered: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Feed times carry no zone; every job reads and writes them as UTC.
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    def raw(self, feed: str) -> DataFrame:
        if feed not in self._cache:
            if self.delivered:
                df = read_delivered(self.spark, f"{self.folder}/{feed}", FEEDS[feed])
            else:
                df = read_landed(self.spark, f"{self.folder}/{feed}.parquet", FEEDS[feed])
            self._cache[feed] = df
        return self._cache[feed]

    def dates(self, feed: str) -> DataFrame:
        """The delivery dates of one feed.

        For delivered files they are the names of folders, so no file is opened.
        """
        if not self.delivered:
            return self.raw(feed).select("file_date").distinct()
        files = self.spark.read.format("binaryFile").load(f"{self.folder}/{feed}")
        return files.select(F.col("file_date").cast("string").alias("file_date")).distinct()

    def last_delivery(self, feeds: tuple[str, ...] = tuple(FEEDS)) -> str:
        """The latest delivery date over the given feeds (one small aggregate)."""
        dates = None
        for feed in feeds:
            d = self.raw(feed).select("file_date")
            dates = d if dates is None else dates.unionByName(d)
        return dates.agg(F.max("file_date")).first()[0]

    def delivery_dates(self, feeds: tuple[str, ...] = tuple(FEEDS)) -> DataFrame:
        dates = None
        for feed in feeds:
            d = self.dates(feed)
            dates = d if dates is None else dates.unionByName(d)
        return dates.distinct()


@dataclass
class ProcessedLayer:
    """The eight processed tables after the deliveries up to ``as_of``."""

    feeds: FeedTables
    as_of: str | None = None
    load_time: _dt.datetime | str | None = None
    source: str = DEFAULT_SOURCE
    environment: str = DEFAULT_ENVIRONMENT

    def load_time_column(self) -> Column:
        """The load time stamped on this layer's rows."""
        if self.load_time is None and self.as_of is None:
            self.as_of = self.feeds.last_delivery()
        return load_time_value(self.load_time, self.as_of)

    def table(self, feed: str) -> DataFrame:
        spec = FEEDS[feed]
        raw = self.feeds.raw(feed)
        lt = self.load_time_column()
        if spec.kind == "fact":
            return fact_state(raw, spec, self.as_of, lt, self.source)
        return dimension_state(raw, spec, self.as_of, lt, self.source, self.environment)

    def calendar(self, feeds: tuple[str, ...]) -> DataFrame:
        """Delivery numbers over the deliveries of ``feeds`` up to ``as_of``."""
        dates = up_to(self.feeds.delivery_dates(feeds), self.as_of)
        return delivery_calendar(dates)

    def versions(self, feed: str, calendar: DataFrame) -> DataFrame:
        spec = FEEDS[feed]
        raw = self.feeds.raw(feed)
        lt = self.load_time_column()
        if spec.kind == "fact":
            return fact_versions(raw, spec, calendar, self.as_of, lt, self.source)
        return dimension_versions(raw, spec, calendar, self.as_of, lt, self.source,
                                  self.environment)

    def results_replaced(self) -> DataFrame:
        return replaced_results_state(self.feeds.raw("results"), self.as_of,
                                      self.load_time_column(), self.source)

    def circuits(self) -> DataFrame:
        return self.table("circuits")

    def races(self) -> DataFrame:
        return self.table("races")

    def constructors(self) -> DataFrame:
        return self.table("constructors")

    def drivers(self) -> DataFrame:
        return self.table("drivers")

    def results(self) -> DataFrame:
        return self.table("results")

    def pit_stops(self) -> DataFrame:
        return self.table("pit_stops")

    def lap_times(self) -> DataFrame:
        return self.table("lap_times")

    def qualifying(self) -> DataFrame:
        return self.table("qualifying")


def processed_layer(spark: SparkSession, folder: str, as_of: str | None = None,
                    load_time: _dt.datetime | str | None = None,
                    source: str = DEFAULT_SOURCE) -> ProcessedLayer:
    """The processed layer over raw feeds landed as Parquet in ``folder``."""
    return ProcessedLayer(FeedTables(spark, folder), as_of, load_time, source)


def undated_layer(spark: SparkSession, folder: str) -> ProcessedLayer:
    """The processed layer for jobs that return no load times: no feed is read to find one."""
    return processed_layer(spark, folder, load_time="1970-01-01 00:00:00")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feeds registered under their names)
# ---------------------------------------------------------------------------

# Processed results after every delivery, merge mode.
RESULTS_STATE_SQL = """
WITH kept AS (
    SELECT * FROM results
    WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL),
per_driver AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY file_date, raceId, driverId
        ORDER BY resultId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
                 position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST,
                 points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST,
                 fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST,
                 fastestLapSpeed NULLS FIRST, statusId NULLS FIRST) = 1),
accepted AS (
    SELECT * FROM per_driver
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, resultId ORDER BY driverId) = 1),
latest AS (
    SELECT * FROM accepted
    QUALIFY file_date = max(file_date) OVER (PARTITION BY resultId, raceId))
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position,
       positionText AS position_text, positionOrder AS position_order, points, laps, time,
       milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM latest
"""

# Processed lap times after every delivery.
LAP_TIMES_STATE_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL),
rejected AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM kept GROUP BY file_date, raceId, driverId, lap
        HAVING count(*) > 1)),
accepted AS (
    SELECT * FROM kept WHERE file_date NOT IN (SELECT file_date FROM rejected)),
latest AS (
    SELECT * FROM accepted
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId, driverId, lap))
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
FROM latest
"""

# Processed drivers after every delivery.
DRIVERS_STATE_SQL = """
WITH listed AS (SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL),
latest AS (
    SELECT * FROM listed QUALIFY file_date = max(file_date) OVER (PARTITION BY driverId))
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name, dob, nationality, file_date
FROM latest
"""

# Processed races after every delivery.
RACES_STATE_SQL = """
WITH listed AS (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL),
latest AS (
    SELECT * FROM listed QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId))
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '\\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')
       END AS race_timestamp
FROM latest
"""

# Processed circuits after every delivery.
CIRCUITS_STATE_SQL = """
WITH listed AS (SELECT DISTINCT * FROM circuits WHERE circuitId IS NOT NULL),
latest AS (
    SELECT * FROM listed QUALIFY file_date = max(file_date) OVER (PARTITION BY circuitId))
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude, file_date
FROM latest
"""

# Processed constructors after every delivery.
CONSTRUCTORS_STATE_SQL = """
WITH listed AS (SELECT DISTINCT * FROM constructors WHERE constructorId IS NOT NULL),
latest AS (
    SELECT * FROM listed QUALIFY file_date = max(file_date) OVER (PARTITION BY constructorId))
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       file_date
FROM latest
"""

# Processed pit stops after every delivery.
PIT_STOPS_STATE_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM pit_stops
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL),
rejected AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM kept GROUP BY file_date, raceId, driverId, stop
        HAVING count(*) > 1)),
accepted AS (
    SELECT * FROM kept WHERE file_date NOT IN (SELECT file_date FROM rejected)),
latest AS (
    SELECT * FROM accepted
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId, driverId, stop))
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
       file_date
FROM latest
"""

# Processed qualifying after every delivery.
QUALIFYING_STATE_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL),
rejected AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM kept GROUP BY file_date, qualifyId, raceId HAVING count(*) > 1)),
accepted AS (
    SELECT * FROM kept WHERE file_date NOT IN (SELECT file_date FROM rejected)),
latest AS (
    SELECT * FROM accepted
    QUALIFY file_date = max(file_date) OVER (PARTITION BY qualifyId, raceId))
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, position, q1, q2, q3, file_date
FROM latest
"""
