"""Load audits and data-quality reports over raw deliveries and processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.feeds import FACTS, FEEDS
from paddock.plans.processed import RESULTS_STATE_SQL, FeedTables, undated_layer

# The first delivery carries all history up to and including this date.
FIRST_DELIVERY = "2021-03-21"


def delivery_load_audit(results: DataFrame) -> DataFrame:
    """Rows and distinct races per delivery still present in processed results."""
    return (results.groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("result_rows"),
                 F.count_distinct("race_id").alias("races")))


def known_driver_ids(raw_drivers: DataFrame) -> DataFrame:
    return raw_drivers.where(F.col("driverId").isNotNull()).select(
        F.col("driverId").alias("_known_id")).distinct()


def feed_quality(raw: DataFrame, feed: str, known_drivers: DataFrame | None) -> DataFrame:
    """Per delivery of one feed: rows, exact repeats, NULL first column, unknown drivers.

    Rows are grouped on every column first (NULLs compare equal), which
    turns exact repeats into counts; later steps only see distinct rows.
    """
    spec = FEEDS[feed]
    cols = raw.columns
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    unknown = F.lit(None).cast("bigint")
    if known_drivers is not None and "driverId" in cols:
        grouped = grouped.join(known_drivers, grouped["driverId"] == known_drivers["_known_id"],
                               "left")
        unknown = F.sum(F.when(F.col("driverId").isNotNull() & F.col("_known_id").isNull(),
                               F.col("_n")).otherwise(0)).cast("bigint")
    return (grouped.groupBy("file_date")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
                 F.sum(F.when(F.col(spec.first_column).isNull(), F.col("_n")).otherwise(0))
                 .cast("bigint").alias("null_key_rows"),
                 unknown.alias("unknown_driver_rows"))
            .select(F.lit(feed).alias("feed"), "file_date", "rows", "repeated_rows",
                    "null_key_rows", "unknown_driver_rows"))


def delivery_quality_report(feeds: FeedTables) -> DataFrame:
    known = known_driver_ids(feeds.raw("drivers"))
    parts = [feed_quality(feeds.raw(f), f, known if f in FACTS else None) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def due_delivery(race_date: F.Column, first_delivery: str = FIRST_DELIVERY) -> F.Column:
    """The delivery a race belongs to: the first delivery for races up to it,
    else the first Sunday on or after the race date."""
    sunday = F.next_day(F.date_sub(race_date, 1), "Sun")
    return F.when(race_date <= F.to_date(F.lit(first_delivery)), F.to_date(F.lit(first_delivery))) \
        .otherwise(sunday)


def late_arrivals(feeds: FeedTables) -> DataFrame:
    """Fact rows delivered after their race's own week, with how many weeks late."""
    races = feeds.raw("races").where(F.col("raceId").isNotNull())
    latest = races.groupBy("raceId").agg(F.max(F.struct("file_date", "date")).alias("_l"))
    due = latest.select(F.col("raceId").alias("race_id"),
                        due_delivery(F.col("_l.date")).alias("due"))
    parts = []
    for feed in FACTS:
        rows = (feeds.raw(feed).where(F.col("raceId").isNotNull())
                .groupBy(F.col("raceId").alias("race_id"), "file_date")
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("feed", F.lit(feed)))
        parts.append(rows)
    facts = parts[0]
    for p in parts[1:]:
        facts = facts.unionByName(p)
    joined = facts.join(due, "race_id").where(F.to_date("file_date") > F.col("due"))
    return joined.select("feed", "race_id", "file_date", "rows",
                         F.floor(F.datediff(F.to_date("file_date"), F.col("due")) / 7)
                         .cast("int").alias("weeks_late"))


def orphan_results(results: DataFrame, feeds: FeedTables) -> DataFrame:
    """Processed results naming a race, driver or team that no raw row of any delivery holds."""
    def ids(feed: str, col: str, alias: str) -> DataFrame:
        return (feeds.raw(feed).where(F.col(col).isNotNull())
                .select(F.col(col).alias(alias)).distinct().withColumn(alias + "_ok", F.lit(True)))
    flagged = (results.select("result_id", "race_id", "driver_id", "constructor_id", "file_date")
               .join(ids("races", "raceId", "race_id"), "race_id", "left")
               .join(ids("drivers", "driverId", "driver_id"), "driver_id", "left")
               .join(ids("constructors", "constructorId", "constructor_id"), "constructor_id",
                     "left"))
    missing = (F.when(F.col("race_id_ok").isNull(), "race")
               .when(F.col("driver_id_ok").isNull(), "driver")
               .when(F.col("constructor_id_ok").isNull(), "team"))
    return (flagged.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select("result_id", "race_id", "driver_id", "constructor_id", "file_date", "missing"))


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def delivery_load_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_load_audit(undated_layer(spark, folder).results())


def delivery_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_quality_report(FeedTables(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(FeedTables(spark, folder))


def orphan_results_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return orphan_results(layer.results(), layer.feeds)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feeds registered under their names)
# ---------------------------------------------------------------------------

# Rows and races per delivery still present in processed results.
DELIVERY_LOAD_AUDIT_SQL = f"""
WITH r AS ({RESULTS_STATE_SQL})
SELECT file_date, count(*) AS result_rows, count(DISTINCT race_id) AS races FROM r
GROUP BY file_date
"""

# Processed results naming an unknown race, driver or team.
ORPHAN_RESULTS_SQL = f"""
WITH r AS ({RESULTS_STATE_SQL})
SELECT result_id, race_id, driver_id, constructor_id, file_date,
       CASE WHEN race_id NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'race'
            WHEN driver_id NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
                THEN 'driver'
            ELSE 'team' END AS missing
FROM r
WHERE race_id NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
   OR driver_id NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
   OR constructor_id NOT IN (SELECT constructorId FROM constructors
                             WHERE constructorId IS NOT NULL)
"""

# Fact rows delivered after their race's own week.
LATE_ARRIVALS_SQL = """
WITH race_date AS (
    SELECT raceId, arg_max(date, file_date || strftime(date, '%Y-%m-%d')) AS date
    FROM races WHERE raceId IS NOT NULL GROUP BY raceId),
due AS (
    SELECT raceId,
           CASE WHEN date <= DATE '2021-03-21' THEN DATE '2021-03-21'
                ELSE date + ((7 - dayofweek(date)) % 7)::INTEGER END AS due
    FROM race_date),
facts AS (
    SELECT 'results' AS feed, raceId, file_date FROM results
    UNION ALL SELECT 'pit_stops', raceId, file_date FROM pit_stops
    UNION ALL SELECT 'lap_times', raceId, file_date FROM lap_times
    UNION ALL SELECT 'qualifying', raceId, file_date FROM qualifying)
SELECT f.feed, f.raceId AS race_id, f.file_date, count(*) AS rows,
       ((f.file_date::DATE - d.due) // 7)::INTEGER AS weeks_late
FROM facts f JOIN due d ON f.raceId = d.raceId
WHERE f.file_date::DATE > d.due
GROUP BY f.feed, f.raceId, f.file_date, d.due
"""
