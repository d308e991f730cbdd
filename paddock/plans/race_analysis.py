"""Analyses of single races and seasons: ratings, stints, gaps, titles, and feeds that disagree.

All of them read processed tables.  Windows are partitioned by car or by race, which
are bounded in size; only the ratings follow a whole season in order, and they stream it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import lap_time_ms, position_points
from paddock.plans.processed import (LAP_TIMES_STATE_SQL, PIT_STOPS_STATE_SQL, RACES_STATE_SQL,
                                     RESULTS_STATE_SQL, undated_layer, validated_fact_rows)
from paddock.sources.feeds import FEEDS

FIRST_RATING = 1500.0
RATING_STEP = 32.0
CAR = ("race_id", "driver_id")


# ---------------------------------------------------------------------------
# Corrections
# ---------------------------------------------------------------------------

def result_corrections(raw_results: DataFrame) -> DataFrame:
    """Each time a later delivery changed the position or points of a result.

    A resend that changes neither gives no row, but is what the next one is compared with.
    """
    accepted, _ = validated_fact_rows(raw_results, FEEDS["results"])
    before = Window.partitionBy("raceId", "resultId").orderBy("file_date")
    old = {name: F.lag(column).over(before) for name, column in (
        ("previous_file_date", "file_date"), ("old_position", "position"), ("old_points", "points"))}
    changed = ~(F.col("old_position").eqNullSafe(F.col("position")) & F.col("old_points").eqNullSafe(F.col("points")))
    return (accepted.withColumns(old).where(F.col("previous_file_date").isNotNull() & changed)
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), "file_date", "previous_file_date",
                    "old_position", F.col("position").alias("new_position"),
                    "old_points", F.col("points").alias("new_points")))


# ---------------------------------------------------------------------------
# Seasons
# ---------------------------------------------------------------------------

def dated_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Results with their race's season and round; races that lack either are left out."""
    once = races.groupBy("race_id").agg(F.min("race_year").alias("race_year"), F.min("round").alias("round"))
    return results.join(once.where("race_year is not null and round is not null"), "race_id")


def rate_races(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Final ratings of every season, from races that arrive in order, season by season."""
    season, ratings, races = None, {}, {}

    def finished() -> pd.DataFrame:
        return pd.DataFrame({"race_year": np.full(len(ratings), season, dtype=np.int32), "driver_id": list(ratings),
                             "rating": list(ratings.values()), "races": [races[d] for d in ratings]})

    for batch in batches:
        for year, cars in zip(batch["race_year"], batch["cars"]):
            if year != season:
                if ratings:
                    yield finished()
                season, ratings, races = year, {}, {}
            drivers, places = [c["driver_id"] for c in cars], np.array([c["place"] for c in cars])
            rating = np.array([ratings.setdefault(d, FIRST_RATING) for d in drivers])
            rated = len(drivers) > 1
            if rated:
                score = (np.sign(places[None, :] - places[:, None]) + 1) / 2
                expected = 1 / (1 + 10 ** ((rating[None, :] - rating[:, None]) / 400))
                # A driver's own entry is 0.5 - 0.5.
                rating = rating + RATING_STEP / (len(drivers) - 1) * (score - expected).sum(axis=1)
            for driver, now in zip(drivers, rating):
                ratings[driver], races[driver] = float(now), races.get(driver, 0) + rated
    if ratings:
        yield finished()


def driver_elo_ratings_by_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Ratings from who finished ahead of whom, race after race; each season starts afresh.

    The order of races matters, so a season is one sequence.  It streams through its task
    race by race, which holds only the season's ratings.
    """
    cars = (dated_results(results, races).where("position_order is not null")
            .groupBy("race_year", "round", "race_id", "driver_id").agg(F.min("position_order").alias("place"))
            .groupBy("race_year", "round", "race_id").agg(F.collect_list(F.struct("driver_id", "place")).alias("cars")))
    return (cars.repartition("race_year").sortWithinPartitions("race_year", "round", "race_id")
            .select("race_year", "cars").mapInPandas(
                rate_races, "race_year int, driver_id bigint, rating double, races bigint"))


def season_totals(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: points of the day, era-neutral points and wins."""
    once = races.groupBy("race_id").agg(F.min("race_year").alias("race_year")).where("race_year is not null")
    neutral = F.when(F.col("position") <= 10, position_points("position"))
    return results.join(once, "race_id").groupBy("race_year", "driver_id").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.coalesce(F.sum(neutral), F.lit(0)).cast("bigint").alias("neutral_points"),
        F.count_if(F.col("position") == 1).alias("wins"))


def era_neutral_champions(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each season's champion, and who had won if every season scored alike."""
    best = lambda points: F.max(F.struct(points, "wins", (-F.col("driver_id")).alias("id")))
    return (season_totals(results, races).groupBy("race_year").agg(best("points").alias("a"), best("neutral_points").alias("b"))
            .select("race_year", (-F.col("a.id")).alias("champion_id"), F.col("a.points").alias("champion_points"),
                    (-F.col("b.id")).alias("neutral_champion_id"), F.col("b.neutral_points").alias("neutral_points"),
                    (F.col("a.id") == F.col("b.id")).alias("same_champion")))


# ---------------------------------------------------------------------------
# Laps
# ---------------------------------------------------------------------------

def stop_laps(stops: DataFrame) -> DataFrame:
    return stops.where("lap is not null").select(*CAR, "lap").distinct()


def stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Pace of each stint between pit stops, and how much it fades per lap.

    Lap 1, stop laps and the laps after them say nothing about pace and are left out of it.
    """
    raced = laps.join(stops.select("race_id").distinct(), "race_id", "left_semi")
    events = raced.select(*CAR, "lap", "milliseconds", F.lit(1).alias("raced"), F.lit(0).alias("stop")).unionByName(
        stop_laps(stops).select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"),
                                F.lit(0).alias("raced"), F.lit(1).alias("stop")))
    by_lap = Window.partitionBy(*CAR).orderBy("lap")
    stint = 1 + F.coalesce(F.sum("stop").over(by_lap.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slow = (F.col("lap") == 1) | (F.sum("stop").over(by_lap.rangeBetween(-1, 0)) > 0)
    timed = events.withColumns({"stint": stint.cast("int"), "pace": F.when(~slow, F.col("milliseconds"))})
    return timed.where("raced = 1").groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.avg("pace").alias("mean_ms"), F.regr_slope("pace", "lap").alias("fade_ms"))


def race_gap_trace(laps: DataFrame) -> DataFrame:
    """Elapsed time and gap to the leader at the end of every lap.

    A car's elapsed time ends at its first lap that is missing or has no time.
    """
    upto = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    time = F.coalesce(F.col("milliseconds").cast("bigint"), lap_time_ms("time"))
    elapsed = F.when(F.count("ms").over(upto) == F.col("lap"), F.sum("ms").over(upto))
    traced = laps.where("lap >= 1").select(*CAR, "lap", time.alias("ms")).withColumn("elapsed_ms", elapsed)
    lap = Window.partitionBy("race_id", "lap")
    known = F.col("elapsed_ms").isNotNull()
    return traced.select(
        *CAR, "lap", "elapsed_ms", (F.col("elapsed_ms") - F.min("elapsed_ms").over(lap)).alias("gap_ms"),
        F.when(known, F.rank().over(lap.orderBy(F.col("elapsed_ms").asc_nulls_last()))).alias("running_order"))


def race_feed_reconciliation(results: DataFrame, laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Cars whose results, lap times and pit stops contradict each other.

    Each feed brings what it knows of a car; cars that only one of them has count too.  Laps
    are the largest feed and are gone through once: a car keeps the numbers of the laps it
    drove, which are as many as a race has, and its stops are looked up among them.
    """
    finished = results.groupBy(*CAR).agg(F.max("laps").alias("result_laps"))
    driven = laps.groupBy(*CAR).agg(F.count("*").alias("lap_rows"), F.collect_list("lap").alias("driven"))
    halted = stops.groupBy(*CAR).agg(F.collect_list("lap").alias("stopped"))
    stray = F.filter("stopped", lambda lap: ~F.array_contains(F.coalesce("driven", F.array().cast("array<int>")), lap))
    timed = F.max("lap_rows").over(Window.partitionBy("race_id"))
    cars = driven.join(finished, list(CAR), "full").join(halted, list(CAR), "full").withColumn("_timed", timed)
    return cars.where("_timed is not null").select(
        *CAR, "result_laps", F.coalesce("lap_rows", F.lit(0)).cast("bigint").alias("lap_rows"),
        F.when(F.col("stopped").isNull(), 0).otherwise(F.size(stray)).cast("bigint").alias("stray_stops")).where(
        F.col("result_laps").isNull() | (F.col("result_laps") != F.col("lap_rows")) | (F.col("stray_stops") > 0))


def on_track_overtakes(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Who passed whom on which lap, where neither car had just stopped or was stopping.

    Cars of one race and lap meet each other, which are as many as a grid holds.
    """
    raced = laps.where("position is not null").join(stops.select("race_id").distinct(), "race_id", "left_semi")
    before = raced.select(*CAR, (F.col("lap") + 1).alias("lap"), F.col("position").alias("before"))
    stopping = stop_laps(stops)
    near_stop = stopping.union(stopping.withColumn("lap", F.col("lap") + 1)).distinct()
    moves = (raced.select(*CAR, "lap", "position").join(before, [*CAR, "lap"])
             .join(near_stop, [*CAR, "lap"], "left_anti"))
    ahead, behind = moves.alias("a"), moves.alias("b")
    return ahead.join(behind, F.expr(
        "a.race_id = b.race_id and a.lap = b.lap and a.before > b.before and a.position < b.position")).select(
        "a.race_id", "a.lap", "a.driver_id", F.col("b.driver_id").alias("overtaken_id"), "a.position")


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def result_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    return result_corrections(undated_layer(spark, folder).feeds.raw("results"))


def driver_elo_ratings_by_season_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return driver_elo_ratings_by_season(layer.results(), layer.races())


def era_neutral_champions_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return era_neutral_champions(layer.results(), layer.races())


def stint_pace_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return stint_pace(layer.lap_times(), layer.pit_stops())


def race_gap_trace_report(spark: SparkSession, folder: str) -> DataFrame:
    return race_gap_trace(undated_layer(spark, folder).lap_times())


def race_feed_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return race_feed_reconciliation(layer.results(), layer.lap_times(), layer.pit_stops())


def on_track_overtakes_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return on_track_overtakes(layer.lap_times(), layer.pit_stops())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feeds registered under their names)
# ---------------------------------------------------------------------------

# Champions on the points of the day and on one scale for all seasons.
ERA_NEUTRAL_CHAMPIONS_SQL = f"""
WITH res AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
years AS (SELECT race_id, min(race_year) AS race_year FROM ra GROUP BY 1 HAVING min(race_year) IS NOT NULL),
totals AS (
    SELECT race_year, driver_id, coalesce(sum(points), 0)::DOUBLE AS points,
           coalesce(sum(11 - position) FILTER (WHERE position <= 10), 0) AS neutral,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM res JOIN years USING (race_id) GROUP BY 1, 2),
a AS (SELECT * FROM totals QUALIFY row_number() OVER (
    PARTITION BY race_year ORDER BY points DESC, wins DESC, driver_id) = 1),
b AS (SELECT * FROM totals QUALIFY row_number() OVER (
    PARTITION BY race_year ORDER BY neutral DESC, wins DESC, driver_id) = 1)
SELECT race_year, a.driver_id AS champion_id, a.points AS champion_points,
       b.driver_id AS neutral_champion_id, b.neutral AS neutral_points,
       a.driver_id = b.driver_id AS same_champion
FROM a JOIN b USING (race_year)
"""

# Stints by a count of earlier stop laps for every lap.
STINT_PACE_SQL = f"""
WITH laps AS ({LAP_TIMES_STATE_SQL}), stops AS ({PIT_STOPS_STATE_SQL}),
stop_laps AS (SELECT DISTINCT race_id, driver_id, lap FROM stops WHERE lap IS NOT NULL),
timed AS (
    SELECT l.race_id, l.driver_id, l.lap,
           1 + (SELECT count(*) FROM stop_laps s WHERE s.race_id = l.race_id
                AND s.driver_id = l.driver_id AND s.lap < l.lap) AS stint,
           CASE WHEN l.lap <> 1 AND NOT EXISTS (
                    SELECT 1 FROM stop_laps s WHERE s.race_id = l.race_id
                    AND s.driver_id = l.driver_id AND s.lap IN (l.lap, l.lap - 1))
                THEN l.milliseconds END AS pace
    FROM laps l WHERE l.race_id IN (SELECT race_id FROM stops))
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       round(avg(pace), 3) AS mean_ms, round(regr_slope(pace, lap), 3) AS fade_ms
FROM timed GROUP BY 1, 2, 3
"""

# Cars on which the three feeds disagree, each looked up on its own.
RACE_FEED_RECONCILIATION_SQL = f"""
WITH res AS ({RESULTS_STATE_SQL}), laps AS ({LAP_TIMES_STATE_SQL}), stops AS ({PIT_STOPS_STATE_SQL}),
cars AS (SELECT race_id, driver_id FROM res UNION SELECT race_id, driver_id FROM laps
         UNION SELECT race_id, driver_id FROM stops),
found AS (
    SELECT race_id, driver_id,
           (SELECT max(r.laps) FROM res r WHERE r.race_id = c.race_id AND r.driver_id = c.driver_id) AS result_laps,
           (SELECT count(*) FROM laps l WHERE l.race_id = c.race_id AND l.driver_id = c.driver_id) AS lap_rows,
           (SELECT count(*) FROM stops s WHERE s.race_id = c.race_id AND s.driver_id = c.driver_id
            AND s.lap IS NOT NULL AND (s.race_id, s.driver_id, s.lap) NOT IN (
                SELECT (race_id, driver_id, lap) FROM laps)) AS stray_stops
    FROM cars c WHERE race_id IN (SELECT race_id FROM laps))
SELECT * FROM found WHERE result_laps IS NULL OR result_laps <> lap_rows OR stray_stops > 0
"""
