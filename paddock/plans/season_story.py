"""How seasons and races came about: where titles were decided, what pit stops cost, and results as raced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import joined_name
from paddock.plans.analysis import NEUTRALISED_LAPS_SQL, neutralised_laps
from paddock.plans.processed import (LAP_TIMES_STATE_SQL, PIT_STOPS_STATE_SQL, RACES_STATE_SQL, RESULTS_STATE_SQL,
                                     undated_layer)
from paddock.plans.race_analysis import CAR, dated_results, stop_laps
from paddock.sources.tables import stage

# The delivery that holds all races up to its date; later ones come each Sunday.
HISTORY_DELIVERY = "2021-03-21"


def title_deciders(results: DataFrame, races: DataFrame) -> DataFrame:
    """The race after which nobody could catch the season's champion any more.

    Every remaining race is worth the most points that anyone scored in it.  Points are
    never taken away, so the best rival up to a race is the best running total so far.
    """
    race = ("race_year", "round", "race_id")
    scored = dated_results(results, races).groupBy(*race, "driver_id").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    totals = scored.groupBy("race_year", "driver_id").agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))
    champions = totals.groupBy("race_year").agg(
        F.count("*").alias("drivers"), (-F.max(F.struct("points", "wins", -F.col("driver_id")))["col3"]).alias("champion_id"))
    running = scored.withColumn("total", F.sum("points").over(
        Window.partitionBy("race_year", "driver_id").orderBy("round", "race_id")))
    champion = F.col("driver_id") == F.col("champion_id")
    by_race = running.join(champions, "race_year").groupBy(*race, "drivers", "champion_id").agg(
        F.max("points").alias("worth"), F.max(F.when(champion, F.col("total"))).alias("own"),
        F.max(F.when(~champion, F.col("total"))).alias("rival"))
    season = Window.partitionBy("race_year").orderBy("round", "race_id")
    later = season.rowsBetween(1, Window.unboundedFollowing)
    so_far = lambda total: F.coalesce(F.max(total).over(season), F.lit(0.0))
    decided = (F.col("drivers") == 1) | (so_far("own") - so_far("rival") > F.coalesce(F.sum("worth").over(later), F.lit(0.0)))
    place = F.struct("round", "race_id", "races_left")
    return (by_race.withColumns({"decided": decided, "races_left": F.count("*").over(later)})
            .groupBy("race_year", "champion_id").agg(
                F.coalesce(F.min(F.when(F.col("decided"), place)), F.max(place)).alias("at"))
            .select("race_year", "champion_id", "at.race_id", "at.round", "at.races_left"))


def pit_stop_cost(laps: DataFrame, stops: DataFrame, races: DataFrame) -> DataFrame:
    """Median race time that a pit stop costs at each circuit, with the slow laps in and out.

    A stop costs what its lap and the next one take beyond two usual laps of that car.
    Laps behind a safety car say nothing about it and are left out.
    """
    stopping = stop_laps(stops)
    raced = laps.join(stopping.select("race_id").distinct(), "race_id", "left_semi")
    events = (raced.select(*CAR, "lap", "milliseconds", F.lit(0).alias("stop"))
              .unionByName(stopping.select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("stop")))
              .groupBy(*CAR, "lap").agg(F.max("milliseconds").alias("ms"), F.max("stop").alias("stop")))
    car = Window.partitionBy(*CAR)
    before, after = (car.orderBy("lap").rangeBetween(by, by) for by in (-1, 1))
    beside = events.withColumns({
        "stopped": F.coalesce(F.max("stop").over(before), F.lit(0)),
        "stops_next": F.coalesce(F.max("stop").over(after), F.lit(0)), "next_ms": F.max("ms").over(after)})
    usual = F.median(F.when((F.col("lap") != 1) & (F.col("stop") + F.col("stopped") == 0), F.col("ms"))).over(car)
    cost = F.col("ms") + F.col("next_ms") - 2 * F.col("usual")
    slow = neutralised_laps(laps).select("race_id", "lap")
    return (beside.withColumn("usual", usual).where("stop = 1 and stopped = 0 and stops_next = 0")
            .select("race_id", "lap", cost.alias("cost")).where("cost is not null")
            .join(slow.union(slow.select("race_id", F.col("lap") - 1)), ["race_id", "lap"], "left_anti")
            .join(races.where("circuit_id is not null").select("race_id", "circuit_id").distinct(), "race_id")
            .groupBy("circuit_id").agg(F.count("*").alias("stops"), F.median("cost").alias("median_cost_ms")))


def listings(raw: DataFrame, key: str, **details) -> DataFrame:
    """Each delivery's distinct details of an id, with the dates from and before which they hold.

    The first listing holds for all earlier dates too.
    """
    listed = raw.where(F.col(key).isNotNull()).groupBy(key, "file_date").agg(
        F.collect_set(F.struct(*[value.alias(name) for name, value in details.items()])).alias("details"))
    by_date = Window.partitionBy(key).orderBy("file_date")
    first = F.lag("file_date").over(by_date).isNull()
    return listed.select(F.col(key).alias("id"), F.when(~first, F.col("file_date")).alias("since"),
                         F.lead("file_date").over(by_date).alias("until"), "details")


def race_results_as_raced(results: DataFrame, raw_races: DataFrame, raw_drivers: DataFrame,
                          raw_constructors: DataFrame, history: str = HISTORY_DELIVERY) -> DataFrame:
    """Results with the names, numbers and nationalities listed when the race was due.

    Where that delivery lists an id with differing details, each of them gives a row.
    Results whose race date, driver or team is unknown are left out.
    """
    listed = raw_races.groupBy("raceId", "file_date").agg(F.max("year").alias("race_year"), F.max("date").alias("date"))
    due = F.greatest(F.lit(history), F.next_day(F.date_sub("date", 1), "Sun").cast("string"))
    races = (listed.groupBy("raceId").agg(F.max_by(F.struct("race_year", "date"), "file_date").alias("race"))
             .select(F.col("raceId").alias("race_id"), "race.*").where("date is not null")
             .select("race_id", "race_year", due.alias("due")))
    drivers = listings(raw_drivers, "driverId", driver_name=joined_name("name.forename", "name.surname"),
                       driver_number=F.col("number"), driver_nationality=F.col("nationality")).alias("d")
    teams = listings(raw_constructors, "constructorId", team=F.col("name")).alias("t")

    def held(side: str, column: str):
        return F.expr(f"{side}.id = {column} and (since is null or since <= due) and (until is null or due < until)")

    kept = ["result_id", "race_id", "race_year", "driver_id", "constructor_id", "position", "points", "due"]
    named = (results.join(races, "race_id").select(*kept).join(drivers, held("d", "driver_id"))
             .select(*kept, F.col("details").alias("driver")))
    return (named.join(teams, held("t", "constructor_id"))
            .withColumn("driver", F.explode("driver")).withColumn("team", F.explode("details"))
            .select("result_id", "race_id", "race_year", "driver_id", "driver.*", "team.team", "position", "points"))


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def title_deciders_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return title_deciders(layer.results(), layer.races())


def pit_stop_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    # Laps are read for usual laps, stops and safety cars; stored once, they are not checked anew for each.
    laps = stage(layer.lap_times().select(*CAR, "lap", "milliseconds"), spark, None, "laps")
    return pit_stop_cost(laps, layer.pit_stops(), layer.races())


def race_results_as_raced_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return race_results_as_raced(layer.results(), *map(layer.feeds.raw, ("races", "drivers", "constructors")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feeds registered under their names)
# ---------------------------------------------------------------------------

# Every driver's total after every race of the season, compared with the champion's.
TITLE_DECIDERS_SQL = f"""
WITH res AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
once AS (SELECT race_id, min(race_year) AS race_year, min(round) AS round FROM ra GROUP BY 1
         HAVING min(race_year) IS NOT NULL AND min(round) IS NOT NULL),
scored AS (SELECT race_year, round, race_id, driver_id, coalesce(sum(points), 0)::DOUBLE AS points,
                  count(*) FILTER (WHERE position = 1) AS wins
           FROM res JOIN once USING (race_id) GROUP BY ALL),
champions AS (SELECT race_year, driver_id AS champion_id FROM scored GROUP BY 1, 2
              QUALIFY row_number() OVER (PARTITION BY race_year ORDER BY sum(points) DESC, sum(wins) DESC, driver_id) = 1),
calendar AS (SELECT race_year, round, race_id, max(points) AS worth,
                    row_number() OVER (PARTITION BY race_year ORDER BY round, race_id) AS n FROM scored GROUP BY 1, 2, 3),
totals AS (SELECT c.race_year, c.n, d.driver_id, coalesce(sum(s.points), 0) AS total
           FROM calendar c JOIN (SELECT DISTINCT race_year, driver_id FROM scored) d USING (race_year)
           LEFT JOIN (SELECT scored.*, n FROM scored JOIN calendar USING (race_year, round, race_id)) s
             ON s.race_year = c.race_year AND s.driver_id = d.driver_id AND s.n <= c.n
           GROUP BY ALL),
state AS (SELECT c.*, h.champion_id, (SELECT count(*) FROM calendar l WHERE l.race_year = c.race_year AND l.n > c.n) AS races_left,
                 (SELECT coalesce(sum(worth), 0) FROM calendar l WHERE l.race_year = c.race_year AND l.n > c.n) AS left_points,
                 (SELECT max(total) FROM totals t WHERE t.race_year = c.race_year AND t.n = c.n AND t.driver_id = champion_id) AS own,
                 (SELECT max(total) FROM totals t WHERE t.race_year = c.race_year AND t.n = c.n AND t.driver_id <> champion_id) AS rival
          FROM calendar c JOIN champions h USING (race_year))
SELECT race_year, champion_id, race_id, round, races_left FROM state
WHERE rival IS NULL OR own - rival > left_points OR races_left = 0
QUALIFY row_number() OVER (PARTITION BY race_year ORDER BY n) = 1
"""

# Each stop lap with its neighbours looked up one by one.
PIT_STOP_COST_SQL = f"""
WITH laps AS ({LAP_TIMES_STATE_SQL}), stops AS ({PIT_STOPS_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
neutral AS (SELECT race_id, lap FROM ({NEUTRALISED_LAPS_SQL})),
stop_laps AS (SELECT DISTINCT race_id, driver_id, lap FROM stops WHERE lap IS NOT NULL),
usual AS (SELECT race_id, driver_id, median(milliseconds) AS usual FROM laps
          WHERE lap <> 1 AND (race_id, driver_id, lap) NOT IN (SELECT (race_id, driver_id, lap) FROM stop_laps)
            AND (race_id, driver_id, lap - 1) NOT IN (SELECT (race_id, driver_id, lap) FROM stop_laps) GROUP BY 1, 2),
costs AS (SELECT s.race_id, a.milliseconds + b.milliseconds - 2 * usual AS cost
          FROM stop_laps s JOIN laps a USING (race_id, driver_id, lap)
          JOIN laps b ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lap = s.lap + 1
          JOIN usual u ON u.race_id = s.race_id AND u.driver_id = s.driver_id
          WHERE (s.race_id, s.driver_id, s.lap - 1) NOT IN (SELECT (race_id, driver_id, lap) FROM stop_laps)
            AND (s.race_id, s.driver_id, s.lap + 1) NOT IN (SELECT (race_id, driver_id, lap) FROM stop_laps)
            AND (s.race_id, s.lap) NOT IN (SELECT (race_id, lap) FROM neutral)
            AND (s.race_id, s.lap + 1) NOT IN (SELECT (race_id, lap) FROM neutral))
SELECT circuit_id, count(*) AS stops, median(cost)::DOUBLE AS median_cost_ms
FROM costs JOIN (SELECT DISTINCT race_id, circuit_id FROM ra WHERE circuit_id IS NOT NULL) USING (race_id)
WHERE cost IS NOT NULL GROUP BY 1
"""

# The delivery that counts for each result, looked up by its date.
RACE_RESULTS_AS_RACED_SQL = f"""
WITH res AS ({RESULTS_STATE_SQL}),
dated AS (SELECT raceId, max(year) AS race_year, max(date) AS date FROM races GROUP BY raceId, file_date
          QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
due AS (SELECT res.*, race_year, CASE WHEN date <= DATE '{HISTORY_DELIVERY}' THEN '{HISTORY_DELIVERY}'
               ELSE strftime(date + CAST((7 - dayofweek(date)) % 7 AS INTEGER), '%Y-%m-%d') END AS due
        FROM res JOIN dated ON raceId = race_id WHERE date IS NOT NULL),
picked AS (SELECT *,
    coalesce((SELECT max(file_date) FROM drivers d WHERE d.driverId = due.driver_id AND d.file_date <= due),
             (SELECT min(file_date) FROM drivers d WHERE d.driverId = due.driver_id)) AS driver_date,
    coalesce((SELECT max(file_date) FROM constructors c WHERE c.constructorId = due.constructor_id AND c.file_date <= due),
             (SELECT min(file_date) FROM constructors c WHERE c.constructorId = due.constructor_id)) AS team_date FROM due)
SELECT result_id, race_id, race_year, driver_id, driver_name, driver_number, driver_nationality, team, position, points
FROM picked
JOIN (SELECT DISTINCT driverId, file_date, name.forename || ' ' || name.surname AS driver_name, number AS driver_number,
             nationality AS driver_nationality FROM drivers) d ON d.driverId = driver_id AND d.file_date = driver_date
JOIN (SELECT DISTINCT constructorId, file_date, name AS team FROM constructors) t
  ON t.constructorId = constructor_id AND t.file_date = team_date
"""
