"""Race analyses over the processed fact tables.

Every aggregate here groups by the race (or by season and team, circuit or
driver) and uses combinable aggregates, so partial aggregation runs before
the shuffle and a hot key (one driver holds a large share of all laps; a few
circuits host many races) never lands whole in one task.  Windows are only
partitioned by a race and a car, which bounds their groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import lap_time_ms, minute_time_ms
from paddock.plans.processed import (DRIVERS_STATE_SQL, LAP_TIMES_STATE_SQL,
                                     PIT_STOPS_STATE_SQL, QUALIFYING_STATE_SQL, RACES_STATE_SQL,
                                     RESULTS_STATE_SQL, undated_layer)


# ---------------------------------------------------------------------------
# Laps
# ---------------------------------------------------------------------------

def lap_time_summary(laps: DataFrame) -> DataFrame:
    """Per race and car: laps, fastest, mean and total time, and the fastest lap."""
    timed = F.col("milliseconds").isNotNull()
    return (laps.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.min("milliseconds").alias("fastest_ms"),
                 F.avg("milliseconds").alias("mean_ms"),
                 F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
                 F.min(F.when(timed, F.struct("milliseconds", "lap"))).alias("_best"))
            .select("race_id", "driver_id", "laps", "fastest_ms", "mean_ms", "total_ms",
                    F.col("_best.lap").alias("fastest_lap")))


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever per circuit; ties go to the lowest race, driver, then lap."""
    joined = laps.where(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "race_year", "circuit_id"), "race_id")
    best = (joined.groupBy("circuit_id")
            .agg(F.min(F.struct("milliseconds", "race_id", "driver_id", "lap", "race_year"))
                 .alias("_r")))
    return best.select("circuit_id", F.col("_r.milliseconds").alias("record_ms"),
                       F.col("_r.race_id").alias("race_id"),
                       F.col("_r.race_year").alias("race_year"),
                       F.col("_r.driver_id").alias("driver_id"), F.col("_r.lap").alias("lap"))


def position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost on track between consecutive laps."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev = laps.select("race_id", "driver_id", "lap", "position",
                       F.lag("lap").over(w).alias("_prev_lap"),
                       F.lag("position").over(w).alias("_prev_pos"))
    paired = ((F.col("_prev_lap") == F.col("lap") - 1) & F.col("_prev_pos").isNotNull()
              & F.col("position").isNotNull())
    d = F.when(paired, F.col("_prev_pos") - F.col("position"))
    return (prev.groupBy("race_id", "driver_id")
            .agg(F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("bigint").alias("places_gained"),
                 F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("bigint").alias("places_lost"),
                 F.count(d).alias("lap_pairs")))


def lap_time_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 lap times per circuit (rank error 1/accuracy)."""
    joined = laps.join(races.select("race_id", "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("circuit_id")
            .agg(F.count("milliseconds").alias("laps"), q.alias("_q"))
            .select("circuit_id", "laps", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")))


def distinct_drivers_per_season(laps: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers (HyperLogLog++) and exact lap rows per season."""
    joined = laps.join(races.select("race_id", "race_year"), "race_id")
    return (joined.groupBy("race_year")
            .agg(F.approx_count_distinct("driver_id", rsd).alias("drivers"),
                 F.count(F.lit(1)).alias("lap_rows")))


def neutralised_laps(laps: DataFrame, factor: float = 1.3) -> DataFrame:
    """Laps whose median time is far above the race's median lap."""
    race_median = laps.groupBy("race_id").agg(
        F.median("milliseconds").cast("double").alias("race_median_ms"))
    lap_median = laps.groupBy("race_id", "lap").agg(
        F.count(F.lit(1)).alias("cars"),
        F.median("milliseconds").cast("double").alias("lap_median_ms"))
    return (lap_median.join(race_median, "race_id")
            .where(F.col("lap_median_ms") > F.lit(factor) * F.col("race_median_ms"))
            .select("race_id", "lap", "cars", "lap_median_ms", "race_median_ms"))


def lap_time_text_check(raw_laps: DataFrame) -> DataFrame:
    """Raw lap rows whose time text is unreadable or disagrees with milliseconds."""
    text_ms = lap_time_ms("time")
    return (raw_laps.select(F.col("raceId").alias("race_id"),
                            F.col("driverId").alias("driver_id"), "lap", "time",
                            "milliseconds", "file_date", text_ms.alias("text_ms"))
            .where(F.col("text_ms").isNull()
                   | (F.col("milliseconds").isNotNull()
                      & (F.col("milliseconds") != F.col("text_ms")))))


# ---------------------------------------------------------------------------
# Pit stops
# ---------------------------------------------------------------------------

def pit_stop_summary(stops: DataFrame) -> DataFrame:
    return (stops.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum(F.col("milliseconds").cast("bigint")).alias("total_stop_ms"),
                 F.max("milliseconds").alias("longest_stop_ms"),
                 F.min("lap").alias("first_stop_lap")))


def pit_stop_anomalies(stops: DataFrame, factor: float = 3.0) -> DataFrame:
    """Stops longer than ``factor`` times the race's median stop."""
    medians = stops.groupBy("race_id").agg(
        F.median("milliseconds").cast("double").alias("race_median_ms"))
    return (stops.join(medians, "race_id")
            .where(F.col("milliseconds") > F.lit(factor) * F.col("race_median_ms"))
            .select("race_id", "driver_id", "stop", "lap", "milliseconds", "race_median_ms",
                    (F.col("milliseconds") / F.col("race_median_ms")).alias("ratio")))


# ---------------------------------------------------------------------------
# Results and qualifying
# ---------------------------------------------------------------------------

def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    gain = F.col("grid") - F.col("position")
    return (results.where(F.col("position").isNotNull() & (F.col("grid") > 0))
            .join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year", "driver_id")
            .agg(F.count(F.lit(1)).alias("races"), F.avg(gain).alias("avg_gain"),
                 F.max(gain).alias("best_gain")))


def teammate_qualifying_duels(qualifying: DataFrame) -> DataFrame:
    """Ordered teammate pairs: shared races and how often each out-qualified the other.

    Teammates pair only inside one race and team, so the self-join is bounded
    by the cars of a team in a race.
    """
    best = (qualifying.where(F.col("position").isNotNull())
            .groupBy("race_id", "constructor_id", "driver_id")
            .agg(F.min("position").alias("position")))
    mate = best.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                       F.col("position").alias("mate_position"))
    pairs = best.join(mate, ["race_id", "constructor_id"]).where(
        F.col("driver_id") != F.col("teammate_id"))
    return (pairs.groupBy("constructor_id", "driver_id", "teammate_id")
            .agg(F.count(F.lit(1)).alias("duels"),
                 F.count(F.when(F.col("position") < F.col("mate_position"), True)).alias("wins")))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    q = {name: minute_time_ms(name).cast("int") for name in ("q1", "q2", "q3")}
    return qualifying.select("qualify_id", "race_id", "driver_id",
                             q["q1"].alias("q1_ms"), q["q2"].alias("q2_ms"),
                             q["q3"].alias("q3_ms"),
                             F.least(q["q1"], q["q2"], q["q3"]).alias("best_ms"))


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    per_race = (results.join(races.select("race_id", "race_year", "round"), "race_id")
                .groupBy("race_year", "driver_id", "race_id", "round")
                .agg(F.sum("points").alias("points")))
    w = (Window.partitionBy("race_year", "driver_id").orderBy("round", "race_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.withColumn("cumulative_points", F.sum("points").over(w)).select(
        "race_year", "driver_id", "race_id", "round", "points", "cumulative_points")


def race_winner_margins(results: DataFrame, races: DataFrame) -> DataFrame:
    def place(n):
        return F.min(F.when(F.col("position") == n,
                            F.struct("result_id", "driver_id", "milliseconds")))
    per_race = (results.groupBy("race_id")
                .agg(place(1).alias("_w"), place(2).alias("_s"))
                .where(F.col("_w").isNotNull()))
    return (per_race.join(races.select("race_id", "race_year"), "race_id", "left")
            .select("race_id", "race_year", F.col("_w.driver_id").alias("winner_id"),
                    F.col("_w.milliseconds").alias("winner_ms"),
                    (F.col("_s.milliseconds") - F.col("_w.milliseconds")).alias("margin_ms")))


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals per driver; unknown drivers keep a NULL name.

    Results are aggregated per driver before the driver names are joined, so
    the join sees one row per driver.
    """
    careers = (results.join(races.select("race_id", "race_year"), "race_id")
               .groupBy("driver_id")
               .agg(F.min("race_year").alias("first_season"),
                    F.max("race_year").alias("last_season"),
                    F.count_distinct("race_id").alias("starts"),
                    F.count(F.when(F.col("position") == 1, True)).alias("wins"),
                    F.count(F.when(F.col("position") <= 3, True)).alias("podiums"),
                    F.sum("points").alias("points"),
                    F.count(F.when(F.col("position").isNull(), True)).alias("unclassified")))
    names = drivers.groupBy("driver_id").agg(F.max("name").alias("name"))
    return careers.join(names, "driver_id", "left").select(
        "driver_id", "name", "first_season", "last_season", "starts", "wins", "podiums",
        "points", "unclassified")


def team_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    return (results.join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year", "constructor_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count(F.when(F.col("position_text") == "R", True)).alias("retirements"))
            .withColumn("retirement_rate", F.col("retirements") / F.col("entries")))


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def lap_time_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return lap_time_summary(undated_layer(spark, folder).lap_times())


def circuit_lap_records_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return circuit_lap_records(layer.lap_times(), layer.races())


def position_changes_report(spark: SparkSession, folder: str) -> DataFrame:
    return position_changes(undated_layer(spark, folder).lap_times())


def lap_time_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return lap_time_quantiles(layer.lap_times(), layer.races())


def distinct_drivers_per_season_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return distinct_drivers_per_season(layer.lap_times(), layer.races())


def neutralised_laps_report(spark: SparkSession, folder: str) -> DataFrame:
    return neutralised_laps(undated_layer(spark, folder).lap_times())


def lap_time_text_check_report(spark: SparkSession, folder: str) -> DataFrame:
    return lap_time_text_check(undated_layer(spark, folder).feeds.raw("lap_times"))


def pit_stop_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return pit_stop_summary(undated_layer(spark, folder).pit_stops())


def pit_stop_anomalies_report(spark: SparkSession, folder: str) -> DataFrame:
    return pit_stop_anomalies(undated_layer(spark, folder).pit_stops())


def grid_to_finish_gain_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return grid_to_finish_gain(layer.results(), layer.races())


def teammate_qualifying_duels_report(spark: SparkSession, folder: str) -> DataFrame:
    return teammate_qualifying_duels(undated_layer(spark, folder).qualifying())


def qualifying_best_times_report(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying_best_times(undated_layer(spark, folder).qualifying())


def championship_progression_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return championship_progression(layer.results(), layer.races())


def race_winner_margins_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return race_winner_margins(layer.results(), layer.races())


def driver_career_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return driver_career_summary(layer.results(), layer.races(), layer.drivers())


def team_reliability_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return team_reliability(layer.results(), layer.races())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feeds registered under their names)
# ---------------------------------------------------------------------------

# Per race and car lap summary.
LAP_TIME_SUMMARY_SQL = f"""
WITH l AS ({LAP_TIMES_STATE_SQL})
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS fastest_ms,
       avg(milliseconds) AS mean_ms, sum(milliseconds)::BIGINT AS total_ms,
       min(lap) FILTER (WHERE milliseconds = (SELECT min(l2.milliseconds) FROM l l2
                        WHERE l2.race_id = l.race_id AND l2.driver_id = l.driver_id))
           AS fastest_lap
FROM l GROUP BY race_id, driver_id
"""

# Places gained and lost between consecutive laps.
POSITION_CHANGES_SQL = f"""
WITH l AS ({LAP_TIMES_STATE_SQL}),
d AS (
    SELECT cur.race_id, cur.driver_id, prev.position - cur.position AS d
    FROM l cur JOIN l prev ON prev.race_id = cur.race_id AND prev.driver_id = cur.driver_id
         AND prev.lap = cur.lap - 1
    WHERE prev.position IS NOT NULL AND cur.position IS NOT NULL)
SELECT k.race_id, k.driver_id,
       coalesce(sum(d.d) FILTER (WHERE d.d > 0), 0)::BIGINT AS places_gained,
       coalesce(sum(-d.d) FILTER (WHERE d.d < 0), 0)::BIGINT AS places_lost,
       count(d.d) AS lap_pairs
FROM (SELECT DISTINCT race_id, driver_id FROM l) k
LEFT JOIN d ON d.race_id = k.race_id AND d.driver_id = k.driver_id
GROUP BY k.race_id, k.driver_id
"""

# Average and best grid-to-finish gain per season and driver.
GRID_TO_FINISH_GAIN_SQL = f"""
WITH r AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL})
SELECT ra.race_year, r.driver_id, count(*) AS races, avg(r.grid - r.position) AS avg_gain,
       max(r.grid - r.position) AS best_gain
FROM r JOIN ra ON r.race_id = ra.race_id
WHERE r.position IS NOT NULL AND r.grid > 0
GROUP BY ra.race_year, r.driver_id
"""

# Entries, retirements and retirement rate per season and team.
TEAM_RELIABILITY_SQL = f"""
WITH r AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL})
SELECT ra.race_year, r.constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE r.position_text = 'R') AS retirements,
       (count(*) FILTER (WHERE r.position_text = 'R'))::DOUBLE / count(*) AS retirement_rate
FROM r JOIN ra ON r.race_id = ra.race_id
GROUP BY ra.race_year, r.constructor_id
"""

# Career totals per driver.
DRIVER_CAREER_SUMMARY_SQL = f"""
WITH r AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
dr AS (SELECT driver_id, max(name) AS name FROM ({DRIVERS_STATE_SQL}) GROUP BY driver_id)
SELECT r.driver_id, dr.name, min(ra.race_year) AS first_season, max(ra.race_year) AS last_season,
       count(DISTINCT r.race_id) AS starts, count(*) FILTER (WHERE r.position = 1) AS wins,
       count(*) FILTER (WHERE r.position <= 3) AS podiums, sum(r.points)::DOUBLE AS points,
       count(*) FILTER (WHERE r.position IS NULL) AS unclassified
FROM r JOIN ra ON r.race_id = ra.race_id LEFT JOIN dr ON r.driver_id = dr.driver_id
GROUP BY r.driver_id, dr.name
"""

# Stops, total and longest stop time and first stop lap per race and car.
PIT_STOP_SUMMARY_SQL = f"""
WITH p AS ({PIT_STOPS_STATE_SQL})
SELECT race_id, driver_id, count(*) AS stops, sum(milliseconds)::BIGINT AS total_stop_ms,
       max(milliseconds) AS longest_stop_ms, min(lap) AS first_stop_lap
FROM p GROUP BY race_id, driver_id
"""

# Winner and gap to second place per race.
RACE_WINNER_MARGINS_SQL = f"""
WITH r AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
w AS (SELECT race_id, arg_min(driver_id, result_id) AS winner_id,
             arg_min(milliseconds, result_id) AS winner_ms
      FROM r WHERE position = 1 GROUP BY race_id),
s AS (SELECT race_id, arg_min(milliseconds, result_id) AS second_ms
      FROM r WHERE position = 2 GROUP BY race_id)
SELECT w.race_id, ra.race_year, w.winner_id, w.winner_ms, s.second_ms - w.winner_ms AS margin_ms
FROM w LEFT JOIN s ON w.race_id = s.race_id LEFT JOIN ra ON w.race_id = ra.race_id
"""

# Fastest lap ever per circuit, ties to the lowest race, driver and lap.
CIRCUIT_LAP_RECORDS_SQL = f"""
WITH l AS ({LAP_TIMES_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
j AS (SELECT ra.circuit_id, l.milliseconds, l.race_id, ra.race_year, l.driver_id, l.lap
      FROM l JOIN ra ON l.race_id = ra.race_id WHERE l.milliseconds IS NOT NULL)
SELECT circuit_id, milliseconds AS record_ms, race_id, race_year, driver_id, lap FROM j
QUALIFY row_number() OVER (PARTITION BY circuit_id
                           ORDER BY milliseconds, race_id, driver_id, lap, race_year) = 1
"""

# Laps whose median time is above 1.3 times the race's median lap.
NEUTRALISED_LAPS_SQL = f"""
WITH l AS ({LAP_TIMES_STATE_SQL}),
rm AS (SELECT race_id, median(milliseconds)::DOUBLE AS race_median_ms FROM l GROUP BY race_id),
lm AS (SELECT race_id, lap, count(*) AS cars, median(milliseconds)::DOUBLE AS lap_median_ms
       FROM l GROUP BY race_id, lap)
SELECT lm.race_id, lm.lap, lm.cars, lm.lap_median_ms, rm.race_median_ms
FROM lm JOIN rm ON lm.race_id = rm.race_id WHERE lm.lap_median_ms > 1.3 * rm.race_median_ms
"""

# Stops longer than three times the race's median stop.
PIT_STOP_ANOMALIES_SQL = f"""
WITH p AS ({PIT_STOPS_STATE_SQL}),
m AS (SELECT race_id, median(milliseconds)::DOUBLE AS race_median_ms FROM p GROUP BY race_id)
SELECT p.race_id, p.driver_id, p.stop, p.lap, p.milliseconds, m.race_median_ms,
       p.milliseconds / m.race_median_ms AS ratio
FROM p JOIN m ON p.race_id = m.race_id WHERE p.milliseconds > 3 * m.race_median_ms
"""

# Running points total per driver through each season.
CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH r AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
per_race AS (
    SELECT ra.race_year, r.driver_id, r.race_id, ra.round, sum(r.points)::DOUBLE AS points
    FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY ra.race_year, r.driver_id, r.race_id, ra.round)
SELECT race_year, driver_id, race_id, round, points,
       sum(points) OVER (PARTITION BY race_year, driver_id ORDER BY round, race_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_race
"""

# Qualifying session times in milliseconds and each car's best.
QUALIFYING_BEST_TIMES_SQL = f"""
WITH q AS ({QUALIFYING_STATE_SQL}),
ms AS (
    SELECT qualify_id, race_id, driver_id,
           CASE WHEN regexp_full_match(q1, '\\d+:\\d{{2}}\\.\\d{{3}}') THEN
               (split_part(q1, ':', 1)::BIGINT * 60000
                + split_part(split_part(q1, ':', 2), '.', 1)::BIGINT * 1000
                + split_part(q1, '.', 2)::BIGINT)::INTEGER END AS q1_ms,
           CASE WHEN regexp_full_match(q2, '\\d+:\\d{{2}}\\.\\d{{3}}') THEN
               (split_part(q2, ':', 1)::BIGINT * 60000
                + split_part(split_part(q2, ':', 2), '.', 1)::BIGINT * 1000
                + split_part(q2, '.', 2)::BIGINT)::INTEGER END AS q2_ms,
           CASE WHEN regexp_full_match(q3, '\\d+:\\d{{2}}\\.\\d{{3}}') THEN
               (split_part(q3, ':', 1)::BIGINT * 60000
                + split_part(split_part(q3, ':', 2), '.', 1)::BIGINT * 1000
                + split_part(q3, '.', 2)::BIGINT)::INTEGER END AS q3_ms
    FROM q)
SELECT qualify_id, race_id, driver_id, q1_ms, q2_ms, q3_ms, least(q1_ms, q2_ms, q3_ms) AS best_ms
FROM ms
"""

# Head-to-head qualifying record of teammates.
TEAMMATE_QUALIFYING_DUELS_SQL = f"""
WITH q AS ({QUALIFYING_STATE_SQL}),
b AS (SELECT race_id, constructor_id, driver_id, min(position) AS position FROM q
      WHERE position IS NOT NULL GROUP BY race_id, constructor_id, driver_id)
SELECT a.constructor_id, a.driver_id, m.driver_id AS teammate_id, count(*) AS duels,
       count(*) FILTER (WHERE a.position < m.position) AS wins
FROM b a JOIN b m ON a.race_id = m.race_id AND a.constructor_id = m.constructor_id
     AND a.driver_id <> m.driver_id
GROUP BY a.constructor_id, a.driver_id, m.driver_id
"""

# Raw lap rows whose time text is unreadable or disagrees with milliseconds.
LAP_TIME_TEXT_CHECK_SQL = """
WITH t AS (
    SELECT raceId AS race_id, driverId AS driver_id, lap, time, milliseconds, file_date,
           CASE WHEN regexp_full_match(time, '\\d+:\\d{2}\\.\\d{3}') THEN
                    split_part(time, ':', 1)::BIGINT * 60000
                    + split_part(split_part(time, ':', 2), '.', 1)::BIGINT * 1000
                    + split_part(time, '.', 2)::BIGINT
                WHEN regexp_full_match(time, '\\d+:\\d{2}:\\d{2}\\.\\d{3}') THEN
                    split_part(time, ':', 1)::BIGINT * 3600000
                    + split_part(time, ':', 2)::BIGINT * 60000
                    + split_part(split_part(time, ':', 3), '.', 1)::BIGINT * 1000
                    + split_part(time, '.', 2)::BIGINT
           END AS text_ms
    FROM lap_times)
SELECT * FROM t WHERE text_ms IS NULL OR (milliseconds IS NOT NULL AND milliseconds <> text_ms)
"""
