"""Presentation tables: race results, season standings and era-neutral scores.

All of these are pure DataFrame functions over processed tables.  The
dimension joins are plain inner equi-joins; Spark broadcasts a dimension when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join otherwise, so nothing is broadcast unchecked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalars import position_points
from paddock.operators.ranking import rank_in_group
from paddock.plans.processed import (CIRCUITS_STATE_SQL, CONSTRUCTORS_STATE_SQL,
                                     DRIVERS_STATE_SQL, RACES_STATE_SQL, RESULTS_STATE_SQL,
                                     ProcessedLayer, processed_layer, undated_layer)

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "file_date", "created_date")


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame,
                 created: Column) -> DataFrame:
    """Star join of results with race, circuit, driver and team attributes.

    A result whose race, circuit, driver or team is unknown is dropped.
    """
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id")
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"))
    co = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (r.join(ra, "race_id").join(ci, "circuit_id")
              .join(dr, "driver_id").join(co, "constructor_id"))
    return joined.select(*[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
                         created.alias("created_date"))


def race_results_from_layer(layer: ProcessedLayer) -> DataFrame:
    return race_results(layer.results(), layer.races(), layer.circuits(), layer.drivers(),
                        layer.constructors(), layer.load_time_column())


def standings(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Season standings over race-result rows grouped by ``group``.

    ``total_points`` sums points, ``wins`` counts first places (NULL
    positions never count), and ``rank`` orders each season by points, then
    wins, both descending; ties share a rank and leave a gap.  The partial
    aggregation runs before the shuffle, and the rank window only sees one
    row per group of a season.
    """
    agg = (rows.groupBy("race_year", *group)
           .agg(F.sum("points").alias("total_points"),
                F.count(F.when(F.col("position") == 1, True)).alias("wins")))
    return rank_in_group(agg, ["race_year"],
                         [F.col("total_points").desc(), F.col("wins").desc()])


def driver_standings(race_results_rows: DataFrame) -> DataFrame:
    """Per season, driver name and nationality."""
    return standings(race_results_rows, ["driver_name", "driver_nationality"])


def driver_standings_by_team(race_results_rows: DataFrame) -> DataFrame:
    """Per season, driver name, nationality and team: a mid-season move splits a driver."""
    return standings(race_results_rows, ["driver_name", "driver_nationality", "team"])


def constructor_standings(race_results_rows: DataFrame) -> DataFrame:
    """Per season and team name; ids sharing a name merge."""
    return standings(race_results_rows, ["team"])


def calculated_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Era-neutral scores: every top-ten finish scores eleven minus its position.

    NULL positions are out.  ``keep`` names id columns of the results that stay,
    as the merged score table needs them.
    """
    r = results.where(F.col("position") <= 10).select(
        "result_id", "race_id", "driver_id", "constructor_id", "position", "points")
    ra = races.select("race_id", "race_year")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"))
    co = constructors.select("constructor_id", F.col("name").alias("team_name"))
    joined = r.join(dr, "driver_id").join(co, "constructor_id").join(ra, "race_id")
    return joined.select("race_year", "team_name", "driver_name", *keep, "position", "points",
                         position_points("position").cast("int").alias("calculated_points"))


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def race_results_all(spark, folder: str, load_time=None) -> DataFrame:
    """All processed results joined into presentation race results."""
    return race_results_from_layer(processed_layer(spark, folder, load_time=load_time))


def driver_standings_report(spark, folder: str) -> DataFrame:
    return driver_standings(race_results_from_layer(undated_layer(spark, folder)))


def driver_standings_by_team_report(spark, folder: str) -> DataFrame:
    return driver_standings_by_team(race_results_from_layer(undated_layer(spark, folder)))


def constructor_standings_report(spark, folder: str) -> DataFrame:
    return constructor_standings(race_results_from_layer(undated_layer(spark, folder)))


def calculated_race_results(spark, folder: str) -> DataFrame:
    """Full rebuild of the era-neutral scores over the current processed tables."""
    layer = undated_layer(spark, folder)
    return calculated_results(layer.results(), layer.races(), layer.drivers(),
                              layer.constructors())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feeds registered under their names)
# ---------------------------------------------------------------------------

# The latest delivery date over all eight feeds, as a scalar subquery.
LAST_DELIVERY_SQL = """(SELECT max(file_date) FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))"""

# Presentation race results over the current processed tables.
RACE_RESULTS_SQL = f"""
WITH res AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL}), ci AS ({CIRCUITS_STATE_SQL}),
     dr AS ({DRIVERS_STATE_SQL}), co AS ({CONSTRUCTORS_STATE_SQL})
SELECT res.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
       ci.location AS circuit_location, dr.name AS driver_name, dr.number AS driver_number,
       dr.nationality AS driver_nationality, co.name AS team, res.grid, res.fastest_lap,
       res.time AS race_time, res.points, res.position, res.file_date,
       ({LAST_DELIVERY_SQL} || ' 00:00:00')::TIMESTAMP AS created_date
FROM res JOIN ra ON res.race_id = ra.race_id JOIN ci ON ra.circuit_id = ci.circuit_id
     JOIN dr ON res.driver_id = dr.driver_id JOIN co ON res.constructor_id = co.constructor_id
"""


def _standings_sql(group: str) -> str:
    return f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT race_year, {group}, sum(points)::DOUBLE AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       (rank() OVER (PARTITION BY race_year
                     ORDER BY sum(points) DESC, count(*) FILTER (WHERE position = 1) DESC))::INTEGER
           AS rank
FROM rr GROUP BY race_year, {group}
"""


# Season standings per driver and nationality.
DRIVER_STANDINGS_SQL = _standings_sql("driver_name, driver_nationality")
# Season standings per driver, nationality and team.
DRIVER_STANDINGS_BY_TEAM_SQL = _standings_sql("driver_name, driver_nationality, team")
# Season standings per team name.
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("team")

# Era-neutral scores, full rebuild.
CALCULATED_RESULTS_SQL = f"""
WITH res AS ({RESULTS_STATE_SQL}), ra AS ({RACES_STATE_SQL}),
     dr AS ({DRIVERS_STATE_SQL}), co AS ({CONSTRUCTORS_STATE_SQL})
SELECT ra.race_year, co.name AS team_name, dr.name AS driver_name, res.position, res.points,
       (11 - res.position)::INTEGER AS calculated_points
FROM res JOIN dr ON res.driver_id = dr.driver_id JOIN co ON res.constructor_id = co.constructor_id
     JOIN ra ON res.race_id = ra.race_id
WHERE res.position <= 10
"""
