"""Exploration queries: filters, joins, set membership, aggregates, ranks and
scalar functions over the presentation and processed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import name_token
from paddock.operators.latest import latest_listing
from paddock.operators.ranking import rank_in_group
from paddock.plans import presentation as pres
from paddock.plans.processed import (CIRCUITS_STATE_SQL, DRIVERS_STATE_SQL, RACES_STATE_SQL,
                                     undated_layer)

DEFAULT_SEASONS = (2019, 2020)
JOIN_KINDS = {"inner": "inner", "left": "left", "right": "right", "full": "full"}


# ---------------------------------------------------------------------------
# Filters over race results and races
# ---------------------------------------------------------------------------

def results_in_seasons(race_results: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """Race results of a list of seasons by membership test; an empty list gives no rows."""
    rows = race_results.where(F.col("race_year").isin(list(seasons))) if seasons else \
        race_results.where(F.lit(False))
    return rows.select("race_id", "race_year", "driver_name", "team", "points", "position")


def races_in_window(races: DataFrame, first: int = 2019, last: int = 2021, max_round: int = 5,
                    extra_year: int = 2026) -> DataFrame:
    """(first <= race_year <= last AND round <= max_round) OR race_year = extra_year."""
    cond = ((F.col("race_year").between(first, last) & (F.col("round") <= max_round))
            | (F.col("race_year") == extra_year))
    return races.where(cond).select("race_id", "race_year", "round", "circuit_id", "name",
                                    "race_timestamp")


def races_at_circuit(spark: SparkSession, races: DataFrame, circuits: DataFrame,
                     season: int, circuit_name: str) -> DataFrame:
    """Races of one season at a circuit named exactly ``circuit_name``.

    The values are bound as named parameters, never pasted into the query
    text, so quotes or semicolons in a name only ever match an equal name.
    """
    query = """
        SELECT r.race_id, r.race_year, r.round, r.name, r.race_timestamp
        FROM {races} r JOIN {circuits} c ON r.circuit_id = c.circuit_id
        WHERE r.race_year = :season AND c.name = :circuit_name
    """
    return spark.sql(query, args={"season": season, "circuit_name": circuit_name},
                     races=races, circuits=circuits)


def race_calendar(races: DataFrame) -> DataFrame:
    """Sorted calendar with formatted dates, a date shift and upper-cased names."""
    day = F.to_date("race_timestamp")
    return (races.select("race_id", "race_year", "round", F.upper("name").alias("name_upper"),
                         F.date_format(day, "dd-MM-yyyy").alias("race_day"),
                         F.date_add(day, 7).alias("week_after"))
            .orderBy(F.col("race_year").desc(), F.col("round").asc(), F.col("race_id").asc()))


def driver_name_parts(raw_drivers: DataFrame) -> DataFrame:
    """Nested name parts and the first two space-separated tokens of the joined name."""
    latest = latest_listing(raw_drivers, ("driverId",))
    joined = F.concat(F.col("name.forename"), F.lit(" "), F.col("name.surname"))
    return latest.select(F.col("driverId").alias("driver_id"),
                         F.col("name.forename").alias("forename"),
                         F.col("name.surname").alias("surname"),
                         name_token(joined, 0).alias("token1"),
                         name_token(joined, 1).alias("token2"))


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------

def races_with_circuits(races: DataFrame, circuits: DataFrame, season: int = 2020,
                        how: str = "full") -> DataFrame:
    """One season's races joined to circuits with the chosen join kind."""
    r = races.where(F.col("race_year") == season).select(
        F.col("circuit_id").alias("r_circuit_id"), "race_id",
        F.col("name").alias("race_name"), "round")
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    joined = r.join(c, r["r_circuit_id"] == c["circuit_id"], JOIN_KINDS[how])
    return joined.select(F.coalesce(c["circuit_id"], r["r_circuit_id"]).alias("circuit_id"),
                         "circuit_name", "location", "country", "race_id", "race_name", "round")


def circuits_used(races: DataFrame, circuits: DataFrame, season: int = 2020) -> DataFrame:
    """Circuits hosting at least one race of the season (semi join)."""
    season_races = races.where(F.col("race_year") == season).select("circuit_id")
    return circuits.join(season_races, "circuit_id", "left_semi").select(
        "circuit_id", "name", "location", "country")


def circuits_unused(races: DataFrame, circuits: DataFrame, season: int = 2020) -> DataFrame:
    """Circuits hosting no race of the season (anti join; NULL ids never match)."""
    season_races = races.where(F.col("race_year") == season).select("circuit_id")
    return circuits.join(season_races, "circuit_id", "left_anti").select(
        "circuit_id", "name", "location", "country")


def season_driver_team_pairs(race_results: DataFrame, season: int = 2020) -> DataFrame:
    """Every (driver name, team) combination of one season.

    Both sides are reduced to the season's distinct values first, so the
    product is exactly the output and no larger.
    """
    season_rows = race_results.where(F.col("race_year") == season)
    names = season_rows.select("driver_name").distinct()
    teams = season_rows.select("team").distinct()
    return names.crossJoin(teams)


def compare_seasons(standings_by_team: DataFrame, a: int = 2019, b: int = 2020,
                    how: str = "full") -> DataFrame:
    """Two seasons of per-team driver standings side by side on driver name."""
    left = standings_by_team.where(F.col("race_year") == a).select(
        F.col("driver_name").alias("a_name"), F.col("team").alias("a_team"),
        F.col("total_points").alias("a_total_points"), F.col("rank").alias("a_rank"))
    right = standings_by_team.where(F.col("race_year") == b).select(
        F.col("driver_name").alias("b_name"), F.col("team").alias("b_team"),
        F.col("total_points").alias("b_total_points"), F.col("rank").alias("b_rank"))
    joined = left.join(right, left["a_name"] == right["b_name"], JOIN_KINDS[how])
    return joined.select(F.coalesce("a_name", "b_name").alias("driver_name"), "a_team",
                         "a_total_points", "a_rank", "b_team", "b_total_points", "b_rank")


# ---------------------------------------------------------------------------
# Aggregates and ranks
# ---------------------------------------------------------------------------

def distinct_seasons(race_results: DataFrame) -> DataFrame:
    return race_results.select("race_year").distinct()


def results_overview(race_results: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row of whole-table measures; both sides are single-row aggregates."""
    measures = race_results.agg(
        F.count(F.lit(1)).alias("result_rows"), F.count("position").alias("positions"),
        F.count_distinct("race_name").alias("races"),
        F.sum("points").alias("total_points"), F.avg("points").alias("avg_points"))
    youngest = drivers.agg(F.max("dob").alias("latest_dob"))
    return measures.crossJoin(youngest)


def nationality_points(race_results: DataFrame, min_drivers: int = 10) -> DataFrame:
    return (race_results.groupBy("driver_nationality")
            .agg(F.count_distinct("driver_name").alias("drivers"),
                 F.sum("points").alias("total_points"),
                 F.count_distinct("race_id").alias("races"))
            .where(F.col("drivers") >= min_drivers))


def rank_by_value(df: DataFrame, group: Sequence[str], order_col: str, name: str,
                  ascending: bool = True) -> DataFrame:
    """Rank rows within groups on one column, ties sharing a rank with a gap.

    Rows are first counted per (group, value); the rank of a value is one
    plus the rows of smaller values, summed over that histogram, which is
    joined back.  A group holding a large share of the rows therefore costs a
    window over its distinct values only, not over its rows.  NULL values
    rank after all others.
    """
    order = F.col(order_col).asc_nulls_last() if ascending else F.col(order_col).desc_nulls_last()
    keys = [*group, order_col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)],
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(keys)]
    joined = df.join(ranks, cond, "inner")
    return joined.select(*df.columns, name)


def oldest_drivers_by_nationality(drivers: DataFrame) -> DataFrame:
    base = drivers.select("driver_id", "name", "nationality", "dob")
    return rank_by_value(base, ["nationality"], "dob", "age_rank")


def driver_season_summary(race_results: DataFrame,
                          seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    rows = race_results.where(F.col("race_year").isin(list(seasons)))
    agg = (rows.groupBy("race_year", "driver_name")
           .agg(F.sum("points").alias("total_points"),
                F.count_distinct("race_name").alias("number_of_races")))
    return rank_in_group(agg, ["race_year"], [F.col("total_points").desc()], "driver_rank")


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def _race_results(spark: SparkSession, folder: str) -> DataFrame:
    return pres.race_results_all(spark, folder)


def results_in_seasons_report(spark: SparkSession, folder: str,
                              seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    return results_in_seasons(_race_results(spark, folder), seasons)


def races_in_window_report(spark: SparkSession, folder: str) -> DataFrame:
    return races_in_window(undated_layer(spark, folder).races())


def races_at_circuit_report(spark: SparkSession, folder: str, season: int = 2020,
                            circuit_name: str | None = None) -> DataFrame:
    """Races of a season at a circuit; by default the circuit of the season's opening race."""
    layer = undated_layer(spark, folder)
    races, circuits = layer.races(), layer.circuits()
    if circuit_name is None:
        opening = (races.where(F.col("race_year") == season)
                   .join(circuits.select("circuit_id", F.col("name").alias("circuit_name")),
                         "circuit_id")
                   .orderBy("round", "race_id").select("circuit_name").limit(1).collect())
        circuit_name = opening[0][0] if opening else ""
    return races_at_circuit(spark, races, circuits, season, circuit_name)


def race_calendar_report(spark: SparkSession, folder: str) -> DataFrame:
    return race_calendar(undated_layer(spark, folder).races())


def driver_name_parts_report(spark: SparkSession, folder: str) -> DataFrame:
    return driver_name_parts(undated_layer(spark, folder).feeds.raw("drivers"))


def races_with_circuits_report(spark: SparkSession, folder: str, season: int = 2020,
                               how: str = "full") -> DataFrame:
    layer = undated_layer(spark, folder)
    return races_with_circuits(layer.races(), layer.circuits(), season, how)


def circuits_used_report(spark: SparkSession, folder: str, season: int = 2020) -> DataFrame:
    layer = undated_layer(spark, folder)
    return circuits_used(layer.races(), layer.circuits(), season)


def circuits_unused_report(spark: SparkSession, folder: str, season: int = 2020) -> DataFrame:
    layer = undated_layer(spark, folder)
    return circuits_unused(layer.races(), layer.circuits(), season)


def season_driver_team_pairs_report(spark: SparkSession, folder: str,
                                    season: int = 2020) -> DataFrame:
    return season_driver_team_pairs(_race_results(spark, folder), season)


def compare_seasons_report(spark: SparkSession, folder: str, a: int = 2019,
                           b: int = 2020) -> DataFrame:
    return compare_seasons(pres.driver_standings_by_team(_race_results(spark, folder)), a, b)


def distinct_seasons_report(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_seasons(_race_results(spark, folder))


def results_overview_report(spark: SparkSession, folder: str) -> DataFrame:
    layer = undated_layer(spark, folder)
    return results_overview(pres.race_results_from_layer(layer), layer.drivers())


def nationality_points_report(spark: SparkSession, folder: str,
                              min_drivers: int = 10) -> DataFrame:
    return nationality_points(_race_results(spark, folder), min_drivers)


def oldest_drivers_by_nationality_report(spark: SparkSession, folder: str) -> DataFrame:
    return oldest_drivers_by_nationality(undated_layer(spark, folder).drivers())


def driver_season_summary_report(spark: SparkSession, folder: str,
                                 seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    return driver_season_summary(_race_results(spark, folder), seasons)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feeds registered under their names)
# ---------------------------------------------------------------------------

# Race results of seasons 2019 and 2020.
RESULTS_IN_SEASONS_SQL = f"""
WITH rr AS ({pres.RACE_RESULTS_SQL})
SELECT race_id, race_year, driver_name, team, points, position FROM rr
WHERE race_year IN (2019, 2020)
"""

# Distinct seasons of race results.
DISTINCT_SEASONS_SQL = f"""
WITH rr AS ({pres.RACE_RESULTS_SQL}) SELECT DISTINCT race_year FROM rr
"""

# Circuits hosting a race of 2020.
CIRCUITS_USED_SQL = f"""
WITH ra AS ({RACES_STATE_SQL}), ci AS ({CIRCUITS_STATE_SQL})
SELECT circuit_id, name, location, country FROM ci
WHERE circuit_id IN (SELECT circuit_id FROM ra WHERE race_year = 2020)
"""

# Circuits hosting no race of 2020.
CIRCUITS_UNUSED_SQL = f"""
WITH ra AS ({RACES_STATE_SQL}), ci AS ({CIRCUITS_STATE_SQL})
SELECT circuit_id, name, location, country FROM ci
WHERE NOT EXISTS (SELECT 1 FROM ra WHERE ra.race_year = 2020 AND ra.circuit_id = ci.circuit_id)
"""

# Races of 2019-2021 up to round 5, or of 2026.
RACES_IN_WINDOW_SQL = f"""
WITH ra AS ({RACES_STATE_SQL})
SELECT race_id, race_year, round, circuit_id, name, race_timestamp FROM ra
WHERE (race_year BETWEEN 2019 AND 2021 AND round <= 5) OR race_year = 2026
"""

# Points, distinct race names and points rank per driver in 2019 and 2020.
DRIVER_SEASON_SUMMARY_SQL = f"""
WITH rr AS ({pres.RACE_RESULTS_SQL})
SELECT race_year, driver_name, sum(points)::DOUBLE AS total_points,
       count(DISTINCT race_name) AS number_of_races,
       (rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC))::INTEGER AS driver_rank
FROM rr WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
"""

# Drivers ranked by age within each nationality, oldest first, undated last.
OLDEST_DRIVERS_BY_NATIONALITY_SQL = f"""
WITH d AS ({DRIVERS_STATE_SQL})
SELECT driver_id, name, nationality, dob,
       (rank() OVER (PARTITION BY nationality ORDER BY dob ASC NULLS LAST))::INTEGER AS age_rank
FROM d
"""

# The 2020 races joined to all circuits, full outer join.
RACES_WITH_CIRCUITS_SQL = f"""
WITH ra AS ({RACES_STATE_SQL}), ci AS ({CIRCUITS_STATE_SQL})
SELECT coalesce(ci.circuit_id, r.circuit_id) AS circuit_id, ci.name AS circuit_name,
       ci.location, ci.country, r.race_id, r.name AS race_name, r.round
FROM (SELECT * FROM ra WHERE race_year = 2020) r FULL JOIN ci ON r.circuit_id = ci.circuit_id
"""

# Points, drivers and races per nationality with at least ten drivers.
NATIONALITY_POINTS_SQL = f"""
WITH rr AS ({pres.RACE_RESULTS_SQL})
SELECT driver_nationality, count(DISTINCT driver_name) AS drivers,
       sum(points)::DOUBLE AS total_points, count(DISTINCT race_id) AS races
FROM rr GROUP BY driver_nationality HAVING count(DISTINCT driver_name) >= 10
"""

# Whole-table measures of race results and the youngest driver's birth date.
RESULTS_OVERVIEW_SQL = f"""
WITH rr AS ({pres.RACE_RESULTS_SQL}), d AS ({DRIVERS_STATE_SQL})
SELECT count(*) AS result_rows, count(position) AS positions, count(DISTINCT race_name) AS races,
       sum(points)::DOUBLE AS total_points, avg(points) AS avg_points,
       (SELECT max(dob) FROM d) AS latest_dob
FROM rr
"""
