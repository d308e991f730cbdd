"""Cross-era dominance: drivers and teams ranked on era-neutral scores.

One function, :func:`dominance`, serves drivers and teams, all time or
within spans of seasons.  The grouped rows are few (one per name), but the
global rank still avoids a single-partition window: see
:func:`paddock.operators.ranking.global_rank`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import global_rank, top_k_with_ties
from paddock.plans import refresh
from paddock.sources.tables import stage

# Span presets of the era reports.  The earlier team span ends in 2011,
# overlapping the later one; the driver spans do not overlap.
DRIVER_ERAS = ((2011, 2020), (2001, 2010))
TEAM_ERAS = ((2011, 2020), (2001, 2011))
DRIVER_MIN_RACES = 50
TEAM_MIN_RACES = 100


def dominance(scores: DataFrame, by: str, min_races: int, span: Sequence[str] = ()) -> DataFrame:
    """Count, sum and mean of era-neutral scores per name, for names with enough
    top-ten finishes; ``span`` names columns that split the races further."""
    return (scores.groupBy(*span, by)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points"))
            .where(F.col("total_races") >= min_races))


def dominance_by_era(scores: DataFrame, by: str, min_races: int,
                     eras: Sequence[tuple[int, int]]) -> DataFrame:
    """Dominance within spans of seasons, which may overlap; one pass serves them all."""
    spans = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in eras])
    within = F.filter(spans, lambda era: F.col("race_year").between(era["first"], era["last"]))
    return dominance(scores.select("*", F.inline(within)), by, min_races, ("first", "last"))


def ranked(scores: DataFrame, by: str, min_races: int, rank_name: str) -> DataFrame:
    """Dominance rows plus a rank on the unrounded mean; ties share a rank."""
    return global_rank(dominance(scores, by, min_races), "avg_points", rank_name)


def trend(scores: DataFrame, by: str, chosen: DataFrame) -> DataFrame:
    """Season-by-season count, sum and mean for the chosen names.

    The chosen names are few; the semi join compares NULL-safely so that a
    NULL name, which forms its own group, can be chosen too.
    """
    names = chosen.select(F.col(by).alias("_chosen"))
    rows = scores.join(names, scores[by].eqNullSafe(names["_chosen"]), "left_semi")
    return (rows.groupBy("race_year", by)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points"))
            .orderBy(F.col("race_year").asc(), F.col("avg_points").desc()))


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_calculated_race_results(spark, folder)


def dominant_drivers(spark: SparkSession, folder: str,
                     min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    return dominance(_scores(spark, folder), "driver_name", min_races).orderBy(
        F.col("avg_points").desc())


def dominant_drivers_by_era(spark: SparkSession, folder: str,
                            min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    return dominance_by_era(_scores(spark, folder), "driver_name", min_races, DRIVER_ERAS)


def dominant_teams(spark: SparkSession, folder: str, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    return dominance(_scores(spark, folder), "team_name", min_races).orderBy(
        F.col("avg_points").desc())


def dominant_teams_by_era(spark: SparkSession, folder: str,
                          min_races: int = TEAM_MIN_RACES) -> DataFrame:
    return dominance_by_era(_scores(spark, folder), "team_name", min_races, TEAM_ERAS)


def ranked_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return ranked(_scores(spark, folder), "driver_name", DRIVER_MIN_RACES, "driver_rank")


def ranked_teams(spark: SparkSession, folder: str) -> DataFrame:
    return ranked(_scores(spark, folder), "team_name", TEAM_MIN_RACES, "team_rank")


def top_driver_trend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    # Staged, since the ranking and the trend both read them.
    scores = stage(_scores(spark, folder), spark, None, "scores")
    chosen = top_k_with_ties(ranked(scores, "driver_name", DRIVER_MIN_RACES, "driver_rank"),
                             "driver_rank", k)
    return trend(scores, "driver_name", chosen)


def top_team_trend(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    scores = stage(_scores(spark, folder), spark, None, "scores")
    chosen = top_k_with_ties(ranked(scores, "team_name", TEAM_MIN_RACES, "team_rank"),
                             "team_rank", k)
    return trend(scores, "team_name", chosen)
