"""Incremental presentation tables, delivery by delivery.

The presentation tables are refreshed once per delivery: race results are
upserted from the delivery's own results, standings are recomputed for the
seasons a delivery touched, and era-neutral scores are merged column-wise.
The outcome of that sequence is computed here in one plan: every table that
changes per delivery is represented by row versions over the delivery
calendar (see :mod:`paddock.operators.versions`), "as of delivery d" becomes
an interval test, and the stored result is, per key, the row of the last
delivery that wrote it.  The work grows with the rows and the number of
deliveries that touched them, never with rows times deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import position_points
from paddock.operators.changes import same_key
from paddock.operators.versions import overlap, valid_at
from paddock.plans.presentation import RACE_RESULTS_COLUMNS
from paddock.plans.processed import ProcessedLayer, processed_layer

PRESENTATION_FEEDS = ("results", "races", "circuits", "drivers", "constructors")
SCORE_FEEDS = ("results", "races", "drivers", "constructors")


def _dim_at(dim: DataFrame, key: str, cols: list, left: DataFrame, run: Column,
            prefix: str) -> DataFrame:
    """Join the dimension version valid at ``run`` (inner: unknown ids drop out)."""
    d = dim.select(F.col(key).alias(f"{prefix}_key"), *cols,
                   F.col("valid_from").alias(f"{prefix}_from"),
                   F.col("valid_to").alias(f"{prefix}_to"))
    cond = (left[key] == d[f"{prefix}_key"]) & valid_at(run, f"{prefix}_from", f"{prefix}_to")
    return left.join(d, cond).drop(f"{prefix}_key", f"{prefix}_from", f"{prefix}_to")


# ---------------------------------------------------------------------------
# Race results
# ---------------------------------------------------------------------------

def race_results_writes(layer: ProcessedLayer) -> DataFrame:
    """The rows each delivery upserts into presentation race results.

    A delivery's results (as validated on load) are joined to the dimensions
    as they stood at that delivery.  Rows with a NULL driver name, and every
    row of a race and name pair that occurs twice in the delivery
    (namesakes in one race), are set aside.  Adds ``run``.
    """
    calendar = layer.calendar(PRESENTATION_FEEDS)
    res = layer.versions("results", calendar).select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
        F.col("valid_from").alias("run"))
    run = F.col("run")
    rows = _dim_at(layer.versions("races", calendar), "race_id",
                   ["race_year", F.col("name").alias("race_name"),
                    F.col("race_timestamp").alias("race_date"), F.col("circuit_id")],
                   res, run, "ra")
    rows = _dim_at(layer.versions("circuits", calendar), "circuit_id",
                   [F.col("location").alias("circuit_location")], rows, run, "ci")
    rows = _dim_at(layer.versions("drivers", calendar), "driver_id",
                   [F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                    F.col("nationality").alias("driver_nationality")], rows, run, "dr")
    rows = _dim_at(layer.versions("constructors", calendar), "constructor_id",
                   [F.col("name").alias("team")], rows, run, "co")
    rows = rows.where(F.col("driver_name").isNotNull())
    pair = Window.partitionBy("run", "race_id", "driver_name")
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(pair)).where(F.col("_n") == 1).drop("_n")
    created = layer.load_time_column()
    return rows.select(*[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
                       created.alias("created_date"), "run")


def refreshed_race_results(writes: DataFrame) -> DataFrame:
    """Per (race, driver name), the row of the latest delivery that wrote it."""
    w = Window.partitionBy("race_id", "driver_name")
    return (writes.withColumn("_last", F.max("run").over(w))
            .where(F.col("run") == F.col("_last")).drop("_last"))


def written_versions(writes: DataFrame, key: list[str]) -> DataFrame:
    """Versions of an upserted table: a written row is valid until its key is written again."""
    w = Window.partitionBy(*key).orderBy("run")
    return (writes.withColumn("valid_to", F.lead("run").over(w))
            .withColumnRenamed("run", "valid_from"))


# ---------------------------------------------------------------------------
# Standings recomputed for touched seasons
# ---------------------------------------------------------------------------

def _in_touched_seasons(vers: DataFrame, touched: DataFrame) -> DataFrame:
    """Each version once for every delivery ``t`` that touched its season; NULL is a season too."""
    seasons = F.broadcast(touched.withColumnRenamed("race_year", "_season"))
    return vers.join(seasons, F.col("race_year").eqNullSafe(F.col("_season"))).drop("_season")


def refreshed_standings(writes: DataFrame, group: list[str], key: list[str],
                        quarantine: bool, touching: DataFrame | None = None) -> DataFrame:
    """Stored standings after every delivery's recomputation of its touched seasons.

    For each delivery t and season y it touched, the season is recomputed
    from the race-results versions valid at t; a computed row replaces the
    stored row with the same key.  With ``quarantine`` computed rows sharing
    a key (namesakes of different nationality) are set aside.  Per key the
    stored row is the one of the last recomputation that produced it.
    ``touching`` limits the recomputations to the deliveries of those writes
    (a backlog), while the season rows still come from every write.
    """
    touched = (writes if touching is None else touching).select(
        "race_year", F.col("run").alias("t")).distinct()
    vers = written_versions(writes, ["race_id", "driver_name"])
    # One row per touched (season, delivery): bounded by the calendar, so broadcast.
    state = _in_touched_seasons(vers, touched).where(valid_at(F.col("t")))
    agg = (state.groupBy("t", "race_year", *group)
           .agg(F.sum("points").alias("total_points"),
                F.count(F.when(F.col("position") == 1, True)).alias("wins")))
    season = Window.partitionBy("t", "race_year").orderBy(F.col("total_points").desc(),
                                                          F.col("wins").desc())
    ranked = agg.withColumn("rank", F.rank().over(season))
    if quarantine:
        dup = Window.partitionBy("t", "race_year", *key)
        ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(dup)).where(
            F.col("_n") == 1).drop("_n")
    last = Window.partitionBy("race_year", *key)
    return (ranked.withColumn("_last", F.max("t").over(last))
            .where(F.col("t") == F.col("_last"))
            .select("race_year", *group, "total_points", "wins", "rank"))


def standings_collisions(writes: DataFrame, touching: DataFrame | None = None) -> DataFrame:
    """Namesake collisions set aside by the driver standings refresh, per delivery.

    ``touching`` limits the deliveries as in :func:`refreshed_standings`.  Only names that a
    season holds under several nationalities can collide, so only their rows are followed.
    """
    touched = (writes if touching is None else touching).select("race_year", F.col("run").alias("t")).distinct()
    shared = (writes.groupBy("race_year", "driver_name")
              .agg(F.min("driver_nationality").alias("_least"), F.max("driver_nationality").alias("_most"),
                   F.count_if(F.col("driver_nationality").isNull()).alias("_unknown"))
              .where((F.col("_least") != F.col("_most")) | (F.col("_least").isNotNull() & (F.col("_unknown") > 0))))
    vers = written_versions(writes, ["race_id", "driver_name"]).alias("t").join(
        shared.alias("s"), same_key(("race_year", "driver_name"), True), "left_semi")
    state = _in_touched_seasons(vers, touched).where(valid_at(F.col("t")))
    groups = state.select("t", "race_year", "driver_name", "driver_nationality").distinct()
    return (groups.groupBy("t", "race_year", "driver_name")
            .agg(F.count(F.lit(1)).alias("nationalities"))
            .where(F.col("nationalities") > 1))


# ---------------------------------------------------------------------------
# Era-neutral scores merged per delivery
# ---------------------------------------------------------------------------

def score_segments(layer: ProcessedLayer) -> tuple[DataFrame, DataFrame]:
    """Runs in which each top-ten result row produces a score, with its values.

    Results versions are intersected with the race, driver and team versions
    they join to; each intersection is a run interval with constant values.
    Returns (segments, calendar).
    """
    calendar = layer.calendar(SCORE_FEEDS)
    # One row per delivery: counting it is a small job.
    runs = calendar.count()
    res = (layer.versions("results", calendar)
           .where(F.col("position") <= 10)
           .select("result_id", "race_id", "driver_id", "constructor_id", "position", "points",
                   F.col("valid_from").alias("s_from"), F.col("valid_to").alias("s_to")))

    def intersect(left: DataFrame, dim: DataFrame, key: str, cols: list) -> DataFrame:
        d = dim.select(F.col(key).alias("_k"), *cols, F.col("valid_from").alias("_f"),
                       F.col("valid_to").alias("_t"))
        joined = left.join(d, left[key] == d["_k"])
        cond, start, end = overlap(F.col("s_from"), F.col("s_to"), F.col("_f"), F.col("_t"))
        return (joined.where(cond).withColumn("s_from", start).withColumn("s_to", end)
                .drop("_k", "_f", "_t"))

    seg = intersect(res, layer.versions("races", calendar), "race_id", ["race_year"])
    seg = intersect(seg, layer.versions("drivers", calendar), "driver_id",
                    [F.col("name").alias("driver_name")])
    seg = intersect(seg, layer.versions("constructors", calendar), "constructor_id",
                    [F.col("name").alias("team_name")])
    # Open intervals end after the last run.
    seg = seg.withColumn("s_to", F.coalesce(F.col("s_to"), F.lit(runs)))
    return seg, calendar


def score_spans(segments: DataFrame) -> DataFrame:
    """The merged score table after every run, with the first and last run that produced each row.

    A key (driver, race) is inserted by the first run producing it, which
    fixes its season, team and driver names; each later run producing it
    overwrites position, points and score.  Rows
    no run produces again keep their last values.  When several result rows
    produce one key in the same run, the lowest result id is taken.
    """
    first = F.min(F.struct("s_from", "result_id", "race_year", "team_name", "driver_name"))
    last = F.max(F.struct("s_to", (-F.col("result_id")).alias("neg_id"), "position", "points"))
    per_key = (segments.groupBy("driver_id", "race_id")
               .agg(first.alias("_f"), last.alias("_l")))
    return per_key.select(
        F.col("_f.race_year").alias("race_year"), F.col("_f.team_name").alias("team_name"),
        "driver_id", F.col("_f.driver_name").alias("driver_name"), "race_id",
        F.col("_l.position").alias("position"),
        F.col("_l.points").cast("int").alias("points"),
        position_points(F.col("_l.position")).cast("int").alias("calculated_points"),
        F.col("_f.s_from").alias("first_run"), (F.col("_l.s_to") - 1).alias("last_run"))


def merged_scores(segments: DataFrame, created: Column) -> DataFrame:
    """The merged score table; rows that more than one run produced have an update time."""
    return score_spans(segments).withColumns({
        "created_date": created, "updated_date": F.when(F.col("last_run") > F.col("first_run"), created)}).drop(
        "first_run", "last_run")


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def race_results_refresh(spark: SparkSession, folder: str, as_of: str | None = None,
                         load_time=None) -> DataFrame:
    layer = processed_layer(spark, folder, as_of=as_of, load_time=load_time)
    return refreshed_race_results(race_results_writes(layer)).drop("run")


def refresh_driver_standings(spark: SparkSession, folder: str,
                             as_of: str | None = None) -> DataFrame:
    writes = race_results_writes(processed_layer(spark, folder, as_of=as_of))
    return refreshed_standings(writes, ["driver_name", "driver_nationality"],
                               ["driver_name"], quarantine=True)


def refresh_constructor_standings(spark: SparkSession, folder: str,
                                  as_of: str | None = None) -> DataFrame:
    writes = race_results_writes(processed_layer(spark, folder, as_of=as_of))
    return refreshed_standings(writes, ["team"], ["team"], quarantine=False)


def refresh_calculated_race_results(spark: SparkSession, folder: str,
                                    as_of: str | None = None, load_time=None) -> DataFrame:
    layer = processed_layer(spark, folder, as_of=as_of, load_time=load_time)
    segments, _ = score_segments(layer)
    return merged_scores(segments, layer.load_time_column())
