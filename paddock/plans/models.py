"""Models over race results: driver and team strengths, and top-ten finish odds.

Strengths are fitted with a Plackett-Luce ranking model: the finishing order
of a race is read as repeated choices of the next finisher among those still
running, each car with weight exp(driver strength + team strength).  Its
slope and curvature need, per race, only running sums of weights along the
finishing order, which are windows within a race; no pairs of cars are formed.
Each step joins the entries with the current strengths, aggregates slope and
curvature per driver and per team, and stores the new strengths, so the plan of
every step starts from stored data.

The top-ten model is a logistic regression (Spark MLlib) on features known
before the race: grid slot, qualifying gap to the fastest car, and the
driver's and team's points over the previous races of the calendar.  Form is
computed by sending each result to the next few races of the calendar, so
no window runs over all of one driver's rows.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import minute_time_ms
from paddock.operators.ranking import global_rank
from paddock.plans.processed import undated_layer
from paddock.sources.tables import stage

# The fit has settled when no strength moves by more than this in a step.
STRENGTH_TOLERANCE = 0.005
STRENGTH_STEP = 0.5
STRENGTH_PENALTY = 0.01
MOST_STEPS = 500
FORM_RACES = 5
TRAIN_LAST_SEASON = 2018


# ---------------------------------------------------------------------------
# Strengths
# ---------------------------------------------------------------------------

def race_entries(results: DataFrame) -> DataFrame:
    """One entry per race and driver with its finishing order."""
    return (results.where(F.col("position_order").isNotNull())
            .groupBy("race_id", "driver_id")
            .agg(F.min(F.struct("position_order", "constructor_id")).alias("_e"))
            .select("race_id", "driver_id", F.col("_e.constructor_id").alias("constructor_id"),
                    F.col("_e.position_order").alias("position_order"))
            .where(F.col("constructor_id").isNotNull()))


def _gradients(entries: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    scored = (entries.join(drivers, "driver_id", "left").join(teams, "constructor_id", "left")
              .withColumn("w", F.exp(F.coalesce("d", F.lit(0.0)) + F.coalesce("t", F.lit(0.0)))))
    order = Window.partitionBy("race_id").orderBy("position_order")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_rest = scored.withColumn("_s", F.sum("w").over(rest))
    return (with_rest.withColumn("_inv", F.sum(F.lit(1.0) / F.col("_s")).over(upto))
            .withColumn("_inv2", F.sum(F.lit(1.0) / F.col("_s") ** 2).over(upto))
            .withColumns({"g": F.lit(1.0) - F.col("w") * F.col("_inv"),
                          "h": F.col("w") * F.col("_inv") - F.col("w") ** 2 * F.col("_inv2")}))


def _stepped(grads: DataFrame, strengths: DataFrame, key: str, value: str, n: str, step: float,
             penalty: float) -> DataFrame:
    """Strengths after one step along their slope over their curvature, with the size of the move."""
    sums = grads.groupBy(key).agg(F.sum("g").alias("_g"), F.sum("h").alias("_h"))
    pull = F.lit(penalty) * F.col(n)
    move = F.lit(step) * (F.coalesce("_g", F.lit(0.0)) - pull * F.col(value)) / (F.coalesce("_h", F.lit(0.0)) + pull)
    return (strengths.join(sums, key, "left").withColumn("move", move)
            .select(key, n, (F.col(value) + F.col("move")).alias(value), "move"))


def fit_strengths(spark: SparkSession, results: DataFrame, tolerance: float = STRENGTH_TOLERANCE,
                  step: float = STRENGTH_STEP, penalty: float = STRENGTH_PENALTY) -> tuple[DataFrame, DataFrame]:
    """Fit (driver strengths, team strengths) to the Plackett-Luce likelihood with a
    small ridge penalty, until no strength moves by more than ``tolerance``.

    Raises an error if they don't settle.  The penalty centres both sets.
    """
    entries = stage(race_entries(results), spark, None, "strength-entries")
    drivers = stage(entries.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n_d"))
                    .withColumn("d", F.lit(0.0)), spark, None, "strength-drivers")
    teams = stage(entries.groupBy("constructor_id").agg(F.count(F.lit(1)).alias("n_t"))
                  .withColumn("t", F.lit(0.0)), spark, None, "strength-teams")
    for _ in range(MOST_STEPS):
        grads = stage(_gradients(entries, drivers.select("driver_id", "d"), teams.select("constructor_id", "t"))
                      .select("driver_id", "constructor_id", "g", "h"), spark, None, "strength-slopes")
        drivers = stage(_stepped(grads, drivers, "driver_id", "d", "n_d", step, penalty), spark, None, "strength-drivers")
        teams = stage(_stepped(grads, teams, "constructor_id", "t", "n_t", step, penalty), spark, None, "strength-teams")
        moved = drivers.select("move").union(teams.select("move")).agg(F.max(F.abs("move"))).first()[0]
        if moved is None or moved <= tolerance:
            return drivers.drop("move"), teams.drop("move")
    raise RuntimeError(f"strengths still move by {moved:.3g} after {MOST_STEPS} steps")


def strengths_table(drivers: DataFrame, teams: DataFrame) -> DataFrame:
    d = drivers.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"),
                       F.col("d").alias("strength"), F.col("n_d").alias("races"))
    t = teams.select(F.lit("team").alias("kind"), F.col("constructor_id").alias("id"),
                     F.col("t").alias("strength"), F.col("n_t").alias("races"))
    return d.unionByName(t)


# ---------------------------------------------------------------------------
# Top-ten finish model
# ---------------------------------------------------------------------------

def race_sequence(races: DataFrame) -> DataFrame:
    """Calendar order of races: (race_id, race_year, seq) with seq 1, 2, ..."""
    keyed = (races.groupBy("race_id").agg(F.min("race_year").alias("race_year"),
                                           F.min("round").alias("round"))
             .withColumn("_k", F.struct("race_year", "round", "race_id")))
    return global_rank(keyed, "_k", "seq", descending=False).select("race_id", "race_year",
                                                                      "seq")


def recent_points(per_race: DataFrame, who: str, races: int = FORM_RACES) -> DataFrame:
    """Points of ``who`` over the ``races`` calendar races before each race."""
    ahead = F.explode(F.sequence(F.col("seq") + 1, F.col("seq") + races))
    return (per_race.select(who, ahead.alias("seq"), "points")
            .groupBy(who, "seq").agg(F.sum("points").alias(f"{who}_form")))


def finish_features(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    seq = race_sequence(races)
    entries = (results.where(F.col("position_order").isNotNull())
               .select("race_id", "driver_id", "constructor_id", "grid", "position", "points")
               .join(seq, "race_id"))
    best_q = (qualifying.select("race_id", "driver_id",
                                F.least(minute_time_ms("q1"), minute_time_ms("q2"),
                                        minute_time_ms("q3")).alias("q_ms"))
              .groupBy("race_id", "driver_id").agg(F.min("q_ms").alias("q_ms")))
    pole = best_q.groupBy("race_id").agg(F.min("q_ms").alias("pole_ms"))
    driver_pts = entries.groupBy("driver_id", "seq").agg(F.sum("points").alias("points"))
    team_pts = entries.groupBy("constructor_id", "seq").agg(F.sum("points").alias("points"))
    feats = (entries.join(best_q, ["race_id", "driver_id"], "left").join(pole, "race_id", "left")
             .join(recent_points(driver_pts, "driver_id"), ["driver_id", "seq"], "left")
             .join(recent_points(team_pts, "constructor_id"), ["constructor_id", "seq"], "left"))
    grid = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(30))
    gap = F.coalesce(F.col("q_ms") / F.col("pole_ms") - 1.0, F.lit(0.1))
    return feats.select(
        "race_id", "driver_id", "race_year",
        grid.cast("double").alias("grid_slot"), gap.alias("qualifying_gap"),
        F.coalesce("driver_id_form", F.lit(0.0)).cast("double").alias("driver_form"),
        F.coalesce("constructor_id_form", F.lit(0.0)).cast("double").alias("team_form"),
        F.coalesce(F.col("position") <= 10, F.lit(False)).cast("double").alias("label"))


def top_ten_model(features: DataFrame, train_last_season: int = TRAIN_LAST_SEASON):
    """Fit on seasons up to ``train_last_season``; predict the later ones."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cols = ["grid_slot", "qualifying_gap", "driver_form", "team_form"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)])
    train = features.where(F.col("race_year") <= train_last_season)
    test = features.where(F.col("race_year") > train_last_season)
    model = pipeline.fit(train)
    return model, model.transform(test)


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def era_adjusted_strength(spark: SparkSession, folder: str,
                          tolerance: float = STRENGTH_TOLERANCE) -> DataFrame:
    """Driver and team strengths on one scale across all seasons."""
    drivers, teams = fit_strengths(spark, undated_layer(spark, folder).results(), tolerance)
    return strengths_table(drivers, teams)


def top_ten_finish_model(spark: SparkSession, folder: str,
                         train_last_season: int = TRAIN_LAST_SEASON) -> DataFrame:
    """Predicted top-ten probability for every car of the held-out seasons."""
    layer = undated_layer(spark, folder)
    feats = stage(finish_features(layer.results(), layer.qualifying(), layer.races()),
                  spark, None, "finish-features")
    _, predicted = top_ten_model(feats, train_last_season)
    return predicted.select("race_id", "driver_id", "race_year", "label",
                            vector_to_array("probability")[1].alias("probability"))
