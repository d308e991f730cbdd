"""Models: the ranking gradient against a brute-force one, strengths on a clear
ordering, and held-out accuracy of the top-ten model."""

from __future__ import annotations

import math
import os

from paddock.plans import models as M
from paddock.plans.processed import processed_layer
from tests.conftest import data_root


def _brute_gradient(order_strengths):
    """d log-likelihood / d s_i for one race, by the Plackett-Luce formula."""
    n = len(order_strengths)
    w = [math.exp(s) for s in order_strengths]
    grads = []
    for i in range(n):
        g = 1.0
        for l in range(i + 1):
            g -= w[i] / sum(w[l:])
        grads.append(g)
    return grads


def test_gradient_matches_brute_force(spark):
    # Made-up strengths for three cars finishing in order 1, 2, 3.
    entries = spark.createDataFrame([(1, 10, 100, 1), (1, 11, 101, 2), (1, 12, 102, 3)],
                                    "race_id long, driver_id long, constructor_id long, "
                                    "position_order int")
    drivers = spark.createDataFrame([(10, 0.3), (11, -0.2), (12, 0.1)], "driver_id long, d double")
    teams = spark.createDataFrame([(100, 0.0), (101, 0.2), (102, -0.1)],
                                  "constructor_id long, t double")
    got = {r["driver_id"]: r["g"] for r in M._gradients(entries, drivers, teams).collect()}
    want = _brute_gradient([0.3 + 0.0, -0.2 + 0.2, 0.1 - 0.1])
    for i, d in enumerate((10, 11, 12)):
        assert abs(got[d] - want[i]) < 1e-9


def test_strengths_follow_a_clear_order(spark):
    # Made-up season: driver 1 always beats 2, who always beats 3; one team each.
    rows = []
    for race in range(1, 31):
        for pos, drv in enumerate((1, 2, 3), start=1):
            rows.append((race, drv, 100 + drv, pos))
    results = spark.createDataFrame(rows, "race_id long, driver_id long, constructor_id long, "
                                          "position_order int")
    drivers, teams = M.fit_strengths(spark, results)
    d = {r["driver_id"]: r["d"] + 0.0 for r in drivers.collect()}
    t = {r["constructor_id"]: r["t"] for r in teams.collect()}
    total = {k: d[k] + t[100 + k] for k in d}
    assert total[1] > total[2] > total[3]


def test_top_ten_model_beats_chance_on_held_out_seasons(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    folder = os.path.join(data_root(), "sf0.1")
    layer = processed_layer(spark, folder)
    feats = M.finish_features(layer.results(), layer.qualifying(), layer.races())
    _, predicted = M.top_ten_model(feats)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(predicted)
    assert predicted.count() > 0
    # Beats chance on seasons it never saw (measured 0.585 at sf0.1).
    assert auc > 0.55
