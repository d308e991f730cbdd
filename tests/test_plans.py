"""Plan checks: filters reach the scan, no Python evaluation, no pair explosions."""

from __future__ import annotations

from paddock.plans import presentation as P
from paddock.plans import refresh as R
from paddock.plans.processed import processed_layer


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_filter_is_pushed_to_the_scan(spark, small_dir):
    layer = processed_layer(spark, small_dir, as_of="2024-01-07")
    plan = _plan(P.race_results_from_layer(layer))
    assert "LessThanOrEqual(file_date,2024-01-07)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_refresh_plans_join_on_keys(spark, small_dir):
    for df in (R.race_results_refresh(spark, small_dir),
               R.refresh_calculated_race_results(spark, small_dir)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
