"""Property: the computed processed state equals applying deliveries one by one."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.plans.processed import fact_state, load_time_value
from paddock.sources.feeds import FEEDS

SPEC = FEEDS["lap_times"]
DATES = ["2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11"]

row = st.tuples(
    st.sampled_from(DATES),                      # delivery
    st.one_of(st.none(), st.integers(1, 2)),     # raceId (NULL keys are set aside)
    st.integers(1, 2),                           # driverId
    st.integers(1, 3),                           # lap
    st.integers(1, 3),                           # position
    st.sampled_from(["1:30.000", "1:31.000"]),   # time
)


def replay(rows):
    """Apply deliveries in date order: set aside NULL keys, count exact repeats
    once, reject a delivery whose key holds differing rows, then upsert."""
    table = {}
    for d in DATES:
        batch = {r for r in rows if r[0] == d and r[1] is not None}
        keys = {}
        for r in batch:
            keys.setdefault((r[1], r[2], r[3]), set()).add(r)
        if any(len(v) > 1 for v in keys.values()):
            continue
        for k, v in keys.items():
            table[k] = next(iter(v))
    return sorted((r[1], r[2], r[3], r[4], r[5], r[0]) for r in table.values())


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=25))
def test_state_equals_sequential_upserts(spark, rows):
    df = spark.createDataFrame(
        [(rc, dr, lap, pos, t, 60000, d) for d, rc, dr, lap, pos, t in rows],
        SPEC.with_file_date())
    got = fact_state(df, SPEC, None, load_time_value(dt.datetime(2021, 5, 1), None))
    got_rows = sorted((r["race_id"], r["driver_id"], r["lap"], r["position"], r["time"],
                       r["file_date"]) for r in got.collect())
    assert got_rows == replay(rows)
