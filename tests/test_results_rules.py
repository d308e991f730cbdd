"""Rules of the processed results and of global ranks, on small rows with written-out results."""

from __future__ import annotations

import pytest

from paddock.operators.ranking import global_rank
from paddock.plans.processed import validated_fact_rows
from paddock.sources.feeds import FEEDS

RESULTS = FEEDS["results"]


def results(spark, rows):
    """Result rows made up for the test: (file_date, resultId, raceId, driverId, grid)."""
    names = RESULTS.with_file_date()
    filled = [tuple(dict(zip(("file_date", "resultId", "raceId", "driverId", "grid"), row)).get(f)
                    for f in names.fieldNames()) for row in rows]
    return spark.createDataFrame(filled, names)


def test_a_clash_costs_only_the_rows_that_clash(spark):
    raw = results(spark, [
        ("2021-03-21", 1, 10, 100, 1),
        ("2021-03-21", 2, 10, 101, 2),
        ("2021-03-21", 2, 10, 101, 2),      # exact repeat
        ("2021-03-21", 9, 10, 101, 5),      # the same driver under a higher id
        ("2021-03-21", 3, 10, 102, 4),      # one id with two grids: the lower row stays
        ("2021-03-21", 3, 10, 102, 3),
        ("2021-03-21", 4, 10, 104, 6),      # one id for two drivers: the lower driver stays
        ("2021-03-21", 4, 10, 103, 7),
        ("2021-03-21", None, 10, 105, 8),   # no id
        ("2021-03-28", 1, 10, 100, 9),
    ])
    accepted, rejected = validated_fact_rows(raw, RESULTS)
    found = sorted((r.file_date, r.resultId, r.driverId, r.grid) for r in accepted.collect())
    assert found == [("2021-03-21", 1, 100, 1), ("2021-03-21", 2, 101, 2), ("2021-03-21", 3, 102, 3),
                     ("2021-03-21", 4, 103, 7), ("2021-03-28", 1, 100, 9)]
    assert rejected.count() == 0


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_global_rank_of_many_rows_with_ties(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        frame = spark.range(50_000).selectExpr("id", "cast(id * 7919 % 20011 as double) as score")
        rows = global_rank(frame, "score").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    scores = sorted((r.score for r in rows), reverse=True)
    first = {}
    for place, score in enumerate(scores, 1):
        first.setdefault(score, place)
    assert len(rows) == 50_000
    assert all(r["rank"] == first[r.score] for r in rows)
