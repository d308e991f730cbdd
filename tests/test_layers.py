"""Whole-layer jobs against tables computed from the raw feeds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from paddock.session import work_dir
from paddock.sources import tables
from paddock.sources.feeds import FEEDS
from paddock.sources.tables import create_database, delete_from_table, drop_database
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def same(a, b):
    a, b = a.drop("ingestion_date", "created_date"), b.drop("ingestion_date", "created_date").select(
        *[c for c in a.columns if c not in ("ingestion_date", "created_date")])
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_databases_of_this_library_are_dropped(spark):
    spark.sql(f"CREATE DATABASE not_ours LOCATION '{work_dir(spark, 'not-ours')}'")
    with pytest.raises(ValueError):
        drop_database(spark, "not_ours")
    drop_database(spark, "absent")


def test_emptied_partitions_are_dropped_and_others_keep_their_files(spark):
    location = work_dir(spark, "deletes")
    create_database(spark, "deletes", location)
    rows = [(1, 5, 0), (2, None, 0), (3, 20, 1), (4, 30, 1), (5, 11, 2), (6, 3, 2)]
    spark.createDataFrame(rows, "id int, position int, part int").write.partitionBy("part").saveAsTable("deletes.t")
    files = lambda: {f for part in os.listdir(folder) if part.startswith("part=")
                     for f in (f"{part}/{name}" for name in os.listdir(f"{folder}/{part}")) if f.endswith(".parquet")}
    folder = location.removeprefix("file:") + "/t"
    before = files()
    delete_from_table(spark, "deletes.t", F.col("position") > 10, "part")
    assert sorted(r["id"] for r in spark.table("deletes.t").collect()) == [1, 2, 6]
    assert {f for f in before if f.startswith("part=0")} <= files() and not os.path.exists(f"{folder}/part=1")
    drop_database(spark, "deletes")
