"""Sources and sinks: what is written reads back, and who sees which view."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paddock.session import work_dir
from paddock.sources import feeds, tables as T


@pytest.fixture()
def name():
    return f"t_{uuid.uuid4().hex[:8]}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_files_without_a_schema(spark):
    path = work_dir(spark, "texts")
    spark.createDataFrame([("id,born",), ("1,2020-01-02",), ("x,",)], "value string").coalesce(1).write.text(path)
    assert rows(feeds.read_untyped_csv(spark, path, header=True)) == [("1", "2020-01-02"), ("x", None)]
    assert feeds.read_untyped_csv(spark, path).columns == ["_c0", "_c1"]
    path = work_dir(spark, "lines")
    spark.createDataFrame([('{"id": 1, "x": 0.5, "day": "2020-01-02"}',)], "value string").write.text(path)
    assert dict(feeds.read_inferred_json(spark, path).dtypes) == {"id": "bigint", "x": "double", "day": "string"}


def test_external_files_outlive_their_table(spark, name):
    path = work_dir(spark, "external")
    T.external_table(spark, name, path, spark.range(3).toDF("id"))
    T.drop_table(spark, name)
    with pytest.raises(AnalysisException):
        spark.table(name)
    assert rows(T.external_table(spark, name, path)) == [(0,), (1,), (2,)]
    T.write_table(spark.range(1, 3).toDF("id"), path, "append")
    spark.catalog.refreshTable(name)
    assert rows(spark.table(name)) == [(0,), (1,), (1,), (2,), (2,)]
    T.drop_table(spark, name)


def test_views_are_seen_by_their_own_sessions(spark, name):
    path, other = work_dir(spark, "viewed"), spark.newSession()
    T.external_table(spark, f"{name}_base", path, spark.range(2).toDF("id"))
    T.temp_view(spark.table(f"{name}_base"), f"{name}_s")
    T.global_temp_view(spark.table(f"{name}_base"), f"{name}_g")
    T.permanent_view(spark, f"{name}_p", f"SELECT id + 1 AS id FROM {name}_base")
    assert rows(spark.table(f"{name}_s")) == [(0,), (1,)]
    with pytest.raises(AnalysisException):
        other.table(f"{name}_s")
    assert rows(other.table(f"global_temp.{name}_g")) == [(0,), (1,)]
    assert rows(other.table(f"{name}_p")) == [(1,), (2,)]
    spark.sql(f"DROP VIEW {name}_p")
    T.drop_table(spark, f"{name}_base")


def test_partitions_have_few_files_however_many_tasks_write(spark):
    path = work_dir(spark, "laid-out")
    numbers = spark.range(0, 4000, 1, 8).withColumn("part", F.col("id") % 5)
    T.write_table(numbers, path, partition_by="part")
    assert len(spark.read.parquet(path).inputFiles()) == 5
    assert rows(spark.read.parquet(path)) == rows(numbers)


@pytest.mark.parametrize("feed", ["qualifying", "lap_times"])
def test_deliveries_have_few_files_however_many_tasks_write(spark, feed):
    spec = feeds.FEEDS[feed]
    names = spec.schema.fieldNames()
    delivered = spark.range(0, 4000, 1, 8).select(
        *[F.when(F.lit(c in ("raceId", "driverId", spec.first_column)), F.col("id")).cast(spec.schema[c].dataType).alias(c)
          for c in names], F.concat(F.lit("2021-03-2"), F.col("id") % 4).alias("file_date"))
    path = work_dir(spark, feed)
    feeds.write_delivered(delivered, path, spec, **({"races_per_document": 500} if feed == "qualifying" else {}))
    read = feeds.read_delivered(spark, path, spec).withColumn("file_date", F.col("file_date").cast("string"))
    assert len(read.inputFiles()) <= 12
    assert rows(read) == rows(delivered)


def test_partitions_hold_thousands_of_races(spark):
    assert spark.range(4000).select(T.race_range("id")).distinct().count() == 1
