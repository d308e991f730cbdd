"""Scalar expressions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import scalars as S


def test_race_timestamp_only_reads_full_clock_times(spark):
    rows = [(dt.date(2020, 7, 5), "14:10:00"), (dt.date(2020, 7, 5), "14:10"),
            (dt.date(2020, 7, 5), "TBC"), (dt.date(2020, 7, 5), "\\N"),
            (dt.date(2020, 7, 5), "25:00:00"), (None, "14:10:00")]
    df = spark.createDataFrame(rows, "date date, time string")
    got = [r[0] for r in df.select(S.race_timestamp("date", "time")).collect()]
    assert got[0] == dt.datetime(2020, 7, 5, 14, 10)
    assert got[1:] == [None] * 5


def test_joined_name_and_tokens(spark):
    rows = [("Ana ", "Sol"), ("Bo", None), ("Cy", "de la Vega"), ("Di", "Lu")]
    df = spark.createDataFrame(rows, "forename string, surname string").withColumn(
        "name", S.joined_name("forename", "surname"))
    got = df.select("name", S.name_token("name", 0).alias("t1"),
                    S.name_token("name", 1).alias("t2")).collect()
    assert got[0] == ("Ana  Sol", "Ana", "")
    assert got[1] == (None, None, None)
    assert got[2] == ("Cy de la Vega", "Cy", "de")
    assert got[3] == ("Di Lu", "Di", "Lu")


def test_one_word_name_gives_null_second_token(spark):
    df = spark.createDataFrame([("Solo",)], "name string")
    assert df.select(S.name_token("name", 1)).first()[0] is None


def test_lap_time_text(spark):
    rows = [("1:23.456",), ("12:03.004",), ("1:02:03.004",), ("83.456",), ("",), (None,),
            ("1:2.345",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(S.lap_time_ms("t")).collect()]
    assert got == [83456, 723004, 3723004, None, None, None, None]


def test_minute_time_rejects_hour_form(spark):
    df = spark.createDataFrame([("1:02:03.004",), ("\\N",)], "t string")
    assert [r[0] for r in df.select(S.minute_time_ms("t")).collect()] == [None, None]


def test_position_points(spark):
    df = spark.createDataFrame([(1,), (10,), (None,)], "p int")
    assert [r[0] for r in df.select(S.position_points(F.col("p"))).collect()] == [10, 1, None]
