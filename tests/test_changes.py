"""Row-change operators: upsert, insert-only, update, delete and column-wise merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.operators import changes as C

SCHEMA = "k long, part long, v string, position int"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_replaces_matches_and_lets_null_overwrite(spark):
    target = _df(spark, [(1, 0, "a", 1), (2, 0, "b", 2)])
    source = _df(spark, [(2, 0, None, 5), (3, 0, "c", 3)])
    got = sorted(tuple(r) for r in C.upsert(target, source, ["k"]).collect())
    assert got == [(1, 0, "a", 1), (2, 0, None, 5), (3, 0, "c", 3)]


def test_insert_missing_ignores_corrections(spark):
    target = _df(spark, [(1, 0, "a", 1)])
    source = _df(spark, [(1, 0, "changed", 9), (2, 0, "b", 2)])
    once = C.insert_missing(target, source, ["k"])
    twice = C.insert_missing(once, source, ["k"])
    assert sorted(tuple(r) for r in twice.collect()) == [(1, 0, "a", 1), (2, 0, "b", 2)]


def test_delete_where_keeps_null_conditions(spark):
    target = _df(spark, [(1, 0, "a", 11), (2, 0, "b", None), (3, 0, "c", 3)])
    got = sorted(r["k"] for r in C.delete_where(target, F.col("position") > 10).collect())
    assert got == [2, 3]


def test_update_where_uses_old_row(spark):
    target = _df(spark, [(1, 0, "a", 1), (2, 0, "b", None), (3, 0, "c", 12)])
    got = C.update_where(target, F.col("position") <= 10,
                         {"v": F.concat(F.col("v"), F.lit("!")), "position": F.col("position") + 1})
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 0, "a!", 2), (2, 0, "b", None), (3, 0, "c", 12)]


def test_replace_groups_drops_rows_a_redelivery_omits(spark):
    target = _df(spark, [(1, 7, "a", 1), (2, 7, "b", 2), (3, 8, "c", 1)])
    source = _df(spark, [(1, 7, "a2", 1)])
    got = sorted(tuple(r) for r in C.replace_groups(target, source, ["part"]).collect())
    assert got == [(1, 7, "a2", 1), (3, 8, "c", 1)]


def test_merge_columns_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "x", "old", None, None)],
                                   "id long, keep string, val string, c string, u string")
    source = spark.createDataFrame([(1, "ignored", None), (2, "new", "v2")],
                                   "id long, keep string, val string")
    got = C.merge_columns(target, source, ["id"],
                          update={"val": C.src("val"), "u": F.lit("upd")},
                          insert={"id": C.src("id"), "keep": C.src("keep"),
                                  "val": C.src("val"), "c": F.lit("ins")})
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "x", None, None, "upd"), (2, "new", "v2", "ins", None)]


def test_duplicate_source_keys_are_rejected(spark):
    source = _df(spark, [(1, 0, "a", 1), (1, 0, "b", 2)])
    try:
        C.assert_unique_keys(source, ["k"])
    except C.DuplicateSourceKey:
        return
    raise AssertionError("duplicate keys were accepted")
