"""Delivery-aware row selection: latest listings, validation and deduplication.

These operators turn a feed's accumulated deliveries into the state a
processed table holds after a given delivery.  Applying keyed upserts one
delivery at a time and keeping, per key, the row of the latest accepted
delivery give the same rows, because whether a delivery is accepted depends
only on its own contents.  Computing the state directly needs one shuffle
instead of one merge per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def latest_listing(df: DataFrame, key: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """Rows of the latest delivery that lists each key; exact copies count once.

    Several distinct rows listed for one key in that delivery all stay.
    """
    w = Window.partitionBy(*key)
    return (df.withColumn("_latest", F.max(order_col).over(w))
            .where(F.col(order_col) == F.col("_latest"))
            .drop("_latest")
            .distinct())


def keep_lowest(df: DataFrame, group: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep one row per group: the least by ``order_cols``, NULL before any value.

    Order by every column that may differ, so that the same row stays at each run.
    """
    w = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn("_place", F.row_number().over(w)).where(F.col("_place") == 1).drop("_place")


def conflicting_deliveries(rows: DataFrame, key: Sequence[str],
                           delivery_col: str = "file_date") -> DataFrame:
    """Deliveries in which one key holds differing rows; exact repeats don't differ.

    Rows of one key are compared by 128 bits of hashes, which group much faster than whole rows.
    Hashes skip NULL, so which columns are NULL is hashed too.
    """
    values = [c for c in rows.columns if c not in (delivery_col, *key)]
    content = [*values, *[F.col(c).isNull() for c in values]]
    hashes = [F.xxhash64(F.lit(salt), *content) for salt in (1, 2)]
    differs = reduce(or_, [F.min(h) != F.max(h) for h in hashes])
    return (rows.groupBy(delivery_col, *key).agg(differs.alias("_differs"))
            .where("_differs").select(delivery_col).distinct())


def accept_deliveries(rows: DataFrame, key: Sequence[str],
                      delivery_col: str = "file_date") -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into accepted rows and rejected deliveries; exact repeats stay.

    A delivery is rejected whole when a key holds differing rows in it.  The
    rejected list has at most one row per delivery (one per week by the feed
    calendar), so it is broadcast to the anti join.  The join lets NULL match: a
    plain equality would filter the rows of one side only, so that the feed
    would be read and shuffled twice even where no delivery is rejected.
    """
    rejected = conflicting_deliveries(rows, key, delivery_col)
    accepted = rows.alias("r").join(F.broadcast(rejected).alias("d"),
                                    F.col(f"r.{delivery_col}").eqNullSafe(F.col(f"d.{delivery_col}")), "left_anti")
    return accepted, rejected


def latest_per_key(rows: DataFrame, key: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """Per key, the row of the latest delivery (one row per key and delivery expected)."""
    w = Window.partitionBy(*key)
    return (rows.withColumn("_latest", F.max(order_col).over(w))
            .where(F.col(order_col) == F.col("_latest"))
            .drop("_latest"))


def newest_row_per_key(rows: DataFrame, key: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """Per key, one row of the latest delivery, where rows that a delivery repeats for a key are equal."""
    w = Window.partitionBy(*key).orderBy(F.desc(order_col))
    return rows.withColumn("_place", F.row_number().over(w)).where(F.col("_place") == 1).drop("_place")


def latest_delivery_per_group(rows: DataFrame, group: Sequence[str],
                              order_col: str = "file_date") -> DataFrame:
    """All rows of the latest delivery that carries each group (partition replacement)."""
    return latest_per_key(rows, group, order_col)
