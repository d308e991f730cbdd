"""Row versions over a delivery calendar.

A table loaded delivery by delivery holds, for every key, a sequence of
versions: the rows of one listing stay valid from that delivery until the
next delivery that lists the key again.  Representing that as intervals of
delivery numbers (``valid_from`` inclusive, ``valid_to`` exclusive, NULL
while current) lets a job ask "what did the table hold at delivery d?" with
an equi-join on the key plus a range test, instead of replaying every
delivery.

The calendar has one row per delivery date (at most one a week), so it is
numbered with a single-partition window and broadcast wherever it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.latest import all_not_null


def delivery_calendar(dates: DataFrame, date_col: str = "file_date") -> DataFrame:
    """Number distinct delivery dates 0, 1, ... in date order: (file_date, run)."""
    distinct = dates.select(F.col(date_col).alias("file_date")).where(
        F.col("file_date").isNotNull()).distinct()
    return distinct.withColumn("run", (F.row_number().over(Window.orderBy("file_date")) - 1)
                               .cast("int"))


def with_run(df: DataFrame, calendar: DataFrame, date_col: str = "file_date",
             run_col: str = "run") -> DataFrame:
    cal = calendar.select(F.col("file_date").alias("_cal_date"), F.col("run").alias(run_col))
    return df.join(F.broadcast(cal), df[date_col] == cal["_cal_date"]).drop("_cal_date")


def versions(rows: DataFrame, key: Sequence[str], calendar: DataFrame,
             date_col: str = "file_date") -> DataFrame:
    """Add ``valid_from``/``valid_to`` runs to listed rows.

    Every row listed for a key in one delivery is valid from that delivery's
    run until the run of the key's next listing (NULL when none follows).
    Rows with a NULL key part are left out.
    """
    keyed = rows.where(all_not_null(key))
    # Newest first, so a row sees the later listings of its key; the first of them ends it.
    later = Window.partitionBy(*key).orderBy(F.desc("valid_from")).rangeBetween(Window.unboundedPreceding, -1)
    return with_run(keyed, calendar, date_col, "valid_from").withColumn("valid_to", F.min("valid_from").over(later))


def valid_at(run: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    return (F.col(valid_from) <= run) & (F.col(valid_to).isNull() | (run < F.col(valid_to)))


def overlap(left_from: Column, left_to: Column, right_from: Column,
            right_to: Column) -> tuple[Column, Column, Column]:
    """Intersection of two half-open run intervals (NULL end = open).

    Returns (condition, start, end) where end stays NULL when both are open.
    """
    start = F.greatest(left_from, right_from)
    end = F.least(left_to, right_to)  # least skips NULLs: open ends drop out
    cond = end.isNull() | (start < end)
    return cond, start, end
