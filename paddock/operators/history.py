"""Row history of a table: versions, time travel, restore and purge.

A table that keeps history is stored as two ordinary tables: ``history``,
whose rows carry the versions they were valid in (``valid_from`` inclusive,
``valid_to`` exclusive, NULL while current), and ``versions`` with one row
per version (``version``, ``committed_at``, ``operation``).  Rows compare on
every column with NULLs equal; identical rows are told apart by an
occurrence number, so duplicates survive.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.versions import valid_at

VERSION_COLUMNS = ("valid_from", "valid_to")
# Retention below which a purge needs an explicit override, in hours.
DEFAULT_RETAIN_HOURS = 168


class VersionNotFound(LookupError):
    """The version does not exist or its rows were purged."""


def _occurrence(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    return df.withColumn("_occ", F.row_number().over(w))


def start_history(state: DataFrame) -> DataFrame:
    """Adopt a table's rows as version 0."""
    return state.withColumns({"valid_from": F.lit(0), "valid_to": F.lit(None).cast("int")})


def row_changes(current: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of ``current`` that stay in the new state, those that leave it, and rows of ``state`` that arrive."""
    cols = [c for c in current.columns if c not in VERSION_COLUMNS]
    current, new = _occurrence(current, cols), _occurrence(state.select(*cols), cols)
    same = [current[c].eqNullSafe(new[c]) for c in [*cols, "_occ"]]
    return tuple(df.drop("_occ") for df in (current.join(new, same, "left_semi"), current.join(new, same, "left_anti"),
                                            new.join(current, same, "left_anti")))


def record_version(history: DataFrame, state: DataFrame, version: int) -> DataFrame:
    """History after the table became ``state`` at ``version``.

    Current rows absent from the new state are closed at ``version``; rows of
    the new state absent from the current ones are opened at it.  Closed
    history rows are untouched.
    """
    stays, leaves, arrives = row_changes(history.where(F.col("valid_to").isNull()), state)
    return (history.where(F.col("valid_to").isNotNull()).unionByName(stays)
            .unionByName(leaves.withColumn("valid_to", F.lit(version)))
            .unionByName(arrives.withColumns({"valid_from": F.lit(version), "valid_to": F.lit(None).cast("int")}))
            .select(*history.columns))


def describe_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per version: time, operation, rows added and removed."""
    added = history.groupBy(F.col("valid_from").alias("version")).agg(
        F.count(F.lit(1)).alias("rows_added"))
    removed = (history.where(F.col("valid_to").isNotNull())
               .groupBy(F.col("valid_to").alias("version"))
               .agg(F.count(F.lit(1)).alias("rows_removed")))
    return (versions.join(added, "version", "left").join(removed, "version", "left")
            .select("version", "committed_at", "operation",
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
                    F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed")))


def check_version(versions: DataFrame, version: int) -> None:
    """Raise unless ``version`` exists and can still be read (one tiny lookup)."""
    row = versions.where(F.col("version") == version).select("purged").collect()
    if not row:
        raise VersionNotFound(f"version {version} does not exist")
    if row[0]["purged"]:
        raise VersionNotFound(f"version {version} was purged")


def as_of_version(history: DataFrame, versions: DataFrame, version: int) -> DataFrame:
    """The table exactly as it was at ``version``."""
    check_version(versions, version)
    return history.where(valid_at(F.lit(version))).drop(*VERSION_COLUMNS)


def version_at(versions: DataFrame, ts: _dt.datetime | str) -> int:
    """The last version committed at or before ``ts``."""
    row = (versions.where(F.col("committed_at") <= F.to_timestamp(F.lit(str(ts))))
           .agg(F.max("version")).collect()[0][0])
    if row is None:
        raise VersionNotFound(f"no version was committed by {ts}")
    return int(row)


def as_of_timestamp(history: DataFrame, versions: DataFrame, ts) -> DataFrame:
    return as_of_version(history, versions, version_at(versions, ts))


def restore_rows(current: DataFrame, earlier: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring back rows of an earlier version whose keys the current table lacks."""
    missing = earlier.join(current.select(*keys), list(keys), "left_anti")
    return current.unionByName(missing.select(*current.columns))


def purge(history: DataFrame, versions: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Erase rows superseded by a version committed before ``cutoff``.

    Returns the remaining history and the versions with ``purged`` marking
    those that can no longer be read: every version whose successor was
    committed before the cutoff.
    """
    commits = versions.select(F.col("version").alias("_v"), F.col("committed_at").alias("_c"))
    ended = history.join(F.broadcast(commits), history["valid_to"] == commits["_v"], "left")
    kept = ended.where(F.col("valid_to").isNull() | (F.col("_c") >= cutoff)).drop("_v", "_c")
    nxt = Window.orderBy("version")
    marked = versions.withColumn("_next_commit", F.lead("committed_at").over(nxt)).withColumn(
        "purged", F.coalesce(F.col("purged"), F.lit(False))
        | F.coalesce(F.col("_next_commit") < cutoff, F.lit(False))).drop("_next_commit")
    return kept.select(*history.columns), marked


def purge_cutoff(now: _dt.datetime | str, retain_hours: float = DEFAULT_RETAIN_HOURS,
                 allow_short_retention: bool = False) -> Column:
    if retain_hours < DEFAULT_RETAIN_HOURS and not allow_short_retention:
        raise ValueError(f"retaining less than {DEFAULT_RETAIN_HOURS} hours needs an explicit "
                         "override")
    seconds = int(retain_hours * 3600)
    return F.to_timestamp(F.lit(str(now))) - F.make_interval(secs=F.lit(seconds))


def versions_table(spark: SparkSession, commits: Sequence[tuple[int, str, str]]) -> DataFrame:
    """A versions table from (version, committed_at, operation) triples."""
    df = spark.createDataFrame(list(commits), "version int, committed_at string, operation string")
    return df.select("version", F.to_timestamp("committed_at").alias("committed_at"),
                     "operation", F.lit(False).alias("purged"))
