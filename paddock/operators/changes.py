"""Row changes as pure functions from a table's state to its next state.

Each returns the next rows of the table; :mod:`paddock.plans.loader` stores
them with partition-scoped rewrites.  Keys compare with plain equality, so
NULL keys never match (a row with a NULL key is inserted again on replay),
unless a function is told that they do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def src(c: str) -> Column:
    """A source column inside :func:`merge_columns` expressions."""
    return F.col(f"`src.{c}`")


def tgt(c: str) -> Column:
    """A target column inside :func:`merge_columns` expressions."""
    return F.col(f"`tgt.{c}`")


class DuplicateSourceKey(ValueError):
    """Several source rows share one merge key."""


def same_key(keys: Sequence[str], nulls_match: bool = False) -> Column:
    """Equality of the keys of two frames with the aliases ``t`` and ``s``."""
    return reduce(and_, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) if nulls_match
                         else F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], nulls_match: bool = False,
           newest: str | None = None) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest.

    With ``newest`` the greater value of that column wins: source rows older
    than the target rows of their key stay out, so loading an old delivery
    again changes nothing.  Several source rows of one key all replace it.
    """
    t, s, same = target.alias("t"), source.select(*target.columns).alias("s"), same_key(keys, nulls_match)
    if newest is None:
        return t.join(s, same, "left_anti").unionByName(s)
    kept = t.join(s, same & (F.col(f"s.{newest}") >= F.col(f"t.{newest}")), "left_anti")
    return kept.unionByName(s.join(t, same & (F.col(f"t.{newest}") > F.col(f"s.{newest}")), "left_anti"))


def count_changes(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str],
                  group: str) -> tuple[int, int, int]:
    """What an upsert would do: rows inserted, rows updated, and distinct ``group`` values of both.

    A matched row counts as updated if a column of ``compare`` differs; NULLs equal each other.
    """
    joined = source.alias("s").join(target.withColumn("_held", F.lit(True)).alias("t"), same_key(keys, True), "left")
    new = F.col("t._held").isNull()
    differs = ~new & ~reduce(and_, [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in compare], F.lit(True))
    return tuple(joined.agg(F.count_if(new), F.count_if(differs),
                            F.count_distinct(F.when(new | differs, F.col(f"s.{group}")))).first())


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose key is new; existing rows untouched."""
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append without matching: duplicates are kept."""
    return target.unionByName(source.select(*target.columns))


def replace_groups(target: DataFrame, source: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace every target row of each group present in the source."""
    kept = target.join(source.select(*by).distinct(), list(by), "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def update_where(target: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign expressions, evaluated on the old row, where ``cond`` is true."""
    hit = F.coalesce(cond, F.lit(False))
    return target.withColumns({c: F.when(hit, expr).otherwise(F.col(c)).cast(
        dict(target.dtypes)[c]) for c, expr in assignments.items()})


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return target.where(~F.coalesce(cond, F.lit(False)))


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when several source rows share a key (one small aggregate)."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKey(f"several source rows share key {dup[0].asDict()}")


def merge_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  update: Mapping[str, Column], insert: Mapping[str, Column]) -> DataFrame:
    """Column-wise merge.

    On a match only the ``update`` columns change (expressions over ``src``
    and ``tgt`` columns named ``src.<col>`` / ``tgt.<col>``); unmatched
    source rows are inserted with the ``insert`` expressions, other columns
    NULL.  Presence markers, not ``coalesce``, decide matches, so a source
    NULL overwrites a stored value.
    """
    t = target.select(*[F.col(c).alias(f"tgt.{c}") for c in target.columns],
                      F.lit(True).alias("_in_tgt"))
    s = source.select(*[F.col(c).alias(f"src.{c}") for c in source.columns],
                      F.lit(True).alias("_in_src"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (t[f"`tgt.{k}`"] == s[f"`src.{k}`"])
    joined = t.join(s, cond, "full")
    matched = F.col("_in_tgt").isNotNull() & F.col("_in_src").isNotNull()
    only_src = F.col("_in_tgt").isNull()
    types = dict(target.dtypes)
    out = []
    for c in target.columns:
        old = F.col(f"`tgt.{c}`")
        value = old
        if c in update:
            value = F.when(matched, update[c]).otherwise(value)
        ins = insert.get(c, F.lit(None))
        value = F.when(only_src, ins).otherwise(value)
        out.append(value.cast(types[c]).alias(c))
    return joined.select(*out)
