"""In-place changes to stored processed tables.

Each job stores the processed results (or drivers) it starts from below the
shared folder, applies one change, and reads the table back.  A change only
rewrites the race-range partitions that hold changed rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import changes as C
from paddock.operators.latest import latest_per_key
from paddock.plans.processed import (FeedTables, dimension_state, fact_state, load_time_value,
                                     shape_fact, validated_fact_rows)
from paddock.session import work_dir
from paddock.sources.feeds import DEFAULT_SOURCE, FEEDS
from paddock.sources.tables import (RACE_RANGE_COLUMN, align_to, create_database,
                                    create_table_if_missing, delete_from_table, gathered, race_range, read_table,
                                    read_table_or_empty, rewrite_partitions, touched_values,
                                    write_table)

RESULT_BRIEF = ("result_id", "race_id", "driver_id", "position", "points", "file_date")


_RESULTS_SCHEMAS: dict[str, object] = {}


def store_results(spark: SparkSession, state: DataFrame) -> str:
    """Store processed results laid out by race range; returns the path."""
    path = work_dir(spark, "results")
    laid_out = state.withColumn(RACE_RANGE_COLUMN, race_range("race_id"))
    write_table(laid_out, path, "errorifexists", RACE_RANGE_COLUMN)
    # An empty state writes no data files; remember the schema to read it back.
    _RESULTS_SCHEMAS[path] = laid_out.select(
        *[c for c in laid_out.columns if c != RACE_RANGE_COLUMN], RACE_RANGE_COLUMN).schema
    return path


def _target(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, _RESULTS_SCHEMAS[path])


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return _target(spark, path).drop(RACE_RANGE_COLUMN)


def update_in_place(spark: SparkSession, path: str, cond, assignments) -> None:
    """UPDATE … WHERE on a stored table: only partitions with a matching row are rewritten."""
    target = _target(spark, path)
    touched = touched_values(target.where(cond), RACE_RANGE_COLUMN)
    if not touched:
        return
    current = target.where(F.col(RACE_RANGE_COLUMN).isin(touched))
    rewrite_partitions(spark, path, C.update_where(current, cond, assignments),
                       RACE_RANGE_COLUMN, "update")


def merge_into(spark: SparkSession, path: str, source: DataFrame, keys, how: str) -> None:
    """Keyed merge of ``source`` into a stored table: ``upsert`` or ``insert_missing``."""
    target = _target(spark, path)
    change = align_to(source.withColumn(RACE_RANGE_COLUMN, race_range("race_id")), target)
    touched = touched_values(change, RACE_RANGE_COLUMN)
    if not touched:
        return
    current = target.where(F.col(RACE_RANGE_COLUMN).isin(touched))
    op = C.upsert if how == "upsert" else C.insert_missing
    rewrite_partitions(spark, path, op(current, change, keys), RACE_RANGE_COLUMN, how)


def append_into(spark: SparkSession, path: str, source: DataFrame) -> None:
    target = _target(spark, path)
    change = align_to(source.withColumn(RACE_RANGE_COLUMN, race_range("race_id")), target)
    write_table(change, path, "append", RACE_RANGE_COLUMN)


def delivery_rows(raw: DataFrame, file_date: str, load_time, source: str) -> DataFrame:
    """One results delivery after validation and de-duplication, with lineage."""
    spec = FEEDS["results"]
    accepted, _ = validated_fact_rows(raw.where(F.col("file_date") == file_date), spec)
    return shape_fact(latest_per_key(accepted, spec.key), spec, load_time, source)


def _first_two(raw: DataFrame) -> tuple[str, str]:
    dates = [r[0] for r in raw.select("file_date").distinct().orderBy("file_date").limit(2)
             .collect()]
    return dates[0], dates[-1]


# ---------------------------------------------------------------------------
# Jobs over landed feeds
# ---------------------------------------------------------------------------

def rescore_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Give every top-ten finish eleven minus its position as points, in place."""
    feeds = FeedTables(spark, folder)
    last = feeds.last_delivery()
    state = fact_state(feeds.raw("results"), FEEDS["results"], last, load_time_value(None, last))
    path = store_results(spark, state)
    top = F.col("position") <= 10
    update_in_place(spark, path, top, {"points": (F.lit(11) - F.col("position")).cast("float")})
    return read_results(spark, path).select(*RESULT_BRIEF)


def delete_lower_finishes(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every result classified below tenth, in place; NULL positions stay."""
    feeds = FeedTables(spark, folder)
    last = feeds.last_delivery()
    state = fact_state(feeds.raw("results"), FEEDS["results"], last, load_time_value(None, last))
    database = f"processed_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, work_dir(spark, database))
    laid_out = gathered(state.withColumn(RACE_RANGE_COLUMN, race_range("race_id")), RACE_RANGE_COLUMN)
    laid_out.write.partitionBy(RACE_RANGE_COLUMN).saveAsTable(f"{database}.results")
    delete_from_table(spark, f"{database}.results", F.col("position") > 10, RACE_RANGE_COLUMN)
    return spark.table(f"{database}.results").select(*RESULT_BRIEF)


def insert_missing_results(spark: SparkSession, folder: str, first: str | None = None,
                           second: str | None = None, load_time=None,
                           source: str = DEFAULT_SOURCE) -> DataFrame:
    """Insert-only merge of delivery B into the results loaded up to delivery A."""
    raw = FeedTables(spark, folder).raw("results")
    a, b = (first, second) if first and second else _first_two(raw)
    lt = load_time_value(load_time, b)
    path = store_results(spark, fact_state(raw, FEEDS["results"], a, lt, source))
    merge_into(spark, path, delivery_rows(raw, b, lt, source), ["result_id", "race_id"],
               "insert_missing")
    return read_results(spark, path)


def append_results_delivery(spark: SparkSession, folder: str, first: str | None = None,
                            second: str | None = None, load_time=None,
                            source: str = DEFAULT_SOURCE) -> DataFrame:
    """Append delivery B to the results loaded up to delivery A, keeping duplicates."""
    raw = FeedTables(spark, folder).raw("results")
    a, b = (first, second) if first and second else _first_two(raw)
    lt = load_time_value(load_time, b)
    path = store_results(spark, fact_state(raw, FEEDS["results"], a, lt, source))
    append_into(spark, path, delivery_rows(raw, b, lt, source))
    return read_results(spark, path).select(*RESULT_BRIEF)


# ---------------------------------------------------------------------------
# The three-day driver change merge
# ---------------------------------------------------------------------------

MERGE_DAYS = ("2021-03-21", "2021-03-28", "2021-04-04")
MERGE_TARGET_SCHEMA = ("driver_id bigint, dob date, forename string, surname string, "
                       "created_date date, updated_date date")


def name_parts(df: DataFrame) -> DataFrame:
    """Forename and surname as the joined name's text before and after its first space."""
    name = F.col("name")
    cut = F.instr(name, " ")
    return df.withColumns({
        "forename": F.when(cut > 0, F.expr("substring(name, 1, instr(name, ' ') - 1)"))
        .otherwise(name),
        "surname": F.when(cut > 0, F.expr("substring(name, instr(name, ' ') + 1)"))})


def merge_driver_changes(target: DataFrame, changes: DataFrame, day: str) -> DataFrame:
    """Column-wise merge of one day's changes on driver id."""
    d = F.to_date(F.lit(day))
    return C.merge_columns(
        target, changes, ["driver_id"],
        update={"dob": C.src("dob"), "forename": C.src("forename"),
                "surname": C.src("surname"), "updated_date": d},
        insert={"driver_id": C.src("driver_id"), "dob": C.src("dob"),
                "forename": C.src("forename"), "surname": C.src("surname"),
                "created_date": d, "updated_date": F.lit(None)})


def driver_change_merge(spark: SparkSession, folder: str, take: int = 20) -> DataFrame:
    """Three successive merges of driver changes into a table created empty."""
    raw = FeedTables(spark, folder).raw("drivers")
    first = raw.agg(F.min("file_date")).collect()[0][0]
    drivers = dimension_state(raw, FEEDS["drivers"], first, load_time_value(None, first))
    ids = drivers.select("driver_id").distinct().orderBy("driver_id").limit(take)
    ranked = (drivers.join(ids, "driver_id")
              # At most ``take`` ids: a single-partition window is fine here.
              .withColumn("_rank", F.dense_rank().over(Window.orderBy("driver_id"))))
    parts = name_parts(ranked).select("driver_id", "dob", "forename", "surname", "_rank")

    def day_rows(ranks: list[tuple[int, int]], upper: bool) -> DataFrame:
        cond = F.lit(False)
        for lo, hi in ranks:
            cond = cond | F.col("_rank").between(lo, hi)
        rows = parts.where(cond)
        if upper:
            rows = rows.withColumns({"forename": F.upper("forename"),
                                     "surname": F.upper("surname")})
        return rows.drop("_rank")

    days = [(MERGE_DAYS[0], day_rows([(1, 10)], False)),
            (MERGE_DAYS[1], day_rows([(6, 15)], True)),
            (MERGE_DAYS[2], day_rows([(1, 5), (16, 20)], True))]
    path = work_dir(spark, "drivers-merge")
    create_table_if_missing(spark, path, MERGE_TARGET_SCHEMA)
    for day, rows in days:
        target = read_table(spark, path)
        if target is None:
            target = spark.createDataFrame([], MERGE_TARGET_SCHEMA)
        nxt = merge_driver_changes(target, rows, day)
        path = work_dir(spark, "drivers-merge")
        write_table(nxt, path, "errorifexists")
    return read_table(spark, path)

