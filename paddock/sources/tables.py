"""Stored tables on Parquet: create, replace, partition-scoped rewrites and catalog views.

Parquet has no row-level MERGE, UPDATE or DELETE in Spark, so a change to a
stored table is written as the next state of the partitions it touches:
read those partitions, apply the change with DataFrame operators, write the
result to a staging folder, then overwrite just those partitions from the
staged copy (Spark refuses to overwrite a path that the same query reads).
Untouched partitions keep their files.  This is single-writer and not atomic
across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import work_dir

# Fact tables are laid out by ranges of race ids rather than one folder per
# race, which would make one tiny file per race.  A range of lap times, the
# largest table, holds some megabytes.
RACE_RANGE_COLUMN = "race_range"
RACES_PER_RANGE = 4096
LAYER_MARK = "paddock.layer"


def race_range(race_id_col: str = "race_id", width: int = RACES_PER_RANGE) -> F.Column:
    return F.floor(F.col(race_id_col) / F.lit(width)).cast("bigint")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_table(spark, path) is not None


def gathered(df: DataFrame, partition_by: Sequence[str] | str) -> DataFrame:
    """Bring the rows of each partition together before they are written.

    Otherwise every task writes a file into every partition, and the number of files grows
    with the square of the table.  Large partitions are split over several tasks.
    """
    cols = [partition_by] if isinstance(partition_by, str) else partition_by
    return df.hint("rebalance", *[F.col(c) for c in cols])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | str | None = None) -> None:
    """Write a whole table: replace it, append to it, or fail if it exists."""
    if partition_by:
        df = gathered(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str)
                                      else partition_by))
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] | str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``df`` is a staged copy laid out in the same way, a small frame, or :func:`gathered`.

    The writer option is used rather than the session setting, so no other
    write in the session changes behaviour.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def stage(df: DataFrame, spark: SparkSession, partition_by: Sequence[str] | str | None,
          name: str) -> DataFrame:
    """Write ``df`` to a fresh staging folder and read it back, cutting its lineage."""
    path = work_dir(spark, name)
    write_table(df, path, "errorifexists", partition_by)
    staged = read_table(spark, path)
    if staged is None:
        # No rows were written, so no data file holds the schema.
        cols = [c for c in df.columns if c not in ([partition_by] if isinstance(partition_by, str)
                                                    else list(partition_by or []))]
        return spark.createDataFrame([], df.select(*cols, *[c for c in df.columns
                                                             if c not in cols]).schema)
    return staged


def rewrite_partitions(spark: SparkSession, path: str, next_state: DataFrame,
                       partition_by: str, name: str) -> None:
    """Overwrite the partitions of ``next_state`` from a staged copy of it."""
    staged = stage(next_state, spark, partition_by, f"stage-{name}")
    overwrite_partitions(staged, path, partition_by)


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct layout values of a change; one per partition, so few."""
    return [r[0] for r in df.select(col).distinct().collect()]


def in_partitions(col: str, values: Sequence) -> F.Column:
    """Whether a layout column holds one of ``values``, NULL being a value too."""
    found = F.col(col).isin([v for v in values if v is not None])
    return found | F.col(col).isNull() if None in values else found


def align_to(df: DataFrame, target: DataFrame) -> DataFrame:
    """Columns in the target's order and types, matched by name."""
    types = dict(target.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in target.columns])


# ---------------------------------------------------------------------------
# Catalog objects
# ---------------------------------------------------------------------------

def external_table(spark: SparkSession, name: str, path: str, df: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to a caller-owned location and register it as an external
    table, or register existing files when ``df`` is None.  Dropping the
    table leaves the files in place."""
    if df is not None:
        df.write.mode("overwrite").option("path", path).saveAsTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def temp_view(df: DataFrame, name: str) -> None:
    """A view visible to this session only."""
    df.createOrReplaceTempView(name)


def global_temp_view(df: DataFrame, name: str) -> None:
    """A view shared by every session of the application, under ``global_temp``."""
    df.createOrReplaceGlobalTempView(name)


def permanent_view(spark: SparkSession, name: str, query: str) -> None:
    """A view stored in the catalog; its query may only read catalog tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A database whose tables lie below ``location``, marked as made by this library."""
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}' WITH DBPROPERTIES ('{LAYER_MARK}' = 'true')")


def drop_database(spark: SparkSession, name: str) -> None:
    """Let the catalog drop a database with all its tables; only one that ``create_database`` made."""
    if not spark.catalog.databaseExists(name):
        return
    details = {r["info_name"]: r["info_value"] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {name}").collect()}
    if LAYER_MARK not in details.get("Properties", ""):
        raise ValueError(f"database {name} was not created as a layer and is not dropped")
    spark.sql(f"DROP DATABASE {name} CASCADE")


def delete_from_table(spark: SparkSession, name: str, cond: F.Column, partition_by: str) -> None:
    """DELETE ... WHERE on a catalog table; rows where ``cond`` is NULL stay.

    One pass counts what each partition loses.  Partitions that lose every row are dropped
    with one command, those that lose some are rewritten, and all others keep their files.
    """
    table, hit = spark.table(name), F.coalesce(cond, F.lit(False))
    # One row per partition.
    counts = table.groupBy(partition_by).agg(F.count_if(hit).alias("lost"), F.count("*").alias("n")).where("lost > 0").collect()
    emptied = [r[partition_by] for r in counts if r["lost"] == r["n"]]
    reduced = [r[partition_by] for r in counts if r["lost"] < r["n"]]
    if reduced:
        kept = stage(table.where(in_partitions(partition_by, reduced) & ~hit), spark, partition_by, "kept")
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        # insertInto would overwrite the whole table; files of known partitions need no catalog change.
        overwrite_partitions(kept, details["Location"], partition_by)
        spark.catalog.refreshTable(name)
    if emptied:
        spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(f"PARTITION ({partition_by} = {v})" for v in emptied))


def clear_partitions(spark: SparkSession, path: str, partition_col: str, values: Sequence,
                     data_schema) -> None:
    """Empty the given partitions of a table that is known by its path only.

    Dynamic partition overwrite leaves a partition alone when the new data has no rows
    for it, so a partition that lost its last row is overwritten with no rows.
    """
    empty = spark.createDataFrame([], data_schema)
    for v in values:
        empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={v}")


def create_table_if_missing(spark: SparkSession, path: str, schema: str,
                            partition_by: Sequence[str] | str | None = None) -> DataFrame:
    """An empty typed table at ``path`` unless one is stored there already."""
    current = read_table(spark, path)
    if current is not None:
        return current
    write_table(spark.createDataFrame([], schema), path, "overwrite", partition_by)
    return spark.read.schema(schema).parquet(path)


def create_table_as(spark: SparkSession, name: str, query: str, path: str | None = None) -> DataFrame:
    """Materialise a query as a catalog table (CREATE TABLE ... AS SELECT)."""
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE {name} USING parquet{location} AS {query}")
    return spark.table(name)


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table, or an empty frame of ``schema`` when nothing readable is stored."""
    df = read_table(spark, path)
    return df if df is not None else spark.createDataFrame([], schema)
