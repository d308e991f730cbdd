"""Ranking operators: ranks within groups, global ranks and top-k with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import work_dir


def rank_in_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                  name: str = "rank") -> DataFrame:
    """Rank rows within each group; ties share a rank and leave a gap.

    Groups must be bounded (a season, a nationality): the window sorts each
    group inside one task.
    """
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(*order)))


def global_rank(df: DataFrame, order_col: str, name: str = "rank",
                descending: bool = True) -> DataFrame:
    """Rank all rows on one column; ties share a rank and leave a gap.

    A window without a partition would pull every row into one task.  Here
    the rows are range-partitioned on the ranking column (equal values always
    land in the same partition), numbered inside each sorted partition, and
    offset by the row counts of the partitions before them; only one count
    per partition reaches the Spark driver.  The tie rank is the least
    position among equal values.  The numbered rows are written to the shared
    folder once: range boundaries come from a sample, so two runs of the same
    plan could draw them differently and number rows against each other.
    """
    key = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, key).sortWithinPartitions(key)
    numbered = (ranged
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    path = work_dir(spark, "ranks")
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per shuffle partition: bounded by configuration, not by data.
    positioned = (numbered.join(F.broadcast(offsets), "_pid")
                  .withColumn("_pos", F.coalesce(F.col("_offset"), F.lit(0))
                              + (F.col("_mid") - F.col("_first")) + 1))
    ranked = positioned.withColumn(
        name, F.min("_pos").over(Window.partitionBy(F.col(order_col))).cast("int"))
    return ranked.drop("_pid", "_mid", "_first", "_offset", "_pos")


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked ``k`` or better; ties at the cut can give more than k rows."""
    return ranked.where(F.col(rank_col) <= k)
