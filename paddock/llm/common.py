"""Helpers that the text operators share: words, row keys, staged tables."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.session import work_dir

# Words of letters and digits: every character outside ASCII counts as a letter.
WORD = r"[0-9a-z\x80-\x{10FFFF}]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Tokens are whatever stands between ASCII blanks.
TOKEN = r"[^\x20\x09-\x0D]+"

# A table of at most this many rows, and this many bytes written as text, may be sent to every task.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; texts in pure ASCII take a faster way."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN_WORDS), "")


def text_hash(text: Column) -> Column:
    """Tells apart different texts that share an id; equal rows share it."""
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(text))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage, survives lost executors, and gives
    Spark its true size, by which it decides on broadcasts.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, most: int = BROADCAST_ROWS, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a staged table for broadcast if it has at most ``most`` rows and ``most_bytes`` bytes.

    A larger one is joined by shuffle, where adaptive execution splits hot keys.
    """
    if table.limit(most + 1).count() > most:
        return table
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose values in ``column`` have about ``size`` bytes in all, or a single longer one."""
    first, total = 0, 0
    for i, value in enumerate(batch[column]):
        total += len(value.as_buffer()) if value.is_valid else 0
        if total >= size:
            yield batch.slice(first, i + 1 - first)
            first, total = i + 1, 0
    if first < batch.num_rows:
        yield batch.slice(first)
