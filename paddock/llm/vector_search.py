"""Exact top-k search by inner product, in tiles of queries and vectors.

Vectors are cut into tiles of fixed size.  Every tile of queries meets every tile
of vectors in one matrix product; a partial selection keeps each query's best of
the tile, tasks merge their tiles' lists, and Spark merges those of the tasks.

Components count as ``floor(scale * x)``, so scores are exact integers.

Rows: null vectors and those with null or non-finite components take no part; a
shorter vector lacks its last components, which count as zero; ties go to the
smaller vec_id, null last; repeated rows are candidates of their own; a query
with no other row has no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import read_table, staged

TILE_QUERIES = 1_024
TILE_VECTORS = 8_192
NO_ID = np.iinfo(np.int64).max
NO_SCORE = -NO_ID
TILE = "first long, width int, row_ids array<bigint>, vec_ids array<bigint>, cells binary"


def _tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (row, vec_id, cells) into matrices of up to ``rows`` rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                lists = part["cells"]
                lengths = np.diff(lists.offsets.to_numpy())
                width = int(lengths.max())
                cells = np.zeros((len(lengths), width), dtype="<i8")
                cells[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "first": part["row"][0].as_py(), "width": width, "row_ids": part["row"].to_pylist(),
                    "vec_ids": part["vec_id"].to_pylist(), "cells": cells.tobytes()}], schema)

    schema = pa.schema([("first", pa.int64()), ("width", pa.int32()), ("row_ids", pa.list_(pa.int64())),
                        ("vec_ids", pa.list_(pa.int64())), ("cells", pa.binary())])
    return vectors.select("row", "vec_id", "cells").mapInArrow(pack, TILE)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer products of all rows; in doubles where those hold every sum exactly."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, by score and then smaller id."""
    if scores.shape[1] > 4 * k:
        # All scores that reach the k-th largest stay, ties included.
        bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        keep = scores >= bar[:, None]
        width = int(keep.sum(axis=1).max())
        order = np.argsort(~keep, axis=1, kind="stable")[:, :width] if width > 4 * k else \
            np.argpartition(-scores, width - 1, axis=1)[:, :width]
        scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other rows for every query row."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[int, tuple] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                q, v = batch["q"][i].as_py(), batch["v"][i].as_py()
                left = np.frombuffer(q["cells"], "<i8").reshape(len(q["row_ids"]), q["width"])
                right = np.frombuffer(v["cells"], "<i8").reshape(len(v["row_ids"]), v["width"])
                scores = _products(left, right)
                own = np.array(q["row_ids"])[:, None] == np.array(v["row_ids"])[None]
                scores[own] = NO_SCORE
                ids = np.array([NO_ID if x is None else x for x in v["vec_ids"]], dtype=np.int64)
                found = _best(scores, np.broadcast_to(ids, scores.shape), k)
                if q["first"] in lists:
                    _, before = lists[q["first"]]
                    found = _best(*(np.hstack(pair) for pair in zip(before, found)), k)
                lists[q["first"]] = (q, found)
                if len(lists) > 64:
                    yield from map(rows, lists.values())
                    lists.clear()
        yield from map(rows, lists.values())

    def rows(entry: tuple) -> pa.RecordBatch:
        q, (scores, ids) = entry
        real = scores.ravel() != NO_SCORE
        repeat = lambda x: np.repeat(np.array(x, dtype=np.int64), scores.shape[1])[real]
        flat = ids.ravel()[real]
        return pa.RecordBatch.from_arrays([
            pa.array(repeat(q["row_ids"])), pa.array(repeat(q["vec_ids"])),
            pa.array(flat, mask=flat == NO_ID), pa.array(scores.ravel()[real])],
            names=["row", "query_id", "vec_id", "score"])

    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = staged(vectors.where(F.col("embedding").isNotNull() & sound).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
        cells.alias("cells"), F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    queries = staged(_tiles(table.where("asks"), TILE_QUERIES), "query-tiles")
    tiles = staged(_tiles(table, TILE_VECTORS), "vector-tiles")
    # A stated set of queries against all rows: the product pairs tiles, not rows.
    pairs = tiles.select(F.struct("*").alias("v")).crossJoin(queries.select(F.struct("*").alias("q")))
    lists = pairs.mapInArrow(search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    return (lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all embeddings for every vector whose id 50 divides."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
