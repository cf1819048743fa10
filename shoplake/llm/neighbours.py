"""Approximate nearest neighbours by cosine: multiprobe hashing with p-stable projections.

Vectors of unit length are projected on a few random (normal, so 2-stable) directions, and each
projection is cut into cells of one width; a bucket is a combination of cells. A near neighbour's
projections differ from the query's by a normal amount, so each bucket around a query has a
probability of holding it. A query visits the buckets of each table in falling order of that
estimate until they add up to the wanted success, and the vectors there are compared exactly.

The vectors of a full bucket are dealt into blocks, each compared with the bucket's queries on its
own, and only the best few per block go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import erf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import saved

TABLES, PROJECTIONS, CELL = 2, 3, 1.0
EDGE = 3  # cells beyond this many on either side of zero count as the last one
BLOCK_ROWS = 20_000
FOUND = "query_id long, vec_id long, score double"


def _directions(width: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(17)
    return (rng.normal(size=(TABLES, width, PROJECTIONS)),
            rng.uniform(0, CELL, (TABLES, PROJECTIONS)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(unit: np.ndarray, table: int) -> np.ndarray:
    """Positions along the projections, in cells."""
    lines, shifts = _directions(unit.shape[1])
    return (unit @ lines[table] + shifts[table]) / CELL


def _number(cells: np.ndarray) -> np.ndarray:
    side = 2 * EDGE
    return (np.clip(cells, -EDGE, EDGE - 1) + EDGE) @ side ** np.arange(PROJECTIONS)


_ERF = np.vectorize(erf, otypes=[float])


def probes(at: np.ndarray, distance: float, success: float) -> list[np.ndarray]:
    """For each query at these positions, the buckets to visit in one table, likeliest first."""
    edges = np.arange(-EDGE, EDGE + 1).astype(float)
    edges[0], edges[-1] = -np.inf, np.inf
    spread = distance / CELL * np.sqrt(2)
    below = _ERF((edges - at[:, :, None]) / spread) / 2
    chance = np.diff(below, axis=2)  # query, projection, cell
    cells = np.array(list(product(range(2 * EDGE), repeat=PROJECTIONS)))
    likely = np.prod([chance[:, j, cells[:, j]] for j in range(PROJECTIONS)], axis=0)
    order = np.argsort(-likely, axis=1)
    reached = np.cumsum(np.take_along_axis(likely, order, axis=1), axis=1)
    numbers = _number(cells - EDGE)
    return [numbers[o[:np.searchsorted(r, success) + 1]] for o, r in zip(order, reached)]


def _file(queries: bool, distance: float, success: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.array(batch.column(1).to_pylist())
            unit = _unit(vectors)
            for table in range(TABLES):
                at = _cells(unit, table)
                own = (probes(at, distance, success) if queries
                       else _number(np.floor(at).astype(int))[:, None])
                rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
                bucket = np.concatenate(list(own)) + table * (2 * EDGE) ** PROJECTIONS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int32)), *[c.take(pa.array(rows)) for c in
                                                          batch.columns]], ["bucket", "id", "vec"])
    return run


def _nearest(count: int):
    """The best ``count`` of a block's vectors for each of its queries."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"),
                                 "vec_id": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64")})
        rows = rows.sort_values("id")
        ids, own = rows["id"].to_numpy(), _unit(np.stack(rows["vec"].to_numpy()))
        out = []
        for at in range(0, len(queries), 200):
            part = queries.iloc[at:at + 200]
            score = _unit(np.stack(part["vec"].to_numpy())) @ own.T
            score[part["id"].to_numpy()[:, None] == ids] = -np.inf
            # Rounded, so that equal cosines tie in every block and the smaller id goes on.
            best = np.argsort(-np.round(score, 12), axis=1, kind="stable")[:, :count]
            out.append(pd.DataFrame({
                "query_id": np.repeat(part["id"].to_numpy(), best.shape[1]),
                "vec_id": ids[best].ravel(),
                "score": np.take_along_axis(score, best, axis=1).ravel()}))
        found = pd.concat(out)
        return found[np.isfinite(found["score"])]
    return run


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vec) in double precision, without NULL, zero and not finite vectors."""
    vec = F.col(vector_column).cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).alias("id"), vec.alias("vec")).where(
        F.col("id").isNotNull() & finite & F.exists("vec", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, distance: float = 1.1,
            success: float = 0.85) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` nearest vectors found for each query.

    Both inputs come from ``usable`` and have vectors of one width. The score is the cosine; ties
    go to the smaller id, and a query isn't its own neighbour. ``success`` is the chance that a
    table finds a neighbour at ``distance`` (of unit vectors); closer ones are found more often.
    A query whose buckets hold fewer than ``count`` others, as in a small table, is compared with
    all vectors. Rows that repeat an id count once. Without other vectors a query has no rows.
    """
    schema = "bucket int, id long, vec array<double>"
    filed = vectors.mapInArrow(_file(False, distance, success), schema)
    asked = queries.mapInArrow(_file(True, distance, success), schema)
    # At most TABLES * (2 * EDGE) ** PROJECTIONS buckets, whatever the number of vectors.
    blocks = filed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n"))
    filed = filed.join(F.broadcast(blocks), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))

    def best(asked: DataFrame, rows: DataFrame) -> DataFrame:
        """The nearest of ``rows`` in the buckets that each query asks, block by block."""
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        found = (asked.select("bucket", "block", "id", "vec").groupBy("bucket", "block")
                 .cogroup(rows.select("bucket", "block", "id", "vec").groupBy("bucket", "block"))
                 .applyInPandas(_nearest(count), FOUND))
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(
            F.round("score", 12).desc(), "vec_id"))
        return once.withColumn("rank", rank).where(F.col("rank") <= count).select(
            "query_id", "rank", "vec_id", "score")

    found = saved(best(asked.join(F.broadcast(blocks), "bucket"), filed), "neighbours")
    full = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") == count)
    short = queries.join(full, F.col("id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    # The buckets of the first table hold every vector once.
    first = F.col("bucket") < (2 * EDGE) ** PROJECTIONS
    every = {r.bucket: r.n for r in blocks.where(first).collect()}
    asked = short.select("id", "vec", F.explode(F.create_map(
        *[F.lit(x) for pair in every.items() for x in pair])).alias("bucket", "n"))
    return found.join(full, "query_id", "left_semi").union(best(asked, filed.where(first)))
