"""Exact k-nearest neighbours of every vector among all others, by Euclidean distance.

Some vectors are taken as pivots, and each vector belongs to the cell of its nearest pivot. Cells
are dealt into blocks of bounded size, each packed into one row. A vector's k-th nearest in its own
block bounds how far its neighbours can be, and the triangle inequality bounds how near another
cell's vectors can be, so most blocks are ruled out for each other where vectors form groups. A block
meets those that are left for it, a few at a time, in one group of a cogrouped ``applyInPandas``.
There a matrix product gives all distances, right but for rounding; those that may be among a query's
k best are computed again exactly. The result is exact, no task holds more than a few blocks, and no
all-pairs table is made. Where vectors form no groups at all, every pair of blocks is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import new_run_dir

CANDIDATE_SCHEMA = "query_id BIGINT, neighbor_id BIGINT, distance DOUBLE"
MAX_PIVOTS = 1024  # about so many at most, whatever the number of vectors
HUGE = 1e100  # the square of a larger component may be infinite
BLOCK_ROWS = 2048, 16384  # vectors of a block, for few vectors and for many
BLOCKS_AT_ONCE = 8  # that meet one block in a task


def valid_vectors(df: DataFrame, id_col: str, vec_col: str, dim: int) -> DataFrame:
    """Rows whose vector is non-NULL, of length ``dim``, without NULL or NaN; one per id."""
    vec = F.col(vec_col)
    ok = (vec.isNotNull() & (F.size(vec) == dim)
          & ~F.exists(vec, lambda x: x.isNull() | F.isnan(x)))
    return (df.where(ok & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), vec.cast("array<double>").alias("vec"))
            .dropDuplicates(["id"]))


def _matrix(vectors) -> np.ndarray:
    return np.vstack(list(vectors)).astype(np.float64)


def _distances(queries: np.ndarray, items: np.ndarray, chunk: int = 64
               ) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the first query, distances to all items), for a few queries at a time."""
    for start in range(0, len(queries), chunk):
        diff = queries[start:start + chunk, None, :] - items[None, :, :]
        dist = np.sqrt(np.einsum("qid,qid->qi", diff, diff))
        dist[np.isnan(dist)] = np.inf  # infinite in the same place
        yield start, dist


def _squares(queries: np.ndarray, items: np.ndarray, cells: int = 1 << 20
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first query, squared distances to all items, how far each query's may be off
    by rounding), for some queries at a time. Components are below ``HUGE``."""
    own, others = (np.einsum("id,id->i", v, v) for v in (queries, items))
    slack = 8 * (queries.shape[1] + 8) * np.finfo(float).eps * (own + others.max())
    step = max(1, cells // len(items))
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        squares = (-2 * queries[part]) @ items.T
        squares += others
        squares += own[part, None]
        yield start, squares, slack[part]


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The value at place k, from 0, of each row: the k-th best where the row's own is among them."""
    if values.shape[1] <= k:
        return np.full(len(values), np.inf)
    return np.partition(values, k, axis=1)[:, k]


def _packed(block: pd.DataFrame) -> pd.DataFrame:
    """A block as one row. Vectors that are single precision anyway are kept as such."""
    vecs = _matrix(block["vec"])
    with np.errstate(over="ignore"):
        single = vecs.astype(np.float32)
    vecs = single if (single == vecs).all() else vecs
    return pd.DataFrame({"block": block["block"].iloc[:1], "cell": block["cell"].iloc[:1],
                         "ids": [block["id"].to_numpy(np.int64).tobytes()],
                         "vecs": [vecs.tobytes()], "width": [vecs.itemsize]})


def _unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row.ids, np.int64)
    return ids, np.frombuffer(row.vecs, f"f{row.width}").reshape(len(ids), -1).astype(np.float64)


def _to_pivots(vecs: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to all pivots, fast, and right to about 1e-7 of the longest vector."""
    squares = (vecs ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vecs @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame, count: int, wanted: int) -> np.ndarray:
    """About ``wanted`` of the ``count`` vectors, picked by the hash of their id."""
    picked = vectors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // wanted))) == 0)
    rows = picked.select("vec").collect() or vectors.select("vec").head(1)
    pivots = np.unique(_matrix(r.vec for r in rows), axis=0)
    usable = (np.abs(pivots) < HUGE).all(1)
    return pivots[usable] if usable.any() else np.zeros((1, pivots.shape[1]))


def _place(pivots: np.ndarray):
    """Adds each vector's cell and its distance from the pivot there. Vectors with huge or
    infinite components have a cell of their own, which is never ruled out."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            vecs = _matrix(batch["vec"])
            far = ~(np.abs(vecs) < HUGE).all(1)
            dist = _to_pivots(np.where(far[:, None], 0, vecs), pivots)
            yield batch.assign(cell=np.where(far, len(pivots), dist.argmin(1)),
                               reach=np.where(far, np.inf, dist.min(1)))
    return run


def _blocks_in_reach(k: int, pivots: np.ndarray, cells: dict[int, tuple[int, float]]):
    """For a block, all blocks that may hold one of the k nearest of any of its vectors."""
    reach = np.array([cells.get(c, (0, 0.0))[1] for c in range(len(pivots))])
    length = np.sqrt((pivots ** 2).sum(1)).max()

    def run(block: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        vecs, own = _unpacked(row)[1], int(row.cell)
        open_cells = np.ones(len(pivots) + 1, bool)
        if own < len(pivots) and len(vecs) > k:
            # A vector is its own nearest, so the k-th other one comes at place k.
            bound = np.sqrt(np.concatenate([_kth(squares, k) + off for _, squares, off
                                            in _squares(vecs, vecs)]))[:, None]
            dist = _to_pivots(vecs, pivots)
            least = dist - reach
            # Vectors of another cell lie beyond the plane halfway between the two pivots.
            between = _to_pivots(pivots[own:own + 1], pivots)[0]
            apart = between > 1e-3 * length
            least[:, apart] = np.maximum(least[:, apart], (
                dist[:, apart] ** 2 - dist[:, own:own + 1] ** 2) / (2 * between[apart]))
            slack = 1e-6 * (length + reach + np.sqrt((vecs ** 2).sum(1)).max())
            open_cells[:-1] = (least - slack <= bound).any(0)
            open_cells[own] = True
        others = [(c << 32) + part for c, (parts, _) in cells.items() if open_cells[c]
                  for part in range(parts)]
        return pd.DataFrame({"query_block": row.block, "item_block": others,
                             "part": np.arange(len(others)) // BLOCKS_AT_ONCE})
    return run


def _k_best(k: int, query: np.ndarray, ids: np.ndarray, dist: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, distance, place from 0) of each query's k nearest items, in order."""
    order = np.lexsort((ids, dist, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < k
    order = order[best]
    return query[best], ids[order], dist[order], place[best]


def _candidates(k: int, queries: np.ndarray, items: np.ndarray, limit: np.ndarray
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, item, distance) of all pairs that may be among a query's k best, some queries at a
    time. ``limit`` is the distance of the k-th best that each query has so far."""
    if not ((np.abs(queries) < HUGE).all() and (np.abs(items) < HUGE).all()):
        for start, dist in _distances(queries, items):
            least = np.minimum(limit[start:start + len(dist)], _kth(dist, k))
            query, item = np.nonzero(dist <= least[:, None])
            yield query + start, item, dist[query, item]
        return
    for start, squares, slack in _squares(queries, items):
        least = limit[start:start + len(squares)] ** 2
        if np.isinf(least).any():
            least = np.minimum(least, _kth(squares, k) + slack)
        query, item = np.nonzero(squares <= (least + slack)[:, None])
        dist = np.empty(len(query))
        for i in range(0, len(query), 1 << 16):
            part = slice(i, i + (1 << 16))
            diff = queries[start + query[part]] - items[item[part]]
            dist[part] = np.sqrt(np.einsum("id,id->i", diff, diff))
        yield query + start, item, dist


def _block_top_k(k: int):
    """Each query's k best among the items of a few blocks."""
    def run(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        q_ids, q_vecs = _unpacked(next(queries.itertuples()))
        query, ids, dist = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for row in items.itertuples():
            i_ids, i_vecs = _unpacked(row)
            limit = np.full(len(q_ids), np.inf)
            if len(query):
                query, ids, dist, place = _k_best(k, query, ids, dist)
                limit[query[place == k - 1]] = dist[place == k - 1]
            found = [(query, ids, dist)]
            for q, i, d in _candidates(k, q_vecs, i_vecs, limit):
                other = i_ids[i] != q_ids[q]  # not its own neighbour
                found.append(_k_best(k, q[other], i_ids[i[other]], d[other])[:3])
            query, ids, dist = map(np.concatenate, zip(*found))
        query, ids, dist, _ = _k_best(k, query, ids, dist)
        return pd.DataFrame({"query_id": q_ids[query], "neighbor_id": ids, "distance": dist})
    return run


def block_pairs(vectors: DataFrame, k: int, block_rows: int | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """The packed blocks, and the pairs (query_block, item_block) to be compared. Pairs with the same
    query_block and ``part`` are for one task."""
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    count = vectors.count()
    few, many = BLOCK_ROWS
    block_rows = block_rows or min(many, max(few, math.ceil(count / 8)))
    pivots = (choose_pivots(vectors, count, min(MAX_PIVOTS, math.ceil(count / block_rows)))
              if count else np.zeros((1, 1)))
    vectors.mapInPandas(_place(pivots), "id BIGINT, vec ARRAY<DOUBLE>, cell BIGINT, reach DOUBLE"
                        ).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("parts"),
                                       F.max("reach").alias("reach"))
    cells = {r.cell: (r.parts, r.reach) for r in sizes.collect()}  # one row for each pivot
    placed = placed.join(F.broadcast(sizes.select("cell", "parts")), "cell").select(
        "id", "vec", "cell", (F.shiftleft("cell", 32) + F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
        .alias("block"))
    placed.groupBy("block").applyInPandas(
        _packed, "block BIGINT, cell BIGINT, ids BINARY, vecs BINARY, width INT"
    ).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.groupBy("block").applyInPandas(
        _blocks_in_reach(k, pivots, cells), "query_block BIGINT, item_block BIGINT, part BIGINT"
    ).write.parquet(f"{folder}/pairs")
    return blocks.drop("cell"), spark.read.parquet(f"{folder}/pairs")


def exact_top_k(vectors: DataFrame, k: int = 5, block_rows: int | None = None) -> DataFrame:
    """(query_id, rank, neighbor_id, distance) for the k nearest other vectors of each vector;
    ties by neighbor_id. ``vectors`` has columns id and vec (array<double>)."""
    blocks, pairs = block_pairs(vectors, k, block_rows)
    task = ["query_block", "part"]
    queries, items = (
        wanted.join(blocks.select(F.col("block").alias(side),
                                  *[F.col(c).alias(c) for c in ("ids", "vecs", "width")]), side)
        .select(*[F.col(c).alias(c) for c in (*task, "ids", "vecs", "width")])
        for wanted, side in ((pairs.select(*task).distinct(), "query_block"), (pairs, "item_block")))
    candidates = (queries.groupBy(*task).cogroup(items.groupBy(*task))
                  .applyInPandas(_block_top_k(k), CANDIDATE_SCHEMA))
    ranked = candidates.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")))
    return (ranked.where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id",
                    "distance"))
