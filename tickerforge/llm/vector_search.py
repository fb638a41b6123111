"""Exact top-k search by inner product with ball trees.

The vectors are read in shards. Each shard gets a ball tree, whose nodes
bound the inner product of everything below them. Nodes are visited from the
highest bound down, and only for queries whose k-th best score so far the
bound still reaches. That score is shared: it starts from a sample for each
query and is carried from shard to shard.

Queries are taken in blocks of bounded size that are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.session import materialize, run_path, ship_package

SHARD_ROWS = 20_000
LEAF_ROWS = 256
QUERY_BLOCK = 10_000
SAMPLE_ROWS = 1_000


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Split at the median along the line between two distant points."""
    held = vectors[rows]
    centre = held.mean(axis=0)
    distance = np.sqrt(((held - centre) ** 2).sum(axis=1))
    parts = ()
    if len(rows) > LEAF_ROWS and distance.max() > 0:
        far = held[distance.argmax()]
        other = held[((held - far) ** 2).sum(axis=1).argmax()]
        order = np.argsort(held @ (other - far), kind="stable")
        half = len(rows) // 2
        parts = build_tree(vectors, rows[order[:half]]), build_tree(vectors, rows[order[half:]])
    return Ball(centre, float(distance.max()), rows, parts)


class TopK:
    """Best scores of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray):
        self.query_ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors ** 2).sum(axis=1))
        self.least = least.astype(np.float64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        root = build_tree(vectors, np.arange(len(ids)))
        queue, number = [(0.0, 0, root)], 1
        while queue:
            _, _, ball = heappop(queue)
            active = np.flatnonzero(self.bound(ball) >= self.least)
            if not len(active):
                continue
            if not ball.parts:
                for start in range(0, len(ball.rows), LEAF_ROWS):
                    self.add(active, ids[ball.rows[start:start + LEAF_ROWS]], vectors[ball.rows[start:start + LEAF_ROWS]])
            for part in ball.parts:
                heappush(queue, (-float(self.bound(part).max()), number, part))
                number += 1

    def bound(self, ball: Ball) -> np.ndarray:
        """No vector in the ball scores higher; one is added for rounding."""
        return self.vectors @ ball.centre + self.norms * ball.radius * (1 + 1e-9) + 1

    def add(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[active] @ vectors.T
        scores[self.query_ids[active][:, None] == ids[None, :]] = -np.inf
        better = (scores >= self.least[active][:, None]).any(axis=1)
        active, scores = active[better], scores[better]
        all_scores = np.concatenate([self.scores[active], scores], axis=1)
        all_ids = np.concatenate([self.ids[active], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :self.k]
        self.scores[active] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[active] = np.take_along_axis(all_ids, order, axis=1)
        self.least[active] = np.maximum(self.least[active], self.scores[active, -1])


def quantise(vectors: DataFrame, column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of every component.

    Leaves out vectors that are null, empty or hold a component that is null,
    NaN or infinite, and rows without an id.
    """
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null").where(F.size(column) > 0).where(usable)
            .select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` with whole numbers; products
    are exact below 2**53. A query is compared with vectors of its own
    dimension, except those with its id. Repeated query rows count once; of
    different vectors with one id, the smallest is asked. The ids of
    ``vectors`` must be unique. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    first = vectors.select("vec_id", "vector").take(SAMPLE_ROWS)
    sample = pa.table({"vec_id": pa.array([r.vec_id for r in first], pa.int64()),
                       "vector": pa.array([r.vector for r in first], pa.list_(pa.float64()))})
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = 1 + queries.count() // QUERY_BLOCK
    found = []
    for block in range(blocks):
        # A bounded block: about QUERY_BLOCK vectors.
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(_by_dimension(asked, sample, k))
        part = vectors.select("vec_id", "vector").mapInArrow(_search(shared, k), "query_id long, vec_id long, score long")
        found.append(materialize(part, run_path(spark, "nearest-vectors")) if blocks > 1 else part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(lists: pa.Array, dimension: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _split(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dimension, ids, matrix) of the rows of each dimension."""
    sizes = pc.list_value_length(table.column("vector"))
    for dimension in pc.unique(sizes).to_pylist():
        rows = table.filter(pc.equal(sizes, dimension)).combine_chunks()
        vectors = pa.concat_arrays(rows.column("vector").chunks)
        yield dimension, rows.column("vec_id").to_numpy().astype(np.int64), _matrix(vectors, dimension)


def _by_dimension(asked: pa.Table, sample: pa.Table, k: int) -> dict:
    """Queries by dimension, with a first k-th score from a sample of the vectors."""
    result, candidates = {}, {dimension: rows for dimension, *rows in _split(sample)}
    for dimension, ids, vectors in _split(asked):
        best = TopK(ids, vectors, k, np.full(len(ids), -np.inf))
        if dimension in candidates:
            found, held = candidates[dimension]
            for start in range(0, len(found), LEAF_ROWS):
                best.add(np.arange(len(ids)), found[start:start + LEAF_ROWS], held[start:start + LEAF_ROWS])
        result[dimension] = ids, vectors, best.least
    return result


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {dimension: TopK(ids, vectors, k, least) for dimension, (ids, vectors, least) in shared.value.items()}
        held, rows = [], 0

        def search() -> None:
            for dimension, ids, vectors in _split(pa.Table.from_batches(held)):
                if dimension in best:
                    best[dimension].search(ids, vectors)

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SHARD_ROWS:
                search()
                held, rows = [], 0
        if rows:
            search()
        for top in best.values():
            # k vectors reach the bound, so what lies below it is in no result.
            real = np.isfinite(top.scores) & (top.scores >= top.least[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.broadcast_to(top.query_ids[:, None], real.shape)[real]), pa.array(top.ids[real]),
                 pa.array(top.scores[real].astype(np.int64))], ["query_id", "vec_id", "score"])
    return run
