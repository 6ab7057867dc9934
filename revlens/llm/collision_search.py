"""Nearest neighbours by counting collisions on single projections.

Vectors are dealt into blocks. In a block, each of several projections keeps
the vectors sorted by their value on it. A query looks at a window around its
own value in every one of these arrays; a vector inside many windows is
probably near. Windows are widened step by step, as if the vectors were hashed
anew with a larger radius, until enough vectors have reached the collision
threshold. Only those are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_BLOCKS = 24  # so that a small table uses several tasks too
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000
PROJECTIONS = 64
THRESHOLD = 0.66  # share of the projections on which a vector must collide
VERIFIED_SHARE = 0.12  # windows widen until so many of a block's vectors reached the threshold
FIRST_WIDTH, WIDENING = 1.1, 1.06  # half a window in standard deviations of the block's values, and its growth


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows as (id, v) whose vector has no NULL or non-finite component and isn't NULL, empty or zero."""
    v = F.col(vector).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(F.col(key).alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0)
    )


def directions(dimensions: int, count: int = PROJECTIONS) -> np.ndarray:
    """Random directions as columns, at right angles to each other as far as the dimensions allow."""
    random, found = np.random.default_rng(11), []
    while sum(f.shape[1] for f in found) < count:
        found.append(np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0])
    return np.hstack(found)[:, :count]


class CollisionIndex:
    """Sorted projections of the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, longest: float) -> None:
        # Another component makes all vectors equally long; then the nearest have the largest inner product.
        rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
        self._directions = directions(vectors.shape[1] + 1)
        values = np.hstack([vectors, rest[:, None]]) @ self._directions
        self._order = np.argsort(values, axis=0).T.copy()
        self._sorted = np.take_along_axis(values, self._order.T, axis=0).T.copy()
        self._spread = float(values.std()) or 1.0
        self._count, self._longest = len(vectors), longest

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[int, np.ndarray]]:
        """Number of each query, and the rows that collide with it often enough.

        There are at least ``wanted`` of them if the index has as many.
        """
        scale = self._longest / np.linalg.norm(queries, axis=1, keepdims=True)
        values = (queries * scale @ self._directions[:-1]).T
        wanted = min(self._count, wanted + int(VERIFIED_SHARE * self._count))
        collisions = np.zeros((len(queries), self._count), np.int16)
        low = high = self._places(values, "left")
        open_queries, width = range(len(queries)), FIRST_WIDTH * self._spread
        while open_queries:
            left, right = self._places(values - width, "left"), self._places(values + width, "right")
            still_open = []
            for q in open_queries:
                # Only what the wider window adds is counted.
                spans = zip(self._order, left[q], low[q], high[q], right[q])
                new = np.concatenate([part for o, a, b, c, d in spans for part in (o[a:b], o[c:d])])
                collisions[q] += np.bincount(new, minlength=self._count).astype(np.int16)
                found = np.flatnonzero(collisions[q] >= THRESHOLD * PROJECTIONS)
                if len(found) >= wanted:
                    yield q, found
                else:
                    still_open.append(q)
            open_queries, low, high, width = still_open, left, right, width * WIDENING

    def _places(self, values: np.ndarray, side: str) -> list[list[int]]:
        """For each query, where its values belong in the sorted arrays."""
        return np.array([np.searchsorted(s, v, side) for s, v in zip(self._sorted, values)]).T.tolist()


def nearest_vectors(
    table: DataFrame, queries: DataFrame, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row of ``queries``, the rows of ``table`` with the largest inner product, its own id left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id. Vectors that are NULL, zero, or hold NULL or non-finite
    components take no part, nor do those of a length other than the commonest
    in ``table`` (the smallest of equally common ones). Blocks of vectors meet blocks of queries, so no task holds more
    than a block of each.
    """
    rows, asked = usable_vectors(table, key, vector), usable_vectors(queries, key, vector)
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    lengths = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("count"), F.sqrt(F.max(squares)))
    size, count, longest = lengths.orderBy(F.desc("count"), "size").first() or (None, 0, None)
    vector_blocks = max(LEAST_BLOCKS, math.ceil(count / BLOCK_VECTORS))
    query_blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return frame.where(F.size("v") == F.lit(size)).select(
            "id", "v", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            ids, data = vectors["id"].to_numpy(), _matrix(vectors)
            index = CollisionIndex(data, longest)
            query_ids, asked = queries["id"].to_pylist(), _matrix(queries)
            for q, near in index.candidates(asked, neighbours + 1):
                query_id, query = query_ids[q], asked[q]
                near = near[ids[near] != query_id]
                scores = (data[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:neighbours]
                found["query_id"] += [query_id] * len(best)
                found["id"] += ids[near][best].tolist()
                found["score"] += scores[best].tolist()
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "id": pa.array(found["id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})

    pairs = dealt(rows, "a", vector_blocks, "b", query_blocks).groupBy("a", "b").cogroup(
        dealt(asked, "b", query_blocks, "a", vector_blocks).groupBy("a", "b")
    ).applyInArrow(search, "query_id long, id long, score double")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _matrix(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
