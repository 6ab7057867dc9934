"""Connected components of a large graph, without gathering any component in one place."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's own edges as stars: each node with the smallest one it is connected to in this task."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [n for n in parent if root(n) != n]
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], names=["high", "low"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every node with a smaller node in its component; the component is its smallest node.

    ``edges`` has two columns of integers. Edges are first contracted within
    tasks. Then each round links larger neighbours of a node to its smallest
    one, and smaller neighbours too, until every component is a star; the
    number of rounds grows with the logarithm of the largest component. The
    edges are written to the checkpoint folder after each round.
    """
    a, b = edges.columns
    stars = edges.where(F.col(a) != F.col(b)).select(F.col(a).cast("long"), F.col(b).cast("long"))
    stars = stars.mapInArrow(_contract, "high long, low long").checkpoint()
    before = None
    while True:
        digest = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == before or not digest[0]:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
        before = digest
        ends = stars.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
        )).alias("e")).select("e.node", "e.other")
        # Rebalanced, so that Spark can split a node with very many neighbours when it joins them.
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("low")).hint("rebalance")
        upper = ends.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()
        least = upper.groupBy("high").agg(F.min("low").alias("least")).hint("rebalance")
        lower = upper.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
        )).alias("e")).select("e.high", "e.low")
        stars = lower.where("high > low").distinct().checkpoint()
