"""Near-duplicate vectors by filters shaped like caps of the unit sphere.

Filters are directions; a vector passes those that it exceeds its cap height
on. Similar vectors pass common filters, so only vectors that meet in a filter
are compared. A filter's direction is a product: a short code word for each
half of the (randomly turned) dimensions. Few code words thus make many
filters, and those that a vector passes follow from its best words for each
half, without a look at all others.

Each vector has its own cap height, which leaves it the same number of filters
as any other. Equal vectors are compared once for all, and a pair that meets in
several filters counts in the first one only, so a large group of copies
doesn't turn into rows for all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.work_folder import written

SIMILARITY = 0.93
BUCKET = 250  # vectors of the largest label that a filter should hold on average
LEAST_WORDS = 16  # for each half of the dimensions
FILTERS_PER_BIT = 3  # filters of a vector, for each bit of the number of words
BLOCK = 2_000  # vectors of a crowded filter that are compared with as many others at a time


def usable_vectors(table: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """(id, label, v) of rows with a label and a vector that has a direction."""
    v = F.col(vector) if table.schema[vector].dataType.simpleString() == "array<float>" else F.col(vector).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), v.alias("v")).where(
        F.col("label").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )


class ProductCode:
    """Filter directions for vectors of some length: pairs of ``words`` code words."""

    def __init__(self, dimensions: int, words: int) -> None:
        random = np.random.default_rng(dimensions)
        self._turn = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
        halves = np.array_split(np.arange(dimensions), 2)
        self._codes = [random.standard_normal((words, len(h))) for h in halves]
        for code in self._codes:
            code /= np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-300)
        self._count = math.ceil(FILTERS_PER_BIT * math.log2(words))
        # The best sums of two falling lists pair places i and j with (i + 1)(j + 1) at most the number wanted.
        places = np.arange(words)
        self._first, self._second = np.nonzero((places[:, None] + 1) * (places + 1) <= self._count)

    def filters(self, unit: np.ndarray) -> np.ndarray:
        """The filters that each row exceeds most, in rising order."""
        turned = unit @ self._turn
        split = self._codes[0].shape[1]
        scores = [part @ code.T for part, code in zip((turned[:, :split], turned[:, split:]), self._codes)]
        order = [np.argsort(-s, axis=1, kind="stable")[:, : self._count] for s in scores]
        best = [np.take_along_axis(s, o, axis=1) for s, o in zip(scores, order)]
        sums = best[0][:, self._first] + best[1][:, self._second]
        chosen = np.argsort(-sums, axis=1, kind="stable")[:, : self._count]
        first = np.take_along_axis(order[0], self._first[chosen], axis=1)
        second = np.take_along_axis(order[1], self._second[chosen], axis=1)
        return np.sort(first * self._codes[0].shape[0] + second, axis=1)


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in doubles."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large or small entries overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_filters(vectors: DataFrame, words: int) -> DataFrame:
    """``vectors`` with the ``filters`` that each passes; vectors of another length have other filters."""
    names, kinds = vectors.columns, [f.dataType.simpleString() for f in vectors.schema.fields]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            lengths = batch["v"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                code = codes.setdefault(int(length), ProductCode(int(length), words))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(list(code.filters(_units(rows["v"]))), pa.list_(pa.int64()))], names=[*names, "filters"]
                )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
    return vectors.mapInArrow(decode, f"{schema}, filters array<long>")


def _compare(similarity: float):
    """A function from the vectors of one filter, or of two of its blocks, to what links them."""
    def compare(rows: pa.Table) -> pa.Table:
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "own"))
        unit = _units(rows["v"].combine_chunks())
        linked = unit @ unit.T >= similarity
        np.fill_diagonal(linked, False)
        if block.min() != block.max():  # those within a block meet elsewhere
            linked &= block[:, None] != block
        busy = np.flatnonzero(linked.any(axis=1))
        linked, ids, copies = linked[np.ix_(busy, busy)], ids[busy], copies[busy]
        if len(busy):
            # A pair that shares an earlier filter is counted there.
            filters = rows["filters"].combine_chunks().take(pa.array(busy)).flatten().to_numpy().reshape(len(busy), -1)
            row, column = np.nonzero(filters < rows["filter"][0].as_py())
            names, at, uses = np.unique(filters[row, column], return_inverse=True, return_counts=True)
            passed = np.zeros((len(busy), len(names)), np.float32)
            passed[row, at] = 1
            passed = passed[:, uses > 1]
            linked &= passed @ passed.T == 0
        group = np.arange(len(busy))
        for i in np.flatnonzero(linked.any(axis=1)):
            others = group[linked[i]]
            if (others != group[i]).any():
                joined = np.zeros(len(busy), bool)
                joined[others] = joined[group[i]] = True
                group[joined[group]] = joined.argmax()
        links = linked @ copies
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "other": ids[group[found]]})

    return compare


def link_vectors(vectors: DataFrame, similarity: float) -> DataFrame:
    """Rows (``id``, ``links``, ``other``) for distinct vectors (``id``, ``label``, ``v``, ``copies``) that have links.

    A vector's links add up over its rows, each copy of another vector counting
    once. ``other`` is a vector that it is linked with, directly or not.
    """
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    words = LEAST_WORDS
    while words * words * BUCKET < largest * FILTERS_PER_BIT * math.log2(words):
        words *= 2
    passed = with_filters(vectors, words).withColumn("length", F.size("v"))
    passed = written(passed, "filters")
    bucket = ["label", "length", "filter"]
    crowded = passed.select("label", "length", F.explode("filters").alias("filter")).groupBy(bucket).agg(
        F.ceil(F.count("*") / BLOCK).alias("parts")
    ).where("parts > 1")
    met = passed.select("*", F.explode("filters").alias("filter")).join(crowded, bucket, "left").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    ).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    met = met.withColumn("low", F.least("own", "block")).withColumn("high", F.greatest("own", "block"))
    return met.select(*bucket, "low", "high", "id", "copies", "v", "filters", "own").groupBy(*bucket, "low", "high").applyInArrow(
        _compare(similarity), "id long, links long, other long"
    )


def group_near_vectors(
    table: DataFrame, similarity: float = SIMILARITY, key: str = "vec_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with equal labels are linked if their cosine is at least
    ``similarity``. ``n_links`` counts the other vectors that one is linked
    with directly, and ``component_id`` is the smallest key that links lead to;
    only that vector is ``kept``. A vector without a label, or one that is NULL,
    empty, zero, or holds NULL or non-finite entries, is linked with nothing,
    and so are vectors of different lengths. Keys are distinct integers.

    At the lowest similarity, filters find all but about one pair in a thousand.
    """
    rows = usable_vectors(table, key, label, vector)
    # Two hashes with different seeds make 128 bits.
    rows = rows.select("*", F.xxhash64(F.lit(1), "v").alias("hash_1"), F.xxhash64(F.lit(2), "v").alias("hash_2"))
    content = ["label", "hash_1", "hash_2"]
    distinct = written(
        rows.groupBy(content).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")), "distinct-vectors"
    )
    links = written(link_vectors(distinct.drop("hash_1", "hash_2"), similarity), "links")
    groups = connected_components(links.select("id", "other"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    # Vectors without copies or links need no more than their own row.
    found = distinct.drop("v").join(counts, "id", "left").join(groups, "id", "left").where("copies > 1 OR links > 0").select(
        *content, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    ).hint("rebalance")  # so that Spark can split a vector that many rows share
    members = rows.drop("v").join(found, content).select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return table.select(F.col(key).alias("id")).join(members, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.cast("long").alias("component_id"), (component == F.col("id")).alias("kept"),
    )
