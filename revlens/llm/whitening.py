"""Whitening of vectors along their principal components, with exact eigenvalues.

Entries become integers, so the sums behind the covariance are exact whatever
the order in which tasks add them. The scatter matrix of these integers has an
integer characteristic polynomial: tasks find it modulo many primes, and the
remainders together give its exact coefficients. All its roots are real, so the
sign changes of its coefficients, shifted by some number, count the roots above
that number. Halving intervals by that count isolates the largest eigenvalues,
however close or equal they are, and a few steps of inverse iteration with many
digits give their vectors.

Only sums over the vectors reach the driver: about half the square of the
dimensions. Its own work grows with the cube of the dimensions, not with rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.work_folder import written

STEPS = 256  # integers for each unit of an entry
DIGITS = 80  # of the numbers that eigenvectors are computed with
ROOT_BITS = 60  # after the binary point of an eigenvalue of the scatter matrix
LIMB = 60  # bits of the lower part in which sums leave a task
LARGEST_PRIME = 1 << 31  # products of two remainders fit into 64 bits


def integer_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(``key``, ``x``) of every row whose entries are finite numbers that fit into a long once multiplied."""
    steps = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * STEPS))
    usable = F.forall(F.col(vector).cast("array<double>"), lambda c: c.isNotNull() & (F.abs(c * STEPS) < float(1 << 63)))
    return table.where(F.col(vector).isNotNull() & usable).select(key, steps.cast("array<long>").alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _product(x: np.ndarray) -> np.ndarray:
    """The exact xᵀx of integers, as Python integers."""
    if float(np.abs(x).max(initial=0)) ** 2 * len(x) < 1 << 53:
        x = x.astype(np.float64)  # all sums are exact in doubles too, and much faster
        return (x.T @ x).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.T @ x


def exact_sums(fit: DataFrame, dimensions: int) -> np.ndarray:
    """The product of all rows, each with a 1 before it, with itself: count, sums and products of the entries."""
    upper = np.triu_indices(dimensions + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            if batch.num_rows:
                total += _product(np.insert(_matrix(batch["x"]), 0, 1, axis=1))
        values = total[upper]
        parts = [[Decimal(v >> LIMB) for v in values], [Decimal(v & ((1 << LIMB) - 1)) for v in values]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), *(pa.array(p, pa.decimal128(38, 0)) for p in parts)],
            names=["i", "j", "high", "low"],
        )

    sums = fit.mapInArrow(add, "i int, j int, high decimal(38,0), low decimal(38,0)")
    found = np.zeros((dimensions + 1, dimensions + 1), object)
    for r in sums.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        found[r["i"], r["j"]] = found[r["j"], r["i"]] = (int(r["high"]) << LIMB) + int(r["low"])
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of det(t - matrix) modulo a prime, constant first, by reduction to Hessenberg form."""
    h, size = np.array(matrix % prime, np.int64), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % prime).sum(axis=1)) % prime
    # Row k holds the polynomial of the leading k rows and columns.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    chain = np.empty(0, np.int64)  # products of entries below the diagonal, from each column to this one
    for k in range(size):
        chain = np.append(chain * h[k, k - 1] % prime, 1) if k else np.ones(1, np.int64)
        weights = h[: k + 1, k] * chain % prime
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % prime).sum(axis=0)) % prime
    return leading[size].tolist()


def _primes(count: int) -> list[int]:
    """The largest primes below ``LARGEST_PRIME``."""
    small = np.ones(math.isqrt(LARGEST_PRIME) + 1, bool)
    small[:2] = False
    for i in range(2, math.isqrt(len(small)) + 1):
        small[i * i :: i] = False
    divisors, found, candidate = np.flatnonzero(small), [], LARGEST_PRIME - 1
    while len(found) < count:
        if (candidate % divisors).all():
            found.append(candidate)
        candidate -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix), constant first, for integers without negative eigenvalues.

    Tasks work modulo one prime each. No coefficient exceeds (1 + trace / size) ** size.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    bits = size * (trace // size + 2).bit_length() + 2
    primes = _primes(bits // (LARGEST_PRIME.bit_length() - 2) + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(found, pa.list_(pa.int64()))], names=["prime", "rest"])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    frame = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    modulus, total = math.prod(primes), [0] * (size + 1)
    for prime, rest in frame.mapInArrow(reduce, "prime long, rest array<long>").collect():
        others = modulus // prime
        unit = others * pow(others, -1, prime)
        total = [t + r * unit for t, r in zip(total, rest)]
    lifted = [t % modulus for t in total]
    return [t - modulus if 2 * t > modulus else t for t in lifted]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots of a polynomial with real roots only are larger, equal ones counted each."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += bound * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest positive roots, falling, of a polynomial with real roots only; fewer if it has fewer."""
    size = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (size - i)) for i, c in enumerate(polynomial)]
    top, found = abs(scaled[size - 1]) + 1, []
    for rank in range(1, min(count, roots_above(scaled, 0)) + 1):
        low, high, above_low, above_high = 0, top, size, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # alone: the sign at one place tells on which side it is
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = above_high + ((value > 0) == (above_high % 2 == 1)) if value else above_high
            else:
                above = roots_above(scaled, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        with localcontext(prec=DIGITS):
            found.append(Decimal(high) / (1 << ROOT_BITS))
    return found


def null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray]) -> np.ndarray:
    """A unit vector that ``matrix`` only stretches, by ``root``, at right angles to ``others``."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        a = np.array([[Decimal(v) for v in row] for row in matrix.tolist()], object)
        a[np.diag_indices(size)] -= root
        least = max(root, Decimal(1)).scaleb(-DIGITS // 2)  # stands for a pivot that should be zero
        order, factors = [], []
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            if abs(a[k, k]) < least:
                a[k, k] = least
            factor = a[k + 1 :, k] / a[k, k]
            a[k + 1 :, k:] -= factor[:, None] * a[k, k:]
            order.append(pivot)
            factors.append(factor)
        v = np.array([Decimal(int(i)) for i in np.random.default_rng(3).integers(1, 1000, size)], object)
        for _ in range(4):
            for k, pivot in enumerate(order):
                v[[k, pivot]] = v[[pivot, k]]
                v[k + 1 :] -= factors[k] * v[k]
            for k in reversed(range(size)):
                v[k] = (v[k] - a[k, k + 1 :] @ v[k + 1 :]) / a[k, k]
            for _ in range(2):
                v = v / (v @ v).sqrt()
                for other in others:
                    v = v - (v @ other) * other
            v = v / (v @ v).sqrt()
    return v


class Components(NamedTuple):
    """What whitening needs to know: ``axes`` are columns, already divided by the root of their eigenvalue."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: list[float]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``, exact: 64-bit integers if their squares fit too, else Python integers."""
        largest = float(np.abs(x).max(initial=0)) * self.count + float(max(map(abs, self.sums)))
        if largest**2 * x.shape[1] < 1 << 62:
            return x * self.count - self.sums.astype(np.int64)
        return x.astype(object) * self.count - self.sums


def find_components(fit: DataFrame, dimensions: int, most: int) -> Components:
    """Up to ``most`` components with positive variance of the integer vectors ``x``."""
    products = exact_sums(fit, dimensions)
    count, sums = products[0, 0], products[0, 1:]
    scatter = count * products[1:, 1:] - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, scatter), most) if trace else []
    vectors: list[np.ndarray] = []
    for root in roots:
        vectors.append(null_vector(scatter, root, vectors))
    with localcontext(prec=DIGITS):
        axes = [[float(c / root.sqrt()) for c in v] for v, root in zip(vectors, roots)]
        explained = [float(root / trace) for root in roots]
    return Components(count, sums, np.array(axes).reshape(-1, dimensions).T, explained)


def identity_error(fit: DataFrame, found: Components) -> float:
    """Largest absolute entry of the covariance of the whitened ``fit``, less the identity."""
    size = len(found.explained)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                white = found.deviations(_matrix(batch["x"])).astype(float) @ found.axes
                total += white.T @ white
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total.ravel())], names=["at", "value"])

    covariance = np.zeros(size * size)
    for at, value in fit.mapInArrow(multiply, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        covariance[at] = value / found.count
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0))


def whiten(table: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector along the principal components, scaled to unit variance.

    An entry c counts as floor(256 c). Components are fitted on the distinct
    vectors of integers, so copies carry no weight, and numbered from 1 by
    falling variance. Returns for each row and component ``key``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean, times n squared, exact; NULL beyond 38 digits),
    ``whitened``, ``explained`` (share of all variance) and
    ``identity_error``, which tells how far the covariance of the fitted
    vectors' results is from the identity.

    Rows whose vector is NULL, empty, or holds NULL, non-finite or enormous
    entries (2**55 or more) are left out, as are vectors of a length other
    than the commonest (the smallest of equally common ones). Components
    without variance are left out too, so a table with fewer than two distinct
    vectors gives no rows. Rows with equal keys are all returned.
    """
    rows = integer_vectors(table, key, vector)
    schema = (
        "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    lengths = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count()
    length = (lengths.orderBy(F.desc("count"), "length").first() or [None])[0]
    rows = rows.where(F.size("x") == F.lit(length))
    found, error = Components(0, np.zeros(0), np.zeros((0, 0)), []), 0.0
    if length:
        fit = written(rows.select("x").distinct(), "distinct-vectors")
        found = find_components(fit, length, components)
        error = identity_error(fit, found)
    size = len(found.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not size:
                continue
            away = found.deviations(_matrix(batch["x"]))
            white, squares = away.astype(float) @ found.axes, (away * away).sum(axis=1)
            squares = pa.array([Decimal(s) if s < 10**38 else None for s in squares.tolist()], pa.decimal128(38, 0))
            count = batch.num_rows * size
            again = pa.array(np.repeat(np.arange(batch.num_rows), size))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(again), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                pa.array([found.count] * count, pa.int64()), squares.take(again), pa.array(white.ravel()),
                pa.array(np.tile(found.explained, batch.num_rows)), pa.array([error] * count, pa.float64()),
            ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(project, f"`{key}` {kind}, {schema}")
