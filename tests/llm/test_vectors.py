"""Whitening and near-duplicates of vectors against brute force on made-up vectors."""

import random
from fractions import Fraction

import numpy as np
import pytest
from revlens.llm import cap_filters
from revlens.llm.whitening import characteristic_polynomial, largest_roots, null_vector, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, component int, id long, n_links string"


def table(spark, vectors, labels=None):
    """Vectors with columns whose names clash with results."""
    labels = labels or [1] * len(vectors)
    return spark.createDataFrame([(i, v, lab, 7, 8, "x") for i, (v, lab) in enumerate(zip(vectors, labels))], SCHEMA).repartition(3)


ODD = [None, [], [None, 1.0, 2.0], [float("nan"), 1.0, 2.0], [float("inf"), 1.0, 2.0], [1.0, 2.0]]


def test_whitening_matches_numpy(spark):
    points = np.random.default_rng(1).standard_normal((80, 3)) * [3, 1, 0.3]
    vectors = [*points.tolist(), *ODD, *[points[0].tolist()] * 40]
    x = np.floor(256 * points)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    rows = {(r["vec_id"], r["component"]): r for r in whiten(table(spark, vectors)).collect()}
    assert len(rows) == 120 * 3
    signs = [np.sign(rows[0, c + 1]["whitened"] * white[0, c]) for c in range(3)]
    for (key, component), r in rows.items():
        i = key if key < 80 else 0
        assert r["whitened"] == pytest.approx(signs[component - 1] * white[i, component - 1], abs=1e-9)
        assert r["deviation"] == int(((80 * x[i] - x.sum(axis=0)) ** 2).sum()) and r["n"] == 80
        assert r["explained"] == pytest.approx(values[3 - component] / values.sum()) and r["identity_error"] < 1e-9


def test_nothing_to_whiten(spark):
    assert whiten(table(spark, ODD[:5])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(table(spark, [[1.0]]).where("false")).count() == 0
    flat = whiten(table(spark, [[float(i), 5.0, 1e14 * (i % 2)] for i in range(4)]))
    assert {r["component"] for r in flat.collect()} == {1, 2}


def test_exact_polynomial_with_equal_roots(spark):
    # Eigenvalues 9, 4, 4 and 0, turned by an exact rotation of integers.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn @ np.diag([9, 4, 4, 0]).astype(object) @ turn.T
    polynomial = characteristic_polynomial(spark, matrix)
    want = [Fraction(1)]
    for root in (36, 16, 16, 0):
        want = [a - root * b for a, b in zip([0, *want], [*want, 0])]
    assert polynomial == want
    roots, found = largest_roots(polynomial, 4), []
    assert [round(float(r), 12) for r in roots] == [36, 16, 16]
    for root in roots:
        found.append(null_vector(matrix, root, found))
    v = np.array(found).astype(float)
    assert np.allclose(v @ v.T, np.eye(3)) and np.allclose(v @ matrix.astype(float), v * [[36], [16], [16]])


@pytest.mark.parametrize("block", [2_000, 20])
def test_near_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(cap_filters, "BLOCK", block)
    random.seed(2)
    numbers = np.random.default_rng(2)
    points = numbers.standard_normal((60, 12))
    close = [p + 0.1 * numbers.standard_normal(12) for p in points[:30]]
    crowd = [points[0] + 0.15 * numbers.standard_normal(12) for _ in range(60)]
    vectors = [v.tolist() for v in (*points, *close, *crowd)] + [(3e200 * points[1]).tolist(), [0.0] * 12, *ODD] + [points[2].tolist()] * 30
    labels = [random.choice([1, 1, 1, 2, None]) for _ in vectors]
    whole = [i for i, v in enumerate(vectors) if v and labels[i] and len(v) == 12 and any(v)]
    unit = np.array([np.array(vectors[i]) / max(map(abs, vectors[i])) for i in whole])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.93) & (np.array([labels[i] for i in whole])[:, None] == [labels[i] for i in whole])
    np.fill_diagonal(alike, False)
    links, group = dict.fromkeys(range(len(vectors)), 0), {i: i for i in range(len(vectors))}
    for _ in whole:
        for i, row in zip(whole, alike):
            links[i] = int(row.sum())
            group[i] = min([group[i], *(group[whole[j]] for j in np.flatnonzero(row))])
    for r in cap_filters.group_near_vectors(table(spark, vectors, labels)).collect():
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (links[i], group[i], group[i] == i), i


def test_no_near_vectors(spark):
    assert cap_filters.group_near_vectors(table(spark, ODD)).where("kept AND n_links = 0").count() == len(ODD)
    assert cap_filters.group_near_vectors(table(spark, ODD).where("false")).count() == 0
    assert cap_filters.group_near_vectors(table(spark, [[1.0], [2.0], [-1.0]])).where("n_links = 1").count() == 2
