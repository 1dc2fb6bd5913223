"""Whitened embeddings have unit variance and no covariance; the spectrum behind them is exact."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from snapline.llm import spectrum, whitening


def _plain_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix) by Faddeev and LeVerrier, lowest first."""
    size = len(matrix)
    coefficients, power = [1], np.zeros((size, size), object)
    matrix = np.array(matrix, object)
    for k in range(1, size + 1):
        power = matrix.dot(power) + coefficients[-1] * np.eye(size, dtype=int).astype(object)
        coefficients.append(-int(np.trace(matrix.dot(power))) // k)
    return coefficients[::-1]


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 6).flatmap(lambda size: st.lists(st.lists(st.integers(-3, 3), min_size=size, max_size=size), min_size=size, max_size=size)))
def test_polynomials_equal_a_plain_calculation_modulo_a_prime(matrix):
    expected = _plain_polynomial(matrix)
    for p in (7, 2**31 - 1):
        assert spectrum.polynomial_modulo(np.array(matrix, object), p).tolist() == [c % p for c in expected]


def test_repeated_and_missing_eigenvalues(spark):
    # A block of ones has the eigenvalues 3, 0, 0; the diagonal adds 5 twice and one that is far larger.
    matrix = np.zeros((6, 6), object)
    matrix[:3, :3] = 1
    matrix[range(3, 6), range(3, 6)] = 5, 5, 10**40
    polynomial = spectrum.characteristic_polynomial(spark, matrix)
    assert polynomial == _plain_polynomial(matrix.tolist())
    values = spectrum.largest_roots(polynomial, 16)
    assert [float(v) for v in values] == [1e40, 5.0, 5.0, 3.0]
    vectors = spectrum.eigenvectors(matrix, values)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    assert np.allclose(np.abs(vectors[3, :3]), 1 / math.sqrt(3), atol=1e-15)
    assert np.allclose(vectors[1:3, :3], 0, atol=1e-15)
    assert spectrum.roots_above(polynomial, Fraction(9, 2)) == 3


def test_whitened_vectors_match_a_plain_calculation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 5)) * [3, 2, 1, 0.5, 0.0]).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [math.nan] * 5), (903, [math.inf] * 5)]
    copies = [(1000 + i, rows[0][1]) for i in range(400)]
    table = spark.createDataFrame(rows + odd + copies, "vec_id long, embedding array<double>").selectExpr("*", "1 AS x", "2 AS whitened", "3 AS row")
    done, fitted, error = whitening.whiten(table, 3)
    got = {r["vec_id"]: r for r in done.collect()}
    assert sorted(got) == [i for i, _ in rows] + [i for i, _ in copies] and fitted.count == 300 and error < 1e-12
    x = np.floor(vectors * 64)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    found = np.array([got[i]["whitened"] for i, _ in rows])
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-10)
    assert got[7]["deviation"] == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[7], x.sum(0)))
    assert np.allclose(fitted.explained, values[:-4:-1] / values.sum())


def test_degenerate_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema))[0].collect() == []
    alike, fitted, _ = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25])], schema))
    assert [(r["whitened"], r["deviation"]) for r in alike.collect()] == [([], 0)] * 2 and fitted.count == 1
    assert [r["whitened"] for r in whitening.whiten(spark.createDataFrame([(1, []), (2, None)], schema))[0].collect()] == [[]]
    mixed, fitted, error = whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (3, [3e38, -3e38]), (4, [-3e38, 0.0])], schema))
    assert {len(r["whitened"]) for r in mixed.collect()} == {2} and fitted.count == 4 and error < 1e-6
