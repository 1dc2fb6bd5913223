"""Eigenvalues and eigenvectors of a positive semidefinite matrix of integers, from its exact characteristic polynomial."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bits to which an eigenvalue is found, and decimal digits in which its eigenvector is computed.
ROOT_BITS, DIGITS = 128, 70


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2^32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes(least_product: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds a number."""
    found, product, n = [], 1, 2**31 - 1
    while product <= least_product:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2^31, lowest first.

    Similarity steps bring the matrix to Hessenberg form, with zeros below its first subdiagonal; the
    polynomials of its leading blocks then follow from each other.
    """
    size = len(matrix)
    h = (matrix % p).astype(np.int64)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % p).sum(0)) % p
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), lowest first, of a positive semidefinite matrix of Python integers.

    Spark tasks compute them modulo different primes; together these determine each coefficient. Their number
    depends on the size of the matrix and the length of its entries.
    """
    size = len(matrix)
    most = (int(np.trace(matrix)) // size + 2) ** size  # no coefficient is larger, as no eigenvalue is negative
    moduli = primes(2 * most)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "remainders"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in moduli], "prime long").repartition(tasks).mapInArrow(remainders, "prime long, remainders array<long>")
    total, modulus = np.array([0] * (size + 1), object), 1
    for prime, values in rows.collect():
        total = total + modulus * ((np.array(values, object) - total) * pow(modulus, -1, prime) % prime)
        modulus *= prime
    return [int(c) - modulus if c > modulus // 2 else int(c) for c in total]


def _scaled(polynomial: list[int], at: Fraction) -> tuple[list[int], int]:
    """Coefficients of a positive multiple of the polynomial in ``x * denominator``, highest first, and the numerator."""
    coefficients, factor = [], 1
    for c in reversed(polynomial):
        coefficients.append(c * factor)
        factor *= at.denominator
    return coefficients, at.numerator


def roots_above(polynomial: list[int], at: Fraction) -> int:
    """How many roots exceed ``at``, repeated ones counted as often: all must be real.

    By Descartes' rule, which is exact for such polynomials, they are the sign changes after a shift by ``at``.
    """
    row, shift = _scaled(polynomial, at)
    shifted = []
    while row:
        for i in range(1, len(row)):
            row[i] += shift * row[i - 1]
        shifted.append(row.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _is_positive(polynomial: list[int], at: Fraction) -> bool:
    coefficients, numerator = _scaled(polynomial, at)
    value = 0
    for c in coefficients:
        value = value * numerator + c
    return value > 0


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots, falling, repeated ones as often; each within ``2^-ROOT_BITS`` of its value.

    Intervals are halved until each holds one root, by counts, and then by the polynomial's sign.
    """
    top = Fraction(1 << max(abs(c) for c in polynomial).bit_length())
    pending, found = [(Fraction(0), top, roots_above(polynomial, Fraction(0)), 0)], []
    while pending and len(found) < count:
        low, high, above_low, above_high = pending.pop()
        if above_low == above_high:
            continue
        inside = above_low - above_high
        if (high - low) * (1 << ROOT_BITS) <= high:
            found += [(low + high) / 2] * inside
            continue
        middle = _middle(low, high)
        if inside == 1:
            rises = above_high % 2 == 0  # the polynomial is positive above its largest root
            if _is_positive(polynomial, middle) == rises:
                pending.append((low, middle, above_low, above_high))
            else:
                pending.append((middle, high, above_low, above_high))
            continue
        above = roots_above(polynomial, middle)
        pending += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def _middle(low: Fraction, high: Fraction) -> Fraction:
    """A number between, about as many times the one as the other is of it if they are far apart."""
    if high > 4 * max(low, Fraction(1, 4)):
        bits = (max(int(low), 1).bit_length() + int(high).bit_length()) // 2
        if low < 1 << bits < high:
            return Fraction(1 << bits)
    return (low + high) / 2


def eigenvectors(matrix: np.ndarray, values: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors for eigenvalues of a symmetric matrix of Python integers, one a row, at right angles.

    Inverse iteration: ``matrix - value`` is nearly singular, so the solution for any right-hand side lies in its
    null space. Repeated eigenvalues get vectors from different right-hand sides.
    """
    found: list[np.ndarray] = []
    with localcontext(Context(prec=DIGITS)):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        for value in values:
            shifted = exact.copy()
            shifted[np.diag_indices(len(matrix))] -= Decimal(value.numerator) / Decimal(value.denominator)
            # Any numbers will do that differ from vector to vector and aren't zero.
            vector = np.array([Decimal(1 + (i + 1) * (7 + 2 * len(found)) % 101) for i in range(len(matrix))], object)
            for _ in range(2):
                vector = _unit(_solve(shifted, vector), found)
            found.append(vector)
    return np.array(found, object).astype(float).reshape(len(found), len(matrix))


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    vector = vector / max(abs(v) for v in vector)
    for _ in range(2):
        for other in others:
            vector = vector - other * vector.dot(other)
    return vector / vector.dot(vector).sqrt()


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchange; a zero pivot counts as a very small one."""
    rows = np.column_stack([matrix, right])
    size = len(matrix)
    least = max(abs(v) for v in matrix.flat).scaleb(-DIGITS) or Decimal(1)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        if abs(rows[k, k]) < least:
            rows[k, k] = least
        factors = rows[k + 1 :, k] / rows[k, k]
        rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:]
    solution = np.array([Decimal(0)] * size, object)
    for k in range(size - 1, -1, -1):
        solution[k] = (rows[k, size] - rows[k, k + 1 : size].dot(solution[k + 1 :]) if k + 1 < size else rows[k, size]) / rows[k, k]
    return solution
