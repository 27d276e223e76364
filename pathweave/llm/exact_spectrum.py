"""Eigenvalues and eigenvectors of integer scatter matrices, from their exact characteristic polynomial.

The polynomial is computed modulo many primes, spread over Spark tasks, and
put together by Chinese remaindering.  All of its roots are real, so the
number of roots above a point is the number of sign changes among its
coefficients around that point; halving intervals by that count isolates and
refines every root to any precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary digits of the roots, relative to the largest possible one.
PRECISION = 128


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``."""
    small = np.ones(int(limit**0.5) + 2, dtype=bool)
    small[:2] = False
    for i in range(2, int(len(small) ** 0.5) + 1):
        small[i * i :: i] = False
    found: list[int] = []
    high = limit
    while len(found) < count and high > 2:
        low = max(2, high - (1 << 16))
        is_prime = np.ones(high - low, dtype=bool)
        for p in np.flatnonzero(small).tolist():
            is_prime[max(p * p, -(-low // p) * p) - low :: p] = False
        found += (np.flatnonzero(is_prime)[::-1] + low).tolist()
        high = low
    return found[:count]


def _inverse(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """``x ** (p - 2) mod p``: the inverse, and 0 for 0."""
    result, exponent = np.ones_like(x), p - 2
    for bit in reversed(range(31)):
        result = result * result % p
        result = np.where((exponent >> bit) & 1 == 1, result * x % p, result)
    return np.where(x == 0, 0, result)


def _to_hessenberg(h: np.ndarray, p: np.ndarray) -> None:
    """Similarity transforms that clear all entries below the first subdiagonal, modulo each prime."""
    size, each, p2, p3 = h.shape[1], np.arange(len(h)), p[:, None], p[:, None, None]
    for j in range(size - 2):
        pivot = j + 1 + np.argmax(h[:, j + 1 :, j] != 0, axis=1)
        rows = h[each, pivot].copy()
        h[each, pivot], h[:, j + 1] = h[:, j + 1].copy(), rows
        columns = h[each, :, pivot].copy()
        h[each, :, pivot], h[:, :, j + 1] = h[:, :, j + 1].copy(), columns
        factors = h[:, j + 2 :, j] * _inverse(h[:, j + 1, j], p)[:, None] % p2
        h[:, j + 2 :] = (h[:, j + 2 :] - factors[:, :, None] * h[:, j + 1, None, :] % p3) % p3
        h[:, :, j + 1] = (h[:, :, j + 1] + (h[:, :, j + 2 :] * factors[:, None, :] % p3).sum(axis=2)) % p2


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of an integer matrix modulo each prime, lowest power first."""
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    p, size = primes.astype(np.int64), len(matrix)
    _to_hessenberg(h, p)
    result = np.zeros((len(p), size + 1, size + 1), dtype=np.int64)
    result[:, 0, 0] = 1
    for k in range(1, size + 1):
        # weights[:, i] belongs to the polynomial of the leading block of size i
        weights, product = np.zeros((len(p), k), dtype=np.int64), np.ones(len(p), dtype=np.int64)
        for i in reversed(range(k)):
            weights[:, i] = h[:, i, k - 1] * product % p
            if i:
                product = product * h[:, i, i - 1] % p
        lower = (weights[:, :, None] * result[:, :k] % p[:, None, None]).sum(axis=1)
        result[:, k] = (np.roll(result[:, k - 1], 1, axis=1) - lower) % p[:, None]
    return result[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for a symmetric matrix of Python integers without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The mean of all products of k eigenvalues is at most the k-th power of their mean.
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(1 << 31, largest.bit_length() // 30 + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                own = np.array(primes[number * 8 : number * 8 + 8])
                rows = polynomials_modulo(matrix, own)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(list(rows), pa.list_(pa.int64()))], ["prime", "polynomial"])

    groups = -(-len(primes) // 8)
    parts = spark.range(0, groups, 1, groups).mapInArrow(run, "prime long, polynomial array<long>").collect()
    modulus = prod(primes)
    total = [0] * (size + 1)
    for prime, polynomial in parts:
        others = modulus // prime
        weight = others * pow(others, -1, prime)
        total = [(t + weight * c) % modulus for t, c in zip(total, polynomial)]
    return [t - modulus if 2 * t > modulus else t for t in total]


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest roots of a monic polynomial whose roots are all real and not negative.

    Falling, repeated ones as often as they occur; each as ``(a, s)`` for
    ``a / 2 ** s``, rounded down at about 128 binary digits of the roots' sum.
    """
    size, total = len(polynomial) - 1, -polynomial[-2]
    shift = max(0, PRECISION - total.bit_length())
    falling = [c << (shift * i) for i, c in enumerate(reversed(polynomial))]

    def roots_above(x: int) -> int:
        around, signs = list(falling), []
        for last in range(size, -1, -1):
            for i in range(1, last + 1):
                around[i] += x * around[i - 1]
            if around[last]:
                signs.append(around[last] > 0)
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        result = 0
        for c in falling:
            result = result * x + c
        return result

    counts = {0: roots_above(0), (total << shift) + 1: 0}
    roots = []
    for number in range(1, min(count, counts[0]) + 1):
        low = max(x for x, above in counts.items() if above >= number)
        high = min(x for x, above in counts.items() if above < number)
        while high - low > 1:
            middle = (low + high) // 2
            if counts[low] - counts[high] == 1:
                # One root is left: it lies above if the sign there differs from that beyond the root.
                here = value(middle)
                above = counts[high] + (here != 0 and (here < 0) != (counts[high] % 2 == 1))
            else:
                above = roots_above(middle)
            counts[middle] = above
            low, high = (middle, high) if above >= number else (low, middle)
        roots.append((high, shift))
    return roots


def _real(x: int, scale: int) -> np.longdouble:
    """``x / scale`` to the precision of a long double."""
    return np.longdouble(str((x << 80) // scale)) / np.longdouble(2) ** 80


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit eigenvector of the symmetric integer matrix for each root, at right angles also for repeated roots.

    Each is found in the null space of the matrix less its root, by solving
    with extended precision from an arbitrary start a few times.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    scaled = np.array([[_real(int(x), trace) for x in row] for row in matrix], dtype=np.longdouble)
    found: list[np.ndarray] = []
    for root, shift in roots:
        upper = scaled - np.eye(size, dtype=np.longdouble) * _real(root, trace << shift)
        swaps, factors = [], np.zeros((size, size), dtype=np.longdouble)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(upper[k:, k])))
            upper[[k, pivot]], factors[[k, pivot]] = upper[[pivot, k]], factors[[pivot, k]]
            swaps.append(pivot)
            if upper[k, k] == 0:
                upper[k, k] = np.finfo(np.longdouble).eps
            factors[k + 1 :, k] = upper[k + 1 :, k] / upper[k, k]
            upper[k + 1 :, k:] -= factors[k + 1 :, k, None] * upper[k, k:]
        vector = np.cos(np.arange(1, size + 1, dtype=np.longdouble) ** 2 * (len(found) + 1))
        for _ in range(4):
            for k, pivot in enumerate(swaps):
                vector[[k, pivot]] = vector[[pivot, k]]
            for k in range(size):
                vector[k + 1 :] -= factors[k + 1 :, k] * vector[k]
            for k in reversed(range(size)):
                vector[k] /= upper[k, k]
                vector[:k] -= upper[:k, k] * vector[k]
            vector /= np.abs(vector).max()
            for other in found * 2:
                vector -= other * (other @ vector)
            vector /= np.sqrt(vector @ vector)
        found.append(vector * np.sign(vector[np.argmax(np.abs(vector))]))
    return np.array(found, dtype=np.float64).reshape(len(roots), size)
