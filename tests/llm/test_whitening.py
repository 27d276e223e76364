import numpy as np
import pytest
from pyspark.sql import functions as F

from pathweave.llm import exact_spectrum as spectrum
from pathweave.llm.whitening import to_fixed_point, whiten


def as_integers(matrix):
    return np.array([[int(v) for v in row] for row in matrix], dtype=object)


def determinant(matrix):
    """By cofactors, in exact integers."""
    if not len(matrix):
        return 1
    return sum((-1) ** j * matrix[0][j] * determinant([row[:j] + row[j + 1 :] for row in matrix[1:]]) for j in range(len(matrix)))


def test_polynomial_equals_determinants(spark):
    draw = np.random.default_rng(2)
    for size in (1, 2, 5, 6):
        base = draw.integers(-50, 50, (size, 3))
        matrix = as_integers(base @ base.T * 10**6)
        polynomial = spectrum.characteristic_polynomial(spark, matrix)
        for x in (0, 1, -3, 10**7):
            shifted = [[x * (i == j) - int(matrix[i, j]) for j in range(size)] for i in range(size)]
            assert sum(c * x**k for k, c in enumerate(polynomial)) == determinant(shifted)


def test_roots_are_sorted_and_repeated():
    polynomial = np.poly1d([1])
    for root in (7, 7, 7, 4, 1, 0, 0):
        polynomial = polynomial * np.poly1d([1, -root])
    roots = spectrum.largest_roots([int(round(c)) for c in polynomial.coeffs[::-1]], 6)
    assert [round(a / 2**s, 12) for a, s in roots] == [7, 7, 7, 4, 1]


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(900, 12)) @ draw.normal(size=(12, 12)) * 300).astype(int) + 10**5
    rows = spark.createDataFrame([(i, v.tolist(), i % 5) for i, v in enumerate(x)], "id long, vector array<long>, n long").repartition(7)
    got = whiten(rows, components=5).select("row.id", "component", "n", "deviation", "whitened", "explained", "identity_error").collect()
    assert len(got) == 900 * 5 and {r["n"] for r in got} == {900} and got[0]["identity_error"] < 1e-9
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    found = np.zeros((900, 5))
    for r in got:
        found[r["id"], r["component"] - 1] = r["whitened"]
        assert r["explained"] == pytest.approx(values[::-1][r["component"] - 1] / values.sum(), rel=1e-9)
        assert int(r["deviation"]) == sum((900 * int(a) - int(s)) ** 2 for a, s in zip(x[r["id"]], x.sum(axis=0)))
    assert np.allclose(np.abs(found), np.abs(expected[:, :5]), atol=1e-8)


def test_odd_vectors(spark):
    schema = "id long, vector array<long>"
    rows = [(1, [1, 5]), (2, [3, 5]), (2, [3, 5]), (3, None), (4, [9]), (5, []), (None, [5, 5])]
    got = whiten(spark.createDataFrame(rows, schema)).collect()
    assert [(r["component"], r["n"], r["explained"]) for r in got] == [(1, 4, 1.0)] * 4
    assert sorted(round(abs(r["whitened"]), 6) for r in got) == [0, 0, round(2**0.5, 6), round(2**0.5, 6)]
    assert whiten(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0


def test_fixed_point_leaves_out_broken_vectors(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>").select(to_fixed_point(F.col("v")))
    assert [r[0] for r in df.collect()] == [[512, -2], None, None, None, None]
