"""Whitens integer vectors: projects them on their principal components at unit variance.

All sums over the vectors are exact integers, so the components do not depend
on how the rows are partitioned, however far the vectors lie from the origin.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathweave.llm.columns import whole_row
from pathweave.llm.exact_spectrum import characteristic_polynomial, eigenvectors, largest_roots

SCORES = "struct<deviation: decimal(38,0), whitened: array<double>>"


def to_fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Entries times ``scale``, rounded down to longs; null if an entry is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact integers."""
    largest = max(abs(int(x.min())), abs(int(x.max())))
    if largest * largest * len(x) < 1 << 53:
        as_float = x.astype(np.float64)
        return (as_float.T @ as_float).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.T @ x


def sum_products(vectors: DataFrame, vector: str, size: int) -> np.ndarray:
    """Exact sums of ``x_i * x_j`` over all vectors, where a last entry of 1 is added to each.

    The last row holds the sums of the entries and the number of vectors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(0), size)
                total += _products(np.hstack((x, np.ones((len(x), 1), dtype=np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array([[str(t) for t in total.ravel()]], pa.list_(pa.string()))], ["sums"])

    parts = vectors.select(vector).mapInArrow(run, "sums array<string>")
    sums = parts.select(F.posexplode(F.col("sums").cast("array<decimal(38,0)>"))).groupBy("pos").agg(F.sum("col").alias("total"))
    total = np.zeros((size + 1) ** 2, dtype=object)
    for row in sums.collect():
        total[row["pos"]] = int(row["total"])
    return total.reshape(size + 1, size + 1)


def _covariance_error(scores: DataFrame, n: int, count: int) -> float:
    """Largest difference between the covariance of the whitened entries and the identity."""
    pairs = F.flatten(F.transform("whitened", lambda a: F.transform("whitened", lambda b: a * b)))
    sums = scores.select(F.posexplode(F.concat("whitened", pairs))).groupBy("pos").agg(F.sum("col").alias("total"))
    total = np.zeros(count + count * count)
    for row in sums.collect():
        total[row["pos"]] = row["total"] / n
    means, squares = total[:count], total[count:].reshape(count, count)
    return float(np.abs(squares - np.outer(means, means) - np.eye(count)).max())


def whiten(vectors: DataFrame, vector: str = "vector", components: int = 8) -> DataFrame:
    """One row per vector and principal component, with the vector's whitened value.

    ``vector`` is a column of long arrays.  Null vectors, and those whose
    length is not the most common one (the longest of them on a tie), are left
    out.  The result holds ``row`` (all columns of the vector's row),
    ``component`` (1 for the largest eigenvalue), ``n`` vectors, ``deviation``
    (n squared times the squared distance from the mean, exact), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error``.
    Components without variance are left out, so an empty table and one of
    equal vectors give no rows.  Repeated rows count as often as they occur.

    What reaches the driver are sums whose number is the square of the
    vectors' length; it does not grow with the rows.
    """
    spark = vectors.sparkSession
    kept = vectors.select(whole_row(vectors).alias("row"), F.col(f"`{vector}`").alias("vector"))
    common = kept.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    kept = kept.where(F.size("vector") == size)
    sums = sum_products(kept, "vector", size) if size else np.zeros((1, 1), dtype=object)
    n, entries = int(sums[-1, -1]), sums[-1, :-1]
    scatter = n * sums[:-1, :-1] - np.outer(entries, entries)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if trace else []
    axes = eigenvectors(scatter, roots).T if roots else np.zeros((size, 0))
    # The scatter is n squared times the covariance.
    deviations = np.array([isqrt((root << 256 - shift) // (n * n)) / 2**128 for root, shift in roots])
    middle = np.array([int(e) // n for e in entries], dtype=np.int64) if n else np.zeros(size, np.int64)
    rest = np.array([int(e) - n * int(m) for e, m in zip(entries, middle)], dtype=np.int64)
    constant = sum(int(r) ** 2 for r in rest)

    @F.arrow_udf(SCORES)
    def score(column: pa.Array) -> pa.Array:
        x = _rows(column, size) - middle
        largest = int(np.abs(x).max(initial=0))
        if size * largest * max(largest, n) >= 1 << 63:
            x = x.astype(object)
        deviation = [n * n * int(a) - 2 * n * int(b) + constant for a, b in zip((x * x).sum(axis=1), (x * rest).sum(axis=1))]
        whitened = (x.astype(np.float64) - rest / n) @ axes / deviations
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(roots), pa.int32()), pa.array(whitened.ravel()))
        return pa.StructArray.from_arrays([pa.array([str(d) for d in deviation], pa.string()).cast(pa.decimal128(38, 0)), lists], ["deviation", "whitened"])

    if not roots:
        kept, error = kept.where("false"), 0.0
    else:
        error = _covariance_error(kept.select(score("vector").alias("s")).select("s.whitened"), n, len(roots))
    shares = F.array(*[F.lit((root << 64) // (trace << shift) / 2**64) for root, shift in roots]).cast("array<double>")
    scored = kept.select("row", score("vector").alias("s")).select("row", "s.deviation", F.posexplode("s.whitened").alias("place", "whitened"))
    return scored.select(
        "row",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
