"""Hand-worked cases of the geometry expressions."""

import math

from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.operators import measure as M
from tests.conftest import line


def one(spark, expr, data):
    df = spark.createDataFrame([data], "g array<struct<x:double,y:double>>")
    return df.select(expr(F.col("g")).alias("v")).first()["v"]


def pts(rows):
    return [(p["x"], p["y"]) for p in rows]


def test_planar_and_haversine_length(spark):
    assert one(spark, G.planar_length, (line((0, 0), (3, 4), (3, 10)),)) == 11.0
    assert one(spark, G.planar_length, (line((1, 1)),)) == 0.0
    assert one(spark, G.planar_length, ([],)) == 0.0
    hav = one(spark, lambda g: G.rnd(G.haversine_length(g), 1), (line((0, 0), (0, 1)),))
    assert hav == 111194.9


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (-2.5,), (0.125,)], "v double")
    got = [r[0] for r in df.select(G.rnd(F.col("v"), 2)).collect()]
    assert got == [1.01, 2.5, -2.5, 0.12]


def test_cut_at_measure(spark):
    df = spark.createDataFrame([(1, line((0, 0), (10, 0), (10, 10)), "r")], "objectid long, geometry array<struct<x:double,y:double>>, region string")
    pieces = M.cut_at(df, ["objectid"], 15.0).orderBy("piece").collect()
    assert [pts(p["geometry"]) for p in pieces] == [[(0, 0), (10, 0), (10, 5)], [(10, 5), (10, 10)]]
    on_vertex = M.cut_at(df, ["objectid"], 10.0).orderBy("piece").collect()
    assert [pts(p["geometry"]) for p in on_vertex] == [[(0, 0), (10, 0)], [(10, 0), (10, 10)]]
    whole = M.cut_at(df, ["objectid"], 20.0).collect()
    assert len(whole) == 1 and pts(whole[0]["geometry"]) == [(0, 0), (10, 0), (10, 10)]


def test_split_evenly_piece_counts(spark):
    rows = [(1, line((0, 0), (19, 0))), (2, line((0, 0), (20, 0))), (3, line((0, 0), (30, 0), (30, 15)))]
    df = spark.createDataFrame(rows, "objectid long, geometry array<struct<x:double,y:double>>")
    got = {}
    for r in M.split_evenly(df, ["objectid"]).collect():
        got.setdefault(r["objectid"], []).append(round(r["length"], 9))
    assert got == {1: [19.0], 2: [10.0, 10.0], 3: [15.0, 15.0, 15.0]}


def test_split_conserves_length(spark):
    df = spark.createDataFrame(
        [(1, line((0, 0), (7, 1), (9, 9), (2, 12)), [1.0, 5.5, 12.25, 20.0])],
        "id long, geometry array<struct<x:double,y:double>>, cuts array<double>",
    )
    total = one(spark, G.planar_length, (line((0, 0), (7, 1), (9, 9), (2, 12)),))
    pieces = M.split_at_measures(df.select("id", "geometry"), df.select("id", "cuts"), ["id"]).collect()
    assert len(pieces) == 5
    assert math.isclose(sum(p["length"] for p in pieces), total, rel_tol=1e-12)
    by_piece = sorted(pieces, key=lambda r: r["piece"])
    for a, b in zip(by_piece, by_piece[1:]):
        assert a["geometry"][-1] == b["geometry"][0]


def test_closest_point_ties_take_the_smaller_measure(spark):
    df = spark.createDataFrame([(line((0, 0), (10, 0), (10, 10)),)], "g array<struct<x:double,y:double>>")
    near = df.select(G.closest_point(G.segments(G.measured(F.col("g"))), F.lit(12.0), F.lit(-2.0)).alias("c")).first()["c"]
    assert near["x"] == 10.0 and near["y"] == 0.0 and near["m"] == 10.0 and near["d2"] == 8.0
    left = df.select(G.closest_point(G.segments(G.measured(F.col("g"))), F.lit(5.0), F.lit(3.0)).alias("c")).first()["c"]
    assert left["cross"] > 0 and left["m"] == 5.0
