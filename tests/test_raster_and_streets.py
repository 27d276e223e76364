"""Raster sampling, sidewalk sides and ramp positions on built rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pathweave.functions import projection as P
from pathweave.operators import spatial as SP
from pathweave.operators import streets as S
from tests.conftest import line

EPSG = 32610
X0, Y0 = 500015.0, 5270015.0


def _cells(spark, fn, n=12, void=None):
    rows = []
    for c in range(n):
        for r in range(n):
            x, y = X0 + 30.0 * c, Y0 - 30.0 * r
            z = None if (c, r) == void else fn(x, y)
            rows.append(("t0", EPSG, c, r, x, y, z))
    return spark.createDataFrame(rows, "grid_id string, epsg int, col int, row int, x double, y double, z double")


def _points(spark, offsets):
    """Lon/lat points whose UTM position is (X0 + dx, Y0 - dy)."""
    metric = spark.createDataFrame(
        [(i, {"x": X0 + dx, "y": Y0 - dy}) for i, (dx, dy) in enumerate(offsets)], "k long, q struct<x:double,y:double>"
    )
    return metric.select("k", P.lonlat_point(F.col("q"), F.lit(EPSG)).alias("p"), F.col("q"))


def test_offset_side_example(spark):
    with_street = spark.createDataFrame([(1, 11, 7)], "objectid long, pkey long, streets_pkey long")
    walks = spark.createDataFrame([(1, line((0, 3), (10, 3)))], "objectid long, geometry array<struct<x:double,y:double>>")
    streets = spark.createDataFrame([(5, 7, 25.0, line((0, 0), (10, 0)))], "objectid long, pkey long, width_ft double, geometry array<struct<x:double,y:double>>")
    r = S.infer_offsets(with_street, walks, streets).collect()[0]
    assert r["street_side"] == "left"
    assert r["offset"] == pytest.approx((25 / 2 + 7.5) * 0.3048)


def test_ramp_positions_at_thresholds(spark):
    lines = spark.createDataFrame(
        [(7, line((0, 0), (100, 0)), "r", EPSG)], "pkey long, geometry array<struct<x:double,y:double>>, region string, epsg int"
    )
    ramps = spark.createDataFrame(
        [(1, 7, {"x": 0.5, "y": 1.0}), (2, 7, {"x": 99.5, "y": -1.0}), (3, 7, {"x": 50.0, "y": 2.0}), (4, 8, {"x": 1.0, "y": 1.0})],
        "objectid long, sw_pkey long, geometry struct<x:double,y:double>",
    )
    got = {r["objectid"]: r["position"] for r in S.classify_ramps(ramps, lines).collect()}
    assert got == {1: "end", 2: "start", 3: "mid", 4: "none"}


def test_lines_near_lines_equals_brute_force(spark):
    rnd = random.Random(3)

    def rand_line():
        x, y = rnd.uniform(0, 150), rnd.uniform(0, 150)
        return [(x, y), (x + rnd.uniform(-40, 40), y + rnd.uniform(-40, 40))]

    left = [(i, rand_line()) for i in range(40)]
    right = [(j, rand_line()) for j in range(40)]

    def seg_seg(a, b, c, d):
        def orient(p, q, r):
            return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

        o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
        if o1 * o2 < 0 and o3 * o4 < 0:
            return 0.0

        def ps(p, s, t):
            dx, dy = t[0] - s[0], t[1] - s[1]
            l2 = dx * dx + dy * dy
            u = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[0] - s[0]) * dx + (p[1] - s[1]) * dy) / l2))
            return math.hypot(p[0] - s[0] - u * dx, p[1] - s[1] - u * dy)

        return min(ps(c, a, b), ps(d, a, b), ps(a, c, d), ps(b, c, d))

    ldf = spark.createDataFrame([(i, "r", line(*p)) for i, p in left], "lid long, region string, geometry array<struct<x:double,y:double>>")
    rdf = spark.createDataFrame([(j, "r", line(*p)) for j, p in right], "rid long, region string, geometry array<struct<x:double,y:double>>")
    got = {(r["lid"], r["rid"]) for r in SP.lines_near_lines(ldf, ["lid"], rdf, ["rid"], 6.0, cell=10.0).collect()}
    want = {(i, j) for i, a in left for j, b in right if seg_seg(a[0], a[1], b[0], b[1]) < 6.0}
    assert got == want


def test_crossing_ramp_flags_need_a_ramp_at_both_corners(spark):
    crossings = spark.createDataFrame(
        [
            (1, True, 11, 12, None, None),   # start on the left, end on the right: both corners
            (2, True, 11, 13, None, None),   # right sidewalk has only a start ramp: not enough
            (3, True, None, None, 14, 15),   # neighbors supply both corners
            (4, True, None, 12, None, None),  # no left sidewalk and no neighbor: no
        ],
        "edge_id long, forward boolean, sw_left long, sw_right long, ccw_sw_right long, cw_sw_left long",
    )
    flags = spark.createDataFrame(
        [(11, True, False, False), (12, False, True, False), (13, True, False, False), (14, False, True, False), (15, True, False, False)],
        "k long, has_start boolean, has_end boolean, has_mid boolean",
    )
    got = {r["edge_id"]: r["curbramps"] for r in S.flag_ramps_by_key(crossings, flags).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 0}
