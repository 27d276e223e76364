"""Grid distance joins against brute force on built rows."""

import math
import random

from pathweave.operators import spatial as SP
from tests.conftest import line


def seg_dist(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / l2))
    return math.hypot(p[0] - (a[0] + t * dx), p[1] - (a[1] + t * dy))


def test_points_near_lines_equals_brute_force(spark):
    rnd = random.Random(7)
    lines = []
    for i in range(40):
        x, y = rnd.uniform(0, 200), rnd.uniform(0, 200)
        pts = [(x, y)]
        for _ in range(rnd.randint(1, 3)):
            x, y = x + rnd.uniform(-60, 60), y + rnd.uniform(-60, 60)
            pts.append((x, y))
        lines.append((i, "a" if i % 3 else "b", pts))
    # one zero-length line and one line that is a single repeated point
    lines.append((98, "a", [(50.0, 50.0), (50.0, 50.0)]))
    points = [(j, "a" if j % 2 else "b", (rnd.uniform(0, 200), rnd.uniform(0, 200))) for j in range(150)]
    points.append((999, "a", (50.0, 51.5)))
    ldf = spark.createDataFrame([(i, r, line(*p)) for i, r, p in lines], "lid long, region string, geometry array<struct<x:double,y:double>>")
    pdf = spark.createDataFrame([(j, r, {"x": p[0], "y": p[1]}) for j, r, p in points], "pid long, region string, geometry struct<x:double,y:double>")
    for radius, cell in [(2.0, None), (9.0, 5.0), (30.0, 12.0)]:
        got = {(r["pid"], r["lid"]): math.sqrt(r["d2"]) for r in SP.points_near_lines(pdf, ["pid"], ldf, ["lid"], radius, cell=cell).collect()}
        want = {}
        for j, pr, p in points:
            for i, lr, pts in lines:
                if pr != lr:
                    continue
                d = min(seg_dist(p, a, b) for a, b in zip(pts, pts[1:]))
                if d <= radius:
                    want[(j, i)] = d
        assert set(got) == set(want)
        for k in want:
            assert abs(got[k] - want[k]) < 1e-9


def test_nearest_lines_without_limit(spark):
    ldf = spark.createDataFrame(
        [(1, "a", line((0, 0), (10, 0))), (2, "a", line((0, 500), (10, 500))), (3, "b", line((0, 0), (0, 1)))],
        "lid long, region string, geometry array<struct<x:double,y:double>>",
    )
    pdf = spark.createDataFrame(
        [(1, "a", {"x": 5.0, "y": 1.0}), (2, "a", {"x": 5.0, "y": 400.0}), (3, "b", {"x": 3000.0, "y": 0.0}), (4, "c", {"x": 0.0, "y": 0.0})],
        "pid long, region string, geometry struct<x:double,y:double>",
    )
    got = {r["pid"]: (r["lid"], round(math.sqrt(r["d2"]), 6)) for r in SP.nearest_lines(pdf, ["pid"], ldf, "lid").collect()}
    assert got == {1: (1, 1.0), 2: (2, 100.0), 3: (3, 3000.0)}


LINES = "lid long, region string, geometry array<struct<x:double,y:double>>"
POINTS = "pid long, region string, geometry struct<x:double,y:double>"


def test_cells_of_a_segment_grow_with_its_length(spark):
    ends = [((3, 4), (7003, 7104)), ((10, 10), (10, 5010)), ((-3000, 20), (2000, 20)), ((5, 5), (5, 5)), ((40, 9000), (0, -40))]
    lines = spark.createDataFrame([(i, "a", line(*e)) for i, e in enumerate(ends)], LINES)
    cells = SP.segment_cells(SP.explode_segments(lines, ["lid"]), 3.0, 25.0)
    counts = {r["lid"]: r["count"] for r in cells.groupBy("lid").count().collect()}
    for i, (a, b) in enumerate(ends):
        assert counts[i] <= 4 * (math.dist(a, b) / 25 + 4)


def test_points_around_long_diagonals_equal_brute_force(spark):
    rnd = random.Random(4)
    ends = [[(rnd.uniform(0, 3000), rnd.uniform(0, 3000)) for _ in range(2)] for _ in range(12)] + [[(500.0, 0.0), (500.0, 3000.0)], [(0.0, 75.0), (3000.0, 75.0)]]
    spots = []
    for j in range(600):
        a, b = ends[j % len(ends)]
        share, off = rnd.uniform(-0.01, 1.01), rnd.uniform(-4, 4)
        spots.append((a[0] + share * (b[0] - a[0]) + off, a[1] + share * (b[1] - a[1]) + rnd.uniform(-4, 4)))
    lines = spark.createDataFrame([(i, "a", line(*e)) for i, e in enumerate(ends)], LINES)
    points = spark.createDataFrame([(j, "a", {"x": x, "y": y}) for j, (x, y) in enumerate(spots)], POINTS)
    got = {(r["pid"], r["lid"]) for r in SP.points_near_lines(points, ["pid"], lines, ["lid"], 3.0).collect()}
    assert got == {(j, i) for j, p in enumerate(spots) for i, (a, b) in enumerate(ends) if seg_dist(p, a, b) <= 3.0}


def test_nearest_lines_equal_brute_force_near_and_far(spark):
    rnd = random.Random(12)
    ends = []
    for _ in range(300):
        x, y = rnd.uniform(0, 900), rnd.uniform(0, 900)
        ends.append([(x, y), (x + rnd.uniform(-30, 30), y + rnd.uniform(-30, 30))])
    ends.append([(-40_000.0, 9_000.0), (-39_000.0, 12_000.0)])
    spots = [(rnd.uniform(-100, 1000), rnd.uniform(-100, 1000)) for _ in range(150)]
    spots += [(rnd.uniform(-90_000, 90_000), rnd.uniform(-90_000, 90_000)) for _ in range(60)]
    lines = spark.createDataFrame([(i, "a", line(*e)) for i, e in enumerate(ends)], LINES)
    points = spark.createDataFrame([(j, "a", {"x": x, "y": y}) for j, (x, y) in enumerate(spots)], POINTS)
    got = {r["pid"]: r for r in SP.nearest_lines(points, ["pid"], lines, "lid").collect()}
    for j, p in enumerate(spots):
        distance, number = min((seg_dist(p, a, b), i) for i, (a, b) in enumerate(ends))
        assert math.isclose(math.sqrt(got[j]["d2"]), distance, abs_tol=1e-6) and got[j]["lid"] == number


def test_a_remote_point_looks_at_few_cells_of_a_dense_city(spark):
    city = spark.range(0, 160 * 160).selectExpr("'a' AS region", "id % 160 AS cx", "floor(id / 160) AS cy")
    spots = [(-60_000.0, 2_000.0), (30_000.0, -25_000.0), (2_000.0, 2_000.0), (900_000.0, 5_000_000.0)]
    points = spark.createDataFrame([(j, "a", {"x": x, "y": y}) for j, (x, y) in enumerate(spots)], "pid long, region string, _p struct<x: double, y: double>")
    cells = SP.cells_with_nearest(points, ["pid"], SP.occupied_pyramid(city))
    counts = {r["pid"]: r["count"] for r in cells.groupBy("pid").count().collect()}
    assert len(counts) == len(spots) and max(counts.values()) < 256
