"""Geometry as Spark column expressions.

Points are ``struct<x double, y double>`` and lines ``array<point>``.  All
work is done with built-in expressions and higher-order array functions, so
it runs inside the JVM next to the data; no geometry library is involved.

A *measured line* is ``array<struct<x, y, m>>`` where ``m`` is the running
planar length at each vertex.  A *segment* is
``struct<ax, ay, bx, by, m0, len, i>``: its ends, the measure at its start,
its length and its 0-based position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def lit(v) -> Column:
    return F.lit(v)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark does not share repeated subexpressions inside higher-order
    functions, so binding a value keeps expression trees (and the work per
    row) linear instead of multiplying at every reuse.
    """
    return F.get(F.transform(F.array(value), body), 0)


def rnd(c: Column, digits: int) -> Column:
    """Round half to even on the binary value: ``rint(c * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf))


def point_ok(p: Column) -> Column:
    """Non-null point with finite x and y."""
    return p.isNotNull() & is_finite(p["x"]) & is_finite(p["y"])


def line_ok(line: Column, min_vertices: int = 2) -> Column:
    """Non-null line of at least ``min_vertices`` vertices, all usable."""
    return (
        line.isNotNull()
        & (F.size(line) >= min_vertices)
        & F.forall(line, lambda p: point_ok(p))
    )


def n_segments(line: Column) -> Column:
    return F.greatest(F.size(line) - 1, F.lit(0))


def seg_len(a: Column, b: Column) -> Column:
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    return F.sqrt(dx * dx + dy * dy)


def segment_lengths(line: Column) -> Column:
    k = n_segments(line)
    return F.zip_with(F.slice(line, 1, k), F.slice(line, 2, k), seg_len)


def planar_length(line: Column) -> Column:
    """Sum of Euclidean segment lengths; 0 for empty and one-vertex lines."""
    return F.aggregate(segment_lengths(line), F.lit(0.0), lambda acc, v: acc + v)


def haversine(a: Column, b: Column) -> Column:
    """Great-circle distance in meters between two lon/lat points (atan2 form)."""
    lat1 = F.radians(a["y"])
    lat2 = F.radians(b["y"])
    dlat = lat2 - lat1
    dlon = F.radians(b["x"]) - F.radians(a["x"])
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_M) * 2 * F.atan2(F.sqrt(h), F.sqrt(1 - h))


def haversine_length(line: Column) -> Column:
    """Great-circle length of a lon/lat line in meters; 0 for one vertex."""
    k = n_segments(line)
    parts = F.zip_with(F.slice(line, 1, k), F.slice(line, 2, k), haversine)
    return F.aggregate(parts, F.lit(0.0), lambda acc, v: acc + v)


def measured(line: Column) -> Column:
    """Attach the running length ``m`` to every vertex."""
    return let(line, _measured)


def _measured(line: Column) -> Column:
    lens = segment_lengths(line)
    running = F.aggregate(
        lens,
        F.array(F.lit(0.0)),
        lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)),
    )
    zipped = F.zip_with(
        line, running, lambda p, m: F.struct(p["x"].alias("x"), p["y"].alias("y"), m.alias("m"))
    )
    empty = F.array().cast("array<struct<x:double,y:double,m:double>>")
    return F.when(F.size(line) == 0, empty).otherwise(zipped)


def segments(mline: Column) -> Column:
    """Segments of a measured line, with their true Euclidean length."""
    return let(mline, _segments)


def _segments(mline: Column) -> Column:
    k = n_segments(mline)
    return F.transform(
        F.zip_with(
            F.slice(mline, 1, k),
            F.slice(mline, 2, k),
            lambda a, b: F.struct(
                a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"),
                a["m"].alias("m0"), seg_len(a, b).alias("len"),
            ),
        ),
        lambda s, i: s.withField("i", i),
    )


def line_total(mline: Column) -> Column:
    return F.element_at(mline, -1)["m"]


def _project_on_segment(s: Column, px: Column, py: Column) -> Column:
    """Closest point of segment ``s`` to (px, py) as struct(d2, m, i, x, y, t, cross)."""
    dx = s["bx"] - s["ax"]
    dy = s["by"] - s["ay"]
    l2 = dx * dx + dy * dy
    raw = ((px - s["ax"]) * dx + (py - s["ay"]) * dy) / F.when(l2 > 0, l2)
    t = F.when(l2 > 0, F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    return F.struct(t.alias("t"), dx.alias("dx"), dy.alias("dy"), s.alias("s"))


def closest_point(segs: Column, px: Column, py: Column) -> Column:
    """Closest point of a segment array to (px, py).

    Returns ``struct<d2, m, i, x, y, cross>``: squared distance, measure of the
    closest point (ties: smallest measure), its segment, coordinates, and the
    cross product of that segment's direction with (p - segment start).
    Null for an empty segment array.
    """
    return let(F.struct(segs.alias("s"), px.alias("x"), py.alias("y")), lambda b: _closest(b["s"], b["x"], b["y"]))


def _closest(segs: Column, px: Column, py: Column) -> Column:
    staged = F.transform(segs, lambda s: _project_on_segment(s, px, py))

    def finish(r: Column) -> Column:
        s = r["s"]
        qx = s["ax"] + r["t"] * r["dx"]
        qy = s["ay"] + r["t"] * r["dy"]
        ex = px - qx
        ey = py - qy
        return F.struct(
            (ex * ex + ey * ey).alias("d2"),
            (s["m0"] + r["t"] * s["len"]).alias("m"),
            s["i"].alias("i"),
            qx.alias("x"),
            qy.alias("y"),
            (r["dx"] * (py - s["ay"]) - r["dy"] * (px - s["ax"])).alias("cross"),
        )

    return F.array_min(F.transform(staged, finish))


def point_at(mline: Column, m: Column) -> Column:
    """Point at measure ``m`` along a measured line.

    At or below 0 the first vertex, at or beyond the end the last vertex, on a
    vertex exactly that vertex; otherwise interpolated on the holding segment.
    """
    return let(F.struct(mline.alias("l"), m.alias("m")), lambda b: _point_at(b["l"], b["m"]))


def _point_at(mline: Column, m: Column) -> Column:
    k = n_segments(mline)
    first = F.element_at(mline, 1)
    last = F.element_at(mline, -1)
    holders = F.filter(
        F.zip_with(F.slice(mline, 1, k), F.slice(mline, 2, k), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda ab: (ab["a"]["m"] <= m) & (m < ab["b"]["m"]),
    )

    def inner(h: Column) -> Column:
        a = h["a"]
        b = h["b"]
        t = (m - a["m"]) / (b["m"] - a["m"])
        return point(a["x"] + t * (b["x"] - a["x"]), a["y"] + t * (b["y"] - a["y"]))

    return (
        F.when(m <= first["m"], point(first["x"], first["y"]))
        .when(m >= last["m"], point(last["x"], last["y"]))
        .otherwise(let(F.get(holders, 0), inner))
    )


def substring(mline: Column, m0: Column, m1: Column) -> Column:
    """The part of a measured line between measures ``m0 < m1``.

    Keeps original vertices strictly inside the span and adds the two end
    points; an end on a vertex adds no extra vertex.
    """
    return let(
        F.struct(mline.alias("l"), m0.alias("m0"), m1.alias("m1")),
        lambda b: _substring(b["l"], b["m0"], b["m1"]),
    )


def _substring(mline: Column, m0: Column, m1: Column) -> Column:
    inside = F.transform(
        F.filter(mline, lambda v: (v["m"] > m0) & (v["m"] < m1)),
        lambda v: point(v["x"], v["y"]),
    )
    return F.concat(F.array(_point_at(mline, m0)), inside, F.array(_point_at(mline, m1)))


def split_at(mline: Column, cuts: Column) -> Column:
    """Pieces of a measured line cut at ascending measures strictly inside it.

    Returns ``array<line>``; with no cuts, the whole line as one piece.
    """
    return let(F.struct(mline.alias("l"), cuts.alias("c")), lambda b: _split_at(b["l"], b["c"]))


def _split_at(mline: Column, cuts: Column) -> Column:
    total = line_total(mline)
    empty = F.array().cast("array<double>")
    bounds = F.concat(F.array(F.lit(0.0)), F.coalesce(cuts, empty), F.array(total))

    def pieces(bs: Column) -> Column:
        n = F.size(bs) - 1
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: _substring(mline, F.get(bs, i), F.get(bs, i + 1)),
        )

    whole = F.transform(mline, lambda v: point(v["x"], v["y"]))
    return F.when(F.size(F.coalesce(cuts, empty)) == 0, F.array(whole)).otherwise(let(bounds, pieces))


def strip_measure(mline: Column) -> Column:
    return F.transform(mline, lambda v: point(v["x"], v["y"]))


def quantize(line: Column, digits: int) -> Column:
    return F.transform(line, lambda p: point(rnd(p["x"], digits), rnd(p["y"], digits)))


def first_point(line: Column) -> Column:
    return F.get(line, 0)


def last_point(line: Column) -> Column:
    return F.get(line, F.size(line) - 1)


def bbox(line: Column) -> Column:
    """struct<minx, miny, maxx, maxy> over the finite vertices of a line."""
    good = F.filter(line, lambda p: point_ok(p))
    xs = F.transform(good, lambda p: p["x"])
    ys = F.transform(good, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"),
    )


def bearing(a: Column, b: Column) -> Column:
    """Compass bearing from a to b in degrees clockwise from north, in [0, 360)."""
    deg = F.degrees(F.atan2(b["x"] - a["x"], b["y"] - a["y"]))
    return F.pmod(deg, F.lit(360.0))


def reverse_line(line: Column) -> Column:
    return F.reverse(line)
