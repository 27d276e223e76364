"""Street-graph operators of the centerline build.

Sidewalks are placed on a side of their street, pivoted to one row per
street, ramps are classified and moved onto sidewalks, and the street graph
is turned into directed edges with a circular order per node from which
corner crossings are drawn.  All geometry inputs here are in meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.functions import projection as P
from pathweave.operators.clean import first_per_key

FEET = 0.3048
SIDEWALK_SETBACK_FT = 7.5


def one_line_per_key(sidewalks_m: DataFrame) -> DataFrame:
    """Smallest objectid per sidewalk pkey, kept only when its line has 2+ vertices."""
    first = first_per_key(sidewalks_m.select("objectid", "pkey", "geometry", "region", "epsg"), "pkey")
    return first.filter(F.size("geometry") >= 2)


def infer_offsets(with_street: DataFrame, sidewalks_m: DataFrame, streets_m: DataFrame) -> DataFrame:
    """Side of the street and signed offset of each sidewalk.

    ``with_street``: objectid, pkey, streets_pkey; ``sidewalks_m``: objectid,
    geometry (meters); ``streets_m``: clean streets in meters.
    """
    street = first_per_key(streets_m.select("objectid", "pkey", "width_ft", "geometry"), "pkey").select(
        F.col("pkey").alias("streets_pkey"), "width_ft", F.col("geometry").alias("street_line")
    )
    walk = sidewalks_m.select("objectid", F.col("geometry").alias("walk_line"))
    rows = with_street.select("objectid", "pkey", "streets_pkey").join(walk, "objectid").join(street, "streets_pkey")
    rows = (
        rows.withColumn("wml", G.measured(F.col("walk_line")))
        .withColumn("wlen", F.coalesce(G.line_total(F.col("wml")), F.lit(0.0)))
        .withColumn("sml", G.measured(F.col("street_line")))
        .withColumn("slen", F.coalesce(G.line_total(F.col("sml")), F.lit(0.0)))
        .filter(
            (F.size("walk_line") >= 2) & (F.size("street_line") >= 2) & (F.col("wlen") > 0) & (F.col("slen") > 0)
        )
        .withColumn("mid", G.point_at(F.col("wml"), F.col("wlen") / 2))
        .withColumn("near", G.closest_point(G.segments(F.col("sml")), F.col("mid.x"), F.col("mid.y")))
    )
    left = F.col("near.cross") > 0
    magnitude = (F.col("width_ft") / 2 + F.lit(SIDEWALK_SETBACK_FT)) * F.lit(FEET)
    return rows.select(
        "objectid",
        "pkey",
        "streets_pkey",
        F.when(left, F.lit("left")).otherwise(F.lit("right")).alias("street_side"),
        F.when(left, magnitude).otherwise(-magnitude).alias("offset"),
    )


def pivot_sides(streets: DataFrame, offsets: DataFrame) -> DataFrame:
    """One row per street: smallest-objectid sidewalk with positive and with negative offset."""
    o = F.col("offset")
    sides = offsets.groupBy(F.col("streets_pkey").alias("pkey")).agg(
        F.min(F.when(o > 0, F.struct("objectid", "pkey", "offset"))).alias("_l"),
        F.min(F.when(o < 0, F.struct("objectid", "pkey", "offset"))).alias("_r"),
    )
    return streets.select("objectid", "pkey").join(sides, "pkey", "left").select(
        "objectid",
        "pkey",
        F.col("_l.pkey").alias("pkey_left"),
        F.col("_l.offset").alias("sw_left"),
        F.col("_r.pkey").alias("pkey_right"),
        F.abs(F.col("_r.offset")).alias("sw_right"),
    )


def null_dangling_refs(pivot: DataFrame, surviving: DataFrame) -> DataFrame:
    keys = surviving.select("pkey").distinct()
    left = keys.select(F.col("pkey").alias("pkey_left"), F.lit(True).alias("_lok"))
    right = keys.select(F.col("pkey").alias("pkey_right"), F.lit(True).alias("_rok"))
    return (
        pivot.join(left, "pkey_left", "left")
        .join(right, "pkey_right", "left")
        .select(
            "objectid",
            "pkey",
            F.when(F.col("_lok"), F.col("pkey_left")).alias("pkey_left"),
            "sw_left",
            F.when(F.col("_rok"), F.col("pkey_right")).alias("pkey_right"),
            "sw_right",
        )
    )


def classify_ramps(ramps_m: DataFrame, lines: DataFrame, end_below: float = 0.01, start_above: float = 0.99) -> DataFrame:
    """Position of each ramp along its sidewalk: end, start, mid or none.

    ``ramps_m``: objectid, sw_pkey, geometry (meters); ``lines``: one line per
    sidewalk pkey in meters (see :func:`one_line_per_key`).
    """
    sw = lines.select(
        F.col("pkey").alias("sw_pkey"), F.col("geometry").alias("sw_line"), F.col("epsg").alias("sw_epsg")
    )
    rows = (
        ramps_m.join(sw, "sw_pkey", "left")
        .withColumn("ml", G.measured(F.col("sw_line")))
        .withColumn("len", G.line_total(F.col("ml")))
        .withColumn("near", G.closest_point(G.segments(F.col("ml")), F.col("geometry.x"), F.col("geometry.y")))
    )
    usable = F.col("sw_line").isNotNull() & (F.col("len") > 0)
    fraction = F.when(usable, F.col("near.m") / F.col("len"))
    position = (
        F.when(~F.coalesce(usable, F.lit(False)), F.lit("none"))
        .when(fraction < end_below, F.lit("end"))
        .when(fraction > start_above, F.lit("start"))
        .otherwise(F.lit("mid"))
    )
    return rows.select(
        "objectid", "sw_pkey", fraction.alias("fraction"), position.alias("position"),
        "sw_line", "sw_epsg", F.col("near.x").alias("near_x"), F.col("near.y").alias("near_y"),
    )


def relocate_ramps(classified: DataFrame, lines_deg: DataFrame) -> DataFrame:
    """Move ramps to their sidewalk's first vertex (start), last vertex (end) or closest point (mid)."""
    deg = lines_deg.select(F.col("pkey").alias("sw_pkey"), F.col("geometry").alias("deg_line"))
    rows = classified.filter(F.col("position") != "none").join(deg, "sw_pkey", "left")
    mid = P.lonlat_point(G.point(F.col("near_x"), F.col("near_y")), F.col("sw_epsg"))
    geometry = (
        F.when(F.col("position") == "start", G.first_point(F.col("deg_line")))
        .when(F.col("position") == "end", G.last_point(F.col("deg_line")))
        .otherwise(mid)
    )
    return rows.select("objectid", "sw_pkey", "position", geometry.alias("geometry"))


def ramp_flags(classified: DataFrame) -> DataFrame:
    """Per sidewalk key: has a start ramp, has an end ramp, has a mid ramp."""
    pos = F.col("position")
    return classified.filter(F.col("sw_pkey").isNotNull()).groupBy(F.col("sw_pkey").alias("k")).agg(
        F.bool_or(pos == "start").alias("has_start"),
        F.bool_or(pos == "end").alias("has_end"),
        F.bool_or(pos == "mid").alias("has_mid"),
    )


def midblock_lines(crosswalks_m: DataFrame, pivot: DataFrame, lines: DataFrame) -> DataFrame:
    """A two-point line in meters between the left and right sidewalks at each midblock crosswalk."""
    street = first_per_key(pivot, "pkey").select(F.col("pkey").alias("st_pkey"), "pkey_left", "pkey_right")
    left = lines.select(F.col("pkey").alias("pkey_left"), F.col("geometry").alias("l_line"))
    right = lines.select(F.col("pkey").alias("pkey_right"), F.col("geometry").alias("r_line"))
    rows = crosswalks_m.filter(F.col("midblock") == "Y").join(street, "st_pkey").join(left, "pkey_left").join(right, "pkey_right")
    px, py = F.col("geometry.x"), F.col("geometry.y")
    a = G.closest_point(G.segments(G.measured(F.col("l_line"))), px, py)
    b = G.closest_point(G.segments(G.measured(F.col("r_line"))), px, py)
    line = F.array(G.point(a["x"], a["y"]), G.point(b["x"], b["y"]))
    return rows.select("objectid", "st_pkey", "pkey_left", "pkey_right", "region", "epsg", line.alias("geometry"))


def flag_midblock_ramps(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Adds ``curbramps``: 1 if the sidewalks on both sides have a ramp along the way, else 0."""
    lf = flags.select(F.col("k").alias("pkey_left"), F.col("has_mid").alias("l_mid"))
    rf = flags.select(F.col("k").alias("pkey_right"), F.col("has_mid").alias("r_mid"))
    both = F.coalesce(F.col("l_mid"), F.lit(False)) & F.coalesce(F.col("r_mid"), F.lit(False))
    rows = lines.join(lf, "pkey_left", "left").join(rf, "pkey_right", "left")
    return rows.select(*lines.columns, both.cast("int").alias("curbramps"))


def midblock_crossings(crosswalks_m: DataFrame, pivot: DataFrame, lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Midblock crossing lines in degrees with their curb ramp flag."""
    rows = flag_midblock_ramps(midblock_lines(crosswalks_m, pivot, lines), flags)
    return rows.select(
        "objectid", "st_pkey", P.lonlat_line(F.col("geometry"), F.col("epsg")).alias("geometry"), F.lit(True).alias("marked"), "curbramps"
    )


def directed_edges(streets_m: DataFrame, pivot: DataFrame, digits: int = 2) -> DataFrame:
    """A forward and a reverse edge per street with a non-zero segment.

    u and v are the rounded first and last vertex; azimuth is the bearing of
    the first non-zero segment; the reverse edge swaps left and right.
    """
    sides = pivot.select(F.col("objectid").alias("edge_id"), "pkey_left", "pkey_right", "sw_left", "sw_right")
    base = streets_m.select(F.col("objectid").alias("edge_id"), "pkey", "geometry", "region").join(sides, "edge_id", "left")

    def edge(line, forward: bool, left_k, right_k, left_w, right_w):
        def build(ln):
            k = G.n_segments(ln)
            moving = F.filter(
                F.zip_with(F.slice(ln, 1, k), F.slice(ln, 2, k), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                lambda s: (s["a"]["x"] != s["b"]["x"]) | (s["a"]["y"] != s["b"]["y"]),
            )
            u = G.first_point(ln)
            v = G.last_point(ln)
            return F.struct(
                F.lit(forward).alias("forward"),
                G.rnd(u["x"], digits).alias("u_x"), G.rnd(u["y"], digits).alias("u_y"),
                G.rnd(v["x"], digits).alias("v_x"), G.rnd(v["y"], digits).alias("v_y"),
                G.let(F.get(moving, 0), lambda s0: G.bearing(s0["a"], s0["b"])).alias("azimuth"),
                left_k.alias("pkey_left"), right_k.alias("pkey_right"),
                left_w.alias("sw_left"), right_w.alias("sw_right"),
            )

        return G.let(line, build)

    g = F.col("geometry")
    fwd = edge(g, True, F.col("pkey_left"), F.col("pkey_right"), F.col("sw_left"), F.col("sw_right"))
    rev = edge(F.reverse(g), False, F.col("pkey_right"), F.col("pkey_left"), F.col("sw_right"), F.col("sw_left"))
    has_segment = F.exists(
        F.zip_with(F.slice(g, 1, G.n_segments(g)), F.slice(g, 2, G.n_segments(g)), lambda a, b: (a["x"] != b["x"]) | (a["y"] != b["y"])),
        lambda ok: ok,
    )
    return base.filter(has_segment).select("edge_id", "pkey", "region", F.inline(F.array(fwd, rev))).select(
        "edge_id", "forward", "pkey", "u_x", "u_y", "v_x", "v_y", "azimuth",
        "pkey_left", "pkey_right", "sw_left", "sw_right", "region",
    )


def circular_order(edges: DataFrame) -> DataFrame:
    """Rank out-edges of each node by azimuth; ccw is the previous, cw the next, wrapping."""
    node = Window.partitionBy("region", "u_x", "u_y")
    ordered = node.orderBy("azimuth", "edge_id", "forward")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    me = F.struct(F.col("edge_id").alias("id"), F.col("forward").alias("fw"))
    rows = edges.select(
        "edge_id",
        "forward",
        (F.row_number().over(ordered) - 1).cast("int").alias("rank"),
        F.count(F.lit(1)).over(node).cast("int").alias("n_out"),
        F.coalesce(F.lag(me).over(ordered), F.last(me).over(whole)).alias("_ccw"),
        F.coalesce(F.lead(me).over(ordered), F.first(me).over(whole)).alias("_cw"),
    )
    return rows.select(
        "edge_id", "forward", "rank", "n_out",
        F.col("_ccw.id").alias("ccw_edge_id"), F.col("_ccw.fw").alias("ccw_forward"),
        F.col("_cw.id").alias("cw_edge_id"), F.col("_cw.fw").alias("cw_forward"),
    )


def _d2(p, ux, uy):
    return (p["x"] - ux) * (p["x"] - ux) + (p["y"] - uy) * (p["y"] - uy)


def corner_crossings(edges: DataFrame, order: DataFrame, lines: DataFrame, min_out: int = 3) -> DataFrame:
    """One crossing per out-edge at nodes with ``min_out`` or more out-edges.

    The left corner is the end of the edge's left sidewalk nearest the node,
    else the nearest end of the counterclockwise edge's right sidewalk; the
    right corner is the nearest end of the right sidewalk, else of the
    clockwise edge's left sidewalk.  Rows with a missing corner are dropped.
    """
    e = edges.join(order, ["edge_id", "forward"]).filter(F.col("n_out") >= min_out)
    ends = lines.select(
        F.col("pkey").alias("k"), G.first_point(F.col("geometry")).alias("f"), G.last_point(F.col("geometry")).alias("l")
    )
    ux, uy = F.col("u_x"), F.col("u_y")

    def left_end(f, l):
        return F.when(_d2(l, ux, uy) < _d2(f, ux, uy), l).otherwise(f)

    def right_end(f, l):
        return F.when(_d2(f, ux, uy) < _d2(l, ux, uy), f).otherwise(l)

    neighbor = edges.select(
        F.col("edge_id").alias("n_id"), F.col("forward").alias("n_fw"),
        F.col("pkey_left").alias("n_left"), F.col("pkey_right").alias("n_right"),
    )
    ccw = neighbor.select(
        F.col("n_id").alias("ccw_edge_id"), F.col("n_fw").alias("ccw_forward"), F.col("n_right").alias("ccw_sw_right")
    )
    cw = neighbor.select(F.col("n_id").alias("cw_edge_id"), F.col("n_fw").alias("cw_forward"), F.col("n_left").alias("cw_sw_left"))
    rows = (
        e.join(ccw, ["ccw_edge_id", "ccw_forward"], "left")
        .join(cw, ["cw_edge_id", "cw_forward"], "left")
        .join(ends.select(F.col("k").alias("pkey_left"), F.col("f").alias("lf"), F.col("l").alias("ll")), "pkey_left", "left")
        .join(ends.select(F.col("k").alias("pkey_right"), F.col("f").alias("rf"), F.col("l").alias("rl")), "pkey_right", "left")
        .join(ends.select(F.col("k").alias("ccw_sw_right"), F.col("f").alias("cf"), F.col("l").alias("cl")), "ccw_sw_right", "left")
        .join(ends.select(F.col("k").alias("cw_sw_left"), F.col("f").alias("wf"), F.col("l").alias("wl")), "cw_sw_left", "left")
    )
    left_corner = F.coalesce(
        F.when(F.col("lf").isNotNull(), left_end(F.col("lf"), F.col("ll"))),
        F.when(F.col("cf").isNotNull(), right_end(F.col("cf"), F.col("cl"))),
    )
    right_corner = F.coalesce(
        F.when(F.col("rf").isNotNull(), right_end(F.col("rf"), F.col("rl"))),
        F.when(F.col("wf").isNotNull(), left_end(F.col("wf"), F.col("wl"))),
    )
    return (
        rows.withColumn("_lc", left_corner)
        .withColumn("_rc", right_corner)
        .filter(F.col("_lc").isNotNull() & F.col("_rc").isNotNull())
        .select(
            "edge_id", "forward", F.col("pkey").alias("st_pkey"),
            F.col("pkey_left").alias("sw_left"), F.col("pkey_right").alias("sw_right"),
            "ccw_sw_right", "cw_sw_left",
            F.array(F.col("_lc"), F.col("_rc")).alias("geometry"),
        )
    )


def flag_ramps_by_key(crossings: DataFrame, flags: DataFrame) -> DataFrame:
    """curbramps = (start(sw_left) or end(ccw_sw_right)) and (end(sw_right) or start(cw_sw_left))."""
    def look(key: str, prefix: str) -> DataFrame:
        return flags.select(
            F.col("k").alias(key), F.col("has_start").alias(f"{prefix}_s"), F.col("has_end").alias(f"{prefix}_e")
        )

    rows = (
        crossings.join(look("sw_left", "a"), "sw_left", "left")
        .join(look("ccw_sw_right", "b"), "ccw_sw_right", "left")
        .join(look("sw_right", "c"), "sw_right", "left")
        .join(look("cw_sw_left", "d"), "cw_sw_left", "left")
    )

    def t(c):
        return F.coalesce(F.col(c), F.lit(False))

    ok = (t("a_s") | t("b_e")) & (t("c_e") | t("d_s"))
    return rows.select("edge_id", "forward", ok.cast("int").alias("curbramps"))


def street_junctions(streets: DataFrame, digits: int = 6) -> DataFrame:
    """Nodes of degree 1 or above 2; parallel edges count once, self-loops twice."""
    g = F.col("geometry")
    lines = streets.filter(F.size(g) >= 2)
    u = F.struct(G.rnd(G.first_point(g)["x"], digits).alias("x"), G.rnd(G.first_point(g)["y"], digits).alias("y"))
    v = F.struct(G.rnd(G.last_point(g)["x"], digits).alias("x"), G.rnd(G.last_point(g)["y"], digits).alias("y"))
    edges = lines.select("region", F.least(u, v).alias("a"), F.greatest(u, v).alias("b")).distinct()
    ends = edges.select("region", F.explode(F.array("a", "b")).alias("n"))
    return (
        ends.groupBy("region", "n")
        .agg(F.count(F.lit(1)).alias("degree"))
        .filter((F.col("degree") == 1) | (F.col("degree") > 2))
        .select("region", F.col("n.x").alias("x"), F.col("n.y").alias("y"), "degree")
    )


def node_keys(streets: DataFrame, digits: int = 6) -> DataFrame:
    scale = float(10**digits)

    def key(c):
        return F.when(G.is_finite(c), F.rint(c * F.lit(scale)).cast("long"))

    return streets.select("objectid", F.posexplode("geometry").alias("vertex", "p")).select(
        "objectid", F.col("vertex").cast("int").alias("vertex"), key(F.col("p.x")).alias("kx"), key(F.col("p.y")).alias("ky")
    )
