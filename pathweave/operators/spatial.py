"""Distance joins as grid equi-joins.

A bare distance predicate between two tables plans as a nested loop.  These
operators instead cover every line *segment* (widened by the search radius)
with square grid cells, put every point in the cell that holds it, and
equi-join on ``(region, cell x, cell y)``.  Exact distances are computed only
for the candidate pairs, and segment pairs are reduced to feature pairs with
an aggregation.  A hot region spreads over many cells; a hot cell is split by
AQE's skew-join handling.

Inputs are in meters.  Line tables carry ``key`` columns, ``region`` and a
``geometry`` line; point tables carry ``key`` columns, ``region`` and a point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathweave.functions import geometry as G

DEFAULT_CELL = 25.0
#: Meters by which covers are widened so that rounding never leaves out a cell.
ROUNDING = 1e-6
#: Cells of the search pyramid grow by 2 to this power a level; the top ones (800 km) hold a region or nearly.
FAN = 3
LEVELS = 6


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def _cover(x0: Column, y0: Column, x1: Column, y1: Column, cell: float) -> Column:
    """Array of (cx, cy) cells covering the box [x0, x1] x [y0, y1]."""
    return F.flatten(
        F.transform(
            F.sequence(_cell(x0, cell), _cell(x1, cell)),
            lambda i: F.transform(
                F.sequence(_cell(y0, cell), _cell(y1, cell)),
                lambda j: F.struct(i.alias("cx"), j.alias("cy")),
            ),
        )
    )


def explode_segments(lines: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """One row per segment: keys, region, struct s<ax, ay, bx, by, m0, len, i>."""
    return lines.select(
        *keys, "region", F.explode(G.segments(G.measured(F.col(geometry)))).alias("s")
    )


def segment_cells(segs: DataFrame, radius: float, cell: float) -> DataFrame:
    """A row for every cell that holds a point within ``radius`` of the segment.

    The segment is walked column by column, so the number of cells grows with
    its length and not with the area of its box.
    """
    s, r = F.col("s"), float(radius) + ROUNDING
    low, high = F.least(s["ax"], s["bx"]), F.greatest(s["ax"], s["bx"])
    # Height per meter along x; an upright segment spans its whole height in every column.
    rise = (s["by"] - s["ay"]) / F.when(s["bx"] != s["ax"], s["bx"] - s["ax"])

    def column(i: Column) -> Column:
        # The part of the segment from which the column's points are within reach.
        x0 = F.greatest(low, i * cell - r)
        x1 = F.least(high, (i + 1) * cell + r)
        y0 = F.coalesce(s["ay"] + (x0 - s["ax"]) * rise, s["ay"])
        y1 = F.coalesce(s["ay"] + (x1 - s["ax"]) * rise, s["by"])
        rows = F.sequence(_cell(F.least(y0, y1) - r, cell), _cell(F.greatest(y0, y1) + r, cell))
        return F.transform(rows, lambda j: F.struct(i.alias("cx"), j.alias("cy")))

    return segs.select("*", F.inline(F.flatten(F.transform(F.sequence(_cell(low - r, cell), _cell(high + r, cell)), column))))


def point_cells(points: DataFrame, point: str, cell: float) -> DataFrame:
    p = F.col(point)
    return points.withColumn("cx", _cell(p["x"], cell)).withColumn("cy", _cell(p["y"], cell))


def point_segment(s: Column, px: Column, py: Column) -> Column:
    """struct<d2, m> of the closest point of one segment to (px, py): squared distance and measure.

    Plain arithmetic, as it runs for every candidate pair of a join.
    """
    dx, dy = s["bx"] - s["ax"], s["by"] - s["ay"]
    l2 = dx * dx + dy * dy
    raw = ((px - s["ax"]) * dx + (py - s["ay"]) * dy) / F.when(l2 > 0, l2)
    t = F.coalesce(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    ex, ey = px - (s["ax"] + t * dx), py - (s["ay"] + t * dy)
    return F.struct((ex * ex + ey * ey).alias("d2"), (s["m0"] + t * s["len"]).alias("m"))


def points_near_lines(
    points: DataFrame,
    point_keys: list[str],
    lines: DataFrame,
    line_keys: list[str],
    radius: float,
    inclusive: bool = True,
    point: str = "geometry",
    cell: float | None = None,
) -> DataFrame:
    """Every (point, line) pair of one region within ``radius``.

    Returns point keys, line keys, ``d2`` (squared distance) and ``m`` (measure
    of the closest point on the line; ties: smallest measure).
    """
    cell = cell or max(DEFAULT_CELL, 2 * radius)
    segs = segment_cells(explode_segments(lines, line_keys), radius, cell)
    pts = point_cells(points.select(*point_keys, "region", F.col(point).alias("_p")), "_p", cell)
    pairs = pts.join(segs, ["region", "cx", "cy"])
    near = pairs.withColumn("_c", point_segment(F.col("s"), F.col("_p.x"), F.col("_p.y")))
    r2 = F.lit(float(radius) ** 2)
    near = near.filter(F.col("_c.d2") <= r2 if inclusive else F.col("_c.d2") < r2)
    best = near.groupBy(*point_keys, *line_keys).agg(
        F.min(F.struct(F.col("_c.d2").alias("d2"), F.col("_c.m").alias("m"))).alias("_b")
    )
    return best.select(*point_keys, *line_keys, F.col("_b.d2").alias("d2"), F.col("_b.m").alias("m"))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_distance2(s: Column, t: Column) -> Column:
    """Squared distance between two segments; 0 when they touch or cross."""
    o1 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"])
    o2 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"])
    o3 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"])
    o4 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"])
    proper = (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))
    ends = F.least(
        point_segment(s, t["ax"], t["ay"])["d2"],
        point_segment(s, t["bx"], t["by"])["d2"],
        point_segment(t, s["ax"], s["ay"])["d2"],
        point_segment(t, s["bx"], s["by"])["d2"],
    )
    return F.when(proper, F.lit(0.0)).otherwise(ends)


def lines_near_lines(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_keys: list[str],
    radius: float,
    inclusive: bool = False,
    cell: float | None = None,
) -> DataFrame:
    """Every (left line, right line) pair of one region closer than ``radius``.

    Returns the keys and ``d2``, the smallest squared segment distance.
    Left and right key names must differ.
    """
    cell = cell or max(DEFAULT_CELL, 2 * radius)
    ls = segment_cells(explode_segments(left, left_keys), radius, cell).withColumnRenamed("s", "_ls")
    rs = segment_cells(explode_segments(right, right_keys), 0.0, cell).withColumnRenamed("s", "_rs")
    pairs = ls.join(rs, ["region", "cx", "cy"])
    d2 = segments_distance2(F.col("_ls"), F.col("_rs"))
    r2 = F.lit(float(radius) ** 2)
    near = pairs.withColumn("_d2", d2).filter(F.col("_d2") <= r2 if inclusive else F.col("_d2") < r2)
    return near.groupBy(*left_keys, *right_keys).agg(F.min("_d2").alias("d2"))


def boxes_containing_points(
    points: DataFrame,
    point_keys: list[str],
    lines: DataFrame,
    line_keys: list[str],
    widen: float,
    point: str = "geometry",
    cell: float = DEFAULT_CELL,
) -> DataFrame:
    """(point, line) pairs where the line's bounding box widened by ``widen`` holds the point."""
    b = G.bbox(F.col("geometry"))
    boxes = lines.select(*line_keys, "region", b.alias("_b")).filter(F.col("_b.minx").isNotNull())
    w = F.lit(float(widen))
    boxes = boxes.select(
        "*",
        F.inline(_cover(F.col("_b.minx") - w, F.col("_b.miny") - w, F.col("_b.maxx") + w, F.col("_b.maxy") + w, cell)),
    )
    pts = point_cells(points.select(*point_keys, "region", F.col(point).alias("_p")), "_p", cell)
    pairs = pts.join(boxes, ["region", "cx", "cy"])
    inside = (
        (F.col("_p.x") >= F.col("_b.minx") - w) & (F.col("_p.x") <= F.col("_b.maxx") + w)
        & (F.col("_p.y") >= F.col("_b.miny") - w) & (F.col("_p.y") <= F.col("_b.maxy") + w)
    )
    return pairs.filter(inside).select(*point_keys, *line_keys)


def path_ends_on_lines(paths: DataFrame, path_key: str, lines: DataFrame, line_key: str, widen: float = 1.0) -> DataFrame:
    """Where both ends of each path meet the nearest line whose widened bounding box holds them.

    Returns the paths with ``q0`` and ``q1``, the closest points for the first
    and last vertex (null without such a line).  Ties go to the smallest key.
    """
    g = F.col("geometry")
    ends = paths.filter(F.size(g) >= 1).select(
        path_key, "region",
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_start"), G.first_point(g).alias("p")),
            F.struct(F.lit(False).alias("is_start"), G.last_point(g).alias("p")),
        )),
    )
    scored = (
        boxes_containing_points(ends, [path_key, "is_start"], lines, [line_key], widen, point="p").distinct()
        .join(ends, [path_key, "is_start"])
        .join(lines.select(line_key, F.col("geometry").alias("line")), line_key)
        .withColumn("_c", G.closest_point(G.segments(G.measured(F.col("line"))), F.col("p.x"), F.col("p.y")))
    )
    best = F.struct(F.col("_c.d2"), F.col(line_key), F.col("_c.x"), F.col("_c.y"))
    found = scored.groupBy(path_key).agg(
        F.min(F.when(F.col("is_start"), best)).alias("_s"), F.min(F.when(~F.col("is_start"), best)).alias("_e")
    )
    points = found.select(
        path_key,
        F.when(F.col("_s").isNotNull(), G.point(F.col("_s.x"), F.col("_s.y"))).alias("q0"),
        F.when(F.col("_e").isNotNull(), G.point(F.col("_e.x"), F.col("_e.y"))).alias("q1"),
    )
    return paths.join(points, path_key, "left")


def with_ends(line: Column, first: Column, last: Column) -> Column:
    """The line with its first and last vertex replaced where the given points are not null."""
    n = F.size(line)
    return F.transform(
        line,
        lambda p, i: F.when((i == n - 1) & last.isNotNull(), last).when((i == 0) & first.isNotNull(), first).otherwise(p),
    )


def cuts_at_ends(ends: DataFrame, lines: DataFrame, line_key: str, tol: float = 0.1, margin: float = 0.01) -> DataFrame:
    """Sorted distinct measures at which path ends (region, x, y) within ``tol`` cut each line.

    Measures closer than ``margin`` to an end of the line give no cut.
    """
    points = ends.select("region", F.struct("x", "y").alias("_eid"), G.point(F.col("x"), F.col("y")).alias("p")).distinct()
    near = points_near_lines(points, ["_eid"], lines.select(line_key, "region", "geometry"), [line_key], tol, point="p")
    lengths = lines.select(line_key, G.planar_length(F.col("geometry")).alias("_len"))
    inside = near.join(lengths, line_key).filter((F.col("m") >= margin) & (F.col("m") < F.col("_len") - margin))
    return inside.groupBy(line_key).agg(F.array_sort(F.collect_set("m")).alias("cuts"))


def occupied_pyramid(cells: DataFrame) -> list[DataFrame]:
    """Distinct occupied cells (region, cx, cy) from the finest level up; 8 x 8 cells make one of the next."""
    from pathweave.session import cut_lineage

    finest = cut_lineage(cells.select("region", "cx", "cy").distinct())
    coarser = [finest.select("region", F.shiftright("cx", FAN * k).alias("cx"), F.shiftright("cy", FAN * k).alias("cy")).distinct() for k in range(1, LEVELS)]
    return [finest, *coarser]


def cells_with_nearest(points: DataFrame, point_keys: list[str], levels: list[DataFrame], cell: float = DEFAULT_CELL) -> DataFrame:
    """The finest cells that may hold what is nearest to each point (``_p``).

    Every occupied cell bounds the distance to the nearest thing from both
    sides: at least as far as the cell's closest corner or edge, at most as
    far as its farthest corner.  From the top level down, cells that begin
    beyond the smallest upper bound are left out before the others are
    divided, so a remote point meets only the near edge of a dense area.
    """
    found = points.join(levels[-1], "region")
    everything = Window.partitionBy(*point_keys)
    for level in reversed(range(len(levels))):
        size = cell * 2 ** (FAN * level)

        def gaps(at: Column, number: Column) -> tuple[Column, Column]:
            before, after = number * size - at, at - (number + 1) * size
            return F.greatest(before, after, F.lit(0.0)), F.greatest(F.abs(before), F.abs(after))

        (near_x, far_x), (near_y, far_y) = gaps(F.col("_p.x"), F.col("cx")), gaps(F.col("_p.y"), F.col("cy"))
        found = found.select(*point_keys, "region", "_p", "cx", "cy", F.hypot(near_x, near_y).alias("_low"), F.min(F.hypot(far_x, far_y)).over(everything).alias("_high"))
        found = found.where(F.col("_low") <= F.col("_high") + 1e-3).drop("_low", "_high")
        if level:
            finer = levels[level - 1].select("region", F.shiftright("cx", FAN).alias("_x"), F.shiftright("cy", FAN).alias("_y"), F.col("cx").alias("_cx"), F.col("cy").alias("_cy"))
            found = found.withColumnsRenamed({"cx": "_x", "cy": "_y"}).join(finer, ["region", "_x", "_y"])
            found = found.drop("_x", "_y").withColumnsRenamed({"_cx": "cx", "_cy": "cy"})
    return found


def nearest_lines(
    points: DataFrame, point_keys: list[str], lines: DataFrame, line_key: str, point: str = "geometry", first_radius: float = 16.0
) -> DataFrame:
    """The closest line of its region for every point, with no distance limit.

    Points with a line within ``first_radius`` are matched in the cells around
    them.  The others go down a pyramid of occupied cells to the few that may
    hold the nearest line, however far away it is.  Ties go to the smallest
    line key.  Points of regions without lines give no row.
    """
    from pathweave.session import cut_lineage

    def closest(pairs: DataFrame) -> DataFrame:
        best = pairs.groupBy(*point_keys).agg(F.min(F.struct("d2", line_key)).alias("_b"))
        return best.select(*point_keys, F.col("_b.d2").alias("d2"), F.col(f"_b.{line_key}").alias(line_key))

    points = points.select(*point_keys, "region", F.col(point).alias("_p"))
    segs = cut_lineage(segment_cells(explode_segments(lines, [line_key]), 0.0, DEFAULT_CELL))
    d2 = point_segment(F.col("s"), F.col("_p.x"), F.col("_p.y"))["d2"]

    def measured(cells: DataFrame) -> DataFrame:
        return cells.join(segs, ["region", "cx", "cy"]).select(*point_keys, line_key, d2.alias("d2"))

    x, y, r = F.col("_p.x"), F.col("_p.y"), F.lit(float(first_radius))
    around = points.select("*", F.inline(_cover(x - r, y - r, x + r, y + r, DEFAULT_CELL)))
    found = cut_lineage(closest(measured(around).where(F.col("d2") <= r * r)))
    remote = cut_lineage(points.join(found, point_keys, "left_anti"))
    if remote.isEmpty():
        return found
    return found.unionByName(closest(measured(cells_with_nearest(remote, point_keys, occupied_pyramid(segs)))))
