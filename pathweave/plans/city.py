"""Jobs of the centerline build: cleaning the city inventories, placing
sidewalks on their streets, curb ramps, street graph and corner crossings.

Metric work uses one UTM zone per region, picked from the center of the
region's street extent (:func:`region_zones`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.functions import projection as P
from pathweave.operators import clean as C
from pathweave.operators import drawing as D
from pathweave.operators import measure as M
from pathweave.operators import spatial as SP
from pathweave.operators import streets as S
from pathweave.session import broadcast_if_small, cut_lineage
from pathweave.sources.tables import load


# ---------------------------------------------------------------- inputs


def region_zones(spark: SparkSession, folder: str) -> DataFrame:
    """region, zone, epsg of every region with street vertices."""
    return broadcast_if_small(choose_utm_zone(spark, folder))


def streets(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_centerlines(load(spark, folder, "centerlines"), load(spark, folder, "street_structures"))


def sidewalks(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_sidewalks(load(spark, folder, "sidewalk_inventory"))


def ramps(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_curb_ramps(load(spark, folder, "curb_ramps"))


def elevator_paths(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_elevator_paths(load(spark, folder, "elevator_paths"))


def in_meters(spark: SparkSession, folder: str, df: DataFrame, lines=(), points=()) -> DataFrame:
    return M.to_meters(df, region_zones(spark, folder), lines=tuple(lines), points=tuple(points))


def sidewalks_m(spark: SparkSession, folder: str) -> DataFrame:
    return in_meters(spark, folder, sidewalks(spark, folder), lines=["geometry"])


def sidewalk_lines_m(spark: SparkSession, folder: str) -> DataFrame:
    """One metric line per sidewalk key (smallest objectid, 2+ vertices).

    Several joins of the crossing and ramp jobs read these lines, so they are
    materialized once rather than projected again for every join.
    """
    return cut_lineage(S.one_line_per_key(sidewalks_m(spark, folder)))


def streets_m(spark: SparkSession, folder: str) -> DataFrame:
    """Clean streets in meters, materialized once: the street graph reads their lines many times."""
    return cut_lineage(in_meters(spark, folder, streets(spark, folder), lines=["geometry"]))


def ramps_m(spark: SparkSession, folder: str) -> DataFrame:
    return in_meters(spark, folder, ramps(spark, folder), points=["geometry"])


# ---------------------------------------------------------------- cleaning


def clean_centerlines(spark: SparkSession, folder: str) -> DataFrame:
    """Streets without excluded segment types, alleys and trails, with their layer."""
    return streets(spark, folder)


def street_layer_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Layer of each street from bridge, viaduct, ramp and tunnel name tokens."""
    return C.street_layer_from_name(load(spark, folder, "centerlines"))


def street_layer_from_structures(spark: SparkSession, folder: str) -> DataFrame:
    """Name layer overridden by tunnel-like and bridge-like structure codes."""
    return C.street_layer_from_structures(load(spark, folder, "centerlines"), load(spark, folder, "street_structures"))


def clean_sidewalks(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk rows with metric width and mapped surface, unimproved dropped."""
    return sidewalks(spark, folder)


def dedupe_sidewalks_per_side(spark: SparkSession, folder: str) -> DataFrame:
    """First sidewalk per street side on streets with more than two sidewalks."""
    return C.dedupe_sidewalks_per_side(sidewalks(spark, folder))


def clean_curb_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """Ramps with a sidewalk key and usable coordinates."""
    return ramps(spark, folder)


def clean_crosswalks(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk points with usable coordinates."""
    return C.clean_crosswalks(load(spark, folder, "crosswalk_points"))


def clean_elevator_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Elevator and indoor paths marked for use."""
    return elevator_paths(spark, folder)


def apply_sidewalk_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk table after manual removals and additions."""
    return C.apply_sidewalk_edits(load(spark, folder, "sidewalk_inventory"), load(spark, folder, "network_edits"))


def apply_street_layer_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Street layer after name rules, structure codes and manual layer edits."""
    layers = street_layer_from_structures(spark, folder)
    return C.apply_street_layer_edits(layers, load(spark, folder, "network_edits"))


def sidewalks_with_street(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated sidewalks with their street's name and layer."""
    return C.sidewalks_with_street(dedupe_sidewalks_per_side(spark, folder), streets(spark, folder))


# ---------------------------------------------------------------- measures


def layer_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds and center of each region's street centerlines."""
    return M.layer_extent(load(spark, folder, "centerlines"))


def choose_utm_zone(spark: SparkSession, folder: str) -> DataFrame:
    """UTM zone and EPSG code per region."""
    return M.utm_zones(M.layer_extent(load(spark, folder, "centerlines")))


def reproject_to_utm(spark: SparkSession, folder: str) -> DataFrame:
    """Curb ramps in their region's UTM meters."""
    r = ramps_m(spark, folder)
    return r.select("objectid", "epsg", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))


def planar_length(spark: SparkSession, folder: str) -> DataFrame:
    """Metric length of every clean sidewalk, 2 decimals."""
    s = sidewalks_m(spark, folder)
    return s.select("objectid", G.rnd(G.planar_length(F.col("geometry")), 2).alias("length"))


def sidewalk_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Point halfway along each sidewalk, in meters."""
    return M.midpoints(sidewalks_m(spark, folder), ["objectid"])


def ramp_sidewalk_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from each ramp to the sidewalk it names."""
    lines = sidewalk_lines_m(spark, folder).select(F.col("pkey").alias("sw_pkey"), F.col("geometry").alias("line"))
    r = ramps_m(spark, folder).join(lines, "sw_pkey")
    near = G.closest_point(G.segments(G.measured(F.col("line"))), F.col("geometry.x"), F.col("geometry.y"))
    return r.select("objectid", "sw_pkey", F.sqrt(near["d2"]).alias("distance"))


def cut_lines_at_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalks cut 10 meters from their start."""
    return M.cut_at(sidewalks_m(spark, folder), ["objectid"], 10.0)


def line_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of every sidewalk with running measures."""
    s = sidewalks_m(spark, folder).filter(F.size("geometry") >= 2)
    return M.line_segments(s, ["objectid"])


def distinct_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rounded metric ends of elevator paths and sidewalks."""
    paths = in_meters(spark, folder, elevator_paths(spark, folder), lines=["geometry"]).select("region", "geometry")
    walks = sidewalks_m(spark, folder).select("region", "geometry")
    lines = paths.unionByName(walks).filter(F.size("geometry") >= 1)
    g = F.col("geometry")
    ends = lines.select("region", F.explode(F.array(G.first_point(g), G.last_point(g))).alias("p"))
    return ends.select("region", G.rnd(F.col("p.x"), 3).alias("x"), G.rnd(F.col("p.y"), 3).alias("y")).distinct()


def split_evenly(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalks split into equal pieces of at most 20 meters."""
    return M.split_evenly(sidewalks_m(spark, folder), ["objectid"])


# ---------------------------------------------------------------- sidewalks and streets


def infer_sidewalk_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Street side and signed offset of each sidewalk."""
    ws = sidewalks_with_street(spark, folder)
    return S.infer_offsets(ws, sidewalks_m(spark, folder), streets_m(spark, folder))


def pivot_sidewalk_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Left and right sidewalk key and offset of every street."""
    return S.pivot_sides(streets(spark, folder), infer_sidewalk_offsets(spark, folder))


def null_dangling_sidewalk_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot with keys of sidewalks removed by edits set to null."""
    return S.null_dangling_refs(pivot_sidewalk_sides(spark, folder), apply_sidewalk_edits(spark, folder))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return S.classify_ramps(ramps_m(spark, folder), sidewalk_lines_m(spark, folder))


def classify_curb_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each ramp along its sidewalk."""
    return _classified(spark, folder).select("objectid", "sw_pkey", "fraction", "position")


def relocate_curb_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """Ramps moved onto their sidewalk line."""
    lines_deg = S.one_line_per_key(sidewalks(spark, folder).withColumn("epsg", F.lit(None).cast("int")))
    return S.relocate_ramps(_classified(spark, folder), lines_deg)


def midblock_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing lines between left and right sidewalks at midblock crosswalks."""
    crosswalks = in_meters(spark, folder, clean_crosswalks(spark, folder), points=["geometry"])
    flags = S.ramp_flags(_classified(spark, folder))
    return S.midblock_crossings(crosswalks, pivot_sidewalk_sides(spark, folder), sidewalk_lines_m(spark, folder), flags)


def directed_street_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Forward and reverse edge of every street with bearing and sidewalk keys."""
    return S.directed_edges(streets_m(spark, folder), pivot_sidewalk_sides(spark, folder))


def circular_edge_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and circular neighbors of every out-edge at its node."""
    return S.circular_order(directed_street_edges(spark, folder))


def draw_corner_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Corner crossings at junctions of three or more streets."""
    edges = cut_lineage(directed_street_edges(spark, folder))
    return S.corner_crossings(edges, S.circular_order(edges), sidewalk_lines_m(spark, folder))


def flag_crossing_ramps_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Corner crossings flagged when both corners have curb ramps."""
    flags = S.ramp_flags(_classified(spark, folder))
    return S.flag_ramps_by_key(draw_corner_crossings(spark, folder), flags)


def street_junctions(spark: SparkSession, folder: str) -> DataFrame:
    """Dead ends and junctions of three or more streets."""
    return S.street_junctions(streets(spark, folder))


def node_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Integer node keys of every street vertex."""
    return S.node_keys(streets(spark, folder))


# ---------------------------------------------------------------- distance joins


def _metric_sidewalk_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sidewalks_m(spark, folder).filter(F.size("geometry") >= 2).select(
        F.col("objectid").alias("sidewalk_objectid"), "region", "geometry"
    )


def _metric_ramp_points(spark: SparkSession, folder: str) -> DataFrame:
    return ramps_m(spark, folder).select(F.col("objectid").alias("ramp_objectid"), "region", "geometry")


def ramps_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    """All (ramp, sidewalk) pairs of a region within 2 m."""
    near = SP.points_near_lines(
        _metric_ramp_points(spark, folder), ["ramp_objectid"], _metric_sidewalk_lines(spark, folder), ["sidewalk_objectid"], 2.0
    )
    return near.select("ramp_objectid", "sidewalk_objectid", F.sqrt("d2").alias("distance"))


def nearest_sidewalk_per_ramp(spark: SparkSession, folder: str) -> DataFrame:
    """Closest sidewalk of its region for every ramp, without a distance limit."""
    best = SP.nearest_lines(
        _metric_ramp_points(spark, folder), ["ramp_objectid"], _metric_sidewalk_lines(spark, folder), "sidewalk_objectid"
    )
    return best.select("ramp_objectid", "sidewalk_objectid", F.sqrt("d2").alias("distance"))


def snap_elevator_path_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Elevator paths with both ends moved onto the nearest sidewalk whose widened box holds them."""
    degrees = elevator_paths(spark, folder).select("path_id", F.col("geometry").alias("degrees"))
    paths = cut_lineage(in_meters(spark, folder, elevator_paths(spark, folder), lines=["geometry"]))
    placed = SP.path_ends_on_lines(paths, "path_id", _metric_sidewalk_lines(spark, folder), "sidewalk_objectid")
    start, end = (F.when(F.col(q).isNotNull(), P.lonlat_point(F.col(q), F.col("epsg"))) for q in ("q0", "q1"))
    rows = placed.join(degrees, "path_id").withColumn("first", start).withColumn("last", end)
    return rows.select(
        "path_id",
        SP.with_ends(F.col("degrees"), F.col("first"), F.col("last")).alias("geometry"),
        F.col("q0").isNotNull().alias("start_snapped"),
        F.col("q1").isNotNull().alias("end_snapped"),
    )


def split_sidewalks_at_path_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalks cut where elevator paths end on or near them; short pieces flagged flat."""
    walks = sidewalks_m(spark, folder).filter((F.size("geometry") >= 2) & (G.planar_length(F.col("geometry")) > 0))
    cuts = SP.cuts_at_ends(distinct_path_ends(spark, folder), walks, "objectid")
    pieces = M.split_at_measures(walks.select("objectid", "geometry", "region"), cuts, ["objectid"])
    return pieces.select("objectid", "piece", "geometry", "length", (F.col("length") < 8).alias("flat"))


def distinct_path_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rounded metric ends of elevator paths: region, x, y."""
    paths = in_meters(spark, folder, elevator_paths(spark, folder), lines=["geometry"]).filter(F.size("geometry") >= 1)
    g = F.col("geometry")
    ends = paths.select("region", F.explode(F.array(G.first_point(g), G.last_point(g))).alias("p"))
    return ends.select("region", G.rnd(F.col("p.x"), 3).alias("x"), G.rnd(F.col("p.y"), 3).alias("y")).distinct()


# ---------------------------------------------------------------- drawn sidewalks and blocks

_EDIT_ORDER_BASE = 1 << 62


def patched_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk offsets after manual edits: removed sidewalks dropped, added ones with their given offset.

    objectid orders the rows; added rows sort after every inventory row.
    """
    inferred = infer_sidewalk_offsets(spark, folder)
    patched = apply_sidewalk_edits(spark, folder)
    kept = inferred.join(patched.filter(~F.col("from_edit")).select("pkey").distinct(), "pkey", "left_semi")
    added = patched.filter(F.col("from_edit") & F.col("offset").isNotNull() & F.col("streets_pkey").isNotNull()).select(
        (F.lit(_EDIT_ORDER_BASE) - F.col("pkey")).alias("objectid"), "pkey", "streets_pkey",
        F.when(F.col("offset") > 0, F.lit("left")).otherwise(F.lit("right")).alias("street_side"), "offset",
    )
    return kept.select("objectid", "pkey", "streets_pkey", "street_side", "offset").unionByName(added)


def _half_edges(spark: SparkSession, folder: str, patched: bool) -> DataFrame:
    offsets = patched_offsets(spark, folder) if patched else infer_sidewalk_offsets(spark, folder)
    pivot = S.pivot_sides(streets(spark, folder), offsets)
    metric = streets_m(spark, folder)
    edges = cut_lineage(S.directed_edges(metric, pivot))
    return cut_lineage(D.half_edges(edges, S.circular_order(edges), metric))


def corners_of(hedges: DataFrame, lines: DataFrame) -> DataFrame:
    """Corner crossings between sidewalk lines, from half-edges that carry their circular order."""
    order = ["rank", "n_out", "ccw_edge_id", "ccw_forward", "cw_edge_id", "cw_forward"]
    return S.corner_crossings(hedges.drop("line", *order), hedges.select("edge_id", "forward", *order), lines)


def drawn_sidewalks_m(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn sidewalk lines in meters, one per street side, with edits applied."""
    return D.draw_sidewalks(_half_edges(spark, folder, patched=True))


def draw_sidewalks(spark: SparkSession, folder: str) -> DataFrame:
    """One offset sidewalk line per street side, joined or trimmed at corners, in lon/lat."""
    drawn = M.attach_epsg(drawn_sidewalks_m(spark, folder), region_zones(spark, folder))
    return drawn.select(
        "edge_id", "forward", "st_pkey", "sw_pkey", "offset",
        P.lonlat_line(F.col("geometry"), F.col("epsg")).alias("geometry"),
        G.planar_length(F.col("geometry")).alias("length"),
        "region",
    )


def trace_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Street sides with sidewalks chained into block paths, each closed or open."""
    hedges = _half_edges(spark, folder, patched=False)
    biggest = hedges.filter(F.col("sw_left").isNotNull()).groupBy("region").count().agg(F.max("count")).first()[0] or 1
    return D.trace_blocks(hedges, biggest)


def replace_sidewalk_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Patched sidewalks carrying the drawn line of their street and side instead of the surveyed one."""
    patched = apply_sidewalk_edits(spark, folder)
    offsets = patched_offsets(spark, folder)
    first_offset = offsets.groupBy("pkey").agg(F.min(F.struct("objectid", "offset")).alias("_o")).select(
        "pkey", F.col("_o.offset").alias("_inferred")
    )
    rows = patched.join(first_offset, "pkey", "left").withColumn("offset", F.coalesce("offset", "_inferred")).drop("_inferred")
    rows = rows.filter(F.col("offset").isNotNull())
    drawn = draw_sidewalks(spark, folder).select("edge_id", "st_pkey", "forward", "geometry")
    out = D.replace_geometry(rows, drawn)
    return out.select("pkey", "streets_pkey", "side", "surface", "width", "offset", "from_edit", "region", "geometry")


def straighten_t_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Corner crossings with T-junction corners moved onto the edge's own sidewalks."""
    hedges, lines = _half_edges(spark, folder, patched=False), sidewalk_lines_m(spark, folder)
    return D.straighten_t_crossings(corners_of(hedges, lines), hedges, lines)


# ---------------------------------------------------------------- written tables


def write_patched_sidewalks(spark: SparkSession, folder: str, out: str) -> None:
    """Write the sidewalk table after manual edits, partitioned by region.

    Added rows are numbered from the edit order of their region, so a rerun
    gives them the same keys; the output is replaced as a whole.
    """
    apply_sidewalk_edits(spark, folder).write.mode("overwrite").partitionBy("region").parquet(out)


def write_edited_streets(spark: SparkSession, folder: str, out: str) -> None:
    """Write the clean street table with the manually edited layer, partitioned by region."""
    layers = apply_street_layer_edits(spark, folder).select("objectid", F.col("layer").alias("_edited_layer"), "edited")
    rows = streets(spark, folder).join(layers, "objectid").withColumn("layer", F.col("_edited_layer")).drop("_edited_layer")
    rows.write.mode("overwrite").partitionBy("region").parquet(out)
