"""End-to-end network builds and the OSM incline job.

Each build composes the jobs of the other plan modules into one feature
table per run, with ``layer_name``, ``region`` and a lon/lat ``geometry``
(``array<point>``; a point feature is a one-vertex array) plus the release
attributes of its layer.  Metric work is done in one UTM zone per region.

* :func:`build_centerline_network`: sidewalks drawn from the street graph,
  corner and midblock crossings, elevator paths, inclines from a
  triangulated junction surface, sidewalks split where elevator paths end.
* :func:`build_surveyed_network`: surveyed lines split where they meet, ends
  snapped together, crossings with curb ramp counts, inclines.
* :func:`build_osm_network`: one normalized OSM path layer (split at shared
  vertices, lengths, kerb-based curb ramps, sidewalk inclines) and one kerb
  layer.
* :func:`build_osm_campus_layers`: eight OSM layers kept apart, inclines
  before splitting, the six line layers split against each other.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.functions import projection as P
from pathweave.operators import elevation as E
from pathweave.operators import measure as M
from pathweave.operators import osm as O
from pathweave.operators import publish as PB
from pathweave.operators import routing as R
from pathweave.operators import spatial as SP
from pathweave.operators import streets as S
from pathweave.operators import surface as SF
from pathweave.plans import city, survey
from pathweave.plans import drawn as DN
from pathweave.plans import elevation as PE
from pathweave.plans import osm as PO
from pathweave.session import broadcast_if_small, cut_lineage
from pathweave.sources import geojson as GJ
from pathweave.sources.tables import load

# ---------------------------------------------------------------- shared steps


def _ends(lines: DataFrame, keys: list[str], zones: DataFrame | None = None) -> DataFrame:
    """First and last vertex of lines: keys, is_start, region, x, y; lines in degrees need their ``zones``."""
    g = F.col("geometry")
    ends = lines.filter(F.size(g) >= 2).select(
        *keys, "region",
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_start"), G.first_point(g).alias("p")),
            F.struct(F.lit(False).alias("is_start"), G.last_point(g).alias("p")),
        )),
    )
    if zones is not None:
        ends = M.to_meters(ends, zones, points=("p",))
    return ends.select(*keys, "is_start", "region", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def end_elevations(lines: DataFrame, keys: list[str], samples_m: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Elevation at both ends of lines: keys, z0 (first vertex), z1 (last vertex).

    Lines are in meters, or in degrees if ``zones`` is given.

    Linear on the Delaunay triangles of the samples, filled outside their
    hull one meter inside it or from the nearest sample.
    """
    samples_m = cut_lineage(samples_m)
    hulls = cut_lineage(SF.sample_hulls(samples_m))
    ends = cut_lineage(_ends(lines, keys, zones))
    levels: list[DataFrame] = []
    z = SF.interpolate(ends, keys + ["is_start"], samples_m, hulls, levels=levels)
    filled = SF.fill_outside_hull(ends.join(z, keys + ["is_start"]), keys + ["is_start"], samples_m, hulls, levels=levels)
    return filled.groupBy(*keys).agg(
        F.max(F.when(F.col("is_start"), F.col("z"))).alias("z0"),
        F.max(F.when(~F.col("is_start"), F.col("z"))).alias("z1"),
    )


def _with_epsg(df: DataFrame, zones: DataFrame) -> DataFrame:
    return M.attach_epsg(df, zones)


# ---------------------------------------------------------------- OSM


class OsmTables(NamedTuple):
    """Stored intermediate tables of the OSM builds."""

    nodes: DataFrame  # current nodes
    ways: DataFrame  # current ways
    zones: DataFrame  # region, zone, epsg from the extent of each region's assembled path lines
    edges: DataFrame  # routable path pieces with the region of their way


def osm_tables(spark: SparkSession, folder: str) -> OsmTables:
    nodes, ways = PO.stored_tables(spark, folder)
    lines = PO.stored_path_lines(nodes, ways)
    zones = broadcast_if_small(M.utm_zones(M.layer_extent(lines)))
    regions = ways.select(F.col("id").alias("way_id"), "region")
    return OsmTables(nodes, ways, zones, cut_lineage(PO.path_edges(nodes, ways, lines).join(regions, "way_id")))


def osm_junction_samples_m(spark: SparkSession, folder: str, nodes: DataFrame, ways: DataFrame, zones: DataFrame) -> DataFrame:
    """Raster elevation, rounded to 0.1 m, at OSM street junctions, in meters."""
    junctions = O.osm_junctions(nodes, O.street_ways(ways)).join(nodes.select("id", "region"), "id")
    pts = cut_lineage(junctions.select("id", "region", G.point(F.col("lon"), F.col("lat")).alias("p")))
    z = E.sample(pts.select("id", "p"), ["id"], load(spark, folder, "dem_cells")).filter(F.col("z").isNotNull())
    rows = pts.join(z.select("id", G.rnd(F.col("z"), 1).alias("z")), "id")
    rows = M.to_meters(rows, zones, points=("p",))
    return rows.select("region", F.col("p.x").alias("x"), F.col("p.y").alias("y"), "z")


def build_routing_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Directed OSM path edges with their islands and how far one gets without steps or raised kerbs."""
    return R.routing_graph(PO.osm_path_edges(spark, folder))


def find_sidewalks_missing_in_osm(spark: SparkSession, folder: str, within: float = 10.0) -> DataFrame:
    """How much of each inventory sidewalk has no OSM footway nearby: the basis of an import.

    A sidewalk is judged in pieces of at most 20 meters; a piece is mapped if
    an OSM footway (crossings excepted) passes closer than ``within`` meters
    to its midpoint.
    """
    zones = city.region_zones(spark, folder)
    walks = M.to_meters(city.sidewalks(spark, folder), zones, lines=("geometry",))
    pieces = cut_lineage(M.split_evenly(walks, ["objectid", "region"]))
    middles = M.midpoints(pieces.drop("length"), ["objectid", "piece", "region"]).select(
        "objectid", "piece", "region", G.point(F.col("x"), F.col("y")).alias("p")
    )
    footway = (F.col("subclass") == "footway") & F.coalesce(F.col("footway") != "crossing", F.lit(True))
    known = F.forall("geometry", lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    lines = osm_tables(spark, folder).edges.where(footway & known).select("way_id", F.col("piece").alias("way_piece"), "region", "geometry")
    lines = M.to_meters(lines, zones, lines=("geometry",))
    near = SP.points_near_lines(middles, ["objectid", "piece"], lines, ["way_id", "way_piece"], within, inclusive=False, point="p")
    mapped = near.select("objectid", "piece").distinct().withColumn("mapped", F.lit(True))
    rows = pieces.join(mapped, ["objectid", "piece"], "left")
    total, missing = F.sum("length"), F.sum(F.when(F.col("mapped").isNull(), F.col("length")).otherwise(0.0))
    return rows.groupBy("objectid", "region").agg(total.alias("length"), F.least(missing, total).alias("missing_length"))


def osm_incline(z0: Column, z1: Column, length: Column, min_length: float = 3.0) -> Column:
    """(z1 - z0) / length to 3 decimals clamped to [-1, 1]; 0 below ``min_length`` meters."""
    value = SF.incline(z0, z1, length)
    return F.when(length < min_length, F.lit(0.0)).otherwise(value)


def osm_sidewalk_inclines(spark: SparkSession, folder: str) -> DataFrame:
    """Incline of every OSM sidewalk piece: way_id, piece, length, incline."""
    return _sidewalk_inclines(spark, folder, osm_tables(spark, folder))


def _sidewalk_inclines(spark: SparkSession, folder: str, osm: OsmTables) -> DataFrame:
    pieces = osm.edges.filter(F.col("footway") == "sidewalk").select("way_id", "piece", "region", "geometry", "length")
    samples = osm_junction_samples_m(spark, folder, osm.nodes, osm.ways, osm.zones)
    z = end_elevations(pieces, ["way_id", "piece"], samples, osm.zones)
    rows = pieces.join(z, ["way_id", "piece"], "left")
    return rows.select("way_id", "piece", "length", osm_incline(F.col("z0"), F.col("z1"), F.col("length")).alias("incline"))


def build_osm_network(spark: SparkSession, folder: str) -> DataFrame:
    """One normalized OSM path layer and one kerb layer."""
    osm = osm_tables(spark, folder)
    inclines = _sidewalk_inclines(spark, folder, osm).select("way_id", "piece", "incline")
    paths = osm.edges.join(inclines, ["way_id", "piece"], "left").select(
        F.lit("paths").alias("layer_name"), "region", F.col("way_id").alias("id"), "piece",
        "subclass", "footway", "crossing", "foot", "indoor", "surface", "layer", "service", "brunnel",
        "curbramps", "length", "incline",
        F.lit(None).cast("string").alias("kerb"), F.lit(None).cast("int").alias("tactile_paving"),
        "geometry",
    )
    kerbs = O.normalize_barrier_tags(osm.nodes).join(osm.nodes.select("id", "region"), "id").select(
        F.lit("kerbs").alias("layer_name"), "region", "id", F.lit(0).alias("piece"), "kerb", "tactile_paving",
        F.array(G.point(F.col("lon"), F.col("lat"))).alias("geometry"),
    )
    return paths.unionByName(kerbs, allowMissingColumns=True)


CAMPUS_LINE_LAYERS = ["sidewalks", "crossings", "footways", "pedestrian_roads", "footyes", "stairs"]
CAMPUS_INCLINE_LAYERS = ["sidewalks", "footways", "pedestrian_roads", "footyes"]
CAMPUS_POINT_LAYERS = ["kerbs", "elevators"]


def campus_incline(z0: Column, z1: Column, length: Column, min_length: float = 3.0) -> Column:
    """Per-mille incline truncated to an int and clamped to [-999, 999]; 0 below ``min_length``."""
    raw = F.when((length > 0) & z0.isNotNull() & z1.isNotNull(), (z1 - z0) / length * 1000)
    value = F.when(raw.isNotNull(), F.least(F.greatest(raw.cast("long"), F.lit(-999)), F.lit(999)))
    return F.when(length < min_length, F.lit(0)).otherwise(value.cast("int"))


def build_osm_campus_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Eight OSM layers: six line layers split against each other, plus kerbs and elevators."""
    nodes, ways = PO.stored_tables(spark, folder)
    routed = cut_lineage(O.route_osm_layers(nodes, ways))
    line_rows = routed.filter(F.col("layer_name").isin(CAMPUS_LINE_LAYERS))
    line_ways = ways.join(line_rows.select("id").distinct(), "id", "left_semi")
    lines = O.assemble_way_lines(O.used_nodes(nodes, line_ways), line_ways).filter(F.col("geometry").isNotNull())
    lines = cut_lineage(
        line_rows.join(lines.select("id", "geometry", "region"), "id").withColumn(
            "length", G.rnd(G.haversine_length(F.col("geometry")), 1)
        )
    )
    zones = broadcast_if_small(M.utm_zones(M.layer_extent(lines)))
    sloped = lines.filter(F.col("layer_name").isin(CAMPUS_INCLINE_LAYERS))
    z = end_elevations(sloped, ["layer_name", "id"], osm_junction_samples_m(spark, folder, nodes, ways, zones), zones)
    inclines = sloped.join(z, ["layer_name", "id"], "left").select(
        "layer_name", "id", campus_incline(F.col("z0"), F.col("z1"), F.col("length")).alias("incline")
    )
    keyed = lines.select(F.struct("layer_name", "id").alias("id"), "geometry", F.map_from_arrays(F.array(), F.array()).cast("map<string,string>").alias("tags"))
    pieces = O.split_at_shared_vertices(keyed).select(
        F.col("way_id.layer_name").alias("layer_name"), F.col("way_id.id").alias("id"), "piece", "geometry"
    )
    attrs = lines.drop("geometry", "length").join(inclines, ["layer_name", "id"], "left")
    line_out = pieces.join(attrs, ["layer_name", "id"]).withColumn(
        "length", G.rnd(G.haversine_length(F.col("geometry")), 1)
    )
    point_rows = routed.filter(F.col("layer_name").isin(CAMPUS_POINT_LAYERS))
    points = point_rows.join(nodes.select("id", "lon", "lat", "region"), "id").select(
        "layer_name", "kind", "id", F.lit(0).alias("piece"), "surface", "crossing", "kerb", "tactile_paving", "opening_hours",
        "region", F.array(G.point(F.col("lon"), F.col("lat"))).alias("geometry"),
    )
    return line_out.unionByName(points, allowMissingColumns=True)


# ---------------------------------------------------------------- surveyed lines


def build_surveyed_network(spark: SparkSession, folder: str, flat_below: float = 1.0, limit: float = 0.99) -> DataFrame:
    """Surveyed sidewalks and crossings repaired into a routable network with inclines."""
    surveyed = survey.crossings_m(spark, folder)
    pieces = survey.noded_pieces(spark, folder, surveyed)
    snapped = cut_lineage(survey.snap_ends(pieces, surveyed))
    meta = surveyed.filter(F.col("kind") == "crossing").select("survey_id", "part", "region", "marked").dropDuplicates(["survey_id", "part"])
    walks_meta = survey.survey_sidewalks(spark, folder).select(
        "survey_id", "part", "region", "street_name", "surface", "width", "side"
    ).dropDuplicates(["survey_id", "part"])
    walk_lines = snapped.filter(F.col("kind") == "sidewalk").join(walks_meta, ["survey_id", "part"])
    # Sidewalk links come with the crossing layer but are sidewalks.
    links = surveyed.filter(F.col("kind") != "crossing").select("survey_id", "part", "region").distinct()
    walk_lines = walk_lines.unionByName(snapped.filter(F.col("kind") == "crossing").join(links, ["survey_id", "part"]), allowMissingColumns=True)
    samples = PE.junction_samples_m(spark, folder)
    z = end_elevations(walk_lines.select("survey_id", "part", "piece", "region", "geometry"), ["survey_id", "part", "piece"], samples)
    flatten = survey.flatten_flags(pieces, surveyed)
    walk_lines = walk_lines.join(z, ["survey_id", "part", "piece"], "left").join(flatten, ["survey_id", "part", "piece"], "left")
    incline = F.when(F.coalesce(F.col("flatten"), F.lit(False)) | (F.col("length") < flat_below), F.lit(0.0)).otherwise(
        SF.incline(F.col("z0"), F.col("z1"), F.col("length"), limit=limit)
    )
    zones = city.region_zones(spark, folder)
    sidewalks = _with_epsg(walk_lines, zones).select(
        F.lit("sidewalks").alias("layer_name"), "region", F.col("survey_id").alias("source_id"),
        F.lit("footway").alias("subclass"), F.lit("sidewalk").alias("footway"), "surface", "width",
        F.lit(0).alias("layer"), incline.alias("incline"),
        F.concat(F.lit("Sidewalk "), F.col("side"), F.lit(" of "), F.col("street_name")).alias("description"),
        P.lonlat_line(F.col("geometry"), F.col("epsg")).alias("geometry"),
    )
    ramps = survey.count_ramps_near_crossings(spark, folder)
    crossing_lines = snapped.filter(F.col("kind") == "crossing").join(meta, ["survey_id", "part"]).join(
        ramps, ["survey_id", "part"], "left"
    )
    crossings = _with_epsg(crossing_lines, zones).select(
        F.lit("crossings").alias("layer_name"), "region", F.col("survey_id").alias("source_id"),
        F.lit("footway").alias("subclass"), F.lit("crossing").alias("footway"),
        F.when(F.col("marked"), F.lit("marked")).when(~F.col("marked"), F.lit("unmarked")).alias("crossing"),
        F.coalesce(F.col("curbramps"), F.lit(False)).cast("int").alias("curbramps"),
        P.lonlat_line(F.col("geometry"), F.col("epsg")).alias("geometry"),
    )
    out = sidewalks.unionByName(crossings, allowMissingColumns=True)
    return out.withColumn("length", G.rnd(G.haversine_length(F.col("geometry")), 1))


# ---------------------------------------------------------------- street centerlines


def build_centerline_network(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalks, crossings and elevator paths drawn and annotated from the city inventories.

    Sidewalks are cut where crossings and elevator paths end on them.
    """
    zones = city.region_zones(spark, folder)
    network = DN.draw_network(spark, folder)
    layers = city.apply_street_layer_edits(spark, folder).groupBy(F.col("compkey").alias("st_pkey")).agg(F.min_by("layer", "objectid").alias("street_layer"))
    names = city.streets(spark, folder).groupBy(F.col("pkey").alias("st_pkey")).agg(F.min("name").alias("street_name")).join(layers, "st_pkey", "left")
    # Keys of added sidewalks are unique within a region only.
    attributes = city.apply_sidewalk_edits(spark, folder).groupBy("region", F.col("pkey").alias("sw_pkey")).agg(
        F.min(F.struct("surface", "width", "side")).alias("_a")
    ).select("region", "sw_pkey", "_a.*")

    z = end_elevations(network.sidewalks.select("side", "region", "geometry"), ["side"], PE.junction_samples_m(spark, folder))
    whole = network.sidewalks.join(z, "side", "left").select(
        F.col("side").alias("drawn"), "st_pkey", "sw_pkey", SF.incline(F.col("z0"), F.col("z1"), G.planar_length(F.col("geometry"))).alias("incline")
    )
    pieces = DN.split_drawn_sidewalks(network).withColumnRenamed("side", "drawn").join(whole, "drawn")
    pieces = pieces.join(names, "st_pkey", "left").join(attributes, ["region", "sw_pkey"], "left")
    sidewalks = _with_epsg(pieces, zones).select(
        F.lit("sidewalks").alias("layer_name"), "region", F.col("sw_pkey").alias("source_id"),
        F.lit("footway").alias("subclass"), F.lit("sidewalk").alias("footway"), "surface", "width",
        F.col("street_layer").alias("layer"),
        F.when(F.col("length") < 8, F.lit(0.0)).otherwise(F.col("incline")).alias("incline"),
        G.rnd(F.col("length"), 2).alias("length"),
        F.concat(F.lit("Sidewalk "), F.col("side"), F.lit(" of "), F.col("street_name")).alias("description"),
        _published("geometry"),
    )

    crossing_rows = _with_epsg(_drawn_crossings(spark, folder, network), zones).join(names, "st_pkey", "left")
    crossings = crossing_rows.select(
        F.lit("crossings").alias("layer_name"), "region", F.col("st_pkey").alias("source_id"),
        F.lit("footway").alias("subclass"), F.lit("crossing").alias("footway"),
        F.when(F.col("marked"), F.lit("marked")).when(~F.col("marked"), F.lit("unmarked")).alias("crossing"),
        F.col("curbramps").cast("int").alias("curbramps"),
        F.concat(F.lit("Crossing at "), F.col("street_name")).alias("description"),
        _published("geometry"),
    )

    lengths = network.paths.select("path_id", G.planar_length(F.col("geometry")).alias("length"))
    elevators = PB.standardize_elevator_paths(network.paths.withColumn("geometry", _published("geometry")), lengths)
    elevators = elevators.withColumn("layer_name", F.lit("elevator_paths"))
    out = sidewalks.unionByName(crossings, allowMissingColumns=True).unionByName(elevators, allowMissingColumns=True)
    return out.withColumn("length", F.coalesce(F.col("length"), G.rnd(G.haversine_length(F.col("geometry")), 1)))


def _published(line: str) -> Column:
    """A metric line in degrees with 8 decimals; ends that meet stay equal."""
    return G.quantize(P.lonlat_line(F.col(line), F.col("epsg")), 8).alias(line)


def _drawn_crossings(spark: SparkSession, folder: str, network: DN.DrawnNetwork) -> DataFrame:
    """Corner and midblock crossings: region, st_pkey, marked, curbramps, geometry (meters)."""
    # Ramps name the inventory's sidewalks, crossings the drawn lines.
    sides = network.edges.select(F.struct("edge_id", "forward").alias("side"), F.col("pkey_left").alias("k"))
    flags = sides.join(S.ramp_flags(city._classified(spark, folder)), "k").drop("k").withColumnRenamed("side", "k")
    corners = network.corners.join(S.flag_ramps_by_key(network.corners, flags), ["edge_id", "forward"])
    corners = corners.withColumn("crossing_id", F.struct("edge_id", "forward"))

    painted = city.in_meters(spark, folder, city.clean_crosswalks(spark, folder), points=["geometry"])
    near = SP.points_near_lines(painted, ["objectid"], corners.select("crossing_id", "region", "geometry"), ["crossing_id"], 3.5, inclusive=False)
    marked = near.select("crossing_id").distinct().withColumn("_marked", F.lit(True))
    surveyed = painted.select("region").distinct().withColumn("_surveyed", F.lit(True))
    corners = corners.join(marked, "crossing_id", "left").join(surveyed, "region", "left").withColumn(
        "marked", F.when(F.col("_surveyed"), F.coalesce(F.col("_marked"), F.lit(False)))
    )
    midblock = S.flag_midblock_ramps(network.midblock, flags).withColumn("marked", F.lit(True))
    columns = ["region", "st_pkey", "marked", "curbramps", "geometry"]
    return corners.select(*columns).unionByName(midblock.select(*columns))


# ---------------------------------------------------------------- writing a build


def write_network(features: DataFrame, out: str) -> None:
    """Write a build's features as Parquet and as one GeoJSON FeatureCollection per region and layer.

    Parquet lands under ``out/parquet`` partitioned by region and layer name;
    collections under ``out/geojson``.  Null properties are omitted and
    one-vertex features are written as points.  Both outputs are replaced.
    """
    features.write.mode("overwrite").partitionBy("region", "layer_name").parquet(os.path.join(out, "parquet"))
    props = [F.col(c) for c in features.columns if c not in ("geometry", "region", "layer_name")]
    g = F.col("geometry")
    text = F.when(F.size(g) == 1, GJ.feature_json(GJ.point_geometry(F.get(g, 0)), props)).otherwise(
        GJ.feature_json(GJ.line_geometry(g), props)
    )
    GJ.write_collections(features.select("region", "layer_name", text.alias("feature")), ["region", "layer_name"], os.path.join(out, "geojson"))
