"""Jobs of the surveyed-line build: cleaning, curb ramps and marking of
crossings, splitting sidewalks where they meet, and snapping line ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.operators import clean as C
from pathweave.operators import measure as M
from pathweave.operators import spatial as SP
from pathweave.operators import survey as SV
from pathweave.plans import city
from pathweave.session import cut_lineage
from pathweave.sources.tables import load

SIDEWALK_KEY = ["survey_id", "part"]
END_MEMBER = ["kind", "survey_id", "part", "piece", "is_start"]


def _survey(spark, folder):
    return load(spark, folder, "survey_lines")


def survey_sidewalks(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_survey_sidewalks(_survey(spark, folder))


def crossing_types(spark: SparkSession, folder: str) -> DataFrame:
    return C.split_survey_crossing_types(_survey(spark, folder))


def clean_survey_sidewalks(spark: SparkSession, folder: str) -> DataFrame:
    """Single-part surveyed sidewalks with mapped surface and metric width."""
    return survey_sidewalks(spark, folder)


def split_survey_crossing_types(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing parts split into marked and unmarked crossings and sidewalk links."""
    return crossing_types(spark, folder)


def union_sidewalks_and_links(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed sidewalks and sidewalk links in one line table."""
    return C.union_sidewalks_and_links(survey_sidewalks(spark, folder), crossing_types(spark, folder))


def drop_zero_length_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed sidewalk parts with positive length."""
    return C.drop_zero_length_lines(survey_sidewalks(spark, folder)).select("survey_id", "part", "geometry", "region")


def line_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end point of every surveyed sidewalk part."""
    return SV.line_ends(survey_sidewalks(spark, folder), SIDEWALK_KEY).select("survey_id", "part", "is_start", "point")


def quantize_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed geometries with every coordinate rounded to 8 decimals."""
    return _survey(spark, folder).select(
        "survey_id", F.transform("geometry", lambda line: G.quantize(line, 8)).alias("geometry")
    )


def filter_to_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Streets whose bounding box meets the extent of the region's surveyed sidewalks."""
    walks = _survey(spark, folder).filter(F.col("layer_name") == "sidewalks").select(
        "region", F.flatten("geometry").alias("geometry")
    )
    extent = M.layer_extent(walks).select("region", "minx", "miny", "maxx", "maxy")
    streets = load(spark, folder, "centerlines")
    boxed = streets.withColumn("_b", G.bbox(F.col("geometry"))).join(extent, "region")
    meets = (
        (F.col("_b.minx") <= F.col("maxx")) & (F.col("_b.maxx") >= F.col("minx"))
        & (F.col("_b.miny") <= F.col("maxy")) & (F.col("_b.maxy") >= F.col("miny"))
    )
    return boxed.filter(meets).select("objectid", "geometry", "region")


# ---------------------------------------------------------------- metric repair


def rounded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk parts in meters with rounded ends, materialized once per job.

    Every later repair step reads these lines several times (self-joins,
    lengths, cutting), so they are written to the checkpoint folder instead of
    being recomputed from the landed table for each use.
    """
    lines = C.drop_zero_length_lines(survey_sidewalks(spark, folder)).select("survey_id", "part", "geometry", "region")
    return cut_lineage(SV.round_line_ends(city.in_meters(spark, folder, lines, lines=["geometry"]).drop("epsg")))


def round_line_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed sidewalk parts in meters with their ends on a 0.1 m grid."""
    return rounded_lines(spark, folder).select("survey_id", "part", "geometry", "region")


def find_end_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Where a sidewalk end touches the interior of another sidewalk."""
    return SV.find_end_touches(rounded_lines(spark, folder))


def survey_line_intersections(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk pairs meeting in exactly one point, with the point's measures."""
    return SV.line_intersections(rounded_lines(spark, folder))


def _cuts(spark, folder, lines):
    return SV.collect_cuts(lines, SV.line_intersections(lines), SV.find_end_touches(lines))


def collect_cut_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct cut measures of every sidewalk that must be cut."""
    return _cuts(spark, folder, rounded_lines(spark, folder))


def _pieces(spark, folder):
    lines = rounded_lines(spark, folder)
    cuts = _cuts(spark, folder, lines)
    return cut_lineage(M.split_at_measures(lines.select(*SIDEWALK_KEY, "geometry", "region"), cuts, SIDEWALK_KEY))


def split_at_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk parts cut at all their measures."""
    return _pieces(spark, folder).select("survey_id", "part", "piece", "geometry", "length")


def crossings_m(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(city.in_meters(spark, folder, crossing_types(spark, folder), lines=["geometry"]).drop("epsg"))


def node_survey_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk pieces split again where crossing lines end on them."""
    return split_at_crossing_ends(_pieces(spark, folder), crossings_m(spark, folder))


def split_at_crossing_ends(pieces: DataFrame, crossings: DataFrame) -> DataFrame:
    """Sidewalk pieces in meters, split where the crossing lines end on them."""
    pieces = pieces.select("survey_id", "part", "piece", "geometry", "region")
    keyed = pieces.withColumn("_pk", F.struct("survey_id", "part", "piece"))
    # Sidewalk ends lie on a 0.1 m grid, so crossing ends are compared on it too.
    ends = SV.line_ends(crossings, SIDEWALK_KEY).select(
        F.col("survey_id").alias("c_sid"), F.col("part").alias("c_part"), "is_start", "region",
        G.point(G.rnd(F.col("point.x"), 1), G.rnd(F.col("point.y"), 1)).alias("point"),
    )
    near = SP.points_near_lines(ends, ["c_sid", "c_part", "is_start"], keyed.select("_pk", "region", "geometry"), ["_pk"], 0.1, inclusive=False, point="point")
    lengths = keyed.select("_pk", G.planar_length(F.col("geometry")).alias("_len"))
    best = (
        near.join(lengths, "_pk")
        .filter((F.col("m") > 0.2) & (F.col("m") < F.col("_len") - 0.2))
        .groupBy("c_sid", "c_part", "is_start")
        .agg(F.min(F.struct("d2", "_pk", "m")).alias("_b"))
    )
    cuts = best.groupBy(F.col("_b._pk").alias("_pk")).agg(F.array_sort(F.collect_set(F.col("_b.m"))).alias("cuts"))
    split = M.split_at_measures(keyed.select("_pk", "geometry", "region"), cuts, ["_pk"])
    return split.select(
        F.col("_pk.survey_id").alias("survey_id"), F.col("_pk.part").alias("part"),
        F.col("_pk.piece").alias("piece"), F.col("piece").alias("sub_piece"), "geometry", "length", "region",
    )


def _ends_of(pieces: DataFrame, crossings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sidewalk pieces and crossing lines in one table, and the ends of both."""
    whole = crossings.select("survey_id", "part", F.lit(0).alias("piece"), "geometry", "region")
    lines = pieces.withColumn("kind", F.lit("sidewalk")).unionByName(whole.withColumn("kind", F.lit("crossing")))
    return lines, SV.line_ends(lines, ["kind", "survey_id", "part", "piece"])


def cluster_line_ends(spark: SparkSession, folder: str) -> DataFrame:
    """End clusters of sidewalk pieces and crossing lines (0.1 m box links)."""
    pieces = _pieces(spark, folder).select("survey_id", "part", "piece", "geometry", "region")
    _, ends = _ends_of(pieces, crossings_m(spark, folder))
    clusters = SV.cluster_ends(ends, END_MEMBER)
    return clusters.select(
        *END_MEMBER,
        F.col("cluster.kind").alias("cluster_kind"), F.col("cluster.survey_id").alias("cluster_survey_id"),
        F.col("cluster.part").alias("cluster_part"), F.col("cluster.piece").alias("cluster_piece"),
        F.col("cluster.is_start").alias("cluster_is_start"),
    )


def snap_line_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with ends moved to their cluster mean; collapsed lines dropped.

    Sidewalk pieces are also split where crossings end on them, so that those
    crossings end exactly on a piece's end.  This is the repaired network.
    """
    crossings = crossings_m(spark, folder)
    return snap_ends(noded_pieces(spark, folder, crossings), crossings)


def snap_ends(pieces: DataFrame, crossings: DataFrame) -> DataFrame:
    """Sidewalk pieces and crossing lines with ends moved to their cluster mean."""
    lines, ends = _ends_of(pieces.select("survey_id", "part", "piece", "geometry", "region"), crossings)
    clusters = SV.cluster_ends(ends, END_MEMBER, slack=1e-6)
    snapped = SV.snap_to_cluster_means(lines, ends, clusters, END_MEMBER, ["kind", "survey_id", "part", "piece"])
    return snapped.select("kind", "survey_id", "part", "piece", "geometry", "length")


def noded_pieces(spark: SparkSession, folder: str, crossings: DataFrame | None = None) -> DataFrame:
    """Sidewalk pieces split where sidewalks meet and where crossings end on them, numbered per part.

    ``crossings`` are the crossing lines in meters, if the caller has them.
    """
    noded = split_at_crossing_ends(_pieces(spark, folder), crossings_m(spark, folder) if crossings is None else crossings)
    order = Window.partitionBy("survey_id", "part").orderBy("piece", "sub_piece")
    return cut_lineage(
        noded.select(
            "survey_id", "part", (F.row_number().over(order) - 1).cast("int").alias("piece"), "geometry", "length", "region"
        )
    )


def flatten_near_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Sidewalk pieces whose incline must be zero: very short, or short and touching a crossing."""
    pieces = _pieces(spark, folder).select("survey_id", "part", "piece", "geometry", "region", "length")
    return flatten_flags(pieces, crossings_m(spark, folder))


def flatten_flags(pieces: DataFrame, crossing_lines: DataFrame) -> DataFrame:
    """flatten per piece: length below 1, or at most 5 with a crossing line closer than 0.1."""
    short = pieces.filter(F.col("length") <= 5).select(
        F.col("survey_id").alias("p_sid"), F.col("part").alias("p_part"), F.col("piece").alias("p_piece"), "region", "geometry"
    )
    crossings = crossing_lines.select(F.col("survey_id").alias("c_sid"), F.col("part").alias("c_part"), "region", "geometry")
    touching = SP.lines_near_lines(short, ["p_sid", "p_part", "p_piece"], crossings, ["c_sid", "c_part"], 0.1, inclusive=False)
    hit = touching.select(
        F.col("p_sid").alias("survey_id"), F.col("p_part").alias("part"), F.col("p_piece").alias("piece")
    ).distinct().withColumn("_touch", F.lit(True))
    flat = (F.col("length") < 1) | ((F.col("length") <= 5) & F.coalesce(F.col("_touch"), F.lit(False)))
    return pieces.join(hit, ["survey_id", "part", "piece"], "left").select("survey_id", "part", "piece", flat.alias("flatten"))


def count_ramps_near_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Curb ramps closer than 4 m to each surveyed crossing."""
    crossings = crossings_m(spark, folder).filter(F.col("kind") == "crossing")
    ramps = load(spark, folder, "curb_ramps").filter(G.point_ok(F.col("geometry")))
    # Repeated rows count each time, so every stored row gets its own key.
    ramps = ramps.select(F.monotonically_increasing_id().alias("_rid"), "geometry", "region")
    ramps_m = city.in_meters(spark, folder, ramps, points=["geometry"])
    near = SP.points_near_lines(ramps_m, ["_rid"], crossings.select("survey_id", "part", "region", "geometry"), SIDEWALK_KEY, 4.0, inclusive=False)
    counts = near.groupBy(*SIDEWALK_KEY).agg(F.count(F.lit(1)).alias("n"))
    out = crossings.select(*SIDEWALK_KEY).join(counts, SIDEWALK_KEY, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(*SIDEWALK_KEY, n.alias("n_curbramps"), (n > 1).alias("curbramps"))


def flag_marked_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing lines with a painted crosswalk point closer than 3.5 m."""
    lines = crossings_m(spark, folder).select("survey_id", "part", "region", "geometry")
    walks = city.in_meters(spark, folder, city.clean_crosswalks(spark, folder), points=["geometry"])
    near = SP.points_near_lines(walks, ["objectid"], lines, SIDEWALK_KEY, 3.5, inclusive=False)
    hit = near.select(*SIDEWALK_KEY).distinct().withColumn("_hit", F.lit(True))
    regions = walks.select("region").distinct().withColumn("_has", F.lit(True))
    out = lines.join(hit, SIDEWALK_KEY, "left").join(regions, "region", "left")
    marked = F.when(F.col("_has").isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(F.col("_hit"), F.lit(False)))
    return out.select(*SIDEWALK_KEY, marked.alias("marked_near"))


# ---------------------------------------------------------------- connectivity check


def crossing_end_gaps(spark: SparkSession, folder: str, tol: float = 0.02) -> DataFrame:
    """Per region: crossing ends of the repaired network, and how many meet a sidewalk end.

    After splitting and snapping, a crossing end that lies within ``tol``
    meters of some sidewalk end is joined to the sidewalk network; the rest
    are gaps a router cannot cross.  Columns: region, n_crossing_ends,
    n_joined, n_apart.
    """
    crossings = crossings_m(spark, folder)
    snapped = snap_ends(noded_pieces(spark, folder, crossings), crossings)
    regions = crossings.select("survey_id", "part", "region").dropDuplicates(["survey_id", "part"])
    walk_regions = survey_sidewalks(spark, folder).select("survey_id", "part", "region").dropDuplicates(["survey_id", "part"])
    g = F.col("geometry")
    ends = cut_lineage(snapped.select(
        "kind", "survey_id", "part", "piece",
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_start"), G.first_point(g).alias("p")),
            F.struct(F.lit(False).alias("is_start"), G.last_point(g).alias("p")),
        )),
    ))
    cross = ends.filter(F.col("kind") == "crossing").join(regions, ["survey_id", "part"])
    walk = ends.filter(F.col("kind") == "sidewalk").join(walk_regions, ["survey_id", "part"])
    cell = 1.0
    near = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probe = cross.select(
        "region", "survey_id", "part", "is_start", "p",
        F.inline(F.transform(near, lambda o: F.struct(
            (F.floor(F.col("p.x") / cell) + o["i"]).alias("cx"), (F.floor(F.col("p.y") / cell) + o["j"]).alias("cy")
        ))),
    )
    targets = walk.select("region", F.col("p").alias("q"), F.floor(F.col("p.x") / cell).alias("cx"), F.floor(F.col("p.y") / cell).alias("cy"))
    d2 = (F.col("p.x") - F.col("q.x")) ** 2 + (F.col("p.y") - F.col("q.y")) ** 2
    joined = (
        probe.join(targets, ["region", "cx", "cy"])
        .filter(d2 <= tol * tol)
        .select("survey_id", "part", "is_start")
        .distinct()
        .withColumn("_joined", F.lit(True))
    )
    rows = cross.select("region", "survey_id", "part", "is_start").join(joined, ["survey_id", "part", "is_start"], "left")
    ok = F.coalesce(F.col("_joined"), F.lit(False))
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_crossing_ends"),
        F.count(F.when(ok, 1)).alias("n_joined"),
        F.count(F.when(~ok, 1)).alias("n_apart"),
    )
