"""Cleaning of the landed city inventories.

Each function takes raw landed DataFrames and returns the cleaned table with
the release column names.  Joins against the structure table first reduce it
to one row per street key, so repeated structure rows never multiply streets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.functions.tags import (
    EXCLUDED_SEGMENT_TYPES,
    INVENTORY_SURFACES,
    SURVEY_SURFACES,
    recode,
)


def layer_from_name(name):
    """-1 for TUNNEL anywhere; 1 for a BR, VI or RP token before a space or the end; else 0."""
    bridge = name.rlike(r" (BR|VI|RP)( |$)")
    return (
        F.when(name.contains("TUNNEL"), F.lit(-1))
        .when(bridge, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def street_layer_from_name(centerlines: DataFrame) -> DataFrame:
    return centerlines.select(
        "objectid", "compkey", F.coalesce(layer_from_name(F.col("stname_ord")), F.lit(0)).alias("layer")
    )


def structure_flags(structures: DataFrame) -> DataFrame:
    """One row per street key: has a tunnel-like code, has a bridge-like code."""
    return structures.groupBy("compkey").agg(
        F.coalesce(F.bool_or(F.col("structure_type") == 0), F.lit(False)).alias("has_tunnel"),
        F.coalesce(F.bool_or(F.col("structure_type") == 2), F.lit(False)).alias("has_bridge"),
        F.coalesce(F.bool_or(F.col("segment_type").isin(EXCLUDED_SEGMENT_TYPES)), F.lit(False)).alias("excluded"),
    )


def street_layer_from_structures(centerlines: DataFrame, structures: DataFrame) -> DataFrame:
    flags = structure_flags(structures)
    named = street_layer_from_name(centerlines)
    return named.join(flags, "compkey", "left").select(
        "objectid",
        "compkey",
        F.when(F.col("has_bridge"), F.lit(1))
        .when(F.col("has_tunnel"), F.lit(-1))
        .otherwise(F.col("layer"))
        .cast("int")
        .alias("layer"),
    )


def clean_centerlines(centerlines: DataFrame, structures: DataFrame) -> DataFrame:
    """Drop excluded segment types, alleys and trails; rename; attach the layer."""
    flags = structure_flags(structures)
    name = F.col("stname_ord")
    trail = name.contains(" TRL ") | name.endswith(" TRL")
    joined = centerlines.join(flags, "compkey", "left")
    kept = joined.filter(
        ~F.coalesce(F.col("excluded"), F.lit(False))
        & ~F.col("streettype").eqNullSafe("Alley")
        & ~F.coalesce(trail, F.lit(False))
    )
    layer = (
        F.when(F.col("has_bridge"), F.lit(1))
        .when(F.col("has_tunnel"), F.lit(-1))
        .otherwise(F.coalesce(layer_from_name(name), F.lit(0)))
        .cast("int")
    )
    return kept.select(
        "objectid",
        F.col("compkey").alias("pkey"),
        name.alias("name"),
        F.col("xstrlo").alias("street_low"),
        F.col("xstrhi").alias("street_high"),
        F.col("surfacewidth").alias("width_ft"),
        layer.alias("layer"),
        "geometry",
        "region",
    )


def inventory_width_m(inches):
    return G.rnd(inches * F.lit(0.0254), 2)


def clean_sidewalks(inventory: DataFrame) -> DataFrame:
    surface = recode(F.col("surftype"), INVENTORY_SURFACES)
    return inventory.select(
        "objectid",
        F.col("compkey").alias("pkey"),
        F.col("segkey").alias("streets_pkey"),
        inventory_width_m(F.col("sw_width")).alias("width"),
        surface.alias("surface"),
        "side",
        "geometry",
        "region",
    ).filter(~F.col("surface").eqNullSafe("unimproved"))


def dedupe_sidewalks_per_side(sidewalks: DataFrame) -> DataFrame:
    """On streets with more than two sidewalk geometries keep the first row per side."""
    # Rows without a street never compete; keeping them out of the window
    # stops all null keys from landing in one task.
    orphans = sidewalks.filter(F.col("streets_pkey").isNull())
    keyed = sidewalks.filter(F.col("streets_pkey").isNotNull())
    street = Window.partitionBy("streets_pkey")
    side = Window.partitionBy("streets_pkey", "side").orderBy("objectid")
    ranked = keyed.withColumn("_n_geom", F.count("geometry").over(street)).withColumn(
        "_rank", F.row_number().over(side)
    )
    keep = F.col("side").isNull() | (F.col("_n_geom") <= 2) | (F.col("_rank") == 1)
    return ranked.filter(keep).drop("_n_geom", "_rank").unionByName(orphans)


def clean_curb_ramps(ramps: DataFrame) -> DataFrame:
    return ramps.filter(F.col("sw_compkey").isNotNull() & G.point_ok(F.col("geometry"))).select(
        "objectid", F.col("sw_compkey").alias("sw_pkey"), "geometry", "region"
    )


def clean_crosswalks(crosswalks: DataFrame) -> DataFrame:
    return crosswalks.filter(G.point_ok(F.col("geometry"))).select(
        "objectid",
        F.col("midblock_crosswalk").alias("midblock"),
        F.col("segkey").alias("st_pkey"),
        "geometry",
        "region",
    )


def clean_elevator_paths(paths: DataFrame) -> DataFrame:
    return paths.filter(F.col("keep") == 1).select(
        "path_id",
        "highway",
        "name",
        F.col("opening_ho").alias("opening_hours"),
        "level",
        F.lit(0).cast("int").alias("layer"),
        F.col("highway").eqNullSafe("corridor").cast("int").alias("indoor"),
        F.col("bld_name").alias("via"),
        "wheelchair",
        "location",
        "geometry",
        "region",
    )


def explode_parts(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One row per part of a multi-part geometry, ``part`` numbered from 0."""
    cols = [c for c in df.columns if c != geometry]
    return df.select(*cols, F.posexplode(geometry).alias("part", geometry)).withColumn(
        "part", F.col("part").cast("int")
    )


def split_survey_crossing_types(survey: DataFrame) -> DataFrame:
    crossings = explode_parts(
        survey.filter(F.col("layer_name") == "crossings").select("survey_id", "type", "geometry", "region")
    )
    kind = F.when(F.col("type").isin("M", "UM"), F.lit("crossing")).when(F.col("type") == "C", F.lit("link"))
    marked = F.when(F.col("type") == "M", F.lit(True)).when(F.col("type") == "UM", F.lit(False))
    return crossings.select(
        "survey_id", "part", kind.alias("kind"), marked.alias("marked"), "geometry", "region"
    ).filter(F.col("kind").isNotNull())


def clean_survey_sidewalks(survey: DataFrame) -> DataFrame:
    sidewalks = explode_parts(
        survey.filter(F.col("layer_name") == "sidewalks").select(
            "survey_id", "streetname", "surfacetype", "streetside", "width", "geometry", "region"
        )
    )
    return sidewalks.select(
        "survey_id",
        "part",
        F.col("streetname").alias("street_name"),
        F.col("streetside").alias("side"),
        recode(F.col("surfacetype"), SURVEY_SURFACES).alias("surface"),
        (F.col("width") * F.lit(0.3048)).alias("width"),
        "geometry",
        "region",
    )


def union_sidewalks_and_links(sidewalks: DataFrame, crossing_types: DataFrame) -> DataFrame:
    links = crossing_types.filter(F.col("kind") == "link").select(
        "survey_id", "part", F.lit("link").alias("source"), "geometry", "region"
    )
    walks = sidewalks.withColumn("source", F.lit("sidewalk"))
    return walks.unionByName(links, allowMissingColumns=True).select(
        "survey_id", "part", "source", "street_name", "side", "surface", "width", "geometry", "region"
    )


def drop_zero_length_lines(lines: DataFrame) -> DataFrame:
    """Drop lines whose vertices are all identical (or that have fewer than two)."""
    g = F.col("geometry")
    first = G.first_point(g)
    moving = F.exists(g, lambda p: (p["x"] != first["x"]) | (p["y"] != first["y"]))
    return lines.filter((F.size(g) >= 2) & F.coalesce(moving, F.lit(False)))


def number_within(df: DataFrame, part: str, order: str, out: str, ranges: int = 64) -> DataFrame:
    """Add ``out``: the exact 1-based position of each row by ``order`` within ``part``.

    A window over ``part`` alone would put a whole part in one task.  Instead
    each part's rows are cut into ``ranges`` ranges of ``order`` at
    approximate quantiles, numbered within their range, and shifted by the
    sizes of the earlier ranges of the part; only the per-range counts meet
    in one place.  Ties in ``order`` share a range, so numbering stays exact.
    """
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = df.groupBy(part).agg(F.percentile_approx(order, fractions, 10000).alias("_cuts"))
    ranged = df.join(cuts, part).withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c < F.col(order)))
    ).drop("_cuts")
    sizes = ranged.groupBy(part, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(part, "_range").orderBy(order)
    return (
        ranged.join(offsets, [part, "_range"])
        .withColumn(out, F.col("_offset") + F.row_number().over(inner))
        .drop("_range", "_offset")
    )


def apply_sidewalk_edits(inventory: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove sidewalks named by remove edits; append add edits keyed -1, -2, ... per region."""
    removed = (
        edits.filter((F.col("action") == "remove") & F.col("sidewalk_pkey").isNotNull())
        .select(F.col("sidewalk_pkey").alias("compkey"))
        .distinct()
    )
    kept = inventory.join(removed, "compkey", "left_anti").select(
        F.col("compkey").alias("pkey"),
        F.col("segkey").alias("streets_pkey"),
        "side",
        recode(F.col("surftype"), INVENTORY_SURFACES).alias("surface"),
        inventory_width_m(F.col("sw_width")).alias("width"),
        F.lit(None).cast("double").alias("offset"),
        "geometry",
        "region",
        F.lit(False).alias("from_edit"),
    )
    adds = number_within(edits.filter(F.col("action") == "add"), "region", "edit_id", "_n")
    added = adds.select(
        (-F.col("_n")).cast("long").alias("pkey"),
        F.col("street_pkey").alias("streets_pkey"),
        "side",
        "surface",
        "width",
        "offset",
        "geometry",
        "region",
        F.lit(True).alias("from_edit"),
    )
    return kept.unionByName(added)


def apply_street_layer_edits(layers: DataFrame, edits: DataFrame) -> DataFrame:
    """Set the layer of edited streets; the greatest edit_id wins."""
    last_edit = (
        edits.filter((F.col("action") == "set_layer") & F.col("layer").isNotNull() & F.col("street_pkey").isNotNull())
        .groupBy(F.col("street_pkey").alias("compkey"))
        .agg(F.max_by("layer", "edit_id").alias("edit_layer"))
    )
    return layers.join(last_edit, "compkey", "left").select(
        "objectid",
        "compkey",
        F.coalesce(F.col("edit_layer"), F.col("layer")).cast("int").alias("layer"),
        F.col("edit_layer").isNotNull().alias("edited"),
    )


def sidewalks_with_street(sidewalks: DataFrame, streets: DataFrame) -> DataFrame:
    """Attach street name and layer; the smallest street objectid wins per key."""
    one_street = streets.groupBy("pkey").agg(
        F.min_by(F.struct(F.col("name"), F.col("layer")), F.col("objectid")).alias("_s")
    )
    return sidewalks.join(
        one_street.withColumnRenamed("pkey", "streets_pkey"), "streets_pkey", "inner"
    ).select(
        "objectid",
        "pkey",
        "streets_pkey",
        F.col("_s.name").alias("street_name"),
        F.col("_s.layer").alias("street_layer"),
        "region",
    )


def first_per_key(df: DataFrame, key: str, order: str = "objectid") -> DataFrame:
    """The row with the smallest ``order`` for each ``key`` (partial + final top-1)."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
