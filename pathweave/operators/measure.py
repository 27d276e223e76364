"""Extents, UTM zones and metric measures of lines.

Each region gets one UTM zone, picked from the center of its street extent,
and every layer of the region is measured in that zone.  The zone table has one
row per region, so it is broadcast after a check of its size and layers are
not shuffled on region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.functions import projection as P


def layer_extent(lines: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Bounds and center per region over all finite vertices of a line layer."""
    box = lines.select("region", G.bbox(F.col(geometry)).alias("b"))
    ext = box.groupBy("region").agg(
        F.min("b.minx").alias("minx"), F.min("b.miny").alias("miny"),
        F.max("b.maxx").alias("maxx"), F.max("b.maxy").alias("maxy"),
    ).filter(F.col("minx").isNotNull())
    return ext.withColumn("cx", (F.col("minx") + F.col("maxx")) / 2).withColumn(
        "cy", (F.col("miny") + F.col("maxy")) / 2
    )


def utm_zones(extent: DataFrame) -> DataFrame:
    """region, zone, epsg from an extent's center."""
    return extent.select(
        "region",
        P.utm_zone_of(F.col("cx")).alias("zone"),
        P.utm_epsg_of(F.col("cx"), F.col("cy")).alias("epsg"),
    )


def attach_epsg(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the region's ``epsg`` column (rows of regions without a zone drop)."""
    return df.join(zones.select("region", "epsg"), "region")


def line_to_m(col: str) -> F.Column:
    return P.utm_line(F.col(col), F.col("epsg"))


def point_to_m(col: str) -> F.Column:
    return P.utm_point(F.col(col), F.col("epsg"))


def to_meters(df: DataFrame, zones: DataFrame, lines: tuple[str, ...] = (), points: tuple[str, ...] = ()) -> DataFrame:
    """Project the named line and point columns of ``df`` into its region's zone."""
    out = attach_epsg(df, zones)
    for c in lines:
        out = out.withColumn(c, line_to_m(c))
    for c in points:
        out = out.withColumn(c, point_to_m(c))
    return out


def with_measures(df: DataFrame, line: str = "geometry", out: str = "ml") -> DataFrame:
    """Add the measured line and its segments (``segs``) and total length (``len``)."""
    return (
        df.withColumn(out, G.measured(F.col(line)))
        .withColumn("segs", G.segments(F.col(out)))
        .withColumn("len", F.coalesce(G.line_total(F.col(out)), F.lit(0.0)))
    )


def line_segments(lines: DataFrame, key: list[str]) -> DataFrame:
    """One row per segment with running start and end measure."""
    segs = lines.select(*key, F.posexplode(G.segments(G.measured(F.col("geometry")))).alias("seg", "s"))
    return segs.select(
        *key,
        F.col("seg").cast("int").alias("seg"),
        F.col("s.m0").alias("start_measure"),
        (F.col("s.m0") + F.col("s.len")).alias("end_measure"),
        F.col("s.len").alias("length"),
    )


def midpoints(lines: DataFrame, key: list[str]) -> DataFrame:
    ml = with_measures(lines)
    return ml.filter((F.size("geometry") >= 2) & (F.col("len") > 0)).select(
        *key, G.point_at(F.col("ml"), F.col("len") / 2).alias("p")
    ).select(*key, F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def cut_at(lines: DataFrame, key: list[str], measure: float) -> DataFrame:
    """Two pieces at ``measure`` from the start; lines no longer than it stay whole."""
    ml = with_measures(lines).filter(F.size("geometry") >= 2)
    m = F.lit(float(measure))
    pieces = F.when(
        (m < F.col("len")) & (m > 0),
        F.array(G.substring(F.col("ml"), F.lit(0.0), m), G.substring(F.col("ml"), m, F.col("len"))),
    ).otherwise(F.array(F.col("geometry")))
    return ml.select(*key, F.posexplode(pieces).alias("piece", "geometry")).withColumn(
        "piece", F.col("piece").cast("int")
    )


def split_at_measures(lines: DataFrame, cuts: DataFrame, key: list[str]) -> DataFrame:
    """Cut lines at all their measures; lines without cuts pass as piece 0.

    ``cuts`` has ``key`` and ``cuts array<double>``, ascending and distinct.
    """
    joined = with_measures(lines.join(cuts, key, "left"))
    inside = F.filter(
        F.coalesce(F.col("cuts"), F.array().cast("array<double>")),
        lambda c: (c > 0) & (c < F.col("len")),
    )
    pieces = G.split_at(F.col("ml"), inside)
    keep = [c for c in lines.columns if c not in key and c != "geometry"]
    out = joined.select(*key, *keep, F.posexplode(pieces).alias("piece", "geometry"))
    return out.withColumn("piece", F.col("piece").cast("int")).withColumn(
        "length", G.planar_length(F.col("geometry"))
    )


def split_evenly(lines: DataFrame, key: list[str], max_length: float = 20.0) -> DataFrame:
    """floor(length / max_length) + 1 equal pieces per line."""
    ml = with_measures(lines).filter(F.size("geometry") >= 2)
    n = (F.floor(F.col("len") / F.lit(max_length)) + 1).cast("int")
    cuts = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda k: k * F.col("len") / n)
    cuts = F.when(n > 1, cuts).otherwise(F.array().cast("array<double>"))
    pieces = G.split_at(F.col("ml"), cuts)
    return ml.select(*key, F.posexplode(pieces).alias("piece", "geometry")).select(
        *key, F.col("piece").cast("int").alias("piece"), "geometry", G.planar_length(F.col("geometry")).alias("length")
    )
