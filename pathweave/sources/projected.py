"""Landing of line, point and polygon layers from GeoJSON files, projected or not."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathweave.functions import geometry as G
from pathweave.functions import projection as P
from pathweave.session import broadcast_if_small
from pathweave.sources.features import feature_lines, line_of, lines_of, point_of, polygons_of

# "crs" member of a collection: a name such as EPSG:32610 or urn:ogc:def:crs:EPSG::32610.
CRS_NAME = r'"crs"\s*:\s*\{[^}]*EPSG:(?:[0-9.]*:)?([0-9]+)'
# Collections written in parts are known by their folder, others by their file.
PART_NAME = r"/part-[^/]*$"


def _coordinate_systems(spark: SparkSession, path: str) -> DataFrame:
    """``collection`` and ``epsg`` of the collections that name a coordinate system."""
    code = F.regexp_extract("value", CRS_NAME, 1)
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), code.alias("code"))
    return lines.where("code <> ''").groupBy(F.regexp_replace("file", PART_NAME, "").alias("collection")).agg(F.max(F.col("code").cast("int")).alias("epsg"))


def _check_fields(features: DataFrame, fields: list[str]) -> None:
    keys = features.select(F.explode(F.json_object_keys("p")).alias("k")).where(F.col("k").isin(fields)).distinct()
    missing = sorted(set(fields) - {row["k"] for row in keys.collect()})
    if missing and not features.isEmpty():
        raise ValueError(f"no feature has the fields {missing}")


def _in_degrees(spark: SparkSession, path: str, fields: T.StructType, boxes: DataFrame | None, shapes: Callable[[Column, Column], Column]) -> DataFrame:
    """The chosen fields and ``geometry`` (a list of vertex lists, in degrees), one row per shape.

    ``shapes`` makes the shapes of a feature from its geometry type and its
    coordinates; it is null for features that do not belong to the layer.
    """
    features = feature_lines(spark, path, T.StringType()).withColumn("collection", F.regexp_replace("file", PART_NAME, "")).drop("file")
    _check_fields(features, fields.names)
    rows = features.join(broadcast_if_small(_coordinate_systems(spark, path)), "collection", "left")
    rows = rows.select("p", "epsg", F.explode(shapes(F.col("g.type"), F.col("g.coordinates"))).alias("parts"))
    rows = rows.select(F.from_json("p", fields).alias("p"), "epsg", "parts", F.flatten("parts").alias("vertices"))
    rows = rows.where((F.size("vertices") > 0) & F.forall("vertices", G.point_ok))
    is_utm = (F.floor(F.col("epsg") / 100).isin(326, 327)) & P.epsg_zone(F.col("epsg")).between(1, 60)
    geometry = (
        F.when(F.col("epsg").isNull(), F.col("parts"))
        .when(is_utm, F.transform("parts", lambda part: P.lonlat_line(part, F.col("epsg"))))
        .otherwise(F.raise_error(F.concat(F.lit("not a UTM zone: EPSG:"), F.col("epsg").cast("string"))))
    )
    layer = rows.select("p.*", geometry.alias("geometry"))
    if boxes is None:
        return layer
    box = G.bbox(F.flatten("geometry"))
    limits = broadcast_if_small(boxes.select("region", "minx", "miny", "maxx", "maxy"))
    meets = "b.minx <= maxx AND b.maxx >= minx AND b.miny <= maxy AND b.maxy >= miny"
    return layer.withColumn("b", box).join(limits, "region").where(meets).select(*layer.columns)


def read_projected_lines(spark: SparkSession, path: str, fields: T.StructType, boxes: DataFrame | None = None) -> DataFrame:
    """The chosen fields and the lines, in degrees, of GeoJSON files with one feature per line.

    Every file is one collection, and so are the parts (``part-*``) of a
    folder; its coordinates are in the UTM zone that it names, or in degrees
    if it names none.  ``geometry`` is always a list of parts, also for a
    single line.  Features of other types, without vertices or with a null or
    non-finite coordinate are left out.  So are those whose bounding box does
    not meet the box of their region in ``boxes`` (region, minx, miny, maxx,
    maxy in degrees), if given.  Fails if no feature has a chosen field, or if
    a file's coordinate system is not a UTM zone.
    """

    def lines(kind: Column, coordinates: Column) -> Column:
        return F.array(F.when(kind == "LineString", F.array(line_of(coordinates))).when(kind == "MultiLineString", lines_of(coordinates)))

    return _in_degrees(spark, path, fields, boxes, lines)


def read_projected_points(spark: SparkSession, path: str, fields: T.StructType, boxes: DataFrame | None = None) -> DataFrame:
    """As :func:`read_projected_lines`, for points: ``geometry`` is a point, and a multi-point feature makes a row of each."""

    def points(kind: Column, coordinates: Column) -> Column:
        many = F.when(kind == "Point", F.array(point_of(coordinates))).when(kind == "MultiPoint", line_of(coordinates))
        return F.transform(many, lambda p: F.array(F.array(p)))

    return _in_degrees(spark, path, fields, boxes, points).withColumn("geometry", F.get(F.get("geometry", 0), 0))


def read_projected_polygons(spark: SparkSession, path: str, fields: T.StructType, boxes: DataFrame | None = None) -> DataFrame:
    """As :func:`read_projected_lines`, for polygons: ``geometry`` is a list of rings, the outer one first.

    A multi-polygon feature makes a row of each polygon.
    """

    def polygons(kind: Column, coordinates: Column) -> Column:
        return F.when(kind == "Polygon", F.array(lines_of(coordinates))).when(kind == "MultiPolygon", polygons_of(coordinates))

    return _in_degrees(spark, path, fields, boxes, polygons)


def land_layer(layer: DataFrame, table: str) -> DataFrame:
    """Write a layer as the Parquet table ``table`` (overwrite) and read it back."""
    layer.write.mode("overwrite").parquet(table)
    return layer.sparkSession.read.schema(layer.schema).parquet(table)
