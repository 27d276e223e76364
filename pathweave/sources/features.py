"""GeoJSON features and JSON edit patches read into DataFrames.

A FeatureCollection is cut where its features begin, so that several tasks
share one large file, with or without line breaks; files with one feature per
line, in a collection or not, split like any text.  Coordinates are first read as raw JSON
text and then decoded by geometry type, so points, lines and multi-part
lines share one read.  Missing properties are null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathweave.sources.tables import SCHEMAS


def _geometry_type() -> T.StructType:
    return T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])


def _feature_type(properties: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("geometry", _geometry_type()),
            T.StructField("properties", properties),
        ]
    )


def _pt(c: Column) -> Column:
    return F.struct(F.get(c, 0).alias("x"), F.get(c, 1).alias("y"))


def point_of(coordinates: Column) -> Column:
    return _pt(F.from_json(coordinates, "array<double>"))


def line_of(coordinates: Column) -> Column:
    return F.transform(F.from_json(coordinates, "array<array<double>>"), _pt)


def lines_of(coordinates: Column) -> Column:
    return F.transform(F.from_json(coordinates, "array<array<array<double>>>"), lambda ln: F.transform(ln, _pt))


def polygons_of(coordinates: Column) -> Column:
    polygons = F.from_json(coordinates, "array<array<array<array<double>>>>")
    return F.transform(polygons, lambda rings: F.transform(rings, lambda ring: F.transform(ring, _pt)))


def feature_lines(spark: SparkSession, path: str, properties: T.DataType) -> DataFrame:
    """``g``, ``p`` and ``file`` of the features of text files with one feature per line.

    Separating commas and the first and last line of a collection are skipped.
    """
    text = F.btrim(F.col("value"), F.lit(", \t\r"))
    lines = spark.read.text(path).select(F.from_json(text, _feature_type(properties)).alias("f"), F.col("_metadata.file_path").alias("file"))
    return lines.where("f.type = 'Feature'").select(F.col("f.geometry").alias("g"), F.col("f.properties").alias("p"), "file")


def feature_opening(spark: SparkSession, path: str) -> str | None:
    """The text with which features begin in a collection, such as ``{"type":"Feature"``.

    Reads the start of one file only.  None if features begin with another key.
    """
    objects = spark.read.option("lineSep", "{").text(path).limit(16).collect()
    found = (re.match(r'\s*"type"\s*:\s*"Feature"', row["value"]) for row in objects)
    return next(("{" + match.group() for match in found if match), None)


def collection_features(spark: SparkSession, path: str, properties: T.DataType) -> DataFrame:
    """``g`` and ``p`` of every feature of FeatureCollection files.

    Quotes inside JSON strings are escaped, so the text that opens a feature
    occurs nowhere else.  Files that write it in another way than the first
    one are read whole; a file that mixes several ways raises an error.
    """
    feature = _feature_type(properties)
    collection = T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(feature))])
    opening = feature_opening(spark, path)
    if opening is None:
        raw = spark.read.option("multiLine", True).schema(collection).json(path)
        return raw.select(F.explode("features").alias("f")).select(F.col("f.geometry").alias("g"), F.col("f.properties").alias("p"))
    value = F.col("value")
    # What follows an opening continues with a comma; the start of a file does not.
    follows = value.rlike(r"^\s*[,}]")
    another = value.rlike(r'"type"\s*:\s*"Feature"')
    single = F.array(F.from_json(F.concat(F.lit(opening), value), feature))
    mixed = F.raise_error(F.lit("features of one file begin in different ways; write them alike or one per line"))
    parsed = F.when(follows & another, mixed.cast(T.ArrayType(feature))).when(follows, single).when(another, F.from_json(value, collection)["features"])
    rows = spark.read.option("lineSep", opening).text(path).select(F.explode(parsed).alias("f"))
    return rows.select(F.col("f.geometry").alias("g"), F.col("f.properties").alias("p"))


def read_features(spark: SparkSession, path: str, properties: T.StructType, one_per_line: bool = False) -> DataFrame:
    """One row per feature: the declared properties, ``geometry_type`` and decoded geometry columns.

    ``point`` is set for Point features, ``line`` for LineString features,
    ``lines`` for LineString and MultiLineString features (a single line
    becomes one part) and ``rings`` for Polygon features, so callers pick the
    shape their table needs.
    """
    if one_per_line:
        feats = feature_lines(spark, path, properties).select("g", "p")
    else:
        feats = collection_features(spark, path, properties)
    kind = F.col("g.type")
    coords = F.col("g.coordinates")
    return feats.select(
        "p.*",
        kind.alias("geometry_type"),
        F.when(kind == "Point", point_of(coords)).alias("point"),
        F.when(kind == "LineString", line_of(coords)).alias("line"),
        F.when(kind == "LineString", F.array(line_of(coords))).when(kind == "MultiLineString", lines_of(coords)).alias("lines"),
        F.when(kind == "Polygon", lines_of(coords)).alias("rings"),
    )


PATCH = T.StructType(
    [
        T.StructField("remove", T.ArrayType(T.LongType())),
        T.StructField(
            "add",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("geometry", _geometry_type()),
                        T.StructField("offset", T.DoubleType()),
                        T.StructField("side", T.StringType()),
                        T.StructField("streets_pkey", T.LongType()),
                        T.StructField("surface", T.StringType()),
                        T.StructField("width", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("layer", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
    ]
)


def read_edit_patches(spark: SparkSession, path: str, region: str, first_edit_id: int = 1) -> DataFrame:
    """Patch files of sidewalk removals and additions and street layer changes, as ``network_edits`` rows.

    Within a file removals come first, then additions in their listed order,
    then layer changes by layer value; files follow in path order.
    ``edit_id`` grows in that order from ``first_edit_id`` (ids are unique
    and ordered, not consecutive).  An added sidewalk may have an empty line.
    """
    raw = spark.read.option("multiLine", True).schema(PATCH).json(path).select("*", F.col("_metadata.file_path").alias("_file"))
    files = raw.select("_file").distinct()
    ranks = files.select("_file", (F.dense_rank().over(Window.orderBy("_file")) - 1).alias("_rank"))
    removes = raw.select("_file", F.posexplode("remove").alias("_pos", "sidewalk_pkey")).select(
        "_file", F.lit(0).alias("_part"), "_pos", F.lit("remove").alias("action"), "sidewalk_pkey"
    )
    adds = raw.select("_file", F.posexplode("add").alias("_pos", "a")).select(
        "_file", F.lit(1).alias("_part"), "_pos", F.lit("add").alias("action"),
        F.col("a.streets_pkey").alias("street_pkey"), F.col("a.side").alias("side"), F.col("a.surface").alias("surface"),
        F.col("a.width").alias("width"), F.col("a.offset").alias("offset"),
        F.coalesce(line_of(F.col("a.geometry.coordinates")), F.array().cast(SCHEMAS["network_edits"]["geometry"].dataType)).alias("geometry"),
    )
    layers = (
        raw.select("_file", F.explode("layer").alias("_layer", "_keys"))
        .select("_file", F.col("_layer").cast("int").alias("layer"), F.posexplode("_keys").alias("_pos", "street_pkey"))
        .select("_file", (F.lit(2 + 128) + F.col("layer")).alias("_part"), "_pos", F.lit("set_layer").alias("action"), "street_pkey", "layer")
    )
    rows = removes.unionByName(adds, allowMissingColumns=True).unionByName(layers, allowMissingColumns=True).join(ranks, "_file")
    edit_id = (
        F.lit(first_edit_id).cast("long") + F.col("_rank").cast("long") * (1 << 40)
        + F.col("_part").cast("long") * (1 << 30) + F.col("_pos").cast("long")
    )
    rows = rows.withColumn("edit_id", edit_id)
    return rows.select(
        *[
            (F.lit(region) if f.name == "region" else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS["network_edits"].fields
        ]
    )
