"""Declared schemas of the landed tables and a checked loader.

Each landed table is one Parquet dataset ``<folder>/<name>.parquet``.  The
loader reads it with the declared schema (no inference drift between runs)
and fails when a declared column is missing from the files, instead of
silently filling it with nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(PT)
MULTILINE = T.ArrayType(LINE)
TAGS = T.MapType(T.StringType(), T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "region_catalog": _schema(("key", S), ("name", S), ("lon", D), ("lat", D), ("zoom", D)),
    "centerlines": _schema(
        ("objectid", L), ("compkey", L), ("stname_ord", S), ("streettype", S), ("xstrlo", S),
        ("xstrhi", S), ("surfacewidth", D), ("geometry", LINE), ("region", S),
    ),
    "street_structures": _schema(("compkey", L), ("structure_type", I), ("segment_type", I)),
    "sidewalk_inventory": _schema(
        ("objectid", L), ("compkey", L), ("segkey", L), ("sw_width", D), ("surftype", S),
        ("side", S), ("geometry", LINE), ("region", S),
    ),
    "curb_ramps": _schema(
        ("objectid", L), ("sw_compkey", L), ("geometry", PT), ("condition", S), ("style", S),
        ("ramp_width", D), ("direction", S), ("color", S), ("category", S), ("sw_location", S),
        ("region", S),
    ),
    "crosswalk_points": _schema(
        ("objectid", L), ("midblock_crosswalk", S), ("segkey", L), ("geometry", PT), ("region", S),
    ),
    "elevator_paths": _schema(
        ("path_id", L), ("highway", S), ("name", S), ("opening_ho", S), ("level", S), ("layer", S),
        ("indoor", S), ("wheelchair", S), ("location", S), ("bld_name", S), ("keep", I),
        ("geometry", LINE), ("region", S),
    ),
    "network_edits": _schema(
        ("edit_id", L), ("action", S), ("street_pkey", L), ("sidewalk_pkey", L), ("layer", I),
        ("side", S), ("surface", S), ("width", D), ("offset", D), ("geometry", LINE), ("region", S),
    ),
    "survey_lines": _schema(
        ("survey_id", L), ("layer_name", S), ("streetname", S), ("surfacetype", S),
        ("streetside", S), ("width", D), ("type", S), ("geometry", MULTILINE), ("region", S),
    ),
    "osm_nodes": _schema(
        ("id", L), ("version", I), ("changeset", L), ("uid", L), ("user", S),
        ("ts", T.TimestampType()), ("visible", T.BooleanType()), ("lon", D), ("lat", D),
        ("tags", TAGS), ("region", S),
    ),
    "osm_ways": _schema(
        ("id", L), ("version", I), ("changeset", L), ("uid", L), ("user", S),
        ("ts", T.TimestampType()), ("node_ids", T.ArrayType(L)), ("tags", TAGS), ("region", S),
    ),
    "dem_cells": _schema(
        ("grid_id", S), ("epsg", I), ("col", I), ("row", I), ("x", D), ("y", D), ("z", D),
    ),
}

_checked: set[tuple[int, str]] = set()


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise when a declared column is absent from the stored files."""
    key = (id(spark), path)
    if key in _checked:
        return
    stored = set(spark.read.parquet(path).schema.fieldNames())
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    _checked.add(key)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(folder, name)
    check_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
