"""OpenStreetMap XML extracts read into the landed node and way tables.

Spark's XML source reads one row per ``<node>`` or ``<way>`` element, in
parallel over files, with a declared schema so attributes and child lists
keep their types; ``<nd>`` references keep their document order.  Tags
become a map (null when an element has none) and every row is tagged with
the region the extract was landed for.  Relations are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = T.ArrayType(T.StructType([T.StructField("_k", T.StringType()), T.StructField("_v", T.StringType())]))
_COMMON = [
    T.StructField("_id", T.LongType()),
    T.StructField("_version", T.IntegerType()),
    T.StructField("_changeset", T.LongType()),
    T.StructField("_uid", T.LongType()),
    T.StructField("_user", T.StringType()),
    T.StructField("_timestamp", T.TimestampType()),
]
NODE_XML = T.StructType(
    _COMMON
    + [
        T.StructField("_visible", T.BooleanType()),
        T.StructField("_lat", T.DoubleType()),
        T.StructField("_lon", T.DoubleType()),
        T.StructField("tag", _TAG),
    ]
)
WAY_XML = T.StructType(
    _COMMON
    + [
        T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())]))),
        T.StructField("tag", _TAG),
    ]
)


def _tags() -> F.Column:
    return F.when(F.size("tag") > 0, F.map_from_entries(F.transform("tag", lambda t: F.struct(t["_k"], t["_v"]))))


def read_osm_nodes(spark: SparkSession, path: str, region: str) -> DataFrame:
    """Nodes of the OSM XML files at ``path`` in the ``osm_nodes`` layout.

    A node without a ``visible`` attribute is visible.
    """
    raw = spark.read.format("xml").option("rowTag", "node").schema(NODE_XML).load(path)
    return raw.select(
        F.col("_id").alias("id"), F.col("_version").alias("version"), F.col("_changeset").alias("changeset"),
        F.col("_uid").alias("uid"), F.col("_user").alias("user"), F.col("_timestamp").alias("ts"),
        F.coalesce(F.col("_visible"), F.lit(True)).alias("visible"),
        F.col("_lon").alias("lon"), F.col("_lat").alias("lat"),
        _tags().alias("tags"), F.lit(region).alias("region"),
    )


def read_osm_ways(spark: SparkSession, path: str, region: str) -> DataFrame:
    """Ways of the OSM XML files at ``path`` in the ``osm_ways`` layout, node references in order."""
    raw = spark.read.format("xml").option("rowTag", "way").schema(WAY_XML).load(path)
    return raw.select(
        F.col("_id").alias("id"), F.col("_version").alias("version"), F.col("_changeset").alias("changeset"),
        F.col("_uid").alias("uid"), F.col("_user").alias("user"), F.col("_timestamp").alias("ts"),
        F.coalesce(F.transform("nd", lambda n: n["_ref"]), F.array().cast("array<bigint>")).alias("node_ids"),
        _tags().alias("tags"), F.lit(region).alias("region"),
    )
