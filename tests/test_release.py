import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathweave.functions import projection as P
from pathweave.sources.projected import read_projected_lines

FEATURE = "region string, geometry array<struct<x:double,y:double>>, incline double"
CATALOG = "key string, name string, lon double, lat double, zoom double"


def _collection(folder, name, crs, *features):
    header = {"type": "FeatureCollection"} | ({"crs": {"type": "name", "properties": {"name": crs}}} if crs else {})
    rows = [json.dumps({"type": "Feature", "geometry": g, "properties": p}) for g, p in features]
    with open(os.path.join(folder, name), "w") as file:
        file.write(json.dumps(header)[:-1] + ', "features": [\n' + ",\n".join(rows) + "\n]}\n")


def test_projected_lines_are_landed_in_degrees(spark):
    folder = tempfile.mkdtemp(prefix="projected-")
    degrees = spark.createDataFrame([([(-123.0, 47.0), (-122.9, 47.1)],)], "g array<struct<x:double,y:double>>")
    metric = [[p["x"], p["y"]] for p in degrees.select(P.utm_line(F.col("g"), F.lit(32610))).first()[0]]
    whole, empty = {"type": "LineString", "coordinates": metric}, {"type": "LineString", "coordinates": []}
    parts = {"type": "MultiLineString", "coordinates": [[[1.0, 2.0]], [[3.0, 4.0], [5.0, 6.0]]]}
    _collection(folder, "a.json", "urn:ogc:def:crs:EPSG::32610", (whole, {"id": 1, "region": "a"}), (empty, {"id": 2}), (None, {"id": 3}))
    _collection(folder, "b.json", None, (parts, {"id": 4, "region": "b"}))
    fields = T.StructType([T.StructField("id", T.LongType()), T.StructField("region", T.StringType())])
    rows = {r["id"]: [[(p["x"], p["y"]) for p in part] for part in r["geometry"]] for r in read_projected_lines(spark, folder, fields).collect()}
    assert rows.keys() == {1, 4}
    assert rows[4] == [[(1.0, 2.0)], [(3.0, 4.0), (5.0, 6.0)]]
    assert rows[1][0][1] == pytest.approx((-122.9, 47.1), abs=1e-9)
    boxes = spark.createDataFrame([("a", -124.0, 40.0, -122.95, 47.05), ("b", 6.0, 0.0, 7.0, 9.0)], "region string, minx double, miny double, maxx double, maxy double")
    assert [r["id"] for r in read_projected_lines(spark, folder, fields, boxes).collect()] == [1]
    with pytest.raises(ValueError, match="width"):
        read_projected_lines(spark, folder, T.StructType([*fields.fields, T.StructField("width", T.DoubleType())]))
