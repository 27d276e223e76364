"""Readers of OSM XML, GeoJSON features and edit patches, checked on files the tests write."""

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathweave.operators import clean as C
from pathweave.sources.features import collection_features, read_edit_patches, read_features
from pathweave.sources.osm_xml import read_osm_nodes, read_osm_ways
from pathweave.sources.projected import read_projected_polygons
from pathweave.sources.tables import SCHEMAS

OSM = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
 <node id="1" version="2" changeset="9" uid="5" user="ann" timestamp="2020-01-02T03:04:05Z" visible="true" lat="47.1" lon="-122.3">
  <tag k="kerb" v="lowered"/>
  <tag k="tactile_paving" v="yes"/>
 </node>
 <node id="2" version="1" changeset="9" uid="5" user="ann" timestamp="2020-01-02T03:04:05Z" lat="47.2" lon="-122.4"/>
 <node id="3" version="4" changeset="9" uid="5" user="ann" timestamp="2020-01-02T03:04:05Z" visible="false"/>
 <way id="10" version="3" changeset="9" uid="5" user="ann" timestamp="2021-01-02T03:04:05Z">
  <nd ref="2"/>
  <nd ref="1"/>
  <nd ref="2"/>
  <tag k="highway" v="footway"/>
 </way>
 <way id="11" version="1" changeset="9" uid="5" user="ann" timestamp="2021-01-02T03:04:05Z">
  <nd ref="1"/>
 </way>
</osm>
"""


def _write(text, name):
    run = tempfile.mkdtemp(prefix="sources-")
    path = os.path.join(run, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_osm_xml_reads_into_the_landed_layout(spark):
    path = _write(OSM, "extract.osm")
    nodes = read_osm_nodes(spark, path, "r")
    ways = read_osm_ways(spark, path, "r")
    assert [f.name for f in nodes.schema] == SCHEMAS["osm_nodes"].fieldNames()
    got = {r["id"]: r for r in nodes.collect()}
    assert got[1]["tags"] == {"kerb": "lowered", "tactile_paving": "yes"}
    assert got[2]["tags"] is None and got[2]["visible"] is True
    assert got[3]["visible"] is False and got[3]["lon"] is None
    w = {r["id"]: r for r in ways.collect()}
    assert w[10]["node_ids"] == [2, 1, 2] and w[10]["tags"] == {"highway": "footway"}
    assert w[11]["node_ids"] == [1] and w[11]["tags"] is None
    assert [f.name for f in ways.schema] == SCHEMAS["osm_ways"].fieldNames()


def test_polygons_of_a_layer_become_rows_with_rings(spark):
    ring, hole = [[0, 0], [4, 0], [4, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 1]]
    shapes = [("Polygon", [ring, hole]), ("MultiPolygon", [[ring], [hole]]), ("MultiPolygon", []), ("Polygon", [[[0, None]]]), ("Point", [1, 2])]
    lines = [json.dumps({"type": "Feature", "geometry": {"type": t, "coordinates": c}, "properties": {"k": i}}) for i, (t, c) in enumerate(shapes)]
    path = _write("\n".join(lines), "polygons.json")
    back = read_projected_polygons(spark, path, T.StructType([T.StructField("k", T.LongType())])).collect()
    assert sorted((r["k"], [len(x) for x in r["geometry"]], r["geometry"][0][1]["x"]) for r in back) == [(0, [4, 4], 4.0), (1, [4], 2.0), (1, [4], 4.0)]


def test_points_and_multilines_one_per_line(spark):
    lines = [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}, "properties": {"k": 1}},
        {"type": "Feature", "geometry": {"type": "MultiLineString", "coordinates": [[[0, 0], [1, 1]], [[2, 2], [3, 3], [4, 4]]]}, "properties": {}},
    ]
    path = _write("\n".join(json.dumps(x) for x in lines), "features.json")
    back = read_features(spark, path, T.StructType([T.StructField("k", T.LongType())]), one_per_line=True).collect()
    point = [r for r in back if r["geometry_type"] == "Point"][0]
    multi = [r for r in back if r["geometry_type"] == "MultiLineString"][0]
    assert (point["point"]["x"], point["point"]["y"], point["k"]) == (1.0, 2.0, 1)
    assert [len(p) for p in multi["lines"]] == [2, 3] and multi["k"] is None


def test_edit_patches_feed_the_sidewalk_edits(spark):
    patch = {
        "remove": [501, 502],
        "add": [
            {"geometry": {"type": "LineString", "coordinates": [[0, 0], [0, 1]]}, "offset": 5.0, "side": "N", "streets_pkey": 7, "surface": "concrete", "width": 1.5},
            {"geometry": {"type": "LineString", "coordinates": []}, "offset": -4.0, "side": "S", "streets_pkey": 7, "surface": None, "width": None},
        ],
        "layer": {"1": [7, 8], "-1": [9]},
    }
    edits = read_edit_patches(spark, _write(json.dumps(patch), "patch.json"), "r")
    assert [f.name for f in edits.schema] == SCHEMAS["network_edits"].fieldNames()
    rows = sorted(edits.collect(), key=lambda r: r["edit_id"])
    assert [r["action"] for r in rows] == ["remove", "remove", "add", "add", "set_layer", "set_layer", "set_layer"]
    assert [r["street_pkey"] for r in rows if r["action"] == "set_layer"] == [9, 7, 8]
    inventory = spark.createDataFrame([], SCHEMAS["sidewalk_inventory"])
    patched = C.apply_sidewalk_edits(inventory, edits).orderBy(F.desc("pkey")).collect()
    assert [r["pkey"] for r in patched] == [-1, -2]
    assert patched[1]["geometry"] == []


def test_one_large_collection_is_shared_out_over_tasks(spark, tmp_path):
    def feature(i, **first):
        # The name is made up to look like the start of a feature.
        geometry = None if i % 7 == 0 else {"type": "Point", "coordinates": [i, i / 2]}
        return {**first, "type": "Feature", "geometry": geometry, "properties": {"id": i, "name": '{"type":"Feature", "é"'}}

    def write(name, features, **style):
        (tmp_path / name).write_text(json.dumps({"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "x"}}, "features": features}, ensure_ascii=False, **style))

    write("a.json", [feature(i) for i in range(3000)], separators=(",", ":"))
    fields = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    former = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        rows = collection_features(spark, str(tmp_path / "a.json"), fields)
        assert rows.rdd.getNumPartitions() > 5
        assert sorted(r["p"]["id"] for r in rows.collect()) == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", former)
    # Other ways to write features, in the same folder.
    write("b.json", [feature(i) for i in range(3000, 3100)], indent=1)
    write("c.json", [])
    got = read_features(spark, str(tmp_path), fields).collect()
    assert sorted(r["id"] for r in got) == list(range(3100))
    assert all((r["point"] is None) == (r["id"] % 7 == 0) and r["name"] == '{"type":"Feature", "é"' for r in got)
    write("d.json", [feature(i, id=i) for i in range(50)])
    assert read_features(spark, str(tmp_path / "d.json"), fields).count() == 50
    (tmp_path / "e.json").write_text('{"type":"FeatureCollection","features":[{"type":"Feature","properties":{"id":1}}, { "type":"Feature","properties":{"id":2}}]}')
    with pytest.raises(Exception, match="begin in different ways"):
        read_features(spark, str(tmp_path / "e.json"), fields).collect()
