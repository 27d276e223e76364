import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from pathweave.plans import build


def test_osm_build_writes_parquet_and_collections(spark, small):
    features = build.build_osm_network(spark, small)
    run = tempfile.mkdtemp(prefix="build-")
    build.write_network(features, run)
    back = spark.read.parquet(os.path.join(run, "parquet"))
    assert back.count() == features.count()
    assert {r["layer_name"] for r in back.select("layer_name").distinct().collect()} == {"paths", "kerbs"}
    files = glob.glob(os.path.join(run, "geojson", "region=*", "layer_name=*", "*.txt"))
    assert files
    n = 0
    for path in files:
        with open(path) as fh:
            text = fh.read()
        if text:
            doc = json.loads(text)
            assert doc["type"] == "FeatureCollection"
            n += len(doc["features"])
    assert n == features.count()


def test_osm_sidewalk_inclines_are_bounded_and_flat_when_short(spark, small):
    rows = build.osm_sidewalk_inclines(spark, small)
    assert rows.filter((F.col("incline") > 1) | (F.col("incline") < -1)).count() == 0
    assert rows.filter((F.col("length") < 3) & (F.col("incline") != 0)).count() == 0


def test_sidewalk_links_are_sidewalks_of_the_surveyed_network(spark, small):
    from pathweave.plans import survey

    network = build.build_surveyed_network(spark, small)
    walks = {r[0] for r in network.filter("layer_name = 'sidewalks'").select("source_id").distinct().collect()}
    snapped = survey.snap_line_ends(spark, small).filter("kind = 'crossing'").select("survey_id", "part")
    links = survey.crossings_m(spark, small).filter("kind <> 'crossing'").select("survey_id", "part")
    left = {r[0] for r in links.join(snapped, ["survey_id", "part"]).collect()}
    assert left and left <= walks
