"""OSM operators on small hand-built entities."""

import datetime

from pyspark.sql import functions as F

from pathweave.operators import osm as O
from pathweave.plans import osm as PO
from pathweave.sources.tables import SCHEMAS
from tests.conftest import line

TS = datetime.datetime(2020, 1, 1)


def nodes_df(spark, rows):
    return spark.createDataFrame(
        [(i, v, TS, vis, x, y, t, "r") for i, v, vis, x, y, t in rows],
        "id long, version int, ts timestamp, visible boolean, lon double, lat double, tags map<string,string>, region string",
    )


def test_current_nodes_keep_latest_and_drop_deleted(spark):
    rows = [
        (1, 1, True, 0.0, 0.0, None), (1, 3, True, 1.0, 1.0, {"kerb": "raised"}), (1, 2, True, 2.0, 2.0, None),
        (2, 1, True, 0.0, 0.0, None), (2, 2, False, None, None, None), (2, 2, False, None, None, None),
        (3, 5, True, 5.0, 5.0, None), (3, 5, True, 5.0, 5.0, None),
    ]
    cur = {r["id"]: r for r in O.current_nodes(nodes_df(spark, rows)).collect()}
    assert set(cur) == {1, 3}
    assert cur[1]["version"] == 3 and cur[1]["lon"] == 1.0 and cur[1]["tags"] == {"kerb": "raised"}


def test_split_at_shared_vertices(spark):
    lines = spark.createDataFrame(
        [
            (1, line((0, 0), (1, 0), (2, 0)), {"highway": "footway"}),
            (2, line((1, 1), (1, 0), (1, -1)), {"highway": "footway"}),
            (3, line((5, 5), (6, 5), (6, 6), (5, 5)), {"highway": "footway"}),
        ],
        "id long, geometry array<struct<x:double,y:double>>, tags map<string,string>",
    )
    pieces = O.split_at_shared_vertices(lines).collect()
    counts = {}
    for p in pieces:
        counts[p["way_id"]] = counts.get(p["way_id"], 0) + 1
    assert counts == {1: 2, 2: 2, 3: 1}


def test_normalize_path_tags_example(spark):
    ways = spark.createDataFrame(
        [(1, {"highway": "footway", "crossing": "zebra", "foot": "yes", "layer": "1", "bridge": "no"}),
         (2, {"highway": "steps", "layer": "9", "tunnel": "yes", "ford": "yes", "surface": "Asphalt"}),
         (3, {"highway": "path", "layer": "-2", "indoor": "yes", "service": "alley", "footway": "crossing"})],
        "id long, tags map<string,string>",
    )
    got = {r["id"]: r.asDict() for r in O.normalize_path_tags(ways).collect()}
    assert (got[1]["subclass"], got[1]["crossing"], got[1]["foot"], got[1]["layer"], got[1]["brunnel"]) == ("footway", "marked", 1, 1, None)
    assert (got[2]["layer"], got[2]["brunnel"], got[2]["surface"]) == (None, "tunnel", None)
    assert (got[3]["layer"], got[3]["indoor"], got[3]["service"], got[3]["footway"]) == (-2, 1, "alley", "crossing")


def test_junction_degree_counts_segments(spark):
    nodes = spark.createDataFrame([(i, float(i), 0.0) for i in range(1, 6)], "id long, lon double, lat double")
    streets = spark.createDataFrame([(10, [1, 2, 3]), (11, [2, 4]), (12, [3, 3, 5])], "id long, node_ids array<bigint>")
    got = dict(O.osm_junctions(nodes, streets).select("id", "degree").collect())
    assert got == {1: 1, 2: 3, 4: 1, 5: 1}


def test_layer_tags_with_leading_zeros(spark):
    from pathweave.operators.osm import normalized_path_columns

    values = {"0000000001": 1, "-05": -5, "6": None, "1.0": None, "0": 0, "": None, "99999999999999999999": None}
    tags = spark.createDataFrame([({"layer": v},) for v in values], "tags map<string,string>")
    assert [r["layer"] for r in tags.select(*normalized_path_columns(tags["tags"])).collect()] == list(values.values())


def test_path_edges_do_not_read_the_landed_tables_again(spark, tmp_path):
    nodes = nodes_df(spark, [(i, 1, True, i / 1000, 0.0, None) for i in range(1, 5)]).select(
        "*", F.lit(1).cast("long").alias("changeset"), F.lit(1).cast("long").alias("uid"), F.lit("u").alias("user")
    )
    ways = spark.createDataFrame(
        [(7, 1, 1, 1, "u", TS, [1, 2, 3], {"highway": "footway"}, "r"), (8, 1, 1, 1, "u", TS, [2, 4], {"highway": "steps"}, "r")],
        SCHEMAS["osm_ways"],
    )
    nodes.write.parquet(f"{tmp_path}/osm_nodes.parquet")
    ways.write.parquet(f"{tmp_path}/osm_ways.parquet")
    edges = PO.osm_path_edges(spark, str(tmp_path))
    assert not [f for f in edges.inputFiles() if str(tmp_path) in f]
    assert sorted((r["way_id"], r["piece"], r["subclass"]) for r in edges.collect()) == [
        (7, 0, "footway"), (7, 1, "footway"), (8, 0, "steps"),
    ]
