import math

from pyspark.sql import functions as F
from pathweave.operators import streets as S
from pathweave.plans import city


def _grid(spark, with_walks=True):
    """A 3 x 3 node street grid, 100 m blocks, in meters; every street has sidewalks 5 m out on both sides."""
    rows = []
    oid = 1
    for j in range(3):
        for i in range(2):
            rows.append((oid, 1000 + oid, [{"x": i * 100.0, "y": j * 100.0}, {"x": (i + 1) * 100.0, "y": j * 100.0}], "r"))
            oid += 1
    for i in range(3):
        for j in range(2):
            rows.append((oid, 1000 + oid, [{"x": i * 100.0, "y": j * 100.0}, {"x": i * 100.0, "y": (j + 1) * 100.0}], "r"))
            oid += 1
    streets = spark.createDataFrame(rows, "objectid long, pkey long, geometry array<struct<x:double,y:double>>, region string")
    w = 5.0 if with_walks else None
    pivot = streets.select(
        "objectid",
        (F.col("pkey") * 10 + 1).alias("pkey_left"), F.lit(w).alias("sw_left"),
        (F.col("pkey") * 10 + 2).alias("pkey_right"), F.lit(w).alias("sw_right"),
    )
    edges = S.directed_edges(streets, pivot)
    return streets, edges, S.circular_order(edges)


def test_straightened_crossings_build_the_street_graph_once(spark, monkeypatch):
    # A street from west to east with a third one to the north; sidewalks 5 m beside the first two.
    ends = {1: (-50.0, 0.0), 2: (50.0, 0.0), 3: (0.0, 50.0)}
    streets = spark.createDataFrame(
        [(k, k, [{"x": 0.0, "y": 0.0}, {"x": x, "y": y}], "r") for k, (x, y) in ends.items()],
        "objectid long, pkey long, geometry array<struct<x:double,y:double>>, region string",
    )
    walks = [(10 * k + side, k, 5.0 * turn * (1 if k == 2 else -1), [{"x": x / 10, "y": 5.0 * turn}, {"x": x, "y": 5.0 * turn}])
             for k, (x, _) in ends.items() if k < 3 for side, turn in ((1, 1), (2, -1))]
    offsets = spark.createDataFrame([(p, p, k, o) for p, k, o, _ in walks], "objectid long, pkey long, streets_pkey long, offset double")
    lines = spark.createDataFrame([(p, g) for p, _, _, g in walks], "pkey long, geometry array<struct<x:double,y:double>>")
    built = []
    monkeypatch.setattr(city, "streets", lambda spark, folder: streets)
    monkeypatch.setattr(city, "streets_m", lambda spark, folder: built.append("streets") or streets)
    monkeypatch.setattr(city, "infer_sidewalk_offsets", lambda spark, folder: built.append("offsets") or offsets)
    monkeypatch.setattr(city, "sidewalk_lines_m", lambda spark, folder: built.append("lines") or lines)
    rows = {(r["edge_id"], r["forward"]) for r in city.straighten_t_crossings(spark, "").collect()}
    assert sorted(built) == ["lines", "offsets", "streets"]
    assert rows == {(1, True), (2, True), (3, True)}
