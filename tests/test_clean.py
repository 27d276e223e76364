"""Cleaning rules on small hand-built rows, odd rows included."""

from pyspark.sql import functions as F

from pathweave.operators import clean as C
from tests.conftest import line

SIDEWALK = "objectid long, pkey long, streets_pkey long, width double, surface string, side string, geometry array<struct<x:double,y:double>>, region string"


def test_layer_from_name(spark):
    names = [("OAK BR",), ("BR OAK",), ("OAK BROOK",), ("OAK BR ST",), ("OAK TUNNEL RP",), ("oak br",), (None,), ("ELM VI",), ("ELM RP  ",)]
    df = spark.createDataFrame(names, "n string")
    got = [r[0] for r in df.select(F.coalesce(C.layer_from_name(F.col("n")), F.lit(0))).collect()]
    assert got == [1, 0, 0, 1, -1, 0, 0, 1, 1]


def test_structures_override_name_layer(spark):
    streets = spark.createDataFrame(
        [(1, 10, "OAK BR"), (2, 20, "PINE ST"), (3, 30, "ELM TUNNEL"), (4, 40, "ASH ST")], "objectid long, compkey long, stname_ord string"
    )
    structures = spark.createDataFrame(
        [(10, 0, None), (20, 0, 1), (20, 2, 1), (20, 2, 1), (30, None, None), (99, 2, 1)], "compkey long, structure_type int, segment_type int"
    )
    got = dict(C.street_layer_from_structures(streets, structures).select("objectid", "layer").collect())
    assert got == {1: -1, 2: 1, 3: -1, 4: 0}


def test_dedupe_only_on_crowded_streets(spark):
    g = line((0, 0), (1, 0))
    rows = [
        (1, 1, 100, None, None, "N", g, "r"), (2, 2, 100, None, None, "N", g, "r"),
        (3, 3, 200, None, None, "N", g, "r"), (4, 4, 200, None, None, "N", g, "r"), (5, 5, 200, None, None, "S", g, "r"),
        (6, 6, 200, None, None, None, g, "r"), (7, 7, None, None, None, "N", g, "r"), (8, 8, None, None, None, "N", g, "r"),
    ]
    df = spark.createDataFrame(rows, SIDEWALK)
    kept = sorted(r[0] for r in C.dedupe_sidewalks_per_side(df).select("objectid").collect())
    assert kept == [1, 2, 3, 5, 6, 7, 8]


def test_sidewalk_surfaces_and_width(spark):
    inv = spark.createDataFrame(
        [(1, 11, 100, 60.0, "PCC", "N", [], "r"), (2, 12, 100, None, "UIMPRV", "S", [], "r"), (3, 13, 100, 39.96, " AC", "S", [], "r"), (4, 14, None, 0.0, None, None, None, "r")],
        "objectid long, compkey long, segkey long, sw_width double, surftype string, side string, geometry array<struct<x:double,y:double>>, region string",
    )
    got = {r["objectid"]: (r["surface"], r["width"]) for r in C.clean_sidewalks(inv).collect()}
    assert got == {1: ("concrete", 1.52), 3: (None, 1.01), 4: (None, 0.0)}


def test_sidewalk_edits(spark):
    inv = spark.createDataFrame(
        [(1, 11, 100, 60.0, "PCC", "N", [], "a"), (2, 12, 100, 30.0, "AC", "S", [], "a")],
        "objectid long, compkey long, segkey long, sw_width double, surftype string, side string, geometry array<struct<x:double,y:double>>, region string",
    )
    edits = spark.createDataFrame(
        [
            (5, "add", 100, None, None, "N", "asphalt", 1.5, 6.0, line((0, 0), (1, 0)), "a"),
            (3, "add", 100, None, None, "S", None, None, -6.0, [], "a"),
            (4, "remove", None, 12, None, None, None, None, None, None, "a"),
            (6, "remove", None, 999, None, None, None, None, None, None, "a"),
            (7, "add", 300, None, None, "E", None, None, 2.0, [], "b"),
            (8, "set_layer", 100, None, 1, None, None, None, None, None, "a"),
        ],
        "edit_id long, action string, street_pkey long, sidewalk_pkey long, layer int, side string, surface string, width double, offset double, geometry array<struct<x:double,y:double>>, region string",
    )
    rows = {(r["region"], r["pkey"]): r for r in C.apply_sidewalk_edits(inv, edits).collect()}
    assert set(rows) == {("a", 11), ("a", -1), ("a", -2), ("b", -1)}
    assert rows[("a", -1)]["offset"] == -6.0 and rows[("a", -2)]["offset"] == 6.0
    assert rows[("a", 11)]["from_edit"] is False and rows[("b", -1)]["from_edit"] is True


def test_drop_zero_length(spark):
    df = spark.createDataFrame(
        [(1, 0, line((1, 1), (1, 1)), "r"), (1, 1, line((1, 1)), "r"), (2, 0, line((1, 1), (1, 1), (1, 1.0000001)), "r"), (3, 0, [], "r")],
        "survey_id long, part int, geometry array<struct<x:double,y:double>>, region string",
    )
    assert [(r[0], r[1]) for r in C.drop_zero_length_lines(df).collect()] == [(2, 0)]


def test_patched_sidewalks_written_twice_keep_their_keys(spark, small):
    import tempfile

    from pathweave.plans import city

    run = tempfile.mkdtemp(prefix="patched-")
    out = f"{run}/sidewalks"
    city.write_patched_sidewalks(spark, small, out)
    first = sorted(tuple(r) for r in spark.read.parquet(out).filter("from_edit").select("pkey", "streets_pkey", "region").collect())
    city.write_patched_sidewalks(spark, small, out)
    second = sorted(tuple(r) for r in spark.read.parquet(out).filter("from_edit").select("pkey", "streets_pkey", "region").collect())
    assert first == second
    assert all(k < 0 for k, _, _ in first)
    city.write_edited_streets(spark, small, f"{run}/streets")
    assert spark.read.parquet(f"{run}/streets").count() == city.clean_centerlines(spark, small).count()


def test_number_within_is_exact_under_one_hot_part(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from pathweave.operators.clean import number_within

    # one part holds most rows; ids are sparse and unordered on input
    rows = [("hot", (i * 7919) % 100003) for i in range(3000)] + [("cold", i * 3) for i in range(40)]
    df = spark.createDataFrame(rows, "region string, edit_id long")
    got = number_within(df, "region", "edit_id", "n", ranges=16)
    want = df.withColumn("m", F.row_number().over(Window.partitionBy("region").orderBy("edit_id")))
    bad = got.join(want, ["region", "edit_id"]).filter(F.col("n") != F.col("m")).count()
    assert bad == 0
    assert got.count() == df.count()
