"""Curb ramps, midblock crossings and flat pieces on built rows."""

import pytest
from pyspark.sql import functions as F

from pathweave.functions import projection as P
from pathweave.operators import osm as O
from pathweave.operators import streets as S
from pathweave.plans import survey

LINE = "array<struct<x:double,y:double>>"


def test_references_to_removed_sidewalks_become_null(spark):
    pivot = spark.createDataFrame(
        [(1, 10, 100, 5.0, 101, 6.0), (2, 11, 102, 5.0, None, None)],
        "objectid long, pkey long, pkey_left long, sw_left double, pkey_right long, sw_right double",
    )
    surviving = spark.createDataFrame([(100,), (100,), (None,)], "pkey long")
    rows = {r["objectid"]: tuple(r)[1:] for r in S.null_dangling_refs(pivot, surviving).collect()}
    assert rows == {1: (10, 100, 5.0, None, 6.0), 2: (11, None, 5.0, None, None)}


def test_ramps_move_to_the_place_of_their_position(spark):
    degrees = spark.createDataFrame([([(-122.3, 47.6)],)], f"line {LINE}")
    x, y = degrees.select(P.utm_line(F.col("line"), F.lit(32610))).first()[0][0]
    classified = spark.createDataFrame(
        [(i, 7, p, 32610, x, y) for i, p in enumerate(["start", "end", "mid", "none"])],
        "objectid long, sw_pkey long, position string, sw_epsg int, near_x double, near_y double",
    )
    lines = spark.createDataFrame([(7, [(-122.4, 47.5), (-122.2, 47.7)])], f"pkey long, geometry {LINE}")
    moved = {r["objectid"]: tuple(r["geometry"]) for r in S.relocate_ramps(classified, lines).collect()}
    assert moved.keys() == {0, 1, 2}
    assert moved[0] == (-122.4, 47.5) and moved[1] == (-122.2, 47.7)
    assert moved[2] == pytest.approx((-122.3, 47.6), abs=1e-8)


def test_a_raised_kerb_at_an_end_leaves_a_crossing_without_ramps(spark):
    pieces = spark.createDataFrame(
        [(1, 0, [(0.0, 0.0), (1.0, 0.0)]), (1, 1, [(1.0, 0.0), (2.0, 0.0)]), (2, 0, [(2.0, 0.0), (3.0, 0.0)])],
        f"way_id long, piece int, geometry {LINE}",
    )
    footway = spark.createDataFrame([(1, "crossing"), (2, "sidewalk")], "id long, footway string")
    barriers = spark.createDataFrame([(2.0, 0.0, "raised"), (0.0, 0.0, "lowered"), (1.0, 0.0, None)], "lon double, lat double, kerb string")
    assert {tuple(r) for r in O.flag_ramps_by_kerb(pieces, footway, barriers).collect()} == {(1, 0, 1), (1, 1, 0), (2, 0, None)}


def test_midblock_crossings_join_the_closest_points_of_both_sidewalks(spark):
    walks = spark.createDataFrame(
        [(1, 5, "Y", (3.0, 1.0), "a", 32610), (2, 5, "N", (4.0, 1.0), "a", 32610), (3, 6, "Y", (4.0, 1.0), "a", 32610)],
        "objectid long, st_pkey long, midblock string, geometry struct<x:double,y:double>, region string, epsg int",
    )
    pivot = spark.createDataFrame([(1, 5, 50, 51), (2, 6, 50, None)], "objectid long, pkey long, pkey_left long, pkey_right long")
    lines = spark.createDataFrame([(50, [(0.0, 5.0), (9.0, 5.0)]), (51, [(0.0, -5.0), (2.0, -5.0)])], f"pkey long, geometry {LINE}")
    crossings = S.midblock_lines(walks, pivot, lines)
    for sides, expected in [([50, 51], 1), ([50], 0)]:
        flags = spark.createDataFrame([(k, True) for k in sides], "k long, has_mid boolean")
        row = S.flag_midblock_ramps(crossings, flags).collect()
        assert [(r["objectid"], [tuple(p) for p in r["geometry"]], r["curbramps"]) for r in row] == [(1, [(3.0, 5.0), (2.0, -5.0)], expected)]


def test_short_pieces_and_those_that_touch_a_crossing_are_flat(spark):
    lines = {0: (0.0, 0.9), 1: (10.0, 14.0), 2: (20.0, 24.0), 3: (30.0, 36.0)}
    pieces = spark.createDataFrame([(1, 0, i, [(a, 0.0), (b, 0.0)], "r", b - a) for i, (a, b) in lines.items()], f"survey_id long, part int, piece int, geometry {LINE}, region string, length double")
    crossings = spark.createDataFrame([(9, i, [(x, 0.05), (x, 8.0)], "r") for i, x in enumerate([12.0, 33.0])] + [(9, 5, [(22.0, 0.2), (22.0, 9.0)], "r")], f"survey_id long, part int, geometry {LINE}, region string")
    flat = {r["piece"]: r["flatten"] for r in survey.flatten_flags(pieces, crossings).collect()}
    assert flat == {0: True, 1: True, 2: False, 3: False}
