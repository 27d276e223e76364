"""UTM projection: zone choice, round trips and the meridian arc."""

import math

import numpy as np
from pyspark.sql import functions as F

from pathweave.functions import projection as P
from pathweave.functions.geometry import point


def test_zone_and_code_from_center(spark):
    df = spark.createDataFrame([(-122.339, 47.604), (151.2, -33.9), (-120.0, 47.0), (3.0, 0.0)], "cx double, cy double")
    got = [r[0] for r in df.select(P.utm_epsg_of(F.col("cx"), F.col("cy"))).collect()]
    assert got == [32610, 32756, 32610, 32731]


def test_round_trip_within_a_millimeter(spark):
    rows = [(-122.4 + i * 0.37, 47.0 + i * 0.11, 32610) for i in range(10)] + [(9.0 + i * 0.3, -0.5 + i * 0.1, 32732) for i in range(10)]
    df = spark.createDataFrame(rows, "lon double, lat double, epsg int")
    fwd = df.withColumn("m", P.utm_point(point(F.col("lon"), F.col("lat")), F.col("epsg")))
    back = fwd.withColumn("d", P.lonlat_point(F.col("m"), F.col("epsg"))).collect()
    for r in back:
        dlat = (r["d"]["y"] - r["lat"]) * 111320.0
        dlon = (r["d"]["x"] - r["lon"]) * 111320.0 * math.cos(math.radians(r["lat"]))
        assert abs(dlat) < 1e-3 and abs(dlon) < 1e-3


def meridian_arc(lat_deg: float) -> float:
    """Meridian distance from the equator by numerical integration (independent check)."""
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    phi = np.linspace(0.0, math.radians(lat_deg), 200001)
    m = a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5
    return float(np.trapezoid(m, phi))


def test_central_meridian_matches_meridian_arc(spark):
    df = spark.createDataFrame([(-123.0, 47.5, 32610), (-123.0, -33.0, 32710)], "lon double, lat double, epsg int")
    got = df.select(P.utm_point(point(F.col("lon"), F.col("lat")), F.col("epsg")).alias("m")).collect()
    north = got[0]["m"]
    assert abs(north["x"] - 500000.0) < 1e-6
    assert abs(north["y"] - 0.9996 * meridian_arc(47.5)) < 1e-3
    south = got[1]["m"]
    assert abs(south["y"] - (10000000.0 - 0.9996 * meridian_arc(33.0))) < 1e-3
