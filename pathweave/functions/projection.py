"""Universal Transverse Mercator on the WGS84 ellipsoid as column expressions.

Forward and inverse use the Krueger series to sixth order in the third
flattening ``n`` (Karney 2011, "Transverse Mercator with an accuracy of a
few nanometers"), which stays far below a millimeter across a zone and well
beyond it.  The math is split over two ``transform`` stages so that the
large intermediate terms are computed once per vertex.

Zones follow EPSG codes 326zz (north, false northing 0) and 327zz (south,
false northing 10,000,000 m); the hemisphere of the code is used for every
point, also for points on the other side of the equator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathweave.functions.geometry import let, point

# WGS84 ellipsoid and UTM constants.
A_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
K0 = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING_SOUTH = 10000000.0

_n = FLATTENING / (2 - FLATTENING)
_E = math.sqrt(FLATTENING * (2 - FLATTENING))  # first eccentricity
_RECT = A_AXIS / (1 + _n) * (1 + _n**2 / 4 + _n**4 / 64 + _n**6 / 256)

# Series coefficients (Karney 2011, eqs. 35, 36 and 37 to order n^6).
_ALPHA = [
    _n / 2 - 2 / 3 * _n**2 + 5 / 16 * _n**3 + 41 / 180 * _n**4 - 127 / 288 * _n**5 + 7891 / 37800 * _n**6,
    13 / 48 * _n**2 - 3 / 5 * _n**3 + 557 / 1440 * _n**4 + 281 / 630 * _n**5 - 1983433 / 1935360 * _n**6,
    61 / 240 * _n**3 - 103 / 140 * _n**4 + 15061 / 26880 * _n**5 + 167603 / 181440 * _n**6,
    49561 / 161280 * _n**4 - 179 / 168 * _n**5 + 6601661 / 7257600 * _n**6,
    34729 / 80640 * _n**5 - 3418889 / 1995840 * _n**6,
    212378941 / 319334400 * _n**6,
]
_BETA = [
    _n / 2 - 2 / 3 * _n**2 + 37 / 96 * _n**3 - 1 / 360 * _n**4 - 81 / 512 * _n**5 + 96199 / 604800 * _n**6,
    1 / 48 * _n**2 + 1 / 15 * _n**3 - 437 / 1440 * _n**4 + 46 / 105 * _n**5 - 1118711 / 3870720 * _n**6,
    17 / 480 * _n**3 - 37 / 840 * _n**4 - 209 / 4480 * _n**5 + 5569 / 90720 * _n**6,
    4397 / 161280 * _n**4 - 11 / 504 * _n**5 - 830251 / 7257600 * _n**6,
    4583 / 161280 * _n**5 - 108847 / 3991680 * _n**6,
    20648693 / 638668800 * _n**6,
]
_DELTA = [
    2 * _n - 2 / 3 * _n**2 - 2 * _n**3 + 116 / 45 * _n**4 + 26 / 45 * _n**5 - 2854 / 675 * _n**6,
    7 / 3 * _n**2 - 8 / 5 * _n**3 - 227 / 45 * _n**4 + 2704 / 315 * _n**5 + 2323 / 945 * _n**6,
    56 / 15 * _n**3 - 136 / 35 * _n**4 - 1262 / 105 * _n**5 + 73814 / 2835 * _n**6,
    4279 / 630 * _n**4 - 332 / 35 * _n**5 - 399572 / 14175 * _n**6,
    4174 / 315 * _n**5 - 144838 / 6237 * _n**6,
    601676 / 22275 * _n**6,
]


def central_meridian(zone: Column) -> Column:
    return zone * 6 - 183


def epsg_zone(epsg: Column) -> Column:
    return F.pmod(epsg, F.lit(100))


def epsg_is_south(epsg: Column) -> Column:
    return epsg >= 32700


def _false_northing(epsg: Column) -> Column:
    return F.when(epsg_is_south(epsg), F.lit(FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))


def _fwd_stage1(p: Column, lon0: Column) -> Column:
    s = F.sin(F.radians(p["y"]))
    tau = F.sinh(F.atanh(s) - F.lit(_E) * F.atanh(F.lit(_E) * s))
    lam = F.radians(p["x"] - lon0)

    def conformal(v: Column) -> Column:
        t, c = v["t"], F.cos(v["l"])
        return F.struct(
            F.atan2(t, c).alias("xi"),
            F.asinh(F.sin(v["l"]) / F.sqrt(t * t + c * c)).alias("eta"),
        )

    return let(F.struct(tau.alias("t"), lam.alias("l")), conformal)


def _fwd_stage2(q: Column, fn: Column) -> Column:
    xi, eta = q["xi"], q["eta"]
    sx, sy = xi, eta
    for j, a in enumerate(_ALPHA, start=1):
        sx = sx + F.lit(a) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        sy = sy + F.lit(a) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    return point(F.lit(FALSE_EASTING) + F.lit(K0 * _RECT) * sy, fn + F.lit(K0 * _RECT) * sx)


def utm_line(line: Column, epsg: Column) -> Column:
    """Project a lon/lat line into UTM meters of ``epsg``; null vertices stay null-valued."""
    lon0 = central_meridian(epsg_zone(epsg))
    stage = F.transform(line, lambda p: _fwd_stage1(p, lon0))
    return F.transform(stage, lambda q: _fwd_stage2(q, _false_northing(epsg)))


def utm_point(p: Column, epsg: Column) -> Column:
    return F.get(utm_line(F.array(p), epsg), 0)


def _inv_stage1(p: Column, fn: Column) -> Column:
    def series(v: Column) -> Column:
        xi, eta = v["xi"], v["eta"]
        sx, sy = xi, eta
        for j, b in enumerate(_BETA, start=1):
            sx = sx - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            sy = sy - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        return F.struct(sx.alias("xi"), sy.alias("eta"))

    xi = (p["y"] - fn) / F.lit(K0 * _RECT)
    eta = (p["x"] - F.lit(FALSE_EASTING)) / F.lit(K0 * _RECT)
    return let(F.struct(xi.alias("xi"), eta.alias("eta")), series)


def _inv_stage2(q: Column, lon0: Column) -> Column:
    xi, eta = q["xi"], q["eta"]
    chi = F.asin(F.sin(xi) / F.cosh(eta))
    return F.struct(chi.alias("chi"), (lon0 + F.degrees(F.atan2(F.sinh(eta), F.cos(xi)))).alias("lon"))


def _inv_stage3(r: Column) -> Column:
    chi = r["chi"]
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    return point(r["lon"], F.degrees(phi))


def lonlat_line(line: Column, epsg: Column) -> Column:
    """Inverse of :func:`utm_line`: UTM meters back to lon/lat degrees."""
    lon0 = central_meridian(epsg_zone(epsg))
    s1 = F.transform(line, lambda p: _inv_stage1(p, _false_northing(epsg)))
    s2 = F.transform(s1, lambda q: _inv_stage2(q, lon0))
    return F.transform(s2, _inv_stage3)


def lonlat_point(p: Column, epsg: Column) -> Column:
    return F.get(lonlat_line(F.array(p), epsg), 0)


def utm_zone_of(cx: Column) -> Column:
    """Zone from a center longitude, half-to-even rounding, clamped to 1..60."""
    return F.least(F.greatest(F.rint((F.lit(183.0) + cx) / 6), F.lit(1.0)), F.lit(60.0)).cast("int")


def utm_epsg_of(cx: Column, cy: Column) -> Column:
    """EPSG code from a center; the equator rounds to the south."""
    hemi = F.rint((F.lit(45.0) + cy) / 90).cast("int")
    return (F.lit(32700) - hemi * 100 + utm_zone_of(cx)).cast("int")
