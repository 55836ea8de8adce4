"""Planar box and polygon geometry and WGS84 <-> UTM projection as Column expressions.

The projection is the transverse Mercator in Krüger's series to sixth order in the
third flattening n (Karney 2011, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 85), which is exact to well under a millimetre inside a
UTM zone. Inverse latitude uses Newton's method on the conformal latitude.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_E = math.sqrt(WGS84_F * (2 - WGS84_F))
_A_RECT = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)

# Krüger series coefficients alpha (forward) and beta (inverse), Karney 2011 eqs. 35-36
_n = _N
_ALPHA = [
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180 - 127 * _n**5 / 288 + 7891 * _n**6 / 37800,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440 + 281 * _n**5 / 630 - 1983433 * _n**6 / 1935360,
    61 * _n**3 / 240 - 103 * _n**4 / 140 + 15061 * _n**5 / 26880 + 167603 * _n**6 / 181440,
    49561 * _n**4 / 161280 - 179 * _n**5 / 168 + 6601661 * _n**6 / 7257600,
    34729 * _n**5 / 80640 - 3418889 * _n**6 / 1995840,
    212378941 * _n**6 / 319334400,
]
_BETA = [
    _n / 2 - 2 * _n**2 / 3 + 37 * _n**3 / 96 - _n**4 / 360 - 81 * _n**5 / 512 + 96199 * _n**6 / 604800,
    _n**2 / 48 + _n**3 / 15 - 437 * _n**4 / 1440 + 46 * _n**5 / 105 - 1118711 * _n**6 / 3870720,
    17 * _n**3 / 480 - 37 * _n**4 / 840 - 209 * _n**5 / 4480 + 5569 * _n**6 / 90720,
    4397 * _n**4 / 161280 - 11 * _n**5 / 504 - 830251 * _n**6 / 7257600,
    4583 * _n**5 / 161280 - 108847 * _n**6 / 3991680,
    20648693 * _n**6 / 638668800,
]


def _lit(x: float) -> Column:
    return F.lit(float(x))


# ---------------------------------------------------------------- boxes

def box_parts(bbox: Column):
    """(min_lon, min_lat, max_lon, max_lat) of a [min_lon, min_lat, max_lon, max_lat] array."""
    return tuple(F.get(bbox, i) for i in range(4))


def boxes_meet(a: Column, b: Column) -> Column:
    """True when two boxes intersect, touching edges counted."""
    a0, a1, a2, a3 = box_parts(a)
    b0, b1, b2, b3 = box_parts(b)
    return (a0 <= b2) & (b0 <= a2) & (a1 <= b3) & (b1 <= a3)


def box_is_proper(b: Column) -> Column:
    """A box whose minimum does not exceed its maximum on either axis."""
    b0, b1, b2, b3 = box_parts(b)
    return (F.size(b) == 4) & (b0 <= b2) & (b1 <= b3)


def box_overlap_area(a: Column, b: Column) -> Column:
    """Planar area of the intersection of two boxes (0 when they only touch or are apart)."""
    a0, a1, a2, a3 = box_parts(a)
    b0, b1, b2, b3 = box_parts(b)
    w = F.least(a2, b2) - F.greatest(a0, b0)
    h = F.least(a3, b3) - F.greatest(a1, b1)
    return F.greatest(w, _lit(0.0)) * F.greatest(h, _lit(0.0))


def padded_extent(bbox: Column, zoom_out_factor: float = 2.0, min_padding: float = 0.5) -> Column:
    """[west, east, south, north] padded by max(factor * span, min_padding) per axis, unclamped."""
    b0, b1, b2, b3 = box_parts(bbox)
    pad_lon = F.greatest(_lit(zoom_out_factor) * (b2 - b0), _lit(min_padding))
    pad_lat = F.greatest(_lit(zoom_out_factor) * (b3 - b1), _lit(min_padding))
    return F.array(b0 - pad_lon, b2 + pad_lon, b1 - pad_lat, b3 + pad_lat)


def bbox_ring(bbox: Column) -> Column:
    """Closed five-point ring (counter-clockwise for a proper box) of a box."""
    b0, b1, b2, b3 = box_parts(bbox)

    def pt(x, y):
        return F.struct(x.alias("lon"), y.alias("lat"))

    return F.array(pt(b0, b1), pt(b2, b1), pt(b2, b3), pt(b0, b3), pt(b0, b1))


# ---------------------------------------------------------------- polygons

def polygon_ring(geojson: Column) -> Column:
    """Outer ring of a GeoJSON Polygon as array<struct<x,y>>, without the closing point."""
    coords = F.from_json(geojson, "struct<type:string, coordinates:array<array<array<double>>>>")
    ring = F.get(coords["coordinates"], 0)
    pts = F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))
    n = F.size(pts)
    closed = (n > 1) & (F.get(pts, 0) == F.get(pts, n - 1))
    return F.when(closed, F.slice(pts, 1, n - 1)).otherwise(pts)


def box_ring(bbox: Column) -> Column:
    """Box as an open counter-clockwise ring array<struct<x,y>>."""
    b0, b1, b2, b3 = box_parts(bbox)

    def pt(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    return F.array(pt(b0, b1), pt(b2, b1), pt(b2, b3), pt(b0, b3))


def ring_area(ring: Column) -> Column:
    """Unsigned shoelace area of an open ring."""
    return F.abs(F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size(ring) - 1, F.lit(0))),
        _lit(0.0),
        lambda s, i: s + F.when(F.size(ring) > 2,
                                F.get(ring, i)["x"] * F.get(ring, (i + 1) % F.size(ring))["y"]
                                - F.get(ring, (i + 1) % F.size(ring))["x"] * F.get(ring, i)["y"])
        .otherwise(_lit(0.0)),
    )) / _lit(2.0)


def clip_ring_to_box(ring: Column, bbox: Column) -> Column:
    """Sutherland-Hodgman clip of a convex ring against a box (four half-planes in turn)."""
    b0, b1, b2, b3 = box_parts(bbox)
    planes = F.array(
        F.struct(F.lit(True).alias("on_x"), b0.alias("bound"), _lit(1.0).alias("sign")),
        F.struct(F.lit(True).alias("on_x"), b2.alias("bound"), _lit(-1.0).alias("sign")),
        F.struct(F.lit(False).alias("on_x"), b1.alias("bound"), _lit(1.0).alias("sign")),
        F.struct(F.lit(False).alias("on_x"), b3.alias("bound"), _lit(-1.0).alias("sign")),
    )

    def coord(p, pl):
        return F.when(pl["on_x"], p["x"]).otherwise(p["y"])

    def inside(p, pl):
        return pl["sign"] * (coord(p, pl) - pl["bound"]) >= _lit(0.0)

    def crossing(p, q, pl):
        t = (pl["bound"] - coord(p, pl)) / (coord(q, pl) - coord(p, pl))
        return F.struct((p["x"] + t * (q["x"] - p["x"])).alias("x"),
                        (p["y"] + t * (q["y"] - p["y"])).alias("y"))

    def clip_once(poly, pl):
        n = F.size(poly)

        def edge(i):
            p = F.get(poly, i)
            q = F.get(poly, (i + 1) % n)
            empty = F.array_remove(F.array(p), p)
            return (
                F.when(inside(p, pl) & inside(q, pl), F.array(q))
                .when(inside(p, pl), F.array(crossing(p, q, pl)))
                .when(inside(q, pl), F.array(crossing(p, q, pl), q))
                .otherwise(empty)
            )

        return F.when(n == 0, poly).otherwise(F.flatten(F.transform(F.sequence(F.lit(0), n - 1), edge)))

    return F.aggregate(planes, ring, clip_once)


# ---------------------------------------------------------------- UTM

def utm_zone_of_epsg(epsg: Column) -> Column:
    return F.when(epsg >= 32701, epsg - 32700).otherwise(epsg - 32600)


def false_northing_of_epsg(epsg: Column) -> Column:
    return F.when(epsg >= 32701, _lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(_lit(0.0))


def central_meridian_rad(zone: Column) -> Column:
    return F.radians(zone * 6 - 183)


def _let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``, so a sub-expression is not repeated."""
    return F.get(F.transform(F.array(value), body), 0)


def lonlat_to_utm(lon: Column, lat: Column, epsg: Column) -> Column:
    """struct(easting, northing) in metres of a WGS84 point in the UTM zone of ``epsg``."""
    lam = F.radians(lon) - central_meridian_rad(utm_zone_of_epsg(epsg))
    sin_phi = F.sin(F.radians(lat))
    t = F.sinh(F.atanh(sin_phi) - _lit(_E) * F.atanh(_lit(_E) * sin_phi))
    primed = _let(F.struct(t.alias("t"), lam.alias("lam")), lambda v: F.struct(
        F.atan2(v["t"], F.cos(v["lam"])).alias("xi"),
        F.atanh(F.sin(v["lam"]) / F.sqrt(_lit(1.0) + v["t"] * v["t"])).alias("eta"),
    ))

    def series(p):
        xi, eta = p["xi"], p["eta"]
        for j, a in enumerate(_ALPHA, start=1):
            xi = xi + _lit(a) * F.sin(_lit(2 * j) * p["xi"]) * F.cosh(_lit(2 * j) * p["eta"])
            eta = eta + _lit(a) * F.cos(_lit(2 * j) * p["xi"]) * F.sinh(_lit(2 * j) * p["eta"])
        return F.struct(
            (_lit(UTM_FALSE_EASTING) + _lit(UTM_K0 * _A_RECT) * eta).alias("easting"),
            (false_northing_of_epsg(epsg) + _lit(UTM_K0 * _A_RECT) * xi).alias("northing"),
        )

    return _let(primed, series)


def utm_to_lonlat(easting: Column, northing: Column, epsg: Column) -> Column:
    """struct(lon, lat) in degrees of a UTM point of the zone of ``epsg``."""
    scaled = F.struct(
        ((northing - false_northing_of_epsg(epsg)) / _lit(UTM_K0 * _A_RECT)).alias("xi"),
        ((easting - _lit(UTM_FALSE_EASTING)) / _lit(UTM_K0 * _A_RECT)).alias("eta"),
    )

    def unseries(p):
        xi, eta = p["xi"], p["eta"]
        for j, b in enumerate(_BETA, start=1):
            xi = xi - _lit(b) * F.sin(_lit(2 * j) * p["xi"]) * F.cosh(_lit(2 * j) * p["eta"])
            eta = eta - _lit(b) * F.cos(_lit(2 * j) * p["xi"]) * F.sinh(_lit(2 * j) * p["eta"])
        return F.struct(xi.alias("xi"), eta.alias("eta"))

    e2 = _E * _E

    def solve(p):
        tau_p = F.sin(p["xi"]) / F.sqrt(F.sinh(p["eta"]) * F.sinh(p["eta"]) + F.cos(p["xi"]) * F.cos(p["xi"]))

        def step(tau, _):
            sigma = F.sinh(_lit(_E) * F.atanh(_lit(_E) * tau / F.sqrt(_lit(1.0) + tau * tau)))
            tau_i = tau * F.sqrt(_lit(1.0) + sigma * sigma) - sigma * F.sqrt(_lit(1.0) + tau * tau)
            return tau + ((tau_p - tau_i) / F.sqrt(_lit(1.0) + tau_i * tau_i)
                          * (_lit(1.0) + _lit(1 - e2) * tau * tau)
                          / (_lit(1 - e2) * F.sqrt(_lit(1.0) + tau * tau)))

        tau = F.aggregate(F.sequence(F.lit(1), F.lit(4)), tau_p, step)
        lam = F.atan2(F.sinh(p["eta"]), F.cos(p["xi"]))
        return F.struct(
            F.degrees(lam + central_meridian_rad(utm_zone_of_epsg(epsg))).alias("lon"),
            F.degrees(F.atan(tau)).alias("lat"),
        )

    return _let(_let(scaled, unseries), solve)


def between_zones(easting: Column, northing: Column, source_epsg: Column, target_epsg: Column) -> Column:
    """struct(easting, northing) in the target's UTM zone of a point in the source's; the point in between is computed once."""
    return _let(utm_to_lonlat(easting, northing, source_epsg), lambda p: lonlat_to_utm(p["lon"], p["lat"], target_epsg))
