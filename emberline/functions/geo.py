"""Geographic column functions: great-circle distance and WKT points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for all distances, in metres.
EARTH_RADIUS_M = 6_371_000.0

_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_WKT_POINT = r"^\s*POINT\s*\(\s*(" + _NUMBER + r")\s+(" + _NUMBER + r")\s*\)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def real(c) -> Column:
    """The value, with NaN turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_real(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two (latitude, longitude) points in degrees.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2) and d = 2R · asin(√min(a, 1)).
    A NULL or NaN coordinate gives NULL. The clamp is written as a CASE so a NULL
    never turns into the clamp value.
    """
    la1, lo1, la2, lo2 = (real(c) for c in (lat1, lon1, lat2, lon2))
    half_dphi = F.sin(F.radians(la2 - la1) / 2.0)
    half_dlam = F.sin(F.radians(lo2 - lo1) / 2.0)
    a = half_dphi * half_dphi + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * half_dlam * half_dlam
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def point_wkt(lat, lon) -> Column:
    """'POINT(lon lat)': longitude first, one space, shortest exact number text."""
    return F.concat(F.lit("POINT("), _col(lon).cast("string"), F.lit(" "),
                    _col(lat).cast("string"), F.lit(")"))


def wkt_latitude(wkt) -> Column:
    """Latitude (the second number) of a WKT POINT; NULL when the text is not a point."""
    return F.regexp_extract(_col(wkt), _WKT_POINT, 2).try_cast("double")


def wkt_longitude(wkt) -> Column:
    """Longitude (the first number) of a WKT POINT; NULL when the text is not a point."""
    return F.regexp_extract(_col(wkt), _WKT_POINT, 1).try_cast("double")
