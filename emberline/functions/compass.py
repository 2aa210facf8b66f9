"""Wind-code lookups: compass labels, bearings, the upwind safe-point step and arrows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.geo import real

# Wind codes 1..8 name the direction the wind blows toward, clockwise from north.
COMPASS_LABELS = {1: "N", 2: "NE", 3: "E", 4: "SE", 5: "S", 6: "SW", 7: "W", 8: "NW"}

# Upwind step of the safe point, in degrees, with no correction for latitude.
SAFE_STEP_DEG = 0.00045
SAFE_DIAGONAL_DEG = SAFE_STEP_DEG * math.cos(math.radians(45))
# (Δ latitude, Δ longitude) of the safe point for each wind code, opposite the wind.
_K, _H = SAFE_STEP_DEG, SAFE_DIAGONAL_DEG
SAFE_OFFSETS = {
    1: (-_K, 0.0), 2: (-_H, -_H), 3: (0.0, -_K), 4: (_H, -_H),
    5: (_K, 0.0), 6: (_H, _H), 7: (0.0, _K), 8: (-_H, _H),
}

# Degrees of arrow length per m/s of wind speed.
ARROW_DEG_PER_MPS = 0.00005


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(code, table: dict) -> Column:
    code = _col(code)
    expr = None
    for key, value in table.items():
        expr = (F.when(code == key, F.lit(value)) if expr is None
                else expr.when(code == key, F.lit(value)))
    return expr


def wind_label(code) -> Column:
    """N, NE, ..., NW for codes 1..8; NULL for any other code."""
    return _lookup(code, COMPASS_LABELS)


def wind_bearing(code) -> Column:
    """Bearing in whole degrees (0, 45, ..., 315) for codes 1..8; NULL otherwise."""
    code = _col(code)
    return F.when(code.between(1, 8), (code - 1) * 45)


def safe_offset_lat(code) -> Column:
    return _lookup(code, {c: o[0] for c, o in SAFE_OFFSETS.items()})


def safe_offset_lon(code) -> Column:
    return _lookup(code, {c: o[1] for c, o in SAFE_OFFSETS.items()})


def safe_latitude(lat, code) -> Column:
    """Latitude one step upwind; NULL for an unknown code or a NULL/NaN latitude."""
    return real(lat) + safe_offset_lat(code)


def safe_longitude(lon, code) -> Column:
    """Longitude one step upwind; NULL for an unknown code or a NULL/NaN longitude."""
    return real(lon) + safe_offset_lon(code)


def arrow_end_latitude(lat, code, speed, deg_per_mps: float = ARROW_DEG_PER_MPS) -> Column:
    """Downwind arrow end: lat + s·cos θ with s = deg_per_mps · speed."""
    step = F.lit(deg_per_mps) * _col(speed)
    return real(lat) + step * F.cos(F.radians(wind_bearing(code)))


def arrow_end_longitude(lon, code, speed, deg_per_mps: float = ARROW_DEG_PER_MPS) -> Column:
    """Downwind arrow end: lon + s·sin θ with s = deg_per_mps · speed."""
    step = F.lit(deg_per_mps) * _col(speed)
    return real(lon) + step * F.sin(F.radians(wind_bearing(code)))
