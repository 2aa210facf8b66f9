"""Small hand-made tables with the declared schemas (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS

T0 = dt.datetime(2024, 7, 24, 14, 0, 0)


def fires(spark, rows):
    """rows: (id, event_id, lat, lon, code[, time, speed, temp])."""
    full = []
    for r in rows:
        rid, ev, lat, lon, code = r[:5]
        time = r[5] if len(r) > 5 else T0
        speed = r[6] if len(r) > 6 else 5.0
        temp = r[7] if len(r) > 7 else 500
        full.append((rid, ev, time, lat, lon, code, speed, temp))
    return spark.createDataFrame(full, FIRE_EVENTS)


def trucks(spark, rows):
    """rows: (id, event_id, lat, lon[, valid, water, fuel, name, time])."""
    full = []
    for r in rows:
        rid, ev, lat, lon = r[:4]
        valid = r[4] if len(r) > 4 else True
        water = r[5] if len(r) > 5 else 3000
        fuel = r[6] if len(r) > 6 else 2000
        name = r[7] if len(r) > 7 else f"Engine {rid}"
        time = r[8] if len(r) > 8 else T0
        full.append((rid, ev, time, water, fuel, name, lat, lon, valid))
    return spark.createDataFrame(full, FIRE_TRUCKS)
