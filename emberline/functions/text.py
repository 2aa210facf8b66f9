"""Text columns: vehicle identity and the hover labels of the map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.compass import wind_label
from emberline.functions.geo import real

LINE_BREAK = "<br>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vehicle_key(name) -> Column:
    """Vehicle identity from a reported name: trimmed, inner white space runs made
    one space, lower case. Case and stray spaces in reports then do not matter."""
    trimmed = F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def fire_label(temp) -> Column:
    return F.concat(F.lit("Fire location temperature: "), _col(temp).cast("string"), F.lit("°C"))


def six_decimals(c) -> Column:
    """Number with exactly six decimals; NULL for NULL or NaN."""
    v = real(c)
    return F.when(v.isNotNull(), F.format_string("%.6f", v))


def start_label(temp, lat, lon) -> Column:
    return F.concat(fire_label(temp), F.lit(LINE_BREAK + "Lat: "), six_decimals(lat),
                    F.lit(LINE_BREAK + "Lon: "), six_decimals(lon))


def end_label(speed, code) -> Column:
    return F.concat(F.lit("Wind Speed: "), real(speed).cast("string"), F.lit(" m/s" + LINE_BREAK + "Direction: "),
                    wind_label(code))


def truck_label(name, water, fuel) -> Column:
    return F.concat(_col(name), F.lit(LINE_BREAK + "Water: "), _col(water).cast("string"),
                    F.lit("L" + LINE_BREAK + "Fuel: "), _col(fuel).cast("string"), F.lit("L"))


def whole_metres(d) -> Column:
    """Distance rounded half to even, as whole-number text."""
    return F.bround(real(d), 0).cast("long").cast("string")


def route_label(d) -> Column:
    return F.concat(F.lit("Suggested safe zone" + LINE_BREAK + "Distance: "), whole_metres(d), F.lit("m"))
