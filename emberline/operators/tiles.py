"""Overview map tiles: readings and trucks counted in web map tiles at every zoom level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.assign import assigned_reports

DEEPEST_ZOOM = 14
FAULTY_TEMPERATURE = 9999  # what a broken sensor reports
MAX_LATITUDE = 85


def _tile(share: Column, zoom: int) -> Column:
    """Index of the tile that holds a position, given as a share of the map's width or height."""
    return F.least(F.floor(share * F.lit(float(1 << zoom))), F.lit((1 << zoom) - 1)).cast("long")


def _deepest_tiles(places: DataFrame, lat: str, lon: str, zoom: int) -> DataFrame:
    phi = F.radians(lat)
    north = (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.pi()) / 2
    on_map = F.col(lat).between(-MAX_LATITUDE, MAX_LATITUDE) & (F.col(lon) >= -180) & (F.col(lon) < 180)
    return (places.where(on_map).withColumns({"x": _tile((F.col(lon) + 180) / 360, zoom), "y": _tile(north, zoom)})
            .drop(lat, lon))


def fire_map_tiles(fires: DataFrame, trucks: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """One row per zoom level and tile that holds a reading or a truck with a safe point.

    Positions are gathered once, into the tiles of the deepest level. Every other
    level is summed from those tiles, so a tile always equals the four below it.
    NULL, NaN and positions off the map take no part.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    temperature = F.col("sensor_temp_degrees_celsius")
    readings = _deepest_tiles(
        fires.select("fire_latitude", "fire_longitude", one.alias("readings"), none.alias("trucks"),
                     F.when(temperature != FAULTY_TEMPERATURE, temperature).alias("max_temperature")),
        "fire_latitude", "fire_longitude", deepest)
    reports = _deepest_tiles(
        assigned_reports(trucks, fires).select("latitude", "longitude", none.alias("readings"), one.alias("trucks"),
                                               F.lit(None).cast("long").alias("max_temperature")),
        "latitude", "longitude", deepest)

    def gathered(tiles: DataFrame, *key: str) -> DataFrame:
        return tiles.groupBy(*key, "x", "y").agg(
            F.sum("readings").alias("readings"), F.max("max_temperature").alias("max_temperature"),
            F.sum("trucks").alias("trucks"))

    levels = (gathered(readings.unionByName(reports))
              .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
              .withColumns({c: F.expr(f"shiftright({c}, {deepest} - zoom)") for c in ("x", "y")}))
    return gathered(levels, "zoom")
