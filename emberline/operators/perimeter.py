"""Growth of each incident's fire perimeter: the convex hull of all positions up to each day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.sensors import sensor_readings

EARTH_RADIUS_KM = 6371.0


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon around ``points`` (rows of x, y), counter-clockwise."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points

    def chain(rows) -> list:
        kept = []
        for x, y in rows:
            while len(kept) > 1 and ((kept[-1][0] - kept[-2][0]) * (y - kept[-2][1])
                                     <= (kept[-1][1] - kept[-2][1]) * (x - kept[-2][0])):
                kept.pop()
            kept.append((x, y))
        return kept[:-1]

    return np.array(chain(points.tolist()) + chain(points[::-1].tolist()))


def polygon_area(corners: np.ndarray) -> float:
    x, y = (corners - corners[0]).T
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2)


def _corners_of_day(rows: pd.DataFrame) -> pd.DataFrame:
    corners = convex_hull(np.concatenate([rows[["west", "y"]].to_numpy(), rows[["east", "y"]].to_numpy()]))
    return pd.DataFrame({"event_id": rows["event_id"].iloc[0], "day": rows["day"].iloc[0],
                         "x": corners[:, 0], "y": corners[:, 1]})


def _area_by_day(rows: pd.DataFrame) -> pd.DataFrame:
    corners, areas = np.empty((0, 2)), []
    for day, added in rows.groupby("day"):
        corners = convex_hull(np.concatenate([corners, added[["x", "y"]].to_numpy()]))
        areas.append((rows["event_id"].iloc[0], day, polygon_area(corners)))
    return pd.DataFrame(areas, columns=["event_id", "day", "area"])


def fire_perimeter_growth(fires: DataFrame, misplaced_deg: float = 0.5) -> DataFrame:
    """Per incident and day with a reading: readings so far, area inside the perimeter and its growth.

    Readings farther than ``misplaced_deg`` from the incident's median position
    are left out. A corner of a hull is the western- or easternmost point of its
    latitude, so Spark first keeps only those; a task then sees one day of an
    incident at most, and the last step only the corners of each day.
    """
    placed = sensor_readings(fires).select("event_id", F.to_date("event_time").alias("day"), "fire_latitude", "fire_longitude")
    middle = placed.groupBy("event_id").agg(F.median("fire_latitude").alias("lat0"), F.median("fire_longitude").alias("lon0"))
    north, east = F.col("fire_latitude") - F.col("lat0"), F.col("fire_longitude") - F.col("lon0")
    near = placed.join(middle, "event_id").where((F.abs(north) <= misplaced_deg) & (F.abs(east) <= misplaced_deg))
    rows = near.groupBy("event_id", "day", (EARTH_RADIUS_KM * F.radians(north)).alias("y")).agg(
        F.min(EARTH_RADIUS_KM * F.cos(F.radians("lat0")) * F.radians(east)).alias("west"),
        F.max(EARTH_RADIUS_KM * F.cos(F.radians("lat0")) * F.radians(east)).alias("east"),
        F.count(F.lit(1)).alias("n"))
    areas = (rows.groupBy("event_id", "day").applyInPandas(_corners_of_day, "event_id long, day date, x double, y double")
             .groupBy("event_id").applyInPandas(_area_by_day, "event_id long, day date, area double"))
    days = Window.partitionBy("event_id").orderBy("day")
    return (rows.groupBy("event_id", "day").agg(F.sum("n").alias("n")).join(areas, ["event_id", "day"])
            .select("event_id", "day", F.sum("n").over(days).alias("readings"), F.round("area", 6).alias("area_km2"))
            .withColumn("growth_km2", F.round(F.col("area_km2") - F.lag("area_km2", 1, 0.0).over(days), 6)))
