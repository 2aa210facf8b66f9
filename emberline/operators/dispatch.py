"""What vehicles should do next and whether they did it: refills, warnings, and the outcome of move orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import haversine_m, is_real
from emberline.operators import assign, spatial
from emberline.operators.fleet import identified_reports, supply_level
from emberline.operators.series import with_neighbours
from emberline.schemas import FUEL_CAPACITY_L, WATER_CAPACITY_L


def refill_partners(latest: DataFrame, grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """For each vehicle low on water or fuel, the nearest vehicle of its incident with plenty of it.

    ``latest`` has one row per vehicle (``latest_truck_report``). Distances equal
    to the millimetre are ties and go to the lesser report key. A vehicle without
    a position, or with no such partner, keeps its row with an empty partner.
    """
    supplies = F.explode(F.array(
        F.struct(F.lit("water").alias("resource"), F.col("litres_of_water").alias("litres"),
                 supply_level("litres_of_water", WATER_CAPACITY_L).alias("level")),
        F.struct(F.lit("fuel").alias("resource"), F.col("litres_of_fuel").alias("litres"),
                 supply_level("litres_of_fuel", FUEL_CAPACITY_L).alias("level"))))
    stocks = latest.select("event_id", "vehicle_key", "fire_truck_id", "latitude", "longitude", supplies.alias("s")) \
        .select("*", "s.*").drop("s")
    place = ["event_id", "resource", "latitude", "longitude"]
    low = stocks.where("level = 1").select(*place, "vehicle_key")
    plenty = (stocks.where("level = 3").groupBy(*place)
              .agg(F.min(F.struct("fire_truck_id", "vehicle_key", "litres")).alias("partner"))
              .withColumnsRenamed({"latitude": "partner_latitude", "longitude": "partner_longitude"}))
    near = (spatial.nearest_points(low.select(*place).distinct(), plenty, place[:2], *place[2:], "partner_latitude",
                                   "partner_longitude", grid=grid, point_payload=("partner",), tie_decimals=3)
            .groupBy(*place).agg(F.min(F.struct(F.round("distance_m", 3).alias("distance_m"), "partner")).alias("near")))
    return low.join(near, place, "left").select(
        "event_id", "vehicle_key", "resource", F.col("near.partner.vehicle_key").alias("partner_key"),
        F.col("near.partner.litres").alias("partner_litres"), F.col("near.distance_m").alias("distance_m"))


def trucks_in_fire_path(latest: DataFrame, fires: DataFrame, reach_m: float = 1000.0, window_minutes: int = 60,
                        grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Vehicles with a recent fire reading near them whose wind blows toward them, within half a compass step.

    The search runs per incident and time block as long as the window, so a
    vehicle meets the readings of two blocks, however long its incident lasts.
    """
    block = lambda time: F.floor(
        F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})") / (60 * window_minutes))
    vehicles = latest.select("event_id", "vehicle_key", "fire_truck_id", "latitude", "longitude", "event_time",
                             F.explode(F.array(block("event_time"), block("event_time") - 1)).alias("block"))
    readings = (fires.where(F.col("wind_direction").between(1, 8) & F.col("event_time").isNotNull())
                .groupBy("event_id", block("event_time").alias("block"), "fire_latitude", "fire_longitude",
                         "wind_direction", F.col("event_time").alias("reading_time"))
                .agg(F.count(F.lit(1)).alias("readings")))
    near = spatial.points_within(
        vehicles, readings, ["event_id", "block"], reach_m, "latitude", "longitude", "fire_latitude", "fire_longitude",
        "readings", grid, ("wind_direction", "reading_time"), ("vehicle_key", "fire_truck_id", "event_time"))
    north = F.col("latitude") - F.col("fire_latitude")
    east = (F.col("longitude") - F.col("fire_longitude")) * F.cos(F.radians("fire_latitude"))
    off_wind = F.degrees(F.atan2(east, north)) - (F.col("wind_direction") - 1) * 45
    toward = F.abs(F.pmod(off_wind + 180, F.lit(360.0)) - 180) <= 22.5
    recent = (F.col("reading_time") <= F.col("event_time")) & (
        F.col("reading_time") >= F.col("event_time") - F.expr(f"INTERVAL {window_minutes} MINUTES"))
    return (near.where(recent & (toward | ((north == 0) & (east == 0))))
            .groupBy("event_id", "vehicle_key", "fire_truck_id")
            .agg(F.sum("readings").alias("readings"), F.round(F.min("distance_m"), 3).alias("nearest_m")))


def advisory_outcomes(trucks: DataFrame, fires: DataFrame, grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """For each report told to move, where its vehicle stood at its next placed report.

    ``arrived`` within 50 m of the advised safe point, ``closer`` by more than a
    metre, else ``not_closer``; ``no_later_report`` when the vehicle stayed silent.
    """
    vehicle = ["event_id", "vehicle_key"]
    placed = identified_reports(trucks).where(is_real("latitude") & is_real("longitude"))
    moments = (placed.groupBy(*vehicle, "event_time").agg(F.min(F.struct("fire_truck_id", "latitude", "longitude")).alias("r"))
               .select(*vehicle, "event_time", "r.*"))
    later = with_neighbours(moments, vehicle, "event_time", "fire_truck_id", ["latitude", "longitude"],
                            previous=False).select(*vehicle, "event_time", "following")
    following = placed.join(later, [*vehicle, "event_time"]).select("fire_truck_id", "following")
    advised = assign.movement_advisories(assign.nearest_distinct_safe_zones(trucks, fires, grid)).select(
        "event_id", "fire_truck_id", "distance_in_meters_to_safe_zone", "suggested_latitude", "suggested_longitude")
    to_point = haversine_m(F.col("following.latitude"), F.col("following.longitude"),
                           "suggested_latitude", "suggested_longitude")
    moved = advised.join(following, "fire_truck_id").groupBy("event_id", "fire_truck_id").agg(
        F.round(F.min("distance_in_meters_to_safe_zone"), 3).alias("advised_m"),
        F.min("following.fire_truck_id").alias("next_id"), F.round(F.min(to_point), 3).alias("next_m"))
    return moved.withColumn("outcome", F.when(F.col("next_id").isNull(), "no_later_report")
                            .when(F.col("next_m") <= assign.ADVISORY_MIN_M, "arrived")
                            .when(F.col("next_m") < F.col("advised_m") - 1, "closer").otherwise("not_closer"))


def dispatch_orders(assignments: DataFrame) -> DataFrame:
    """Each assignment with its distance to the millimetre and whether the truck should move."""
    distance = F.col("distance_in_meters_to_safe_zone")
    return assignments.select(
        "event_id", "fire_truck_id", "fire_truck_name", F.round(distance, 3).alias("distance_in_meters_to_safe_zone"),
        "suggested_latitude", "suggested_longitude",
        ((distance > assign.ADVISORY_MIN_M) & (distance < assign.ADVISORY_MAX_M)).alias("should_move"))
