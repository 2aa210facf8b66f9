"""Map and overview jobs, each taking (spark, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.geo import is_real, point_wkt as wkt_text, wkt_latitude, wkt_longitude
from emberline.functions.text import vehicle_key
from emberline.operators import assign, features, layers, map_files, tiles
from emberline.plans.sql import NEAREST_CTE, PAIRS_CTE, SAFE_ZONES_CTE
from emberline.session import new_run_dir, shared_dir, written
from emberline.sources import publish
from emberline.sources.tables import read_fires, read_trucks


def _assignments(spark: SparkSession, root: str) -> DataFrame:
    return assign.nearest_safe_zone(read_trucks(spark, root), read_fires(spark, root))


def _advisories(spark: SparkSession, root: str) -> DataFrame:
    return assign.movement_advisories(_assignments(spark, root))


def route_segments(spark: SparkSession, root: str) -> DataFrame:
    return layers.route_segments(_advisories(spark, root))


def route_labels(spark: SparkSession, root: str) -> DataFrame:
    return layers.route_labels(_advisories(spark, root))


def truck_footprints(spark: SparkSession, root: str) -> DataFrame:
    return layers.truck_footprints(read_trucks(spark, root))


def truck_labels(spark: SparkSession, root: str) -> DataFrame:
    return layers.truck_labels(read_trucks(spark, root))


def truck_status_board(spark: SparkSession, root: str) -> DataFrame:
    return layers.truck_status_board(_assignments(spark, root))


def scene_points(spark: SparkSession, root: str) -> DataFrame:
    return layers.scene_points(read_fires(spark, root), _assignments(spark, root))


def _weighted_scene(spark: SparkSession, root: str) -> DataFrame:
    """Scene points with equal ones of a truck folded to one row and its ``weight``."""
    trucks, fires = read_trucks(spark, root), read_fires(spark, root)
    return layers.weighted_scene_points(fires, assign.nearest_distinct_safe_zones(trucks, fires))


def scene_center(spark: SparkSession, root: str) -> DataFrame:
    return layers.scene_center(_weighted_scene(spark, root))


def incident_bounds(spark: SparkSession, root: str) -> DataFrame:
    return layers.incident_bounds(_weighted_scene(spark, root))


def map_features(spark: SparkSession, root: str) -> DataFrame:
    """Writes every map layer as GeoJSON features and returns the export as a viewer reads it."""
    trucks, fires = read_trucks(spark, root), read_fires(spark, root)
    target = new_run_dir(spark, "map_features")
    layered = features.map_features(fires, trucks, assign.nearest_distinct_safe_zones(trucks, fires))
    features.write_map_features(layered, target)
    return features.read_map_features(spark, target)


def incident_map_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes one map file for each incident and returns the features as read back from the files."""
    trucks, fires = read_trucks(spark, root), read_fires(spark, root)
    target = new_run_dir(spark, "incident_maps")
    nearest = written(assign.nearest_distinct_safe_zones(trucks, fires), new_run_dir(spark, "nearest"), "safe-zones")
    drawn = map_files.incident_features(fires, trucks, nearest)
    map_files.publish_incident_maps(drawn, target)
    return map_files.read_incident_maps(spark, target)


def fire_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the tiles as the next version of one table, in place of an earlier run's, and returns them.

    Viewers that still read the version before keep it.
    """
    made = tiles.fire_map_tiles(read_fires(spark, root), read_trucks(spark, root))
    table = f"{shared_dir(spark)}/fire_map_tiles"
    version = publish.publish(made, table, ["zoom", "x", "y"])
    return spark.read.schema(made.schema).parquet(publish.version_path(table, version))


def point_wkt(spark: SparkSession, root: str) -> DataFrame:
    trucks = read_trucks(spark, root).where(is_real("latitude") & is_real("longitude"))
    return trucks.select("fire_truck_id", wkt_text("latitude", "longitude").alias("wkt"), "latitude", "longitude")


def parse_wkt_points(spark: SparkSession, root: str) -> DataFrame:
    points = point_wkt(spark, root)
    return points.select("fire_truck_id", wkt_latitude("wkt").alias("latitude"), wkt_longitude("wkt").alias("longitude"))


def incident_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per incident found in either table; counts are 0, never NULL."""
    fires, trucks = read_fires(spark, root), read_trucks(spark, root)
    f = (fires.where(F.col("event_id").isNotNull()).groupBy("event_id")
         .agg(F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_reading"),
              F.max("event_time").alias("last_reading"), F.max("sensor_temp_degrees_celsius").alias("max_temperature")))
    named = F.when(F.col("valid") & F.col("fire_truck_name").isNotNull(), vehicle_key("fire_truck_name"))
    t = (trucks.where(F.col("event_id").isNotNull()).groupBy("event_id")
         .agg(F.count(F.lit(1)).alias("truck_reports"),
              F.sum(F.when(F.col("valid"), 1).otherwise(0)).cast("long").alias("valid_reports"),
              F.countDistinct(named).alias("vehicles")))
    nearest = assign.nearest_distinct_safe_zones(trucks, fires)
    d = F.col("distance_in_meters_to_safe_zone")
    a = nearest.groupBy("event_id").agg(
        F.sum("readings").alias("assignments"),
        F.sum(F.when((d > 50) & (d < 1500), F.col("readings")).otherwise(0)).cast("long").alias("to_move"))
    out = f.join(t, "event_id", "full").join(a, "event_id", "full")
    zero = F.lit(0).cast("long")
    return out.select("event_id", F.coalesce("readings", zero).alias("readings"), "first_reading", "last_reading",
                      "max_temperature", F.coalesce("truck_reports", zero).alias("truck_reports"),
                      F.coalesce("valid_reports", zero).alias("valid_reports"),
                      F.coalesce("vehicles", zero).alias("vehicles"),
                      F.coalesce("assignments", zero).alias("assignments"),
                      F.coalesce("to_move", zero).alias("to_move"))


_SCENE = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE},
scene AS (SELECT event_id, 'fire' AS kind, fire_location_id AS ref_id, fire_latitude AS latitude,
                 fire_longitude AS longitude FROM fire_events WHERE event_id IS NOT NULL
          UNION ALL SELECT event_id, 'truck', fire_truck_id, latitude, longitude FROM nearest)"""

SCENE_POINTS_SQL = _SCENE + "\nSELECT * FROM scene"

SCENE_CENTER_SQL = _SCENE + """
SELECT event_id, avg(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS center_latitude,
  avg(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS center_longitude, count(*) AS points
FROM scene GROUP BY event_id"""

INCIDENT_BOUNDS_SQL = _SCENE + """
SELECT event_id, min(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS min_latitude,
  max(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS max_latitude,
  min(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS min_longitude,
  max(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS max_longitude
FROM scene GROUP BY event_id"""

TRUCK_FOOTPRINTS_SQL = """SELECT fire_truck_id, v.n AS vertex_number, latitude + v.a * 0.000028e0 AS latitude,
  longitude + v.b * 0.000168e0 AS longitude
FROM fire_trucks_location,
  (VALUES (0, -1, -1), (1, 1, -1), (2, 1, 1), (3, -1, 1), (4, -1, -1)) v(n, a, b)
WHERE valid AND NOT isnan(latitude) AND NOT isnan(longitude)"""

ROUTE_SEGMENTS_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE},
adv AS (SELECT * FROM nearest WHERE distance_in_meters_to_safe_zone > 50 AND distance_in_meters_to_safe_zone < 1500)
SELECT event_id, fire_truck_id, suggested_latitude, suggested_longitude, CAST(p.i / 2 AS INTEGER) AS piece_number,
  latitude + (suggested_latitude - latitude) * (p.i / 19e0) AS from_latitude,
  longitude + (suggested_longitude - longitude) * (p.i / 19e0) AS from_longitude,
  latitude + (suggested_latitude - latitude) * (p.i / 19e0 + 1e0 / 20) AS to_latitude,
  longitude + (suggested_longitude - longitude) * (p.i / 19e0 + 1e0 / 20) AS to_longitude
FROM adv, (SELECT range * 2 AS i FROM range(10)) p"""

INCIDENT_MAP_FILES_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE},
arrows AS (
  SELECT *, fire_latitude + 0.00005e0 * wind_speed_m_per_sec * cos(radians((wind_direction - 1) * 45e0)) AS end_latitude,
         fire_longitude + 0.00005e0 * wind_speed_m_per_sec * sin(radians((wind_direction - 1) * 45e0)) AS end_longitude,
         ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][wind_direction] AS compass
  FROM fire_events WHERE event_id IS NOT NULL AND NOT isnan(fire_latitude) AND NOT isnan(fire_longitude)),
routes AS (
  SELECT event_id, fire_truck_id, latitude, longitude, distance_in_meters_to_safe_zone AS d,
         latitude + (min(suggested_latitude) - latitude) * (18e0 / 19 + 1e0 / 20) AS end_latitude,
         longitude + (min(suggested_longitude) - longitude) * (18e0 / 19 + 1e0 / 20) AS end_longitude
  FROM nearest WHERE distance_in_meters_to_safe_zone > 50 AND distance_in_meters_to_safe_zone < 1500
  GROUP BY event_id, fire_truck_id, latitude, longitude, d, round(suggested_latitude, 9), round(suggested_longitude, 9))
SELECT event_id, 'fire' AS layer, fire_location_id AS source_id, 'Point' AS geometry_type,
       'Fire location temperature: ' || sensor_temp_degrees_celsius || '°C' AS label, 1 AS vertices,
       fire_longitude AS west, fire_latitude AS south, fire_longitude AS east, fire_latitude AS north FROM arrows
UNION ALL
SELECT event_id, 'wind', fire_location_id, 'LineString', 'Wind Speed: ' || wind_speed_m_per_sec || ' m/s<br>Direction: ' || compass, 2,
       least(fire_longitude, end_longitude), least(fire_latitude, end_latitude),
       greatest(fire_longitude, end_longitude), greatest(fire_latitude, end_latitude)
FROM arrows WHERE wind_direction BETWEEN 1 AND 8 AND wind_speed_m_per_sec IS NOT NULL
UNION ALL
SELECT DISTINCT event_id, 'truck', fire_truck_id, 'Polygon',
       fire_truck_name || '<br>Water: ' || litres_of_water || 'L<br>Fuel: ' || litres_of_fuel || 'L', 5,
       longitude - 0.000168e0, latitude - 0.000028e0, longitude + 0.000168e0, latitude + 0.000028e0 FROM nearest
UNION ALL
SELECT event_id, 'route', fire_truck_id, 'MultiLineString', 'Suggested safe zone<br>Distance: ' || format('{{:.0f}}', d) || 'm', 20,
       least(longitude, end_longitude), least(latitude, end_latitude), greatest(longitude, end_longitude), greatest(latitude, end_latitude)
FROM routes"""

FIRE_MAP_TILES_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE},
places AS (
  SELECT fire_latitude AS lat, fire_longitude AS lon, 1 AS reading, nullif(sensor_temp_degrees_celsius, 9999) AS temperature
  FROM fire_events
  UNION ALL
  SELECT any_value(latitude), any_value(longitude), 0, NULL FROM nearest GROUP BY fire_truck_id)
SELECT zoom::INTEGER AS zoom, floor(pow(2, zoom) * (lon + 180) / 360)::BIGINT AS x,
       floor(pow(2, zoom) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::BIGINT AS y,
       sum(reading)::BIGINT AS readings, max(temperature) AS max_temperature, sum(1 - reading)::BIGINT AS trucks
FROM places, range(15) levels(zoom)
WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180 GROUP BY 1, 2, 3"""
