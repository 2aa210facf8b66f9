"""Jobs that assign trucks to upwind safe points, each taking (spark, table folder).

Every job reads the stored tables under the folder it is given and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import assign, fires as fire_ops, planning
from emberline.plans.sql import NEAREST_CTE, PAIRS_CTE, SAFE_ZONES_CTE, haversine_sql, real_sql
from emberline.sources.tables import read_fires, read_trucks


def _inputs(spark: SparkSession, root: str):
    return read_trucks(spark, root), read_fires(spark, root)


def safe_zones(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.safe_zones(read_fires(spark, root))


def truck_zone_distances(spark: SparkSession, root: str) -> DataFrame:
    return assign.truck_zone_distances(*_inputs(spark, root))


def min_distance(spark: SparkSession, root: str) -> DataFrame:
    return assign.min_distance(*_inputs(spark, root))


def nearest_safe_zone(spark: SparkSession, root: str) -> DataFrame:
    return assign.nearest_safe_zone(*_inputs(spark, root))


def nearest_safe_zone_sql(spark: SparkSession, root: str) -> DataFrame:
    return assign.nearest_safe_zone_sql(spark, *_inputs(spark, root))


def movement_advisories(spark: SparkSession, root: str) -> DataFrame:
    return assign.movement_advisories(assign.nearest_safe_zone(*_inputs(spark, root)))


def unassigned_trucks(spark: SparkSession, root: str) -> DataFrame:
    return assign.unassigned_trucks(*_inputs(spark, root))


def k_nearest_safe_zones(spark: SparkSession, root: str) -> DataFrame:
    return assign.k_nearest_safe_zones(*_inputs(spark, root), k=3)


def nearest_truck_per_safe_zone(spark: SparkSession, root: str) -> DataFrame:
    return assign.nearest_truck_per_safe_zone(*_inputs(spark, root))


def nearest_safe_zone_as_of(spark: SparkSession, root: str) -> DataFrame:
    return assign.nearest_safe_zone_as_of(*_inputs(spark, root), window_minutes=60)


def approx_nearest_safe_zone(spark: SparkSession, root: str) -> DataFrame:
    return assign.approx_nearest_safe_zone(*_inputs(spark, root), eps=0.01)


def distance_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return assign.distance_band_counts(assign.nearest_distinct_safe_zones(*_inputs(spark, root)))


def trucks_near_fire(spark: SparkSession, root: str) -> DataFrame:
    return assign.trucks_near_fire(*_inputs(spark, root), radius_m=500.0)


def unsafe_safe_points(spark: SparkSession, root: str) -> DataFrame:
    return assign.unsafe_safe_points(read_fires(spark, root), radius_m=50.0)


SAFE_ZONES_SQL = f"""WITH {SAFE_ZONES_CTE}
SELECT fire_location_id, event_id, suggested_latitude, suggested_longitude FROM zones"""

TRUCK_ZONE_DISTANCES_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}
SELECT event_id, fire_truck_id, fire_location_id, distance_in_meters_to_safe_zone FROM pairs"""

MIN_DISTANCE_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}
SELECT event_id, fire_truck_id, min(distance_in_meters_to_safe_zone) AS distance_in_meters_to_safe_zone
FROM pairs GROUP BY event_id, fire_truck_id"""

NEAREST_SAFE_ZONE_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE}
SELECT * FROM nearest"""

MOVEMENT_ADVISORIES_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE}
SELECT * FROM nearest WHERE distance_in_meters_to_safe_zone > 50 AND distance_in_meters_to_safe_zone < 1500"""

DISTANCE_BAND_COUNTS_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE}
SELECT event_id, count(*) AS assignments, count(DISTINCT fire_truck_id) AS distinct_trucks,
  count(*) FILTER (WHERE distance_in_meters_to_safe_zone <= 50) AS at_most_50,
  count(*) FILTER (WHERE distance_in_meters_to_safe_zone > 50 AND distance_in_meters_to_safe_zone < 1500) AS to_move,
  count(*) FILTER (WHERE distance_in_meters_to_safe_zone >= 1500) AS at_least_1500
FROM nearest GROUP BY event_id"""

K_NEAREST_SAFE_ZONES_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE},
ranked AS (
  SELECT event_id, fire_truck_id, fire_location_id, distance_in_meters_to_safe_zone, suggested_latitude,
         suggested_longitude,
         CAST(rank() OVER (PARTITION BY fire_truck_id ORDER BY distance_in_meters_to_safe_zone) AS INTEGER) AS rank
  FROM pairs WHERE distance_in_meters_to_safe_zone IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 3"""

NEAREST_TRUCK_PER_SAFE_ZONE_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE},
d AS (SELECT * FROM pairs WHERE distance_in_meters_to_safe_zone IS NOT NULL)
SELECT fire_location_id, event_id, fire_truck_id, distance_in_meters_to_safe_zone FROM d
WHERE distance_in_meters_to_safe_zone = (SELECT min(distance_in_meters_to_safe_zone) FROM d d2
                                         WHERE d2.fire_location_id = d.fire_location_id)"""

NEAREST_SAFE_ZONE_AS_OF_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE},
eligible AS (
  SELECT * FROM pairs
  WHERE report_time IS NOT NULL AND reading_time IS NOT NULL
    AND reading_time >= report_time - INTERVAL 60 MINUTE AND reading_time <= report_time
    AND distance_in_meters_to_safe_zone IS NOT NULL)
SELECT e.event_id, e.fire_truck_id, e.litres_of_water, e.litres_of_fuel, e.fire_truck_name, e.latitude,
       e.longitude, e.distance_in_meters_to_safe_zone, e.suggested_latitude, e.suggested_longitude
FROM eligible e JOIN (SELECT fire_truck_id, min(distance_in_meters_to_safe_zone) AS d FROM eligible
                      GROUP BY fire_truck_id) m
  ON e.fire_truck_id = m.fire_truck_id AND e.distance_in_meters_to_safe_zone = m.d"""

UNASSIGNED_TRUCKS_SQL = f"""WITH {SAFE_ZONES_CTE},
flags AS (SELECT event_id, bool_or(suggested_latitude IS NOT NULL AND suggested_longitude IS NOT NULL) AS has_point
          FROM zones WHERE event_id IS NOT NULL GROUP BY event_id),
reasons AS (
  SELECT t.fire_truck_id, t.event_id,
    CASE WHEN t.valid IS NULL OR NOT t.valid THEN 'not_valid'
         WHEN t.event_id IS NULL THEN 'no_incident'
         WHEN f.event_id IS NULL THEN 'no_readings'
         WHEN {real_sql('t.latitude')} IS NULL OR {real_sql('t.longitude')} IS NULL THEN 'no_position'
         WHEN NOT f.has_point THEN 'no_safe_point' END AS reason
  FROM fire_trucks_location t LEFT JOIN flags f ON t.event_id = f.event_id)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

TRUCKS_NEAR_FIRE_SQL = f"""WITH d AS (
  SELECT t.fire_truck_id, t.event_id,
         {haversine_sql('t.latitude', 't.longitude', 'f.fire_latitude', 'f.fire_longitude')} AS dist
  FROM fire_trucks_location t JOIN fire_events f ON t.event_id = f.event_id WHERE t.valid)
SELECT fire_truck_id, event_id, count(*) FILTER (WHERE dist <= 500) AS readings_within, min(dist) AS nearest_fire_m
FROM d GROUP BY fire_truck_id, event_id HAVING count(*) FILTER (WHERE dist <= 500) > 0"""

UNSAFE_SAFE_POINTS_SQL = f"""WITH {SAFE_ZONES_CTE},
d AS (
  SELECT z.fire_location_id, z.event_id,
         {haversine_sql('z.suggested_latitude', 'z.suggested_longitude', 'o.fire_latitude', 'o.fire_longitude')}
           AS dist
  FROM zones z JOIN fire_events o ON z.event_id = o.event_id
  WHERE z.suggested_latitude IS NOT NULL AND z.suggested_longitude IS NOT NULL
    AND (o.fire_latitude <> z.fire_latitude OR o.fire_longitude <> z.fire_longitude))
SELECT fire_location_id, event_id, count(*) AS readings_near, min(dist) AS nearest_other_m
FROM d WHERE dist <= 50 GROUP BY fire_location_id, event_id"""


def balanced_truck_assignment(spark: SparkSession, root: str) -> DataFrame:
    return planning.balanced_truck_assignment(*_inputs(spark, root), capacity=3, choices=5)


def staging_area_clusters(spark: SparkSession, root: str) -> DataFrame:
    advisories = assign.movement_advisories(assign.nearest_safe_zone(*_inputs(spark, root)))
    return planning.staging_area_clusters(advisories, link_m=300.0)
