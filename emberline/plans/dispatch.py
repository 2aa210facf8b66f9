"""Jobs that guide vehicles at work, each taking (spark, table folder), with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import assign, dispatch, first_alarm, fleet, timeline
from emberline.plans.fleet import LATEST_CTE, LEVEL_SQL
from emberline.plans.sql import NEAREST_CTE, PAIRS_CTE, SAFE_ZONES_CTE, VEHICLE_KEY_SQL, haversine_sql
from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS
from emberline.session import new_run_dir
from emberline.sources import loader, publish
from emberline.sources.tables import read_fire_lines, read_fires, read_truck_lines, read_trucks


def refill_partners(spark: SparkSession, root: str) -> DataFrame:
    return dispatch.refill_partners(fleet.latest_truck_report(read_trucks(spark, root)))


def trucks_in_fire_path(spark: SparkSession, root: str) -> DataFrame:
    return dispatch.trucks_in_fire_path(fleet.latest_truck_report(read_trucks(spark, root)), read_fires(spark, root))


def advisory_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return dispatch.advisory_outcomes(read_trucks(spark, root), read_fires(spark, root))


def first_alarm_dispatch(spark: SparkSession, root: str) -> DataFrame:
    return first_alarm.first_alarm_dispatch(read_fires(spark, root), read_trucks(spark, root))


def after_action_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline.after_action_timeline(read_fires(spark, root), read_trucks(spark, root))


def dispatch_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Loads the delivered files and publishes the dispatch table made from them.

    Readings, reports and orders are tables of one run folder, the rejected files
    listed beside the first two. Each is published only once it is complete.
    """
    target = new_run_dir(spark, "dispatch")
    readings, reports, orders = (f"{target}/{name}" for name in ("fire_events", "fire_trucks_location", "orders"))
    loader.load_fire_readings(spark, read_fire_lines(spark, root), readings)
    loader.load_truck_reports(spark, read_truck_lines(spark, root), reports)
    made = dispatch.dispatch_orders(assign.nearest_safe_zone(publish.read_current(spark, reports, FIRE_TRUCKS),
                                                             publish.read_current(spark, readings, FIRE_EVENTS)))
    publish.publish(made, orders, ["event_id", "fire_truck_id"])
    return publish.read_current(spark, orders, made.schema)


REFILL_PARTNERS_SQL = LATEST_CTE + f""",
stocks AS (
  SELECT *, 'water' AS resource, litres_of_water AS litres, {LEVEL_SQL.format(l='litres_of_water', c=5678)} AS level FROM latest
  UNION ALL
  SELECT *, 'fuel', litres_of_fuel, {LEVEL_SQL.format(l='litres_of_fuel', c=3785)} FROM latest),
offers AS (
  SELECT v.event_id, v.vehicle_key, v.resource, p.vehicle_key AS partner_key, p.litres AS partner_litres, p.fire_truck_id,
         round({haversine_sql('v.latitude', 'v.longitude', 'p.latitude', 'p.longitude')}, 3) AS distance_m
  FROM stocks v LEFT JOIN stocks p ON p.event_id = v.event_id AND p.resource = v.resource AND p.level = 3
  WHERE v.level = 1)
SELECT event_id, vehicle_key, resource, CASE WHEN distance_m IS NOT NULL THEN partner_key END AS partner_key,
       CASE WHEN distance_m IS NOT NULL THEN partner_litres END AS partner_litres, distance_m
FROM offers
QUALIFY row_number() OVER (PARTITION BY event_id, vehicle_key, resource ORDER BY distance_m NULLS LAST, fire_truck_id) = 1"""

FIRST_ALARM_DISPATCH_SQL = f"""WITH alarms AS (
  SELECT * FROM fire_events
  WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(fire_latitude) AND NOT isnan(fire_longitude)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time, fire_location_id) = 1),
known AS (
  SELECT a.event_id, a.fire_location_id AS alarm_id, {VEHICLE_KEY_SQL} AS vehicle_key, t.fire_truck_id, t.event_time,
         round({haversine_sql('fire_latitude', 'fire_longitude', 'latitude', 'longitude')}, 3) AS distance_m
  FROM alarms a JOIN fire_trucks_location t ON t.event_time <= a.event_time
  WHERE valid AND fire_truck_name IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  QUALIFY row_number() OVER (PARTITION BY a.event_id, vehicle_key ORDER BY t.event_time DESC, t.fire_truck_id DESC) = 1)
SELECT event_id, alarm_id, row_number() OVER (PARTITION BY event_id ORDER BY distance_m, event_time DESC, fire_truck_id) AS rank,
       vehicle_key, fire_truck_id, event_time, distance_m
FROM known QUALIFY rank <= 5"""

AFTER_ACTION_TIMELINE_SQL = LATEST_CTE + """,
hours AS (
  SELECT event_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
         max(sensor_temp_degrees_celsius) AS max_temperature
  FROM fire_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
known AS (
  SELECT h.event_id, h.hour_start, v.vehicle_key, v.litres_of_water, v.litres_of_fuel
  FROM hours h JOIN v ON v.event_id = h.event_id AND v.event_time < h.hour_start + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY h.event_id, h.hour_start, v.vehicle_key
                             ORDER BY v.event_time DESC, v.fire_truck_id DESC) = 1)
SELECT event_id, hour_start, readings, max_temperature, count(vehicle_key) AS vehicles,
       coalesce(sum(litres_of_water), 0)::BIGINT AS litres_of_water, coalesce(sum(litres_of_fuel), 0)::BIGINT AS litres_of_fuel
FROM hours LEFT JOIN known USING (event_id, hour_start) GROUP BY ALL"""

_OFF_WIND = """degrees(atan2((v.longitude - f.fire_longitude) * cos(radians(f.fire_latitude)), v.latitude - f.fire_latitude))
      - (f.wind_direction - 1) * 45"""

TRUCKS_IN_FIRE_PATH_SQL = LATEST_CTE + f""",
near AS (
  SELECT v.event_id, v.vehicle_key, v.fire_truck_id, {_OFF_WIND} AS off_wind,
         v.latitude = f.fire_latitude AND v.longitude = f.fire_longitude AS same_place,
         {haversine_sql('f.fire_latitude', 'f.fire_longitude', 'v.latitude', 'v.longitude')} AS d
  FROM latest v JOIN fire_events f ON f.event_id = v.event_id AND f.event_time <= v.event_time
    AND f.event_time >= v.event_time - INTERVAL 60 MINUTE
  WHERE f.wind_direction BETWEEN 1 AND 8)
SELECT event_id, vehicle_key, fire_truck_id, count(*) AS readings, round(min(d), 3) AS nearest_m
FROM near WHERE d <= 1000 AND (same_place OR cos(radians(off_wind)) >= cos(radians(22.5)))
GROUP BY ALL"""

ADVISORY_OUTCOMES_SQL = f"""WITH {SAFE_ZONES_CTE}, {PAIRS_CTE}, {NEAREST_CTE},
advised AS (SELECT DISTINCT event_id, fire_truck_id, distance_in_meters_to_safe_zone AS d, suggested_latitude, suggested_longitude
            FROM nearest WHERE distance_in_meters_to_safe_zone > 50 AND distance_in_meters_to_safe_zone < 1500),
placed AS (SELECT *, {VEHICLE_KEY_SQL} AS vehicle_key FROM fire_trucks_location
           WHERE valid AND event_time IS NOT NULL AND fire_truck_name IS NOT NULL
             AND NOT isnan(latitude) AND NOT isnan(longitude)),
later AS (
  SELECT r.fire_truck_id, n.fire_truck_id AS next_id, n.latitude, n.longitude
  FROM placed r LEFT JOIN placed n ON n.event_id = r.event_id AND n.vehicle_key = r.vehicle_key AND n.event_time > r.event_time
  QUALIFY row_number() OVER (PARTITION BY r.fire_truck_id ORDER BY n.event_time, n.fire_truck_id) = 1),
moved AS (
  SELECT event_id, fire_truck_id, round(min(d), 3) AS advised_m, min(next_id) AS next_id,
         round(min({haversine_sql('latitude', 'longitude', 'suggested_latitude', 'suggested_longitude')}), 3) AS next_m
  FROM advised JOIN later USING (fire_truck_id) GROUP BY ALL)
SELECT *, CASE WHEN next_id IS NULL THEN 'no_later_report' WHEN next_m <= 50 THEN 'arrived'
               WHEN next_m < advised_m - 1 THEN 'closer' ELSE 'not_closer' END AS outcome FROM moved"""
