"""Shared pieces of the reference SQL: the safe-point view and the haversine expression.

The reference SQL restates each query from its definition, as plain SQL over
the two tables, so a test can compare a job with an independent computation
(it is written for DuckDB, whose dialect these strings follow).
"""

from __future__ import annotations


def real_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle metres, R = 6,371,000; NaN and NULL give NULL; a clamped at 1."""
    la1, lo1, la2, lo2 = (real_sql(c) for c in (lat1, lon1, lat2, lon2))
    a = (f"(pow(sin(radians({la2} - {la1}) / 2), 2) + cos(radians({la1})) * cos(radians({la2})) "
         f"* pow(sin(radians({lo2} - {lo1}) / 2), 2))")
    return f"(2 * 6371000e0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1e0 ELSE {a} END)))"


# Steps north and east from a reading to its safe point, by wind code; a diagonal step is as long as a straight one.
_UPWIND = """upwind(code, north, east) AS (
  VALUES (1, -1, 0), (2, -1, -1), (3, 0, -1), (4, 1, -1), (5, 1, 0), (6, 1, 1), (7, 0, 1), (8, -1, 1))"""
_STEP = "0.00045e0 * CASE WHEN north * east = 0 THEN 1 ELSE cos(radians(45e0)) END"

SAFE_ZONES_CTE = f"""{_UPWIND},
zones AS (
  SELECT r.*, {real_sql('fire_latitude')} + north * {_STEP} AS suggested_latitude,
         {real_sql('fire_longitude')} + east * {_STEP} AS suggested_longitude
  FROM fire_events r LEFT JOIN upwind ON code = wind_direction)"""

PAIRS_CTE = f"""pairs AS (
  SELECT t.* EXCLUDE event_time, t.event_time AS report_time, z.event_time AS reading_time, fire_location_id,
         suggested_latitude, suggested_longitude,
         {haversine_sql('latitude', 'longitude', 'suggested_latitude', 'suggested_longitude')} AS distance_in_meters_to_safe_zone
  FROM zones z JOIN fire_trucks_location t USING (event_id) WHERE valid)"""

NEAREST_CTE = """nearest AS (
  SELECT event_id, fire_truck_id, litres_of_water, litres_of_fuel, fire_truck_name, latitude, longitude,
         distance_in_meters_to_safe_zone, suggested_latitude, suggested_longitude
  FROM pairs WHERE distance_in_meters_to_safe_zone IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY fire_truck_id ORDER BY distance_in_meters_to_safe_zone) = 1)"""

VEHICLE_KEY_SQL = "lower(regexp_replace(trim(fire_truck_name), '\\s+', ' ', 'g'))"
