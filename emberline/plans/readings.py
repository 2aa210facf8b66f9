"""Jobs over the sensor readings, each taking (spark, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import clusters, forecast, perimeter
from emberline.operators import fires as fire_ops
from emberline.operators import sensors
from emberline.schemas import FIRE_SORT_KEYS
from emberline.sources.tables import list_sorted, read_fires, read_table

# The incident the single-incident map is drawn for.
MAP_INCIDENT = 1


def fire_timeline(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.fire_timeline(read_fires(spark, root), MAP_INCIDENT)


def list_fires(spark: SparkSession, root: str) -> DataFrame:
    return list_sorted(read_fires(spark, root), FIRE_SORT_KEYS)


def wind_vectors(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.wind_vectors(read_fires(spark, root))


def heat_scale(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.heat_scale(read_fires(spark, root))


def fire_labels(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.fire_labels(read_fires(spark, root))


def incident_fire_layer(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.incident_fire_layer(read_fires(spark, root), MAP_INCIDENT)


def hourly_incident_stats(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.hourly_incident_stats(read_fires(spark, root))


def wind_direction_counts(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.wind_direction_counts(read_fires(spark, root))


def heat_grid(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.heat_grid(read_fires(spark, root), cell_deg=0.001)


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return fire_ops.approx_temperature_quantiles(read_fires(spark, root))


def latest_sensor_reading(spark: SparkSession, root: str) -> DataFrame:
    return sensors.latest_sensor_reading(read_fires(spark, root))


def sensor_temperature_change(spark: SparkSession, root: str) -> DataFrame:
    return sensors.sensor_temperature_change(read_fires(spark, root))


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    return sensors.sensor_outages(read_fires(spark, root), gap_minutes=60)


def wind_shift_alerts(spark: SparkSession, root: str) -> DataFrame:
    return sensors.wind_shift_alerts(read_fires(spark, root), within_minutes=60, min_turn_deg=90)


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    return sensors.late_reading_report(read_fires(spark, root), late_minutes=60)


_LABEL = ("CASE wind_direction WHEN 1 THEN 'N' WHEN 2 THEN 'NE' WHEN 3 THEN 'E' WHEN 4 THEN 'SE' "
          "WHEN 5 THEN 'S' WHEN 6 THEN 'SW' WHEN 7 THEN 'W' WHEN 8 THEN 'NW' END")

FIRE_TIMELINE_SQL = "SELECT * FROM fire_events WHERE event_id = 1"

LIST_FIRES_SQL = "SELECT * FROM fire_events"

WIND_VECTORS_SQL = f"""SELECT fire_location_id, event_id, {_LABEL} AS wind_label,
  CASE WHEN wind_direction BETWEEN 1 AND 8 THEN (wind_direction - 1) * 45 END AS bearing_deg,
  (CASE WHEN isnan(fire_latitude) THEN NULL ELSE fire_latitude END)
    + 0.00005e0 * wind_speed_m_per_sec * cos(radians(CASE WHEN wind_direction BETWEEN 1 AND 8
                                                     THEN (wind_direction - 1) * 45 END)) AS end_latitude,
  (CASE WHEN isnan(fire_longitude) THEN NULL ELSE fire_longitude END)
    + 0.00005e0 * wind_speed_m_per_sec * sin(radians(CASE WHEN wind_direction BETWEEN 1 AND 8
                                                     THEN (wind_direction - 1) * 45 END)) AS end_longitude
FROM fire_events"""

HEAT_SCALE_SQL = """WITH r AS (SELECT event_id, min(sensor_temp_degrees_celsius) AS temp_min,
                                 max(sensor_temp_degrees_celsius) AS temp_max
                          FROM fire_events WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT f.fire_location_id, f.event_id, r.temp_min, r.temp_max,
  CASE WHEN f.sensor_temp_degrees_celsius IS NULL THEN NULL WHEN r.temp_max = r.temp_min THEN 0.5
       ELSE (f.sensor_temp_degrees_celsius - r.temp_min)::DOUBLE / (r.temp_max - r.temp_min) END AS heat
FROM fire_events f JOIN r ON f.event_id = r.event_id"""

HOURLY_INCIDENT_STATS_SQL = """SELECT event_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
  max(sensor_temp_degrees_celsius) AS max_temperature, avg(wind_speed_m_per_sec) AS mean_wind_speed
FROM fire_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""

WIND_DIRECTION_COUNTS_SQL = f"""SELECT event_id, coalesce({_LABEL}, 'unknown') AS wind_label, count(*) AS readings,
  count(*) / sum(count(*)) OVER (PARTITION BY event_id) AS share
FROM fire_events WHERE event_id IS NOT NULL GROUP BY 1, 2"""

HEAT_GRID_SQL = """SELECT event_id, CAST(floor(fire_latitude / 0.001e0) AS BIGINT) AS cell_lat,
  CAST(floor(fire_longitude / 0.001e0) AS BIGINT) AS cell_lon, count(*) AS readings,
  max(sensor_temp_degrees_celsius) AS max_temperature, avg(sensor_temp_degrees_celsius) AS mean_temperature
FROM fire_events WHERE event_id IS NOT NULL AND fire_latitude IS NOT NULL AND NOT isnan(fire_latitude)
  AND fire_longitude IS NOT NULL AND NOT isnan(fire_longitude) GROUP BY 1, 2, 3"""

_SENSOR_ROWS = """SELECT * FROM fire_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL
  AND fire_latitude IS NOT NULL AND NOT isnan(fire_latitude)
  AND fire_longitude IS NOT NULL AND NOT isnan(fire_longitude)"""

LATEST_SENSOR_READING_SQL = f"""WITH s AS ({_SENSOR_ROWS}),
r AS (SELECT *, row_number() OVER (PARTITION BY event_id, fire_latitude, fire_longitude
                                   ORDER BY event_time DESC, fire_location_id DESC) AS rn,
             count(*) OVER (PARTITION BY event_id, fire_latitude, fire_longitude) AS readings FROM s)
SELECT event_id, fire_latitude, fire_longitude, fire_location_id, event_time, wind_direction,
       wind_speed_m_per_sec, sensor_temp_degrees_celsius, readings FROM r WHERE rn = 1"""

SENSOR_TEMPERATURE_CHANGE_SQL = f"""WITH s AS ({_SENSOR_ROWS}),
r AS (SELECT *, lag(fire_location_id) OVER w AS previous_id, lag(event_time) OVER w AS pt,
             lag(sensor_temp_degrees_celsius) OVER w AS ptemp FROM s
      WINDOW w AS (PARTITION BY event_id, fire_latitude, fire_longitude ORDER BY event_time, fire_location_id))
SELECT fire_location_id, event_id, previous_id, date_diff('second', pt, event_time) AS seconds_since_previous,
       sensor_temp_degrees_celsius - ptemp AS temperature_change FROM r"""

SENSOR_OUTAGES_SQL = f"""WITH s AS ({_SENSOR_ROWS}),
r AS (SELECT event_id, fire_latitude, fire_longitude, event_time AS gap_start, lead(event_time) OVER w AS gap_end,
             fire_location_id AS before_id, lead(fire_location_id) OVER w AS after_id FROM s
      WINDOW w AS (PARTITION BY event_id, fire_latitude, fire_longitude ORDER BY event_time, fire_location_id))
SELECT * FROM r WHERE gap_end > gap_start + INTERVAL 60 MINUTE"""

WIND_SHIFT_ALERTS_SQL = f"""WITH s AS ({_SENSOR_ROWS} AND wind_direction BETWEEN 1 AND 8),
r AS (SELECT event_id, fire_location_id AS before_id, event_time AS t0, wind_direction AS c0,
             lead(fire_location_id) OVER w AS after_id, lead(event_time) OVER w AS after_time,
             lead(wind_direction) OVER w AS c1 FROM s
      WINDOW w AS (PARTITION BY event_id, fire_latitude, fire_longitude ORDER BY event_time, fire_location_id)),
d AS (SELECT *, least(abs(c1 - c0) * 45, 360 - abs(c1 - c0) * 45) AS turn FROM r
      WHERE after_time <= t0 + INTERVAL 60 MINUTE)
SELECT event_id, before_id, after_id, after_time, {_LABEL.replace('wind_direction', 'c0')} AS from_label,
       {_LABEL.replace('wind_direction', 'c1')} AS to_label, turn::BIGINT AS turn_deg FROM d WHERE turn >= 90"""

LATE_READING_REPORT_SQL = """WITH s AS (SELECT * FROM fire_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT fire_location_id, event_id, event_time,
             max(event_time) OVER (PARTITION BY event_id ORDER BY fire_location_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM s)
SELECT fire_location_id, event_id, event_time, high_water,
       date_diff('second', event_time, high_water) AS lateness_seconds
FROM r WHERE high_water > event_time + INTERVAL 60 MINUTE"""


def fire_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.fire_clusters(read_fires(spark, root), link_m=100.0)


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next hour's temperature of every regularly reporting sensor, from the trend of its last hour."""
    series = read_table(spark, root, "sensor_series").withColumnRenamed("series_reading_id", "fire_location_id")
    return forecast.temperature_forecast(series, horizon_minutes=60, history_hours=1, damping=0.75)


def fire_perimeter_growth(spark: SparkSession, root: str) -> DataFrame:
    return perimeter.fire_perimeter_growth(read_fires(spark, root))
