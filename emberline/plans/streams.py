"""Streaming jobs run to completion over the stored tables, each taking (spark, table folder).

Each job streams the tables from the folder it is given (each table file is a
delivery), checkpoints under a fresh folder of the shared folder, runs until
everything delivered has been processed, and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS, SENSOR_SERIES
from emberline.session import new_run_dir
from emberline.streaming import jobs


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return jobs.table_stream(spark, root, "fire_events", FIRE_EVENTS)


def _trucks(spark: SparkSession, root: str) -> DataFrame:
    return jobs.table_stream(spark, root, "fire_trucks_location", FIRE_TRUCKS)


def streaming_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "hourly_stats_stream")
    jobs.hourly_stats_stream(_readings(spark, root), f"{run}/out", f"{run}/checkpoint")
    return jobs.read_latest(spark, f"{run}/out", ["event_id", "hour_start"], jobs.HOURLY_SCHEMA)


def streaming_vehicle_status(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "vehicle_status_stream")
    jobs.vehicle_status_stream(_trucks(spark, root), f"{run}/out", f"{run}/checkpoint")
    return jobs.read_latest(spark, f"{run}/out", ["event_id", "vehicle_key"], jobs.VEHICLE_SCHEMA)


def streaming_heat_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "heat_alerts_stream")
    jobs.heat_alerts_stream(_readings(spark, root), f"{run}/out", f"{run}/checkpoint", threshold=800)
    return jobs.read_alerts(spark, f"{run}/out")


def streaming_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "silence_alerts_stream")
    series = jobs.table_stream(spark, root, "sensor_series", SENSOR_SERIES)
    jobs.silence_alerts_stream(series, f"{run}/out", f"{run}/checkpoint", limit_minutes=20)
    return jobs.read_silences(spark, f"{run}/out")


def streaming_nearest_safe_zone(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "nearest_stream")
    jobs.nearest_safe_zone_stream(_readings(spark, root), _trucks(spark, root), f"{run}/state", f"{run}/checkpoint")
    return jobs.read_assignments(spark, f"{run}/state")


def streaming_move_orders(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "move_orders_stream")
    jobs.nearest_safe_zone_stream(_readings(spark, root), _trucks(spark, root), f"{run}/state", f"{run}/checkpoint")
    return jobs.read_assignments(spark, f"{run}/state", advisories_only=True)


STREAMING_HEAT_ALERTS_SQL = """SELECT min(fire_location_id) AS alert_id, event_id, event_time, fire_latitude,
  fire_longitude, sensor_temp_degrees_celsius
FROM fire_events WHERE sensor_temp_degrees_celsius >= 800
GROUP BY event_id, event_time, fire_latitude, fire_longitude, wind_direction, wind_speed_m_per_sec,
  sensor_temp_degrees_celsius"""

STREAMING_SILENCE_ALERTS_SQL = """WITH heard AS (
  SELECT DISTINCT event_id, fire_latitude, fire_longitude, event_time FROM sensor_series
  WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(fire_latitude) AND NOT isnan(fire_longitude)),
followed AS (
  SELECT *, lead(event_time) OVER (PARTITION BY event_id, fire_latitude, fire_longitude ORDER BY event_time) AS heard_again,
         max(event_time) OVER () AS latest FROM heard)
SELECT event_id, fire_latitude, fire_longitude, event_time AS silent_since, heard_again
FROM followed WHERE coalesce(heard_again, latest) > event_time + INTERVAL 20 MINUTE"""
