"""Data-quality jobs, each taking (spark, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import quality
from emberline.schemas import FIRE_EVENTS, FIRE_SORT_KEYS
from emberline.session import new_run_dir
from emberline.sources.tables import read_fires, read_trucks, write_sorted


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_readings(read_fires(spark, root))


def duplicate_truck_reports(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_truck_reports(read_trucks(spark, root))


def reading_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.reading_quality_report(read_fires(spark, root))


def truck_report_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.truck_report_quality(read_trucks(spark, root))


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Writes the readings without repeated deliveries as a new table and reads it back."""
    target = new_run_dir(spark, "clean_readings")
    write_sorted(quality.first_deliveries(read_fires(spark, root)), f"{target}/fire_events", FIRE_SORT_KEYS)
    return spark.read.schema(FIRE_EVENTS).parquet(f"{target}/fire_events")


_FIRE_CONTENT = ("event_id, event_time, fire_latitude, fire_longitude, wind_direction, wind_speed_m_per_sec, "
                 "sensor_temp_degrees_celsius")
_TRUCK_CONTENT = ("event_id, event_time, litres_of_water, litres_of_fuel, fire_truck_name, latitude, longitude, "
                  "valid")

DUPLICATE_READINGS_SQL = f"""SELECT min(fire_location_id) AS first_id, count(*) AS copies,
  max(fire_location_id) AS last_id FROM fire_events GROUP BY {_FIRE_CONTENT} HAVING count(*) >= 2"""

DUPLICATE_TRUCK_REPORTS_SQL = f"""SELECT min(fire_truck_id) AS first_id, count(*) AS copies,
  max(fire_truck_id) AS last_id FROM fire_trucks_location GROUP BY {_TRUCK_CONTENT} HAVING count(*) >= 2"""

CLEAN_READINGS_SQL = f"""SELECT * FROM fire_events WHERE fire_location_id IN (
  SELECT min(fire_location_id) FROM fire_events GROUP BY {_FIRE_CONTENT})"""
